"""Questions on event types and recording quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc

from tremorlake.cleaning.clean import read_cleaned
from tremorlake.operators.grouping import count_by
from tremorlake.operators.ordering import sort_balanced
from tremorlake.registry import job

HIGH_STATION_COUNT = 50


def status_counts(quakes: DataFrame) -> DataFrame:
    """Count rows per review status. The result is unordered."""
    return quakes.groupBy("status").agg(count("*").alias("total_events"))


def event_type_counts(quakes: DataFrame) -> DataFrame:
    """Count rows per event type, highest count first."""
    return count_by(quakes, "type", "total_events")


def product_list_counts(quakes: DataFrame) -> DataFrame:
    """Count rows per product list, compared as a single string, highest count first."""
    return count_by(quakes, "types", "total_events")


def well_recorded(
    quakes: DataFrame, threshold: float = HIGH_STATION_COUNT
) -> DataFrame:
    """Return all rows with a station count above `threshold`, highest count first."""
    matches = quakes.filter(col("nst") > threshold)
    return sort_balanced(
        matches.select("id", "place", "mag", "nst", "time"), desc("nst")
    )


@job
def count_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviewed and automatic events."""
    return status_counts(read_cleaned(spark, data_dir))


@job
def count_by_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count earthquakes, quarry blasts and other event types."""
    return event_type_counts(read_cleaned(spark, data_dir))


@job
def count_by_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by the combination of products attached to them."""
    return product_list_counts(read_cleaned(spark, data_dir))


@job
def high_station_coverage(
    spark: SparkSession, data_dir: str, threshold: float = HIGH_STATION_COUNT
) -> DataFrame:
    """List the events recorded by more than `threshold` stations."""
    # Cleaning fills null counts with 0, so push the filter down only if it excludes 0.
    station_filter = col("nst") > threshold if threshold >= 0 else None
    return well_recorded(read_cleaned(spark, data_dir, station_filter), threshold)

"""Questions on depth by location and on outlier events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if, desc, try_divide, when

from tremorlake.cleaning.clean import read_cleaned
from tremorlake.functions.labels import (
    has_tsunami_flag,
    is_deep_focus,
    is_shallow_focus,
)
from tremorlake.operators.grouping import count_by, top_rows
from tremorlake.registry import job


def _is_near_equator() -> Column:
    return col("latitude").between(-5, 5)


def depth_near_equator(quakes: DataFrame) -> DataFrame:
    """Return each country's mean depth within five degrees of the equator, shallowest first."""
    by_country = quakes.filter(_is_near_equator()).groupBy("country")
    return by_country.agg(avg("depth_km").alias("avg_depth")).orderBy(
        "avg_depth", "country"
    )


def shallow_to_deep(quakes: DataFrame) -> DataFrame:
    """Return each country's ratio of shallow-focus to deep-focus rows, highest first.

    Countries with no deep-focus rows have a null ratio and sort last.
    """
    return (
        quakes.groupBy("country")
        .agg(
            count_if(is_shallow_focus(col("depth_km"))).alias("shallow_quakes"),
            count_if(is_deep_focus(col("depth_km"))).alias("deep_quakes"),
        )
        .withColumn("shallow_deep_ratio", try_divide("shallow_quakes", "deep_quakes"))
        .orderBy(desc("shallow_deep_ratio"), "country")
    )


def magnitude_by_tsunami_flag(quakes: DataFrame) -> DataFrame:
    """Return one row with the mean magnitudes for tsunami flags 1 and 0, and their difference."""
    avg_flagged = avg(when(has_tsunami_flag(), col("mag")))
    avg_unflagged = avg(when(col("tsunami") == 0, col("mag")))
    return quakes.agg(
        avg_flagged.alias("avg_mag_tsunami"),
        avg_unflagged.alias("avg_mag_no_tsunami"),
        (avg_flagged - avg_unflagged).alias("magnitude_difference"),
    )


def worst_located(quakes: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top `limit` rows by azimuthal gap, then by RMS residual."""
    location_quality = quakes.select(
        "id", "place", "mag", "depth_km", "gap", "rms", "time"
    )
    return top_rows(
        location_quality.dropna(subset=["gap", "rms"]), ["gap", "rms"], limit
    )


def deep_focus_counts(quakes: DataFrame) -> DataFrame:
    """Count deep-focus rows per region, highest count first, omitting regions with none."""
    deep_quakes = quakes.filter(is_deep_focus(col("depth_km")))
    return count_by(deep_quakes, col("country").alias("region"), "deep_focus_quakes")


@job
def equator_avg_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's average earthquake depth near the equator."""
    return depth_near_equator(read_cleaned(spark, data_dir, _is_near_equator()))


@job
def shallow_deep_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by their ratio of shallow to deep earthquakes."""
    return shallow_to_deep(read_cleaned(spark, data_dir))


@job
def tsunami_mag_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the average magnitude of events with and without a tsunami flag."""
    return magnitude_by_tsunami_flag(read_cleaned(spark, data_dir))


@job
def least_reliable(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the twenty events with the highest location uncertainty."""
    return worst_located(read_cleaned(spark, data_dir, with_rms=True))


@job
def deep_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deep-focus earthquakes by region."""
    return deep_focus_counts(
        read_cleaned(spark, data_dir, is_deep_focus(col("depth_km")))
    )

"""Questions on magnitude and depth."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, desc

from tremorlake.cleaning.clean import read_cleaned
from tremorlake.functions.numbers import round_half_away
from tremorlake.operators.grouping import top_rows
from tremorlake.operators.ordering import sort_balanced
from tremorlake.registry import job
from tremorlake.sources.inputs import read_raw_quakes


def strongest(quakes: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top `limit` rows by magnitude."""
    return top_rows(quakes.select("id", "place", "mag", "country"), ["mag"], limit)


def deepest(quakes: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top `limit` rows by depth, with all columns."""
    return top_rows(quakes, ["depth_km"], limit)


def deepest_in_brief(quakes: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top `limit` rows by depth, with the four columns that the dashboard shows."""
    return deepest(quakes.select("id", "place", "depth_km", "country"), limit)


def _is_shallow_and_strong() -> Column:
    return (col("depth_km") < 50) & (col("mag") > 7.5)


def shallow_and_strong(quakes: DataFrame) -> DataFrame:
    """Return the rows with depth below 50 km and magnitude above 7.5, strongest first."""
    matches = quakes.filter(_is_shallow_and_strong())
    return sort_balanced(matches.select("id", "place", "mag", "depth_km"), desc("mag"))


def magnitude_by_type(quakes: DataFrame) -> DataFrame:
    """Return the mean magnitude per `magtype`, unrounded and to two decimals, highest first."""
    return (
        quakes.groupBy("magtype")
        .agg(avg("mag").alias("average_magnitude"))
        .withColumn("rounded_magnitude", round_half_away(col("average_magnitude")))
        .orderBy(desc("average_magnitude"), "magtype")
    )


@job
def top_10_strongest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten strongest earthquakes."""
    return strongest(read_cleaned(spark, data_dir))


@job
def top_10_deepest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten deepest earthquakes with their full cleaned records."""
    # Scan one column to find the tenth-largest depth, then clean only rows at least that deep.
    depths = deepest(read_raw_quakes(spark, data_dir).select("depth_km")).collect()
    min_depth = depths[-1].depth_km if depths else None
    depth_filter = None if min_depth is None else col("depth_km") >= min_depth
    return deepest(read_cleaned(spark, data_dir, depth_filter, with_rms=True))


@job
def top_10_deepest_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten deepest earthquakes as the dashboard does: id, place, depth and country."""
    return deepest_in_brief(read_cleaned(spark, data_dir))


@job
def shallow_strong(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the earthquakes that are both shallow and very strong."""
    return shallow_and_strong(read_cleaned(spark, data_dir, _is_shallow_and_strong()))


@job
def avg_mag_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average magnitude per magnitude type."""
    return magnitude_by_type(read_cleaned(spark, data_dir))

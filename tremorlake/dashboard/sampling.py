"""Stratified sampling for map display, so that rare high-magnitude events stay represented."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, least, lit, xxhash64

from tremorlake.functions.geo import has_valid_position
from tremorlake.functions.labels import MAGNITUDE_CATEGORIES
from tremorlake.operators.grouping import top_per_group
from tremorlake.registry import job
from tremorlake.sources.inputs import read_raw_quakes

_MARKER_COLUMNS = ["id", "latitude", "longitude", "mag"]


def sample_markers(quakes_df: DataFrame, per_category: int, seed: int) -> DataFrame:
    """Sample up to `per_category` distinct map markers from each magnitude category.

    Markers are ranked by a seeded hash of their values, so the sample does not depend on row
    order. `weight` is the number of markers that each sampled marker represents.
    """
    category = MAGNITUDE_CATEGORIES.label(col("mag"))
    markers_df = (
        quakes_df.filter(has_valid_position()).select(*_MARKER_COLUMNS).distinct()
    )
    markers_df = markers_df.withColumn("magnitude_category", category)
    hashed_df = markers_df.withColumn("lot", xxhash64(lit(seed), *_MARKER_COLUMNS))
    sample_df = top_per_group(
        hashed_df, ["magnitude_category"], ["lot", *_MARKER_COLUMNS], per_category
    )
    # Safe to broadcast: there are only four categories.
    counts_df = broadcast(markers_df.groupBy("magnitude_category").count())
    weight = col("count") / least("count", lit(per_category))
    return sample_df.join(counts_df, "magnitude_category").select(
        *_MARKER_COLUMNS, "magnitude_category", weight.alias("weight")
    )


@job
def map_sample(
    spark: SparkSession, data_dir: str, per_category: int = 1000, seed: int = 0
) -> DataFrame:
    """Build a deterministic map sample with the same event limit for each magnitude category."""
    return sample_markers(read_raw_quakes(spark, data_dir), per_category, seed)

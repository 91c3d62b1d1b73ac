"""Pre-aggregated metrics that let the dashboard avoid scanning event-level rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

from tremorlake.cleaning.clean import read_cleaned
from tremorlake.functions.labels import MAGNITUDE_CATEGORIES, has_tsunami_flag
from tremorlake.operators.grouping import grouped_by, row_count
from tremorlake.registry import job
from tremorlake.sources.store import Store

SUMMARY_TABLE = "dashboard_summary"
DIMENSIONS = ["country", "year", "depth_category", "magnitude_category"]


def partial_aggregates() -> list[Column]:
    """Return the mergeable aggregates of catalogue rows needed for the headline metrics."""
    return [
        count("*").alias("quakes"),
        count_if(has_tsunami_flag()).alias("tsunamis"),
        F.sum("mag").alias("mag_sum"),
        count("mag").alias("mag_count"),
        F.max("mag").alias("max_mag"),
    ]


def merge_aggregates() -> list[Column]:
    """Return expressions that merge `partial_aggregates` rows into one."""
    sum_cols = ("quakes", "tsunamis", "mag_sum", "mag_count")
    return [
        *(F.sum(name).alias(name) for name in sum_cols),
        F.max("max_mag").alias("max_mag"),
    ]


def headline_metrics() -> list[Column]:
    """Return expressions that compute the four headline metrics from `partial_aggregates` rows."""
    return [
        F.sum("quakes").alias("quakes"),
        F.sum("tsunamis").alias("tsunamis"),
        try_divide(F.sum("mag_sum"), F.sum("mag_count")).alias("avg_mag"),
        F.max("max_mag").alias("max_mag"),
    ]


def build_summary_cube(quakes_df: DataFrame) -> DataFrame:
    """Compute the headline metrics for every grouping set, identified by `grouped_by`."""
    # The cube expands each input row 16 times, so pre-aggregate to the finest grain first.
    partials_df = quakes_df.groupBy(*DIMENSIONS).agg(*partial_aggregates())
    cube_df = partials_df.cube(*DIMENSIONS).agg(
        *headline_metrics(), grouped_by(DIMENSIONS)
    )
    return cube_df.select("grouped_by", *cube_df.columns[:-1])


def compute_country_shares(quakes_df: DataFrame) -> DataFrame:
    """Compute each country's row count, share of all rows and counts by category."""
    category_counts = [
        count_if(col("magnitude_category") == name).alias(name.lower())
        for name in MAGNITUDE_CATEGORIES.names
    ]
    deep_count = count_if(col("depth_category") == "Deep").alias("deep")
    counts_df = quakes_df.groupBy("country").agg(
        count("*").alias("quakes"), *category_counts, deep_count
    )
    share = (col("quakes") / row_count(quakes_df)).alias("share")
    return counts_df.select("country", "quakes", share, *counts_df.columns[2:])


@job
def country_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of earthquakes across countries, by magnitude and depth category."""
    return compute_country_shares(read_cleaned(spark, data_dir))


@job
def dashboard_summary_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the totals for every combination of country, year, depth and magnitude category."""
    store = Store.open(spark, output_dir)
    store.replace_table(
        SUMMARY_TABLE, build_summary_cube(read_cleaned(spark, data_dir))
    )
    return store.table(SUMMARY_TABLE)

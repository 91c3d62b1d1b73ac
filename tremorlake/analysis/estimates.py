"""Approximate aggregates with error bounds, using mergeable sketches to avoid shuffling rows."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    struct,
)

from tremorlake.cleaning.clean import CONSTANT_FILLS, clean, read_cleaned
from tremorlake.operators.grouping import grouped_by, merge_group_key, row_count
from tremorlake.registry import job
from tremorlake.sources.inputs import read_raw_quakes
from tremorlake.sources.store import Store

ID_SKETCHES = "monthly_id_sketches"

_MEASURES = ["depth_km", "mag", "rms"]
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p95": 0.95}
# At most 50 KB per sketch, for a rank error below 0.14% at 99% confidence.
_QUANTILE_SKETCH_SIZE = 2048
# 2**15 registers: at most 32 KB per sketch, for a standard error of 0.6%.
_SKETCH_BITS = 15


def estimate_country_quantiles(quakes: DataFrame) -> DataFrame:
    """Estimate quantiles per country and measure, as observed values with rank error well under 1%.

    The KLL sketches are merged in two stages, so no task receives all of a large country's sketches.
    Sketch compaction is randomised, so estimates for large countries vary slightly between runs.
    """
    sketch_aggs = (
        struct(
            count(name).alias("observations"),
            kll_sketch_agg_double(name, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        ).alias(name)
        for name in _MEASURES
    )
    quantile_cols = {
        name: kll_sketch_get_quantile_double("sketch", lit(probability))
        for name, probability in _QUANTILES.items()
    }
    return (
        quakes.groupBy("country", merge_group_key())
        .agg(*sketch_aggs)
        .unpivot("country", _MEASURES, "measure", "part")
        .filter(col("part.observations") > 0)
        .groupBy("country", "measure")
        .agg(
            F.sum("part.observations").alias("observations"),
            kll_merge_agg_double("part.sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .withColumns(quantile_cols)
        .drop("sketch")
    )


def monthly_id_sketches(quakes: DataFrame) -> DataFrame:
    """Count `reports` and build a HyperLogLog `sketch` of their ids per network and month."""
    return quakes.groupBy("net", "year", "month").agg(
        count("*").alias("reports"), hll_sketch_agg("id", _SKETCH_BITS).alias("sketch")
    )


def estimate_distinct_events(sketches: DataFrame) -> DataFrame:
    """Return report counts and estimated distinct ids over a cube of network and year."""
    dimensions = ["net", "year"]
    totals = sketches.cube(*dimensions).agg(
        grouped_by(dimensions),
        F.sum("reports").alias("reports"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("events_estimate"),
    )
    return totals.select("grouped_by", *dimensions, "reports", "events_estimate")


def find_frequent_places(quakes: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every place with over `min_share` of the rows, and none with under half that share.

    Each task keeps a fixed number of counters, so rare places are never shuffled. The error of
    each estimate is less than `min_share` / 4 of the total row count.
    """
    # The sketch's maximum count error is 3.5 * total rows / num_counters.
    num_counters = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {top_k})"
    )
    return (
        quakes.groupBy(merge_group_key())
        .agg(expr(f"approx_top_k_accumulate(place, {num_counters})").alias("sketch"))
        # Combining zero sketches fails. Group by a constant so empty input produces no groups.
        .groupBy(lit("all"))
        .agg(expr(top_k_expr).alias("places"))
        .select(inline("places").alias("place", "quakes_estimate"))
        .withColumn("total_rows", row_count(quakes))
        .filter(col("quakes_estimate") > 0.75 * min_share * col("total_rows"))
    )


@job
def approx_country_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of depth, magnitude and residual by country."""
    # The constant fills do not impute any of the measures, so only observed values are counted.
    return estimate_country_quantiles(
        clean(read_raw_quakes(spark, data_dir), CONSTANT_FILLS)
    )


@job
def approx_distinct_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save id sketches per network and month, then use them to estimate distinct event counts."""
    sketches = monthly_id_sketches(read_cleaned(spark, data_dir))
    return estimate_distinct_events(
        Store.open(spark, output_dir).save(ID_SKETCHES, sketches)
    )


@job
def approx_frequent_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent place names (heavy hitters) using an approximate top-k sketch."""
    return find_frequent_places(read_cleaned(spark, data_dir))

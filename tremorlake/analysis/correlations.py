"""Pairwise Pearson and Spearman correlations between measures.

Each pair uses only the rows where both measures are present, so a value's rank differs by pair.
To avoid sorting the rows, one histogram per measure counts how often each value co-occurs with
each other measure. Its cumulative sums give the exact ranks for every pair.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    covar_pop,
    isnotnull,
    lit,
    posexplode,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tremorlake.operators.joins import broadcast_if_small
from tremorlake.operators.ordering import with_running_totals
from tremorlake.registry import job
from tremorlake.sources.inputs import read_input

MEASURES = (
    *("mag", "depth_km", "sig", "nst", "gap"),
    *("dmin", "rms", "magerror", "magnst", "deptherror"),
)

# Correlations within this tolerance are floating-point noise and are treated as zero.
_ZERO_TOLERANCE = 1e-9


def compute_correlations(
    df: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute `observations` and both correlations per pair of `measures`, using finite values.

    A correlation is null if the pair has no observations or either measure is constant over them.
    """
    values_df = df.select(
        *(_finite_or_null(col(name).cast("double")).alias(name) for name in measures)
    )
    ranks = broadcast_if_small(_ranks(values_df))
    for name in measures:
        measure_ranks = ranks.filter(col("measure") == name).drop("measure")
        values_df = values_df.join(
            measure_ranks.toDF(name, f"{name}_ranks"), name, "left"
        )

    pairs = list(combinations(measures, 2))
    stack_args = (
        f"{n}, {a}, {b}, {a}_ranks.{b}, {b}_ranks.{a}" for n, (a, b) in enumerate(pairs)
    )
    pair_stats = (
        values_df.selectExpr(f"stack({len(pairs)}, {', '.join(stack_args)})")
        .toDF("pair", "a", "b", "rank_a", "rank_b")
        .dropna(subset=["a", "b"])
        .groupBy("pair")
        .agg(
            count("*").alias("observations"),
            _correlation("a", "b").alias("pearson"),
            _correlation("rank_a", "rank_b").alias("spearman"),
        )
    )
    pair_names = df.sparkSession.range(1).select(
        posexplode(lit(list(map(list, pairs))))
    )
    pair_names = pair_names.selectExpr(
        "pos AS pair", "col[0] AS measure_a", "col[1] AS measure_b"
    )
    all_pairs = pair_names.join(pair_stats, "pair", "left").fillna(0, "observations")
    return all_pairs.orderBy("pair").drop("pair")


def _finite_or_null(value: Column) -> Column:
    return when(F.abs(value) < float("inf"), value)


def _ranks(values_df: DataFrame) -> DataFrame:
    """Return average `ranks` per `measure` and `value`, over each pair's non-null rows."""
    measures = values_df.columns
    not_null_flags = struct(*(isnotnull(name).alias(name) for name in measures)).alias(
        "has"
    )
    histogram = (
        values_df.unpivot(not_null_flags, measures, "measure", "value")
        .filter(isnotnull("value"))
        .groupBy("measure", "value")
        .agg(*(count_if(f"has.{name}").alias(name) for name in measures))
    )
    sum_cols = {f"{name}_so_far": col(name) for name in measures}
    rank_cols = (
        (col(f"{name}_so_far") - (col(name) - 1) / 2).alias(name) for name in measures
    )
    running_totals = with_running_totals(histogram, ["measure"], ["value"], sum_cols)
    return running_totals.select("measure", "value", struct(*rank_cols).alias("ranks"))


def _correlation(col_a: str, col_b: str) -> Column:
    corr = try_divide(covar_pop(col_a, col_b), stddev_pop(col_a) * stddev_pop(col_b))
    return when(F.abs(corr) <= _ZERO_TOLERANCE, 0.0).otherwise(corr)


@job
def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the magnitude, depth, impact and quality measures before null imputation."""
    return compute_correlations(read_input(spark, data_dir, "raw_quakes"))

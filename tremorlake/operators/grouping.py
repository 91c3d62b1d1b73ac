"""Deduplication, ranking and aggregation without shuffling an entire group to one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    count,
    desc,
    desc_nulls_last,
    grouping,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tremorlake.session import get_shuffle_partitions

Aggregate = Callable[[Column], Column]

_SALT_COLUMN = "_salt"
_NUM_MERGE_GROUPS = 256


def greatest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key by `order`, then by the other columns. Nulls sort lowest.

    Partial aggregation means each task emits one row per key, regardless of its input size.
    """
    return _deduplicate_by_key(rows, key, order, F.max)


def least_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the minimum row per key, using the same ordering as `greatest_per_key`."""
    return _deduplicate_by_key(rows, key, order, F.min)


def _deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], agg_func: Aggregate
) -> DataFrame:
    other_cols = [name for name in rows.columns if name not in (*key, *order)]
    deduped_df = rows.groupBy(*key).agg(
        agg_func(struct(*order, *other_cols)).alias("_row")
    )
    return deduped_df.selectExpr(
        *(name if name in key else f"_row.{name}" for name in rows.columns)
    )


def top_rows(rows: DataFrame, sort_cols: Sequence[str], limit: int) -> DataFrame:
    """Return the top `limit` rows by `sort_cols` descending.

    Ties are broken by the other columns ascending. Nulls always sort last.
    """
    tie_breakers = (
        asc_nulls_last(name) for name in rows.columns if name not in sort_cols
    )
    return rows.orderBy(*map(desc_nulls_last, sort_cols), *tie_breakers).limit(limit)


def merge_group_key() -> Column:
    """Return a key for two-stage aggregation, so no single task receives all partial results."""
    return spark_partition_id() % _NUM_MERGE_GROUPS


def top_per_group(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows per group, with a 1-based row number as `position`.

    Spark applies the limit within each task before the shuffle, so only small results are merged.
    """

    def rank_and_limit(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        position = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates.withColumn("position", position).filter(
            col("position") <= limit
        )

    salted_df = rows.withColumn(_SALT_COLUMN, merge_group_key())
    return rank_and_limit(
        rank_and_limit(salted_df, *key, _SALT_COLUMN).drop(_SALT_COLUMN), *key
    )


def with_group_totals(
    rows: DataFrame,
    key: str,
    spread_by: str,
    totals: Mapping[str, tuple[Aggregate, Column]],
) -> DataFrame:
    """Add group aggregates to each row, like a window over `key` but salted to avoid skew.

    `totals` maps each output column to an aggregate function and its input. The function must be
    able to merge its own partial results (sum, min or max). `spread_by` is hashed to derive the
    salt, so it should vary within a group. `key` must not be null.
    """
    salt = pmod(xxhash64(spread_by), lit(get_shuffle_partitions(rows.sparkSession)))
    salted_df = rows.withColumn(_SALT_COLUMN, salt)
    partial_totals = salted_df.groupBy(key, _SALT_COLUMN).agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in totals.items())
    )
    group_window = Window.partitionBy(key)
    group_totals = partial_totals.withColumns(
        {
            name: agg_func(col(name)).over(group_window)
            for name, (agg_func, _) in totals.items()
        }
    )
    return salted_df.join(group_totals, [key, _SALT_COLUMN]).drop(_SALT_COLUMN)


def count_by(rows: DataFrame, group_col: Column | str, output_col: str) -> DataFrame:
    """Count rows per `group_col` value, sorted by count descending, then by value (nulls last)."""
    counts = rows.groupBy(group_col).agg(count("*").alias(output_col))
    return counts.orderBy(desc(output_col), asc_nulls_last(counts.columns[0]))


def row_count(rows: DataFrame) -> Column:
    """Return the row count as a scalar subquery for use in expressions on any DataFrame."""
    return rows.agg(count("*")).scalar()


def grouped_by(dimensions: Sequence[str]) -> Column:
    """Label each cube row with its grouping dimensions, or 'all' for the grand total."""
    names = concat_ws(",", *(when(grouping(name) == 0, name) for name in dimensions))
    return when(names == "", "all").otherwise(names).alias("grouped_by")

"""Ordered window operations for groups too large to process in a single task.

Rows are range-partitioned into slices of roughly equal size, regardless of group boundaries. Each
slice is processed independently, and a few summary rows per slice carry state between slices.
"""

from collections.abc import Mapping, Sequence
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from tremorlake.scratch import checkpointed
from tremorlake.session import get_shuffle_partitions

SLICE_COLUMN = "_slice"


def sort_balanced(df: DataFrame, *order: Column) -> DataFrame:
    """Sort by `order`, breaking ties by partition ID to spread skewed sort keys across tasks."""
    return df.orderBy(*order, spark_partition_id())


def with_range_slices(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition by `order` and add a slice ID that is non-decreasing in that order.

    Spark chooses range boundaries by sampling, so the result is checkpointed to keep them stable.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return checkpointed(sorted_df.withColumn(SLICE_COLUMN, spark_partition_id()))


def with_lag_and_lead(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add each row's 1-based `position` in its group, and its `previous` and `following` rows.

    The adjacent rows are structs of the non-key columns, or null at group boundaries. An empty
    `key` treats all rows as one group. Keys must not be null, and `order` must have no ties.
    """
    row_struct = struct(
        *order, *(name for name in df.columns if name not in (*key, *order))
    )
    sliced_df = with_range_slices(df, [*key, *order])
    slice_window = Window.partitionBy(SLICE_COLUMN, *key).orderBy(*order)
    windowed_df = sliced_df.repartitionById(
        get_shuffle_partitions(df.sparkSession), SLICE_COLUMN
    ).withColumns(
        {
            "position": row_number().over(slice_window).cast("long"),
            "previous": lag(row_struct).over(slice_window),
            "following": lead(row_struct).over(slice_window),
        }
    )
    # Safe to broadcast: there are at most two boundary rows per shuffle partition.
    return windowed_df.join(
        broadcast(_get_slice_boundaries(sliced_df, key, row_struct)),
        [SLICE_COLUMN, *key],
        "left",
    ).select(
        *df.columns,
        (col("position") + coalesce("_rows_before", lit(0))).alias("position"),
        coalesce("previous", "_row_before").alias("previous"),
        coalesce("following", "_row_after").alias("following"),
    )


def with_running_totals(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running `sums` and `maxima` within each group, including the current row.

    Keys may be null, but the values in `sums` must not be. Ties in `order` are ordered arbitrarily.
    """
    agg_specs = {name: (F.sum, add, value) for name, value in sums.items()}
    agg_specs |= {
        name: (F.max, greatest, value) for name, value in (maxima or {}).items()
    }
    sliced_df = with_range_slices(df, [*key, *order]).withColumn(
        "_piece", struct(SLICE_COLUMN, *key)
    )

    # Only a slice's first and last groups can span other slices, so two rows per slice suffice.
    boundary_groups = sliced_df.groupBy(SLICE_COLUMN).agg(
        array(F.min("_piece"), F.max("_piece")).alias("pieces")
    )
    boundary_groups = boundary_groups.select(explode("pieces").alias("_piece"))
    group_window = Window.partitionBy(
        *(f"_piece.{key_col}" for key_col in key)
    ).orderBy(f"_piece.{SLICE_COLUMN}")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = (
        agg_func(name).over(preceding_window).alias(name)
        for name, (agg_func, *_) in agg_specs.items()
    )
    carry_df = (
        sliced_df.join(broadcast(boundary_groups), "_piece", "semi")
        .groupBy("_piece")
        .agg(
            *(
                agg_func(value).alias(name)
                for name, (agg_func, _, value) in agg_specs.items()
            )
        )
        .select("_piece", struct(*carry_cols).alias("_carried"))
    )

    slice_window = Window.partitionBy(SLICE_COLUMN, *key).orderBy(*order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    windowed_df = sliced_df.repartitionById(
        get_shuffle_partitions(df.sparkSession), SLICE_COLUMN
    ).withColumns(
        {
            name: agg_func(value).over(running_window)
            for name, (agg_func, _, value) in agg_specs.items()
        }
    )
    total_cols = (
        coalesce(combine(col(name), col("_carried")[name]), name).alias(name)
        for name, (_, combine, _) in agg_specs.items()
    )
    return windowed_df.join(broadcast(carry_df), "_piece", "left").select(
        *df.columns, *total_cols
    )


def with_exclusive_running_sum(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add the running sum of `amount` per group as `output_col`, excluding the current row."""
    totals_df = with_running_totals(df, key, order, {output_col: amount})
    return totals_df.withColumn(output_col, col(output_col) - amount)


def _get_slice_boundaries(
    sliced_df: DataFrame, key: Sequence[str], row_struct: Column
) -> DataFrame:
    """Return the row offset and adjacent-slice rows for each slice's first and last groups."""
    if key:
        group_key = struct(*key)
        boundary_groups = (
            sliced_df.groupBy(SLICE_COLUMN)
            .agg(array(F.min(group_key), F.max(group_key)).alias("groups"))
            .select(SLICE_COLUMN, inline("groups"))
        )
        # Safe to broadcast: there are only two rows per shuffle partition.
        sliced_df = sliced_df.join(
            broadcast(boundary_groups), [SLICE_COLUMN, *key], "semi"
        )
    slice_summaries = sliced_df.groupBy(SLICE_COLUMN, *key).agg(
        count("*").alias("_rows"),
        F.min(row_struct).alias("_first"),
        F.max(row_struct).alias("_last"),
    )
    group_window = Window.partitionBy(*key).orderBy(SLICE_COLUMN)
    return slice_summaries.select(
        SLICE_COLUMN,
        *key,
        (F.sum("_rows").over(group_window) - col("_rows")).alias("_rows_before"),
        lag("_last").over(group_window).alias("_row_before"),
        lead("_first").over(group_window).alias("_row_after"),
    )

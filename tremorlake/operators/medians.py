"""Exact medians for groups of any size.

Spark's built-in `median` holds all distinct values of a group in a single task's memory. This
module builds a histogram, range-partitions it into slices, and scans individual values only in
the slice that contains each group's median.
"""

from collections.abc import Sequence
from itertools import accumulate
from statistics import fmean

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tremorlake.operators.ordering import SLICE_COLUMN, with_range_slices

SMALL_HISTOGRAM_LIMIT = 20_000


def exact_medians(df: DataFrame, key: Sequence[str], value_col: str) -> DataFrame:
    """Return the exact `median` of each group's non-null values.

    For an even count, the two middle values are averaged. Groups with only null values are
    omitted. Keys must not be null.
    """
    sliced_df = with_range_slices(_histogram(df, key, value_col), [*key, value_col])
    group_window = Window.partitionBy(*key)
    count = col("count")
    count_before = col("before")
    total = col("total")
    contains_median = (2 * count_before <= total) & (
        total <= 2 * (count_before + count)
    )

    median_slices = (
        sliced_df.groupBy(*key, SLICE_COLUMN)
        .agg(F.sum(count).alias("count"))
        .withColumn(
            "before", F.sum(count).over(group_window.orderBy(SLICE_COLUMN)) - count
        )
        .withColumn("total", F.sum(count).over(group_window))
        .filter(contains_median)
        .drop("count")
    )
    slice_window = Window.partitionBy(*key, SLICE_COLUMN).orderBy(value_col)
    return (
        sliced_df.join(median_slices, [*key, SLICE_COLUMN])
        .withColumn("before", count_before + F.sum(count).over(slice_window) - count)
        .filter(contains_median)
        .groupBy(*key)
        .agg(avg(value_col).alias("median"))
    )


def exact_median(
    df: DataFrame, value_col: str, collect_limit: int = SMALL_HISTOGRAM_LIMIT
) -> float | None:
    """Return the exact median of a column, or None if it has no non-null values.

    Low-precision measurements have low cardinality. With at most `collect_limit` distinct values,
    the median is computed from the histogram on the driver.
    """
    histogram = _histogram(df, [], value_col).orderBy(value_col).take(collect_limit + 1)
    if len(histogram) > collect_limit:
        return exact_medians(df, [], value_col).first()["median"]
    if not histogram:
        return None
    running_counts = list(accumulate(count for _, count in histogram))
    return fmean(
        value
        for (value, count), running_count in zip(histogram, running_counts)
        if 2 * (running_count - count) <= running_counts[-1] <= 2 * running_count
    )


def _histogram(df: DataFrame, key: Sequence[str], value_col: str) -> DataFrame:
    return df.filter(col(value_col).isNotNull()).groupBy(*key, value_col).count()

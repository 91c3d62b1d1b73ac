"""Process rows with NumPy in blocks of bounded size, regardless of key skew."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tremorlake.operators.joins import broadcast_if_small
from tremorlake.session import get_shuffle_partitions

BatchFunction = Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]

BLOCK_COLUMN = "block"

# (row count above which a side is sharded, maximum rows per shard)
SHARD_ROWS = (2_000, 500_000)


def replicate_into_blocks(
    df: DataFrame,
    key: str,
    is_left: Column,
    spread_by: str,
    shard_rows: tuple[int, int] = SHARD_ROWS,
) -> DataFrame:
    """Replicate rows so that each left/right pair with the same key shares exactly one `block`.

    Both sides of a key are hashed into shards, and a block pairs one shard from each side. The
    shard count grows with the square root of the row count, which keeps both the block size and
    the replication factor small. Keys present on only one side are dropped.
    """
    shard_threshold, max_shard_rows = shard_rows

    def count_shards(side_filter: Column) -> Column:
        row_count = count_if(side_filter)
        return ceil(
            greatest(sqrt(row_count / shard_threshold), row_count / max_shard_rows)
        )

    left_shards = col("_lefts")
    right_shards = col("_rights")
    other_shard = col("_other")
    shard_counts = (
        df.groupBy(key)
        .agg(
            count_shards(is_left).alias("_lefts"),
            count_shards(~is_left).alias("_rights"),
        )
        .filter(left_shards * right_shards > 0)
    )
    shard = pmod(
        xxhash64(spread_by), when(is_left, left_shards).otherwise(right_shards)
    )
    other_shard_ids = sequence(
        lit(0), when(is_left, right_shards).otherwise(left_shards) - 1
    )
    block_id = when(is_left, shard * right_shards + other_shard).otherwise(
        other_shard * right_shards + shard
    )
    return (
        df.join(broadcast_if_small(shard_counts), key)
        .withColumn("_other", explode(other_shard_ids))
        .select(*df.columns, block_id.alias(BLOCK_COLUMN))
    )


def map_group_batches(
    df: DataFrame,
    key: Sequence[str],
    function: BatchFunction,
    schema: StructType | str,
    order: Sequence[Column | str] = (),
) -> DataFrame:
    """Apply `function` to Arrow batches of complete groups, sorted by `key` and then `order`.

    Unlike `applyInArrow`, this incurs the Python call overhead per batch rather than per group.
    Keys must be numeric and non-null, and each group must fit in a task's memory.
    """
    # The work is compute-bound, so fix the partition count to stop AQE from coalescing by size.
    return (
        df.repartition(get_shuffle_partitions(df.sparkSession), *key)
        .sortWithinPartitions(*key, *order)
        .mapInArrow(
            partial(_apply_to_group_batches, key=key, function=function), schema
        )
    )


def find_group_boundaries(batch: pa.RecordBatch, key: Sequence[str]) -> np.ndarray:
    """Return the start index of every group except the first in a sorted batch."""
    columns = (batch[name].to_numpy() for name in key)
    return (
        np.flatnonzero(
            np.any([values[1:] != values[:-1] for values in columns], axis=0)
        )
        + 1
    )


def _apply_to_group_batches(
    batches: Iterator[pa.RecordBatch], key: Sequence[str], function: BatchFunction
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        last_group_start = find_group_boundaries(batch, key).max(initial=0)
        if last_group_start:
            yield from function(
                pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            )
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield from function(pa.concat_batches(pending))

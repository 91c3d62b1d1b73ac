"""Partition embedding vectors into bounded-size blocks and compare the blocks pairwise."""

from collections.abc import Callable
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, forall, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tremorlake.llm.arrays import from_blob


def is_finite_vector(vector: Column) -> Column:
    """Check that `vector` is non-null and has no null, infinite or NaN elements."""
    all_finite = forall(
        vector, lambda value: F.abs(value.cast("double")) < float("inf")
    )
    return coalesce(all_finite, lit(False))


def to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert a vector column to a matrix with one row per vector, zero-padding shorter rows."""
    lists = vectors.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def pad_or_truncate(matrix: np.ndarray, width: int) -> np.ndarray:
    """Zero-pad or truncate `matrix` to `width` columns to align shapes for multiplication."""
    return np.pad(matrix[:, :width], ((0, 0), (0, max(0, width - matrix.shape[1]))))


def block_count(num_rows: int, rows_per_block: int) -> int:
    """Return the number of blocks needed for `num_rows` rows, with a minimum of one."""
    return max(1, -(-num_rows // rows_per_block))


def pack_into_blocks(
    df: DataFrame,
    unique_key: str,
    num_blocks: int,
    serialize: Callable[[pa.Table], bytes],
) -> DataFrame:
    """Hash-partition `df` by `unique_key` and return one serialized `blob` per `block` id."""

    def pack_block(table: pa.Table) -> pa.Table:
        return pa.table(
            {
                "block": table["block"][:1],
                "blob": [serialize(table.sort_by(unique_key))],
            }
        )

    bucketed_df = df.withColumn("block", pmod(xxhash64(unique_key), lit(num_blocks)))
    return bucketed_df.groupBy("block").applyInArrow(
        pack_block, "block long, blob binary"
    )


def map_block_pairs(
    left: DataFrame,
    right: DataFrame,
    compare: Callable[[SimpleNamespace, SimpleNamespace], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Apply `compare` to pairs of left and right blocks and return the combined rows.

    Both inputs need `block`, `blob` and `partners`, the ids of the other side's blocks to pair with.
    """

    def compare_pair(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        if not len(left_group) or not len(right_group):
            return schema.empty_table()
        blocks = (
            from_blob(group.columns[-1][0].as_py())
            for group in (left_group, right_group)
        )
        return compare(*blocks).cast(schema)

    left_pairs = left.select("block", explode("partners"), "blob").toDF(
        "row", "column", "left"
    )
    right_pairs = right.select(explode("partners"), "block", "blob").toDF(
        "down", "across", "right"
    )
    cogrouped = left_pairs.groupBy("row", "column").cogroup(
        right_pairs.groupBy("down", "across")
    )
    return cogrouped.applyInArrow(compare_pair, from_arrow_schema(schema))

"""Join helpers that choose a strategy based on measured input size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tremorlake.scratch import measured

BROADCAST_LIMIT_BYTES = 64 * 2**20
ROWS_PER_SHARD = 5_000

_SHARD_COLUMN = "_shard"
_SHARD_COUNT_COLUMN = "_shards"


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Materialise one side of a join and add a broadcast hint if it fits within `limit_bytes`.

    A larger side is shuffled. Its plan then starts from a checkpoint rather than an aggregation,
    which lets adaptive query execution (AQE) split skewed keys on the other side. Supports numeric,
    string and binary columns, and structs and arrays of those types.
    """
    row_size_sql = " + ".join(
        _byte_size_sql(field.name, field.dataType) for field in df.schema
    )
    df, size_bytes = measured(df, expr(f"nvl(sum(32 + {row_size_sql}), 0)"))
    if size_bytes == 0:
        # The optimiser eliminates a join when one side is known to be empty.
        return df.limit(0)
    return broadcast(df) if size_bytes <= limit_bytes else df.hint("merge")


def _byte_size_sql(name: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        field_sizes = (
            _byte_size_sql(f"{name}.{field.name}", field.dataType)
            for field in data_type
        )
        return " + ".join(["16", *field_sizes])
    if isinstance(data_type, ArrayType):
        element_size = _byte_size_sql("element", data_type.elementType)
        return f"16 + nvl(aggregate({name}, 0L, (total, element) -> total + {element_size}), 0)"
    if isinstance(data_type, StringType | BinaryType):
        return f"16 + nvl(octet_length({name}), 0)"
    return "8"


def sharded_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: Sequence[str],
    spread_by: str,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Perform a salted inner join that shards the skewed keys of `right_df` across tasks.

    Each left row is replicated to all shards of its key, so the result matches a regular join.
    AQE detects skew by input bytes; use this when the number of matches dominates the cost.
    """
    shards_per_key = ceil(count("*") / rows_per_shard).alias(_SHARD_COUNT_COLUMN)
    skewed_keys = broadcast_if_small(
        right_df.groupBy(*key).agg(shards_per_key).filter(col(_SHARD_COUNT_COLUMN) > 1)
    )
    shard_count = coalesce(col(_SHARD_COUNT_COLUMN), lit(1))
    sharded_df = right_df.join(skewed_keys, list(key), "left").withColumn(
        _SHARD_COLUMN, pmod(xxhash64(spread_by), shard_count)
    )
    replicated_df = left_df.join(skewed_keys, list(key), "left").withColumn(
        _SHARD_COLUMN, explode(sequence(lit(0), shard_count - 1))
    )
    # Spark underestimates the size of replicated rows and might broadcast them without this hint.
    joined_df = replicated_df.drop(_SHARD_COUNT_COLUMN).join(
        sharded_df.drop(_SHARD_COUNT_COLUMN).hint("merge"), [*key, _SHARD_COLUMN]
    )
    return joined_df.drop(_SHARD_COLUMN)

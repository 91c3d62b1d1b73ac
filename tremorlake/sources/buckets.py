"""Hash-bucketed Parquet datasets that support key lookups without a full scan.

A large dataset is hash-partitioned by key into buckets of bounded size, so a lookup reads at most
one bucket per key, regardless of the total row count. The number of buckets is a power of two and
is encoded in the path. Small datasets are not partitioned.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tremorlake.scratch import counted
from tremorlake.sources.store import Store, glob_paths, create_empty_df, path_exists

ROWS_PER_BUCKET = 100_000
# At this limit, buckets grow in size instead. It also caps the bucket ids that a lookup collects.
MAX_BUCKETS = 2**16


def write_buckets(store: Store, name: str, df: DataFrame, key: Sequence[str]) -> None:
    """Overwrite the dataset `name` with `df`, bucketed for lookups by `key`."""
    df, row_count = counted(df)
    buckets = min(2 ** (row_count // ROWS_PER_BUCKET).bit_length(), MAX_BUCKETS)
    if buckets == 1:
        store.save(name, df)
        return
    partition_columns = {"buckets": lit(buckets), "bucket": _bucket_id(key, buckets)}
    store.save(
        name,
        df.withColumns(partition_columns).hint("rebalance", "bucket"),
        list(partition_columns),
    )


def read_buckets(
    store: Store,
    names: Sequence[str],
    schema: StructType,
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Read the datasets `names`, pruned to the buckets that `keys_df` hashes to if it is given."""
    paths = list(map(store.path, names))
    if keys_df is not None:
        typed_keys_df = keys_df.select(
            *(col(name).cast(schema[name].dataType) for name in keys_df.columns)
        )
        paths = [
            path
            for folder in paths
            for path in _find_bucket_paths(typed_keys_df, folder)
        ]
    if not paths:
        return create_empty_df(store.spark, schema)
    return store.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def _bucket_id(key: Sequence[str], buckets: int) -> Column:
    return pmod(xxhash64(*key), lit(buckets))


def _find_bucket_paths(keys_df: DataFrame, folder: str) -> list[str]:
    spark = keys_df.sparkSession
    bucket_roots = glob_paths(spark, folder, "buckets=*")
    if not bucket_roots:
        return [folder]
    buckets = int(bucket_roots[0].rpartition("=")[2])
    bucket_ids = (
        keys_df.select(_bucket_id(keys_df.columns, buckets)).distinct().collect()
    )
    paths = (f"{bucket_roots[0]}/bucket={bucket}" for (bucket,) in bucket_ids)
    return [path for path in paths if path_exists(spark, path)]

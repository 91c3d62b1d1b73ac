"""Column expressions shared by all text operators."""

from collections.abc import Callable, Iterable, Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from tremorlake.llm.words import iter_binary_values


def text_bytes(col_name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(col_name).cast("binary"), lit(b""))


def doc_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def document_key() -> Column:
    """Build the key for joining results back to source rows, even with null or duplicate ids."""
    return struct(doc_id(), xxhash64(text_bytes()).alias("text_hash"))


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Generate a column name that does not collide with any column in `df`."""
    existing = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_{prefix}_{suffix}") not in existing
    )


def apply_text_udf(
    function: Callable[[Iterator[bytes]], Iterable], return_type: pa.DataType
) -> Column:
    """Apply `function` to batches of the `text` column as an Arrow UDF."""

    @arrow_udf(from_arrow_type(return_type))
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array(function(iter_binary_values(texts)), return_type)

    return process_batch(text_bytes())

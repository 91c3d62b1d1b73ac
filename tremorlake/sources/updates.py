"""Flatten the log of live change messages into catalogue rows, in batch or streaming mode."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get

from tremorlake.functions.times import from_epoch_millis
from tremorlake.schema import COORDINATES, PROPERTY_TYPES, RAW_COLUMNS, TIMESTAMP
from tremorlake.sources.inputs import normalise_missing_values, read_input, stream_input


def flatten_messages(updates_df: DataFrame) -> DataFrame:
    """Flatten messages to `message_id`, `received_at`, `has_properties` and raw catalogue fields."""
    fields = {"id": col("id")}
    for name, data_type in PROPERTY_TYPES.items():
        value = col(f"properties.{name}")
        fields[name] = from_epoch_millis(value) if data_type == TIMESTAMP else value
    for index, name in enumerate(COORDINATES):
        fields[name] = get("geometry.coordinates", index)
    return normalise_missing_values(
        updates_df.select(
            "message_id",
            "received_at",
            col("properties").isNotNull().alias("has_properties"),
            *(fields[name].alias(name) for name in RAW_COLUMNS),
        )
    )


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and flatten the full update log."""
    return flatten_messages(read_input(spark, data_dir, "quake_updates"))


def stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the update log as a stream of flattened messages."""
    return flatten_messages(stream_input(spark, data_dir, "quake_updates"))


def is_withdrawal() -> Column:
    """Return whether a version deletes its event from the catalogue. The result is never null."""
    return col("status").eqNullSafe("deleted")

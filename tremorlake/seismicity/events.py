"""Conversion of raw events to the space-time points used by the neighbour searches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from tremorlake.functions.geo import cartesian_columns, has_valid_position
from tremorlake.functions.times import epoch_micros
from tremorlake.operators.grouping import greatest_per_key
from tremorlake.sources.inputs import read_raw_quakes

_VERSION_ORDER = ["updated", "time", "mag", "latitude", "longitude"]


def located_events(raw_quakes: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Return `id`, `mag`, `t` in microseconds, `x`, `y`, `z` in km and `extra` columns per event.

    Deduplicates by id, keeping the latest row that has a time, a magnitude and a valid position.
    """
    valid_quakes = raw_quakes.filter(
        isnotnull("time") & isnotnull("mag") & has_valid_position()
    )
    versions = valid_quakes.select("id", *dict.fromkeys([*_VERSION_ORDER, *extra]))
    return greatest_per_key(versions, ["id"], _VERSION_ORDER).select(
        "id",
        "mag",
        epoch_micros(col("time")).alias("t"),
        *(value.alias(axis) for axis, value in cartesian_columns().items()),
        *extra,
    )


def read_events(
    spark: SparkSession, data_dir: str, extra: Sequence[str] = ()
) -> DataFrame:
    """Read the raw catalogue as deduplicated events with Cartesian coordinates."""
    return located_events(read_raw_quakes(spark, data_dir), extra)

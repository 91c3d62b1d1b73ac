"""Detect rows whose latitude and longitude are swapped.

GeoJSON lists longitude first while most other formats list latitude first, so sources mix them up.
A range check only catches swaps beyond 90 degrees east or west. Instead, each row's position is
compared with the other rows of the same country, as parsed from the place text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor

from tremorlake.functions.text import country_of
from tremorlake.operators.joins import broadcast_if_small
from tremorlake.registry import job
from tremorlake.scratch import checkpointed
from tremorlake.sources.inputs import read_raw_quakes

_GRID_CELL_DEGREES = 5
_GRID_CELL_KEYS = ["country", "north", "east"]


def find_swapped_coordinates(raw: DataFrame, min_ratio: float = 20) -> DataFrame:
    """Find rows whose swapped coordinates fall in a much denser grid cell for their country.

    `rows_here` counts the country's rows in the five-degree cell of the reported position.
    `rows_if_swapped` counts those in the swapped cell and is at least `min_ratio` times as large.
    """
    gridded = raw.filter(
        (F.abs("latitude") <= 180) & (F.abs("longitude") <= 180)
    ).withColumns(
        {
            "country": country_of(col("place")),
            "north": _grid_index(col("latitude")),
            "east": _grid_index(col("longitude")),
        }
    )
    counts = checkpointed(
        gridded.groupBy(*_GRID_CELL_KEYS).agg(count("*").alias("rows_here"))
    )
    swapped_counts = counts.toDF("country", "east", "north", "rows_if_swapped")
    is_suspect = col("rows_if_swapped") >= min_ratio * col("rows_here")
    return (
        gridded.filter(F.abs("longitude") <= 90)
        .join(
            broadcast_if_small(
                counts.join(swapped_counts, _GRID_CELL_KEYS).filter(is_suspect)
            ),
            _GRID_CELL_KEYS,
        )
        .select(
            "id",
            "time",
            "country",
            "latitude",
            "longitude",
            "rows_here",
            "rows_if_swapped",
        )
    )


def _grid_index(degrees: Column) -> Column:
    return floor(degrees / _GRID_CELL_DEGREES)


@job
def swapped_coordinates(
    spark: SparkSession, data_dir: str, min_ratio: float = 20
) -> DataFrame:
    """List the rows whose latitude and longitude were probably swapped, so they can be repaired."""
    return find_swapped_coordinates(read_raw_quakes(spark, data_dir), min_ratio)

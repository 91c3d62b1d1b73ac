"""Map expected earthquake rates by smoothing historical seismicity (Frankel, 1995).

Future earthquakes occur near past ones, but not necessarily in the same cells, so each cell's count
is smoothed with a Gaussian kernel. Smoothing operates on counts rather than individual events, so
the cost after the first aggregation is bounded by the grid size.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    cos,
    exp,
    explode,
    greatest,
    least,
    lit,
    radians,
    sequence,
)

from tremorlake.defaults import FIRST_YEAR, LAST_YEAR
from tremorlake.functions.geo import (
    EARTH_RADIUS_KM,
    distance_km,
    grid_cell_indices,
    to_cartesian_point,
    wrap_longitude_index,
)
from tremorlake.functions.times import within_years
from tremorlake.operators.joins import broadcast_if_small
from tremorlake.registry import job
from tremorlake.seismicity.events import read_events

# The kernel is truncated at this many standard deviations and renormalised to sum to one.
_KERNEL_RADIUS_SIGMAS = 3


def compute_smoothed_counts(
    events: DataFrame, km: float = 50, per_degree: int = 2
) -> DataFrame:
    """Return each cell centre's `latitude` and `longitude` with its smoothed `events` count.

    `km` is the standard deviation of the kernel. Smoothing preserves the total event count.
    """
    row, column = grid_cell_indices(per_degree)
    counts = events.groupBy(
        row.alias("source_row"), column.alias("source_column")
    ).count()
    weights = broadcast_if_small(_weights(events.sparkSession, km, per_degree))
    target_column = wrap_longitude_index(col("source_column") + col("east"), per_degree)
    return (
        counts.join(weights, "source_row")
        .groupBy("latitude", _cell_centre(target_column, per_degree).alias("longitude"))
        .agg(F.sum(col("count") * col("weight")).alias("events"))
    )


def _cell_centre(index: Column, per_degree: int) -> Column:
    return (index + 0.5) / per_degree


def _weights(spark: SparkSession, km: float, per_degree: int) -> DataFrame:
    """Compute the kernel `weight` per `source_row`, target `latitude` and column offset `east`."""
    radius_km = _KERNEL_RADIUS_SIGMAS * km
    max_column_offset = 180 * per_degree
    row_radius = math.ceil(math.degrees(radius_km / EARTH_RADIUS_KM) * per_degree)
    row = col("source_row")
    source_lat = _cell_centre(row, per_degree)
    target_lat = col("latitude")
    # Cells narrow towards the poles, where a path across the pole is shorter than along a parallel.
    min_cos_lat = cos(radians(greatest(F.abs(source_lat), F.abs(target_lat))))
    column_radius = least(
        ceil(math.pi / 2 * row_radius / min_cos_lat), lit(max_column_offset)
    )
    distance = distance_km(
        to_cartesian_point(source_lat, lit(0)),
        to_cartesian_point(target_lat, col("east") / per_degree),
    )
    weight = exp(-F.pow(col("km") / km, 2) / 2) * cos(radians(target_lat))
    return (
        spark.range(-90 * per_degree, 90 * per_degree)
        .toDF("source_row")
        .withColumn("target_row", explode(sequence(row - row_radius, row + row_radius)))
        .withColumn("latitude", _cell_centre(col("target_row"), per_degree))
        .filter(F.abs(target_lat) < 90)
        .withColumn("east", explode(sequence(-column_radius, column_radius - 1)))
        .withColumn("km", distance)
        .filter(col("km") <= radius_km)
        .withColumn("weight", weight / F.sum(weight).over(Window.partitionBy(row)))
        .select(row, target_lat, "east", "weight")
    )


@job
def smoothed_rate_map(
    spark: SparkSession,
    data_dir: str,
    min_mag: float = 4.5,
    km: float = 50,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Estimate the annual rate of earthquakes at or above `min_mag` for each half-degree cell."""
    events = read_events(spark, data_dir, extra=["time", "latitude", "longitude"])
    is_eligible = (col("mag") >= min_mag) & within_years(
        col("time"), first_year, last_year
    )
    annual_rate = col("events") / (last_year - first_year + 1)
    smoothed_counts = compute_smoothed_counts(events.filter(is_eligible), km)
    return smoothed_counts.select(
        "latitude", "longitude", annual_rate.alias("events_per_year")
    )

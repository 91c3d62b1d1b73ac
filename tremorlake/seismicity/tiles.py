"""Partition the globe into tiles, and skewed tiles into time slices, each sized for one task.

Each row has several relevant timestamps: its event time, and that time plus each delay. A skewed
tile is split into slices with roughly equal numbers of these timestamps. Slices are numbered in
descending order, ending at 1. Timestamps after the tile's last event fall in slice 0, which needs
no processing.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    cos,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    xxhash64,
)

ROWS_PER_SLICE = 300_000

_TILE_DEGREES = 6
_BANDS = 180 // _TILE_DEGREES
_SECTORS = 360 // _TILE_DEGREES
_SAMPLES_PER_SLICE = 1000

# A hash of the id breaks ties, so even equal timestamps can be split across slices. Subtracting
# this offset from event tiebreakers sorts events before any delay that expires at the same time.
_TIEBREAKER_RANGE = 2**32

SliceBoundaries = Mapping[int, np.ndarray]


def replicate_to_tiles(
    df: DataFrame, lat_margin: Column, lon_margin: Column
) -> DataFrame:
    """Replicate each row to every `tile` within the margins (degrees); `is_home` marks its own."""
    latitude = col("latitude")
    longitude = col("longitude")
    band = col("band")
    sector_count = ceil(_SECTORS * cos(radians((band + 0.5) * _TILE_DEGREES - 90)))

    def to_band(degrees: Column) -> Column:
        index = floor((degrees + 90) / _TILE_DEGREES)
        return least(greatest(index, lit(0)), lit(_BANDS - 1))

    def to_sector(degrees: Column) -> Column:
        return floor((degrees + 180) / 360 * sector_count)

    bands = sequence(to_band(latitude - lat_margin), to_band(latitude + lat_margin))
    first_sector = to_sector(longitude - lon_margin)
    last_sector = least(
        to_sector(longitude + lon_margin), first_sector + sector_count - 1
    )
    sector = pmod("sector", sector_count)
    home_sector = pmod(to_sector(longitude), sector_count)
    return (
        df.withColumn("band", explode(bands))
        .withColumn("sector", explode(sequence(first_sector, last_sector)))
        .withColumn("tile", band * _SECTORS + sector)
        .withColumn("is_home", (band == to_band(latitude)) & (sector == home_sector))
        .drop("band", "sector")
    )


def estimate_slice_boundaries(
    tiled_df: DataFrame, delays: Sequence[int], slice_rows: int
) -> SliceBoundaries:
    """Return each slice's end time and tiebreaker for tiles with more than `slice_rows` rows.

    Boundaries are estimated from a sample, which affects only load balancing.
    """
    tile_stats = tiled_df.groupBy("tile").agg(
        count("*").alias("rows"), F.max("t").alias("end")
    )
    end_times = dict(
        tile_stats.filter(col("rows") > slice_rows).select("tile", "end").collect()
    )
    if not end_times:
        return {}
    sample_step = max(slice_rows // _SAMPLES_PER_SLICE, 1)
    delayed_times = array(*(col("t") + delay for delay in delays))
    row_number = F.row_number().over(Window.partitionBy("tile").orderBy("time", "turn"))
    sample = tiled_df.filter(
        col("tile").isin(*end_times) & (xxhash64("id") % sample_step == 0)
    )
    tiebreaker = F.hash("id").cast("long")
    sampled_boundaries = (
        sample.select(
            "tile", explode(delayed_times).alias("time"), tiebreaker.alias("turn")
        )
        .union(sample.select("tile", "t", tiebreaker - _TIEBREAKER_RANGE))
        .withColumn("number", row_number)
        .filter(col("number") % (slice_rows // sample_step) == 0)
    )
    boundaries = {tile: [(end, _TIEBREAKER_RANGE)] for tile, end in end_times.items()}
    for boundary in sampled_boundaries.collect():
        if boundary.time <= end_times[boundary.tile]:
            boundaries[boundary.tile].append((boundary.time, boundary.turn))
    return {
        tile: np.array(sorted(tile_boundaries)).T
        for tile, tile_boundaries in boundaries.items()
    }


def with_slices(
    skewed_df: DataFrame, delays: Sequence[int], boundaries: SliceBoundaries
) -> DataFrame:
    """Add the slice of each row's event time (`happens`) and of each delayed time (`passes`)."""

    @arrow_udf("array<int>")
    def assign_slices(tile: pa.Array, t: pa.Array, tiebreaker: pa.Array) -> pa.Array:
        tiles = tile.to_numpy()
        times = np.add.outer(t.to_numpy(), [0, *delays])
        tiebreakers = np.add.outer(
            tiebreaker.to_numpy(), [-_TIEBREAKER_RANGE] + [0] * len(delays)
        )
        slices = np.empty(times.shape, np.int32)
        for tile_id in np.unique(tiles):
            in_tile = tiles == tile_id
            slices[in_tile] = _count_remaining_boundaries(
                *boundaries[tile_id], times[in_tile], tiebreakers[in_tile]
            )
        offsets = np.arange(0, slices.size + 1, len(delays) + 1)
        return pa.ListArray.from_arrays(offsets, slices.ravel())

    sliced_df = skewed_df.withColumn("slices", assign_slices("tile", "t", F.hash("id")))
    delay_slices = F.slice("slices", 2, len(delays))
    return sliced_df.withColumns(
        {"happens": col("slices")[0], "passes": delay_slices}
    ).drop("slices")


def _count_remaining_boundaries(
    boundary_times: np.ndarray,
    boundary_tiebreakers: np.ndarray,
    times: np.ndarray,
    tiebreakers: np.ndarray,
) -> np.ndarray:
    """Count the boundaries at or after each (time, tiebreaker) pair."""

    # Unlike the timestamp, its rank among the boundaries fits in one integer with the tiebreaker.
    def to_sort_key(time: np.ndarray, tiebreaker: np.ndarray) -> np.ndarray:
        rank = boundary_times.searchsorted(time, "left") + boundary_times.searchsorted(
            time, "right"
        )
        return rank * 4 * _TIEBREAKER_RANGE + tiebreaker

    return len(boundary_times) - to_sort_key(
        boundary_times, boundary_tiebreakers
    ).searchsorted(to_sort_key(times, tiebreakers))

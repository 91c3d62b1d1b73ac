"""Aggregate the smaller neighbouring events of many shocks without materialising the pairs.

A search is a shock with a time window from `start` to `end`. Spark replicates it to every grid cell
it overlaps and splits skewed cells into blocks. Within a block, events are processed by bounding
box: a box is aggregated once for all searches that fully contain it, and is bisected only for the
searches that partially overlap it.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from tremorlake.functions.geo import SPACE_AXES, arc_to_chord_km, sum_of_squares
from tremorlake.operators.blocks import (
    BLOCK_COLUMN,
    find_group_boundaries,
    map_group_batches,
    replicate_into_blocks,
)
from tremorlake.operators.grid import Grid, around

# Up to this many comparisons, brute force is cheaper than bisecting a box.
DIRECT_COMPARISONS = 30_000

_POINT_COLUMNS = ["mag", "t", *SPACE_AXES]
_NUMERIC_COLUMNS = [*_POINT_COLUMNS, "start", "end", "is_search"]
_SEARCH_TYPES = {"id": "string", "mag": "double", "t": "long", "start": "long"}


class Match(NamedTuple):
    """Search indices, a box of events, and a boolean mask of matches with one row per search.

    If every search matches the whole box, the mask is a single row shared by all of them.
    """

    searches: np.ndarray
    box: np.ndarray
    finds: np.ndarray


SummaryFunction = Callable[[np.ndarray, Iterable[Match]], dict[str, np.ndarray]]


def summarise_neighbours(
    searches: DataFrame,
    events: DataFrame,
    radius_km: float,
    window_micros: int,
    summary: SummaryFunction,
    summary_schema: str,
    direct: int = DIRECT_COMPARISONS,
) -> DataFrame:
    """Partially aggregate the smaller `events` within `radius_km` and each search's time window.

    `window_micros` is the typical window length. `summary` takes a record array of searches and
    their matches, whose `searches` index into that array, and returns the `summary_schema` columns.
    The output has one row per search and block, starting with its `id`, `mag`, `t` and `start`.
    """
    reach = arc_to_chord_km(radius_km)
    point = struct(*_POINT_COLUMNS)
    grid = Grid(4 * reach, 4 * window_micros)
    replicated_searches = grid.cover(
        searches.select(
            "id", *_POINT_COLUMNS, "start", "end", lit(True).alias("is_search")
        ),
        around(point, reach, col("start"), col("end")),
    )
    # Events are unioned with the searches, so they need placeholder window columns.
    indexed_events = events.select("id", *_POINT_COLUMNS).withColumns(
        {
            "start": lit(0),
            "end": lit(0),
            "is_search": lit(False),
            "cell": grid.cell(point),
        }
    )
    search_schema = ", ".join(map(" ".join, _SEARCH_TYPES.items()))
    blocks = replicate_into_blocks(
        replicated_searches.unionByName(indexed_events),
        "cell",
        col("is_search"),
        spread_by="id",
    )
    return map_group_batches(
        blocks.withColumn("id", when(col("is_search"), col("id"))),
        ["cell", BLOCK_COLUMN],
        partial(_summarise_blocks, reach=reach, direct=direct, summary=summary),
        f"{search_schema}, {summary_schema}",
    )


def _summarise_blocks(
    batch: pa.RecordBatch, reach: float, direct: int, summary: SummaryFunction
) -> Iterator[pa.RecordBatch]:
    """Aggregate each search's matches within its block. `batch` must contain complete blocks."""
    rows = np.asarray(
        np.rec.fromarrays(
            batch.select(_NUMERIC_COLUMNS).columns, names=_NUMERIC_COLUMNS
        )
    )
    is_search = rows["is_search"]
    block_starts = find_group_boundaries(batch, ["cell", BLOCK_COLUMN])
    searches = rows[is_search]
    search_offsets = is_search.cumsum()[block_starts - 1]
    blocks = zip(
        np.split(np.arange(len(searches)), search_offsets),
        np.split(rows[~is_search], block_starts - search_offsets),
    )
    aggregates = summary(searches, _iter_matches(searches, list(blocks), reach, direct))
    search_batch = batch.filter(batch["is_search"])
    yield pa.record_batch(
        {name: search_batch[name] for name in _SEARCH_TYPES} | aggregates
    )


def _iter_matches(
    searches: np.ndarray,
    pending: list[tuple[np.ndarray, np.ndarray]],
    reach: float,
    direct: int,
) -> Iterator[Match]:
    """Yield matches by draining `pending`, a stack of (indices into `searches`, box) pairs."""
    while pending:
        indices, box = pending.pop()
        if not len(indices) or not len(box):
            continue
        if len(indices) * len(box) <= direct:
            yield Match(indices, box, _is_match(searches[indices, None], box, reach))
            continue
        # Bisect on the first axis where the box exceeds a search's bounds; if none, match it all.
        is_active, exceeds_by_axis = _compare_with_bounds(
            searches.take(indices), box, reach
        )
        for axis, needs_split in exceeds_by_axis.items():
            if (is_active & needs_split).any():
                pending += [
                    (indices[is_active & needs_split], half)
                    for half in _bisect_box(box, axis)
                ]
            is_active &= ~needs_split
        if is_active.any():
            yield Match(indices[is_active], box, np.ones((1, len(box)), bool))


def _is_match(search: np.ndarray, event: np.ndarray, reach: float) -> np.ndarray:
    is_near = (
        sum_of_squares(*(search[axis] - event[axis] for axis in SPACE_AXES)) <= reach**2
    )
    in_window = (search["start"] <= event["t"]) & (event["t"] <= search["end"])
    return is_near & in_window & (event["mag"] < search["mag"])


def _compare_with_bounds(
    searches: np.ndarray, box: np.ndarray, reach: float
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return masks of searches that overlap `box` and, per axis, those whose bounds it exceeds."""
    low = {name: box[name].min() for name in _POINT_COLUMNS}
    high = {name: box[name].max() for name in _POINT_COLUMNS}
    # Signed distance from each shock to both faces on each axis; negative on a face's inner side.
    face_distances = [
        (low[axis] - searches[axis], searches[axis] - high[axis]) for axis in SPACE_AXES
    ]
    min_squared_chord = sum_of_squares(*np.max(face_distances, axis=1, initial=0))
    max_squared_chord = sum_of_squares(*np.min(face_distances, axis=1))
    start = searches["start"]
    end = searches["end"]
    mag = searches["mag"]

    overlaps = (
        (low["mag"] < mag)
        & (min_squared_chord <= reach**2)
        & (low["t"] <= end)
        & (start <= high["t"])
    )
    widest_axis = max(SPACE_AXES, key=lambda axis: high[axis] - low[axis])
    return overlaps, {
        "mag": high["mag"] >= mag,
        "t": (low["t"] < start) | (end < high["t"]),
        widest_axis: max_squared_chord > reach**2,
    }


def _bisect_box(box: np.ndarray, axis: str) -> tuple[np.ndarray, np.ndarray]:
    """Split a box at the midpoint of `axis`, always separating the minimum from the maximum."""
    values = box[axis]
    min_value, max_value = values.min(), values.max()
    is_upper = (values > min_value + (max_value - min_value) / 2) | (
        values == max_value
    )
    return box.compress(~is_upper), box.compress(is_upper)

"""Find each earthquake's precedent: the latest earlier one nearby that was at least as strong.

Within a box of events, a sparse table of range maxima gives the latest candidate by time and
magnitude, ignoring distance. If it is in range, the box is resolved; otherwise the box is bisected.
Only boxes on a search's boundary are split, which avoids pairwise comparison of a swarm's events.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, min_by, struct

from tremorlake.functions.geo import SPACE_AXES, arc_to_chord_km, sum_of_squares
from tremorlake.functions.times import DAY, from_epoch_micros
from tremorlake.operators.blocks import (
    BLOCK_COLUMN,
    find_group_boundaries,
    map_group_batches,
    replicate_into_blocks,
)
from tremorlake.operators.grid import Grid, around
from tremorlake.registry import job
from tremorlake.scratch import checkpointed, counted
from tremorlake.seismicity.events import read_events

# Above this catalogue size, most events have a precedent in the same month.
DENSE_CATALOGUE_THRESHOLD = 5_000_000
SHARD_ROWS = (50_000, 500_000)
DIRECT_COMPARISONS = 20_000

_NUMERIC_COLUMNS = ["t", "mag", *SPACE_AXES]
_MATCH_SCHEMA = "id string, previous_id string, previous_mag double, previous_t long"


def find_precedents(
    events: DataFrame, km: float = 100, dense_from: int = DENSE_CATALOGUE_THRESHOLD
) -> DataFrame:
    """Join each event to the latest earlier one within `km` of equal or greater magnitude.

    Ties are broken by highest magnitude, then lowest id. Precedent columns are null if unmatched.
    """
    events, event_count = counted(events.select("id", *_NUMERIC_COLUMNS))
    reach = arc_to_chord_km(km)
    if event_count < dense_from:
        matches = _search(events, events, Grid(6 * reach), reach)
    else:
        # Only the few events with no match in their 30-day bucket need a full-history search.
        recent_matches = checkpointed(
            _search(events, events, Grid(6 * reach, 30 * DAY), reach)
        )
        unmatched_events = checkpointed(events.join(recent_matches, "id", "anti"))
        matches = recent_matches.union(
            _search(unmatched_events, events, Grid(6 * reach), reach)
        )
    return events.join(matches, "id", "left").select(
        "id",
        from_epoch_micros(col("t")).alias("time"),
        "mag",
        "previous_id",
        "previous_mag",
        ((col("t") - col("previous_t")) / DAY).alias("days_since"),
    )


def _search(
    searches: DataFrame, events: DataFrame, grid: Grid, reach: float
) -> DataFrame:
    """Return each search's precedent, if any, among `events` in the same `grid` time bucket."""
    point, t = struct("t", *SPACE_AXES), col("t")
    replicated_searches = grid.cover(searches, around(point, reach, t, t)).withColumn(
        "is_search", lit(True)
    )
    indexed_events = events.withColumns(
        {"cell": grid.cell(point), "is_search": lit(False)}
    )
    blocks = replicate_into_blocks(
        replicated_searches.unionByName(indexed_events),
        "cell",
        col("is_search"),
        "id",
        SHARD_ROWS,
    )
    search_fn = partial(_search_blocks, reach=reach, direct=DIRECT_COMPARISONS)
    sort_order = ["t", "mag", desc("id")]
    candidates = map_group_batches(
        blocks, ["cell", BLOCK_COLUMN], search_fn, _MATCH_SCHEMA, sort_order
    )
    precedent = struct("previous_id", "previous_mag", "previous_t")
    best_match = min_by(
        precedent, struct(-col("previous_t"), -col("previous_mag"), "previous_id")
    )
    return candidates.groupBy("id").agg(best_match.alias("best")).select("id", "best.*")


def _search_blocks(
    batch: pa.RecordBatch, reach: float, direct: int
) -> Iterator[pa.RecordBatch]:
    """Find precedents in complete blocks, sorted so that better candidates have higher indices."""
    rows = np.asarray(
        np.rec.fromarrays(
            batch.select(_NUMERIC_COLUMNS).columns, names=_NUMERIC_COLUMNS
        )
    )
    is_search = np.asarray(batch["is_search"])
    best_indices = np.full(len(batch), -1)
    blocks = np.split(
        np.arange(len(batch)), find_group_boundaries(batch, ["cell", BLOCK_COLUMN])
    )
    pending = [(block[is_search[block]], block[~is_search[block]]) for block in blocks]
    while pending:
        search_indices, event_indices = pending.pop()
        searches, events = rows[search_indices], rows[event_indices]
        if len(search_indices) * len(event_indices) <= direct:
            searches = searches[:, None]
            is_match = (events["t"] < searches["t"]) & (
                events["mag"] >= searches["mag"]
            )
            is_match &= _is_near(searches, events, reach)
            best_indices[search_indices] = np.maximum(
                best_indices[search_indices],
                np.where(is_match, event_indices, -1).max(axis=1, initial=-1),
            )
            continue

        bounds = {axis: (events[axis].min(), events[axis].max()) for axis in SPACE_AXES}
        closest_points = {
            axis: np.clip(searches[axis], *bounds[axis]) for axis in SPACE_AXES
        }
        candidate_indices = np.append(event_indices, -1)[
            _find_precedent_indices(searches, events)
        ]
        can_improve = (candidate_indices > best_indices[search_indices]) & _is_near(
            searches, closest_points, reach
        )
        is_resolved = can_improve & _is_near(searches, rows[candidate_indices], reach)
        best_indices[search_indices[is_resolved]] = candidate_indices[is_resolved]
        axis = max(bounds, key=lambda name: bounds[name][1] - bounds[name][0])
        is_upper = events[axis] - bounds[axis][0] > bounds[axis][1] - events[axis]
        pending += [
            (search_indices[can_improve & ~is_resolved], event_indices[half])
            for half in (is_upper, ~is_upper)
        ]

    precedents = batch.select(["id", "mag", "t"]).take(best_indices[best_indices >= 0])
    prefixed = precedents.rename_columns(
        [f"previous_{name}" for name in precedents.column_names]
    )
    yield prefixed.add_column(0, "id", batch["id"].filter(best_indices >= 0))


def _is_near(
    a: np.ndarray, b: np.ndarray | dict[str, np.ndarray], reach: float
) -> np.ndarray:
    return sum_of_squares(*(a[axis] - b[axis] for axis in SPACE_AXES)) <= reach * reach


def _find_precedent_indices(searches: np.ndarray, events: np.ndarray) -> np.ndarray:
    """Return the index of the latest earlier event at least as strong as each search, or -1.

    `events` must be sorted by time.
    """
    sparse_table = [events["mag"]]
    while 2 ** len(sparse_table) <= len(events):
        half_width = 2 ** (len(sparse_table) - 1)
        sparse_table.append(
            np.maximum(sparse_table[-1][:-half_width], sparse_table[-1][half_width:])
        )
    ends = events["t"].searchsorted(searches["t"])
    for level in reversed(range(len(sparse_table))):
        starts = ends - 2**level
        all_weaker = (starts >= 0) & (
            sparse_table[level][np.maximum(starts, 0)] < searches["mag"]
        )
        ends = np.where(all_weaker, starts, ends)
    return ends - 1


@job
def strongest_since(spark: SparkSession, data_dir: str, km: float = 100) -> DataFrame:
    """For each earthquake, find the latest earlier one within 100 km that was at least as strong."""
    return find_precedents(read_events(spark, data_dir), km)

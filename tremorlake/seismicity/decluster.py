"""Catalogue declustering into mainshocks and aftershocks (Gardner and Knopoff, 1974).

Events are processed in priority order, strongest first. An event that is still unassigned when
processed is a mainshock. It is assigned the lower-priority events inside a space-time window that
grows with its magnitude.

The algorithm is sequential only among neighbours, so each space-time tile runs it independently.
Events that depend on another tile stay pending, as do the weak events of a skewed tile. A join then
resolves the pending events that match the new mainshocks. The rest go into the next pass, on tiles
resized for their count and windows, so the number of tasks scales with the data. Events are only
joined to mainshocks, which are spaced apart, so a dense swarm causes no quadratic join explosion.
No event is joined to the same mainshock twice.
"""

import logging
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    coalesce,
    col,
    count_if,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
    year,
)

from tremorlake.functions.geo import SPACE_AXES, arc_to_chord_km_col, squared_chord
from tremorlake.functions.times import DAY, from_epoch_micros
from tremorlake.operators.grid import Grid, around
from tremorlake.operators.grouping import top_per_group
from tremorlake.operators.joins import broadcast_if_small, sharded_join
from tremorlake.registry import job
from tremorlake.scratch import Workspace, measured
from tremorlake.seismicity.events import read_events

log = logging.getLogger(__name__)

# Target average number of events per tile, and the approximate maximum a tile processes per pass.
EVENTS_PER_TILE = 2_000
MAX_CANDIDATES_PER_TILE = 100_000

# Minimum tile width in km, and minimum tile width and duration in average windows.
_MIN_TILE_KM = 50
_WINDOWS_PER_TILE = 4
# Time boundaries cost extra passes, so only tiles narrower than this are partitioned by time.
_SPATIAL_ONLY_TILE_KM = 500
_CUTOFF_SAMPLES = 16
# Windows are indexed on the fine grid. No real event exceeds magnitude 10, but the window of a
# placeholder such as 99 covers the whole globe indefinitely. Such windows use the coarse grid.
_FINE_GRID = Grid(km=100, micros=45 * DAY)
_COARSE_GRID = Grid(km=2000)
_MAX_PLAUSIBLE_MAG = 10


def window_km(mag: Column) -> Column:
    """Return the radius of a mainshock's window in km."""
    return F.pow(lit(10), 0.1238 * mag + 0.983)


def window_days(mag: Column) -> Column:
    """Return the duration of a mainshock's window in days."""
    return F.pow(
        lit(10), when(mag < 6.5, 0.5409 * mag - 0.547).otherwise(0.032 * mag + 2.7389)
    )


def decluster(
    events: DataFrame,
    events_per_tile: int = EVENTS_PER_TILE,
    turns_per_tile: int = MAX_CANDIDATES_PER_TILE,
) -> DataFrame:
    """Return each event's `mainshock_id` and `is_mainshock` flag. Mainshocks get their own id."""
    return _decluster_in_passes(events, events_per_tile, turns_per_tile).drop("t")


def count_yearly_mainshocks(events: DataFrame) -> DataFrame:
    """Count `events` and `mainshocks` per year and compute the `aftershock_share`."""
    return (
        _decluster_in_passes(events, EVENTS_PER_TILE, MAX_CANDIDATES_PER_TILE)
        .groupBy(year(from_epoch_micros(col("t"))).alias("year"))
        .agg(F.count("*").alias("events"), count_if("is_mainshock").alias("mainshocks"))
        .withColumn("aftershock_share", 1 - col("mainshocks") / col("events"))
        .orderBy("year")
    )


def _decluster_in_passes(
    events: DataFrame, events_per_tile: int, turns_per_tile: int
) -> DataFrame:
    """Decluster iteratively, returning `id`, `t`, `mainshock_id` and `is_mainshock` per event."""
    events, max_time, stats = measured(
        events, F.max("t"), _pending_event_stats(lit(True))
    )
    grids = [_COARSE_GRID, _FINE_GRID] if stats.has_unreal_mags else [_FINE_GRID]
    # Cap windows just after the last event to avoid overflow.
    duration = least(window_days(col("mag")) * DAY, lit(max_time) - col("t") + DAY)
    events = events.withColumns(
        {
            "reach": arc_to_chord_km_col(window_km(col("mag"))),
            "until": col("t") + floor(duration),
        }
    )

    is_pending = isnull("mainshock_id")
    is_mainshock = col("id") == col("mainshock_id")
    pending = events
    resolved_by_tile = []
    resolved_by_join = []
    for pass_index in count():
        tile_grid = _choose_tile_grid(stats, events_per_tile, pass_index)
        log.info(
            "Pass %d plays %d events on %s", pass_index + 1, stats.events, tile_grid
        )
        max_candidates = turns_per_tile if stats.events > turns_per_tile else None
        tile_results, num_pending = measured(
            _decluster_tiles(pending, tile_grid, max_candidates), count_if(is_pending)
        )
        resolved_by_tile.append(
            tile_results.filter(~is_pending).withColumn("pass", lit(pass_index))
        )
        if not num_pending:
            break
        pending = tile_results.filter(is_pending).select(*events.columns)
        matches = _match_to_mainshocks(
            pending, tile_results.filter(is_mainshock), grids
        )
        joined, stats = Workspace(events.sparkSession).measured(
            pending.join(matches, "id", "left"), _pending_event_stats(isnull("claim"))
        )
        resolved_by_join.append(
            joined.filter(isnotnull("claim")).withColumn("pass", lit(pass_index))
        )
        pending = joined.filter(isnull("claim")).select(*events.columns)
        if not stats.events:
            break

    results = reduce(DataFrame.union, resolved_by_tile)
    if resolved_by_join:
        aftershocks = reduce(DataFrame.union, resolved_by_join)
        if pass_index:
            aftershocks = _reassign_aftershocks(
                aftershocks, results.filter(is_mainshock & (col("pass") > 0)), grids
            )
        assigned = aftershocks.withColumn("mainshock_id", col("claim.id"))
        results = results.unionByName(assigned.drop("claim"))
    return results.select("id", "t", "mainshock_id", is_mainshock.alias("is_mainshock"))


def _pending_event_stats(is_pending: Column) -> Column:
    """Aggregate the statistics that `_choose_tile_grid` needs about the pending events."""
    mag = when(is_pending, col("mag"))
    cell = when(is_pending, _FINE_GRID.cell(struct("t", *SPACE_AXES)))
    return struct(
        F.count(mag).alias("events"),
        approx_count_distinct(cell, 0.2).alias("cells"),
        avg(window_km(mag)).alias("km"),
        avg(window_days(mag)).alias("days"),
        (F.max(mag) > _MAX_PLAUSIBLE_MAG).alias("has_unreal_mags"),
    )


def _choose_tile_grid(stats: Row, events_per_tile: int, pass_index: int) -> Grid:
    """Choose a grid whose occupied tiles hold about `events_per_tile` pending events each."""
    if stats.has_unreal_mags or not stats.events:
        km, micros = _COARSE_GRID.km, None
    else:
        scale = (events_per_tile * stats.cells / stats.events) ** (1 / 3)
        km = max(scale * _FINE_GRID.km, _WINDOWS_PER_TILE * 2 * stats.km, _MIN_TILE_KM)
        time_scale = scale**3 * (_FINE_GRID.km / km) ** 2
        micros = max(
            time_scale * _FINE_GRID.micros, _WINDOWS_PER_TILE * stats.days * DAY, 1
        )
    # Grow tiles slightly each pass so their boundaries move even if the statistics do not change.
    growth = 1 + pass_index / 20
    return Grid(
        km * growth, round(micros * growth) if km < _SPATIAL_ONLY_TILE_KM else None
    )


def _reassign_aftershocks(
    aftershocks: DataFrame, mainshocks: DataFrame, grids: list[Grid]
) -> DataFrame:
    """Reassign `aftershocks` to higher-priority mainshocks found in a later pass."""
    mainshock, event = col("main"), col("event")
    candidates = aftershocks
    if grids == [_FINE_GRID]:
        windows = _windows(mainshocks, _FINE_GRID)
        best_per_cell = windows.groupBy("cell").agg(
            F.min(_priority_key(mainshock)).alias("turn")
        )
        with_cell = aftershocks.withColumn(
            "cell", _FINE_GRID.cell(struct("t", *SPACE_AXES))
        )
        candidates = with_cell.join(broadcast_if_small(best_per_cell), "cell").filter(
            "turn < claim"
        )
    is_better = (mainshock["pass"] > event["pass"]) & (
        _priority_key(mainshock) < event["claim"]
    )
    better_matches = _match_to_mainshocks(
        candidates, mainshocks, grids, is_better
    ).toDF("id", "better")
    reassigned = aftershocks.join(better_matches, "id", "left").withColumn(
        "claim", coalesce("better", "claim")
    )
    return reassigned.drop("better")


def _priority_key(event: Column) -> Column:
    negated_mag = (-event["mag"]).alias("weakness")
    return struct(negated_mag, event["t"].alias("t"), event["id"].alias("id"))


def _windows(mainshocks: DataFrame, grid: Grid) -> DataFrame:
    """Explode each mainshock (`main`) indexed on `grid` into a row per `cell` its window covers."""
    mainshock = col("main")
    grid_mainshocks = mainshocks.filter(
        (col("mag") > _MAX_PLAUSIBLE_MAG) == (grid == _COARSE_GRID)
    )
    window = around(mainshock, mainshock["reach"], mainshock["t"], mainshock["until"])
    return grid.cover(grid_mainshocks.select(struct("*").alias("main")), window)


def _match_to_mainshocks(
    events: DataFrame,
    mainshocks: DataFrame,
    grids: list[Grid],
    extra_condition: Column | bool = True,
) -> DataFrame:
    """Return each matched event's `id` and, as `claim`, the priority key of its best mainshock.

    `extra_condition` is an additional predicate on the `main` and `event` columns.
    """
    mainshock, event = col("main"), col("event")

    def join_on_cell(grid: Grid) -> DataFrame:
        with_cell = events.select(struct("*").alias("event")).withColumn(
            "cell", grid.cell(event)
        )
        return sharded_join(
            _windows(mainshocks, grid), with_cell, ["cell"], spread_by="event.id"
        )

    in_radius = (
        squared_chord(event, mainshock) <= mainshock["reach"] * mainshock["reach"]
    )
    in_window = event["t"].between(mainshock["t"], mainshock["until"]) & in_radius
    return (
        reduce(DataFrame.union, map(join_on_cell, grids))
        .filter(
            lit(extra_condition)
            & in_window
            & (_priority_key(mainshock) < _priority_key(event))
        )
        .groupBy("event.id")
        .agg(F.min(_priority_key(mainshock)).alias("claim"))
    )


def _decluster_tiles(
    events: DataFrame, tile_grid: Grid, max_candidates: int | None
) -> DataFrame:
    """Add `mainshock_id`, which is null for events that cannot be resolved in their home tile."""
    event = col("event")
    window = around(event, event["reach"], event["t"], event["until"])
    replicas = tile_grid.cover(
        events.select(struct("*").alias("event")), window, "tile"
    )
    replicas = replicas.withColumn("at_home", col("tile") == tile_grid.cell(event))
    is_deferred = lit(False)
    if max_candidates:
        replicas = replicas.join(
            broadcast_if_small(_estimate_priority_cutoffs(replicas, max_candidates)),
            "tile",
            "left",
        )
        is_deferred = isnotnull("last_turn") & (_priority_key(event) > col("last_turn"))

    deferred = replicas.filter(is_deferred & col("at_home"))
    deferred = deferred.select(
        "event.*", lit(None).cast("string").alias("mainshock_id")
    )
    candidates = replicas.filter(~is_deferred).select("tile", "at_home", "event.*")
    return (
        candidates.groupBy("tile")
        .applyInArrow(_decluster_single_tile, deferred.schema)
        .union(deferred)
    )


def _estimate_priority_cutoffs(replicas: DataFrame, max_candidates: int) -> DataFrame:
    """Estimate the priority key at rank `max_candidates` in each skewed tile.

    The cutoff comes from a sample. It affects which pass processes an event, but not the result.
    """
    sample = replicas.sample(min(_CUTOFF_SAMPLES / max_candidates, 1.0), seed=0)
    priorities = sample.select("tile", _priority_key(col("event")).alias("last_turn"))
    top_priorities = top_per_group(priorities, ["tile"], ["last_turn"], _CUTOFF_SAMPLES)
    return top_priorities.filter(col("position") == _CUTOFF_SAMPLES).drop("position")


def _decluster_single_tile(tile: pa.Table) -> pa.Table:
    """Decluster one tile. Events replicated from other tiles may already be assigned there."""
    tile = tile.sort_by([("t", "ascending"), ("id", "ascending")])
    t, window_end, mag, radius, is_home = (
        tile[name].to_numpy() for name in ("t", "until", "mag", "reach", "at_home")
    )
    positions = np.array([tile[axis].to_numpy() for axis in SPACE_AXES])
    windows = list(
        map(
            slice,
            t.searchsorted(t).tolist(),
            t.searchsorted(window_end, "right").tolist(),
        )
    )
    # A confirmed mainshock's window assigns an event; a possible mainshock's makes it uncertain.
    is_unassigned = np.ones(len(tile), bool)
    is_uncertain = ~is_home
    mainshock_indices = np.full(len(tile), -1)

    for index in np.argsort(-mag, kind="stable").tolist():
        if not is_unassigned[index]:
            continue
        window = windows[index]
        sq_diffs = np.square(positions[:, window] - positions[:, index, None])
        in_radius = (
            sq_diffs[0] + sq_diffs[1] + sq_diffs[2] <= radius[index] * radius[index]
        )
        if is_uncertain[index]:
            is_uncertain[window] |= in_radius
        else:
            mainshock_indices[window][
                in_radius & is_unassigned[window] & ~is_uncertain[window]
            ] = index
            is_unassigned[window] &= ~in_radius

    mainshock_ids = tile["id"].take(
        pa.array(mainshock_indices, mask=mainshock_indices < 0)
    )
    results = tile.drop_columns(["tile", "at_home"]).append_column(
        "mainshock_id", mainshock_ids
    )
    return results.filter(is_home)


@job
def decluster_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate mainshocks from aftershocks so that trend analyses can count independent events."""
    return decluster(read_events(spark, data_dir))


@job
def mainshocks_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count independent earthquakes per year so that aftershocks do not inflate the trend."""
    return count_yearly_mainshocks(read_events(spark, data_dir))

"""Swarm detection: sessionize events per one-degree grid cell with a six-hour inactivity gap.

Spark's session windows emit a session only after the watermark closes it, and would hold all
its ids in one state row, so sessions are stored in a table instead. Time is bucketed into slots
as long as the gap, so all events in a slot belong to one session. Each micro-batch merges its
slots with the stored sessions of the same cells, and counts only the ids missing from the largest
stored session in each merge.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    floor,
    isnotnull,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import IntegerType

from tremorlake.functions.geo import has_valid_position
from tremorlake.functions.numbers import floor_div
from tremorlake.functions.times import HOUR, epoch_micros, from_epoch_micros
from tremorlake.operators.joins import broadcast_if_small
from tremorlake.registry import job
from tremorlake.schema import NUMBER, TEXT, LONG, struct_of
from tremorlake.scratch import checkpointed
from tremorlake.sources.store import Store
from tremorlake.sources.updates import stream_messages
from tremorlake.sources.versioned_table import REMOVED_COLUMN, VersionedTable
from tremorlake.streaming.runner import (
    run_until_caught_up,
    create_foreach_batch_sink,
    filter_on_time_reports,
)

SESSION_GAP = 6 * HOUR

_CELL_KEYS = ["lat_cell", "lon_cell"]
_SESSION_KEYS = [*_CELL_KEYS, "start"]
# `first` and `last` are epoch microseconds.
_INTERVAL_COLUMN_TYPES = dict.fromkeys(_CELL_KEYS, IntegerType()) | {
    "first": LONG,
    "last": LONG,
    "max_mag": NUMBER,
}


def detect_swarms(store: Store, messages: DataFrame, min_events: int = 3) -> DataFrame:
    """Maintain sessions per cell; return those with at least `min_events` ids, open or closed."""
    sightings = VersionedTable(
        store,
        "swarm_sightings",
        struct_of(**_INTERVAL_COLUMN_TYPES, slot=LONG, id=TEXT),
        cluster_by="slot",
    )
    sessions = VersionedTable(
        store,
        "swarm_sessions",
        struct_of(**_INTERVAL_COLUMN_TYPES, events=LONG),
        key=[*_CELL_KEYS, "first"],
    )
    reports = (
        filter_on_time_reports(messages)
        .filter(has_valid_position())
        .select(
            floor("latitude").cast("int").alias("lat_cell"),
            floor("longitude").cast("int").alias("lon_cell"),
            "id",
            epoch_micros(col("time")).alias("first"),
            col("mag").alias("max_mag"),
        )
        .withColumns({"last": col("first"), "slot": _get_time_slot(col("first"))})
    )
    run_until_caught_up(
        store,
        swarms=create_foreach_batch_sink(
            reports, partial(_update_sessions, sightings, sessions)
        ),
    )
    return (
        sessions.read()
        .filter(col("events") >= min_events)
        .select(
            *_CELL_KEYS,
            from_epoch_micros(col("first")).alias("first_time"),
            from_epoch_micros(col("last")).alias("last_time"),
            "events",
            "max_mag",
        )
    )


def _get_time_slot(micros: Column) -> Column:
    return floor_div(micros, SESSION_GAP)


def _build_interval_aggregates() -> list[Column]:
    return [
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.max("max_mag").alias("max_mag"),
    ]


def _update_sessions(
    sightings: VersionedTable, sessions: VersionedTable, batch: DataFrame, number: int
) -> None:
    new_reports = sightings.write(
        batch.groupBy(*_CELL_KEYS, "slot", "id").agg(*_build_interval_aggregates()),
        number,
    )
    new_slots = (
        new_reports.groupBy(*_CELL_KEYS, "slot")
        .agg(*_build_interval_aggregates())
        .drop("slot")
    )
    stored_sessions = sessions.read(
        before=number, matching=new_reports.select(*_CELL_KEYS)
    )
    intervals = checkpointed(
        _merge_sessions(
            stored_sessions.unionByName(new_slots, allowMissingColumns=True)
        )
    )

    updated_sessions = (
        intervals.groupBy(*_SESSION_KEYS)
        .agg(*_build_interval_aggregates(), F.max("events").alias("known"))
        .join(_count_new_event_ids(sightings, intervals, number), _SESSION_KEYS, "left")
        .fillna(0, ["known", "newcomers"])
        .select(
            *_INTERVAL_COLUMN_TYPES,
            (col("known") + col("newcomers")).alias("events"),
            lit(False),
        )
    )
    superseded_sessions = intervals.filter(
        isnotnull("events") & (col("first") != col("start"))
    )
    tombstones = superseded_sessions.select(
        *_INTERVAL_COLUMN_TYPES, "events", lit(True).alias(REMOVED_COLUMN)
    )
    sessions.write(tombstones.union(updated_sessions), number)


def _merge_sessions(intervals: DataFrame) -> DataFrame:
    """Group stored sessions and new slots (null `events`) into sessions, dropping unaffected ones.

    Each interval gets its session's `start` and `core`, the stored interval with the most events.
    A cell has at most eight intervals a day, so window partitions grow with time, not event count.
    """
    cell_window = Window.partitionBy(*_CELL_KEYS).orderBy("first")
    previous_max_end = F.max("last").over(
        cell_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = previous_max_end.isNull() | (
        col("first") - previous_max_end > SESSION_GAP
    )
    session_window = Window.partitionBy(*_SESSION_KEYS)
    is_stored = isnotnull("events")
    return (
        intervals.withColumn("start", when(is_session_start, col("first")))
        .withColumn("start", F.max("start").over(cell_window))
        .withColumns(
            {
                "core": F.max(when(is_stored, struct("events", "first", "last"))).over(
                    session_window
                ),
                "changes": bool_or(~is_stored).over(session_window),
            }
        )
        .filter("changes")
    )


def _count_new_event_ids(
    sightings: VersionedTable, intervals: DataFrame, number: int
) -> DataFrame:
    """Count the distinct ids per session that are not already in its `core` interval."""
    in_range = col("slot") >= intervals.agg(_get_time_slot(F.min("first"))).scalar()
    is_core = isnotnull("events") & (col("first") == col("core.first"))
    exploded_slot = explode(
        sequence(_get_time_slot(col("first")), _get_time_slot(col("last")))
    )
    slots = (
        intervals.filter(~is_core)
        .select(*_SESSION_KEYS, "core", exploded_slot.alias("slot"))
        .distinct()
    )
    candidates = (
        sightings.read(before=number + 1, where=in_range)
        .join(broadcast_if_small(slots), [*_CELL_KEYS, "slot"])
        .select(*_SESSION_KEYS, "core", "id")
        .distinct()
    )
    lookup_keys = candidates.select(*_CELL_KEYS, "id")
    previous_reports = sightings.read(
        before=number, where=in_range, matching=lookup_keys
    )
    previous_report = col("seen")
    join_conditions = [
        previous_report[name] == col(name) for name in (*_CELL_KEYS, "id")
    ]
    join_conditions.append(
        previous_report["first"].between(col("core.first"), col("core.last"))
    )
    new_event_ids = candidates.join(
        previous_reports.select(struct("*").alias("seen")), join_conditions, "anti"
    )
    return new_event_ids.groupBy(*_SESSION_KEYS).agg(count("*").alias("newcomers"))


@job
def stream_swarm_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect swarms in the stream: sessions of three or more earthquakes within one grid cell."""
    return detect_swarms(
        Store.open(spark, output_dir), stream_messages(spark, data_dir)
    )

"""Pair each strong earthquake with the events that follow it in the same country within an hour.

Either side of a pair can arrive first, with unbounded delay, so a stream-stream join could never
evict its state. Past reports are stored in a table instead, and each micro-batch reads only the
hours it needs.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnotnull, sequence, struct, when
from pyspark.sql.types import BooleanType

from tremorlake.functions.labels import MAGNITUDE_CATEGORIES
from tremorlake.functions.numbers import floor_div
from tremorlake.functions.text import country_of
from tremorlake.functions.times import HOUR, SECOND, epoch_micros
from tremorlake.operators.joins import sharded_join
from tremorlake.registry import job
from tremorlake.schema import NUMBER, TEXT, LONG, struct_of
from tremorlake.scratch import checkpointed
from tremorlake.sources.store import Store
from tremorlake.sources.updates import stream_messages
from tremorlake.sources.versioned_table import VersionedTable
from tremorlake.streaming.runner import (
    run_until_caught_up,
    create_foreach_batch_sink,
    filter_on_time_reports,
)

_COUNTRY_HOUR_KEYS = ["country", "hour"]
_PAIR_KEYS = ["strong_id", "follower_id"]
_REPORT_SCHEMA = struct_of(
    country=TEXT, hour=LONG, id=TEXT, t=LONG, is_strong=BooleanType()
)
_PAIR_SCHEMA = struct_of(strong_id=TEXT, follower_id=TEXT, delay_seconds=NUMBER)


def pair_followers(store: Store, messages: DataFrame) -> DataFrame:
    """Maintain all (strong event, follower) pairs, with the minimum delay across their versions."""
    reports_table = VersionedTable(
        store, "follower_reports", _REPORT_SCHEMA, indexed_by=_COUNTRY_HOUR_KEYS
    )
    pairs_table = VersionedTable(
        store, "follower_pairs", _PAIR_SCHEMA, key=_PAIR_KEYS, indexed_by=_PAIR_KEYS[:1]
    )
    reports = (
        filter_on_time_reports(messages)
        .filter(isnotnull("place"))
        .select(
            country_of(col("place")).alias("country"),
            "id",
            epoch_micros(col("time")).alias("t"),
            (col("mag") >= MAGNITUDE_CATEGORIES.steps["Strong"]).alias("is_strong"),
        )
        .withColumn("hour", floor_div(col("t"), HOUR))
    )
    run_until_caught_up(
        store,
        followers=create_foreach_batch_sink(
            reports, partial(_upsert_pairs, reports_table, pairs_table)
        ),
    )
    return pairs_table.read()


def _upsert_pairs(
    past: VersionedTable, pairs: VersionedTable, batch: DataFrame, number: int
) -> None:
    new_reports = past.write(batch.distinct(), number).select(*_REPORT_SCHEMA.names)
    if number == 0:
        matches = _match_followers(new_reports, new_reports)
    else:
        lookup_hours = explode(sequence(col("hour") - 1, col("hour") + 1)).alias("hour")
        previous_reports = past.read(
            before=number, matching=new_reports.select("country", lookup_hours)
        )
        matches = _match_followers(
            new_reports, new_reports.union(previous_reports)
        ).union(_match_followers(previous_reports, new_reports))
    min_delay = F.min("delay_seconds").alias("delay_seconds")
    pairs.write(pairs.combined_with(matches, number, min_delay), number)


def _match_followers(
    anchor_reports: DataFrame, follower_reports: DataFrame
) -> DataFrame:
    """Match each strong report in `anchor_reports` to `follower_reports` up to an hour after it.

    Anchors are joined to candidate time buckets first, then only to the reports in those buckets.
    This avoids a join explosion among reports with the same timestamp or versions of one event.
    """
    strong_reports = anchor_reports.filter("is_strong").select(
        "country",
        explode(array("hour", col("hour") + 1)).alias("hour"),
        col("id").alias("strong_id"),
        col("t").alias("strong_t"),
    )
    bucketed_reports = checkpointed(_assign_time_buckets(follower_reports))
    bucket = col("lot")
    strong_time = col("strong_t")
    overlaps_window = (bucket["last"] > strong_time) & (
        bucket["first"] <= strong_time + HOUR
    )
    candidate_buckets = sharded_join(
        strong_reports,
        bucketed_reports.select(*_COUNTRY_HOUR_KEYS, "lot").distinct(),
        _COUNTRY_HOUR_KEYS,
        spread_by="lot",
    )
    candidate_buckets = candidate_buckets.filter(
        overlaps_window & ~bucket["owner"].eqNullSafe(col("strong_id"))
    )
    delay_micros = col("report.t") - strong_time
    return (
        sharded_join(
            candidate_buckets,
            bucketed_reports,
            [*_COUNTRY_HOUR_KEYS, "lot"],
            spread_by="report",
        )
        .filter((col("report.id") != col("strong_id")) & delay_micros.between(1, HOUR))
        .select("strong_id", "report.id", delay_micros / SECOND)
        .toDF(*_PAIR_SCHEMA.names)
    )


def _assign_time_buckets(reports: DataFrame) -> DataFrame:
    """Assign each `report` to a time bucket (`lot`) that spans `first` to `last`.

    An event with multiple timestamps in an hour gets its own bucket, with its id as `owner`.
    All other reports are bucketed by exact timestamp.
    """
    # Timestamps have millisecond precision, which bounds the distinct reports per event and hour.
    reports = reports.select(*_COUNTRY_HOUR_KEYS, "id", "t").distinct()
    event_window = Window.partitionBy(*_COUNTRY_HOUR_KEYS, "id")
    first_time = F.min("t").over(event_window)
    last_time = F.max("t").over(event_window)
    owner_id = when(first_time < last_time, col("id"))
    bucket = struct(
        first_time.alias("first"), last_time.alias("last"), owner_id.alias("owner")
    )
    return reports.select(
        *_COUNTRY_HOUR_KEYS, bucket.alias("lot"), struct("id", "t").alias("report")
    )


@job
def stream_strong_quake_followers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pair each strong earthquake in the stream with same-country events up to an hour later."""
    return pair_followers(
        Store.open(spark, output_dir), stream_messages(spark, data_dir)
    )

"""Daily counts of the changes that streamed messages would make to the stored catalogue.

A stream-static join would scan the full catalogue in every micro-batch. Instead, the latest
`updated` per id is stored in an index bucketed by id, and each batch reads only the buckets it
needs. The index is rebuilt when the catalogue's files change.
"""

import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, when
from pyspark.sql.types import DateType

from tremorlake.operators.joins import broadcast_if_small
from tremorlake.registry import job
from tremorlake.schema import TEXT, TIMESTAMP, LONG, struct_of
from tremorlake.scratch import checkpointed, resolve_hadoop_path
from tremorlake.sources.buckets import read_buckets, write_buckets
from tremorlake.sources.inputs import input_path, read_input
from tremorlake.sources.store import Store
from tremorlake.sources.updates import is_withdrawal, stream_messages
from tremorlake.sources.versioned_table import VersionedTable
from tremorlake.streaming.runner import run_until_caught_up, create_foreach_batch_sink

CATALOGUE_INDEX_TABLE = "catalogue_index"

_INDEX_SCHEMA = struct_of(id=TEXT, updated=TIMESTAMP)
_COUNT_KEYS = ["day", "kind"]
_SEEN_SCHEMA = struct_of(day=DateType(), kind=TEXT, id=TEXT, message_id=LONG)
_COUNT_SCHEMA = struct_of(day=DateType(), kind=TEXT, messages=LONG, events=LONG)


def build_catalogue_index(store: Store, data_dir: str) -> None:
    """Index the latest `updated` per id in the raw catalogue, unless the index is up to date."""
    file_system, source_path = resolve_hadoop_path(
        store.spark, input_path(data_dir, "raw_quakes")
    )
    catalogue = read_input(store.spark, data_dir, "raw_quakes")
    file_metadata = sorted(
        (status.getPath().toString(), status.getLen(), status.getModificationTime())
        for status in file_system.listStatus(source_path)
    )
    fingerprint = hashlib.sha256(repr(file_metadata).encode()).hexdigest()
    file_system, marker_path = resolve_hadoop_path(
        store.spark, store.path(f"{CATALOGUE_INDEX_TABLE}/_source-{fingerprint}")
    )
    if not file_system.exists(marker_path):
        latest_updates = catalogue.groupBy("id").agg(F.max("updated").alias("updated"))
        write_buckets(store, CATALOGUE_INDEX_TABLE, latest_updates, ["id"])
        file_system.create(marker_path).close()


def classify_messages(store: Store, messages: DataFrame) -> DataFrame:
    """Add each message's `kind`: 'unusable', 'withdrawal', 'new', 'revision' or 'stale'."""
    ids = broadcast_if_small(messages.select("id").distinct())
    index = read_buckets(store, [CATALOGUE_INDEX_TABLE], _INDEX_SCHEMA, ids)
    index_entries = index.join(ids, "id", "semi").select(
        "id", struct("updated").alias("entry")
    )
    message_updated = col("updated")
    stored_updated = col("entry.updated")
    kind = (
        when(~col("has_properties"), "unusable")
        .when(is_withdrawal(), "withdrawal")
        .when(isnull("entry"), "new")
        .when(
            message_updated.isNotNull()
            & (stored_updated.isNull() | (message_updated > stored_updated)),
            "revision",
        )
        .otherwise("stale")
    )
    enriched_messages = messages.join(broadcast_if_small(index_entries), "id", "left")
    return enriched_messages.withColumn("kind", kind).drop("entry")


def count_changes(store: Store, messages: DataFrame) -> DataFrame:
    """Maintain distinct message and event counts per arrival date and kind.

    The store must contain the index created by `build_catalogue_index`.
    """
    seen = VersionedTable(store, "classified_messages", _SEEN_SCHEMA, indexed_by=["id"])
    counts = VersionedTable(store, "daily_changes", _COUNT_SCHEMA, _COUNT_KEYS)
    arrival_date = col("received_at").cast("date").alias("day")
    dated_messages = messages.select(
        "message_id", arrival_date, "id", "has_properties", "status", "updated"
    )
    run_until_caught_up(
        store,
        daily_changes=create_foreach_batch_sink(
            dated_messages, partial(_upsert_counts, seen, counts)
        ),
    )
    return counts.read()


def _upsert_counts(
    seen: VersionedTable, counts: VersionedTable, batch: DataFrame, number: int
) -> None:
    batch_messages = checkpointed(batch.distinct())
    previous_messages = seen.read(
        before=number, matching=batch_messages.select("day", "id")
    )
    new_messages = batch_messages.join(previous_messages, "message_id", "anti")
    classified_messages = seen.write(
        classify_messages(seen.store, new_messages), number
    )

    counted_events = (
        previous_messages.select(*_COUNT_KEYS, "id")
        .distinct()
        .withColumn("counted", lit(True))
    )
    deltas = (
        classified_messages.groupBy(*_COUNT_KEYS, "id")
        .agg(count("*").alias("messages"))
        .join(counted_events, [*_COUNT_KEYS, "id"], "left")
        .select(*_COUNT_KEYS, "messages", isnull("counted").cast(LONG).alias("events"))
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("messages", "events"))
    counts.write(counts.combined_with(deltas, number, *sum_exprs), number)


@job
def stream_catalogue_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count new, revision, stale and withdrawal messages in the stream per day."""
    store = Store.open(spark, output_dir)
    build_catalogue_index(store, data_dir)
    return count_changes(store, stream_messages(spark, data_dir))

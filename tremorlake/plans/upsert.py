"""Maintain a catalogue with one current row per event by upserting from the update log.

The version with the latest `updated` is kept. On a tie, messages take precedence over catalogue
rows and later messages over earlier ones; the remaining columns break ties between catalogue rows.
This is a total order, so upserts are idempotent and independent of message order and batching.
Withdrawals remain as tombstones, hidden from readers, so that a late-arriving older version
cannot restore a withdrawn event.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct

from tremorlake.operators.grouping import greatest_per_key
from tremorlake.plans.catalogue_table import load_catalogue
from tremorlake.registry import job
from tremorlake.schema import RAW_TYPES, LONG, struct_of
from tremorlake.sources.inputs import read_raw_quakes
from tremorlake.sources.store import Store
from tremorlake.sources.updates import is_withdrawal, read_messages
from tremorlake.sources.versioned_table import VersionedTable

log = logging.getLogger(__name__)

CURRENT_TABLE = "current_catalogue"
UNUSABLE_MESSAGES = "unusable_messages"

_SCHEMA = struct_of(**RAW_TYPES, message_id=LONG)
_VERSION_ORDER = ["updated", "message_id"]


def open_current_catalogue(store: Store, raw: DataFrame) -> VersionedTable:
    """Open the table, initialising it with the latest raw row per id if it does not exist."""
    table = VersionedTable(store, CURRENT_TABLE, _SCHEMA, key=["id"])
    if table.versions() == 0:
        initial_rows = raw.withColumn("message_id", lit(None).cast(LONG))
        table.write(greatest_per_key(initial_rows, ["id"], _VERSION_ORDER), version=0)
    return table


def apply_messages(table: VersionedTable, messages: DataFrame) -> None:
    """Upsert `messages` into `table` as a new version containing only the changed events."""
    updates = messages.filter("has_properties").selectExpr(*_SCHEMA.names)
    version = table.versions()
    rank = struct(*_VERSION_ORDER)
    # A message of equal rank duplicates the stored one, so no other stored column has to be read.
    existing = table.read(before=version, matching=updates.select("id"))
    upserts = (
        greatest_per_key(updates, ["id"], _VERSION_ORDER)
        .join(existing.select("id", rank.alias("stored_rank")), "id", "left")
        .filter(isnull("stored_rank") | (rank > col("stored_rank")))
    )
    table.write(upserts, version)


def get_current_events(table: VersionedTable) -> DataFrame:
    """Return the current row of every event that is not withdrawn."""
    return table.read().filter(~is_withdrawal())


@job
def upsert_catalogue_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new, revised and withdrawn events from the update log into the stored catalogue."""
    store = Store.open(spark, output_dir)
    messages = read_messages(spark, data_dir)
    unusable = messages.filter(~col("has_properties"))
    log.info("Set aside %d messages", store.save_counted(UNUSABLE_MESSAGES, unusable))
    table = open_current_catalogue(store, read_raw_quakes(spark, data_dir))
    apply_messages(table, messages)
    return get_current_events(table)


@job
def load_current_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the update log, then load the 'earthquake' table with one current row per event.

    The questions and the dashboard then reflect revisions and withdrawals, without double counting.
    """
    store = Store.open(spark, output_dir)
    return load_catalogue(
        store, upsert_catalogue_updates(spark, data_dir, store.folder)
    )

"""Resumable ingestion of a large download, in calendar order.

The raw table is partitioned by month. A month is recorded in a ledger once its partition is
written. A restart skips the months in the ledger and overwrites the rest, including partial writes.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    isnull,
    last_day,
    lit,
)
from pyspark.sql.types import DateType

from tremorlake.functions.times import month_start
from tremorlake.operators.grouping import least_per_key
from tremorlake.operators.joins import broadcast_if_small
from tremorlake.registry import job
from tremorlake.schema import RAW_TYPES, LONG, struct_of
from tremorlake.sources.feed import HTTP_OK, check_responses, feed_events
from tremorlake.sources.inputs import read_input
from tremorlake.sources.store import Store

log = logging.getLogger(__name__)

MONTHLY_TABLE = "raw_by_load_month"
LEDGER_TABLE = "finished_months"

_LEDGER_SCHEMA = struct_of(load_month=DateType())
_TABLE_SCHEMA = struct_of(response_id=LONG, **RAW_TYPES, load_month=DateType())


def finished_months(store: Store) -> set[date]:
    """Return the months recorded as loaded in the ledger."""
    return {
        row.load_month for row in store.load(LEDGER_TABLE, _LEDGER_SCHEMA).collect()
    }


def read_monthly_table(store: Store) -> DataFrame:
    """Read the loaded rows: `response_id`, the raw fields and `load_month`."""
    return store.load(MONTHLY_TABLE, _TABLE_SCHEMA)


def load_months(
    store: Store,
    responses: DataFrame,
    stop_after: date = date.max,
    months_per_step: int = 12,
) -> list[date]:
    """Load the pending months up to `stop_after`, oldest first, and return them.

    If a request has several valid responses, only the earliest is loaded.
    Months are written in batches of `months_per_step`. A batch starts only after the previous one
    is recorded in the ledger, so a failure never leaves data from a later batch in the table.
    """
    load_month = month_start(col("start_date"))
    available = {row[0] for row in responses.select(load_month).distinct().collect()}
    pending = sorted(
        month for month in available - finished_months(store) if month <= stop_after
    )
    if not pending:
        return []

    deduplicated = _deduplicate_responses(responses, _starts_in_months(pending))
    events = feed_events(deduplicated).withColumn("load_month", load_month)

    for offset in range(0, len(pending), months_per_step):
        months = pending[offset : offset + months_per_step]
        batch = events.filter(_starts_in_months(months)).selectExpr(
            *_TABLE_SCHEMA.names
        )
        store.save_partitions(MONTHLY_TABLE, batch, ["load_month"])
        record_finished(store, months)
        log.info("Loaded the months %s to %s", months[0], months[-1])
    return pending


def record_finished(store: Store, months: list[date]) -> None:
    """Append `months` to the ledger as a single file, so that the write is atomic."""
    entries = store.spark.range(1, numPartitions=1).select(explode(lit(months)))
    entries.toDF("load_month").write.parquet(store.path(LEDGER_TABLE), mode="append")


def _starts_in_months(months: list[date]) -> Column:
    day = col("start_date")
    # The range predicate only enables file skipping; `isin` is the exact filter.
    return day.between(months[0], last_day(lit(months[-1]))) & month_start(day).isin(
        months
    )


def _deduplicate_responses(responses: DataFrame, is_pending: Column) -> DataFrame:
    """Keep only the earliest valid response to each pending request, across all months.

    Bodies are parsed here only for requests with multiple responses.
    """
    ok_responses = responses.filter(col("status_code") == HTTP_OK)
    retried = (
        ok_responses.groupBy("request_id")
        .agg(((count("*") > 1) & bool_or(is_pending)).alias("in_doubt"))
        .filter("in_doubt")
        .select("request_id")
    )
    checked = check_responses(
        ok_responses.join(broadcast_if_small(retried), "request_id", "semi")
    )
    valid = checked.filter(isnull("problem")).select(
        "request_id", "fetched_at", "response_id"
    )
    earliest = least_per_key(valid, ["request_id"], ["fetched_at", "response_id"])
    earliest_ids = broadcast_if_small(
        earliest.select("request_id", col("response_id").alias("chosen"))
    )
    should_keep = isnull("chosen") | (col("chosen") == col("response_id"))
    return (
        ok_responses.join(earliest_ids, "request_id", "left")
        .filter(should_keep)
        .drop("chosen")
    )


@job
def resume_monthly_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pause_after: date | None = date(2022, 12, 31),
) -> DataFrame:
    """Load the feed in two runs, confirm that nothing is pending, and summarise each month.

    The first run stops at `pause_after`. The second resumes from the ledger alone, as a restart
    after a failure would. If `pause_after` is None, all pending months are loaded in one run.
    """
    store = Store.open(spark, output_dir)
    responses = read_input(spark, data_dir, "feed_responses")
    for stop_after in [pause_after, date.max, date.max] if pause_after else [date.max]:
        log.info(
            "This run loaded %d months", len(load_months(store, responses, stop_after))
        )
    return (
        read_monthly_table(store)
        .groupBy("load_month")
        .agg(
            count_distinct("response_id").alias("responses"),
            count("*").alias("quakes"),
            count_distinct("id").alias("events"),
            F.max("mag").alias("max_mag"),
        )
    )

"""The ETL pipeline from a download to the cleaned table: feed, raw CSV, cleaned CSV, table.

Each stage reads the previous stage's output and overwrites its own, so the jobs are idempotent
and can be rerun after an interruption at any point.
"""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from tremorlake.cleaning.clean import clean, compute_fill_values, with_calendar_columns
from tremorlake.cleaning.profile import CHECKED_COLUMNS, null_counts, require_no_nulls
from tremorlake.defaults import FIRST_YEAR, LAST_YEAR
from tremorlake.plans.catalogue_table import replace_catalogue
from tremorlake.plans.load_reports import REJECTED_LINES, summarise_months
from tremorlake.registry import job
from tremorlake.schema import CLEAN_SCHEMA, DATED_SCHEMA, RAW_COLUMNS
from tremorlake.scratch import cached
from tremorlake.session import run_concurrently
from tremorlake.sources.csv_files import read_csv, write_csv
from tremorlake.sources.csv_lines import (
    parse_lines,
    select_valid_records,
    select_rejected_lines,
)
from tremorlake.sources.feed import check_responses, feed_events
from tremorlake.sources.inputs import read_for_parsing
from tremorlake.sources.store import Store

log = logging.getLogger(__name__)

RAW_CSV = "raw_csv"
CLEANED_CSV = "cleaned_csv"
FAILED_RESPONSES = "failed_responses"


def export_raw(store: Store, events: DataFrame) -> DataFrame:
    """Write raw rows with their calendar columns to CSV and read them back."""
    path = store.path(RAW_CSV)
    observation = Observation()
    write_csv(
        with_calendar_columns(events).observe(observation, F.count("*").alias("rows")),
        path,
    )
    log.info("Saved %d rows to %s", observation.get["rows"], path)
    return read_csv(store.spark, path, DATED_SCHEMA)


def export_cleaned(store: Store, raw: DataFrame) -> DataFrame:
    """Clean raw rows, write them to CSV and read them back.

    Null counts before and after imputation are collected during the write and logged.
    """
    fill_values = compute_fill_values(raw)
    before = Observation()
    after = Observation()
    cleaned = clean(raw.observe(before, *null_counts(RAW_COLUMNS)), fill_values)
    path = store.path(CLEANED_CSV)
    write_csv(
        cleaned.observe(after, F.count("*").alias("rows"), *null_counts(fill_values)),
        path,
    )
    metrics = after.get
    log.info(
        "Missing before filling: %s", {name: n for name, n in before.get.items() if n}
    )
    log.info(
        "Missing after filling: %s", {name: metrics[name] for name in CHECKED_COLUMNS}
    )
    log.info(
        "Saved %d rows of %d columns to %s", metrics["rows"], len(cleaned.columns), path
    )
    require_no_nulls(
        metrics, (name for name, value in fill_values.items() if value is not None)
    )
    return read_csv(store.spark, path, CLEAN_SCHEMA)


def quarantine_failed_responses(store: Store, responses: DataFrame) -> None:
    """Save and count the checked responses that failed or could not be parsed."""
    failed = responses.filter(isnotnull("problem")).drop("records")
    count = store.save_counted(FAILED_RESPONSES, failed)
    log.info("Set aside %d failed responses in %s", count, store.path(FAILED_RESPONSES))


def report_download(
    store: Store, responses: DataFrame, first_year: int, last_year: int
) -> None:
    """Quarantine the failed responses and log each month's record and failure counts."""
    with cached(check_responses(responses)) as checked:
        quarantine_failed_responses(store, checked)
        for month in summarise_months(checked, first_year, last_year).collect():
            log.info(
                "%(window_start)s to %(window_end)s: %(outcome)s, "
                "%(records)d records, %(failed_responses)d failed responses",
                month.asDict(),
            )


@job
def ingest_feed_to_raw_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the downloaded GeoJSON responses into the raw catalogue and save it as CSV."""
    store = Store.open(spark, output_dir)
    responses = read_for_parsing(spark, data_dir, "feed_responses")
    raw, _ = run_concurrently(
        spark,
        lambda: export_raw(store, feed_events(responses)),
        lambda: quarantine_failed_responses(store, check_responses(responses)),
    )
    return raw


@job
def clean_raw_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read raw CSV lines, quarantine the invalid ones, clean the rest and save them as CSV."""
    store = Store.open(spark, output_dir)
    lines = read_for_parsing(spark, data_dir, "raw_csv_lines")
    with cached(parse_lines(lines).drop("has_bad_value")) as parsed:
        rejected_count = store.save_counted(
            REJECTED_LINES, select_rejected_lines(parsed)
        )
        log.info("Set aside %d lines in %s", rejected_count, store.path(REJECTED_LINES))
        return export_cleaned(store, select_valid_records(parsed))


@job
def feed_to_catalogue_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Run the full pipeline: responses to raw CSV, cleaned CSV and the 'earthquake' table.

    The year range applies only to the download report; every valid response is loaded.
    """
    store = Store.open(spark, output_dir)
    responses = read_for_parsing(spark, data_dir, "feed_responses")
    raw, _ = run_concurrently(
        spark,
        lambda: export_raw(store, feed_events(responses)),
        lambda: report_download(store, responses, first_year, last_year),
    )
    return replace_catalogue(store, export_cleaned(store, raw))

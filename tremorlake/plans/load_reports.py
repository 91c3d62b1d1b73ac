"""Load reports for feed downloads and CSV deliveries, including the requests to retry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnull,
    last_day,
    struct,
    when,
)

from tremorlake.defaults import FIRST_YEAR, LAST_YEAR
from tremorlake.functions.times import month_start, month_starts, within_years
from tremorlake.registry import job
from tremorlake.scratch import checkpointed
from tremorlake.sources import csv_lines
from tremorlake.sources.feed import check_responses
from tremorlake.sources.inputs import read_for_parsing, read_input
from tremorlake.sources.store import Store

REJECTED_LINES = "rejected_lines"


def summarise_months(
    responses: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Return one row per month in the year range, from responses with `problem` and `records`.

    A month is 'missing' if it was never requested, 'failed' if no response was valid, 'partial' if
    some of its requests still have no valid response, and 'complete' otherwise.
    """
    request_stats = responses.groupBy(
        month_start(col("start_date")).alias("window_start"), "request_id"
    ).agg(
        count_if(isnull("problem")).alias("good"),
        count("problem").alias("failed"),
        F.sum("records").alias("records"),
    )
    monthly_stats = request_stats.groupBy("window_start").agg(
        F.sum("good").alias("good_responses"),
        F.sum("failed").alias("failed_responses"),
        F.sum("records").alias("records"),
        count_if(col("good") == 0).alias("open_requests"),
    )
    calendar = responses.sparkSession.range(1, numPartitions=1).select(
        explode(month_starts(first_year, last_year)).alias("window_start")
    )
    outcome = (
        when(isnull("good_responses"), "missing")
        .when(col("good_responses") == 0, "failed")
        .when(col("open_requests") > 0, "partial")
        .otherwise("complete")
    )
    return (
        calendar.withColumn("window_end", last_day("window_start"))
        .join(monthly_stats, "window_start", "left")
        .withColumn("outcome", outcome)
        .fillna(0)
        .orderBy("window_start")
    )


def find_failed_requests(responses: DataFrame) -> DataFrame:
    """Return the requests with no valid response, with the error from their last attempt."""
    last_attempt = F.max(
        struct("fetched_at", "response_id", "end_date", "status_code", "problem")
    )
    return (
        responses.groupBy("request_id", "start_date")
        .agg(
            count("*").alias("attempts"),
            count("problem").alias("failures"),
            last_attempt.alias("last"),
        )
        .filter(col("failures") == col("attempts"))
        .select(
            "request_id",
            "start_date",
            "last.end_date",
            "attempts",
            col("last.fetched_at").alias("last_fetched_at"),
            col("last.status_code").alias("last_status_code"),
            col("last.problem").alias("last_problem"),
        )
    )


def check_csv_files(store: Store, lines: DataFrame) -> DataFrame:
    """Count each file's lines by kind and quarantine those that cannot be loaded."""
    parsed = checkpointed(
        csv_lines.parse_lines(lines).select(
            "file_id", "line_no", "kind", "rejected_line", "has_bad_value"
        )
    )
    store.save(REJECTED_LINES, csv_lines.select_rejected_lines(parsed))
    kind = col("kind")
    is_record = kind == csv_lines.RECORD
    return parsed.groupBy("file_id").agg(
        count("*").alias("lines"),
        count_if(kind == csv_lines.BLANK).alias("blank_lines"),
        count_if(kind == csv_lines.MALFORMED).alias("malformed_lines"),
        count_if(kind == csv_lines.HEADER).alias("header_lines"),
        count_if(kind == csv_lines.WITHOUT_ID).alias("lines_without_id"),
        count_if(is_record).alias("records"),
        count_if(is_record & col("has_bad_value")).alias("records_with_bad_values"),
    )


@job
def month_load_report(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Report each month's downloaded record count and whether it needs to be refetched."""
    responses = read_input(spark, data_dir, "feed_responses")
    in_range = responses.filter(within_years(col("start_date"), first_year, last_year))
    return summarise_months(check_responses(in_range), first_year, last_year)


@job
def requests_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the individual requests to retry, to avoid refetching all of a partial month."""
    return find_failed_requests(
        check_responses(read_input(spark, data_dir, "feed_responses"))
    )


@job
def csv_file_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each raw CSV file against the schema and quarantine the rejected lines."""
    lines = read_for_parsing(spark, data_dir, "raw_csv_lines")
    return check_csv_files(Store.open(spark, output_dir), lines)

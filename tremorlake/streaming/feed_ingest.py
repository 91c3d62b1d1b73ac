"""Streaming ingestion of downloaded feed responses into the raw table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from tremorlake.registry import job
from tremorlake.schema import RAW_COLUMNS
from tremorlake.sources.feed import flatten_responses
from tremorlake.sources.inputs import stream_input
from tremorlake.sources.store import Store
from tremorlake.streaming.runner import create_parquet_sink, run_until_caught_up

INGESTED_FEED_TABLE = "ingested_feed"


def ingest_responses(store: Store, responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ingest a stream of responses and return all events and failed responses stored so far.

    Both are partitions of one table, so each body is parsed once and they commit atomically.
    """
    kind = when(isnotnull("id"), "event").when(isnotnull("problem"), "failure")
    parsed_records = (
        flatten_responses(responses).withColumn("kind", kind).filter(isnotnull("kind"))
    )
    run_until_caught_up(
        store,
        feed_ingest=create_parquet_sink(
            parsed_records, store.path(INGESTED_FEED_TABLE)
        ).partitionBy("kind"),
    )
    stored_records = store.load(INGESTED_FEED_TABLE, parsed_records.schema)
    return (
        stored_records.filter(col("kind") == "event").select(
            "response_id", "feature_no", *RAW_COLUMNS
        ),
        stored_records.filter(col("kind") == "failure").drop(
            "kind", "feature_no", *RAW_COLUMNS
        ),
    )


@job
def stream_feed_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the events of each downloaded response to the raw table, exactly once."""
    responses = stream_input(spark, data_dir, "feed_responses")
    events, _ = ingest_responses(Store.open(spark, output_dir), responses)
    return events

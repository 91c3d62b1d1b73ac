"""Jobs that deduplicate, track and reconcile the multiple versions of each event."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    when,
)

from tremorlake.operators.grouping import greatest_per_key
from tremorlake.operators.ordering import with_lag_and_lead
from tremorlake.registry import job
from tremorlake.sources.feed import feed_events
from tremorlake.sources.inputs import read_for_parsing, read_input, read_raw_quakes
from tremorlake.sources.updates import is_withdrawal, read_messages


def get_latest_versions(raw: DataFrame) -> DataFrame:
    """Return the latest row per id, with its row count (`copies`) and distinct `versions` count."""
    # A distinct count takes two shuffles. Computing it separately limits both to two columns.
    counts = raw.groupBy("id").agg(
        count("*").alias("copies"), count_distinct("updated").alias("versions")
    )
    return greatest_per_key(raw, ["id"], ["updated"]).join(counts, "id")


def build_version_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each event, with version numbers and validity intervals.

    Messages with the same `id` and `updated` are deduplicated, keeping the greatest `message_id`.
    """
    timestamped = messages.filter(isnotnull("updated"))
    versions = greatest_per_key(
        timestamped.select("id", "updated", "message_id", "mag", "status"),
        ["id", "updated"],
        ["message_id"],
    )
    return with_lag_and_lead(versions, ["id"], ["updated"]).select(
        "id",
        col("position").cast("int").alias("version"),
        "message_id",
        col("updated").alias("valid_from"),
        col("following.updated").alias("valid_to"),
        "mag",
        "status",
        (col("mag") - col("previous.mag")).alias("mag_change"),
        (isnull("following") & ~is_withdrawal()).alias("is_current"),
    )


def compare_downloads(feed: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compare each id's latest update in the feed and the catalogue, treating null as oldest."""
    in_feed = col("in_feed")
    combined = feed.select("id", "updated", lit(True).alias("in_feed")).unionByName(
        catalogue.select("id", "updated", lit(False).alias("in_feed"))
    )
    feed_updated = F.max(when(in_feed, col("updated")))
    catalogue_updated = F.max(when(~in_feed, col("updated")))
    state = (
        when(bool_and(in_feed), "only_feed")
        .when(~bool_or(in_feed), "only_catalogue")
        .when(feed_updated.eqNullSafe(catalogue_updated), "same")
        .when(
            catalogue_updated.isNull() | (feed_updated > catalogue_updated),
            "feed_newer",
        )
        .otherwise("catalogue_newer")
    )
    return combined.groupBy("id").agg(
        feed_updated.alias("feed_updated"),
        catalogue_updated.alias("catalogue_updated"),
        state.alias("state"),
    )


@job
def latest_event_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw catalogue, keeping the latest version of each event."""
    return get_latest_versions(read_raw_quakes(spark, data_dir))


@job
def event_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each event's history from the update log."""
    return build_version_history(read_messages(spark, data_dir))


@job
def feed_catalogue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a fresh download with the stored catalogue, event by event."""
    feed = feed_events(
        read_for_parsing(spark, data_dir, "feed_responses"), ["id", "updated"]
    )
    return compare_downloads(feed, read_input(spark, data_dir, "raw_quakes"))

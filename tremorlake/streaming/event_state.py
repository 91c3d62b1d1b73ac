"""Streaming jobs with per-event state: latest versions, alerts and country totals.

A revision can arrive at any time, so Spark keeps one small state row per event, with no TTL.
The state is an aggregate, so messages for a hot key are partially aggregated before the shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

from tremorlake.functions.labels import (
    ALERT_LEVELS,
    MAGNITUDE_CATEGORIES,
    has_tsunami_flag,
)
from tremorlake.functions.text import country_of, coalesce_unknown
from tremorlake.functions.times import SECOND, epoch_micros
from tremorlake.operators.grouping import greatest_per_key, least_per_key
from tremorlake.registry import job
from tremorlake.schema import TEXT, LONG, struct_of
from tremorlake.scratch import checkpointed
from tremorlake.sources.store import Store
from tremorlake.sources.updates import is_withdrawal, stream_messages
from tremorlake.sources.versioned_table import REMOVED_COLUMN, VersionedTable
from tremorlake.streaming.runner import run_until_caught_up, create_foreach_batch_sink

# Sum magnitudes as decimals: retracting doubles from a sum would accumulate floating-point error.
_MAG_DECIMAL_TYPE = DecimalType(28, 15)
_COUNTRY_TOTAL_TYPES = {
    "frequency": LONG,
    "red_alerts": LONG,
    "mag_count": LONG,
    "mag_sum": DecimalType(38, 15),
}


def _get_latest_versions(messages: DataFrame, *columns: str) -> DataFrame:
    versions = messages.filter("has_properties").select(
        "id", "message_id", *columns, "status"
    )
    return greatest_per_key(versions, ["id"], ["updated", "message_id"]).withColumns(
        {
            "country": coalesce_unknown(country_of(col("place"))),
            REMOVED_COLUMN: is_withdrawal(),
        }
    )


def track_events(store: Store, messages: DataFrame) -> DataFrame:
    """Maintain a table with the latest version of each event, excluding withdrawn events."""
    latest_versions = _get_latest_versions(
        messages, "time", "updated", "latitude", "longitude", "depth_km", "place", "mag"
    ).withColumn("magnitude_category", MAGNITUDE_CATEGORIES.label(col("mag")))
    table = VersionedTable(
        store, "live_events", latest_versions.drop(REMOVED_COLUMN).schema, key=["id"]
    )
    run_until_caught_up(
        store, live_events=create_foreach_batch_sink(latest_versions, table.write)
    )
    return table.read()


def track_country_totals(store: Store, messages: DataFrame) -> DataFrame:
    """Maintain country totals by adding each event's new version and retracting its old one."""
    latest_versions = _get_latest_versions(messages, "updated", "place", "mag")
    latest_versions = latest_versions.select("id", "country", "mag", REMOVED_COLUMN)
    schema = latest_versions.drop(REMOVED_COLUMN).schema
    events_table = VersionedTable(
        store, "counted_events", schema, key=["id"], indexed_by=["id"]
    )
    totals_table = VersionedTable(
        store,
        "country_totals",
        struct_of(country=TEXT, **_COUNTRY_TOTAL_TYPES),
        key=["country"],
    )

    def upsert_totals(batch: DataFrame, batch_id: int) -> None:
        changed_events = events_table.write(batch, batch_id)
        previous_versions = events_table.read(
            before=batch_id, matching=changed_events.select("id")
        )
        new_versions = changed_events.filter(~col(REMOVED_COLUMN))
        deltas = _aggregate_country_totals(new_versions, sign=1).union(
            _aggregate_country_totals(previous_versions, sign=-1)
        )
        updated_totals = totals_table.combined_with(
            deltas,
            batch_id,
            *(F.sum(name).alias(name) for name in _COUNTRY_TOTAL_TYPES)
        )
        totals_table.write(
            updated_totals.withColumn(REMOVED_COLUMN, col("frequency") == 0), batch_id
        )

    run_until_caught_up(
        store, country_totals=create_foreach_batch_sink(latest_versions, upsert_totals)
    )
    avg_magnitude = try_divide(col("mag_sum").cast("double"), "mag_count")
    return totals_table.read().select(
        "country",
        "frequency",
        "red_alerts",
        avg_magnitude.alias("avg_magnitude"),
        (col("frequency") * avg_magnitude).alias("activity_score"),
    )


def _aggregate_country_totals(events: DataFrame, sign: int) -> DataFrame:
    signed_mag = (sign * col("mag")).try_cast(_MAG_DECIMAL_TYPE)
    return events.groupBy("country").agg(
        (sign * count("*")).alias("frequency"),
        (sign * count_if(col("mag") >= ALERT_LEVELS.steps["red"])).alias("red_alerts"),
        (sign * count(signed_mag)).alias("mag_count"),
        F.sum(signed_mag).alias("mag_sum"),
    )


def raise_alerts(store: Store, messages: DataFrame) -> DataFrame:
    """Maintain one row per event and alert, from the first message received that triggered it.

    Alerts are not retracted if the event is later downgraded or withdrawn.
    """
    alert_levels = (
        when(col("mag") >= ALERT_LEVELS.steps[level], level)
        for level in ("orange", "red")
    )
    delay_micros = epoch_micros(col("received_at")) - epoch_micros(col("time"))
    candidate_alerts = (
        messages.filter(~is_withdrawal())
        .withColumn(
            "alert", explode(array(*alert_levels, when(has_tsunami_flag(), "tsunami")))
        )
        .filter(isnotnull("alert"))
        .select(
            "id",
            "alert",
            "message_id",
            col("received_at").alias("alerted_at"),
            "mag",
            coalesce_unknown(col("place")).alias("place"),
            (delay_micros / SECOND).alias("delay_seconds"),
        )
    )
    alerts = least_per_key(
        candidate_alerts, ["id", "alert"], ["alerted_at", "message_id"]
    )
    table = VersionedTable(
        store, "alerts", alerts.schema, key=["id", "alert"], indexed_by=["id"]
    )

    def upsert_alerts(batch: DataFrame, batch_id: int) -> None:
        # The stream re-emits an alert for every message that triggers it, so skip unchanged rows.
        if batch_id > 0:
            batch = checkpointed(batch)
            batch = batch.subtract(
                table.read(before=batch_id, matching=batch.select("id"))
            )
        table.write(batch, batch_id)

    run_until_caught_up(store, alerts=create_foreach_batch_sink(alerts, upsert_alerts))
    return table.read()


@job
def stream_latest_event_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each event's latest version, with its country and magnitude category."""
    return track_events(Store.open(spark, output_dir), stream_messages(spark, data_dir))


@job
def stream_live_country_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update country totals incrementally as events are added, revised, relocated or withdrawn."""
    return track_country_totals(
        Store.open(spark, output_dir), stream_messages(spark, data_dir)
    )


@job
def stream_first_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise one alert when an event first reaches orange, reaches red or gets the tsunami flag."""
    return raise_alerts(Store.open(spark, output_dir), stream_messages(spark, data_dir))

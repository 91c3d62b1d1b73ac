"""Compare reporting networks by measurement quality, latency, reviews and products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    struct,
    try_divide,
    when,
)

from tremorlake.functions.labels import MAGNITUDE_CATEGORIES
from tremorlake.functions.text import ascii_lower, list_entries, coalesce_unknown
from tremorlake.functions.times import MINUTE, epoch_micros
from tremorlake.operators.grouping import least_per_key, row_count, with_group_totals
from tremorlake.operators.medians import exact_medians
from tremorlake.registry import job
from tremorlake.scratch import checkpointed
from tremorlake.sources.inputs import read_raw_quakes
from tremorlake.sources.updates import is_withdrawal, read_messages

# An azimuthal gap above this threshold means all stations lie on one side of the event.
WIDE_GAP_DEGREES = 180

_MEASURES = ["gap", "rms", "nst"]
_DEADLINE_MINUTES = {
    "within_10_minutes": 10,
    "within_an_hour": 60,
    "within_a_day": 24 * 60,
}


def build_quality_scorecard(raw_df: DataFrame) -> DataFrame:
    """Compute each network's shares of reviewed and poorly located rows, and median measurements.

    Expects rows before null imputation: an imputed 0 would look like a perfect measurement.
    """
    raw_df = raw_df.withColumn("net", coalesce_unknown(col("net")))
    quake_count = count("*")
    shares = raw_df.groupBy("net").agg(
        quake_count.alias("quakes"),
        (count_if(ascii_lower(col("status")) == "reviewed") / quake_count).alias(
            "reviewed_share"
        ),
        (count_if(isnull("gap")) / quake_count).alias("missing_gap_share"),
        avg((col("gap") > WIDE_GAP_DEGREES).cast("int")).alias("wide_gap_share"),
    )
    unpivoted_df = raw_df.unpivot("net", _MEASURES, "measure", "value")
    medians = (
        exact_medians(unpivoted_df, ["net", "measure"], "value")
        .groupBy("net")
        .agg(
            *(
                F.max(when(col("measure") == name, col("median"))).alias(
                    f"median_{name}"
                )
                for name in _MEASURES
            )
        )
    )
    return shares.join(medians, "net", "left")


def get_first_reviews(messages: DataFrame) -> DataFrame:
    """Pair each event's first automatic version with the first reviewed version after it."""
    status = col("status")
    versions = (
        messages.dropna(subset=["updated", "mag"])
        .filter(status.isin("automatic", "reviewed"))
        .select("id", "status", "updated", "message_id", "mag", "net")
        .distinct()
    )
    automatic_version = when(
        status == "automatic", struct("updated", "message_id", "mag", "net")
    )
    reviews = with_group_totals(
        versions,
        "id",
        spread_by="message_id",
        totals={"automatic": (F.min, automatic_version)},
    ).filter((status == "reviewed") & (col("updated") > col("automatic.updated")))
    delay = epoch_micros(col("updated")) - epoch_micros(col("automatic.updated"))
    return least_per_key(
        reviews.drop("status", "net"), ["id"], ["updated", "message_id"]
    ).select(
        "id",
        coalesce_unknown(col("automatic.net")).alias("net"),
        (delay / MINUTE).alias("review_minutes"),
        col("automatic.mag").alias("automatic_mag"),
        col("mag").alias("reviewed_mag"),
    )


def compute_review_drift(messages: DataFrame) -> DataFrame:
    """Compute each network's median time to first review and the resulting magnitude changes."""
    reviews = checkpointed(get_first_reviews(messages).drop("id"))
    mag_before = col("automatic_mag")
    mag_after = col("reviewed_mag")
    category_changed = MAGNITUDE_CATEGORIES.label(
        mag_before
    ) != MAGNITUDE_CATEGORIES.label(mag_after)
    drift_stats = reviews.groupBy("net").agg(
        count("*").alias("events"),
        avg(F.abs(mag_after - mag_before)).alias("mean_abs_mag_change"),
        count_if(category_changed).alias("category_changes"),
    )
    return drift_stats.join(
        exact_medians(reviews, ["net"], "review_minutes"), "net"
    ).select(
        "net",
        "events",
        col("median").alias("median_review_minutes"),
        "mean_abs_mag_change",
        "category_changes",
    )


def compute_report_delays(messages: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count the `events` each network reported first and summarise the latency of those reports.

    An id's first message is not a first report if the catalogue has a row for that id predating
    its arrival. Such ids are counted as `already_known` and excluded from the delay metrics.
    """
    reports = messages.filter(isnotnull("time") & ~is_withdrawal())
    order_cols = ["received_at", "message_id"]
    known_ids = catalogue.groupBy("id").agg(
        F.min(coalesce("updated", "time")).alias("known_since")
    )
    is_new = isnull("known_since") | (col("known_since") >= col("received_at"))
    delay = when(is_new, epoch_micros(col("received_at")) - epoch_micros(col("time")))
    delays = checkpointed(
        least_per_key(
            reports.select("id", *order_cols, "time", "net"), ["id"], order_cols
        )
        .join(known_ids, "id", "left")
        .select(
            coalesce_unknown(col("net")).alias("net"), (delay / MINUTE).alias("minutes")
        )
    )
    share_aggs = (
        avg((col("minutes") <= minutes).cast("int")).alias(name)
        for name, minutes in _DEADLINE_MINUTES.items()
    )
    medians = exact_medians(delays, ["net"], "minutes").toDF(
        "net", "median_delay_minutes"
    )
    count_aggs = (
        count("minutes").alias("events"),
        count_if(isnull("minutes")).alias("already_known"),
    )
    return (
        delays.groupBy("net").agg(*count_aggs, *share_aggs).join(medians, "net", "left")
    )


def count_products(raw_df: DataFrame) -> DataFrame:
    """Return the row count, share of all rows and mean magnitude for each product type."""
    # There are far fewer distinct `types` lists than rows, so pre-aggregate before exploding.
    totals_by_types = raw_df.groupBy("types").agg(
        count("*").alias("rows"),
        F.sum("mag").alias("mag_sum"),
        count("mag").alias("mags"),
    )
    products = totals_by_types.withColumn(
        "product", explode(list_entries(col("types")))
    )
    totals = products.groupBy("product").agg(
        F.sum("rows").alias("quakes"),
        try_divide(F.sum("mag_sum"), F.sum("mags")).alias("avg_mag"),
    )
    share = (col("quakes") / row_count(raw_df)).alias("share")
    return totals.select("product", "quakes", share, "avg_mag")


@job
def network_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare measurement quality across networks."""
    return build_quality_scorecard(read_raw_quakes(spark, data_dir))


@job
def review_drift_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each network's review latency and the magnitude change after review."""
    return compute_review_drift(read_messages(spark, data_dir))


@job
def report_delay_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each network's reporting latency, which is a lower bound on alert latency."""
    return compute_report_delays(
        read_messages(spark, data_dir), read_raw_quakes(spark, data_dir)
    )


@job
def product_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by product type."""
    return count_products(read_raw_quakes(spark, data_dir))

"""Deduplicate earthquake reports across networks and compare the rest with the preferred report.

Among an earthquake's ids, reviewed reports take precedence over automatic ones. Ties are broken by
the highest station count, then the latest update, then the greatest id.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, stddev, struct

from tremorlake.analysis.aliases import resolve_linked_aliases
from tremorlake.functions.text import ascii_lower, coalesce_unknown
from tremorlake.operators.grouping import greatest_per_key, with_group_totals
from tremorlake.registry import job
from tremorlake.sources.inputs import read_raw_quakes

_REPORT_COLUMNS = ["net", "time", "latitude", "longitude", "depth_km", "mag", "magtype"]


def select_preferred_reports(raw: DataFrame) -> DataFrame:
    """Return each earthquake's preferred report, its number of `reports` and their `mag_spread`."""
    event_keys = resolve_linked_aliases(raw).withColumnRenamed("alias", "id")
    return (
        _get_latest_reports(raw, *_REPORT_COLUMNS)
        .join(event_keys, "id", "left")
        .groupBy(coalesce("event_key", "id").alias("event_key"))
        .agg(
            F.max(_preference_struct(*_REPORT_COLUMNS)).alias("best"),
            count("*").alias("reports"),
            (F.max("mag") - F.min("mag")).alias("mag_spread"),
        )
        .select(
            "event_key",
            *(f"best.{name}" for name in ("id", *_REPORT_COLUMNS)),
            "reports",
            "mag_spread",
        )
    )


def find_superseded_reports(raw: DataFrame) -> DataFrame:
    """Map the `id` of each non-preferred report to its earthquake's `preferred_id`."""
    reports = _get_latest_reports(raw, "mag").join(
        resolve_linked_aliases(raw).withColumnRenamed("alias", "id"), "id"
    )
    with_preferred = with_group_totals(
        reports, "event_key", "id", totals={"best": (F.max, _preference_struct())}
    )
    return with_preferred.filter("id != best.id").select(
        "id", col("best.id").alias("preferred_id")
    )


def compute_magnitude_bias(raw: DataFrame) -> DataFrame:
    """Compute magnitude bias (reported minus preferred) per network and magnitude type."""
    event_keys = resolve_linked_aliases(raw).withColumnRenamed("alias", "id")
    reports = _get_latest_reports(raw, "net", "mag", "magtype").join(event_keys, "id")
    mag_diff = col("mag") - col("best.mag")
    return (
        with_group_totals(
            reports,
            "event_key",
            "id",
            totals={"best": (F.max, _preference_struct("mag"))},
        )
        .filter((col("id") != col("best.id")) & mag_diff.isNotNull())
        .groupBy(
            *(coalesce_unknown(col(name)).alias(name) for name in ("net", "magtype"))
        )
        .agg(
            count("*").alias("reports"),
            avg(mag_diff).alias("mean_difference"),
            stddev(mag_diff).alias("standard_deviation"),
        )
    )


def _get_latest_reports(raw: DataFrame, *columns: str) -> DataFrame:
    versions = raw.select("id", "updated", "status", "nst", *columns)
    return greatest_per_key(versions, ["id"], ["updated", "status", "nst", "mag"])


def _preference_struct(*columns: str) -> Column:
    """Build a struct that sorts highest for the preferred report, with `columns` as its payload."""
    is_reviewed = ascii_lower(col("status")).eqNullSafe("reviewed")
    return struct(is_reviewed, "nst", "updated", "id", *columns)


@job
def preferred_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the catalogue to one row per earthquake, merging reports across networks."""
    return select_preferred_reports(read_raw_quakes(spark, data_dir))


@job
def network_magnitude_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each network's magnitude bias relative to the preferred reports."""
    return compute_magnitude_bias(read_raw_quakes(spark, data_dir))

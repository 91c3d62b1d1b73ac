"""Detect and rank anomalous reports within each seismic network.

Reports are scored on coarsely binned pairs of related features, so a strong event recorded by only
three stations is an outlier even if neither value is unusual alone. Each pair scores the surprisal
of its bin in excess of the network's average, in bits, and the report's score is the sum over pairs
(after Goldstein and Dengel, "Histogram-based outlier score", 2012). Missing values contribute zero,
and an invalid position, depth or gap is enough on its own to flag a report.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    isnotnull,
    lit,
    log2,
    signum,
    struct,
    when,
)

from tremorlake.cleaning.validation import catalogue_rules
from tremorlake.functions.numbers import clamp
from tremorlake.functions.text import ascii_lower, coalesce_unknown
from tremorlake.operators.joins import broadcast_if_small
from tremorlake.operators.ordering import with_running_totals
from tremorlake.registry import job
from tremorlake.scratch import checkpointed
from tremorlake.sources.inputs import read_raw_quakes

# Threshold for flagging a report, in bits: about 1,000 times rarer than is typical for its network.
MIN_ANOMALY_SCORE = 10.0

_REPORT_COLUMNS = [
    "id",
    "time",
    "mag",
    "depth_km",
    "latitude",
    "longitude",
    "nst",
    "gap",
    "rms",
]
# Bin indices are clamped to +/- this value, which bounds the size of each network's histograms.
_MAX_BIN_INDEX = 25
# About half of all reports are slightly rarer than typical, so ignore bins less than twice as rare.
_MIN_EXCESS_BITS = 1
_IMPOSSIBLE_VALUE_BITS = 20.0


def _bin_feature_pairs() -> dict[str, Column]:
    """Return a bin index column for each feature pair, null if either value is missing."""

    def linear_bin(name: str, width: float) -> Column:
        return floor(clamp(col(name) / width, -_MAX_BIN_INDEX, _MAX_BIN_INDEX))

    def log2_bin(name: str, unit: float) -> Column:
        scaled = signum(name) * log2(1 + F.abs(name) / unit)
        return floor(clamp(scaled, -_MAX_BIN_INDEX, _MAX_BIN_INDEX))

    pairs = {
        "magnitude_and_depth": (linear_bin("mag", 0.5), log2_bin("depth_km", 5)),
        "position": (linear_bin("latitude", 10), linear_bin("longitude", 10)),
        "magnitude_and_stations": (linear_bin("mag", 1), log2_bin("nst", 2)),
        "stations_and_gap": (log2_bin("nst", 2), linear_bin("gap", 45)),
        "residual_and_distance": (log2_bin("rms", 0.2), log2_bin("dmin", 0.5)),
        "errors": (log2_bin("magerror", 0.05), log2_bin("deptherror", 1)),
    }
    return {
        name: first * (2 * _MAX_BIN_INDEX + 1) + second
        for name, (first, second) in pairs.items()
    }


def score_reports(raw: DataFrame) -> DataFrame:
    """Return each report with its anomaly `score` and the top contributor, if any, as `reason`.

    Network codes are lowercased, both for grouping and in the output.
    """
    pair_bins = _bin_feature_pairs()
    reports = raw.withColumn(
        "net", coalesce_unknown(ascii_lower(col("net")))
    ).withColumns(pair_bins)
    histogram_window = Window.partitionBy("net", "view")
    frequency = col("share")
    surprisal = -log2("share")
    rare_bins = broadcast_if_small(
        reports.unpivot("net", list(pair_bins), "view", "bin")
        .filter(isnotnull("bin"))
        .groupBy("net", "view", "bin")
        .count()
        .withColumn("share", col("count") / F.sum("count").over(histogram_window))
        .withColumn(
            "excess",
            F.round(surprisal - F.sum(frequency * surprisal).over(histogram_window), 6),
        )
        .filter(col("excess") >= _MIN_EXCESS_BITS)
        .select("net", "view", "bin", "excess")
    )
    for pair in pair_bins:
        lookup = rare_bins.filter(col("view") == pair).drop("view")
        reports = reports.join(
            lookup.toDF("net", pair, f"{pair}_bits"), ["net", pair], "left"
        )

    scores = {pair: coalesce(f"{pair}_bits", lit(0.0)) for pair in pair_bins}
    rules = catalogue_rules()
    for rule in ("bad_position", "bad_depth", "bad_gap"):
        scores[rule] = when(rules[rule], _IMPOSSIBLE_VALUE_BITS).otherwise(0.0)
    top_contributor = greatest(
        *(
            struct(scores[name].alias("bits"), lit(name).alias("view"))
            for name in scores
        )
    )
    return reports.select(
        "net",
        *_REPORT_COLUMNS,
        sum(scores.values()).alias("score"),
        when(top_contributor["bits"] > 0, top_contributor["view"]).alias("reason"),
    )


def rank_anomalies(raw: DataFrame, min_score: float = MIN_ANOMALY_SCORE) -> DataFrame:
    """Rank reports scoring at least `min_score` within each network, with a 1-based `position`.

    Rows identical in all output columns are deduplicated, with their count stored in `copies`.
    """
    anomalies = score_reports(raw).filter(col("score") >= min_score)
    deduplicated = checkpointed(
        anomalies.groupBy(*anomalies.columns).agg(count("*").alias("copies"))
    )
    order_by = [desc("score"), *_REPORT_COLUMNS]
    ranked = with_running_totals(deduplicated, ["net"], order_by, {"position": lit(1)})
    return ranked.select(
        "net", "position", *_REPORT_COLUMNS, "score", "reason", "copies"
    )


@job
def flag_unusual_reports(
    spark: SparkSession, data_dir: str, min_score: float = MIN_ANOMALY_SCORE
) -> DataFrame:
    """List each network's most anomalous reports and the main reason each was flagged."""
    return rank_anomalies(read_raw_quakes(spark, data_dir), min_score)

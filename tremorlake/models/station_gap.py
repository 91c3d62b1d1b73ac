"""Estimate the azimuthal gap between stations, which narrows as more stations record an event."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expm1, isnotnull, isnull, log1p

from tremorlake.defaults import LAST_YEAR
from tremorlake.functions.times import year_start
from tremorlake.models.regression import clip_feature, fit_linear_regression, indicator
from tremorlake.registry import job
from tremorlake.sources.inputs import read_raw_quakes

FULL_CIRCLE_DEGREES = 360


def estimate_gaps(raw: DataFrame, score_from: int = LAST_YEAR) -> DataFrame:
    """Return `predicted_gap` for rows from year `score_from` on or with a null gap.

    The model is fitted in log space, so it predicts the typical gap and is not skewed by wide ones.
    """
    log_features = {
        name: log1p(clip_feature(col(name), 0, 1000, default=0))
        for name in ("nst", "magnst", "dmin", "rms")
    }
    # Use proxies for station coverage when the count of locating stations (`nst`) is missing.
    proxies = [
        log_features["magnst"],
        indicator(isnull("magnst")),
        clip_feature(col("mag"), 0, 10, 4),
    ]
    nst_missing = indicator(log_features["nst"] == 0)
    features = [
        log_features["nst"],
        log_features["dmin"],
        log_features["rms"],
        nst_missing,
        *proxies,
        *(nst_missing * feature for feature in proxies),
    ]
    before_cutoff = col("time") < year_start(score_from)
    valid_df = raw.filter(isnotnull("time"))
    train_df = valid_df.filter(
        before_cutoff & col("gap").between(0, FULL_CIRCLE_DEGREES)
    )
    estimate = expm1(fit_linear_regression(train_df, features, log1p("gap")))
    predicted_gap = clip_feature(
        estimate, 0, FULL_CIRCLE_DEGREES, default=FULL_CIRCLE_DEGREES / 2
    )
    return valid_df.filter(~before_cutoff | isnull("gap")).select(
        "id", "time", "gap", predicted_gap.alias("predicted_gap")
    )


@job
def impute_station_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing station gaps, since filling them with zero would imply perfect coverage."""
    return estimate_gaps(read_raw_quakes(spark, data_dir))

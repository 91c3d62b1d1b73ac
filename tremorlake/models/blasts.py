"""Classify events as blasts or natural. Blasts tend to be small, shallow and set off in daytime."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    hour,
    isnotnull,
    isnull,
    lit,
    minute,
    pmod,
    sin,
    when,
)

from tremorlake.defaults import LAST_YEAR
from tremorlake.functions.geo import has_valid_position
from tremorlake.functions.labels import is_blast
from tremorlake.functions.times import year_start
from tremorlake.models.regression import (
    clip_feature,
    fit_logistic_regression,
    quantize_feature,
    indicator,
)
from tremorlake.registry import job
from tremorlake.sources.inputs import read_raw_quakes


def score_blasts(raw: DataFrame, score_from: int = LAST_YEAR) -> DataFrame:
    """Predict the blast `probability` for rows from year `score_from` on or with a null type."""
    depth = quantize_feature(clip_feature(col("depth_km"), -4, 12, default=10), 0.5)
    utc_hour = hour("time") + minute("time") / 60
    solar_hour = pmod(quantize_feature(utc_hour + col("longitude") / 15, 1), lit(24))
    solar_angle = when(has_valid_position(), solar_hour * (math.pi / 12))
    features = [
        quantize_feature(clip_feature(col("mag"), 2, 5, default=3), 0.1),
        depth,
        F.abs(depth),
        indicator(isnull("depth_km")),
        coalesce(cos(solar_angle), lit(0)),
        coalesce(sin(solar_angle), lit(0)),
    ]
    is_training = (col("time") < year_start(score_from)) & isnotnull("type")
    valid_df = raw.filter(isnotnull("time"))
    probability = fit_logistic_regression(
        valid_df.filter(is_training), features, is_blast()
    )
    return valid_df.filter(~is_training).select(
        "id", "time", is_blast().alias("is_blast"), probability.alias("probability")
    )


@job
def classify_blasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each event's blast probability so that blasts can be excluded from statistics."""
    return score_blasts(read_raw_quakes(spark, data_dir))

"""Predict the tsunami flag, which is mostly set for strong, shallow offshore earthquakes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from tremorlake.defaults import LAST_YEAR
from tremorlake.functions.labels import has_tsunami_flag
from tremorlake.functions.times import year_start
from tremorlake.models.regression import (
    clip_feature,
    fit_logistic_regression,
    quantize_feature,
    indicator,
)
from tremorlake.registry import job
from tremorlake.sources.inputs import read_raw_quakes


def score_tsunamis(raw: DataFrame, score_from: int = LAST_YEAR) -> DataFrame:
    """Predict the tsunami flag `probability` from year `score_from` on, training on prior years."""
    features = [
        quantize_feature(clip_feature(col("mag"), 2, 10, default=4), 0.1),
        quantize_feature(clip_feature(col("depth_km"), 0, 700, default=10) / 100, 0.1),
        indicator(isnull("mag")),
        # A place without a ", <country>" suffix is a sea, a ridge or an offshore region.
        indicator(~col("place").contains(",")),
    ]
    labelled_df = raw.filter(col("tsunami").isin(0, 1))
    is_training = col("time") < year_start(score_from)
    probability = fit_logistic_regression(
        labelled_df.filter(is_training), features, has_tsunami_flag()
    )
    return labelled_df.filter(~is_training).select(
        "id", "time", "tsunami", probability.alias("probability")
    )


@job
def predict_tsunami_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tsunami flag classifier on earlier years and score the latest year."""
    return score_tsunamis(read_raw_quakes(spark, data_dir))

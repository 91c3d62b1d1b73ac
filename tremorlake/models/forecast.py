"""Forecast monthly earthquake counts per country one year ahead.

Aftershock bursts are unpredictable and would inflate a mean, so the baseline is the median of the
country's recent months. A forecast can also include a seasonal term (the same month a year earlier)
and the global growth trend. These options are selected by backtesting on the last training year.
"""

import logging
from itertools import product, starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    lag,
    log1p,
    months_between,
    percentile,
    regr_slope,
    when,
)

from tremorlake.analysis.time_series import build_monthly_series
from tremorlake.cleaning.clean import read_cleaned
from tremorlake.defaults import FIRST_YEAR, LAST_YEAR
from tremorlake.functions.times import year_start
from tremorlake.registry import job
from tremorlake.scratch import checkpointed

log = logging.getLogger(__name__)


class _ForecastMethod(NamedTuple):
    months: int
    grows: bool
    seasonal_weight: float

    def forecast(self, origin: int, growth: float) -> Column:
        """Build the forecast column from the history before month index `origin`."""
        month = col("month")
        country_window = Window.partitionBy("country")
        trend = exp(growth * self.grows * month)
        detrended = col("quakes") / trend
        recent = when(month.between(origin - self.months, origin - 1), detrended)
        baseline = percentile(recent, 0.5).over(country_window)
        if not self.seasonal_weight:
            return trend * baseline
        seasonal = coalesce(
            lag(detrended, 12).over(country_window.orderBy(month)), baseline
        )
        return trend * (
            self.seasonal_weight * seasonal + (1 - self.seasonal_weight) * baseline
        )


_CANDIDATE_METHODS = [
    *starmap(_ForecastMethod, product((12, 24, 48), (False, True), [0.0])),
    *starmap(_ForecastMethod, product([12], (False, True), (0.5, 1.0))),
]


def forecast_counts(
    quakes: DataFrame,
    first_year: int = FIRST_YEAR,
    year: int = LAST_YEAR,
    min_rows: int = 60,
) -> DataFrame:
    """Return monthly `forecast` and `actual` counts for `year`, training only on earlier years.

    Countries with fewer than `min_rows` rows in the training years are excluded.
    """
    # Month 0 is January of the forecast year. Each window partition holds one row per month.
    month = col("month")
    history_count = F.sum(when(month < 0, col("quakes"))).over(
        Window.partitionBy("country")
    )
    series = checkpointed(
        build_monthly_series(quakes, first_year, year)
        .withColumn(
            "month", months_between("month_start", year_start(year).cast("date"))
        )
        .withColumn("history", history_count)
        .filter(col("history") >= min_rows)
    )
    global_series = series.groupBy("month").agg(log1p(F.sum("quakes")).alias("level"))
    slopes = (
        regr_slope(when(month < origin, col("level")), month) for origin in (-12, 0)
    )
    backtest_growth, growth = (
        slope or 0.0 for slope in global_series.agg(*slopes).first()
    )

    method = _select_best_method(series, backtest_growth)
    log.info(
        "Forecasting by %s; worldwide growth is %.2f%% a month", method, 100 * growth
    )
    return (
        series.withColumn("forecast", method.forecast(0, growth))
        .filter(month >= 0)
        .select("country", "month_start", col("quakes").alias("actual"), "forecast")
    )


def _select_best_method(series: DataFrame, growth: float) -> _ForecastMethod:
    errors = {
        f"error_{index}": F.abs(method.forecast(-12, growth) - col("quakes"))
        for index, method in enumerate(_CANDIDATE_METHODS)
    }
    backtest_df = series.withColumns(errors).filter(col("month").between(-12, -1))
    total_errors = [
        total or 0.0 for total in backtest_df.agg(*map(F.sum, errors)).first()
    ]
    return _CANDIDATE_METHODS[total_errors.index(min(total_errors))]


@job
def forecast_monthly_counts(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    year: int = LAST_YEAR,
) -> DataFrame:
    """Forecast each country's monthly counts for a year and return them with the actual counts."""
    return forecast_counts(read_cleaned(spark, data_dir), first_year, year)

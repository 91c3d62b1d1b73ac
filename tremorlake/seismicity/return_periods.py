"""Estimate return periods of large earthquakes per country from the magnitude-frequency law.

A country's small events often follow a different slope from its large ones, because local networks
and swarms inflate their counts. The fit therefore starts at the lowest magnitude whose b-value
agrees with those at all higher cutoffs, rather than at the modal magnitude (after Cao and Gao,
2002). Each estimate is then validated against the observed event count.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    exp,
    expm1,
    inline,
    isnotnull,
    isnull,
    lit,
    sqrt,
    struct,
)

from tremorlake.defaults import FIRST_YEAR, LAST_YEAR
from tremorlake.functions.labels import is_blast
from tremorlake.functions.text import country_of
from tremorlake.functions.times import within_years
from tremorlake.operators.grouping import greatest_per_key, least_per_key
from tremorlake.registry import job
from tremorlake.scratch import checkpointed
from tremorlake.seismicity.magnitude_law import HALF_BIN_WIDTH, count_by_magnitude_bin
from tremorlake.sources.inputs import read_raw_quakes

# In standard errors: the allowed difference between two slopes, the half-width of a 95% confidence
# interval, and the allowed difference between observed and expected counts.
_SLOPE_TOLERANCE = 2.5
_INTERVAL_Z_SCORE = 1.96
_COUNT_TOLERANCE = 1.645


def select_natural_events(
    raw_events: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Return `country` and `mag` from the latest record for each id.

    Excludes blasts, events without a place, and events outside the given years.
    """
    versions = raw_events.select("id", "updated", "time", "mag", "place", "type")
    is_natural = isnull("type") | ~is_blast()
    return (
        greatest_per_key(versions, ["id"], ["updated"])
        .filter(is_natural & isnotnull("place"))
        .filter(within_years(col("time"), first_year, last_year))
        .select(country_of(col("place")).alias("country"), "mag")
    )


def fit_stable_b_values(events: DataFrame, min_events: int = 20) -> DataFrame:
    """Fit each country's `b_value` to the `events_fitted` events at or above `fit_from_mag`."""
    mag_desc_window = Window.partitionBy("country").orderBy(desc("tenths"))
    sample_size = col("events_fitted")
    b_value = col("b_value")
    mean_mag = (
        F.sum(col("tenths") * col("count")).over(mag_desc_window) / sample_size / 10
    )
    margin = _SLOPE_TOLERANCE / sqrt(sample_size)
    lower_bound = F.max((1 - margin) * b_value)
    upper_bound = F.min((1 + margin) * b_value)
    stable_fits = (
        count_by_magnitude_bin(events, ["country"])
        .withColumn("fit_from_mag", col("tenths") / 10)
        .withColumn("events_fitted", F.sum("count").over(mag_desc_window))
        .withColumn(
            "b_value",
            math.log10(math.e) / (mean_mag - col("fit_from_mag") + HALF_BIN_WIDTH),
        )
        .filter(2 * sample_size >= min_events)
        .withColumn(
            "stable",
            b_value.between(
                lower_bound.over(mag_desc_window), upper_bound.over(mag_desc_window)
            ),
        )
        .filter(col("stable") & (sample_size >= min_events))
        .select("country", "fit_from_mag", sample_size, b_value)
    )
    return least_per_key(stable_fits, ["country"], ["fit_from_mag"])


def estimate_return_periods(
    events: DataFrame, years: int, mag_thresholds: Sequence[float] = (6, 7)
) -> DataFrame:
    """Estimate the return period at each of `mag_thresholds` for every country with a stable fit.

    `rate_low` and `rate_high` bound the 95% confidence interval of `events_per_year`.
    `chance_in_50_years` is the probability of at least one event at or above the threshold,
    assuming independent events. `usable` is false if the count `observed` over the catalogue's
    `years` is unlikely under the estimated rate.
    """
    events = checkpointed(events.filter(col("mag").between(0, 10)))
    threshold_counts = (
        struct(lit(float(mag)), count_if(col("mag") >= mag)) for mag in mag_thresholds
    )
    observed_counts = events.groupBy("country").agg(
        array(*threshold_counts).alias("levels")
    )
    sample_size = col("events_fitted")
    rate = col("events_per_year")
    decay_exponent = (
        math.log(10)
        * col("b_value")
        * (col("from_mag") - col("fit_from_mag") + HALF_BIN_WIDTH)
    )
    error_factor = exp(
        _INTERVAL_Z_SCORE * sqrt((1 + decay_exponent * decay_exponent) / sample_size)
    )
    # The Anscombe transform of a Poisson count has a standard error of about 1 (Anscombe, 1948).
    abs_residual = 2 * F.abs(sqrt(col("observed") + 3 / 8) - sqrt(rate * years + 3 / 8))
    metrics = {
        "rate_low": rate / error_factor,
        "rate_high": rate * error_factor,
        "return_period_years": 1 / rate,
        "chance_in_50_years": -expm1(-50 * rate),
        "usable": abs_residual <= _COUNT_TOLERANCE,
    }
    return (
        observed_counts.select(
            "country", inline("levels").alias("from_mag", "observed")
        )
        .join(fit_stable_b_values(events), "country")
        .withColumn("events_per_year", sample_size * exp(-decay_exponent) / years)
        .withColumns(metrics)
    )


@job
def return_periods_by_country(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Estimate the return periods of strong and destructive earthquakes for each country."""
    events = select_natural_events(
        read_raw_quakes(spark, data_dir), first_year, last_year
    )
    return estimate_return_periods(events, last_year - first_year + 1)

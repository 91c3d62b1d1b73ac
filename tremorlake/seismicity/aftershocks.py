"""Foreshock and aftershock counts, and aftershock decay rates, for strong earthquakes."""

import math
from collections.abc import Iterable

import numpy as np
from numpy.polynomial import Chebyshev
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    inline,
    lit,
    sequence,
    struct,
    tanh,
    transform,
    try_divide,
    when,
)

from tremorlake.functions.times import DAY, SECOND, from_epoch_micros
from tremorlake.registry import job
from tremorlake.scratch import checkpointed
from tremorlake.seismicity.events import read_events
from tremorlake.seismicity.neighbours import (
    DIRECT_COMPARISONS,
    Match,
    summarise_neighbours,
)

# Omori's law models the aftershock rate after t days as (t + c) ** -p. These set c and bound p.
OMORI_OFFSET_DAYS = 0.02
DECAY_EXPONENT_RANGE = (0.2, 3.0)

# Both achieve double precision; for the degree, this holds for delays of up to a few months.
_BISECTION_STEPS = 52
_INTERPOLATION_DEGREE = 48


def count_neighbours(
    events: DataFrame,
    min_mag: float = 6,
    radius_km: float = 50,
    window_days: int = 7,
    direct: int = DIRECT_COMPARISONS,
) -> DataFrame:
    """Count the smaller nearby events before and after each event of at least `min_mag`."""
    window_micros = window_days * DAY
    events = checkpointed(events)
    windows = array(_time_window(-window_micros, -1), _time_window(1, window_micros))
    searches = events.filter(col("mag") >= min_mag).select("*", inline(windows))
    partial_aggs = summarise_neighbours(
        searches,
        events,
        radius_km,
        window_micros,
        _summarise_matches,
        "found long, largest double, earliest long",
        direct,
    )

    is_after = col("start") > col("t")
    has_aftershocks = is_after & (col("found") > 0)
    delay = when(has_aftershocks, col("earliest") - col("t"))
    return partial_aggs.groupBy(
        "id", from_epoch_micros(col("t")).alias("time"), "mag"
    ).agg(
        F.sum(when(is_after, 0).otherwise(col("found"))).alias("foreshocks"),
        F.sum(when(is_after, col("found")).otherwise(0)).alias("aftershocks"),
        F.max(when(has_aftershocks, col("largest"))).alias("largest_aftershock"),
        (F.min(delay) / SECOND).alias("first_aftershock_seconds"),
    )


def _time_window(start: int, end: int) -> Column:
    """Build the inclusive time window from `start` to `end` microseconds after an event."""
    return struct((col("t") + start).alias("start"), (col("t") + end).alias("end"))


def _summarise_matches(
    searches: np.ndarray, matches: Iterable[Match]
) -> dict[str, np.ndarray]:
    max_time = np.iinfo(np.int64).max
    counts, largest, earliest = (
        np.full(len(searches), fill) for fill in (0, -np.inf, max_time)
    )
    for search_idx, candidates, mask in matches:
        counts[search_idx] += mask.sum(axis=1)
        np.maximum.at(
            largest, search_idx, np.where(mask, candidates["mag"], -np.inf).max(axis=1)
        )
        np.minimum.at(
            earliest, search_idx, np.where(mask, candidates["t"], max_time).min(axis=1)
        )
    return {"found": counts, "largest": largest, "earliest": earliest}


def fit_omori_decay(
    events: DataFrame,
    min_mag: float = 7,
    radius_km: float = 50,
    window_days: int = 30,
    min_count: int = 20,
    direct: int = DIRECT_COMPARISONS,
) -> DataFrame:
    """Fit the maximum-likelihood Omori exponent per event with at least `min_count` aftershocks.

    The likelihood depends on the delays only through their mean logarithm. The logarithms are
    summed during the neighbour search, so aftershock lists are never shuffled or materialised.
    """
    window_micros = window_days * DAY
    events = checkpointed(events)
    strong_events = events.filter(col("mag") >= min_mag)
    searches = strong_events.select("*", inline(array(_time_window(1, window_micros))))
    partial_aggs = summarise_neighbours(
        searches,
        events,
        radius_km,
        window_micros,
        _sum_log_delays,
        "found long, logs double",
        direct,
    )
    return (
        partial_aggs.groupBy("id", "mag")
        .agg(
            F.sum("found").alias("aftershocks"),
            try_divide(F.sum("logs"), F.sum("found")).alias("mean_log"),
        )
        .filter(col("aftershocks") >= min_count)
        .withColumn(
            "decay_exponent", _max_likelihood_exponent(col("mean_log"), window_days)
        )
        .drop("mean_log")
    )


def _sum_log_delays(
    searches: np.ndarray, matches: Iterable[Match]
) -> dict[str, np.ndarray]:
    counts = np.zeros(len(searches), np.int64)
    log_sums = np.zeros(len(searches))
    for search_idx, candidates, mask in matches:
        counts[search_idx] += mask.sum(axis=1)
        origin_times = searches["t"][search_idx]
        if len(mask) == 1 and len(origin_times) > _INTERPOLATION_DEGREE:
            log_sums[search_idx] += _interpolate_log_delay_sums(
                origin_times, candidates["t"]
            )
        else:
            delay_days = (
                np.where(mask, candidates["t"] - origin_times[:, None], 0) / DAY
            )
            log_sums[search_idx] += (np.log(delay_days + OMORI_OFFSET_DAYS) * mask).sum(
                axis=1
            )
    return {"found": counts, "logs": log_sums}


def _interpolate_log_delay_sums(
    origin_times: np.ndarray, event_times: np.ndarray
) -> np.ndarray:
    """For each origin time, sum log(delay + c) over `event_times`, which must all be later.

    The sum is a smooth function of the logarithm of the shortest delay, so it is evaluated at a
    fixed number of Chebyshev nodes and interpolated for each origin time.
    """
    first_time = event_times.min()
    days_since_first = (event_times - first_time) / DAY
    log_min_delays = np.log((first_time - origin_times) / DAY + OMORI_OFFSET_DAYS)
    interpolant = Chebyshev.interpolate(
        lambda log_delays: np.log(days_since_first + np.exp(log_delays)[:, None]).sum(
            axis=1
        ),
        _INTERPOLATION_DEGREE,
        domain=[log_min_delays.min(), log_min_delays.max() + 0.1],
    )
    return interpolant(log_min_delays)


def _max_likelihood_exponent(mean_log: Column, window_days: int) -> Column:
    """Bisect for the p at which the expected log(t + c), decreasing in p, equals `mean_log`."""
    log_start = math.log(OMORI_OFFSET_DAYS)
    log_end = math.log(window_days + OMORI_OFFSET_DAYS)
    centre = (log_start + log_end) / 2
    half_width = (log_end - log_start) / 2

    def expected_mean_log(p: Column) -> Column:
        x = (1 - p) * half_width
        # Use the Taylor expansion near p = 1 to avoid catastrophic cancellation.
        shift = when(F.abs(x) < 1e-3, x / 3).otherwise(1 / tanh(x) - 1 / x)
        return centre + half_width * shift

    def apply_bisection_step(p: Column, step: Column) -> Column:
        return when(expected_mean_log(p) > mean_log, p + step).otherwise(p - step)

    low, high = DECAY_EXPONENT_RANGE
    steps = transform(
        sequence(lit(2), lit(_BISECTION_STEPS)), lambda n: (high - low) / 2**n
    )
    return F.round(aggregate(steps, lit((low + high) / 2), apply_bisection_step), 12)


@job
def aftershock_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the foreshocks and aftershocks within 50 km and a week of every strong earthquake."""
    return count_neighbours(read_events(spark, data_dir))


@job
def aftershock_decay_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the aftershock decay rate over the month after each destructive earthquake."""
    return fit_omori_decay(read_events(spark, data_dir))

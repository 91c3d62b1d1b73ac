"""Time series analysis of earthquake activity by country.

Rows are aggregated by day or month before any window is applied, so window partition size depends
on the date range rather than the number of earthquakes.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    isnotnull,
    lag,
    lit,
    map_from_entries,
    row_number,
    sign,
    sort_array,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    when,
)

from tremorlake.cleaning.clean import read_cleaned
from tremorlake.defaults import FIRST_YEAR, LAST_YEAR
from tremorlake.functions.times import (
    SECOND,
    epoch_micros,
    from_epoch_micros,
    month_start,
    month_starts,
    within_years,
)
from tremorlake.operators.medians import exact_medians
from tremorlake.operators.ordering import with_lag_and_lead
from tremorlake.registry import job
from tremorlake.scratch import checkpointed


def build_monthly_series(
    quakes: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Return zero-filled monthly `quakes` counts for each country with data in the year range."""
    counts = (
        quakes.filter(within_years(col("time"), first_year, last_year))
        .groupBy("country", month_start(col("time")).alias("month_start"))
        .count()
    )
    counts_by_month = map_from_entries(collect_list(struct("month_start", "count")))
    return (
        counts.groupBy("country")
        .agg(counts_by_month.alias("counts"))
        .withColumn("month_start", explode(month_starts(first_year, last_year)))
        .withColumn("quakes", coalesce(try_element_at("counts", "month_start"), lit(0)))
        .drop("counts")
    )


def compute_monthly_trend(
    quakes: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Return monthly counts with a running total, 12-month moving average and year-on-year growth."""
    country_window = Window.partitionBy("country").orderBy("month_start")
    count = col("quakes")
    prior_year_count = lag(count, 12).over(country_window)
    has_full_year = row_number().over(country_window) >= 12
    return build_monthly_series(quakes, first_year, last_year).withColumns(
        {
            "running_total": F.sum(count).over(country_window),
            "avg_12_months": when(
                has_full_year, avg(count).over(country_window.rowsBetween(-11, 0))
            ),
            "growth_percentage": try_divide(
                100 * (count - prior_year_count), prior_year_count
            ),
        }
    )


def run_mann_kendall_test(
    quakes: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    z_critical: float = 1.96,
) -> DataFrame:
    """Run the Mann-Kendall test and compute the Theil-Sen slope on each country's monthly counts.

    Both compare each month with every later one, so `trend` is robust to a single earthquake swarm.
    """
    n_months = 12 * (last_year - first_year + 1)
    series = sort_array(collect_list(struct("month_start", "quakes")))["quakes"]
    later_counts_sql = "slice(counts, month + 2, size(counts))"
    slopes_sql = f"transform(counts, (a, month) -> transform({later_counts_sql}, (b, gap) -> (b - a) / (gap + 1)))"
    # Variance tie correction: each of t tied rows contributes 1/t of the term t (t - 1) (2t + 5).
    tie_count = F.count("*").over(Window.partitionBy("country", "quakes"))
    variance = (n_months * (n_months - 1) * (2 * n_months + 5) - col("ties")) / 18
    n_pairs = n_months * (n_months - 1) // 2
    s = col("s_statistic")
    z_score = col("z_score")
    trend = (
        when(z_score > z_critical, "rising")
        .when(z_score < -z_critical, "falling")
        .otherwise("none")
    )
    return (
        build_monthly_series(quakes, first_year, last_year)
        .withColumn("ties", (tie_count - 1) * (2 * tie_count + 5))
        .groupBy("country")
        .agg(
            series.alias("counts"),
            F.sum("quakes").alias("quakes"),
            F.sum("ties").alias("ties"),
        )
        .withColumn("slopes", sort_array(flatten(expr(slopes_sql))))
        .withColumn(
            "s_statistic", expr("bigint(aggregate(slopes, 0D, (s, x) -> s + sign(x)))")
        )
        .select(
            "country",
            "quakes",
            s,
            expr(
                f"(slopes[{(n_pairs - 1) // 2}] + slopes[{n_pairs // 2}]) / 2 AS slope_per_month"
            ),
            when(s == 0, 0.0)
            .otherwise((s - sign(s)) / sqrt(variance))
            .alias("z_score"),
        )
        .withColumn("trend", trend)
    )


def detect_rate_spikes(
    quakes: DataFrame, min_quakes: int = 5, factor: float = 5
) -> DataFrame:
    """Find days with at least `min_quakes` events and over `factor` times the prior 30-day mean."""
    daily_counts = (
        quakes.filter(isnotnull("time"))
        .groupBy("country", col("time").cast("date").alias("day"))
        .agg(F.count("*").alias("quakes"), F.max("mag").alias("max_mag"))
    )
    trailing_window = (
        Window.partitionBy("country").orderBy(unix_date("day")).rangeBetween(-30, -1)
    )
    count = col("quakes")
    trailing_count = col("previous_30_days")
    return (
        daily_counts.withColumn(
            "previous_30_days", coalesce(F.sum(count).over(trailing_window), lit(0))
        )
        .filter((count >= min_quakes) & (30 * count > factor * trailing_count))
        .select("country", "day", count, trailing_count, "max_mag")
    )


def compute_interevent_times(
    quakes: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Compute each country's median and maximum interval between consecutive distinct event times."""
    quakes_in_range = quakes.filter(within_years(col("time"), first_year, last_year))
    event_times = quakes_in_range.select(
        "country", epoch_micros(col("time")).alias("t")
    ).distinct()
    intervals = checkpointed(
        with_lag_and_lead(event_times, ["country"], ["t"])
        .filter(isnotnull("following"))
        .select(
            "country", "t", ((col("following.t") - col("t")) / SECOND).alias("seconds")
        )
    )
    max_interval = F.max(struct("seconds", (-col("t")).alias("earliness")))
    stats = intervals.groupBy("country").agg(
        F.count("*").alias("waits"), max_interval.alias("longest")
    )
    return stats.join(
        exact_medians(intervals, ["country"], "seconds"), "country"
    ).select(
        "country",
        "waits",
        col("median").alias("median_wait_seconds"),
        col("longest.seconds").alias("longest_wait_seconds"),
        from_epoch_micros(-col("longest.earliness")).alias("longest_wait_start"),
    )


@job
def monthly_trend_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's zero-filled monthly counts, with their moving average and growth."""
    return compute_monthly_trend(read_cleaned(spark, data_dir))


@job
def trend_test_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each country's monthly counts for a significant trend and estimate its slope."""
    return run_mann_kendall_test(read_cleaned(spark, data_dir))


@job
def daily_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a country's event count spikes above its trailing average."""
    return detect_rate_spikes(read_cleaned(spark, data_dir))


@job
def quiet_periods_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and maximum time between earthquakes in each country."""
    return compute_interevent_times(read_cleaned(spark, data_dir))

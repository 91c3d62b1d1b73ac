"""Questions on regional seismic activity and trends over time."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bool_or,
    col,
    count,
    current_date,
    isnotnull,
    lit,
    when,
    year,
)

from tremorlake.cleaning.clean import read_cleaned
from tremorlake.defaults import REPORT_DATE
from tremorlake.functions.labels import is_deep_focus, is_shallow_focus
from tremorlake.functions.numbers import round_half_away
from tremorlake.operators.grouping import top_rows
from tremorlake.registry import job

RECENT_YEARS = 5


def _years_before(today: date | None, years: int) -> Column:
    reference_date = current_date() if today is None else lit(today)
    return add_months(reference_date, -12 * years).cast("timestamp_ntz")


def strongest_countries_lately(
    quakes: DataFrame,
    today: date | None = None,
    years: int = RECENT_YEARS,
    more_than: int = 5,
    limit: int = 5,
) -> DataFrame:
    """Return the top `limit` countries by mean magnitude since `years` years before `today`.

    `today` defaults to the current date. A country is ranked only if its row count in that period
    exceeds `more_than`.
    """
    cutoff = _years_before(today, years)
    # The `year` predicate is redundant with the `time` predicate, but enables partition pruning.
    recent = quakes.filter((col("time") >= cutoff) & (col("year") >= year(cutoff)))
    country_stats = (
        recent.groupBy("country")
        .agg(avg("mag").alias("average_magnitude"), count("*").alias("quake_count"))
        .filter(col("quake_count") > more_than)
    )
    # Round so that means differing only by floating-point error tie and are ordered by country.
    return country_stats.orderBy(
        F.round("average_magnitude", 9).desc(), "country"
    ).limit(limit)


def months_with_both_depths(quakes: DataFrame) -> DataFrame:
    """Return each country and month with both a shallow-focus and a deep-focus earthquake."""
    depth = col("depth_km")
    has_both = bool_or(is_shallow_focus(depth)) & bool_or(is_deep_focus(depth))
    country_months = quakes.groupBy("country", "year", "month").agg(
        has_both.alias("has_both")
    )
    return country_months.filter("has_both").drop("has_both")


def yearly_growth(quakes: DataFrame) -> DataFrame:
    """Return each year's count and percentage growth, which is null after a year with no rows."""
    # The window has only one row per year. A range frame avoids comparing across missing years.
    previous_year_window = Window.orderBy("year").rangeBetween(-1, -1)
    total = col("total_quakes")
    previous = col("previous_year_quakes")
    return (
        quakes.groupBy("year")
        .agg(count("*").alias("total_quakes"))
        .withColumn(
            "previous_year_quakes",
            when(isnotnull("year"), F.max(total).over(previous_year_window)),
        )
        .withColumn(
            "growth_rate_percentage",
            round_half_away(100 * (total - previous) / previous),
        )
        .orderBy("year")
    )


def most_active_regions(quakes: DataFrame, limit: int = 3) -> DataFrame:
    """Return the top `limit` countries by activity score (row count times mean magnitude)."""
    frequency = count("*")
    avg_magnitude = avg("mag")
    region_stats = quakes.groupBy("country").agg(
        frequency.alias("frequency"),
        round_half_away(avg_magnitude).alias("avg_magnitude"),
        round_half_away(frequency * avg_magnitude).alias("seismic_activity_score"),
    )
    return top_rows(region_stats, ["seismic_activity_score"], limit)


@job
def top_5_countries_recent(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Find the five countries with the highest average magnitude in the past five years."""
    is_recent = col("time") >= _years_before(today, RECENT_YEARS)
    return strongest_countries_lately(read_cleaned(spark, data_dir, is_recent), today)


@job
def shallow_and_deep_same_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the countries that had both shallow and deep earthquakes in the same month."""
    return months_with_both_depths(read_cleaned(spark, data_dir))


@job
def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year growth in the number of earthquakes."""
    return yearly_growth(read_cleaned(spark, data_dir))


@job
def top_3_active_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three most active regions by frequency and magnitude combined."""
    return most_active_regions(read_cleaned(spark, data_dir))

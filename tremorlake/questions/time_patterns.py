"""Questions on time patterns and reporting networks. Rows with a null time form their own group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, hour

from tremorlake.cleaning.clean import read_cleaned
from tremorlake.operators.grouping import count_by
from tremorlake.registry import job


def year_with_most(quakes: DataFrame) -> DataFrame:
    """Return the calendar year with the most rows."""
    return count_by(quakes, "year", "total").limit(1)


def month_with_most(quakes: DataFrame) -> DataFrame:
    """Return the month number with the most rows across all years."""
    return count_by(quakes, "month", "earthquake_count").limit(1)


def weekday_with_most(quakes: DataFrame) -> DataFrame:
    """Return the day of the week with the most rows."""
    return count_by(quakes, "day_of_week", "total_earthquakes").limit(1)


def counts_per_hour(quakes: DataFrame) -> DataFrame:
    """Count rows per UTC hour of the day, omitting hours with none."""
    by_hour = quakes.groupBy(hour("time").alias("hour_of_day"))
    return by_hour.agg(count("*").alias("total_earthquakes")).orderBy("hour_of_day")


def network_with_most(quakes: DataFrame) -> DataFrame:
    """Return the network with the most rows."""
    return count_by(quakes, "net", "total_reports").limit(1)


@job
def busiest_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the year with the most earthquakes."""
    return year_with_most(read_cleaned(spark, data_dir))


@job
def busiest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the month of the year with the most earthquakes."""
    return month_with_most(read_cleaned(spark, data_dir))


@job
def busiest_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the day of the week with the most earthquakes."""
    return weekday_with_most(read_cleaned(spark, data_dir))


@job
def quakes_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count earthquakes by hour of the day."""
    return counts_per_hour(read_cleaned(spark, data_dir))


@job
def busiest_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the network that reports the most earthquakes."""
    return network_with_most(read_cleaned(spark, data_dir))

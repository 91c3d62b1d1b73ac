"""Questions on tsunami flags and alert levels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tremorlake.cleaning.clean import read_cleaned
from tremorlake.functions.labels import ALERT_LEVELS, has_tsunami_flag
from tremorlake.operators.grouping import count_by
from tremorlake.registry import job


def yearly_tsunamis(quakes: DataFrame) -> DataFrame:
    """Count tsunami-flagged rows per year, omitting years with none."""
    flagged = quakes.filter(has_tsunami_flag())
    return (
        flagged.groupBy("year").agg(count("*").alias("tsunami_count")).orderBy("year")
    )


def alert_counts(quakes: DataFrame) -> DataFrame:
    """Count rows per alert level, highest count first."""
    level = ALERT_LEVELS.label(col("mag")).alias("alert_level")
    return count_by(quakes, level, "total_earthquakes")


@job
def tsunamis_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events flagged for a tsunami in each year."""
    return yearly_tsunamis(read_cleaned(spark, data_dir, has_tsunami_flag()))


@job
def count_by_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count earthquakes by the alert level derived from their magnitude."""
    return alert_counts(read_cleaned(spark, data_dir))

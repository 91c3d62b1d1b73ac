"""Questions on earthquake impact.

The catalogue records neither casualties nor losses. Its impact score `sig` is a proxy for both.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, desc

from tremorlake.cleaning.clean import read_cleaned
from tremorlake.functions.labels import ALERT_LEVELS, IMPACT_LEVELS
from tremorlake.operators.grouping import count_by, top_rows
from tremorlake.registry import job


def highest_impact(quakes: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top `limit` rows by impact score."""
    scored = quakes.select(
        "id", "place", "mag", col("sig").alias("impact_score"), "country"
    )
    return top_rows(scored, ["impact_score"], limit).drop("id")


def impact_per_level(quakes: DataFrame) -> DataFrame:
    """Return the mean impact score per impact level, highest first."""
    return (
        quakes.groupBy(IMPACT_LEVELS.label(col("mag")).alias("derived_alert_level"))
        .agg(avg("sig").alias("average_impact_score"))
        .orderBy(desc("average_impact_score"), "derived_alert_level")
    )


def events_per_level(quakes: DataFrame) -> DataFrame:
    """Count rows per alert level, the dashboard's proxy for economic loss."""
    level = ALERT_LEVELS.capitalised().label(col("mag"))
    return count_by(quakes, level.alias("alert_level"), "total_events")


@job
def top_5_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five events with the highest impact score."""
    return highest_impact(read_cleaned(spark, data_dir))


@job
def impact_by_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average impact score per alert level."""
    return impact_per_level(read_cleaned(spark, data_dir))

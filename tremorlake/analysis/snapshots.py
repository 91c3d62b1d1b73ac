"""End-of-day event counts for the live catalogue.

Full snapshots are never materialised. Each event's messages are reduced to the days on which its
category changed, and the daily counts are running totals of those changes.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_sub,
    explode,
    greatest,
    lag,
    lit,
    sequence,
    stack,
    struct,
    when,
)

from tremorlake.defaults import LAST_YEAR
from tremorlake.functions.labels import MAGNITUDE_CATEGORIES
from tremorlake.registry import job
from tremorlake.sources.updates import is_withdrawal, read_messages

# The delta that each change type applies to a category's event count.
_CHANGE_DELTAS = {"added": 1, "moved_in": 1, "moved_out": -1, "withdrawn": -1}


def build_daily_snapshots(
    messages: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count end-of-day live `events` and each change type per day and magnitude category."""
    baseline_day = date_sub(lit(first_day), 1)
    dated = messages.withColumn(
        "day", greatest(col("received_at").cast("date"), baseline_day)
    )
    changes = _get_category_changes(
        dated.filter(col("has_properties") & (col("day") <= last_day))
    )
    date_spine = (
        messages.sparkSession.range(1)
        .select(explode(sequence(lit(first_day), lit(last_day))).alias("day"))
        .withColumn("magnitude_category", explode(lit(MAGNITUDE_CATEGORIES.names)))
    )
    net_change = sum(delta * col(name) for name, delta in _CHANGE_DELTAS.items())
    running_window = Window.partitionBy("magnitude_category").orderBy("day")
    return (
        changes.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("day", "magnitude_category")
        .agg(*(count_if(col("change") == name).alias(name) for name in _CHANGE_DELTAS))
        .select(
            "day",
            "magnitude_category",
            F.sum(net_change).over(running_window).alias("events"),
            *_CHANGE_DELTAS
        )
        .filter(col("day") >= first_day)
    )


def _get_category_changes(messages: DataFrame) -> DataFrame:
    """A row for each `day` on which an event entered or left a `magnitude_category`."""
    category = when(~is_withdrawal(), MAGNITUDE_CATEGORIES.label(col("mag"))).alias(
        "category"
    )
    # This window runs after aggregation, so each event has at most one row per day.
    event_window = Window.partitionBy("id").orderBy("day")
    current, previous = col("now"), col("before")
    entry_type = when(previous.isNull(), "added").otherwise("moved_in")
    exit_type = when(current.isNull(), "withdrawn").otherwise("moved_out")
    return (
        messages.groupBy("id", "day")
        .agg(F.max(struct("updated", "message_id", category)).alias("version"))
        .withColumn("now", F.max("version").over(event_window)["category"])
        .withColumn("before", lag(current).over(event_window))
        .filter(~current.eqNullSafe(previous))
        .select("day", stack(lit(2), current, entry_type, previous, exit_type))
        .toDF("day", "magnitude_category", "change")
        .dropna()
    )


@job
def day_end_snapshots(
    spark: SparkSession, data_dir: str, year: int = LAST_YEAR
) -> DataFrame:
    """Report the live catalogue's end-of-day event counts, with a breakdown by change type."""
    return build_daily_snapshots(
        read_messages(spark, data_dir), date(year, 1, 1), date(year, 12, 31)
    )

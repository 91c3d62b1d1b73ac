"""Overwrite individual month partitions of the raw catalogue with a fresh download."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, lit, month
from pyspark.sql.types import BooleanType, IntegerType

from tremorlake.functions.times import within_years
from tremorlake.registry import job
from tremorlake.schema import RAW_TYPES, struct_of
from tremorlake.sources.feed import feed_events
from tremorlake.sources.inputs import read_for_parsing, read_input
from tremorlake.sources.store import Store

RAW_TABLE = "raw_by_event_month"

_PARTITION_COLUMNS = ["year", "month"]
_SCHEMA = struct_of(
    **RAW_TYPES, reloaded=BooleanType(), year=IntegerType(), month=IntegerType()
)


def store_raw_catalogue(store: Store, raw: DataFrame) -> None:
    """Write raw rows partitioned by event month, with a separate partition for null times."""
    store.save(RAW_TABLE, _partition_by_month(raw, reloaded=False), _PARTITION_COLUMNS)


def reload_year(store: Store, responses: DataFrame, year: int) -> None:
    """Overwrite only the month partitions of `year` that have events in the download.

    Events are partitioned by event time, regardless of which month was requested.
    """
    events = feed_events(responses).filter(within_years(col("time"), year, year))
    store.save_partitions(
        RAW_TABLE, _partition_by_month(events, reloaded=True), _PARTITION_COLUMNS
    )


def read_raw_table(store: Store) -> DataFrame:
    """Read the stored rows: the raw fields, the `reloaded` flag, `year` and `month`."""
    return store.load(RAW_TABLE, _SCHEMA)


def _partition_by_month(raw: DataFrame, reloaded: bool) -> DataFrame:
    df = raw.withColumns(
        {"reloaded": lit(reloaded), "year": F.year("time"), "month": month("time")}
    )
    # Late-arriving rows would create one small file per task in every partition. Rebalancing
    # produces evenly sized files per month and splits a month that is too large for one task.
    return df.selectExpr(*_SCHEMA.names).hint("rebalance", *_PARTITION_COLUMNS)


@job
def reload_months_from_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, year: int = 2024
) -> DataFrame:
    """Reload one year of the stored raw catalogue from the feed and summarise every month."""
    store = Store.open(spark, output_dir)
    if not store.has(RAW_TABLE):
        store_raw_catalogue(store, read_input(spark, data_dir, "raw_quakes"))
    reload_year(store, read_for_parsing(spark, data_dir, "feed_responses"), year)
    return (
        read_raw_table(store)
        .groupBy(*_PARTITION_COLUMNS)
        .agg(
            count("*").alias("quakes"),
            count_distinct("id").alias("events"),
            F.max("updated").alias("last_updated"),
            bool_or("reloaded").alias("reloaded"),
        )
    )

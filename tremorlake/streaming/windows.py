"""Streaming counts over event-time windows.

By default, windows stay open indefinitely because files can arrive in any order. If files are
known to arrive roughly in order, `close_after` (such as "30 days") sets a watermark: Spark then
evicts the state of older windows and drops any late messages for them.
"""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    timestamp_micros,
    when,
    window,
)

from tremorlake.functions.text import country_of, coalesce_unknown
from tremorlake.functions.times import epoch_micros
from tremorlake.registry import job
from tremorlake.sources.store import Store
from tremorlake.sources.updates import stream_messages
from tremorlake.sources.versioned_table import VersionedTable
from tremorlake.streaming.runner import (
    create_parquet_sink,
    run_until_caught_up,
    create_foreach_batch_sink,
    is_late,
    filter_on_time_reports,
)

LATE_MESSAGES_TABLE = "late_messages"


def count_by_hour(
    store: Store, messages: DataFrame, close_after: str | None = None
) -> DataFrame:
    """Maintain hourly message and event counts per network. Late messages go to a side output."""
    key = ["window_start", "net"]
    reports = filter_on_time_reports(messages).withColumns(
        {
            "window_start": window("time", "1 hour")["start"],
            "net": coalesce_unknown(col("net")),
        }
    )
    counts = _aggregate_window_totals(
        reports, key, {"messages": "message_id", "events": "id"}, close_after
    )
    table = VersionedTable(store, "hourly_network_counts", counts.schema, key)
    run_until_caught_up(
        store,
        hourly_network_counts=create_foreach_batch_sink(counts, table.write),
        late_messages=create_parquet_sink(
            messages.filter(is_late()), store.path(LATE_MESSAGES_TABLE)
        ),
    )
    return table.read()


def count_by_sliding_day(
    store: Store, messages: DataFrame, close_after: str | None = None
) -> DataFrame:
    """Maintain event counts per country over 24-hour windows that slide every six hours."""
    key = ["window_start", "country"]
    reports = (
        filter_on_time_reports(messages)
        .withColumn("country", coalesce_unknown(country_of(col("place"))))
        .withColumn("window_start", window("time", "24 hours", "6 hours")["start"])
    )
    counts = _aggregate_window_totals(reports, key, {"events": "id"}, close_after)
    table = VersionedTable(store, "sliding_country_activity", counts.schema, key)
    run_until_caught_up(
        store, sliding_country_activity=create_foreach_batch_sink(counts, table.write)
    )
    window_end = (col("window_start") + expr("INTERVAL 24 HOURS")).alias("window_end")
    return table.read().select(
        "window_start", window_end, "country", "events", "max_mag"
    )


def _aggregate_window_totals(
    reports: DataFrame,
    key: Sequence[str],
    distinct_columns: Mapping[str, str],
    close_after: str | None,
) -> DataFrame:
    """Compute `max_mag` and distinct counts of `distinct_columns` (alias to column) per `key`.

    Streaming does not support distinct aggregates, and a set per window would grow in one state
    row. Instead, each value is exploded into its own row and deduplicated before aggregation.
    """

    def add_event_time(df: DataFrame) -> DataFrame:
        # Watermarks require a TIMESTAMP column and do not support TIMESTAMP_NTZ.
        df = df.withColumn(
            "instant", timestamp_micros(epoch_micros(col("window_start")))
        )
        return df.withWatermark("instant", close_after) if close_after else df

    columns = distinct_columns.values()
    single_value_structs = (
        struct(
            *(
                when(lit(name == selected_column), col(name)).alias(name)
                for name in columns
            )
        )
        for selected_column in columns
    )
    exploded_values = reports.select(*key, inline(array(*single_value_structs)))
    distinct_values = add_event_time(
        exploded_values.mapInArrow(_deduplicate_batches, exploded_values.schema)
    ).dropDuplicates()
    count_exprs = (
        count(column).alias(name) for name, column in distinct_columns.items()
    )
    return (
        distinct_values.unionByName(
            add_event_time(reports.select(*key, "mag")), allowMissingColumns=True
        )
        .groupBy(*key, "instant")
        .agg(*count_exprs, F.max("mag").alias("max_mag"))
        .drop("instant")
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle, unlike streaming `dropDuplicates`."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        yield from table.group_by(table.column_names, use_threads=False).aggregate(
            []
        ).to_batches()


@job
def stream_hourly_network_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    close_after: str | None = None,
) -> DataFrame:
    """Count reports per network and event-time hour, routing late ones to a side output."""
    store = Store.open(spark, output_dir)
    return count_by_hour(store, stream_messages(spark, data_dir), close_after)


@job
def stream_sliding_country_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    close_after: str | None = None,
) -> DataFrame:
    """Track each country's activity over 24-hour windows that slide every six hours."""
    store = Store.open(spark, output_dir)
    return count_by_sliding_day(store, stream_messages(spark, data_dir), close_after)

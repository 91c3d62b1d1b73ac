"""Find pairs of events that are close in space and time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, isnotnull, least, struct

from tremorlake.functions.geo import (
    SPACE_AXES,
    arc_to_chord_km,
    distance_km,
    squared_chord,
)
from tremorlake.functions.text import ascii_lower
from tremorlake.functions.times import SECOND, from_epoch_micros
from tremorlake.operators.grid import Grid, around
from tremorlake.operators.joins import sharded_join
from tremorlake.operators.ordering import with_lag_and_lead
from tremorlake.registry import job
from tremorlake.scratch import checkpointed
from tremorlake.seismicity.events import read_events


def find_duplicate_reports(
    events: DataFrame, max_km: float = 100, max_seconds: int = 16
) -> DataFrame:
    """Return event pairs from different networks (`net`) within `max_km` and `max_seconds`.

    Each event is first joined to the other networks that reported nearby shortly afterwards, then
    only to their events. This avoids generating same-network pairs, however dense the reports are.
    """
    reach = arc_to_chord_km(max_km)
    window_micros = max_seconds * SECOND
    grid = Grid(8 * reach, 4 * window_micros)
    a, b = col("a"), col("b")
    reports = checkpointed(
        events.filter(isnotnull("net"))
        .select(
            ascii_lower(col("net")).alias("net"),
            struct("id", "t", *SPACE_AXES).alias("b"),
        )
        .withColumn("cell", grid.cell(b))
    )
    searches = reports.select(col("net").alias("own_net"), b.alias("a"))
    replicated_searches = grid.cover(
        searches, around(a, reach, a["t"], a["t"] + window_micros)
    )
    cell_networks = reports.select("cell", "net").distinct()
    cross_network_searches = sharded_join(
        cell_networks, replicated_searches, ["cell"], spread_by="a.id"
    ).filter("own_net != net")
    time_delta = b["t"] - a["t"]
    b_is_later = (time_delta > 0) | ((time_delta == 0) & (a["id"] < b["id"]))
    return (
        sharded_join(cross_network_searches, reports, ["cell", "net"], spread_by="b.id")
        .filter(
            b_is_later
            & (time_delta <= window_micros)
            & (squared_chord(a, b) <= reach**2)
        )
        .select(
            least(a["id"], b["id"]).alias("id_a"),
            greatest(a["id"], b["id"]).alias("id_b"),
            (time_delta / SECOND).alias("seconds_apart"),
            distance_km(a, b).alias("distance_km"),
        )
    )


def find_close_successors(
    events: DataFrame, max_km: float = 50, max_seconds: int = 3600
) -> DataFrame:
    """Pair each event with the next one worldwide, if it is within `max_km` and `max_seconds`."""
    next_event = col("following")
    pairs = with_lag_and_lead(events.drop("mag"), [], ["t", "id"]).select(
        col("id").alias("first_id"),
        next_event["id"].alias("second_id"),
        from_epoch_micros(col("t")).alias("first_time"),
        ((next_event["t"] - col("t")) / SECOND).alias("seconds_apart"),
        distance_km(struct(*SPACE_AXES), next_event).alias("distance_km"),
    )
    return pairs.filter(
        (col("seconds_apart") <= max_seconds) & (col("distance_km") <= max_km)
    )


@job
def cross_network_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find probable duplicates: one earthquake reported by two networks under different ids."""
    return find_duplicate_reports(read_events(spark, data_dir, extra=["net"]))


@job
def consecutive_close_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive earthquakes within 50 km and one hour of each other."""
    return find_close_successors(read_events(spark, data_dir))

"""Spatial lattices and per-event histories for the triggering model.

An event covers its own cell and the eight adjacent ones on a fine lattice. A strong event also does
so on a coarser lattice for its magnitude class. A layer is one class on one lattice. An event's
history counts all earlier events (sources) that cover it, at microsecond precision, by kind: layer,
own or adjacent cell, and delay bin. A bin's count is the difference between a cell's running totals
at the two bin edges, so no self-join is needed and the cost per event is independent of swarm size.

Events are shuffled once, to every tile they may cover, and totals are looked up within each tile.
A skewed tile is split into time slices, each of which receives the running totals at its start.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    arrow_udf,
    ceil,
    col,
    cos,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lead,
    least,
    lit,
    pmod,
    posexplode,
    posexplode_outer,
    radians,
    sequence,
    struct,
)

from tremorlake.functions.geo import EARTH_RADIUS_KM
from tremorlake.functions.times import DAY, HOUR
from tremorlake.seismicity.tiles import (
    ROWS_PER_SLICE,
    replicate_to_tiles,
    estimate_slice_boundaries,
    with_slices,
)

# Lower bound of each magnitude class after the first.
MAG_CLASS_EDGES = (4, 5, 6, 7)
NUM_MAG_CLASSES = len(MAG_CLASS_EDGES) + 1
# Magnitude class and cell size of each layer. The largest cell size of a class equals the
# aftershock window radius of its strongest events (Gardner and Knopoff, 1974).
LAYER_CLASSES = (0, 1, 2, 3, 4, 2, 3, 4)
LAYER_KM = (41, 41, 41, 41, 41, 54, 71, 150)
# The last edge is the maximum delay at which an event can be a parent. It matches the longest
# aftershock window, that of magnitude 10.
DELAY_EDGES = (0, HOUR, 12 * HOUR, 4 * DAY, 30 * DAY, 365 * DAY, 1146 * DAY)

# Whether an event is in its source's own cell or an adjacent one.
_SIDES = ("own", "around")

# A kind is a flat index into an array of this shape.
KIND_SHAPE = (len(LAYER_KM), len(_SIDES), len(DELAY_EDGES) - 1)
NUM_KINDS = math.prod(KIND_SHAPE)

# The background rate is constant within a region: one degree of latitude high and about as wide.
REGION_KM = math.radians(EARTH_RADIUS_KM)
NUM_REGIONS = 180 * 360

# Radix for packing cell indices. It exceeds the row and column count of every lattice.
_BASE = 2**11
_CELL_DEGREES = np.array(LAYER_KM) / REGION_KM
_NEIGHBOUR_OFFSETS = np.array([[-1], [0], [1]])

_EVENTS_PER_BATCH = 8192


def assign_to_lattice(events: DataFrame) -> DataFrame:
    """Select each event's `id`, `t`, `mag` and position, and add its `mag_class` and `region`."""
    lat_band = least(floor(col("latitude") + 90), lit(179))
    num_sectors = ceil(360 * cos(radians(lat_band - 89.5)))
    sector = pmod(floor((col("longitude") + 180) / 360 * num_sectors), num_sectors)
    return events.select(
        *("id", "t", "mag", "latitude", "longitude"),
        sum((col("mag") >= edge).cast("int") for edge in MAG_CLASS_EDGES).alias(
            "mag_class"
        ),
        (lat_band * 360 + sector).alias("region"),
    )


def with_histories(
    lattice_events: DataFrame,
    batch_transform: (
        tuple[Callable[[pa.RecordBatch], pa.RecordBatch], str] | None
    ) = None,
    slice_rows: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Return each event's `id`, `t`, `mag`, `region` and `history`, an array of kinds and counts.

    `latest` holds the id of the most recent event of each of those kinds. The output is many times
    larger than the catalogue. To reduce it, pass `batch_transform`: a function applied to each
    batch within its task, and the schema of the rows that the function returns.
    """
    base_ddl = lattice_events.select("id", "t", "mag", "region").schema.toDDL()
    id_type = lattice_events.schema["id"].dataType.simpleString()
    history_schema = f"{base_ddl}, history array<struct<kind: long, count: long>>, latest array<{id_type}>"
    transform, schema = batch_transform or (lambda batch: batch, history_schema)

    def process_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sort_keys = [(name, "ascending") for name in ("t", "mag", "id")]
        yield from map(
            transform,
            _compute_histories(pa.concat_batches(list(batches)).sort_by(sort_keys)),
        )

    rows = _assign_to_slices(_replicate_sources(lattice_events), slice_rows)
    return rows.groupBy("tile", "slice").applyInArrow(process_slice, schema)


def _replicate_sources(lattice_events: DataFrame) -> DataFrame:
    """Replicate each event to every `layer` of its class and every `tile` it may cover there.

    `asks` flags the one replica for which the event's history is computed.
    """
    layered = lattice_events.select(
        "*", posexplode(lit(list(LAYER_CLASSES))).alias("layer", "holds")
    )
    # Coverage extends at most two cells from an event, and cells span more longitude near a pole.
    margin_cells = 2.001
    cell_degrees = lit(_CELL_DEGREES.tolist())[col("layer")]
    max_abs_lat = least(F.abs("latitude") + (margin_cells + 1) * cell_degrees, lit(90))
    num_columns = greatest(
        floor(360 * cos(radians(max_abs_lat)) / cell_degrees), lit(1)
    )
    replicas = replicate_to_tiles(
        layered.filter("holds = mag_class"),
        margin_cells * cell_degrees,
        margin_cells * 360 / num_columns,
    )
    is_query = col("is_home") & (col("layer") == col("mag_class"))
    return replicas.withColumn("asks", is_query).drop("holds", "mag_class", "is_home")


def _assign_to_slices(sources: DataFrame, slice_rows: int) -> DataFrame:
    """Build the input rows of each tile `slice`. A row adds `weight` to the totals at its `edges`.

    `edges` is a bitmask of delay edges. A source is replicated to each slice where it crosses one.
    """
    boundaries = estimate_slice_boundaries(sources, DELAY_EDGES, slice_rows)
    edge_bits = [1 << edge for edge in range(len(DELAY_EDGES))]
    sources = sources.withColumn("weight", lit(1).cast("long"))
    unsliced = sources.withColumns({"slice": lit(1), "edges": lit(sum(edge_bits))})
    if not boundaries:
        return unsliced
    is_skewed = col("tile").isin(*boundaries)
    slice_id = col("slice")
    skewed_sources = with_slices(sources.filter(is_skewed), DELAY_EDGES, boundaries)
    edge_mask = sum(
        (col("passes")[edge] == slice_id).cast("int") * bit
        for edge, bit in enumerate(edge_bits)
    )
    target_slices = array_distinct(array_append("passes", col("happens")))
    replicas = (
        skewed_sources.withColumn("slice", explode(target_slices))
        .filter(slice_id > 0)
        .withColumns(
            {"edges": edge_mask, "asks": col("asks") & (col("happens") == slice_id)}
        )
        .drop("happens", "passes")
    )
    rows = unsliced.filter(~is_skewed).unionByName(replicas)
    return rows.unionByName(_carried(skewed_sources), allowMissingColumns=True)


def _carried(skewed_sources: DataFrame) -> DataFrame:
    """Build carry-over rows per slice and edge for sources that crossed the edge in earlier slices.

    Sources covering the same cells are collapsed into the latest one, with their count as `weight`.
    """
    coverage_key = arrow_udf(_coverage_key, "long")("layer", "latitude", "longitude")
    source = struct("t", "mag", "id", "layer", "latitude", "longitude")
    slice_window = Window.partitionBy("tile", "reach", "edge").orderBy(desc("slice"))
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        "weight": F.sum("weight").over(running_window),
        "last": F.max("last").over(running_window),
        "until": lead("slice", default=1).over(slice_window),
    }
    return (
        skewed_sources.withColumn("reach", coverage_key)
        .groupBy("tile", "reach", "passes")
        .agg(count("*").alias("weight"), F.max(source).alias("last"))
        .repartition("tile", "reach")
        .select("*", posexplode_outer("passes").alias("edge", "slice"))
        .filter("slice > 1")
        .withColumns(running_totals)
        .filter("until < slice")
        .select(
            *("tile", "last.*", "weight"),
            explode(sequence("until", col("slice") - 1)).alias("slice"),
            expr("shiftleft(1, edge)").alias("edges"),
            lit(False).alias("asks"),
        )
    )


def _compute_histories(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield one slice's histories in batches of nearby events. `rows` must be sorted by time."""
    t, layers, latitude, longitude, weight, edge_mask = (
        rows[name].to_numpy()
        for name in ("t", "layer", "latitude", "longitude", "weight", "edges")
    )
    keys = _build_source_keys(layers, latitude, longitude)
    edge_weights = [
        weight * (edge_mask >> edge & 1) for edge in range(len(DELAY_EDGES))
    ]
    query_idx = np.flatnonzero(rows["asks"].to_numpy(zero_copy_only=False))
    query_idx = query_idx[
        np.argsort(
            _cell_index(0, latitude[query_idx], longitude[query_idx]), kind="stable"
        )
    ]

    for start in range(0, len(query_idx), _EVENTS_PER_BATCH):
        batch_idx = query_idx[start : start + _EVENTS_PER_BATCH]
        rows_before_edge = t.searchsorted(t[batch_idx] - np.array(DELAY_EDGES)[:, None])
        counts, latest = np.zeros((2, *KIND_SHAPE, len(batch_idx)), np.int64)
        for layer in range(KIND_SHAPE[0]):
            cells = _cell_index(layer, latitude[batch_idx], longitude[batch_idx])
            for side in range(len(_SIDES)):
                start_keys = (cells * len(_SIDES) + side) * len(rows)
                counts[layer, side], latest[layer, side] = _count_by_delay_bin(
                    keys, edge_weights, start_keys, rows_before_edge
                )

        counts = counts.reshape(NUM_KINDS, -1).T
        latest = latest.reshape(NUM_KINDS, -1).T
        has_sources = counts > 0
        offsets = np.append(0, has_sources.sum(axis=1).cumsum())
        kinds = np.broadcast_to(np.arange(NUM_KINDS), has_sources.shape)
        entries = pa.StructArray.from_arrays(
            [kinds[has_sources], counts[has_sources]], ["kind", "count"]
        )
        latest_ids = rows["id"].take(latest[has_sources])
        yield (
            rows.select(["id", "t", "mag", "region"])
            .take(batch_idx)
            .append_column("history", pa.ListArray.from_arrays(offsets, entries))
            .append_column("latest", pa.ListArray.from_arrays(offsets, latest_ids))
        )


def _build_source_keys(
    layer: np.ndarray, latitude: np.ndarray, longitude: np.ndarray
) -> np.ndarray:
    """Build one key per source and covered cell, sorted by cell, side and row index."""
    cells = _cell_index(
        layer, latitude, longitude, _NEIGHBOUR_OFFSETS[:, None], _NEIGHBOUR_OFFSETS
    )
    keys = cells * len(_SIDES) + (cells != cells[1, 1])
    keys = (keys * len(layer) + np.arange(len(layer))).ravel()
    keys.sort()
    # Deduplicate, because east and west offsets can wrap to the same cell near a pole.
    return keys[np.append(True, keys[1:] != keys[:-1])]


def _count_by_delay_bin(
    keys: np.ndarray,
    edge_weights: list[np.ndarray],
    start_keys: np.ndarray,
    rows_before_edge: np.ndarray,
) -> tuple[np.ndarray | int, np.ndarray | int]:
    """Return the source count and the latest source's row index for each delay bin and event.

    `start_keys` holds the start of the key range for each event's cell and side.
    `rows_before_edge` holds, per edge and event, the number of rows before that edge.
    """
    num_rows = len(edge_weights[0])
    keys = keys[
        slice(*keys.searchsorted([start_keys.min(), start_keys.max() + num_rows]))
    ]
    if not len(keys):
        return 0, 0
    source_idx = keys % num_rows
    starts = keys.searchsorted(start_keys)
    ends = keys.searchsorted(start_keys + rows_before_edge)
    prefix_sums = np.zeros(len(keys) + 1, np.int64)
    totals = np.empty_like(ends)
    for edge, weight in enumerate(edge_weights):
        weight[source_idx].cumsum(out=prefix_sums[1:])
        totals[edge] = prefix_sums[ends[edge]] - prefix_sums[starts]
    return totals[:-1] - totals[1:], source_idx[ends[:-1] - 1]


def _coverage_key(layer: pa.Array, latitude: pa.Array, longitude: pa.Array) -> pa.Array:
    """Return a key shared only by sources that are in the same cell and cover the same cells."""
    south, centre, north = _cell_index(
        layer.to_numpy(), latitude.to_numpy(), longitude.to_numpy(), _NEIGHBOUR_OFFSETS
    )
    return pa.array((centre * _BASE + south % _BASE) * _BASE + north % _BASE)


def _cell_index(
    layer: np.ndarray | int,
    latitude: np.ndarray,
    longitude: np.ndarray,
    north_offset: np.ndarray | int = 0,
    east_offset: np.ndarray | int = 0,
) -> np.ndarray:
    """Return the index of the cell at the given offsets from an event's own cell on `layer`."""
    cell_degrees = _CELL_DEGREES[layer]
    row = np.floor((latitude + 90) / cell_degrees).astype(np.int64) + north_offset
    # Cells narrow towards a pole. They must still be wide enough at the far side of the next row.
    max_abs_lat = np.minimum(
        np.abs((row + 0.5) * cell_degrees - 90) + 1.5 * cell_degrees, 90
    )
    num_columns = np.maximum(
        360 * np.cos(np.radians(max_abs_lat)) / cell_degrees, 1
    ).astype(np.int64)
    column = np.floor((longitude + 180) / 360 * num_columns).astype(np.int64)
    return (layer * _BASE + row + 1) * _BASE + (column + east_offset) % num_columns

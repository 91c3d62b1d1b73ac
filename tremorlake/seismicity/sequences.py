"""Cluster events into sequences: connected components of events close in space and time.

Grid cells are small enough that all events in a cell are linked to each other. Each cell is then a
single graph node, whatever its event count, and one close pair of events connects two cells
(Gan and Tao, "DBSCAN revisited", 2015). Bounding box checks resolve most cell pairs.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, lit, struct, when

from tremorlake.functions.geo import SPACE_AXES, arc_to_chord_km, squared_chord
from tremorlake.functions.times import HOUR
from tremorlake.operators import boxes
from tremorlake.operators.components import connected_components, with_components
from tremorlake.operators.grid import Grid
from tremorlake.operators.grouping import with_group_totals
from tremorlake.operators.joins import broadcast_if_small
from tremorlake.registry import job
from tremorlake.scratch import checkpointed, counted, measured
from tremorlake.seismicity.events import read_events

# Two boxes with at most this many pairs of events are compared directly instead of being split.
MAX_DIRECT_PAIRS = 1_024

_CELL_PAIR_KEY = ["cell_a", "cell_b"]


@dataclass(frozen=True)
class _CellLinker:
    """Links cells that have a pair of events within chord distance `reach` and time `span`.

    Operates on pairs of bounding boxes `a` and `b`, which belong to cells `cell_a` and `cell_b`.
    """

    reach: float
    span: int
    direct_pairs: int

    @property
    def grid(self) -> Grid:
        # A cube's diagonal is 1.732 times its side length.
        return Grid(self.reach / 1.74, self.span)

    def labelled(self, points: DataFrame) -> DataFrame:
        """Add a `component` column identifying each point's connected component."""
        edges, unresolved = self._settle(self._nearby_cells(points), points)
        components = broadcast_if_small(connected_components(edges))
        cross_edges = (
            None
            if unresolved is None
            else self._bridges(unresolved, components, points)
        )
        if cross_edges is None:
            return with_components(points, "box", components)
        merged_components = broadcast_if_small(connected_components(cross_edges))
        return with_components(
            with_components(points, "box", components, "part"),
            "part",
            merged_components,
        )

    def _bridges(
        self, unresolved: DataFrame, components: DataFrame, points: DataFrame
    ) -> DataFrame | None:
        """Return edges between `components`, or None if no `unresolved` pair spans two of them.

        Dense cells are almost always connected already through intermediate cells.
        """
        for cell_column in _CELL_PAIR_KEY:
            unresolved = with_components(
                unresolved, cell_column, components
            ).withColumn(cell_column, col("component"))
            unresolved = unresolved.drop("component")
        unresolved, unresolved_count = counted(
            unresolved.filter(col("cell_a") != col("cell_b"))
        )
        if not unresolved_count:
            return None

        edge_dfs = []
        while unresolved is not None:
            bounding_boxes = unresolved.select(
                explode(array("a", "b")).alias("outline")
            )
            points = boxes.split_boxes(points, bounding_boxes)
            edges, unresolved = self._settle(
                self._halves_of(unresolved, points), points
            )
            edge_dfs.append(edges)
        return reduce(DataFrame.union, edge_dfs)

    def _are_linked(self, p: Column, q: Column) -> Column:
        return (F.abs(p["t"] - q["t"]) <= self.span) & (
            squared_chord(p, q) <= self.reach**2
        )

    def _nearby_cells(self, points: DataFrame) -> DataFrame:
        """Return each candidate cell pair once. The grid geometry bounds the pairs per cell."""
        bounding_boxes = boxes.compute_bounding_boxes(points)
        a, b = col("a"), col("b")
        block_grid = Grid(8 * self.reach, 3 * self.span)
        # A cell is indexed by its first event, which may be a cell width beyond its nearest event.
        margin = self.reach + self.grid.km
        bounds = {
            axis: (a["low"][axis] - margin, a["high"][axis] + margin)
            for axis in SPACE_AXES
        }
        bounds["t"] = (a["low"]["t"], a["high"]["t"] + self.span)
        searches = block_grid.cover(
            bounding_boxes.select(col("outline").alias("a")), bounds, "block"
        )
        indexed_boxes = bounding_boxes.select(
            col("outline").alias("b"),
            block_grid.cell(col("outline.first")).alias("block"),
        )
        a_start, b_start = a["low"]["t"], b["low"]["t"]
        return (
            searches.join(indexed_boxes, "block")
            .filter(
                (a_start < b_start) | ((a_start == b_start) & (a["box"] < b["box"]))
            )
            .select(a["box"].alias("cell_a"), b["box"].alias("cell_b"), a, b)
        )

    def _halves_of(self, pairs: DataFrame, points: DataFrame) -> DataFrame:
        """Expand each pair of split boxes into pairs of their child boxes, at most 16 by 16."""
        child_boxes = boxes.compute_bounding_boxes(points)
        pairs = pairs.selectExpr(*_CELL_PAIR_KEY, "a.box AS a_box", "b.box AS b_box")
        for side in "ab":
            pairs = pairs.join(child_boxes.toDF(f"{side}_box", side), f"{side}_box")
        return pairs.select(*_CELL_PAIR_KEY, "a", "b")

    def _settle(
        self, pairs: DataFrame, points: DataFrame
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return confirmed cell edges and any unresolved `pairs` too large to compare directly."""
        a, b = col("a"), col("b")
        in_range = (boxes.gap(a, b, "t") <= self.span) & (
            boxes.min_squared_chord(a, b) <= self.reach**2
        )
        # No box is longer than `span`, so boxes in range always have an event pair close in time.
        all_near = boxes.max_squared_chord(a, b) <= self.reach**2
        is_confirmed = all_near | self._are_linked(a["first"], b["first"])
        # Only unresolved pairs still need their bounding boxes.
        unresolved_boxes = (when(~is_confirmed, col(side)).alias(side) for side in "ab")
        is_small = a["size"].cast("double") * b["size"] <= self.direct_pairs
        pairs = pairs.filter(in_range).select(*_CELL_PAIR_KEY, *unresolved_boxes)
        pairs, large_pair_count = measured(pairs, count_if(~is_small))

        small_pairs = pairs.filter(is_small).selectExpr(
            *_CELL_PAIR_KEY, "a.box AS a_box", "b.box AS b_box"
        )
        box_ids = small_pairs.select(
            explode(array("a_box", "b_box")).alias("box")
        ).distinct()
        box_points = points.select("box", "point").join(
            broadcast_if_small(box_ids), "box", "semi"
        )
        direct_edges = (
            small_pairs.join(box_points.toDF("a_box", "p"), "a_box")
            .join(box_points.toDF("b_box", "q"), "b_box")
            .filter(self._are_linked(col("p"), col("q")))
            .select(*_CELL_PAIR_KEY)
        )
        edges = (
            pairs.filter(a.isNull())
            .select(*_CELL_PAIR_KEY)
            .union(direct_edges.distinct())
        )
        return edges, (
            pairs.filter(~is_small).join(edges, _CELL_PAIR_KEY, "anti")
            if large_pair_count
            else None
        )


def find_sequences(
    events: DataFrame,
    max_km: float = 20,
    max_hours: int = 6,
    direct_pairs: int = MAX_DIRECT_PAIRS,
) -> DataFrame:
    """Assign each event to a sequence by linking events within `max_km` and `max_hours`.

    A sequence takes the id of its earliest event. Its mainshock is its strongest event, with ties
    broken by earliest time.
    """
    linker = _CellLinker(arc_to_chord_km(max_km), max_hours * HOUR, direct_pairs)
    event_points = events.select("id", "mag", struct(*boxes.AXES).alias("point"))
    points = checkpointed(boxes.assign_initial_boxes(event_points, linker.grid))
    labelled_events = checkpointed(
        linker.labelled(points).select("id", "mag", "point.t", "component")
    )
    aggregations = {
        "earliest": (F.min, struct("t", "id")),
        "sequence_size": (F.sum, lit(1)),
        "strongest": (F.min, struct(-col("mag"), "t", "id")),
    }
    return with_group_totals(
        labelled_events, "component", "id", aggregations
    ).selectExpr(
        "id",
        "earliest.id AS sequence_id",
        "sequence_size",
        "strongest.id AS mainshock_id",
    )


@job
def earthquake_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group earthquakes into sequences by linking those within 20 km and six hours."""
    return find_sequences(read_events(spark, data_dir))

"""Bounding boxes for testing the proximity of two point sets with a single comparison.

Pairwise comparison is quadratic, which is expensive when thousands of events are close in space
and time. Two boxes that are entirely in or out of range need no point comparisons. The remaining
boxes are subdivided or, if they are small, compared point by point.

Each point is a row with a `point` struct of `AXES`, its `box` ID and that box's `parent` ID.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
)

from tremorlake.functions.geo import SPACE_AXES, sum_of_squares
from tremorlake.operators.grid import Grid
from tremorlake.operators.joins import broadcast_if_small
from tremorlake.scratch import checkpointed, staged

AXES = ("t", *SPACE_AXES)


def assign_initial_boxes(points: DataFrame, grid: Grid) -> DataFrame:
    """Set each point's `box` and `parent` to the ID of its grid cell."""
    return points.withColumn("box", grid.cell(col("point"))).withColumn(
        "parent", col("box")
    )


def compute_bounding_boxes(points: DataFrame) -> DataFrame:
    """Return one row per box with its `parent` and an `outline` struct.

    The struct holds the `box` ID, point count (`size`), `low` and `high` corners and `first` point.
    """

    def compute_corner(agg_func: Callable[[str], Column]) -> Column:
        return struct(*(agg_func(f"point.{axis}").alias(axis) for axis in AXES))

    bounding_box = struct(
        "box",
        count("*").alias("size"),
        compute_corner(F.min).alias("low"),
        compute_corner(F.max).alias("high"),
        F.min("point").alias("first"),
    )
    return checkpointed(
        points.groupBy("parent", "box").agg(bounding_box.alias("outline")).drop("box")
    )


def split_boxes(points: DataFrame, bounding_boxes: DataFrame) -> DataFrame:
    """Bisect each of `bounding_boxes` along every axis and return its points with child box IDs.

    Distinct minimum and maximum values always fall in different children, so repeated splitting
    ends with boxes of identical points.
    """
    boxes = bounding_boxes.select(
        "outline.box", "outline.low", "outline.high"
    ).distinct()
    indexed_boxes = broadcast_if_small(
        boxes.withColumn("number", monotonically_increasing_id())
    )
    child_id = col("number")
    for axis in AXES:
        value, low, high = (col(f"{name}.{axis}") for name in ("point", "low", "high"))
        child_id = 2 * child_id + (value - low > high - value).cast("int")
    joined_df = points.join(indexed_boxes, "box")
    return staged(
        joined_df.select("point", col("box").alias("parent"), child_id.alias("box"))
    )


def gap(a: Column, b: Column, axis: str) -> Column:
    """Return the distance between two bounding boxes along `axis`, or 0 if they overlap."""
    return greatest(
        a["low"][axis] - b["high"][axis], b["low"][axis] - a["high"][axis], lit(0)
    )


def min_squared_chord(a: Column, b: Column) -> Column:
    """Return a lower bound on the squared chord distance between points in boxes `a` and `b`."""
    return sum_of_squares(*(gap(a, b, axis) for axis in SPACE_AXES))


def max_squared_chord(a: Column, b: Column) -> Column:
    """Return an upper bound on the squared chord distance between points in boxes `a` and `b`."""
    return sum_of_squares(
        *(
            greatest(a["high"][axis] - b["low"][axis], b["high"][axis] - a["low"][axis])
            for axis in SPACE_AXES
        )
    )

"""A spatiotemporal grid index that turns a proximity join into an equi-join.

Points have Earth-centred `x`, `y`, `z` in kilometres and `t` in microseconds. Each point belongs to
one cell and each query is replicated to every cell it overlaps, so a match is found exactly once.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
)

from tremorlake.functions.geo import (
    EARTH_DIAMETER_KM,
    EARTH_RADIUS_KM,
    SPACE_AXES,
    sum_of_squares,
)
from tremorlake.functions.numbers import floor_div

Bounds = Mapping[str, tuple[Column, Column]]


def around(
    point: Column, radius_km: Column | float, start: Column, end: Column
) -> Bounds:
    """Return bounds covering `radius_km` around `point`, from time `start` to `end`."""
    return {
        axis: (point[axis] - radius_km, point[axis] + radius_km) for axis in SPACE_AXES
    } | {"t": (start, end)}


@dataclass(frozen=True)
class Grid:
    """A grid of cubes with side length `km`, optionally split into time buckets of `micros`."""

    km: float
    micros: int | None = None

    def cell(self, point: Column) -> Column:
        """Return the ID of the cell containing `point`."""
        return self._number(
            {axis: self._index(axis, point[axis]) for axis in self._axes}
        )

    def cover(
        self, df: DataFrame, bounds: Bounds, output_col: str = "cell"
    ) -> DataFrame:
        """Replicate each row to every cell on the Earth's surface that overlaps its `bounds`."""
        indexes = {axis: col(f"_{axis}") for axis in self._axes}

        def explode_axis(input_df: DataFrame, axis: str) -> DataFrame:
            index_range = sequence(
                *(self._index(axis, bound) for bound in bounds[axis])
            )
            return input_df.withColumn(f"_{axis}", explode(index_range))

        cubes = explode_axis(explode_axis(explode_axis(df, "x"), "y"), "z").filter(
            self._near_surface(indexes)
        )
        cells = explode_axis(cubes, "t") if self.micros else cubes
        return cells.select(*df.columns, self._number(indexes).alias(output_col))

    @property
    def _axes(self) -> tuple[str, ...]:
        return ("t", *SPACE_AXES) if self.micros else SPACE_AXES

    @property
    def _cubes_per_axis(self) -> int:
        return math.floor(EARTH_DIAMETER_KM / self.km) + 1

    def _index(self, axis: str, value: Column) -> Column:
        if axis == "t":
            return floor_div(value, self.micros)
        index = floor((value + EARTH_RADIUS_KM) / self.km)
        return least(greatest(index, lit(0)), lit(self._cubes_per_axis - 1))

    def _number(self, indexes: Mapping[str, Column]) -> Column:
        cell_id, *remaining_indexes = (indexes[axis] for axis in self._axes)
        for index in remaining_indexes:
            cell_id = cell_id * self._cubes_per_axis + index
        return cell_id

    def _near_surface(self, indexes: Mapping[str, Column]) -> Column:
        centre = (
            (indexes[axis] + 0.5) * self.km - EARTH_RADIUS_KM for axis in SPACE_AXES
        )
        # Every point in a cube is within half a diagonal (0.866 * side length) of its centre.
        return F.abs(sqrt(sum_of_squares(*centre)) - EARTH_RADIUS_KM) <= 0.87 * self.km

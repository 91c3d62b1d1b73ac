"""Seismic activity on a global grid. The number of cells is fixed, regardless of input size."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, explode, lit, min_by

from tremorlake.functions.geo import (
    has_valid_position,
    grid_cell_indices,
    wrap_longitude_index,
)
from tremorlake.operators.components import connected_components, with_components
from tremorlake.registry import job
from tremorlake.scratch import checkpointed
from tremorlake.sources.inputs import read_raw_quakes

# (north, east) offsets to half of a cell's neighbours. Symmetry covers the other half.
_NEIGHBOUR_OFFSETS = [(0, 1), (1, -1), (1, 0), (1, 1)]


def energy_joules(mag: Column) -> Column:
    """Return an earthquake's radiated energy, using the Gutenberg-Richter relation."""
    return F.pow(lit(10), 1.5 * mag + 4.8)


def summarise_cell_activity(quakes: DataFrame) -> DataFrame:
    """Aggregate row count, mean depth, maximum magnitude and total energy per one-degree cell."""
    lat_index, lon_index = grid_cell_indices(per_degree=1)
    return (
        quakes.filter(has_valid_position())
        .groupBy(lat_index.alias("lat_cell"), lon_index.alias("lon_cell"))
        .agg(
            count("*").alias("quakes"),
            avg("depth_km").alias("avg_depth_km"),
            F.max("mag").alias("max_mag"),
            F.sum(energy_joules(col("mag"))).alias("energy_joules"),
        )
    )


def find_hotspots(
    quakes: DataFrame, per_degree: int = 4, min_quakes: int = 3
) -> DataFrame:
    """Find connected components of cells that have at least `min_quakes` rows each.

    Each component is identified by its south-western cell. Cells are adjacent if they share an edge
    or a corner, including across the antimeridian but not over a pole.
    """

    def get_cell_id(north_offset: int = 0, east_offset: int = 0) -> Column:
        row = col("lat_index").cast("long") + north_offset
        return row * (360 * per_degree) + wrap_longitude_index(
            col("lon_index") + east_offset, per_degree
        )

    lat_index, lon_index = grid_cell_indices(per_degree)
    dense_cells = checkpointed(
        quakes.filter(has_valid_position())
        .groupBy(lat_index.alias("lat_index"), lon_index.alias("lon_index"))
        .agg(count("*").alias("quakes"), F.max("mag").alias("max_mag"))
        .filter(col("quakes") >= min_quakes)
        .withColumn("cell", get_cell_id())
    )
    neighbours = explode(
        array(*(get_cell_id(*offset) for offset in _NEIGHBOUR_OFFSETS))
    )
    edges = dense_cells.select(col("cell").alias("origin"), neighbours.alias("cell"))
    components = connected_components(edges.join(dense_cells, "cell", "semi"))
    return (
        with_components(dense_cells, "cell", components)
        .groupBy("component")
        .agg(
            F.min("lat_index").alias("lat_index"),
            min_by("lon_index", "cell").alias("lon_index"),
            count("*").alias("cells"),
            F.sum("quakes").alias("quakes"),
            F.max("max_mag").alias("max_mag"),
        )
        .drop("component")
    )


@job
def grid_cell_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map activity, depth and released energy on a one-degree global grid."""
    return summarise_cell_activity(read_raw_quakes(spark, data_dir))


@job
def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify active regions by merging adjacent high-activity quarter-degree cells."""
    return find_hotspots(read_raw_quakes(spark, data_dir))

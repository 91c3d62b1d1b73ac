"""Cluster epicentres into compact zones by location, independently of place names.

The input is scanned twice: once to count rows per grid cell, and once to assign each row to its
nearest centre. In between, k-means runs on the cells in Earth-centred Cartesian coordinates,
weighted by row count.
"""

from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    desc,
    expr,
    floor,
    get,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from tremorlake.functions.geo import (
    EARTH_RADIUS_KM,
    SPACE_AXES,
    cartesian_columns,
    distance_km,
    has_valid_position,
)
from tremorlake.operators.grouping import least_per_key
from tremorlake.registry import job
from tremorlake.scratch import checkpointed
from tremorlake.session import run_concurrently
from tremorlake.sources.inputs import read_raw_quakes
from tremorlake.sources.store import create_empty_df

_ZONE_SCHEMA = (
    "zone int, latitude double, longitude double, quakes long, mean_distance_km double"
)
# Cells per degree. A finer grid is tried only while there are fewer cells than zones.
_GRID_RESOLUTIONS = [256.0**power for power in range(6)]


def find_zones(
    raw_df: DataFrame, zones: int = 40, starts: int = 4, seed: int = 0
) -> DataFrame:
    """Return `zones` cluster centres with the count and mean distance of their assigned rows.

    Runs k-means `starts` times and keeps the lowest-cost result. Every centre is an actual
    epicentre, so no zone is empty. If there are fewer distinct positions than zones, each position
    becomes its own zone.
    """
    positions = _normalise_positions(raw_df)
    centres = _choose_centres(positions, zones, range(seed, seed + starts))
    if not centres:
        return create_empty_df(raw_df.sparkSession, _ZONE_SCHEMA)
    return (
        _with_nearest_centre(positions, _to_vectors(centres))
        .groupBy("zone")
        .agg(count("*").alias("quakes"), avg("distance_km").alias("mean_distance_km"))
        .select(
            "zone",
            get(lit([centre.latitude for centre in centres]), "zone").alias("latitude"),
            get(lit([centre.longitude for centre in centres]), "zone").alias(
                "longitude"
            ),
            "quakes",
            "mean_distance_km",
        )
    )


def _normalise_positions(raw_df: DataFrame) -> DataFrame:
    """Return valid positions, normalising longitude at the poles and the antimeridian."""
    longitude = col("longitude")
    normalised = (
        when(F.abs("latitude") == 90, 0)
        .when(longitude == 180, -180)
        .otherwise(longitude)
    )
    valid_df = raw_df.filter(has_valid_position()).select(
        "latitude", normalised.alias("longitude")
    )
    return valid_df.withColumns(cartesian_columns())


def _choose_centres(positions: DataFrame, zones: int, seeds: range) -> list[Row]:
    for cells_per_degree in _GRID_RESOLUTIONS:
        cells = checkpointed(_aggregate_to_cells(positions, cells_per_degree))
        first_cells = cells.take(zones + 1)
        if len(first_cells) >= zones or not any(cell.is_mixed for cell in first_cells):
            break
    if len(first_cells) <= zones:
        return sorted(first_cells)

    runs = run_concurrently(
        cells.sparkSession, *(partial(_run_k_means, cells, zones, s) for s in seeds)
    )
    _, centroids = min(runs)
    nearest_cells = least_per_key(
        _with_nearest_centre(cells, centroids), ["zone"], ["distance_km"]
    )
    centres = nearest_cells.select(*cells.columns).collect()
    # A cluster can end up empty. Replace it with the cell farthest from its nearest centre.
    while len(centres) < zones:
        assigned_df = _with_nearest_centre(cells, _to_vectors(centres))
        centres.append(
            assigned_df.orderBy(desc("distance_km")).select(*cells.columns).first()
        )
    return sorted(centres)


def _aggregate_to_cells(positions: DataFrame, cells_per_degree: float) -> DataFrame:
    """Return one representative position per non-empty cell, with the row count as `weight`."""
    position = struct("latitude", "longitude")
    # Taking the minimum hash samples a position deterministically and without spatial bias.
    position_hash = xxhash64(position)
    return (
        positions.groupBy(
            *(floor(col(n) * cells_per_degree) for n in ("latitude", "longitude"))
        )
        .agg(
            min_by("latitude", position_hash).alias("latitude"),
            min_by("longitude", position_hash).alias("longitude"),
            count("*").alias("weight"),
            (F.min(position_hash) != F.max(position_hash)).alias("is_mixed"),
        )
        .select("latitude", "longitude", "weight", "is_mixed")
        .withColumns(cartesian_columns())
    )


def _run_k_means(
    cells: DataFrame, zones: int, seed: int
) -> tuple[float, list[list[float]]]:
    """Fit weighted k-means once and return the training cost and centroids."""
    points = cells.select(
        "weight", array_to_vector(array(*SPACE_AXES)).alias("features")
    )
    model = KMeans(k=zones, weightCol="weight", maxIter=12, tol=10, seed=seed).fit(
        points
    )
    return model.summary.trainingCost, [
        centroid.tolist() for centroid in model.clusterCenters()
    ]


def _to_vectors(centres: list[Row]) -> list[list[float]]:
    return [[centre[axis] for axis in SPACE_AXES] for centre in centres]


def _with_nearest_centre(points: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Add the index (`zone`) of the nearest centre and its distance. Ties use the lowest index.

    On a sphere, the nearest centre is the one with the greatest dot product.
    """
    projected = EARTH_RADIUS_KM * np.divide(
        centres, np.linalg.norm(centres, axis=1)[:, None]
    )
    dot_products = ", ".join(
        f"x * {x!r}D + y * {y!r}D + z * {z!r}D" for x, y, z in projected.tolist()
    )
    by_axis = zip(SPACE_AXES, projected.T)
    centre = struct(*(get(lit(values), "zone").alias(axis) for axis, values in by_axis))
    return (
        # Without null checks, the generated code stays short enough for the JVM to compile it.
        points.fillna(0, SPACE_AXES)
        .withColumn("products", expr(f"array({dot_products})"))
        .withColumn(
            "zone", (array_position("products", array_max("products")) - 1).cast("int")
        )
        .withColumn("distance_km", distance_km(struct(*SPACE_AXES), centre))
        .drop("products")
    )


@job
def cluster_seismic_zones(
    spark: SparkSession, data_dir: str, zones: int = 40
) -> DataFrame:
    """Cluster the epicentres into compact zones."""
    return find_zones(read_raw_quakes(spark, data_dir), zones)

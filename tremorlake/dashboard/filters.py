"""Ad hoc and saved dashboard filters on country, year, magnitude and depth.

Ranges are inclusive. An empty list or a missing bound applies no constraint, and a null value
fails any constraint on its column.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    col,
    concat,
    explode,
    isnull,
    lit,
    transform,
    when,
)

from tremorlake.cleaning.clean import read_cleaned
from tremorlake.dashboard.totals import (
    headline_metrics,
    merge_aggregates,
    partial_aggregates,
)
from tremorlake.functions.times import within_years
from tremorlake.operators.joins import broadcast_if_small
from tremorlake.registry import job
from tremorlake.sources.inputs import normalise_missing_values, read_input

Range = tuple[float | None, float | None]

NO_LIMIT: Range = (None, None)
MAX_BAND_EDGES = 100_000

# Maps each range-filtered catalogue column to a saved filter's lower and upper bound columns.
_BOUND_COLUMNS = {"mag": ("mag_min", "mag_max"), "depth_km": ("depth_min", "depth_max")}


def filter_quakes(
    quakes: DataFrame,
    countries: Sequence[str] | str | None = None,
    years: Sequence[int] | int | None = None,
    mag: Range | None = None,
    depth_km: Range | None = None,
) -> DataFrame:
    """Return the rows of the cleaned catalogue that match all the given filters."""
    if countries := _as_list(countries):
        quakes = quakes.filter(col("country").isin(*countries))
    if years := _as_list(years):
        quakes = quakes.filter(col("year").isin(*years))
    return quakes.filter(_range_predicate(years, mag, depth_km))


def _as_list(values: Sequence | str | int | None) -> list:
    return [values] if isinstance(values, str | int) else list(values or ())


def _range_predicate(
    years: list[int], mag: Range | None, depth_km: Range | None
) -> Column:
    """Build the part of the filter predicate that can be evaluated on raw columns."""
    conditions = [within_years(col("time"), min(years), max(years))] if years else []
    for name, (low, high) in {
        "mag": mag or NO_LIMIT,
        "depth_km": depth_km or NO_LIMIT,
    }.items():
        if low is not None:
            conditions.append(col(name) >= low)
        if high is not None:
            conditions.append(col(name) <= high)
    return reduce(and_, conditions, lit(True))


def summarise_saved_filters(
    quakes: DataFrame, filters: DataFrame, max_band_edges: int = MAX_BAND_EDGES
) -> DataFrame:
    """Compute the headline metrics for every saved filter in a single pass over the catalogue.

    Rows are pre-aggregated by country, year, and magnitude and depth bands aligned to the filter
    bounds. Filters are then joined on country and year to these aggregates, not to individual rows.
    """
    filters = normalise_missing_values(filters)
    for name, bounds in _BOUND_COLUMNS.items():
        quakes = _with_band(quakes, name, filters.select(*bounds), max_band_edges)
    band_columns = [f"{name}_band" for name in _BOUND_COLUMNS]
    # All values in a band satisfy the same bounds, so any one of them can represent the band.
    band_representatives = [F.min(name).alias(name) for name in _BOUND_COLUMNS]
    aggregates = (
        quakes.groupBy("country", "year", *band_columns)
        .agg(*band_representatives, *partial_aggregates())
        .withColumn("country_key", _explode_key_with_wildcard(col("country")))
        .withColumn("year_key", _explode_key_with_wildcard(col("year")))
        .groupBy("country_key", "year_key", *band_columns)
        .agg(*band_representatives, *merge_aggregates())
    )
    exploded_filters = (
        filters.withColumn("country_key", _explode_filter_keys(col("countries")))
        .withColumn("year_key", _explode_filter_keys(col("years")))
        .drop("countries", "years")
    )
    matches = aggregates.join(
        broadcast_if_small(exploded_filters), ["country_key", "year_key"]
    )
    for name, (low, high) in _BOUND_COLUMNS.items():
        matches = matches.filter(
            (isnull(low) | (col(name) >= col(low)))
            & (isnull(high) | (col(name) <= col(high)))
        )
    summaries = matches.groupBy("filter_id").agg(*headline_metrics())
    all_summaries = filters.select("filter_id").join(summaries, "filter_id", "left")
    return all_summaries.fillna(0, ["quakes", "tsunamis"])


def _with_band(
    quakes: DataFrame, name: str, bounds: DataFrame, max_edges: int
) -> DataFrame:
    """Bucket column `name` into bands. Above `max_edges` distinct bounds, use one band per value."""
    bound_values = bounds.select(explode(array_compact(array(*bounds.columns))))
    edges = [row[0] for row in bound_values.distinct().take(max_edges + 1)]
    if len(edges) > max_edges:
        return quakes.withColumn(f"{name}_band", col(name))
    # Each bound needs its own band, since it can end one inclusive range and start another.
    next_floats = (math.nextafter(edge, math.inf) for edge in edges)
    splits = sorted({-math.inf, 0.0, math.inf, *edges, *next_floats})
    bucketizer = Bucketizer(
        splits=splits, inputCol=name, outputCol=f"{name}_band", handleInvalid="keep"
    )
    # Adding zero normalises -0.0 to 0.0; otherwise it would be bucketed below 0.0.
    return bucketizer.transform(quakes.withColumn(name, col(name) + 0.0))


def _explode_key_with_wildcard(value: Column) -> Column:
    return explode(array_compact(array(_join_key(value), lit("*"))))


def _explode_filter_keys(values: Column) -> Column:
    join_keys = transform(array_distinct(array_compact(values)), _join_key)
    return explode(when(array_size(values) > 0, join_keys).otherwise(array(lit("*"))))


def _join_key(value: Column) -> Column:
    # The prefix prevents a country named "*" from colliding with the wildcard key.
    return concat(lit("="), value.cast("string"))


@job
def filter_catalogue(
    spark: SparkSession,
    data_dir: str,
    countries: Sequence[str] | str | None = None,
    years: Sequence[int] | int | None = None,
    mag: Range | None = None,
    depth_km: Range | None = None,
) -> DataFrame:
    """List the events that match the dashboard filters. Omitted filters are not applied."""
    quakes = read_cleaned(
        spark, data_dir, _range_predicate(_as_list(years), mag, depth_km)
    )
    return filter_quakes(quakes, countries, years, mag, depth_km).select(
        "id", "time", "place", "country", "latitude", "longitude", "depth_km", "mag"
    )


@job
def saved_filter_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the headline metrics for every saved dashboard filter."""
    filters = read_input(spark, data_dir, "dashboard_filters")
    return summarise_saved_filters(read_cleaned(spark, data_dir), filters)

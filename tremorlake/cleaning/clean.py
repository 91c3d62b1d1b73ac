"""Cleaning rules. All rows are kept, including duplicates, and only missing values are changed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, dayofmonth, month, year

from tremorlake.functions.labels import MAGNITUDE_CATEGORIES, depth_category
from tremorlake.functions.text import UNKNOWN, country_of
from tremorlake.functions.times import weekday_name
from tremorlake.operators.medians import exact_median
from tremorlake.schema import DATED_COLUMNS
from tremorlake.sources.inputs import read_raw_quakes

Fills = dict[str, float | str | None]

# Columns whose nulls are filled with 0 or 'Unknown'. Nulls in rms are imputed with its median.
ZERO_FILLED = ["magerror", "magnst", "nst", "dmin", "gap", "deptherror"]
UNKNOWN_FILLED = ["place", "locationsource", "magtype", "magsource", "net", "type"]

CONSTANT_FILLS: Fills = dict.fromkeys(ZERO_FILLED, 0.0) | dict.fromkeys(
    UNKNOWN_FILLED, UNKNOWN
)


def compute_fill_values(raw: DataFrame) -> Fills:
    """Return each column's fill value. Scans `rms` once for its median (None if all null)."""
    return {"rms": exact_median(raw, "rms")} | CONSTANT_FILLS


def fill_nulls(raw: DataFrame, fill_values: Fills) -> DataFrame:
    """Replace nulls with `fill_values`, skipping columns whose fill value is None."""
    return raw.fillna(
        {name: value for name, value in fill_values.items() if value is not None}
    )


def with_calendar_columns(raw: DataFrame) -> DataFrame:
    """Return the raw columns plus `year`, `month`, `day` and `day_of_week` derived from `time`."""
    event_time = col("time")
    calendar_columns = {
        "year": year(event_time),
        "month": month(event_time),
        "day": dayofmonth(event_time),
        "day_of_week": weekday_name(event_time),
    }
    return raw.withColumns(calendar_columns).selectExpr(*DATED_COLUMNS)


def clean(raw: DataFrame, fill_values: Fills | None = None) -> DataFrame:
    """Build the 33-column cleaned catalogue. Missing values in `raw` must be normalised to null."""
    filled = fill_nulls(
        raw, compute_fill_values(raw) if fill_values is None else fill_values
    )
    return with_calendar_columns(filled).withColumns(
        {
            "country": country_of(col("place")),
            "depth_category": depth_category(col("depth_km")),
            "magnitude_category": MAGNITUDE_CATEGORIES.label(col("mag")),
        }
    )


def read_cleaned(
    spark: SparkSession,
    data_dir: str,
    predicate: Column | None = None,
    with_rms: bool = False,
) -> DataFrame:
    """Read and clean the raw catalogue. Spark prunes any columns that are not used.

    Imputing `rms` requires a full scan of that column, so it is dropped unless `with_rms` is set.
    `predicate` filters the scan as in `read_raw_quakes`.
    """
    raw = read_raw_quakes(spark, data_dir, predicate)
    if with_rms:
        return clean(raw, compute_fill_values(read_raw_quakes(spark, data_dir)))
    return clean(raw, CONSTANT_FILLS).drop("rms")

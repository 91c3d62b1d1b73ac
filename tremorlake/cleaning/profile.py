"""Profile missing values before and after cleaning."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
)

from tremorlake.cleaning.clean import fill_nulls, compute_fill_values
from tremorlake.registry import job
from tremorlake.sources.inputs import read_raw_quakes

# The measurement columns that analysts expect to be non-null after cleaning.
CHECKED_COLUMNS = [
    "magerror",
    "magtype",
    "deptherror",
    "rms",
    "gap",
    "nst",
    "dmin",
    "magnst",
]


def null_counts(columns: Iterable[str]) -> list[Column]:
    """Return a null-count aggregate for each column, aliased to the column name."""
    return [expr(f"count(*) - count({name}) AS {name}") for name in columns]


def require_no_nulls(missing_counts: Mapping[str, int], columns: Iterable[str]) -> None:
    """Raise ValueError if `missing_counts` reports nulls in any of `columns`."""
    if violations := {
        name: missing_counts[name] for name in columns if missing_counts[name]
    }:
        raise ValueError(f"Cleaning left gaps: {violations}")


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count the nulls (`missing`) in every column (`column_name`) in a single pass."""
    return df.agg(*null_counts(df.columns)).unpivot([], None, "column_name", "missing")


def audit_fills(raw: DataFrame) -> DataFrame:
    """Report each filled column's fill value and its null counts before and after filling."""
    fill_values = compute_fill_values(raw)
    filled_with_originals = fill_nulls(
        raw.select(*fill_values, struct(*fill_values).alias("unfilled")), fill_values
    )
    audit_structs = (
        struct(
            lit(name).alias("column_name"),
            count_if(isnull(f"unfilled.{name}")).alias("missing_before"),
            count_if(isnull(name)).alias("missing_after"),
            lit(None if isinstance(value, str) else value)
            .cast("double")
            .alias("fill_number"),
            lit(value if isinstance(value, str) else None)
            .cast("string")
            .alias("fill_text"),
        )
        for name, value in fill_values.items()
    )
    return filled_with_originals.agg(array(*audit_structs).alias("lines")).select(
        inline("lines")
    )


@job
def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw catalogue's columns with missing values (null, NaN or empty) and their counts."""
    raw = read_raw_quakes(spark, data_dir).replace("", None, "id")
    return count_missing_values(raw).filter(col("missing") > 0)


@job
def fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each column's fill value and its null counts before and after cleaning."""
    return audit_fills(read_raw_quakes(spark, data_dir))

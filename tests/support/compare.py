"""Helpers for comparing results with each other and with reference SQL run in DuckDB."""

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from tremorlake.plain_sql import load_plain_sql

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def query(data_dir: str, statement: str) -> duckdb.DuckDBPyRelation:
    """Run `statement` in DuckDB against the input tables in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection.sql(statement)


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that `df` has the same schema and rows as the named reference query."""
    assert_matches_statement(df, load_plain_sql(query_name), data_dir)


def assert_matches_statement(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that `df` has the same schema and rows as the result of `statement`."""
    expected = query(data_dir, statement)
    expected_types = [_SPARK_TYPES[str(data_type)] for data_type in expected.types]
    assert df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(map(_values_match, left, right)), (
            left,
            right,
        )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def area_under_curve(is_positive: pd.Series, scores: pd.Series) -> float:
    """Return the ROC AUC: the probability that a positive row scores above a negative one."""
    n_positive = is_positive.sum()
    return (scores.rank()[is_positive].mean() - (n_positive + 1) / 2) / (
        len(scores) - n_positive
    )


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of `df`, as printed by `explain`."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def _sort_key(row: tuple) -> list[tuple]:
    values = (
        float(f"{value:.7g}") if isinstance(value, float) else value for value in row
    )
    return [(value is not None, value) for value in values]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float | int):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted

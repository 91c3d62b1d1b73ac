"""Synthetic text generators, DataFrame builders and reference helpers for tests."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tremorlake.llm.routing import SizeLimits
from tremorlake.plain_sql import load_plain_sql

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "_key_0",
        "_spans_0",
        "_whole_0",
        "whole",
        "row",
        "size",
        "pool",
        "fingerprint",
    ),
    *(
        "bucket",
        "block",
        "node",
        "copies",
        "label",
        "score",
        "rank",
        "bytes",
        "payload",
        "a.b",
    ),
)

# Limits low enough that a few short texts span multiple chunks, blocks, buckets and hot-key groups.
TINY_SIZES = SizeLimits(
    piece_symbols=90,
    block_bytes=2000,
    crowded_block_symbols=700,
    stretch_symbols=40,
    crowd=3,
    room=3,
    bucket_symbols=1500,
)


def words(seed: object, count: int) -> list[str]:
    """Generate `count` synthetic words deterministically from `seed`."""
    rng = random.Random(repr(seed))
    return [
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(2, 7)))
        for _ in range(count)
    ]


def generate_text(seed: object, count: int) -> str:
    return " ".join(words(seed, count))


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from `rows`, with extra columns to expose column name collisions."""
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra"))
    return spark.createDataFrame(list(rows), schema).withColumns(extra_columns)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def embeddings(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, "vec_id long, embedding array<float>")


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return null, empty and blank texts, null and negative IDs, duplicate rows and a reused ID."""
    shared_text = generate_text("odd", 70)
    return [
        *[
            (900, None),
            (901, ""),
            (902, " \t\n\v\f\r"),
            (903, "One"),
            (904, "one TWO"),
            (None, None),
        ],
        *[
            (905, shared_text),
            (905, shared_text),
            (None, shared_text),
            (906, shared_text),
            (906, shared_text),
        ],
        *[
            (-5, generate_text("other", 60)),
            (906, generate_text("other", 60) + " \0\xa0😀 tail"),
        ],
    ]


def run_reference_sql(query_name: str, data_dir: str, table_name: str) -> list[tuple]:
    """Run the named SQL query against `table_name` in DuckDB and return its rows."""
    connection = duckdb.connect()
    connection.read_parquet(str(Path(data_dir, f"{table_name}.parquet"))).create_view(
        table_name
    )
    return connection.sql(load_plain_sql(query_name)).fetchall()


def find_true_runs(flags: Sequence[bool]) -> list[tuple[int, int]]:
    """Return the half-open (start, end) range of each maximal run of True values."""
    padded = [False, *flags, False]
    boundaries = [i for i in range(len(flags) + 1) if padded[i] != padded[i + 1]]
    return list(zip(boundaries[::2], boundaries[1::2]))


def reference_component_ids(
    ids: Sequence[int | None], adjacency: Sequence[Sequence[bool]]
) -> list:
    """Return the smallest non-null ID in each row's connected component, or None if it has none."""
    component_ids = {}
    for start in range(len(ids)):
        if start not in component_ids:
            component = [start]
            for node in component:
                component += [
                    other
                    for other, has_edge in enumerate(adjacency[node])
                    if has_edge and other not in component
                ]
            min_id = min(
                (ids[node] for node in component if ids[node] is not None), default=None
            )
            component_ids |= dict.fromkeys(component, min_id)
    return [component_ids[node] for node in range(len(ids))]

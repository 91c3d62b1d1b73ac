"""Ingest data into a data directory from the event API or from existing GeoJSON and CSV files."""

import time
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, isnotnull, isnull, last_day, lit, xxhash64
from pyspark.sql.types import IntegerType, StructType

from tremorlake.defaults import FIRST_YEAR, LAST_YEAR, MIN_MAGNITUDE
from tremorlake.functions.times import month_starts
from tremorlake.schema import INPUT_SCHEMAS, TEXT, TIMESTAMP, struct_of
from tremorlake.sources.csv_files import read_raw_csv
from tremorlake.sources.feed import (
    HTTP_OK,
    check_responses,
    feed_events,
    read_geojson_files,
)
from tremorlake.sources.inputs import input_path, read_input
from tremorlake.sources.store import path_exists

_RESPONSE_SCHEMA = struct_of(fetched_at=TIMESTAMP, status_code=IntegerType(), body=TEXT)
_TIMEOUT_SECONDS = 300


def download_feed(
    spark: SparkSession,
    url: str,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    min_magnitude: float = MIN_MAGNITUDE,
    connections: int = 2,
    pause_seconds: float = 0.5,
) -> None:
    """Fetch each month that has no valid response yet and append the results to `feed_responses`.

    `url` is a template with `{start_date}`, `{end_date}` and `{min_magnitude}` placeholders. Failed
    requests are also stored, so they appear in load reports and are retried on the next download.
    Requests run on the executors, at most `connections` at a time, with a pause after each one.
    """
    months = spark.range(1).select(explode(month_starts(first_year, last_year)))
    requests = months.toDF("start_date").select(
        xxhash64("start_date", lit(float(min_magnitude))).alias("request_id"),
        "start_date",
        last_day("start_date").alias("end_date"),
        lit(float(min_magnitude)).alias("min_magnitude"),
    )
    if path_exists(spark, input_path(data_dir, "feed_responses")):
        existing_df = check_responses(read_input(spark, data_dir, "feed_responses"))
        requests = requests.join(
            existing_df.filter(isnull("problem")), "request_id", "anti"
        )
    fetched_df = requests.repartition(connections).mapInArrow(
        partial(_fetch_all, url=url, pause_seconds=pause_seconds),
        StructType([*requests.schema, *_RESPONSE_SCHEMA]),
    )
    responses = fetched_df.withColumn(
        "response_id", xxhash64("request_id", "fetched_at")
    )
    _append_to_input(responses, data_dir, "feed_responses")


def import_geojson(spark: SparkSession, path: str, data_dir: str) -> None:
    """Append GeoJSON events at `path` to `raw_quakes`. Raise ValueError if a file is malformed."""
    files = read_geojson_files(spark, path)
    if malformed := check_responses(files).filter(isnotnull("problem")).first():
        raise ValueError(
            f"{malformed.file} is not one complete JSON object; nothing was imported."
        )
    _append_to_input(feed_events(files), data_dir, "raw_quakes")


def import_csv(spark: SparkSession, path: str, data_dir: str) -> None:
    """Append rows with a non-null `id` from the catalogue CSV at `path` to `raw_quakes`."""
    _append_to_input(
        read_raw_csv(spark, path).filter(isnotnull("id")), data_dir, "raw_quakes"
    )


def _append_to_input(df: DataFrame, data_dir: str, name: str) -> None:
    df.select(*INPUT_SCHEMAS[name].names).write.parquet(
        input_path(data_dir, name), mode="append"
    )


def _fetch_all(
    batches: Iterator[pa.RecordBatch], url: str, pause_seconds: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index, request in enumerate(batch.to_pylist()):
            status, body = _fetch(url.format(**request))
            yield (
                batch.slice(index, 1)
                .append_column(
                    "fetched_at", pa.array([datetime.now(UTC).replace(tzinfo=None)])
                )
                .append_column("status_code", pa.array([status], pa.int32()))
                .append_column("body", pa.array([body], pa.string()))
            )
            time.sleep(pause_seconds)


def _fetch(url: str) -> tuple[int | None, str | None]:
    """Return the HTTP status code and body, or (None, None) if no response was received."""
    try:
        with urlopen(url, timeout=_TIMEOUT_SECONDS) as response:
            return response.status or HTTP_OK, response.read().decode(
                "utf-8", errors="replace"
            )
    except HTTPError as error:
        return error.code, str(error)
    except (HTTPException, OSError):
        return None, None

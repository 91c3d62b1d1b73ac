"""Builders for small in-memory input tables. All events, places and networks are synthetic."""

import json
import random
import uuid
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tremorlake.schema import COORDINATES, INPUT_SCHEMAS, PROPERTY_TYPES, RAW_COLUMNS
from tremorlake.sources.feed import CAMEL_CASE_NAMES
from tremorlake.sources.inputs import normalise_missing_values

Record = dict[str, Any]

NAN = float("nan")
# This timestamp falls in the daylight saving gap of the test session's time zone.
BASE_TIME = datetime(2024, 3, 10, 2, 30)


def time_after(**offset: float) -> datetime:
    """Return `BASE_TIME` plus `offset`, given as `timedelta` keyword arguments."""
    return BASE_TIME + timedelta(**offset)


def make_quake(event_id: str, **fields: Any) -> Record:
    """Build a raw catalogue row from defaults overridden by `fields`."""
    defaults = {
        "id": event_id,
        "time": BASE_TIME,
        "updated": time_after(hours=1),
        "latitude": 10.0,
        "longitude": 20.0,
        "depth_km": 10.0,
        "place": "5 km N of Alder, Norland",
        "mag": 4.0,
        "magtype": "mb",
        "rms": 0.5,
        "sig": 250,
        "status": "reviewed",
        "net": "aa",
        "type": "earthquake",
        "tsunami": 0,
    }
    return dict.fromkeys(RAW_COLUMNS) | defaults | fields


def swarm(
    id_prefix: str,
    size: int,
    centre: tuple[float, float] = (10, 20),
    degrees: float = 0.5,
    days: float = 10,
    mags: Sequence[float] = (2.5, 3, 3.5, 4, 4.5, 5, 6, 6.5, 7),
) -> list[Record]:
    """Generate `size` events uniformly distributed around `centre`, seeded by `id_prefix`."""
    rng = random.Random(id_prefix)
    return [
        make_quake(
            f"{id_prefix}{index}",
            time=time_after(seconds=rng.randint(0, round(days * 86_400))),
            latitude=min(90.0, centre[0] + rng.uniform(-degrees, degrees)),
            longitude=(centre[1] + rng.uniform(-degrees, degrees) + 180) % 360 - 180,
            mag=float(rng.choice(mags)),
            net=rng.choice(["aa", "AA", "bb", "cc", None]),
        )
        for index in range(size)
    ]


def make_message(
    message_id: int, event_id: str, received_at: datetime | None = None, **fields: Any
):
    """Build an update message containing a full event snapshot.

    `received_at` defaults to one minute after the event time.
    """
    event = make_quake(event_id, **fields)
    return {
        "message_id": message_id,
        "received_at": received_at
        or (event["time"] or BASE_TIME) + timedelta(minutes=1),
        "id": event_id,
        "properties": _make_properties(event),
        "geometry": {"coordinates": [event[name] for name in COORDINATES]},
    }


def feature(event_id: str | None, **fields: Any) -> Record:
    """Build a GeoJSON feature for an event, in the format the feed returns."""
    event = make_quake(event_id, **fields)
    feed_keys = {name.lower(): name for name in CAMEL_CASE_NAMES}
    return {
        "id": event_id,
        "properties": {
            feed_keys.get(key, key): value
            for key, value in _make_properties(event).items()
        },
        "geometry": {"coordinates": [event[name] for name in COORDINATES]},
    }


def response(response_id: int, body: list | str | None, **fields: Any) -> Record:
    """Build a feed response whose `request_id` defaults to `response_id`.

    If `body` is a list, it is serialised as the `features` array of a JSON object.
    """
    return {
        "response_id": response_id,
        "request_id": response_id,
        "start_date": date(2024, 3, 1),
        "end_date": date(2024, 3, 31),
        "min_magnitude": 2.5,
        "fetched_at": time_after(days=700, seconds=response_id),
        "status_code": 200,
        "body": (
            json.dumps({"features": body}, indent=1) if isinstance(body, list) else body
        ),
    } | fields


def _make_properties(event: Record) -> Record:
    def encode_value(value: Any) -> Any:
        is_datetime = isinstance(value, datetime)
        return (
            (value - datetime(1970, 1, 1)) // timedelta(milliseconds=1)
            if is_datetime
            else value
        )

    return {name: encode_value(event[name]) for name in PROPERTY_TYPES}


def _make_arrow_table(table_name: str, records: Iterable[Record]) -> pa.Table:
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(INPUT_SCHEMAS[table_name])
    )


def make_input_df(
    spark: SparkSession, table_name: str, records: Iterable[Record]
) -> DataFrame:
    """Create a DataFrame from `records` with the schema of the named input table."""
    return spark.createDataFrame(
        _make_arrow_table(table_name, records), INPUT_SCHEMAS[table_name]
    )


def make_raw_df(spark: SparkSession, quakes: Iterable[Record]) -> DataFrame:
    """Create a raw catalogue DataFrame, normalising missing values to null as the readers do."""
    return normalise_missing_values(make_input_df(spark, "raw_quakes", quakes))


def append_input_files(data_dir: Path, **tables: Iterable[Record]) -> str:
    """Append one Parquet file to each named input table and return the path of `data_dir`."""
    for table_name, records in tables.items():
        table_dir = data_dir / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _make_arrow_table(table_name, records),
            table_dir / f"{uuid.uuid4().hex}.parquet",
        )
    return str(data_dir)

"""Tests comparing the GeoJSON and CSV parsers with Python's on sample data with corrupt records."""

import csv
import json
import math
from contextlib import suppress
from datetime import datetime, timedelta

from tests.support.compare import assert_same_rows, query
from tremorlake.schema import COORDINATES, RAW_COLUMNS, RAW_TYPES, TEXT, TIMESTAMP
from tremorlake.sources.csv_lines import parse_lines, select_valid_records
from tremorlake.sources.feed import feed_events
from tremorlake.sources.inputs import read_input


def parse_features(body):
    with suppress(ValueError, TypeError):
        return json.loads(body).get("features") or []
    return []


def convert_json_value(value, data_type):
    if data_type == TEXT:
        return value or None
    if not isinstance(value, int | float):
        return None
    return (
        datetime(1970, 1, 1) + timedelta(milliseconds=value)
        if data_type == TIMESTAMP
        else value
    )


def flatten_feature(feature):
    properties = {
        name.lower(): value for name, value in (feature.get("properties") or {}).items()
    }
    coordinates = zip(
        COORDINATES, (feature.get("geometry") or {}).get("coordinates") or []
    )
    values = properties | dict(coordinates) | {"id": feature["id"]}
    return [
        convert_json_value(values.get(name), data_type)
        for name, data_type in RAW_TYPES.items()
    ]


def from_csv(text, data_type):
    if data_type == TEXT:
        return text or None
    with suppress(ValueError):
        if data_type == TIMESTAMP:
            return datetime.strptime(text, "%Y-%m-%d %H:%M:%S" + ".%f" * ("." in text))
        return None if math.isnan(float(text)) else float(text)
    return None


def test_geojson_parsing_matches_stdlib(spark, large_data):
    bodies = query(
        large_data, "SELECT body FROM feed_responses WHERE status_code = 200"
    )
    features = (
        feature for (body,) in bodies.fetchall() for feature in parse_features(body)
    )
    events_df = feed_events(read_input(spark, large_data, "feed_responses")).select(
        *RAW_COLUMNS
    )
    assert_same_rows(
        events_df.collect(), (flatten_feature(f) for f in features if f.get("id"))
    )


def test_csv_parsing_matches_stdlib(spark, large_data):
    lines = query(large_data, "SELECT line FROM raw_csv_lines").fetchall()
    parsed_rows = (next(csv.reader(line)) for line in lines)
    valid_rows = (
        row
        for row in parsed_rows
        if len(row) == len(RAW_COLUMNS) and row[0] not in ("", "id")
    )
    records_df = select_valid_records(
        parse_lines(read_input(spark, large_data, "raw_csv_lines"))
    )
    assert_same_rows(
        records_df.collect(),
        (map(from_csv, row, RAW_TYPES.values()) for row in valid_rows),
    )

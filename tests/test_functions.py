"""Unit tests for column expressions."""

from datetime import date, datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.pandas.types import from_arrow_schema

from tremorlake.functions import geo, labels, numbers, text, times
from tremorlake.functions.parsing import parse_as
from tremorlake.schema import NUMBER, TIMESTAMP, LONG


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each key of `cases` to its value."""

    def check_cases(expression, cases):
        table = pa.table({"value": list(cases)})
        schema = from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
        df = spark.createDataFrame(table, schema)
        actual = [row[0] for row in df.select(expression(col("value"))).collect()]
        assert dict(zip(cases, actual)) == cases

    return check_cases


def test_country_is_text_after_last_comma(check):
    cases = {
        "10 km NE of A, Norland": "Norland",
        "A, B, C": "C",
        "Southern Ridge": "Southern Ridge",
        "A,": "A,",
        "A, B,": "A, B,",
        "A, ": " ",
        "A,  Norland ": "Norland ",
        "A, Norland": "Norland",
        "A,\nNorland\n": "Norland\n",
        "": "",
        None: None,
    }
    check(text.country_of, cases)


def test_town_and_distance_require_exact_prefix_format(check):
    check(
        text.town_of,
        {"12 km NNW of Old Birch , X": "Old Birch ", "12 km nw of A, X": None},
    )
    check(
        text.km_from_town,
        {"0012 km N of A, X": 12, "12345 km N of A, X": None, "Sea": None},
    )


def test_list_entries_are_distinct_and_untrimmed(check):
    check(
        text.list_entries,
        {",a,b,a,": ["a", "b"], "a,, b": ["a", " b"], ",": [], None: None},
    )


def test_only_ascii_letters_are_lowercased(check):
    check(text.ascii_lower, {"QÄK": "qÄK"})


@pytest.mark.parametrize(
    ("scale", "starts", "names"),
    [
        (
            labels.MAGNITUDE_CATEGORIES,
            (4.5, 6.0, 7.0),
            ("Minor", "Moderate", "Strong", "Destructive"),
        ),
        (labels.ALERT_LEVELS, (4.0, 5.0, 6.0), ("green", "yellow", "orange", "red")),
        (
            labels.IMPACT_LEVELS,
            (4.0, 5.5, 7.0),
            ("Green (Minor)", "Yellow (Low)", "Orange (Moderate)", "Red (High Alert)"),
        ),
    ],
)
def test_magnitude_labels_have_inclusive_lower_bounds(check, scale, starts, names):
    below_threshold = {
        threshold - 0.01: label for threshold, label in zip(starts, names)
    }
    check(
        scale.label, {None: names[0]} | below_threshold | dict(zip(starts, names[1:]))
    )


def test_depth_thresholds_are_exclusive(check):
    check(labels.depth_category, {70.0: "shallow", 70.1: "Deep", None: "shallow"})
    check(labels.is_shallow_focus, {69.9: True, 70.0: False, None: None})
    check(labels.is_deep_focus, {300.0: False, 300.1: True})


def test_rounds_half_away_from_zero_despite_float_error(check):
    check(
        numbers.round_half_away,
        {2.675: 2.68, 0.125 - 1e-12: 0.13, -0.125: -0.13, 0.1249: 0.12},
    )


def test_floor_division_is_exact(check):
    check(
        lambda value: numbers.floor_div(value, 10),
        {-1: -1, 9: 0, 2**62 + 7: (2**62 + 7) // 10},
    )


def test_epoch_conversions_ignore_session_time_zone(check):
    in_dst_gap = datetime(2024, 3, 10, 2, 30, 0, 123_000)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_000)
    check(
        times.from_epoch_millis,
        {1_710_037_800_123: in_dst_gap, -1: before_epoch, 2**62: None, None: None},
    )
    check(times.epoch_micros, {in_dst_gap: 1_710_037_800_123_000, before_epoch: -1000})


def test_calendar_functions(check):
    check(times.weekday_name, {datetime(2024, 3, 10, 23, 59): "Sunday", None: None})
    check(times.month_start, {datetime(2024, 2, 29, 23, 59): date(2024, 2, 1)})
    with pytest.raises(ValueError, match="lies before"):
        times.month_starts(2025, 2020)


def test_parse_as_returns_null_for_invalid_input(check):
    invalid_numbers = dict.fromkeys(["NaN", "Infinity", "4d", "0x1p3", "4,6", "n/a"])
    check(
        lambda value: parse_as(value, NUMBER),
        {"-.5": -0.5, "1e2": 100.0} | invalid_numbers,
    )
    check(lambda value: parse_as(value, LONG), {"12.0": 12, "12.5": None, "1e30": None})
    invalid_timestamps = dict.fromkeys(["2023-02-29 00:00:00", "2024", "2024-01-01"])
    leap_day = {"2024-02-29 01:02:03.5": datetime(2024, 2, 29, 1, 2, 3, 500_000)}
    check(lambda value: parse_as(value, TIMESTAMP), leap_day | invalid_timestamps)


@pytest.mark.parametrize(
    ("a", "b", "km"),
    [
        ((0.0, 179.5), (0.0, -179.5), 111.1949),
        ((89.5, 0.0), (89.5, 180.0), 111.1949),
        ((10.0, 20.0), (-10.0, -160.0), 20_015.0868),
        ((10.0, 20.0), (10.0, 20.0), 0),
    ],
)
def test_distance_across_antimeridian_and_pole(spark, a, b, km):
    points_df = spark.createDataFrame([a, b], "latitude double, longitude double")
    point = struct(*geo.SPACE_AXES)
    distance_df = points_df.withColumns(geo.cartesian_columns()).agg(
        geo.distance_km(F.min(point), F.max(point))
    )
    assert distance_df.first()[0] == pytest.approx(km, abs=1e-3)

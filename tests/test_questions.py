"""Tests for the standard questions, run standalone, from the script and through the dashboard."""

import logging
from datetime import date, datetime

import pytest

from tests.support.compare import assert_matches_sql
from tests.support.rows import append_input_files, make_quake, make_raw_df
from tremorlake.cleaning.clean import clean, read_cleaned
from tremorlake.dashboard.filters import filter_catalogue, summarise_saved_filters
from tremorlake.dashboard.menu import MENU, QuestionError, ask, dashboard_run_question
from tremorlake.defaults import REPORT_DATE
from tremorlake.plans.catalogue_table import read_catalogue_table
from tremorlake.questions import (
    location,
    magnitude_depth,
    script,
    time_patterns,
    trends,
)
from tremorlake.sources.inputs import read_input
from tremorlake.sources.store import Store

QUESTIONS = script.get_script_questions(REPORT_DATE)

# Expected ordering of each question's result, as (sort column, descending).
SORTED_BY = {
    "top_10_strongest": ("mag", True),
    "top_10_deepest": ("depth_km", True),
    "shallow_strong": ("mag", True),
    "avg_mag_by_type": ("average_magnitude", True),
    "quakes_per_hour": ("hour_of_day", False),
    "top_5_impact": ("impact_score", True),
    "impact_by_alert": ("average_impact_score", True),
    "count_by_event_type": ("total_events", True),
    "count_by_types": ("total_events", True),
    "high_station_coverage": ("nst", True),
    "tsunamis_per_year": ("year", False),
    "count_by_alert": ("total_earthquakes", True),
    "top_5_countries_recent": ("average_magnitude", True),
    "yoy_growth": ("year", False),
    "top_3_active_regions": ("seismic_activity_score", True),
    "equator_avg_depth": ("avg_depth", False),
    "shallow_deep_ratio": ("shallow_deep_ratio", True),
    "least_reliable": ("gap", True),
    "deep_by_country": ("deep_focus_quakes", True),
}


@pytest.fixture(scope="module")
def answered(spark, medium_data):
    """Return a store populated by running the question script."""
    store = Store.open(spark)
    script.run_question_script(spark, medium_data, store.folder)
    return store


@pytest.mark.parametrize("name", SORTED_BY)
def test_results_are_sorted_with_nulls_lowest(answered, name):
    column, descending = SORTED_BY[name]
    values = [
        row[column] for row in QUESTIONS[name](read_catalogue_table(answered)).collect()
    ]
    assert values == sorted(
        values, key=lambda v: (v is not None, v), reverse=descending
    )


def test_every_menu_question_runs_and_logs_row_count(answered, caplog):
    caplog.set_level(logging.INFO, "tremorlake")
    assert [len(questions) for questions in MENU.values()] == [4, 5, 2, 4, 2, 4, 5]
    catalogue_df = read_catalogue_table(answered)
    for topic, questions in MENU.items():
        for title in questions:
            row_count = len(ask(catalogue_df, topic, title).collect())
            assert f"{title}: {row_count or 'no'} rows" in caplog.text


def test_unknown_and_failing_questions_raise_question_error(spark):
    with pytest.raises(QuestionError, match="Time Analysis"):
        ask(spark.range(1), "Weather", "Earthquakes per Hour")
    with pytest.raises(QuestionError, match="Earthquakes per Hour"):
        ask(spark.range(1), "Time Analysis", "Earthquakes per Minute")
    with pytest.raises(QuestionError, match="could not be answered"):
        ask(spark.range(1), "Time Analysis", "Earthquakes per Hour")


def make_catalogue(spark, *times):
    return clean(make_raw_df(spark, [make_quake("a", time=time) for time in times]))


def test_yearly_growth_compares_with_previous_calendar_year(spark):
    years = [2020, 2020, 2020, 2021, 2023]
    quakes_df = make_catalogue(spark, None, *(datetime(year, 1, 1) for year in years))
    assert trends.yearly_growth(quakes_df).collect() == [
        (None, 1, None, None),
        (2020, 3, None, None),
        (2021, 1, 3, -66.67),
        (2023, 1, None, None),
    ]


def test_busiest_year_allows_null_but_breaks_ties_nulls_last(spark):
    tied_times = [None, datetime(2022, 1, 1), datetime(2021, 1, 1)]
    assert time_patterns.year_with_most(
        make_catalogue(spark, *tied_times)
    ).collect() == [(2021, 1)]
    assert time_patterns.year_with_most(
        make_catalogue(spark, *tied_times, None)
    ).collect() == [(None, 2)]


def test_five_year_lookback_from_leap_day_starts_on_february_28(spark):
    quakes_df = make_catalogue(
        spark, datetime(2019, 2, 27, 23, 59), datetime(2019, 2, 28)
    )
    ranked_df = trends.strongest_countries_lately(
        quakes_df, date(2024, 2, 29), more_than=0
    )
    assert ranked_df.collect() == [("Norland", 4.0, 1)]


def test_handles_all_null_columns(spark, tmp_path):
    data_dir = append_input_files(
        tmp_path,
        raw_quakes=[make_quake(event_id, rms=None, depth_km=None) for event_id in "ba"],
    )
    assert location.least_reliable(spark, data_dir).collect() == []
    deepest_df = magnitude_depth.top_10_deepest(spark, data_dir)
    assert [row.id for row in deepest_df.collect()] == ["a", "b"]


@pytest.mark.parametrize(
    ("chosen", "ids"),
    [
        ({}, "abc"),
        ({"countries": []}, "abc"),
        ({"countries": ["Unknown"]}, "b"),
        ({"years": [2024]}, "ac"),
        ({"countries": "Norland", "years": 2024}, "ac"),
        ({"mag": (None, 4.0)}, "a"),
        ({"mag": (4.0, None), "depth_km": (10.0, 10.0)}, "a"),
    ],
)
def test_omitted_filters_do_not_exclude_rows(spark, tmp_path, chosen, ids):
    incomplete_quake = make_quake("b", place=None, time=None, mag=float("nan"))
    quakes = [
        make_quake("a"),
        incomplete_quake,
        make_quake("c", mag=8.0, depth_km=500.0),
    ]
    result_df = filter_catalogue(
        spark, append_input_files(tmp_path, raw_quakes=quakes), **chosen
    )
    assert "".join(sorted(row.id for row in result_df.collect())) == ids


def test_dashboard_question_applies_parameters_and_filters(spark, tmp_path):
    quakes = [
        make_quake("chosen", nst=9.0),
        make_quake("few", nst=3.0),
        make_quake("weak", nst=9.0, mag=2.5),
    ]
    quakes.append(make_quake("early", nst=9.0, time=datetime(2020, 1, 1)))
    result_df = dashboard_run_question(
        spark,
        append_input_files(tmp_path, raw_quakes=quakes),
        topic="Event Type & Quality Metrics",
        title="Events with high station coverage (nst > threshold)",
        years=2024,
        mag=(3, None),
        parameters={"threshold": 5},
    )
    assert [row.id for row in result_df.collect()] == ["chosen"]


def test_saved_filter_summaries_match_sql_when_max_band_edges_exceeded(spark, odd_data):
    filters_df = read_input(spark, odd_data, "dashboard_filters")
    summaries_df = summarise_saved_filters(
        read_cleaned(spark, odd_data), filters_df, max_band_edges=1
    )
    assert_matches_sql(summaries_df, "saved_filter_summaries", odd_data)

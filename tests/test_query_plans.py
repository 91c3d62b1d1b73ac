"""Tests for the physical plan properties that keep jobs efficient on a large catalogue."""

import re

import pytest

from tests.support.compare import physical_plan
from tests.support.jobs import JOBS
from tremorlake.dashboard.filters import filter_quakes
from tremorlake.defaults import REPORT_DATE
from tremorlake.plans.catalogue_table import load_catalogue_table
from tremorlake.questions.script import get_script_questions
from tremorlake.questions.trends import strongest_countries_lately


@pytest.fixture
def plan_of(spark, small_data):
    return lambda job_name: physical_plan(JOBS[job_name](spark, small_data))


@pytest.mark.parametrize("name", get_script_questions(REPORT_DATE))
def test_question_uses_single_scan_without_joins_or_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert plan.count("ReadSchema") == 1
    assert not re.search("Join|Cartesian|Python|Pandas|Arrow", plan)


@pytest.mark.parametrize(
    "name", ["top_10_strongest", "top_10_deepest", "top_5_impact", "least_reliable"]
)
def test_top_n_queries_avoid_shuffle(plan_of, name):
    plan = plan_of(name)
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("shallow_strong", "GreaterThan(mag,7.5)"),
        ("deep_by_country", "GreaterThan(depth_km,300.0)"),
        ("tsunamis_per_year", "EqualTo(tsunami,1)"),
        ("high_station_coverage", "GreaterThan(nst,50.0)"),
        ("equator_avg_depth", "LessThanOrEqual(latitude,5.0)"),
        ("filter_catalogue", "GreaterThanOrEqual(time,2022-01-01"),
    ],
)
def test_predicates_are_pushed_down_to_scan(plan_of, name, pushed):
    assert pushed in re.search("PushedFilters: .*", plan_of(name))[0]


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("busiest_year", "time:timestamp_ntz"),
        ("top_3_active_regions", "place:string,mag:double"),
        (
            "month_load_report",
            "request_id:bigint,start_date:date,status_code:int,body:string",
        ),
    ],
)
def test_unused_columns_are_pruned(plan_of, name, columns):
    assert re.findall("ReadSchema: struct<(.*)>", plan_of(name)) == [columns]


def test_recent_years_query_prunes_partitions(spark, small_data):
    recent_df = strongest_countries_lately(
        load_catalogue_table(spark, small_data), REPORT_DATE
    )
    assert re.search(r"PartitionFilters: .*year#\d+ >= 2021", physical_plan(recent_df))


def test_year_filter_prunes_partitions(spark, small_data):
    filtered_df = filter_quakes(
        load_catalogue_table(spark, small_data), years=[2020, 2023]
    )
    assert re.search(
        r"PartitionFilters: .*year#\d+ IN \(2020,2023\)", physical_plan(filtered_df)
    )


def test_hot_key_rows_are_reduced_before_shuffle(plan_of):
    plan = plan_of("latest_event_versions")
    assert "partial_max" in plan and "Window" not in plan
    assert "row_number(), 3, Partial" in plan_of("strongest_per_country_year")

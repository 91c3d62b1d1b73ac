"""The analysis script: run all 26 questions and save each result under its job's name."""

import logging
from collections.abc import Callable
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tremorlake.defaults import REPORT_DATE
from tremorlake.plans.catalogue_table import load_catalogue
from tremorlake.questions import (
    impact,
    location,
    magnitude_depth,
    quality,
    time_patterns,
    trends,
    tsunamis_alerts,
)
from tremorlake.registry import job
from tremorlake.session import run_concurrently
from tremorlake.sources.inputs import read_raw_quakes
from tremorlake.sources.store import Store

log = logging.getLogger(__name__)

ANSWERS = "answers"


def get_script_questions(today: date) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """Return the query function for each question, keyed by output name."""
    return {
        "top_10_strongest": magnitude_depth.strongest,
        "top_10_deepest": magnitude_depth.deepest,
        "shallow_strong": magnitude_depth.shallow_and_strong,
        "avg_mag_by_type": magnitude_depth.magnitude_by_type,
        "busiest_year": time_patterns.year_with_most,
        "busiest_month": time_patterns.month_with_most,
        "busiest_weekday": time_patterns.weekday_with_most,
        "quakes_per_hour": time_patterns.counts_per_hour,
        "busiest_network": time_patterns.network_with_most,
        "top_5_impact": impact.highest_impact,
        "impact_by_alert": impact.impact_per_level,
        "count_by_status": quality.status_counts,
        "count_by_event_type": quality.event_type_counts,
        "count_by_types": quality.product_list_counts,
        "high_station_coverage": quality.well_recorded,
        "tsunamis_per_year": tsunamis_alerts.yearly_tsunamis,
        "count_by_alert": tsunamis_alerts.alert_counts,
        "top_5_countries_recent": partial(
            trends.strongest_countries_lately, today=today
        ),
        "shallow_and_deep_same_month": trends.months_with_both_depths,
        "yoy_growth": trends.yearly_growth,
        "top_3_active_regions": trends.most_active_regions,
        "equator_avg_depth": location.depth_near_equator,
        "shallow_deep_ratio": location.shallow_to_deep,
        "tsunami_mag_difference": location.magnitude_by_tsunami_flag,
        "least_reliable": location.worst_located,
        "deep_by_country": location.deep_focus_counts,
    }


def answer_all(store: Store, catalogue: DataFrame, today: date) -> DataFrame:
    """Save the result of every question and return their row counts."""
    questions = get_script_questions(today)

    def save_result(name: str) -> int:
        return store.save_counted(f"{ANSWERS}/{name}", questions[name](catalogue))

    table_rows, *result_rows = run_concurrently(
        store.spark,
        catalogue.count,
        *(partial(save_result, name) for name in questions),
    )
    log.info("Answered %d questions on %d rows", len(questions), table_rows)
    summary = {
        "question": list(questions),
        "result_rows": result_rows,
        "table_rows": [table_rows] * len(questions),
    }
    return store.spark.createDataFrame(pa.table(summary))


@job
def run_question_script(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = REPORT_DATE,
) -> DataFrame:
    """Load the cleaned table, run all 26 questions against it and save the results."""
    store = Store.open(spark, output_dir)
    return answer_all(
        store, load_catalogue(store, read_raw_quakes(spark, data_dir)), today
    )

"""The dashboard's menu: seven topics, 26 questions, answered from the cleaned table."""

import logging
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tremorlake.dashboard.filters import Range, filter_quakes
from tremorlake.plans.catalogue_table import ensure_catalogue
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
from tremorlake.scratch import counted
from tremorlake.sources.store import Store

log = logging.getLogger(__name__)

Question = Callable[..., DataFrame]

# User-facing topics and question titles, in menu order. They also serve as lookup keys.
MENU: dict[str, dict[str, Question]] = {
    "Magnitude & Depth": {
        "Top 10 Strongest Earthquakes": magnitude_depth.strongest,
        "Top 10 Deepest Earthquakes": magnitude_depth.deepest_in_brief,
        "Shallow & Strong (>7.5)": magnitude_depth.shallow_and_strong,
        "Average Magnitude by Type": magnitude_depth.magnitude_by_type,
    },
    "Time Analysis": {
        "Year with Most Earthquakes": time_patterns.year_with_most,
        "Month with the Highest Number of Earthquakes": time_patterns.month_with_most,
        "Day of week with most earthquakes": time_patterns.weekday_with_most,
        "Earthquakes per Hour": time_patterns.counts_per_hour,
        "Most active reporting network (net)": time_patterns.network_with_most,
    },
    "Casualties & Economic Loss": {
        "Top 5 Highest Casualties": impact.highest_impact,
        "Average economic loss by Alert Level": impact.events_per_level,
    },
    "Event Type & Quality Metrics": {
        "Count of reviewed vs automatic earthquakes": quality.status_counts,
        "Count by earthquake type": quality.event_type_counts,
        "Number of earthquakes by 'types' column": quality.product_list_counts,
        "Events with high station coverage (nst > threshold)": quality.well_recorded,
    },
    "Tsunamis & Alerts": {
        "Number of tsunamis triggered per year": tsunamis_alerts.yearly_tsunamis,
        "Count earthquakes by derived alert levels": tsunamis_alerts.alert_counts,
    },
    "Seismic Pattern & Trends Analysis": {
        "Top 5 countries (Avg Mag - 5Y)": trends.strongest_countries_lately,
        "Countries with shallow AND deep quakes (Same Month)": trends.months_with_both_depths,
        "Year-over-year growth rate": trends.yearly_growth,
        "Top 3 Most Active Regions (Freq + Mag)": trends.most_active_regions,
    },
    "Depth, Location & Distance-Based Analysis": {
        "Avg depth near Equator (+/- 5 deg)": location.depth_near_equator,
        "Highest shallow-to-deep ratio": location.shallow_to_deep,
        "Mag Difference (Tsunami vs Non-Tsunami)": location.magnitude_by_tsunami_flag,
        "Low Reliability Events (Gap/RMS)": location.worst_located,
        "Deep Quakes (>300km) by Country": location.deep_focus_counts,
    },
}


class QuestionError(Exception):
    """A question is not on the menu, or could not be answered."""


def find_question(topic: str, title: str) -> Question:
    """Look up a question by topic and title, or raise QuestionError listing the valid choices."""
    if topic not in MENU:
        raise QuestionError(f"Unknown topic {topic!r}. The topics are {list(MENU)}.")
    if title not in MENU[topic]:
        raise QuestionError(
            f"Unknown question {title!r}. {topic!r} has {list(MENU[topic])}."
        )
    return MENU[topic][title]


def ask(catalogue: DataFrame, topic: str, title: str, **parameters: Any) -> DataFrame:
    """Run a question eagerly, log its row count and return the materialised result for reuse."""
    question = find_question(topic, title)
    try:
        result, row_count = counted(question(catalogue, **parameters))
    except Exception as error:
        raise QuestionError(f"{title!r} could not be answered: {error}") from error
    log.info(
        "%s, %s: %s", topic, title, f"{row_count} rows" if row_count else "no rows"
    )
    return result


@job
def dashboard_run_question(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str = "Casualties & Economic Loss",
    title: str = "Average economic loss by Alert Level",
    countries: Sequence[str] | str | None = None,
    years: Sequence[int] | int | None = None,
    mag: Range | None = None,
    depth_km: Range | None = None,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a menu question against the 'earthquake' table, loading the table first if needed.

    The four filters are applied before the question runs; omitted filters are skipped.
    `parameters` holds question-specific arguments, such as `today` or `threshold`.
    """
    for menu_topic, questions in MENU.items():
        log.info("On the menu under %s: %s", menu_topic, list(questions))
    # Fail fast on a misspelt question, before loading the table.
    find_question(topic, title)
    catalogue = ensure_catalogue(Store.open(spark, output_dir), data_dir)
    filtered = filter_quakes(catalogue, countries, years, mag, depth_km)
    return ask(filtered, topic, title, **(parameters or {}))

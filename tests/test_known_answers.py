"""Known-answer tests that run jobs on small synthetic inputs with hand-computed results."""

import logging
import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import hll_sketch_estimate, hll_union_agg

from tests.support.compare import assert_same_rows
from tests.support.rows import (
    BASE_TIME,
    append_input_files,
    feature,
    time_after,
    make_message,
    make_quake,
    response,
)
from tremorlake.analysis import estimates
from tremorlake.analysis.correlations import compute_correlations
from tremorlake.dashboard import totals
from tremorlake.plans import hazard_catalogue, upsert
from tremorlake.registry import get_all_jobs
from tremorlake.schema import RAW_COLUMNS
from tremorlake.seismicity.events import read_events


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given input tables, forwarding extra arguments."""
    return lambda job_name, *args, **tables: get_all_jobs()[job_name](
        spark, append_input_files(tmp_path, **tables), *args
    )


def make_gutenberg_richter_quakes(id_prefix, count, min_mag, b_value=1.0, **fields):
    """Build `count` events with magnitudes at evenly spaced Gutenberg-Richter quantiles."""
    mag_offsets = -np.log10((np.arange(count) + 0.5) / count) / b_value
    mags = np.round(min_mag - 0.05 + mag_offsets, 1).tolist()
    return [
        make_quake(f"{id_prefix}{i}", mag=mag, **fields) for i, mag in enumerate(mags)
    ]


def test_report_delay_excludes_revisions_of_known_events(run):
    last_year = time_after(days=-365)
    messages = [
        make_message(1, "new", time_after(minutes=30)),
        make_message(2, "new", time_after(days=9)),
        make_message(3, "old", BASE_TIME, time=last_year),
    ]
    catalogue = [
        make_quake("old", time=last_year, updated=last_year),
        make_quake("new", updated=time_after(days=5)),
    ]
    delays_df = run(
        "report_delay_by_network", quake_updates=messages, raw_quakes=catalogue
    )
    assert delays_df.collect() == [("aa", 1, 1, 0.0, 1.0, 1.0, 30.0)]


def test_rate_estimate_is_robust_to_swarms_duplicates_and_blasts(run):
    # 3000 M4+ events in six years imply 30 M6+ events, or five per year.
    natural = make_gutenberg_richter_quakes("natural", 3000, 4.0)
    swarm = make_gutenberg_richter_quakes("swarm", 20_000, 2.5, b_value=2.0)
    blasts = [
        make_quake(f"blast{n}", mag=6.2, type="Nuclear Explosion") for n in range(200)
    ]
    outdated = [row | {"mag": 7.5, "updated": BASE_TIME} for row in natural[:300]]
    missing_place = make_gutenberg_richter_quakes("placeless", 500, 4.0, place=None)
    skewed = make_gutenberg_richter_quakes("small", 500, 2.5, place="X, Oddland")
    skewed += [make_quake(f"large{n}", mag=6.5, place="X, Oddland") for n in range(5)]
    quakes = [*natural, *natural, *swarm, *blasts, *outdated, *missing_place, *skewed]
    rows = (
        run("return_periods_by_country", raw_quakes=quakes)
        .filter("from_mag = 6")
        .collect()
    )
    (estimate,) = (row for row in rows if row.usable)
    assert (estimate.country, estimate.observed) == ("Norland", 30)
    assert estimate.events_per_year == pytest.approx(5, rel=0.2)
    assert estimate.rate_low < 5 < estimate.rate_high
    assert {row.country for row in rows} <= {"Norland", "Oddland"}


def test_completeness_magnitude_decreases_as_network_improves(run):
    quakes = [
        *make_gutenberg_richter_quakes("old", 900, 4.0, time=datetime(2020, 5, 1)),
        *make_gutenberg_richter_quakes("new", 900, 3.0),
    ]
    fits = (
        run("completeness_by_network_year", raw_quakes=quakes).orderBy("year").collect()
    )
    assert [(fit.year, fit.completeness_mag) for fit in fits] == [
        (2020, 4.0),
        (2024, 3.0),
    ]
    assert [fit.b_value for fit in fits] == pytest.approx([1, 1], abs=0.02)


def test_flags_only_rows_with_swapped_coordinates(run):
    quakes = [make_quake(f"usual{n}") for n in range(20)] + [
        make_quake("lone", latitude=-40.0)
    ]
    swapped_coords = {"latitude": 20.0, "longitude": 10.0}
    quakes += [
        make_quake("swapped", **swapped_coords),
        make_quake("abroad", place="X, Southia", **swapped_coords),
    ]
    result_df = run("swapped_coordinates", raw_quakes=quakes)
    assert result_df.select("id", "rows_here", "rows_if_swapped").collect() == [
        ("swapped", 1, 20)
    ]


def test_refetches_only_requests_without_successful_response(run):
    responses = [
        response(1, None, status_code=None),
        response(2, [feature("a")], request_id=1),
        response(3, "busy", status_code=503),
        response(4, '{"features":[', request_id=3),
    ]
    result_df = run("requests_to_refetch", feed_responses=responses)
    assert result_df.select("request_id", "attempts", "last_problem").collect() == [
        (3, 2, "unreadable_body")
    ]


def test_current_catalogue_applies_revisions_and_quarantines_empty_messages(
    spark, run, store
):
    newer = {"updated": time_after(days=1)}
    messages = [
        make_message(1, "revised", mag=6.5, **newer),
        make_message(2, "withdrawn", status="deleted", **newer),
        make_message(3, "kept", mag=9.0, updated=BASE_TIME),
        make_message(4, "added", place=None),
        make_message(5, "kept") | {"properties": None},
    ]
    quakes = [
        make_quake(event_id) for event_id in ("revised", "withdrawn", "kept", "kept")
    ]
    catalogue_df = run(
        "load_current_catalogue",
        store.folder,
        raw_quakes=quakes,
        quake_updates=messages,
    )
    assert sorted(
        catalogue_df.select("id", "magnitude_category", "country").collect()
    ) == [
        ("added", "Minor", "Unknown"),
        ("kept", "Minor", "Norland"),
        ("revised", "Strong", "Norland"),
    ]
    quarantined_df = spark.read.parquet(store.path(upsert.UNUSABLE_MESSAGES))
    assert [row.message_id for row in quarantined_df.collect()] == [5]


def test_stored_hll_sketches_count_distinct_ids(spark, run, store):
    quakes = [
        make_quake("a"),
        make_quake("a", time=time_after(days=40)),
        make_quake("b"),
    ]
    run("approx_distinct_events", store.folder, raw_quakes=quakes)
    sketches_df = spark.read.parquet(store.path(estimates.ID_SKETCHES))
    distinct_estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    assert sketches_df.agg(
        F.count("*"), F.sum("reports"), distinct_estimate
    ).first() == (2, 3, 2)


def test_summary_cube_is_overwritten_on_rerun(spark, store, tmp_path):
    for country in ("Oldland", "Newland"):
        data_dir = append_input_files(
            tmp_path / country, raw_quakes=[make_quake("a", place=f"X, {country}")]
        )
        totals.dashboard_summary_cube(spark, data_dir, store.folder)
    assert {row.country for row in store.table(totals.SUMMARY_TABLE).collect()} == {
        "Newland",
        None,
    }


def test_smoothed_rate_map_predicts_held_out_year(spark, medium_data):
    events_df = read_events(spark, medium_data, ["time", "latitude", "longitude"])
    held_out = events_df.filter("mag >= 4.5 AND year(time) = 2025").collect()
    cells = [
        tuple(value // 0.5 / 2 + 0.25 for value in event[-2:]) for event in held_out
    ]

    def compute_information_gain(km):
        rates = get_all_jobs()["smoothed_rate_map"](
            spark, medium_data, km=km, last_year=2024
        ).collect()
        total_rate = sum(rate for *_, rate in rates)
        ratio_to_uniform = {
            (lat, lon): rate / total_rate * 360 * 720 for lat, lon, rate in rates
        }
        return np.mean(
            [math.log2(0.01 + 0.99 * ratio_to_uniform.get(cell, 0)) for cell in cells]
        )

    assert compute_information_gain(50) > max(5, compute_information_gain(0.1) + 1)


def test_hazard_catalogue_assigns_outcome_to_every_id(spark, run, store, caplog):
    caplog.set_level(logging.INFO, "tremorlake")
    quakes = [
        *[make_quake("main", mag=6.0)] * 2,
        make_quake("echo", ids=",echo,main,", status="automatic", mag=7.0),
        make_quake("after", time=time_after(minutes=5), type=None),
        make_quake("broken"),
        make_quake(
            "broken", mag=float("nan"), ids=",after,main,", updated=time_after(days=1)
        ),
        make_quake("quarry", type="Quarry BLAST", mag=8.0),
        make_quake("heard", ids="quarry", status="automatic"),
    ]
    outcomes_df = run("build_hazard_catalogue", store.folder, raw_quakes=quakes)
    assert sorted(outcomes_df.drop("time").collect()) == [
        ("after", 4.0, "aftershock", "main"),
        ("broken", None, "invalid", None),
        ("echo", 7.0, "duplicate", "main"),
        ("heard", 4.0, "duplicate", "quarry"),
        ("main", 6.0, "mainshock", None),
        ("quarry", 8.0, "blast", None),
    ]
    stored_df = store.table(hazard_catalogue.HAZARD_TABLE)
    assert (stored_df.columns, stored_df.collect()) == (
        RAW_COLUMNS,
        [tuple(quakes[0].values())],
    )
    validated_df = spark.read.parquet(store.path(hazard_catalogue.VALIDATED_VERSIONS))
    assert validated_df.select("id", "reasons").dropna().collect() == [
        ("broken", "missing_mag")
    ]
    assert "Of 5 rows, 2 were removed as duplicate" in caplog.text


def test_snapshots_track_reclassification_and_deletion(run):
    def make_revision(message_id, day, **fields):
        return make_message(
            message_id,
            "a",
            datetime(2025, 1, day),
            **{"updated": time_after(days=day)} | fields,
        )

    messages = [
        make_message(1, "a"),
        make_revision(2, 2, mag=6.0),
        make_revision(3, 3, mag=7.0, updated=BASE_TIME),
        make_revision(4, 4, status="deleted"),
    ]
    snapshots = run("day_end_snapshots", quake_updates=messages).collect()
    assert len(snapshots) == 1460
    assert sorted(row for row in snapshots if any(row[2:])) == [
        (date(2025, 1, 1), "Minor", 1, 0, 0, 0, 0),
        (date(2025, 1, 2), "Minor", 0, 0, 0, 1, 0),
        (date(2025, 1, 2), "Strong", 1, 0, 1, 0, 0),
        (date(2025, 1, 3), "Strong", 1, 0, 0, 0, 0),
        (date(2025, 1, 4), "Strong", 0, 0, 0, 0, 1),
    ]


def test_correlation_ranks_use_pairwise_complete_rows(spark):
    rows = [(1.0, 1.0, 5.0), (2.0, math.inf, 5.0), (3.0, 10.0, 5.0), (4.0, 100.0, None)]
    result_df = compute_correlations(
        spark.createDataFrame(rows, "x double, y double, z double"), "xyz"
    )
    pearson = float(np.corrcoef([1, 3, 4], [1, 10, 100])[0, 1])
    expected = [
        ("x", "y", 3, pearson, 1.0),
        ("x", "z", 3, None, None),
        ("y", "z", 2, None, None),
    ]
    assert_same_rows(result_df.collect(), expected)

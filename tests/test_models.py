"""Tests for the models on held-out rows and on catalogues with little training data."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.support import brute_force
from tests.support.compare import area_under_curve, assert_same_rows, query
from tests.support.rows import make_quake, make_raw_df
from tremorlake.cleaning.clean import clean, read_cleaned
from tremorlake.models import (
    blasts,
    country,
    forecast,
    station_gap,
    tsunami,
    unusual,
    zones,
)
from tremorlake.plain_sql import load_plain_sql
from tremorlake.sources.inputs import read_raw_quakes

SCORING_PERIOD_FIELDS = {"time": datetime(2025, 1, 1)}

# (scoring function, predicate for the scored rows, (label column, expression that perturbs it))
SCORERS = [
    (
        tsunami.score_tsunamis,
        "year(time) >= 2025 AND tsunami IN (0, 1)",
        ("tsunami", "1 - tsunami"),
    ),
    (
        blasts.score_blasts,
        "year(time) >= 2025 OR type IS NULL",
        ("type", "'quarry blast'"),
    ),
    (station_gap.estimate_gaps, "year(time) >= 2025 OR gap IS NULL", ("gap", "1")),
    (
        country.predict_countries,
        "(year(time) >= 2025 OR place IS NULL) AND abs(latitude) <= 90 AND abs(longitude) <= 180",
        ("place", "'X, Elsewhere'"),
    ),
]


@pytest.mark.parametrize("data", ["medium_data", "odd_data"])
@pytest.mark.parametrize(("score", "is_scored", "change"), SCORERS)
def test_scores_new_rows_without_label_leakage(
    request, spark, data, score, is_scored, change
):
    data_dir = request.getfixturevalue(data)
    raw_df = read_raw_quakes(spark, data_dir)
    actual = [(row.id, row.time, row[-1]) for row in score(raw_df).collect()]
    rows_with_time = query(data_dir, load_plain_sql("raw_catalogue")).filter(
        "time IS NOT NULL"
    )
    expected = rows_with_time.filter(is_scored).select("id, time")
    assert_same_rows((row[:2] for row in actual), expected.fetchall())
    assert None not in {prediction for _, _, prediction in actual}

    label_col, label_expr = change
    perturbed_df = raw_df.withColumn(
        label_col, expr(f"if(year(time) >= 2025, {label_expr}, {label_col})")
    )
    assert_same_rows(
        [(row.id, row.time, row[-1]) for row in score(perturbed_df).collect()], actual
    )


def test_tsunami_model_beats_training_base_rate(spark, large_data):
    scored_pdf = tsunami.predict_tsunami_flag(spark, large_data).toPandas()
    raw_pdf = brute_force.raw_catalogue(large_data)
    base_rate = raw_pdf.tsunami[raw_pdf.time < "2025"].mean()
    assert area_under_curve(scored_pdf.tsunami == 1, scored_pdf.probability) >= 0.85
    brier_score = ((scored_pdf.probability - scored_pdf.tsunami) ** 2).mean()
    assert brier_score < ((base_rate - scored_pdf.tsunami) ** 2).mean()


def test_blast_classifier_separates_blasts_from_natural_events(spark, large_data):
    scored_pdf = blasts.classify_blasts(spark, large_data).dropna().toPandas()
    assert scored_pdf.probability.between(0, 1).all()
    assert area_under_curve(scored_pdf.is_blast, scored_pdf.probability) >= 0.97


def test_infers_country_from_coordinates(spark, large_data):
    scored_pdf = (
        country.infer_missing_country(spark, large_data)
        .dropna(subset="country")
        .toPandas()
    )
    assert (scored_pdf.country == scored_pdf.predicted_country).mean() >= 0.93


def test_gap_imputation_beats_median_baseline(spark, large_data):
    scored_pdf = station_gap.impute_station_gap(spark, large_data).toPandas()
    assert scored_pdf.predicted_gap.between(0, 360).all()
    raw_pdf = brute_force.raw_catalogue(large_data)
    test_pdf = scored_pdf[scored_pdf.gap.between(0, 360)]
    median = raw_pdf.gap[(raw_pdf.time < "2025") & raw_pdf.gap.between(0, 360)].median()
    assert (test_pdf.predicted_gap - test_pdf.gap).abs().mean() <= 0.9 * (
        median - test_pdf.gap
    ).abs().mean()


def test_models_handle_zero_or_one_training_rows(spark):
    unseen = make_quake(
        "new", latitude=-80.0, longitude=-170.0, **SCORING_PERIOD_FIELDS
    )
    no_training_df = make_raw_df(spark, [unseen])
    minimal_training_df = make_raw_df(spark, [unseen, make_quake("a", gap=90.0)])
    assert [score(no_training_df).first()[-1] for score, _, _ in SCORERS] == [
        0,
        0,
        180,
        None,
    ]
    predictions = [score(minimal_training_df).first()[-1] for score, _, _ in SCORERS]
    assert predictions == [0, 0, pytest.approx(90), "Norland"]


def test_zones_are_compact_and_assign_rows_to_nearest_centroid(spark, large_data):
    zone_rows = sorted(zones.cluster_seismic_zones(spark, large_data).collect())
    valid_pdf = brute_force.filter_valid_positions(
        brute_force.raw_catalogue(large_data)
    )
    distances_km = np.array(
        [
            brute_force.haversine_km(valid_pdf, zone.latitude, zone.longitude)
            for zone in zone_rows
        ]
    )
    member_distances = [
        distances_km[zone, distances_km.argmin(axis=0) == zone] for zone in range(40)
    ]
    assert_same_rows(
        [(zone.zone, zone.quakes, zone.mean_distance_km) for zone in zone_rows],
        [
            (zone, len(distances), distances.mean())
            for zone, distances in enumerate(member_distances)
        ],
    )
    assert distances_km.min(axis=0).mean() <= 700


def test_one_zone_per_position_when_fewer_positions_than_zones(spark):
    positions = [
        (90.0, 1.0),
        (90.0, 2.0),
        (0.0, 180.0),
        (0.0, -180.0),
        (5.0, 5.0),
        (5.0, 5.0001),
    ]
    quakes = [make_quake("a", latitude=lat, longitude=lon) for lat, lon in positions]
    raw_df = make_raw_df(spark, quakes)
    result_df = zones.find_zones(raw_df).select(
        "latitude", "quakes", "mean_distance_km"
    )
    assert_same_rows(
        result_df.collect(), [(0.0, 2, 0), (5.0, 1, 0), (5.0, 1, 0), (90.0, 2, 0)]
    )


def test_closely_spaced_positions_yield_requested_zone_count(spark):
    raw_df = make_raw_df(
        spark, [make_quake("a", latitude=10 + n % 12 / 1000) for n in range(50)]
    )
    sizes = [
        zone.quakes for zone in zones.find_zones(raw_df, zones=10, starts=1).collect()
    ]
    assert (len(sizes), sum(sizes)) == (10, 50)


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, large_data):
    quakes_df = read_cleaned(spark, large_data)
    forecast_df = forecast.forecast_counts(quakes_df)
    train_only_forecast_df = forecast.forecast_counts(quakes_df.where("year < 2025"))
    assert_same_rows(
        forecast_df.drop("actual").collect(),
        train_only_forecast_df.drop("actual").collect(),
    )

    monthly_counts = query(
        large_data,
        "SELECT country, month_start, quakes, "
        "lag(quakes, 12) OVER (PARTITION BY country ORDER BY month_start) "
        f"FROM ({load_plain_sql('monthly_trend_by_country')}) QUALIFY year(month_start) = 2025 "
        "AND sum(quakes) FILTER (year(month_start) < 2025) OVER (PARTITION BY country) >= 60",
    ).fetchall()
    rows = forecast_df.collect()
    assert_same_rows((row[:3] for row in rows), (month[:3] for month in monthly_counts))
    assert all(0 <= row.forecast < np.inf for row in rows)
    total_abs_error = sum(abs(row.forecast - row.actual) for row in rows)
    assert total_abs_error <= sum(
        abs(actual - last_year) for *_, actual, last_year in monthly_counts
    )


def test_forecast_is_exact_for_purely_seasonal_series(spark):
    summer_times = [
        datetime(year, month, 1) for year in range(2020, 2026) for month in (6, 7, 7)
    ]
    quakes_df = clean(
        make_raw_df(spark, [make_quake("a", time=time) for time in summer_times])
    )
    rows = forecast.forecast_counts(quakes_df, min_rows=15).collect()
    assert len(rows) == 12 and all(
        row.forecast == pytest.approx(row.actual) for row in rows
    )


def test_anomalies_are_scored_per_network(spark):
    small = [make_quake(f"s{n}", mag=3.0, nst=4.0) for n in range(100)]
    large = [make_quake(f"l{n}", mag=7.0, nst=200.0) for n in range(100)]
    sparse = [make_quake(f"b{n}", mag=7.0, nst=4.0, net="bb") for n in range(50)]
    edge_cases = [
        make_quake("odd", mag=7.0, nst=4.0),
        make_quake("unmeasured", mag=None, depth_km=None),
    ]
    ranked_df = unusual.rank_anomalies(
        make_raw_df(spark, [*small, *large, *sparse, *edge_cases]), min_score=5
    )
    assert ranked_df.select("net", "position", "id", "reason").collect() == [
        ("aa", 1, "odd", "magnitude_and_stations")
    ]


def test_anomalies_are_deduplicated_and_network_is_case_insensitive(spark):
    inliers = [make_quake(f"u{n}", mag=3.0) for n in range(5000)]
    outliers = [
        make_quake(
            f"far{n}",
            net="AA",
            mag=3.0,
            latitude=-10.0 * (1 + n % 8),
            longitude=10.0 * (n // 8),
        )
        for n in range(80)
    ]
    invalid = [make_quake(f"impossible{n}", mag=3.0, latitude=95.0) for n in range(40)]
    ranked = unusual.rank_anomalies(
        make_raw_df(spark, [*inliers, *outliers, *outliers, *invalid])
    ).collect()
    assert sorted(row.position for row in ranked) == list(range(1, 121))
    assert {(row.position <= 40, row.reason, row.copies) for row in ranked} == {
        (True, "bad_position", 1),
        (False, "position", 2),
    }

"""Tests that sketches and samples stay within their stated error bounds."""

import numpy as np
import pytest

from tests.support.compare import assert_same_rows, query
from tremorlake.analysis import estimates
from tremorlake.dashboard.sampling import sample_markers
from tremorlake.plain_sql import load_plain_sql
from tremorlake.sources.inputs import read_raw_quakes

RAW_SUBQUERY = f"({load_plain_sql('raw_catalogue')})"
CLEANED_SUBQUERY = f"({load_plain_sql('cleaned_catalogue')})"


@pytest.fixture(params=["large_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_quantiles_are_observed_values_within_one_percent_rank_error(spark, data_dir):
    country_expr = (
        f"coalesce({load_plain_sql('country_of_place')}, 'Unknown') AS country"
    )
    raw = query(
        data_dir, f"SELECT {country_expr}, depth_km, mag, rms FROM {RAW_SUBQUERY}"
    )
    groups = dict(
        list(raw.df().melt("country").dropna().groupby(["country", "variable"]).value)
    )
    actual = estimates.approx_country_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(g)) for key, g in groups.items()
    )
    for row in actual:
        values = groups[row.country, row.measure].to_numpy()
        assert row.p50 <= row.p90 <= row.p95
        for quantile, estimate in zip((0.5, 0.9, 0.95), row[3:]):
            assert estimate in values
            assert (
                np.mean(values < estimate) - 0.01
                <= quantile
                <= np.mean(values <= estimate) + 0.01
            )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = query(
        data_dir,
        "SELECT ['net,year', 'net', 'year', 'all'][1 + grouping(net, year)], net, year, "
        f"count(*), count(DISTINCT id) FROM {CLEANED_SUBQUERY} GROUP BY CUBE (net, year)",
    )
    actual = {
        row[:4]: row[4]
        for row in estimates.approx_distinct_events(spark, data_dir).collect()
    }
    assert actual == pytest.approx(
        {row[:4]: row[4] for row in exact.fetchall()}, rel=0.05, abs=2
    )


def test_includes_all_frequent_places_and_excludes_rare_ones(spark, data_dir):
    counts = dict(
        query(
            data_dir, f"SELECT place, count(*) FROM {CLEANED_SUBQUERY} GROUP BY 1"
        ).fetchall()
    )
    total = sum(counts.values())
    actual = estimates.approx_frequent_places(spark, data_dir).collect()
    assert {row.place for row in actual} >= {
        p for p, n in counts.items() if n > 0.002 * total
    }
    for place, estimate, total_rows in actual:
        assert total_rows == total
        assert abs(estimate - counts[place]) <= 0.001 * total <= counts[place]


def test_map_sample_is_stratified_and_deterministic(spark, data_dir):
    raw_df = read_raw_quakes(spark, data_dir)
    sample_df = sample_markers(raw_df, 1000, seed=0)
    assert_same_rows(
        sample_markers(raw_df.repartition(7), 1000, seed=0).collect(),
        sample_df.collect(),
    )

    columns = "id, latitude, longitude, mag, magnitude_category"
    has_valid_position = "abs(latitude) <= 90 AND abs(longitude) <= 180"
    markers = query(
        data_dir,
        f"SELECT DISTINCT {columns} FROM {CLEANED_SUBQUERY} WHERE {has_valid_position}",
    )
    population_pdf = markers.df()
    sample_pdf = sample_df.toPandas()
    # Compare sets because pandas treats ids that differ only after a NUL character as equal.
    assert len(
        {row[:-1] for row in sample_df.collect()} & set(markers.fetchall())
    ) == len(sample_pdf)
    for category, stratum in population_pdf.groupby("magnitude_category"):
        sampled = sample_pdf[sample_pdf.magnitude_category == category]
        assert len(sampled) == min(len(stratum), 1000)
        assert set(sampled.weight) == {len(stratum) / len(sampled)}
        for axis in ("latitude", "longitude"):
            assert (sampled[axis] > 0).mean() == pytest.approx(
                (stratum[axis] > 0).mean(), abs=0.07
            )


def test_different_seeds_produce_different_samples(spark, small_data):
    first_df, second_df = (
        sample_markers(read_raw_quakes(spark, small_data), 20, seed) for seed in (1, 2)
    )
    assert set(first_df.collect()) != set(second_df.collect())

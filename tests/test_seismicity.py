"""Test the spatiotemporal searches against brute-force pairwise implementations."""

from datetime import datetime

import pytest

from tests.support import brute_force, odd_rows
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.rows import append_input_files, time_after, make_quake, swarm
from tremorlake.seismicity import (
    aftershocks,
    decluster,
    maps,
    neighbours,
    pairs,
    precedents,
    sequences,
)
from tremorlake.seismicity.events import read_events
from tremorlake.seismicity.smoothing import compute_smoothed_counts


@pytest.fixture(scope="module")
def crowded_data(tmp_path_factory):
    """Edge-case rows plus polar, antimeridian-crossing, simultaneous and co-located swarms."""
    quakes = [
        *odd_rows.quakes(),
        *swarm("pole", 150, centre=(89.8, 0), degrees=0.4, days=3),
        *swarm("line", 400, centre=(0, 180), degrees=0.6, days=9),
        *swarm("wide", 300, centre=(45, 45), degrees=6, days=900),
        *swarm("instant", 100, centre=(-40, 5), degrees=1, days=0),
        *swarm("spot", 200, centre=(-60, -70), degrees=0, days=40),
        *swarm("copies", 50, centre=(30, 30), degrees=0, days=0),
        make_quake(
            "before the copies",
            latitude=30.0,
            longitude=30.0,
            time=time_after(days=-1),
            mag=7.2,
        ),
        # Each of these events falls only within the window of its predecessor.
        *(
            make_quake(
                f"domino{n}", latitude=-30 + n / 4, longitude=100.0, mag=4.5 - n / 1000
            )
            for n in range(60)
        ),
        *(
            make_quake(f"link{n}", latitude=60.0, time=time_after(hours=6 * n))
            for n in range(30)
        ),
        make_quake(
            "unlinked", latitude=60.0, time=time_after(hours=180, milliseconds=1)
        ),
    ]
    return append_input_files(tmp_path_factory.mktemp("crowded"), raw_quakes=quakes)


@pytest.fixture(params=["medium_data", "crowded_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_sequences_match_brute_force(spark, data_dir):
    result_df = sequences.earthquake_sequences(spark, data_dir)
    assert_same_rows(result_df.collect(), brute_force.sequences(data_dir))


def test_sequences_with_forced_box_splitting(spark, crowded_data):
    result_df = sequences.find_sequences(
        read_events(spark, crowded_data), direct_pairs=1
    )
    assert_same_rows(result_df.collect(), brute_force.sequences(crowded_data))


def test_declustering_matches_brute_force(spark, data_dir):
    result_df = decluster.decluster_catalogue(spark, data_dir)
    assert_same_rows(result_df.collect(), brute_force.mainshocks(data_dir))


def test_declustering_with_small_overloaded_tiles(spark, crowded_data):
    events = read_events(spark, crowded_data)
    result_df = decluster.decluster(events, events_per_tile=1, turns_per_tile=32)
    assert_same_rows(result_df.collect(), brute_force.mainshocks(crowded_data))


def test_declustering_partitions_tiles_by_time_for_small_independent_events(
    spark, tmp_path, caplog
):
    caplog.set_level("INFO", "tremorlake")
    quakes = swarm("tiny", 3000, degrees=1, days=400, mags=[0, 0.5, 1, 1.5])
    data_dir = append_input_files(
        tmp_path, raw_quakes=[*quakes, *swarm("strong", 12, degrees=1, days=400)]
    )
    result_df = decluster.decluster(read_events(spark, data_dir), events_per_tile=30)
    assert_same_rows(result_df.collect(), brute_force.mainshocks(data_dir))
    assert "micros=None" not in caplog.messages[0]


@pytest.mark.parametrize("dense_from", [0, precedents.DENSE_CATALOGUE_THRESHOLD])
def test_precedents_with_small_shards_and_boxes(
    spark, crowded_data, monkeypatch, dense_from
):
    monkeypatch.setattr(precedents, "SHARD_ROWS", (100, 400))
    monkeypatch.setattr(precedents, "DIRECT_COMPARISONS", 4)
    result_df = precedents.find_precedents(
        read_events(spark, crowded_data), dense_from=dense_from
    )
    assert_matches_sql(result_df, "strongest_since", crowded_data)


def test_declustering_with_sentinel_magnitudes_and_outlier_dates(spark, tmp_path):
    quakes = [
        *swarm(
            "world", 200, centre=(0, 0), degrees=80, days=900, mags=[-9.99, 3, 5, 7, 12]
        ),
        make_quake("placeholder", mag=99.9, time=time_after(days=600)),
        make_quake("stray", time=datetime(2200, 1, 1)),
    ]
    data_dir = append_input_files(tmp_path, raw_quakes=quakes)
    result_df = decluster.decluster(read_events(spark, data_dir), events_per_tile=10)
    assert_same_rows(result_df.collect(), brute_force.mainshocks(data_dir))


def test_aftershock_is_counted_in_year_of_occurrence(spark, tmp_path):
    year_end = datetime(2023, 12, 31)
    next_day = datetime(2024, 1, 1)
    quakes = [
        make_quake("main", mag=6.0, time=year_end),
        make_quake("after", time=next_day),
    ] * 2
    data_dir = append_input_files(
        tmp_path, raw_quakes=[*quakes, make_quake("far", latitude=-10.0)]
    )
    yearly_counts = decluster.mainshocks_per_year(spark, data_dir)
    assert yearly_counts.collect() == [(2023, 1, 1, 0.0), (2024, 2, 1, 0.5)]


def test_yearly_mainshock_counts_match_brute_force(spark, crowded_data):
    mainshock_flags = {
        event_id: flag for event_id, _, flag in brute_force.mainshocks(crowded_data)
    }
    events = brute_force.located_events(crowded_data)
    flags_by_year = events.id.map(mainshock_flags).groupby(events.time.dt.year)
    expected = [
        (year, len(flags), flags.sum(), 1 - flags.mean())
        for year, flags in flags_by_year
    ]
    assert_same_rows(
        decluster.mainshocks_per_year(spark, crowded_data).collect(), expected
    )


def test_hotspots_match_brute_force(spark, data_dir):
    result_df = maps.hotspot_regions(spark, data_dir)
    assert_same_rows(result_df.collect(), brute_force.hotspots(data_dir))


@pytest.mark.parametrize("km", [5, 300])
def test_smoothing_preserves_event_count_across_poles_and_antimeridian(
    spark, crowded_data, km
):
    events = read_events(spark, crowded_data, extra=["latitude", "longitude"])
    cells = compute_smoothed_counts(events, km, per_degree=1).toPandas()
    assert cells.events.sum() == pytest.approx(events.count())
    assert cells.latitude.abs().max() == 89.5 and cells.longitude.abs().max() == 179.5


def test_decay_exponents_maximise_likelihood(spark, data_dir):
    actual = sorted(aftershocks.aftershock_decay_fit(spark, data_dir).collect())
    expected = sorted(brute_force.decay_fits(data_dir))
    assert expected and [fit[:3] for fit in actual] == [fit[:3] for fit in expected]
    assert [fit[3] for fit in actual] == pytest.approx(
        [fit[3] for fit in expected], abs=1e-4
    )


@pytest.mark.parametrize("direct", [2, neighbours.DIRECT_COMPARISONS])
def test_neighbour_counts_in_dense_clusters(spark, crowded_data, direct):
    counts = aftershocks.count_neighbours(
        read_events(spark, crowded_data), direct=direct
    )
    assert_matches_sql(counts, "aftershock_counts", crowded_data)


@pytest.fixture(scope="module")
def dense_data(tmp_path_factory):
    """A single swarm large enough that both its shocks and its events are sharded."""
    quakes = swarm("dense", 6_000, degrees=0.3, days=12, mags=[3, 5, 6, 7, 7.5])
    return append_input_files(tmp_path_factory.mktemp("dense"), raw_quakes=quakes)


def test_neighbour_counts_across_multiple_shards(spark, dense_data):
    counts = aftershocks.aftershock_counts(spark, dense_data)
    assert_matches_sql(counts, "aftershock_counts", dense_data)


def test_per_box_decay_fits_match_per_event_fits(spark, dense_data):
    events = read_events(spark, dense_data)
    by_box, by_event = (
        aftershocks.fit_omori_decay(events, direct=n).collect() for n in (500, 10**9)
    )
    assert len(by_event) > 1_000
    assert_same_rows(by_box, by_event)


@pytest.mark.parametrize(
    "job", [pairs.cross_network_duplicates, pairs.consecutive_close_pairs]
)
def test_pairs_in_dense_clusters(spark, crowded_data, job):
    assert_matches_sql(job(spark, crowded_data), job.__name__, crowded_data)

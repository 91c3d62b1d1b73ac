"""Test the triggering model's counts against brute force and its fit against ground truth."""

import math
from collections import Counter
from contextlib import suppress
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, floor

from tests.support.brute_force import haversine_km
from tests.support.compare import area_under_curve
from tests.support.rows import time_after, make_quake, make_raw_df, swarm
from tremorlake.scratch import get_shared_dir
from tremorlake.seismicity import lattice, tiles
from tremorlake.seismicity.decluster import window_days
from tremorlake.seismicity.events import located_events
from tremorlake.seismicity.triggering import fit_triggering


def make_events_df(spark, quakes):
    return located_events(make_raw_df(spark, quakes), ["latitude", "longitude"])


def get_grid_cell(event, layer, row=None):
    """Return the grid (row, column, column count) for `event`, using `row` if one is given."""
    degrees = lattice.LAYER_KM[layer] / lattice.REGION_KM
    row = math.floor((event.latitude + 90) / degrees) if row is None else row
    max_abs_latitude = min(abs((row + 0.5) * degrees - 90) + 1.5 * degrees, 90)
    num_columns = max(
        1, math.floor(360 * math.cos(math.radians(max_abs_latitude)) / degrees)
    )
    return (
        row,
        math.floor((event.longitude + 180) / 360 * num_columns) % num_columns,
        num_columns,
    )


def classify_source(source, event, layer):
    """Return the kind index of `source` in the history of `event`, or None if out of range."""
    row, column, num_columns = get_grid_cell(event, layer)
    col_offset = (column - get_grid_cell(source, layer, row)[1]) % num_columns
    row_offset = row - get_grid_cell(source, layer)[0]
    delay = event.t - source.t
    if (
        abs(row_offset) > 1
        or 1 < col_offset < num_columns - 1
        or not 0 < delay <= lattice.DELAY_EDGES[-1]
    ):
        return None
    delay_bin = sum(delay > edge for edge in lattice.DELAY_EDGES[1:])
    return (layer * 2 + bool(row_offset or col_offset)) * lattice.KIND_SHAPE[
        2
    ] + delay_bin


def test_histories_count_all_earlier_events_in_range(spark):
    quakes = [
        *swarm("line", 300, centre=(60, 180), degrees=2, days=500),
        *swarm("pole", 60, centre=(89.5, 0), degrees=0.7, days=1),
        *swarm("spot", 80, degrees=0, days=0.001),
    ]
    lattice_df = lattice.assign_to_lattice(make_events_df(spark, quakes))
    positions = lattice_df.toPandas()
    events = {event.id: event for event in positions.itertuples()}
    histories = lattice.with_histories(lattice_df).collect()

    assert sorted(row.id for row in histories) == sorted(events)
    for row in histories:
        event = events[row.id]
        source_kinds = [
            (source, kind)
            for layer, mag_class in enumerate(lattice.LAYER_CLASSES)
            for source in events.values()
            if source.mag_class == mag_class
            and (kind := classify_source(source, event, layer)) is not None
        ]
        assert dict(row.history) == Counter(kind for _, kind in source_kinds)
        for (target_kind, _), latest_id in zip(row.history, row.latest, strict=True):
            assert events[latest_id].t == max(
                source.t for source, kind in source_kinds if kind == target_kind
            )
        distances_km = haversine_km(positions, event.latitude, event.longitude)
        in_radius = distances_km <= 10 ** (0.1238 * positions.mag + 0.983)
        in_window = (event.t - positions.t).between(1, lattice.DELAY_EDGES[-1])
        assert set(positions.id[in_radius & in_window]) <= {
            source.id for source, _ in source_kinds
        }


def test_time_slicing_preserves_histories(spark):
    boundary_quakes = [
        make_quake(
            f"edge {edge} {offset} {copy}",
            time=time_after(microseconds=edge + offset),
            mag=5.0,
        )
        for edge in lattice.DELAY_EDGES
        for offset in (-1, 0, 1)
        for copy in range(5)
    ]
    quakes = [
        *boundary_quakes,
        *swarm("years", 400, centre=(12, 180), degrees=0.6, days=2500),
        *swarm("pole", 100, centre=(-89.5, 0), degrees=0.5, days=40),
        *swarm("instant", 150, days=0),
    ]
    lattice_df = lattice.assign_to_lattice(make_events_df(spark, quakes))
    expected = sorted(lattice.with_histories(lattice_df).collect())
    assert len(expected) == len(quakes)
    assert (
        sorted(lattice.with_histories(lattice_df, slice_rows=40).collect()) == expected
    )


def test_events_with_same_tile_and_time_are_split_across_slices(spark):
    skewed_df = spark.range(1000).selectExpr("id", "0L AS tile", "0L AS t")
    boundaries = tiles.estimate_slice_boundaries(
        skewed_df, lattice.DELAY_EDGES, slice_rows=100
    )
    sliced_rows = tiles.with_slices(
        skewed_df, lattice.DELAY_EDGES, boundaries
    ).collect()
    sizes = Counter(
        slice_id
        for row in sliced_rows
        for slice_id in {row.happens, *row.passes}
        if slice_id
    )
    assert all(row.happens for row in sliced_rows) and max(sizes.values()) <= 100


def get_scratch_file_sizes(spark):
    """Return the size in bytes of each shuffle, checkpoint and staged table file, keyed by path."""
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    sizes = {}
    for root in (get_shared_dir(spark), *block_manager.localDirsString()):
        for folder, _, names in Path(root).walk():
            for name in names:
                with suppress(FileNotFoundError):
                    sizes[folder / name] = (folder / name).stat().st_size
    return sizes


def test_scratch_usage_is_bounded_for_dense_catalogue(spark):
    quakes = swarm("dense", 10_000, centre=(9, 21), degrees=1, days=2000)
    existing_files = get_scratch_file_sizes(spark)
    _, result_df = fit_triggering(make_events_df(spark, quakes), max_iterations=2)
    bytes_written = sum(
        size
        for path, size in get_scratch_file_sizes(spark).items()
        if path not in existing_files
    )
    assert sorted(event.id for event in result_df.collect()) == sorted(
        q["id"] for q in quakes
    )
    assert 0 < bytes_written < 250 * len(quakes)


def test_large_mainshock_is_parent_of_immediate_and_distant_events(spark):
    quakes = [
        make_quake("great", mag=8.0),
        make_quake("at once", time=time_after(seconds=20)),
        make_quake("70 km away", time=time_after(minutes=5), latitude=10.63),
    ]
    _, result_df = fit_triggering(make_events_df(spark, quakes))
    for event in result_df.where("id != 'great'").collect():
        assert event.parent_id == "great" and event.background_probability < 0.01


def test_mainshock_is_parent_until_aftershock_window_ends(spark):
    windows = spark.range(6, 11).select("id", floor(window_days(col("id")))).collect()
    quakes, expected_parents = [], {}
    for n, (mag, days) in enumerate([(8, 400), *windows]):
        quakes += [
            make_quake(f"shock {n}", mag=float(mag), longitude=20.0 * n),
            make_quake(f"late {n}", time=time_after(days=days), longitude=20.0 * n),
        ]
        expected_parents |= {f"shock {n}": None, f"late {n}": f"shock {n}"}
    _, result_df = fit_triggering(make_events_df(spark, quakes))
    assert dict(result_df.select("id", "parent_id").collect()) == expected_parents


def test_fit_reports_non_convergence_at_max_iterations(spark, caplog):
    model, result_df = fit_triggering(
        make_events_df(spark, swarm("some", 50)), max_iterations=1
    )
    assert not model.converged and not result_df.first().converged
    assert "has not converged" in caplog.text


def test_fit_recovers_synthetic_aftershocks(spark):
    # Synthetic catalogue: each mainshock has 30 aftershocks located about 25 km away,
    # whose rate decays with exponent 1.3.
    rng = np.random.default_rng(5)
    mainshocks = swarm("shock", 40, degrees=4, days=900, mags=[6.5])
    background = swarm("quiet", 2000, degrees=4, days=1000, mags=[3, 4])
    delay_days = (
        rng.uniform(365.02**-0.3, 0.02**-0.3, (len(mainshocks), 30)) ** (-1 / 0.3)
        - 0.02
    )
    aftershocks = [
        shock
        | {
            "id": f"{shock['id']}/{n}",
            "mag": 3.0,
            "time": shock["time"] + timedelta(delay),
        }
        for shock, delays in zip(mainshocks, delay_days)
        for n, delay in enumerate(delays)
    ]
    for event in aftershocks:
        event |= {
            axis: event[axis] + rng.normal(0, 0.18)
            for axis in ("latitude", "longitude")
        }
    model, result_df = fit_triggering(
        make_events_df(spark, [*mainshocks, *background, *aftershocks])
    )
    assert model.converged
    assert model.decay_exponent == pytest.approx(1.3, abs=0.1)
    assert model.productivity == pytest.approx([0, 0, 0, 30, 0], rel=0.15, abs=0.05)

    actual = result_df.drop("time").toPandas()
    is_aftershock = actual.id.str.contains("/")
    assert actual.id.is_unique and len(actual) == 3240
    assert area_under_curve(~is_aftershock, actual.background_probability) > 0.97
    assert (actual.parent_id == actual.id.str.split("/").str[0])[
        is_aftershock
    ].mean() > 0.9
    assert (
        actual.background_probability + actual.parent_probability.fillna(0) <= 1 + 1e-9
    ).all()


def test_single_event_is_classified_as_background(spark):
    _, result_df = fit_triggering(make_events_df(spark, [make_quake("lone")]))
    assert result_df.drop("time", "mag").collect() == [("lone", 1.0, None, None, True)]

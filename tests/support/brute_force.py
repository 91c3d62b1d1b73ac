"""Brute-force reference implementations for results that cannot be expressed in SQL."""

from collections import defaultdict
from collections.abc import Hashable, Iterable
from itertools import product

import numpy as np
import pandas as pd

from tests.support.compare import query
from tremorlake.plain_sql import load_plain_sql

MICROS_PER_DAY = 86_400e6


def raw_catalogue(data_dir: str) -> pd.DataFrame:
    """Load the raw catalogue, with missing values as NaN or None."""
    return query(data_dir, load_plain_sql("raw_catalogue")).df()


def filter_valid_positions(raw_df: pd.DataFrame) -> pd.DataFrame:
    """Return the rows whose latitude and longitude are in range."""
    return raw_df[(raw_df.latitude.abs() <= 90) & (raw_df.longitude.abs() <= 180)]


def located_events(data_dir: str) -> pd.DataFrame:
    """Load the located events, sorted by time and then id."""
    events = query(data_dir, load_plain_sql("located_events")).df()
    return events.sort_values(["t", "id"], ignore_index=True)


def haversine_km(points: pd.DataFrame, latitude: float, longitude: float) -> np.ndarray:
    """Return the haversine distance in km from each point to the given position."""
    latitudes, longitudes = (
        np.radians(points[c].to_numpy()) for c in ("latitude", "longitude")
    )
    latitude, longitude = np.radians([latitude, longitude])
    lat_term = np.sin((latitudes - latitude) / 2)
    lon_term = np.sin((longitudes - longitude) / 2)
    haversine = lat_term**2 + np.cos(latitudes) * np.cos(latitude) * lon_term**2
    return 2 * 6371 * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def linked_groups(edges: Iterable[tuple[Hashable, Hashable]]) -> list[set]:
    """Return the connected components of the undirected graph defined by `edges`."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    components = []
    while neighbours:
        start, frontier = neighbours.popitem()
        component = {start}
        while frontier:
            node = frontier.pop()
            component.add(node)
            frontier |= neighbours.pop(node, set())
        components.append(component)
    return components


def alias_groups(data_dir: str) -> list[tuple]:
    """Return each alias with its group's smallest id, the group size and whether it has a row."""
    rows = query(data_dir, "SELECT id, coalesce(ids, '') FROM raw_quakes").fetchall()
    edges = (
        (event_id, alias or event_id)
        for event_id, ids in rows
        for alias in ids.split(",")
    )
    catalogue_ids = {event_id for event_id, _ in rows}
    return [
        (alias, group[0], len(group), alias in catalogue_ids)
        for group in map(sorted, linked_groups(edges))
        for alias in group
    ]


def sequences(data_dir: str) -> list[tuple]:
    """Return each event id with its sequence's earliest event id, size and strongest event id."""
    events = located_events(data_dir)
    ids, times, mags = (events[column].to_numpy() for column in ("id", "t", "mag"))
    edges = []
    for event in events.itertuples():
        window = events[
            event.Index : times.searchsorted(event.t + int(MICROS_PER_DAY / 4), "right")
        ]
        neighbours = window.index[
            haversine_km(window, event.latitude, event.longitude) <= 20
        ]
        edges += [(event.Index, neighbour) for neighbour in neighbours]
    rows = []
    for group in map(sorted, linked_groups(edges)):
        strongest_id = ids[group[mags[group].argmax()]]
        rows += [
            (ids[member], ids[group[0]], len(group), strongest_id) for member in group
        ]
    return rows


def mainshocks(data_dir: str) -> list[tuple]:
    """Return each event id with its mainshock id and whether the event is itself the mainshock."""
    events = located_events(data_dir)
    times, mainshock_ids = events.t.to_numpy(), {}
    for event in events.sort_values("mag", ascending=False, kind="stable").itertuples():
        if event.id in mainshock_ids:
            continue
        days = 10 ** (
            0.5409 * event.mag - 0.547
            if event.mag < 6.5
            else 0.032 * event.mag + 2.7389
        )
        window_end = event.t + int(days * MICROS_PER_DAY)
        window = events[
            times.searchsorted(event.t) : times.searchsorted(window_end, "right")
        ]
        radius_km = 10 ** (0.1238 * event.mag + 0.983)
        for event_id in window.id.to_numpy()[
            haversine_km(window, event.latitude, event.longitude) <= radius_km
        ]:
            mainshock_ids.setdefault(event_id, event.id)
    return [
        (event_id, main_id, event_id == main_id)
        for event_id, main_id in mainshock_ids.items()
    ]


def hotspots(data_dir: str) -> list[tuple]:
    """Return each hotspot's first grid cell, cell count, row count and maximum magnitude."""
    valid_df = filter_valid_positions(raw_catalogue(data_dir))
    lat_bin = np.floor(valid_df.latitude * 4).astype(int).replace(360, 359)
    lon_bin = np.floor(valid_df.longitude * 4).astype(int).replace(720, -720)
    dense_cells = {
        cell: mags
        for cell, mags in valid_df.mag.groupby([lat_bin, lon_bin])
        if len(mags) >= 3
    }
    edges = (
        ((row, column), (row + row_offset, (column + column_offset + 720) % 1440 - 720))
        for (row, column), row_offset, column_offset in product(
            dense_cells, (-1, 0, 1), (-1, 0, 1)
        )
    )
    regions = []
    for cells in linked_groups((src, dst) for src, dst in edges if dst in dense_cells):
        mags = pd.concat(dense_cells[cell] for cell in cells)
        regions.append(
            (*min(cells), len(cells), len(mags), max(mags.dropna(), default=None))
        )
    return regions


def decay_fits(data_dir: str) -> list[tuple]:
    """Return each destructive event's id, magnitude, aftershock count and decay exponent.

    The exponent is a maximum-likelihood estimate, found by grid search to four decimal places.
    """
    events = located_events(data_dir)
    exponents = np.linspace(0.2, 3, 28_001) + 1e-7
    integrals = (30.02 ** (1 - exponents) - 0.02 ** (1 - exponents)) / (1 - exponents)
    fits = []
    for mainshock in events[events.mag >= 7].itertuples():
        days = (events.t - mainshock.t) / MICROS_PER_DAY
        is_near = haversine_km(events, mainshock.latitude, mainshock.longitude) <= 50
        days = days[is_near & (events.mag < mainshock.mag) & (days > 0) & (days <= 30)]
        if len(days) >= 20:
            log_likelihoods = -exponents * np.log(days + 0.02).sum() - len(
                days
            ) * np.log(integrals)
            fits.append(
                (
                    mainshock.id,
                    mainshock.mag,
                    len(days),
                    exponents[log_likelihoods.argmax()],
                )
            )
    return fits

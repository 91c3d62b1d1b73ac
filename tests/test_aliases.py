"""Tests for linking event aliases and selecting each earthquake's preferred report."""

import pytest

from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.rows import time_after, make_quake, make_raw_df
from tremorlake.analysis import aliases, preferred

REPORTS = [
    make_quake("a1", ids=",a1,b1,", nst=90.0, mag=5.5, status="automatic"),
    make_quake("b1", ids="a0,c1", nst=20.0, mag=5.0, net="bb"),
    make_quake("b1", nst=99.0, mag=1.0, net="bb", updated=time_after(minutes=1)),
    make_quake("c1", nst=None, mag=None, net="cc"),
    make_quake("a2", ids=",b2,", nst=5.0, mag=4.1),
    make_quake("b2", nst=6.0, net="bb", status="REVIEWED"),
    make_quake("lone"),
    make_quake("lone"),
]


@pytest.mark.parametrize("data", ["medium_data", "odd_data"])
def test_aliases_are_linked_transitively(request, spark, data):
    data_dir = request.getfixturevalue(data)
    aliases_df = aliases.link_event_aliases(spark, data_dir)
    assert_same_rows(aliases_df.collect(), brute_force.alias_groups(data_dir))


def test_prefers_reviewed_report_with_most_stations(spark):
    events_df = preferred.select_preferred_reports(make_raw_df(spark, REPORTS))
    assert_same_rows(
        events_df.select("event_key", "id", "mag", "reports", "mag_spread").collect(),
        [
            ("a0", "b1", 5.0, 3, 0.5),
            ("a2", "b2", 4.0, 2, 0.1),
            ("lone", "lone", 4.0, 1, 0.0),
        ],
    )


def test_each_id_maps_to_exactly_one_preferred_event(spark, medium_data):
    keys = {
        alias: key
        for alias, key, _, has_row in brute_force.alias_groups(medium_data)
        if has_row
    }
    events = preferred.preferred_events(spark, medium_data).collect()
    assert all(keys[event.id] == event.event_key for event in events)
    assert sorted(e.event_key for e in events for _ in range(e.reports)) == sorted(
        keys.values()
    )


def test_bias_is_measured_against_preferred_report(spark):
    bias_df = preferred.compute_magnitude_bias(make_raw_df(spark, REPORTS))
    assert_same_rows(bias_df.collect(), [("aa", "mb", 2, 0.3, 0.08**0.5)])

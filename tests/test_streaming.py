"""Test that stored results are unaffected by batching, arrival order, redelivery or failures."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from tests.support import odd_rows
from tests.support.compare import assert_matches_sql
from tests.support.rows import append_input_files, time_after, make_message, make_quake
from tremorlake.registry import get_all_jobs
from tremorlake.sources import buckets, inputs
from tremorlake.sources.versioned_table import VersionedTable
from tremorlake.streaming import event_state, feed_ingest, followers, windows

# Maps each update-stream job to the last table it writes in a micro-batch.
RESULT_TABLES = {
    "stream_latest_event_state": "live_events",
    "stream_live_country_totals": "country_totals",
    "stream_first_alerts": "alerts",
    "stream_hourly_network_counts": "hourly_network_counts",
    "stream_sliding_country_activity": "sliding_country_activity",
    "stream_swarm_sessions": "swarm_sessions",
    "stream_strong_quake_followers": "follower_pairs",
    "stream_catalogue_changes": "daily_changes",
}


@pytest.fixture(autouse=True)
def one_file_per_batch(monkeypatch, settings):
    monkeypatch.setattr(inputs, "BYTES_PER_PARTITION", 1)
    settings({"spark.sql.shuffle.partitions": "2"})


@pytest.mark.parametrize("name", RESULT_TABLES)
def test_recovers_from_failure_before_commit_with_unordered_input(
    spark, store, tmp_path, monkeypatch, name
):
    messages = odd_rows.messages()
    random.Random(name).shuffle(messages)
    data_dir = append_input_files(
        tmp_path, raw_quakes=odd_rows.quakes(), quake_updates=messages[0::3]
    )
    append_input_files(tmp_path, quake_updates=messages[1::3])
    original_write = VersionedTable.write

    def write_then_fail(table, df, version):
        result = original_write(table, df, version)
        if (table.name, version) == (RESULT_TABLES[name], 1):
            raise RuntimeError("stopped")
        return result

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(VersionedTable, "write", write_then_fail)
        get_all_jobs()[name](spark, data_dir, store.folder)
    append_input_files(tmp_path, quake_updates=messages[2::3] + messages[:30])
    assert_matches_sql(
        get_all_jobs()[name](spark, data_dir, store.folder), name, data_dir
    )


@pytest.mark.parametrize(
    ("name", "history"),
    [
        ("stream_catalogue_changes", "catalogue_index"),
        ("stream_live_country_totals", "counted_events"),
        ("stream_first_alerts", "alerts"),
        ("stream_strong_quake_followers", "follower_reports"),
    ],
)
def test_small_batch_skips_most_history_files(
    spark, tmp_path, monkeypatch, name, history
):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 40)
    past_messages = [
        make_message(n, f"e{n}", time=time_after(minutes=50 * n), mag=6.0)
        for n in range(700)
    ]
    catalogue = [make_quake(f"e{n}") for n in range(700)]
    data_dir = append_input_files(
        tmp_path, raw_quakes=catalogue, quake_updates=past_messages
    )
    output_dir = tmp_path / "lake"
    get_all_jobs()[name](spark, data_dir, output_dir)
    history_files = set((output_dir / history).rglob("*.parquet"))

    original_read = DataFrameReader.parquet
    scanned_files = set()

    def read_and_track_files(reader, *paths, **options):
        df = original_read(reader, *paths, **options)
        if spark.streams.active:
            scanned_files.update(
                Path(file.removeprefix("file://")) for file in df.inputFiles()
            )
        return df

    monkeypatch.setattr(DataFrameReader, "parquet", read_and_track_files)
    revision = make_message(
        900, "e5", time=time_after(minutes=260), mag=7.0, updated=time_after(days=1)
    )
    result_df = get_all_jobs()[name](
        spark, append_input_files(tmp_path, quake_updates=[revision]), output_dir
    )
    assert 0 < len(history_files & scanned_files) <= len(history_files) / 10
    assert_matches_sql(result_df, name, data_dir)


def test_restarted_feed_appends_only_new_responses(spark, store, tmp_path):
    responses = odd_rows.responses()
    for batch in (responses[::2], responses[1::2], []):
        data_dir = append_input_files(tmp_path, feed_responses=batch)
        stream = inputs.stream_input(spark, data_dir, "feed_responses")
        events, failures = feed_ingest.ingest_responses(store, stream)
    assert_matches_sql(events, "stream_feed_ingest", data_dir)
    assert sorted(row.response_id for row in failures.collect())[:3] == [5, 9, 10]


def test_country_is_removed_from_totals_when_no_events_remain(spark, store, tmp_path):
    country_change = make_message(
        2, "a", place="X, Southia", mag=6.0, updated=time_after(hours=2)
    )
    steps = [
        (make_message(1, "a"), [("Norland", 1, 0, 4.0, 4.0)]),
        (country_change, [("Southia", 1, 1, 6.0, 6.0)]),
        (make_message(3, "a", status="deleted", updated=time_after(hours=3)), []),
    ]
    for message, expected in steps:
        data_dir = append_input_files(tmp_path, quake_updates=[message])
        result_df = event_state.stream_live_country_totals(
            spark, data_dir, store.folder
        )
        assert result_df.collect() == expected


def test_alert_is_written_only_when_first_triggered(spark, store, tmp_path):
    for message_id, mag in enumerate([5.0, 5.5, 6.0]):
        data_dir = append_input_files(
            tmp_path, quake_updates=[make_message(message_id, "a", mag=mag)]
        )
        event_state.stream_first_alerts(spark, data_dir, store.folder)
    alerts = spark.read.parquet(store.path("alerts"), recursiveFileLookup=True)
    assert sorted(alerts.select("message_id", "alert").collect()) == [
        (0, "orange"),
        (2, "red"),
    ]


def test_followers_with_repeated_event_time_revisions(spark, tmp_path):
    rng = random.Random(6)
    messages = [
        make_message(
            message_id,
            rng.choice(["often", "again", f"rare{message_id // 4}"]),
            time=time_after(minutes=5 * rng.randrange(50)),
            mag=rng.choice([4.0, 6.0]),
        )
        for message_id in range(300)
    ]
    for batch in (messages[::2], messages[1::2]):
        data_dir = append_input_files(tmp_path, quake_updates=batch)
    pairs = followers.stream_strong_quake_followers(spark, data_dir)
    assert_matches_sql(pairs, "stream_strong_quake_followers", data_dir)


def test_late_messages_are_written_to_side_output(spark, store, odd_data):
    windows.stream_hourly_network_counts(spark, odd_data, store.folder)
    late_messages = spark.read.parquet(store.path(windows.LATE_MESSAGES_TABLE))
    assert {row.id for row in late_messages.collect()} == {"late"}


def test_optional_watermark_closes_expired_windows(spark, store, tmp_path):
    for message_id, days in enumerate([0, 60, 0]):
        data_dir = append_input_files(
            tmp_path,
            quake_updates=[make_message(message_id, "a", time=time_after(days=days))],
        )
        counts = windows.stream_hourly_network_counts(
            spark, data_dir, store.folder, "30 days"
        )
    assert [row.messages for row in counts.collect()] == [1, 1]


def test_streaming_job_restores_config_and_stops_queries(spark, odd_data):
    original_conf = spark.conf.getAll
    event_state.stream_first_alerts(spark, odd_data)
    assert spark.conf.getAll == original_conf and not spark.streams.active

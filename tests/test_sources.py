"""Test malformed input handling and table storage. All JSON and CSV data here is synthetic."""

import csv
import io
import json
import random
import shutil
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, lit, nullif

from tests.support import odd_rows
from tests.support.compare import assert_same_rows
from tests.support.rows import feature, make_input_df, make_raw_df, response
from tremorlake.schema import RAW_COLUMNS, RAW_SCHEMA, LONG, struct_of
from tremorlake.scratch import CHECKPOINT_DIR_KEY, checkpointed, get_shared_dir, staged
from tremorlake.sources import buckets, csv_lines
from tremorlake.sources.csv_files import read_csv, write_csv
from tremorlake.sources.feed import check_responses, feed_events
from tremorlake.sources.store import MissingTableError, Store
from tremorlake.sources.versioned_table import REMOVED_COLUMN, VersionedTable


def test_response_body_must_be_single_json_object(spark):
    valid = json.dumps({"features": [feature("a"), feature(None)]})
    record_counts = {valid: 2, "{}": 0, '{"features":null}': 0, '{"features":{}}': 0}
    malformed = [
        None,
        "",
        "null",
        "7",
        "<html>",
        valid[:-1],
        valid[:90],
        valid + "x",
        f"[{valid}]",
    ]
    malformed.append(valid + '],"complete":true} junk')
    responses = [
        response(n, body) for n, body in enumerate([*record_counts, *malformed])
    ]
    responses += [
        response(98, valid, status_code=500),
        response(99, valid, status_code=None),
    ]
    checked_df = check_responses(
        make_input_df(spark, "feed_responses", responses)
    ).orderBy("response_id")
    assert checked_df.select("problem", "records").collect() == [
        *((None, count) for count in record_counts.values()),
        *[("unreadable_body", 0)] * len(malformed),
        ("http_error", 0),
        ("no_answer", 0),
    ]


def test_malformed_value_does_not_affect_other_values(spark):
    features = [
        feature("a", mag="4.5", depth_km="n/a", sig=12.0),
        feature(None),
        "not a feature",
        feature("b", mag=4, time=1_577_836_800_123)
        | {"geometry": {"coordinates": [1, 2]}},
        feature("c") | {"properties": [], "geometry": None},
    ]
    events = feed_events(
        make_input_df(spark, "feed_responses", [response(1, features)])
    )
    assert events.select(
        "feature_no", "id", "mag", "sig", "latitude", "depth_km"
    ).collect() == [
        (1, "a", None, 12, 10.0, None),
        (4, "b", 4.0, 250, 2.0, None),
        (5, "c", None, None, None, None),
    ]
    assert events.filter("id = 'b'").first().time == datetime(
        2020, 1, 1, 0, 0, 0, 123_000
    )


def parse(spark, lines):
    rows = [{"file_id": 1, "line_no": n, "line": line} for n, line in enumerate(lines)]
    return (
        csv_lines.parse_lines(make_input_df(spark, "raw_csv_lines", rows))
        .orderBy("line_no")
        .collect()
    )


def test_classifies_each_csv_line(spark):
    expected_kinds = {
        odd_rows.make_csv_line(): "record",
        odd_rows.make_csv_line(place='stray "quotes, kept" here'): "record",
        ",".join(RAW_COLUMNS): "header",
        "": "blank",
        " ": "malformed",
        odd_rows.make_csv_line() + ",": "malformed",
        odd_rows.make_csv_line(place='"open, quote'): "malformed",
        odd_rows.make_csv_line(id='""'): "without_id",
    }
    assert [row.kind for row in parse(spark, expected_kinds)] == list(
        expected_kinds.values()
    )


def test_python_csv_writer_output_round_trips(spark):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices('"",,\\ \t#\'aé', k=rng.randint(1, 6))) for _ in range(500)
    ]
    texts.append('"' * 20_000)
    buffer = io.StringIO()
    csv.writer(buffer).writerows([text, text, *[""] * 22, text, "1"] for text in texts)
    parsed = parse(spark, buffer.getvalue().splitlines())
    assert [(r.id, r.ids, r.types, r.tsunami) for r in parsed] == [
        (t, t, t, 1) for t in texts
    ]


def test_csv_overwrites_output_and_round_trips_except_empty_strings(spark, store):
    raw_df = make_raw_df(spark, odd_rows.quakes())
    for df in (raw_df.limit(3), raw_df):
        write_csv(df, store.path("csv"))
    result_df = read_csv(spark, store.path("csv"), RAW_SCHEMA)
    assert_same_rows(result_df.collect(), raw_df.replace("", None).collect())


def test_tables_are_isolated_between_stores(spark, tmp_path):
    first, second = (Store.open(spark, tmp_path / name) for name in "ab")
    with pytest.raises(MissingTableError):
        first.table("numbers")
    first.replace_table("numbers", spark.range(1))
    second.replace_table("numbers", spark.range(2))
    assert [store.table("numbers").count() for store in (first, second)] == [1, 2]


def test_unregistered_table_is_recovered_from_storage(spark, store):
    df = spark.range(6).withColumn("part", nullif(col("id") % 3, lit(0)).cast("int"))
    store.replace_table("numbers", df, partition_by=["part"])
    spark.sql(f"DROP TABLE {store.database}.numbers")
    assert_same_rows(
        Store.open(spark, store.folder).table("numbers").collect(), df.collect()
    )


@pytest.mark.parametrize("layout", [{"cluster_by": "k"}, {"indexed_by": ["k"]}])
def test_versioned_table_applies_upserts_and_deletes(spark, store, monkeypatch, layout):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 3)
    table = VersionedTable(
        store, "t", struct_of(k=LONG, v=LONG), ["k"], fan_in=2, **layout
    )
    rng, snapshots = random.Random(4), [{}]
    for version in range(7):
        assert table.versions() == version
        changes = [(k, version, rng.random() < 0.3) for k in rng.sample(range(9), 4)]
        table.write(spark.createDataFrame(changes, ["k", "v", REMOVED_COLUMN]), version)
        merged = snapshots[-1] | {
            k: None if removed else v for k, v, removed in changes
        }
        snapshots.append({k: v for k, v in merged.items() if v is not None})
        assert_same_rows(
            table.read(before=version).collect(), snapshots[version].items()
        )
    assert_same_rows(table.read().collect(), snapshots[-1].items())
    filtered_df = table.read(where=col("k") > 1, matching=spark.range(6).toDF("k"))
    assert_same_rows(
        filtered_df.collect(), [(k, v) for k, v in snapshots[-1].items() if 1 < k < 6]
    )


def test_compaction_only_deletes_directories_written_by_current_run(spark, tmp_path):
    owned_table, inherited_table = (
        VersionedTable(Store.open(spark, tmp_path), name, struct_of(id=LONG), fan_in=3)
        for name in ("own", "inherited")
    )
    owned_table.write(spark.range(1), 0)
    shutil.copytree(tmp_path / "own", tmp_path / "inherited")
    for table, retained in ((owned_table, []), (inherited_table, [(0, 0)])):
        for version in range(1, 5):
            table.write(spark.range(version, version + 1), version)
        ranges = sorted(
            folder.name.split("-")[1:] for folder in (tmp_path / table.name).iterdir()
        )
        assert [(int(first), int(last)) for first, last in ranges] == [
            *retained,
            (0, 2),
            (3, 3),
            (4, 4),
        ]
        assert table.versions() == 5
        assert_same_rows(table.read().collect(), spark.range(5).collect())


def test_partially_written_version_is_not_visible(spark, store):
    table = VersionedTable(store, "t", struct_of(id=LONG))
    table.write(spark.range(2), 0)
    with pytest.raises(Exception, match="stopped"):
        table.write(
            spark.range(9).filter(assert_true(col("id") < 8, "stopped").isNull()), 1
        )
    assert (table.versions(), table.read().count()) == (1, 2)


@pytest.mark.parametrize("version", [0, 3])
def test_out_of_order_version_is_rejected(spark, store, version):
    table = VersionedTable(store, "t", struct_of(id=LONG))
    for valid_version in (0, 1, 1):
        table.write(spark.range(1), valid_version)
    with pytest.raises(ValueError, match="neither the next one nor a retry"):
        table.write(spark.range(1), version)


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    shared_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    checkpointed(spark.range(3))
    assert str(shared_dir) in spark.sparkContext.getCheckpointDir()
    assert all(str(shared_dir) in file for file in staged(spark.range(3)).inputFiles())


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))

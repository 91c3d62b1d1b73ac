"""Tests for the stored output of load jobs, including failure recovery and reruns."""

import json
import logging
from datetime import date, datetime
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import expr

from tests.support import odd_rows
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.rows import (
    append_input_files,
    feature,
    make_input_df,
    make_quake,
    make_raw_df,
    response,
)
from tremorlake.cleaning.clean import clean
from tremorlake.cleaning.profile import require_no_nulls
from tremorlake.plans import (
    catalogue_table,
    download,
    monthly_ingest,
    preparation,
    reload,
    upsert,
)
from tremorlake.plans.load_reports import (
    REJECTED_LINES,
    csv_file_report,
    month_load_report,
)
from tremorlake.sources.inputs import read_input, read_raw_quakes
from tremorlake.sources.updates import flatten_messages


@pytest.fixture(autouse=True)
def reports_are_logged(caplog):
    caplog.set_level(logging.INFO, "tremorlake")


def stop(*_):
    raise RuntimeError("stopped")


def test_clean_is_idempotent(spark):
    cleaned_df = clean(make_raw_df(spark, odd_rows.quakes()))
    assert_same_rows(clean(cleaned_df).collect(), cleaned_df.collect())


def test_nulls_in_required_column_raise_error():
    require_no_nulls({"rms": 3, "gap": 0}, ["gap"])
    with pytest.raises(ValueError, match="'gap': 2"):
        require_no_nulls({"rms": 0, "gap": 2}, ["rms", "gap"])


def test_load_overwrites_all_year_partitions(spark, store, caplog):
    for row in (
        make_quake("old", time=datetime(2001, 1, 1)),
        make_quake("new", rms=None),
    ):
        loaded_df = catalogue_table.load_catalogue(store, make_raw_df(spark, [row]))
    assert loaded_df.select("id", "year", "rms").collect() == [("new", 2024, None)]
    assert catalogue_table.list_tables(store) == ["earthquake"]
    assert "Loaded 1 rows" in caplog.text


@pytest.mark.parametrize(
    ("gap", "complaint"),
    [("double(raise_error('stopped'))", "stopped"), ("double(NULL)", "'gap': 1")],
)
def test_failed_load_raises_and_preserves_existing_table(
    spark, store, caplog, gap, complaint
):
    catalogue_table.load_catalogue(store, make_raw_df(spark, [make_quake("old")]))
    failing_df = (
        clean(make_raw_df(spark, [make_quake("new")]))
        .repartition(2)
        .withColumn("gap", expr(gap))
    )
    with pytest.raises(Exception, match=complaint):
        catalogue_table.replace_catalogue(store, failing_df)
    assert "Loading table 'earthquake' failed" in caplog.text
    assert [
        row.id for row in catalogue_table.read_catalogue_table(store).collect()
    ] == ["old"]


def test_overview_reflects_raw_catalogue_instead_of_stale_table(
    spark, store, tmp_path, caplog
):
    catalogue_table.load_catalogue(store, make_raw_df(spark, [make_quake("stale")]))
    data_dir = append_input_files(
        tmp_path, raw_quakes=[make_quake(f"fresh{n}") for n in range(12)]
    )
    overview_df = catalogue_table.catalogue_overview(spark, data_dir, store.folder)
    assert overview_df.collect() == [("earthquake", 12, 33)]
    assert caplog.text.count("Preview: {'id': 'fresh") == 10
    assert any(
        line.startswith("Databases") and store.database in line
        for line in caplog.messages
    )
    assert f"Tables in {store.database}: ['earthquake']" in caplog.messages


def test_preparation_rerun_after_failure_produces_same_table(
    spark, store, odd_data, monkeypatch, caplog
):
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(preparation, "replace_catalogue", stop)
        preparation.feed_to_catalogue_table(spark, odd_data, store.folder)
    catalogue_df = preparation.feed_to_catalogue_table(spark, odd_data, store.folder)
    assert_matches_sql(catalogue_df, "feed_to_catalogue_table", odd_data)

    failures_df = spark.read.parquet(store.path(preparation.FAILED_RESPONSES))
    problems = dict(failures_df.select("response_id", "problem").collect())
    assert (
        problems.items()
        >= {5: "unreadable_body", 9: "http_error", 10: "no_answer"}.items()
    )
    assert (
        "2022-12-01 to 2022-12-31: complete, 3 records, 1 failed responses"
        in caplog.text
    )
    assert (
        "Missing before filling" in caplog.text
        and "Missing after filling" in caplog.text
    )


@pytest.mark.parametrize("load", [preparation.clean_raw_csv, csv_file_report])
def test_rejected_lines_are_quarantined_with_reason(spark, store, odd_data, load):
    load(spark, odd_data, store.folder)
    rejected = spark.read.parquet(store.path(REJECTED_LINES)).collect()
    assert (
        sorted(row.reason for row in rejected) == ["malformed"] * 5 + ["without_id"] * 2
    )
    input_lines = {tuple(line.values()) for line in odd_rows.make_csv_lines()}
    assert {(row.file_id, row.line_no, row.line) for row in rejected} <= input_lines


def test_resume_does_not_duplicate_months_written_without_checkpoint(
    spark, store, odd_data, monkeypatch
):
    responses_df = read_input(spark, odd_data, "feed_responses")
    assert monthly_ingest.load_months(store, responses_df, date(2020, 1, 1)) == [
        date(2019, 1, 1)
    ]
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(monthly_ingest, "record_finished", stop)
        monthly_ingest.load_months(store, responses_df, months_per_step=1)
    assert monthly_ingest.finished_months(store) == {date(2019, 1, 1)}
    source_months = sorted(
        {row.start_date.replace(day=1) for row in responses_df.collect()}
    )
    written_months = {
        row.load_month for row in monthly_ingest.read_monthly_table(store).collect()
    }
    assert written_months <= set(source_months[:2])

    summary_df = monthly_ingest.resume_monthly_ingest(spark, odd_data, store.folder)
    assert_matches_sql(summary_df, "resume_monthly_ingest", odd_data)
    assert monthly_ingest.load_months(store, responses_df) == []


def test_uninterrupted_ingest_loads_same_months(spark, odd_data):
    summary_df = monthly_ingest.resume_monthly_ingest(spark, odd_data, pause_after=None)
    assert_matches_sql(summary_df, "resume_monthly_ingest", odd_data)


def test_upsert_is_order_independent_and_idempotent(spark, store, odd_data):
    messages = odd_rows.messages()[::-1]
    table = upsert.open_current_catalogue(store, read_raw_quakes(spark, odd_data))
    for batch in (messages[::2], messages[1::2], messages):
        upsert.apply_messages(
            table, flatten_messages(make_input_df(spark, "quake_updates", batch))
        )
    assert_matches_sql(
        upsert.get_current_events(table), "upsert_catalogue_updates", odd_data
    )


def test_reload_overwrites_only_incoming_month_partitions(spark, store):
    times = {
        "2023": datetime(2023, 3, 1),
        "april": datetime(2024, 4, 1),
        "undated": None,
    }
    unaffected = [make_quake(event_id, time=time) for event_id, time in times.items()]
    reload.store_raw_catalogue(
        store, make_raw_df(spark, [*unaffected, make_quake("stale")])
    )
    original_files = set(reload.read_raw_table(store).inputFiles())
    new_response = response(
        1, [feature("fresh"), feature("other year", time=times["2023"])]
    )
    for _ in range(2):
        reload.reload_year(
            store, make_input_df(spark, "feed_responses", [new_response]), 2024
        )

    reloaded_df = reload.read_raw_table(store)
    assert sorted(row.id for row in reloaded_df.collect()) == [
        "2023",
        "april",
        "fresh",
        "undated",
    ]
    (replaced_file,) = original_files - set(reloaded_df.inputFiles())
    assert "year=2024/month=3" in replaced_file


def write_geojson(path: Path, *ids: str) -> None:
    path.write_text(
        json.dumps({"features": [feature(event_id) for event_id in ids]}, indent=1)
    )


def test_download_rerun_retries_only_failed_months(spark, tmp_path):
    url = f"{tmp_path.as_uri()}/{{end_date}}_{{min_magnitude}}"
    data_dir = str(tmp_path / "data")
    for filename in ("2024-01-31_2.5", "2024-02-29_2.5"):
        write_geojson(tmp_path / filename, "a", "b")
        download.download_feed(spark, url, data_dir, 2024, 2024, pause_seconds=0)
    report_df = month_load_report(spark, data_dir, 2024, 2024)
    assert report_df.select(
        "good_responses", "failed_responses", "records", "outcome"
    ).take(3) == [
        (1, 0, 2, "complete"),
        (1, 1, 2, "complete"),
        (0, 2, 0, "failed"),
    ]


def test_geojson_import_is_atomic(spark, tmp_path):
    pattern = str(tmp_path / "*.json")
    data_dir = str(tmp_path / "data")
    write_geojson(tmp_path / "january.json", "a", "b")
    download.import_geojson(spark, pattern, data_dir)
    (tmp_path / "cut.json").write_text('{"features":[{"id":')
    with pytest.raises(ValueError, match="cut.json"):
        download.import_geojson(spark, pattern, data_dir)
    expected = [make_quake(event_id).values() for event_id in "ab"]
    assert_same_rows(read_raw_quakes(spark, data_dir).collect(), expected)


def test_imports_csv_exported_by_pandas(spark, tmp_path):
    quakes = [
        make_quake("a", place='two\nlines, "X"'),
        make_quake("b", sig=None, time=None),
    ]
    export_pdf = pd.DataFrame(quakes).rename(columns={"magtype": "magType"})
    export_pdf.insert(5, "year", export_pdf.time.dt.year)
    export_pdf.to_csv(tmp_path / "export.csv", index=False, lineterminator="\r\n")
    download.import_csv(spark, str(tmp_path / "export.csv"), str(tmp_path))
    assert_same_rows(
        read_raw_quakes(spark, str(tmp_path)).collect(), map(dict.values, quakes)
    )

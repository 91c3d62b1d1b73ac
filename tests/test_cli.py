"""End-to-end CLI tests, from loading a catalogue to querying it."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support.rows import append_input_files, make_message, make_quake
from tremorlake import cli
from tremorlake.registry import get_all_jobs


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Return a helper that runs a CLI command in the test Spark session and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda _: spark)

    def run_command(*arguments):
        cli.main([str(argument) for argument in arguments])
        return capsys.readouterr().out

    return run_command


def test_jobs_and_questions_are_listed(run):
    assert "high_station_coverage(threshold)" in run("jobs")
    assert len(run("menu").splitlines()) == 7 + 26


def test_jobs_md_is_up_to_date():
    jobs_md = (Path(__file__).parents[1] / "JOBS.md").read_text(encoding="utf-8")
    for name, job in get_all_jobs().items():
        assert f"[`{name}`]" in jobs_md and job.__doc__.splitlines()[0] in jobs_md


def test_ask_and_sql_commands_query_loaded_catalogue(run, tmp_path):
    data_dir = append_input_files(
        tmp_path, raw_quakes=[make_quake("weak"), make_quake("strong", mag=8.0)]
    )
    lake_dir = tmp_path / "lake"
    run("run", "load_catalogue_table", data_dir, "--output-dir", lake_dir)
    question = ("Magnitude & Depth", "Top 10 Strongest Earthquakes")
    output = run("ask", lake_dir, *question, "--set", "limit=1")
    assert "strong" in output and "weak" not in output
    assert "weak" in run(
        "ask", lake_dir, *question, "--set", "limit=1", "--only", "mag=[null, 5]"
    )
    assert "6.0" in run(
        "sql", lake_dir, "SELECT magType, AVG(mag) FROM earthquake GROUP BY magType;"
    )


def test_run_applies_parameters_and_saves_result(spark, run, tmp_path):
    data_dir = append_input_files(
        tmp_path, raw_quakes=[make_quake("few", nst=3.0), make_quake("some", nst=9.0)]
    )
    output_path = str(tmp_path / "saved")
    run(
        "run",
        "high_station_coverage",
        data_dir,
        "--set",
        "threshold=5",
        "--save",
        output_path,
    )
    assert [row.id for row in spark.read.parquet(output_path).collect()] == ["some"]


def test_streaming_job_polls_until_interrupted(run, tmp_path, monkeypatch, capsys):
    data_dir = append_input_files(
        tmp_path, quake_updates=[make_message(1, "first", mag=5.0)]
    )
    pending_messages = [make_message(2, "second", mag=5.0)]

    def fake_sleep(_):
        if not pending_messages:
            raise KeyboardInterrupt
        append_input_files(tmp_path, quake_updates=[pending_messages.pop()])

    monkeypatch.setattr(cli, "time", SimpleNamespace(sleep=fake_sleep))
    with pytest.raises(KeyboardInterrupt):
        run(
            "run",
            "stream_first_alerts",
            data_dir,
            "--output-dir",
            tmp_path / "lake",
            "--every",
            1,
        )
    output = capsys.readouterr().out
    assert (output.count("first|"), output.count("second|")) == (2, 1)


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["run", "no_such_job", "{}"], "Unknown job"),
        (["run", "busiest_year", "{}", "--set", "limit=3"], "takes no limit"),
        (["run", "busiest_year", "{}"], "does not exist"),
        (["run", "stream_first_alerts", "{}", "--every", "5"], "needs --output-dir"),
        (["sql", "{}", "SELECT 1"], "Load it first"),
        (["ask", "{}", "Time Analysis", "When?"], "Unknown question"),
    ],
)
def test_invalid_usage_exits_with_error_message(
    run, tmp_path, capsys, arguments, complaint
):
    with pytest.raises(SystemExit):
        run(*(argument.format(tmp_path) for argument in arguments))
    assert complaint in capsys.readouterr().err

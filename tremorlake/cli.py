"""Get earthquake data, run jobs on it, and ask questions of the loaded catalogue."""

import argparse
import inspect
import json
import logging
import time
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tremorlake.dashboard.filters import filter_quakes
from tremorlake.dashboard.menu import MENU, QuestionError, ask, find_question
from tremorlake.plans.catalogue_table import run_sql, read_catalogue_table
from tremorlake.plans.download import download_feed, import_csv, import_geojson
from tremorlake.plans.load_reports import month_load_report
from tremorlake.registry import get_all_jobs
from tremorlake.session import build_session
from tremorlake.sources.store import MissingTableError, Store

_IMPORTERS = {"csv": import_csv, "geojson": import_geojson}
_USER_ERRORS = (
    argparse.ArgumentTypeError,
    AnalysisException,
    MissingTableError,
    QuestionError,
)
_DATA_DIR_HELP = "the folder with the input tables"
_OUTPUT_DIR_HELP = "the folder that the catalogue was loaded into"


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given by `argv`, which defaults to the command-line arguments."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tremorlake").setLevel(logging.INFO)
    try:
        options.command(options)
    except _USER_ERRORS as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    session_parser, params_parser, output_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    session_parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    params_parser.add_argument(
        "--set",
        type=_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter; the value is read as JSON, else as a date, else as text",
    )
    output_parser.add_argument(
        "--save", metavar="PATH", help="write the result to a new parquet folder"
    )
    output_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )

    parser = argparse.ArgumentParser(prog="tremorlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(command=handler)
        return subparser

    add_command("jobs", _list_jobs)
    add_command("menu", _list_menu)

    download_parser = add_command(
        "download", _download, session_parser, params_parser, output_parser
    )
    download_parser.add_argument(
        "url", help="with {start_date}, {end_date} and {min_magnitude} in it"
    )
    download_parser.add_argument("data_dir", help=_DATA_DIR_HELP)

    import_parser = add_command("import", _import_files, session_parser)
    import_parser.add_argument("format", choices=_IMPORTERS)
    import_parser.add_argument("path", help="a file, folder or pattern")
    import_parser.add_argument("data_dir", help=_DATA_DIR_HELP)

    run_parser = add_command(
        "run", _run_job, session_parser, params_parser, output_parser
    )
    run_parser.add_argument("job")
    run_parser.add_argument("data_dir", help=_DATA_DIR_HELP)
    run_parser.add_argument(
        "--output-dir", help="where the job keeps its tables, if it has any"
    )
    run_parser.add_argument(
        "--every",
        type=float,
        metavar="SECONDS",
        help="keep taking in new input, with this pause",
    )

    ask_parser = add_command("ask", _ask, session_parser, params_parser, output_parser)
    ask_parser.add_argument("output_dir", help=_OUTPUT_DIR_HELP)
    ask_parser.add_argument("topic")
    ask_parser.add_argument("title")
    ask_parser.add_argument(
        "--only",
        type=_parameter,
        action="append",
        default=[],
        metavar="FILTER=VALUE",
        help="a filter: countries or years as a JSON list, mag or depth_km as [low, high]",
    )

    sql_parser = add_command("sql", _run_sql, session_parser, output_parser)
    sql_parser.add_argument("output_dir", help=_OUTPUT_DIR_HELP)
    sql_parser.add_argument("statement")
    return parser


def _parameter(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    for parse in (json.loads, date.fromisoformat):
        with suppress(ValueError):
            return name, parse(value)
    return name, value


def _validate_parameters(
    function: Callable, parameters: dict[str, Any]
) -> dict[str, Any]:
    if unknown := parameters.keys() - inspect.signature(function).parameters.keys():
        names = ", ".join(sorted(unknown))
        raise argparse.ArgumentTypeError(f"{function.__name__} takes no {names}.")
    return parameters


def _list_jobs(_: argparse.Namespace) -> None:
    """List the jobs and their parameters."""
    for name, function in get_all_jobs().items():
        parameters = list(inspect.signature(function).parameters)[2:]
        print(
            f"{name}({', '.join(parameters)})\n    {inspect.getdoc(function).splitlines()[0]}"
        )


def _list_menu(_: argparse.Namespace) -> None:
    """List the topics and their questions."""
    for topic, questions in MENU.items():
        print(topic, *questions, sep="\n    ")


def _download(options: argparse.Namespace) -> None:
    """Fetch the missing months from an event service."""
    parameters = _validate_parameters(download_feed, dict(options.set))
    spark = build_session(options.local)
    download_feed(spark, options.url, options.data_dir, **parameters)
    year_range = {
        name: parameters[name]
        for name in ("first_year", "last_year")
        if name in parameters
    }
    _output_result(month_load_report(spark, options.data_dir, **year_range), options)


def _import_files(options: argparse.Namespace) -> None:
    """Add CSV or GeoJSON files to the raw catalogue."""
    _IMPORTERS[options.format](
        build_session(options.local), options.path, options.data_dir
    )


def _run_job(options: argparse.Namespace) -> None:
    """Run a job."""
    function = get_all_jobs().get(options.job)
    if function is None:
        raise argparse.ArgumentTypeError(
            f"Unknown job {options.job!r}; see 'tremorlake jobs'."
        )
    output_kwargs = {"output_dir": options.output_dir} if options.output_dir else {}
    parameters = _validate_parameters(function, dict(options.set) | output_kwargs)
    if options.every is not None and (options.save or not options.output_dir):
        raise argparse.ArgumentTypeError(
            "--every needs --output-dir, and does not go with --save."
        )
    spark = build_session(options.local)
    while True:
        _output_result(function(spark, options.data_dir, **parameters), options)
        if options.every is None:
            return
        time.sleep(options.every)


def _ask(options: argparse.Namespace) -> None:
    """Answer a question of the menu."""
    parameters = _validate_parameters(
        find_question(options.topic, options.title), dict(options.set)
    )
    catalogue = read_catalogue_table(
        Store.open(build_session(options.local), options.output_dir)
    )
    filtered = filter_quakes(
        catalogue, **_validate_parameters(filter_quakes, dict(options.only))
    )
    _output_result(ask(filtered, options.topic, options.title, **parameters), options)


def _run_sql(options: argparse.Namespace) -> None:
    """Run Spark SQL on the table 'earthquake'."""
    store = Store.open(build_session(options.local), options.output_dir)
    _output_result(run_sql(store, options.statement), options)


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        result.write.parquet(options.save)
        result = result.sparkSession.read.schema(result.schema).parquet(options.save)
    result.show(options.show, truncate=60)

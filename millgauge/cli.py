"""Command-line interface: list or run jobs, refresh or release the marts, or stream a feed."""

import argparse
import inspect
import json
import sys
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from millgauge.jobs import Job, all_jobs
from millgauge.plans.refresh import STAGES, compute_dashboard_metrics, refresh
from millgauge.plans.release import release_marts
from millgauge.quality.data_tests import DataTestError
from millgauge.reports.selections import FILTER_COLUMNS, Selection, select
from millgauge.session import build_session
from millgauge.sources.plant import MissingSourceError, Plant
from millgauge.sources.warehouse import LAYERS, LIVE, IncompleteTableError, Warehouse
from millgauge.streaming import figures, ingest, maintenance
from millgauge.streaming.live import Feed

MAX_DISPLAY_ROWS = 50

LIVE_TABLES = {
    table_factory.__name__: table_factory
    for table_factory in (
        ingest.delivered_stops,
        ingest.distinct_stops,
        ingest.matched_stops,
        figures.daily_oee,
        figures.weekly_pareto,
        figures.feed_quality,
        maintenance.downtime_alerts,
        maintenance.breakdown_episodes,
        maintenance.services_due,
    )
}

# Errors caused by bad input, reported without a stack trace.
_INPUT_ERRORS = (
    DataTestError,
    FileNotFoundError,
    IncompleteTableError,
    MissingSourceError,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="millgauge", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every job and what it does")

    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=all_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="folder with one TABLE.parquet per source table"
    )
    run_parser.add_argument(
        "--warehouse", help="where a job that stores tables keeps them"
    )
    run_parser.add_argument(
        "--output", help="new folder for the result as Parquet; default: show it"
    )
    key_value_kwargs = {"action": "append", "default": [], "metavar": "NAME=VALUE"}
    run_parser.add_argument(
        "--set", dest="settings", help="an option of the job", **key_value_kwargs
    )
    run_parser.add_argument(
        "--only",
        dest="filters",
        help="keep just these runs and their stops",
        **key_value_kwargs,
    )
    run_parser.set_defaults(action=_run)

    refresh_parser = subparsers.add_parser(
        "refresh", help="load CSV files, build, test and export the marts"
    )
    refresh_parser.add_argument(
        "--landing", required=True, help="folder with the delivered CSV files"
    )
    refresh_parser.add_argument(
        "--warehouse", required=True, help="where the layers are kept"
    )
    refresh_parser.add_argument(
        "--export", required=True, help="folder for the exported marts"
    )
    refresh_parser.add_argument("--stages", nargs="+", choices=STAGES, default=STAGES)
    refresh_parser.add_argument(
        "--strict", action="store_true", help="stop if a data test fails"
    )
    refresh_parser.add_argument(
        "--part-folders", action="store_true", help="TABLE.csv may be a folder"
    )
    refresh_parser.set_defaults(action=_refresh)

    release_parser = subparsers.add_parser(
        "release", help="test, compare and export built marts"
    )
    release_parser.add_argument(
        "--previous", required=True, help="the warehouse of the last release"
    )
    release_parser.add_argument(
        "--warehouse", required=True, help="the warehouse to release"
    )
    release_parser.add_argument(
        "--export", required=True, help="folder for the exported marts"
    )
    release_parser.set_defaults(action=_release)

    watch_parser = subparsers.add_parser("watch", help="keep a live table current")
    watch_parser.add_argument("table", choices=LIVE_TABLES)
    watch_parser.add_argument(
        "--data", required=True, help="folder with the master tables"
    )
    watch_parser.add_argument(
        "--warehouse", required=True, help="where the table is kept"
    )
    watch_parser.add_argument(
        "--feed", help="folder in which exports arrive; default: beside the table"
    )
    watch_parser.add_argument(
        "--every", help="interval such as '1 minute'; default: catch up and stop"
    )
    watch_parser.set_defaults(action=_watch)
    return parser


def _parse_job_options(job: Job, settings: Sequence[str]) -> dict[str, object]:
    """Parse ``NAME=VALUE`` strings into keyword arguments, inferring types from the defaults."""
    parameters = inspect.signature(job).parameters
    options = {}
    for name, _, raw_value in (setting.partition("=") for setting in settings):
        if name not in parameters or name in ("spark", "source", "warehouse"):
            raise SystemExit(f"{job.__name__} has no option {name}.")
        default = parameters[name].default
        if isinstance(default, tuple):
            options[name] = [
                _parse_option_value(default[0], part)
                for part in raw_value.split(",")
                if part
            ]
        else:
            options[name] = _parse_option_value(default, raw_value)
    return options


def _parse_option_value(default: object, raw_value: str) -> object:
    if isinstance(default, datetime):
        timestamp = datetime.fromisoformat(raw_value)
        return timestamp.replace(tzinfo=timestamp.tzinfo or UTC)
    if isinstance(default, date):
        return date.fromisoformat(raw_value)
    return raw_value if default is None else type(default)(raw_value)


def _parse_selection(filters: Sequence[str]) -> Selection:
    filter_types = FILTER_COLUMNS | {"first_date": "date", "last_date": "date"}
    criteria = {}
    converters = {
        "bigint": int,
        "date": date.fromisoformat,
        "boolean": json.loads,
        "string": str,
    }
    for name, _, raw_value in (filter_arg.partition("=") for filter_arg in filters):
        if name not in filter_types:
            raise SystemExit(f"Runs can be filtered by {', '.join(filter_types)}.")
        value = converters[filter_types[name]](raw_value)
        criteria[name] = (
            [*criteria.get(name, ()), value] if name in FILTER_COLUMNS else value
        )
    return Selection(**criteria)


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = all_jobs()[arguments.job]
    options = _parse_job_options(job, arguments.settings)
    if arguments.warehouse and "warehouse" in inspect.signature(job).parameters:
        options["warehouse"] = Warehouse(spark, arguments.warehouse)
    result = job(
        spark,
        select(spark, arguments.data, _parse_selection(arguments.filters)),
        **options,
    )
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=40)


def _refresh(spark: SparkSession, arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, arguments.warehouse)
    options = (arguments.stages, arguments.strict, arguments.part_folders)
    refresh(warehouse, arguments.landing, arguments.export, *options)
    if "export" in arguments.stages:
        compute_dashboard_metrics(spark, arguments.export).filter("panel = 'kpi'").drop(
            "panel"
        ).show()


def _release(spark: SparkSession, arguments: argparse.Namespace) -> None:
    previous = Warehouse(
        spark, arguments.previous, {name: f"previous_{name}" for name in LAYERS}
    )
    release_marts(
        previous, Warehouse(spark, arguments.warehouse), arguments.export
    ).show()


def _watch(spark: SparkSession, arguments: argparse.Namespace) -> None:
    table_dir = Warehouse(spark, arguments.warehouse).folder(LIVE, arguments.table)
    feed = Feed(spark, arguments.feed or f"{table_dir}/feed")
    live_table = LIVE_TABLES[arguments.table](
        feed, Plant(spark, arguments.data), table_dir
    )
    if arguments.every:
        live_table.start(arguments.every).awaitTermination()
    else:
        live_table.catch_up()
        live_table.read().show(MAX_DISPLAY_ROWS, truncate=40)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, job in all_jobs().items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    try:
        arguments.action(SparkSession.getActiveSession() or build_session(), arguments)
    except _INPUT_ERRORS as error:
        print(error, file=sys.stderr)
        return 1
    return 0

"""Load, validate and report on the exports of an online-ordering platform."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from ordertrail.catalog import BATCH_JOBS, STREAM_JOBS
from ordertrail.functions.times import HOUR
from ordertrail.models import jobs as models
from ordertrail.plans.order_detail import get_order_details
from ordertrail.plans.presets import INCREMENTAL, PRESETS, LoadPlan
from ordertrail.plans.raw_tables import import_exports
from ordertrail.plans.runner import Locations, run_load
from ordertrail.plans.targets import DatabaseTarget, ParquetTarget, Target
from ordertrail.quality.landing import audit_files
from ordertrail.session import build_session
from ordertrail.sinks.files import publish
from ordertrail.sinks.layouts import DEFAULT_ORDER_BUCKETS
from ordertrail.sources.database import Database
from ordertrail.sources.formats import FORMATS, CsvFormat, FileFormat
from ordertrail.sources.landing import list_exports
from ordertrail.storage import join
from ordertrail.streaming.feeds import Lateness
from ordertrail.streaming.ingest import ContinuousLoad, RecordIngest

_PREVIEW_ROWS = 50

_PATH_OPTIONS = {
    "--landing": "the folder in which exports arrive, next to the shop list",
    "--archive": "where consumed exports, quarantined rows and each load's journal are kept",
    "--export": "where the rows of the latest load are written as CSV",
    "--target": "a folder of Parquet tables, or a JDBC URL",
    "--data-dir": "the folder of raw tables",
    "--output-dir": "where the job keeps its tables and its progress",
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for title, jobs in (
            ("Batch jobs", BATCH_JOBS),
            ("Streaming jobs", STREAM_JOBS),
        ):
            print(
                title,
                *(
                    f"  {name:32}{job.__doc__.splitlines()[0]}"
                    for name, job in jobs.items()
                ),
                sep="\n",
            )
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ordertrail").setLevel(logging.INFO)
    options.handler(build_session(f"ordertrail {options.command}"), options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ordertrail", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the batch and streaming jobs.")

    def add_command(name: str, handler: Callable, *path_options: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler, order_buckets=DEFAULT_ORDER_BUCKETS)
        for option in path_options:
            subparser.add_argument(option, required=True, help=_PATH_OPTIONS[option])
        return subparser

    add_command("audit", _audit, "--landing")
    import_parser = add_command("import", _import, "--landing", "--data-dir")
    import_parser.add_argument("--archive", help="move the imported exports here")
    import_parser.set_defaults(format="csv")
    _add_created_format_option(import_parser)
    _add_load_options(
        add_command("load", _load, "--landing", "--archive", "--export", "--target")
    )
    add_command("order", _order, "--target").add_argument("order_id")

    run_parser = add_command("run", _run, "--data-dir")
    run_parser.add_argument("job", choices=BATCH_JOBS, metavar="job")
    run_parser.add_argument(
        "--output-dir", help="keep the result and the job's tables here"
    )
    run_parser.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        help="where past ends and present begins; models need it",
    )
    run_parser.add_argument(
        "--order-buckets",
        type=int,
        help="in Parquet tables that are stored by order id",
    )
    run_parser.add_argument(
        "--target",
        help="for a dashboard job: read the funnel table from this target of a load",
    )
    run_parser.add_argument(
        "--database", help="for a job that writes to a database: its JDBC URL"
    )
    _add_jdbc_options(run_parser)

    stream_parser = add_command("stream", _stream, "--landing", "--output-dir")
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--every", help='keep running and look this often, such as "10 minutes"'
    )
    stream_parser.add_argument(
        "--late-hours",
        type=int,
        default=Lateness.allowed // HOUR,
        help="how long to wait for a row",
    )
    stream_parser.add_argument(
        "--target", help="for the job `load`; by default a folder in the output folder"
    )
    _add_load_options(stream_parser)
    return parser


def _add_load_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--plan", choices=PRESETS, default=INCREMENTAL.name, help="what a load builds"
    )
    parser.add_argument(
        "--format",
        choices=FORMATS,
        default="csv",
        help="of the exports that a load reads",
    )
    parser.add_argument(
        "--time-format",
        action="append",
        help='read event times by a pattern such as "dd.MM.yyyy HH:mm", or in "any" format; can be repeated',
    )
    parser.add_argument(
        "--order-buckets",
        type=int,
        help="in Parquet tables that are stored by order id",
    )
    _add_created_format_option(parser)
    _add_jdbc_options(parser)


def _add_created_format_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--created-format",
        action="append",
        help="a pattern for the times of orders; can be repeated",
    )


def _add_jdbc_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--jdbc-options", type=Path, help="JSON file with the user, password and so on"
    )


def _build_database(spark: SparkSession, url: str, options: Namespace) -> Database:
    return Database(
        spark,
        url,
        json.loads(options.jdbc_options.read_text()) if options.jdbc_options else {},
    )


def _build_target(spark: SparkSession, options: Namespace) -> Target:
    if options.target.startswith("jdbc:"):
        return DatabaseTarget(_build_database(spark, options.target, options))
    return ParquetTarget(spark, options.target, options.order_buckets)


def _get_file_format(options: Namespace) -> FileFormat:
    if options.format == "csv" and options.created_format:
        return CsvFormat(time_patterns=tuple(options.created_format))
    return FORMATS[options.format]


def _build_load_plan(options: Namespace) -> LoadPlan:
    plan = PRESETS[options.plan]
    if options.created_format:
        plan = replace(plan, created_patterns=tuple(options.created_format))
    if not (options.time_format and plan.funnel):
        return plan
    patterns = None if "any" in options.time_format else tuple(options.time_format)
    return replace(
        plan,
        funnel=replace(plan.funnel, time_patterns=patterns, cut_time_at_comma=False),
    )


def _load(spark: SparkSession, options: Namespace) -> None:
    """Load the landed exports into Parquet tables or a JDBC database, or resume an interrupted load."""
    paths = Locations(
        options.landing, options.archive, options.export, _build_target(spark, options)
    )
    report = run_load(
        spark, _build_load_plan(options), paths, _get_file_format(options)
    )
    print(json.dumps(asdict(report), default=str) if report else "Nothing to load.")


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on a landing directory."""
    job_class = STREAM_JOBS[options.job]
    job_kwargs = {"lateness": Lateness(options.late_hours * HOUR)}
    if job_class is ContinuousLoad:
        target = _build_target(spark, options) if options.target else None
        job_kwargs = {
            "plan": _build_load_plan(options),
            "file_format": _get_file_format(options),
            "target": target,
        }
    if job_class is RecordIngest:
        patterns = {
            "event_patterns": options.time_format,
            "created_patterns": options.created_format,
        }
        job_kwargs = {name: value for name, value in patterns.items() if value}
    job = job_class(spark, options.landing, options.output_dir, **job_kwargs)
    job.catch_up()
    if options.every:
        job.start(options.every)
        spark.streams.awaitAnyTermination()


def _run(spark: SparkSession, options: Namespace) -> None:
    """Run a batch job on the raw tables and preview its result."""
    job = BATCH_JOBS[options.job]
    job_params = inspect.signature(job).parameters
    job_kwargs = {
        name: getattr(options, name)
        for name in ("output_dir", "order_buckets")
        if name in job_params
    }
    if options.cutoff:
        job_kwargs["cutoff"] = options.cutoff
    elif "cutoff" in job_params and job.__module__ == models.__name__:
        raise SystemExit(
            f"{options.job} needs a --cutoff: it learns from the time before that date"
        )
    if options.target:
        job_kwargs["target"] = _build_target(spark, options)
    if options.database:
        job_kwargs["database"] = _build_database(spark, options.database, options)
    if unsupported_options := job_kwargs.keys() - job_params:
        raise SystemExit(f"{options.job} takes no --{min(unsupported_options)}")
    result = job(spark, options.data_dir, **job_kwargs)
    if options.output_dir:
        result = publish(result, join(options.output_dir, "results"), options.job)
    result.show(_PREVIEW_ROWS)


def _import(spark: SparkSession, options: Namespace) -> None:
    """Import the landed CSV exports into the raw tables that the batch jobs read."""
    print(
        json.dumps(
            import_exports(
                spark,
                options.landing,
                options.data_dir,
                _get_file_format(options),
                options.archive,
            )
        )
    )


def _audit(spark: SparkSession, options: Namespace) -> None:
    """Validate the CSV files in a landing directory without loading them."""
    exports = list_exports(spark, options.landing)
    audit_files(CsvFormat().read_unparsed(spark, exports)).orderBy("file_name").show(
        len(exports), truncate=False
    )


def _order(spark: SparkSession, options: Namespace) -> None:
    """Look up an order in the Parquet tables of a three-table load."""
    get_order_details(ParquetTarget(spark, options.target), options.order_id).show(
        truncate=False, vertical=True
    )

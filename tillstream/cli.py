"""Command-line interface: `python -m tillstream COMMAND`, or the same arguments after spark-submit."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import fields
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from tillstream.catalog import QUERIES
from tillstream.logs import log_to_console, log_to_file
from tillstream.plans import checklist, report
from tillstream.plans.expectations import STANDARD_REPLAY, Expectation
from tillstream.plans.export import EVENTS_EXPORT, TOTALS_EXPORT
from tillstream.plans.reporting_table import ReportingTable
from tillstream.session import build_session
from tillstream.settings import Settings, SettingsError, parse_instant, parse_start
from tillstream.sources.datasets import (
    JOB_LOG_LINES,
    REPLAY_EVENTS,
    STORED_EVENTS,
    STORED_METRICS,
    WAREHOUSE_EVENTS,
    get_dump_path,
    cast_exported_rows,
    load_with_inferred_schema,
)
from tillstream.sources.tables import AppendTable, TableUnavailable
from tillstream.sources.text_files import read_lines, read_log_files
from tillstream.sources.topics import FolderTopic
from tillstream.streaming import recovery, replay
from tillstream.streaming.deployment import Deployment
from tillstream.streaming.flow import export_changes, ingest_and_export
from tillstream.streaming.jobs import JOBS
from tillstream.streaming.latency import BATCH_PROGRESS, ProgressRecorder

EXPORTS = {"events": EVENTS_EXPORT, "metrics": TOTALS_EXPORT}
PROGRESS = "progress"

_PARAMETER_PARSERS: dict[type, Callable[[str], Any]] = {
    int: int,
    float: float,
    str: str,
    str | None: str,
    datetime: parse_instant,
    datetime | None: parse_instant,
    timedelta: lambda seconds: timedelta(seconds=float(seconds)),
    Sequence[str]: lambda text: text.split(","),
    Expectation: Expectation.from_file,
}


def _get_or_create_session(args: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(
        f"tillstream {args.command}", args.master, dict(args.conf)
    )


def _settings(args: argparse.Namespace, **overrides: Any) -> Settings:
    flags = {
        name: getattr(args, name, None)
        for name in ("root", "topic", "start", "drain", "trigger_seconds")
    }
    provided_flags = {name: value for name, value in flags.items() if value is not None}
    return Settings.from_file(args.config, **{**provided_flags, **overrides})


def _deployment(args: argparse.Namespace, **overrides: Any) -> Deployment:
    """Return the deployment, creating it if it doesn't exist."""
    settings = _settings(args, **overrides)
    return Deployment(_get_or_create_session(args), settings)


def _load_deployment(args: argparse.Namespace) -> Deployment:
    settings = _settings(args)
    return Deployment.existing(_get_or_create_session(args), settings)


def _get_store_reader(args: argparse.Namespace) -> Callable[..., DataFrame]:
    """Return a function that reads store tables from --data if given, otherwise from the deployment."""
    if args.data:
        return lambda spec: load_with_inferred_schema(
            _get_or_create_session(args), args.data, spec
        )
    return _load_deployment(args).store_as_found


def _show(args: argparse.Namespace, df: DataFrame) -> None:
    df.show(args.rows, truncate=False)


def stream(args: argparse.Namespace) -> None:
    """Run streaming jobs concurrently until one of them stops or, with --drain, all have caught up."""
    deployment = _deployment(args)
    job_names = dict.fromkeys(args.jobs)
    with ExitStack() as stack:
        for name in job_names if args.log_dir else ():
            stack.enter_context(log_to_file(name, args.log_dir))
        recorder = ProgressRecorder(deployment) if args.record_progress else None
        deployment.run(*(JOBS[name].start for name in job_names), on_poll=recorder)


def show(args: argparse.Namespace) -> None:
    """Print the current result of a streaming job, or the recorded progress of all jobs."""
    deployment = _load_deployment(args)
    _show(
        args,
        (
            ProgressRecorder(deployment).table.read()
            if args.job == PROGRESS
            else JOBS[args.job].read(deployment)
        ),
    )


def export(args: argparse.Namespace) -> None:
    """Append the events or the totals to the warehouse, with a load timestamp."""
    table_export = EXPORTS[args.table]
    if args.changes:
        if args.data or args.warehouse or args.accept:
            raise SettingsError(
                "--changes exports all that is new in a deployment to its own warehouse."
            )
        export_changes(_load_deployment(args), table_export)
        return
    source_df = _get_store_reader(args)(table_export.source)
    if args.warehouse:
        folder = args.warehouse
        target = AppendTable(
            _get_or_create_session(args), args.warehouse, table_export.target
        )
        declaration = None
    else:
        deployment = _deployment(args)
        folder = deployment.warehouse_dir
        target = deployment.warehouse_table(table_export.target)
        declaration = deployment.settings.declarations.get(table_export.target.name)
    result = table_export.run(
        source_df,
        target,
        folder,
        declaration,
        expr(args.accept) if args.accept else None,
    )
    if result.refused:
        _show(args, result.refused_rows)


def flow(args: argparse.Namespace) -> None:
    """Drain the topic through both core jobs, export both tables and compare the exports per source."""
    _show(args, ingest_and_export(_deployment(args, drain=True)))


def print_report(args: argparse.Namespace) -> None:
    """Print the store report: health, checks, charts and events."""
    expected = (
        Expectation.from_file(args.expected) if args.expected else STANDARD_REPLAY
    )
    events_df, totals_df = map(_get_store_reader(args), (STORED_EVENTS, STORED_METRICS))
    for notice in report.get_notices(events_df, totals_df):
        print(notice)
    for title, section_df in report.build_sections(
        events_df, totals_df, args.source, expected
    ).items():
        print(title)
        _show(args, section_df)


def check(args: argparse.Namespace) -> int:
    """Print the health checklist. The exit status is 1 if a check fails."""
    try:
        thresholds = checklist.HealthThresholds(
            **{name: float(text) for name, text in args.limit}
        )
    except (TypeError, ValueError) as error:
        names = ", ".join(field.name for field in fields(checklist.HealthThresholds))
        raise SettingsError(f"A limit is a number for one of: {names}.") from error
    deployment = _load_deployment(args)
    spark = deployment.spark
    messages_df = deployment.topic.read(spark)
    checks_df = checklist.check_health(
        (
            messages_df.where(col("arrived_at") >= args.since)
            if args.since
            else messages_df
        ),
        deployment.store_table(STORED_EVENTS).read(),
        deployment.store_table(STORED_METRICS).read(),
        read_log_files(spark, args.logs) if args.logs else None,
        thresholds,
        deployment.settings.raw_rule,
        args.as_of or datetime.now(UTC),
    )
    results = checks_df.take(len(fields(thresholds)))
    for name, observed, threshold, status in results:
        print(
            f"{status}  {name} is {'unknown' if observed is None else format(observed, 'g')} (at most {threshold:g})"
        )
    return int(any(result.status == checklist.FAIL for result in results))


def _read_bodies(spark: SparkSession, path: str) -> DataFrame:
    if path.rstrip("/").endswith(".parquet"):
        return replay.events_to_payloads(
            spark.read.schema(REPLAY_EVENTS.schema).parquet(path)
        )
    return replay.lines_to_payloads(read_lines(spark, path))


def send(args: argparse.Namespace) -> None:
    """Publish a file of events to the topic."""
    deployment = _deployment(args)
    replay.publish_payloads(deployment.topic, _read_bodies(deployment.spark, args.file))


def reset(args: argparse.Namespace) -> None:
    """Reset the tables, checkpoints and topic, and optionally replay a file of events."""
    deployment = _deployment(args, drain=True)
    if args.replay:
        _show(
            args,
            replay.reset_and_replay(
                deployment, _read_bodies(deployment.spark, args.replay)
            ),
        )
    else:
        deployment.reset()


def backfill(args: argparse.Namespace) -> None:
    """Rebuild the totals from the topic while the metrics job is stopped. The job resumes from the rebuilt totals."""
    deployment = _deployment(args)
    now = datetime.now(UTC)
    # Kafka looks up starting offsets by timestamp with millisecond precision.
    recovery.repair_totals(
        deployment,
        args.until or now.replace(microsecond=now.microsecond // 1000 * 1000),
    )
    _show(args, deployment.store_table(STORED_METRICS).read())


def redrive(args: argparse.Namespace) -> None:
    """Reprocess quarantined messages after allowing more event types. The jobs must be drained and stopped."""
    recovery.redrive_quarantine(_load_deployment(args))


def refresh(args: argparse.Namespace) -> None:
    """Incrementally update the warehouse's daily reporting table with the loads since its last refresh."""
    deployment = _load_deployment(args)
    table = ReportingTable(deployment.spark, f"{deployment.warehouse_dir}/reporting")
    table.refresh(
        cast_exported_rows(
            deployment.warehouse_table(EVENTS_EXPORT.target).read(), WAREHOUSE_EVENTS
        )
    )
    _show(args, table.totals.read().orderBy(desc("event_day"), desc("event_count")))


def compact(args: argparse.Namespace) -> None:
    """Compact all job tables, dropping superseded rows and merging small files. The jobs may keep running."""
    deployment = _load_deployment(args)
    for spec in [
        *(spec for job in JOBS.values() for spec in job.tables),
        BATCH_PROGRESS,
    ]:
        table = (deployment.keyed_table if spec.key else deployment.append_table)(spec)
        table.compact()
        for folder in table.unused_folders():
            print(f"no longer used: {folder}")


def dump(args: argparse.Namespace) -> None:
    """Copy the topic, the store and the warehouse to one folder of plain Parquet for querying."""
    deployment = _load_deployment(args)
    deployment.dump(args.folder)
    if args.logs:
        read_log_files(deployment.spark, args.logs).write.parquet(
            get_dump_path(args.folder, JOB_LOG_LINES)
        )


def _get_parameter_parsers(
    query_fn: Callable[..., DataFrame],
) -> dict[str, Callable[[str], Any]]:
    """Return a parser for each query parameter that can be passed as a string, keyed by name."""
    _, _, *parameters = inspect.signature(query_fn).parameters.values()
    annotations = {parameter.name: parameter.annotation for parameter in parameters}
    return {
        name: _PARAMETER_PARSERS[hint]
        for name, hint in annotations.items()
        if hint in _PARAMETER_PARSERS
    }


def query(args: argparse.Namespace) -> None:
    """Run one query over a data folder, and print its first rows or write the full result as Parquet."""
    query_fn = QUERIES[args.name].run
    parsers = _get_parameter_parsers(query_fn)
    try:
        parameters = {name: parsers[name](text) for name, text in args.set}
    except (KeyError, ValueError) as error:
        raise SettingsError(
            f"Can't set {error}; {args.name} takes: {', '.join(parsers) or 'nothing'}."
        ) from error
    result_df = query_fn(_get_or_create_session(args), args.data, **parameters)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show(args, result_df)


def list_all(args: argparse.Namespace) -> None:
    """List the streaming jobs and the queries."""
    print("Streaming jobs")
    for name, job in JOBS.items():
        print(f"  {name}: {job.summary}")
    print("Queries")
    for name, entry in QUERIES.items():
        parameters = ", ".join(_get_parameter_parsers(entry.run))
        print(f"  {name}: {entry.summary}" + (f" [{parameters}]" if parameters else ""))


def _parse_assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def build_parser() -> argparse.ArgumentParser:
    assignment_kwargs = {
        "type": _parse_assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    events_help = "JSON lines, or Parquet with line_no and the seven fields"
    logs_help = "folder with the jobs' log files, as SITE/JOB.log"

    spark_parser = argparse.ArgumentParser(add_help=False)
    spark_parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    spark_parser.add_argument("--conf", help="a Spark setting", **assignment_kwargs)
    spark_parser.add_argument(
        "--rows", type=int, default=20, help="rows to print (default: 20)"
    )

    deployment_parser = argparse.ArgumentParser(add_help=False, parents=[spark_parser])
    deployment_parser.add_argument(
        "--config", help="TOML file with the deployment's settings"
    )
    deployment_parser.add_argument(
        "--root", help="shared folder for tables, checkpoints and the warehouse"
    )
    deployment_parser.add_argument(
        "--topic", type=FolderTopic, help="Parquet file or folder to use as the topic"
    )
    deployment_parser.add_argument(
        "--start", type=parse_start, help="latest (default), earliest or an ISO time"
    )

    parser = argparse.ArgumentParser(
        prog="tillstream", description="Spark jobs for a shop's event stream."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, *parents: argparse.ArgumentParser
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, parents=parents, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser.add_argument

    add_arg = add_command("stream", stream, deployment_parser)
    add_arg("jobs", nargs="+", choices=JOBS, metavar="JOB", help="see the list command")
    add_arg(
        "--drain",
        action="store_true",
        default=None,
        help="stop after the messages that are there now",
    )
    add_arg("--trigger-seconds", type=float, help="least time between batches")
    add_arg("--log-dir", help="folder for a log file per job")
    add_arg(
        "--record-progress",
        action="store_true",
        help="keep each batch's duration and backlog in a table",
    )

    add_arg = add_command("show", show, deployment_parser)
    add_arg("job", choices=[*JOBS, PROGRESS], metavar="JOB")

    add_arg = add_command("export", export, deployment_parser)
    add_arg("table", choices=EXPORTS)
    add_arg(
        "--changes",
        action="store_true",
        help="only the rows written since the last export with this flag",
    )
    add_arg(
        "--data", help="data folder to export from, in place of the deployment's store"
    )
    add_arg(
        "--warehouse",
        help="folder to export to, in place of the deployment's warehouse",
    )
    add_arg(
        "--accept",
        help="SQL condition; rows that fail it are reported instead of exported",
    )

    add_command("flow", flow, deployment_parser)

    add_arg = add_command("report", print_report, deployment_parser)
    add_arg(
        "--data", help="data folder to report on, in place of the deployment's store"
    )
    add_arg(
        "--expected",
        help="TOML file with the expected values, in place of those of the smoke replay",
    )
    add_arg(
        "--source", default=report.ALL_SOURCES, help="list only this source's events"
    )

    add_arg = add_command("check", check, deployment_parser)
    add_arg(
        "--since",
        type=parse_instant,
        help="judge only the messages that arrived from this ISO time on",
    )
    add_arg(
        "--as-of",
        type=parse_instant,
        help="the ISO time at which lag and silence are measured (default: now)",
    )
    add_arg("--logs", help=logs_help)
    add_arg("--limit", help="another limit for one of the checks", **assignment_kwargs)

    add_command("send", send, deployment_parser)("file", help=events_help)
    add_command("reset", reset, deployment_parser)(
        "--replay", metavar="FILE", help=events_help
    )
    add_command("backfill", backfill, deployment_parser)(
        "--until", type=parse_instant, help="ISO time to reach (default: now)"
    )
    add_command("redrive", redrive, deployment_parser)
    add_command("refresh", refresh, deployment_parser)
    add_command("compact", compact, deployment_parser)

    add_arg = add_command("dump", dump, deployment_parser)
    add_arg("folder", help="new data folder")
    add_arg("--logs", help=logs_help)

    add_arg = add_command("query", query, spark_parser)
    add_arg("name", choices=QUERIES, metavar="NAME", help="see the list command")
    add_arg("data", help="folder with the input tables")
    add_arg(
        "--set",
        help="a parameter of the query; times in ISO form, durations in seconds",
        **assignment_kwargs,
    )
    add_arg("--output", help="new folder to write the result to")

    add_command("list", list_all)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 1 for a failed health check, and 2 for invalid settings or unusable inputs."""
    args = build_parser().parse_args(argv)
    try:
        with log_to_console():
            return args.action(args) or 0
    except (SettingsError, TableUnavailable, AnalysisException) as error:
        print(f"tillstream: {error}", file=sys.stderr)
        return 2

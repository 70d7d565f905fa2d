"""Command-line interface with one subcommand per job. Jobs print their report as JSON lines."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from dunlake.catalog import TABLES
from dunlake.parallel import DEFAULT_CONCURRENCY
from dunlake.plans.archiving import run_archive
from dunlake.plans.erasure import run_erasure
from dunlake.plans.gold import run_gold
from dunlake.plans.incremental import ClientMartStore
from dunlake.plans.ingest import pull_api, run_ingest
from dunlake.plans.marts import CLIENT_MART_TABLES
from dunlake.plans.refresh import RefreshError, run_refresh
from dunlake.plans.silver import (
    SILVER_ORDER,
    SilverRunError,
    build_silver,
    silver_report,
)
from dunlake.reports import CURRENT_REPORTS, REPORTS
from dunlake.session import build_session
from dunlake.sources.api import ApiClient
from dunlake.sources.archive import (
    read_all_fields,
    read_archive,
    read_packed,
    read_responses,
)
from dunlake.sources.lake import Lake
from dunlake.sources.landing import read_landed
from dunlake.streaming.monitors import STATE_PARTITIONS, LandingMonitor, RiskAlerts
from dunlake.streaming.reminders import ReminderBursts, ReminderPaymentMatches
from dunlake.streaming.silver import LiveAging, SilverUpsert, VersionFeed

# Streaming jobs parameterized by table.
TABLE_STREAMS = {"silver": SilverUpsert, "versions": VersionFeed}
STREAMS = {
    **TABLE_STREAMS,
    "aging": LiveAging,
    "landing-monitor": LandingMonitor,
    "risk-alerts": RiskAlerts,
    "reminder-matches": ReminderPaymentMatches,
    "reminder-bursts": ReminderBursts,
}

_BRONZE_HELP = "folder that holds incoming/<table>"
_ARCHIVE_HELP = "folder that holds bronze_<table>.parquet"
_LAKE_HELP = "folder that holds silver/<table>"


def _print_report(report: DataFrame) -> list[Row]:
    """Print a job report (one row per table and run or day) as JSON lines and return the collected rows."""
    rows = report.collect()
    for row in rows:
        print(json.dumps(row.asDict(), default=str, ensure_ascii=False))
    return rows


def _add_source_options(command: ArgumentParser) -> None:
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument("--api", metavar="URL", help="root URL of the source's API")
    source.add_argument(
        "--recorded",
        metavar="FOLDER",
        help="folder with recorded answers in api_pages.parquet",
    )
    command.add_argument(
        "--header", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    command.add_argument(
        "--page-size", type=int, default=ApiClient.page_size, help="records per request"
    )
    command.add_argument(
        "--connections",
        type=int,
        default=ApiClient.connections,
        help="requests in flight",
    )


def _fetch_responses(
    spark: SparkSession, args: Namespace, tables: Sequence[str]
) -> DataFrame:
    if args.recorded:
        return read_responses(spark, args.recorded)
    headers = {**ApiClient().headers, **dict(args.header)}
    client = ApiClient(
        page_size=args.page_size, connections=args.connections, headers=headers
    )
    return pull_api(spark, args.api, tables, client)


def _add_run_date_option(command: ArgumentParser) -> None:
    today = datetime.now(UTC).date()
    command.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=today,
        help="by default today in UTC",
    )


def _add_lake_options(command: ArgumentParser) -> None:
    command.add_argument("--lake", required=True, help=_LAKE_HELP)
    _add_run_date_option(command)


def _ingest_options(command: ArgumentParser) -> None:
    _add_source_options(command)
    command.add_argument("--bronze", required=True, help=_BRONZE_HELP)
    command.add_argument("--tables", nargs="+", default=TABLES)


def _ingest(spark: SparkSession, args: Namespace) -> int:
    """Ingest tables from the API into bronze. Exit with 1 if no table succeeded, so cleaning can be skipped."""
    report = _print_report(
        run_ingest(_fetch_responses(spark, args, args.tables), args.bronze, args.tables)
    )
    return 0 if any(row.statut == "ok" for row in report) else 1


def _archive_options(command: ArgumentParser) -> None:
    command.add_argument("--bronze", required=True, help=_BRONZE_HELP)
    command.add_argument("--archive", required=True, help=_ARCHIVE_HELP)
    command.add_argument(
        "--tables", nargs="+", choices=TABLES, default=TABLES, metavar="TABLE"
    )
    command.add_argument(
        "--batch-bytes", type=int, help="commit after about this much input"
    )


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Append newly landed JSON snapshots to the Parquet archive."""
    _print_report(
        run_archive(spark, args.bronze, args.archive, args.tables, args.batch_bytes)
    )


def _silver_options(command: ArgumentParser) -> None:
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument("--bronze", help=_BRONZE_HELP)
    source.add_argument("--archive", help=_ARCHIVE_HELP)
    _add_lake_options(command)
    command.add_argument("--tables", nargs="+", default=SILVER_ORDER)
    command.add_argument(
        "--concurrency",
        type=int,
        default=DEFAULT_CONCURRENCY,
        help="tables written at a time",
    )
    command.add_argument(
        "--declared-columns",
        action="store_true",
        help="skip the pass that looks for new fields",
    )


def _silver(spark: SparkSession, args: Namespace) -> None:
    """Clean the snapshots into silver tables. The report is printed even if a table fails."""
    if args.archive:
        read_bronze = partial(
            read_archive if args.declared_columns else read_all_fields,
            spark,
            args.archive,
        )
    else:
        read_bronze = partial(
            read_landed, spark, args.bronze, infer_schema=not args.declared_columns
        )
    try:
        outcomes = build_silver(
            spark,
            read_bronze,
            args.lake,
            args.run_date,
            args.tables,
            concurrency=args.concurrency,
        )
    except SilverRunError as error:
        _print_report(silver_report(spark, error.outcomes))
        raise
    _print_report(silver_report(spark, outcomes))


def _gold_options(command: ArgumentParser) -> None:
    _add_lake_options(command)
    command.add_argument("--gold", required=True, help="folder that holds the marts")


def _gold(spark: SparkSession, args: Namespace) -> None:
    """Build the seven marts from the silver tables."""
    _print_report(run_gold(spark, args.lake, args.gold, args.run_date))


def _refresh_options(command: ArgumentParser) -> None:
    _add_source_options(command)
    _add_lake_options(command)
    command.add_argument(
        "--archive",
        help="archive of older snapshots, if the lake's landing zone lacks them",
    )


def _refresh(spark: SparkSession, args: Namespace) -> int:
    """Run ingest, silver and gold in one folder. Exits with 1, having rewritten nothing, if no table was ingested."""
    read_history = args.archive and partial(read_packed, spark, args.archive)
    try:
        _print_report(
            run_refresh(
                _fetch_responses(spark, args, TABLES),
                args.lake,
                args.run_date,
                read_history,
            ).report
        )
    except RefreshError as error:
        _print_report(error.extractions)
        if error.table:
            raise
        return 1
    return 0


def _erase_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--clients",
        required=True,
        help="Parquet table with the client_id of each client to erase",
    )
    command.add_argument("--archive", required=True, help=_ARCHIVE_HELP)
    _gold_options(command)


def _erase(spark: SparkSession, args: Namespace) -> None:
    """Permanently delete clients from the archive, the silver tables and the marts."""
    _print_report(
        run_erasure(
            spark.read.parquet(args.clients),
            args.archive,
            args.lake,
            args.gold,
            args.run_date,
        )
    )


def _update_options(command: ArgumentParser) -> None:
    command.add_argument("--archive", required=True, help=_ARCHIVE_HELP)
    command.add_argument(
        "--folder", required=True, help="folder for the upserted silver tables and mart"
    )
    command.add_argument(
        "--out", required=True, help="new folder for the clients that changed"
    )
    command.add_argument(
        "--landed-from",
        type=date.fromisoformat,
        help="first UTC day to read; overlap is harmless",
    )
    _add_run_date_option(command)


def _update(spark: SparkSession, args: Namespace) -> None:
    """Upsert recently landed snapshots into a stored client mart and write the clients changed for the run date."""
    snapshots = {
        table: read_archive(spark, args.archive, table, args.landed_from)
        for table in CLIENT_MART_TABLES
    }
    ClientMartStore(spark, args.folder).refresh(snapshots, args.run_date).write.parquet(
        args.out
    )


def _stream_options(command: ArgumentParser) -> None:
    subparsers = command.add_subparsers(required=True, metavar="JOB", dest="job")
    for name, job_class in STREAMS.items():
        parser = subparsers.add_parser(
            name, help=_get_help_summary(job_class), description=job_class.__doc__
        )
        if name in TABLE_STREAMS:
            parser.add_argument("table", choices=TABLES)
        if job_class is RiskAlerts:
            parser.add_argument(
                "--state-partitions",
                type=int,
                default=STATE_PARTITIONS,
                help="set by the first run",
            )
        parser.add_argument("--archive", required=True, help=_ARCHIVE_HELP)
        parser.add_argument(
            "--folder", required=True, help="folder for the job's checkpoint and tables"
        )
        parser.add_argument(
            "--batch-bytes", type=int, help="commit after about this much input"
        )
        run_mode = parser.add_mutually_exclusive_group()
        run_mode.add_argument(
            "--every",
            metavar="INTERVAL",
            help="keep running, with a batch every '5 minutes' or so",
        )
        run_mode.add_argument(
            "--out",
            help="once caught up, write the result as plain Parquet to this new folder",
        )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run or resume a streaming job that reads from the archive."""
    options = {
        name: value
        for name, value in vars(args).items()
        if name in ("table", "state_partitions")
    }
    job = STREAMS[args.job](spark, args.folder, **options)
    job.start(args.archive, args.batch_bytes, args.every).awaitTermination()
    if args.out:
        job.read().write.parquet(args.out)


def _report_options(command: ArgumentParser) -> None:
    """Add one subcommand per report, with an option for each of its date parameters."""
    subparsers = command.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        parser = subparsers.add_parser(
            report.__name__, help=_get_help_summary(report), description=report.__doc__
        )
        source = parser.add_mutually_exclusive_group(required=True)
        source.add_argument(
            "--archive", dest="source", metavar="ARCHIVE", help=_ARCHIVE_HELP
        )
        if report in CURRENT_REPORTS:
            source.add_argument(
                "--lake",
                dest="source",
                metavar="LAKE",
                type=Lake,
                help=f"{_LAKE_HELP}; much cheaper",
            )
        parser.add_argument("--out", required=True, help="new folder for the result")
        date_params = [
            param
            for param in inspect.signature(report).parameters.values()
            if isinstance(param.default, date)
        ]
        for param in date_params:
            if param.name == "run_date":
                _add_run_date_option(parser)
            else:
                flag = "--" + param.name.replace("_", "-")
                parser.add_argument(
                    flag,
                    type=date.fromisoformat,
                    default=param.default,
                    help="default: %(default)s",
                )
        parser.set_defaults(report=report, dates=[param.name for param in date_params])


def _report(spark: SparkSession, args: Namespace) -> None:
    """Compute a report, check or model over the archive or stored silver, and write it as Parquet."""
    args.report(
        spark, args.source, **{name: getattr(args, name) for name in args.dates}
    ).write.parquet(args.out)


def _get_help_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0].replace("%", "%%")


_COMMANDS = {
    "ingest": (_ingest_options, _ingest),
    "archive": (_archive_options, _archive),
    "silver": (_silver_options, _silver),
    "gold": (_gold_options, _gold),
    "refresh": (_refresh_options, _refresh),
    "erase": (_erase_options, _erase),
    "update": (_update_options, _update),
    "stream": (_stream_options, _stream),
    "report": (_report_options, _report),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    parser = ArgumentParser(prog="dunlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (add_options, handler) in _COMMANDS.items():
        command = subparsers.add_parser(
            name, help=_get_help_summary(handler), description=handler.__doc__
        )
        command.set_defaults(run=handler)
        add_options(command)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("dunlake").setLevel(logging.INFO)
    return args.run(spark or build_session(), args) or 0

"""Command-line interface with one subcommand per job, intended to be called by a scheduler.

Exit codes: 0 all tables written, 1 partial write, 2 job failed, 3 missing or invalid settings.
"""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime
from functools import reduce
from pathlib import Path
from typing import NoReturn

from pyspark.sql import DataFrame, SparkSession

from faremart.plans.catalog import NAMED_QUERIES
from faremart.plans.ingest import cleansing, metrics
from faremart.plans.ingest.cleansing import ExitCode
from faremart.plans.ingest.landing import land_answers
from faremart.plans.quality.retention import archive_old_searches
from faremart.plans.quality.upkeep import compact_zone
from faremart.plans.warehouse.end_to_end import run_all_stages
from faremart.plans.warehouse.increment import extend_warehouse
from faremart.plans.warehouse.load import build_warehouse, refresh_warehouse
from faremart.plans.warehouse.published import publish_views
from faremart.plans.warehouse.reports import ReportScope, write_reports
from faremart.plans.warehouse.staging import Staging
from faremart.plans.warehouse.star import Star
from faremart.session import build_session
from faremart.sources.raw_zone import Selection, stream_raw_zone
from faremart.sources.table_set import TableSet
from faremart.sources.tables import stream_table, table_locations
from faremart.streaming.answers import start_cleansing
from faremart.streaming.catalog import LIVE_TABLES

log = logging.getLogger(__name__)

Job = Callable[[SparkSession, argparse.Namespace], None]


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land a Parquet table of API responses in the raw zone and quarantine invalid ones."""
    land_answers(
        cleansing.read_answers(spark, args.input, "parquet"), args.raw_zone, args.log
    )


def _inspect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Dry-run cleansing on the selected responses: log the first rows and print row counts."""
    responses = cleansing.read_answers(
        spark, args.input, args.format, _build_selection(args)
    )
    metrics.preview_answers(responses, args.time)
    metrics.count_cleansed_rows(responses).show()


def _cleanse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append responses to the cleansed zone. To resume a failed run, reuse its input and --time."""
    cleansing.run_cleansing(
        spark, args.input, args.cleansed, args.time, args.format, _build_selection(args)
    ).require_complete()


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cleanse newly landed files in the raw zone, once or at a trigger interval."""
    responses = stream_raw_zone(
        spark, args.raw_zone, args.max_files, _build_selection(args)
    )
    start_cleansing(
        responses, args.cleansed, args.checkpoint, args.every
    ).awaitTermination()


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the star schema from scratch, replacing the current warehouse version."""
    build_warehouse(spark, args.cleansed, args.warehouse, args.time, args.adopt)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the cleansed zone into the warehouse, preserving existing dimension keys."""
    refresh_warehouse(spark, args.cleansed, args.warehouse, args.time)


def _extend(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally load searches that have new rows, leaving all other facts unchanged."""
    extend_warehouse(spark, args.cleansed, args.warehouse, args.time, args.since)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the star schema and staging views as persistent views in a catalog schema."""
    publish_views(spark, args.cleansed, args.warehouse, args.schema)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the five standard reports from the warehouse."""
    write_reports(
        Star.open(spark, args.warehouse),
        TableSet(spark, args.output),
        _build_report_scope(args),
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cleanse responses, load the warehouse incrementally and write reports in one directory."""
    run_all_stages(
        spark,
        args.input,
        args.output,
        args.time,
        _build_report_scope(args),
        args.format,
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the cleansed tables into a new zone, deduplicating repeated runs."""
    compact_zone(spark, args.cleansed, args.output)


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append searches older than the cutoff to an archive and copy the rest to a new zone."""
    archive_old_searches(spark, args.cleansed, args.archive, args.cutoff, args.output)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a cleansed zone or directory of tables and write it as Parquet."""
    NAMED_QUERIES[args.name](spark, args.data).write.parquet(args.output)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Spark SQL query over the star schema and its staging views, and write it as Parquet."""
    Star.open(spark, args.warehouse).register_views()
    if args.cleansed:
        Staging.over(spark, args.cleansed).register_views()
    spark.sql(args.file.read_text(encoding="utf-8")).write.parquet(args.output)


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update a live table from newly arrived files, once or at a trigger interval."""

    def read_stream(name: str) -> DataFrame:
        locations = table_locations(spark, args.data, name)
        streams = [
            stream_table(spark, location, name, args.max_bytes)
            for location in locations
        ]
        return reduce(DataFrame.unionByName, streams)

    table = LIVE_TABLES[args.name]
    table.start(
        *map(read_stream, table.follows), args.table, args.every
    ).awaitTermination()


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the current snapshot of a live table as plain Parquet."""
    LIVE_TABLES[args.name].read(spark, args.table).write.parquet(args.output)


def _superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the superseded warehouse, report or live table directories that can be expired."""
    for location in TableSet(spark, args.folder).superseded(args.keep_versions):
        print(location)


def _build_report_scope(args: argparse.Namespace) -> ReportScope:
    return ReportScope(
        **{field.name: getattr(args, field.name) for field in fields(ReportScope)}
    )


def _build_selection(args: argparse.Namespace) -> Selection:
    return Selection(
        args.departure, args.arrival, args.fetched_from, args.fetched_until
    )


class _UsageError(ValueError):
    pass


class _Parser(argparse.ArgumentParser):
    def error(self, message: str) -> NoReturn:
        raise _UsageError(f"{message}\n{self.format_usage()}")


def _parse_utc_time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def _build_common_options() -> dict[str, argparse.ArgumentParser]:
    """Build parent parsers for the option groups shared by several subcommands."""
    names = ("time", "format", "scope", "every", "selection")
    groups = {name: _Parser(add_help=False) for name in names}
    for flag in ("--departure", "--arrival"):
        groups["selection"].add_argument(
            flag, metavar="CODE", help="read only this airport's files"
        )
    for flag in ("--fetched-from", "--fetched-until"):
        groups["selection"].add_argument(flag, type=date.fromisoformat, metavar="DAY")
    now = datetime.now(UTC).isoformat(timespec="seconds")
    groups["time"].add_argument(
        "--time", type=_parse_utc_time, default=now, help="in UTC; default: now"
    )
    groups["format"].add_argument(
        "--format", choices=cleansing.INPUT_FORMATS, default="json"
    )
    groups["every"].add_argument(
        "--every", help="keep running at this interval, as '30 minutes'"
    )
    for field in fields(ReportScope):
        groups["scope"].add_argument(
            f"--{field.name.replace('_', '-')}",
            type=date.fromisoformat if field.type is date else field.type,
            default=field.default,
            help="default: %(default)s",
        )
    return groups


def _build_parser() -> argparse.ArgumentParser:
    parser = _Parser(prog="faremart", description=__doc__)
    common_options = _build_common_options()
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, job: Job, uri_flags: str, *groups: str
    ) -> argparse.ArgumentParser:
        parents = [common_options[group] for group in groups]
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__, parents=parents
        )
        for flag in uri_flags.split():
            subparser.add_argument(flag, required=True, metavar="URI")
        subparser.set_defaults(job=job)
        return subparser

    choice_kwargs = {"metavar": "NAME", "help": "one of %(choices)s"}
    add_command("land", _land, "--input --raw-zone --log")
    add_command("inspect", _inspect, "--input", "time", "format", "selection")
    add_command(
        "cleanse", _cleanse, "--input --cleansed", "time", "format", "selection"
    )
    ingest = add_command(
        "ingest", _ingest, "--raw-zone --cleansed --checkpoint", "every", "selection"
    )
    ingest.add_argument("--max-files", type=int, help="files per micro-batch")
    build = add_command("build", _build, "--cleansed --warehouse", "time")
    build.add_argument(
        "--adopt", metavar="URI", help="start from the stored_* dimensions here"
    )
    add_command("refresh", _refresh, "--cleansed --warehouse", "time")
    extend = add_command("extend", _extend, "--cleansed --warehouse", "time")
    extend.add_argument(
        "--since", type=date.fromisoformat, help="look only at runs from this day on"
    )
    add_command("publish", _publish, "--cleansed --warehouse").add_argument(
        "--schema", required=True
    )
    add_command("report", _report, "--warehouse --output", "scope")
    add_command("run", _run, "--input --output", "time", "format", "scope")
    add_command("compact", _compact, "--cleansed --output")
    archive = add_command("archive", _archive, "--cleansed --archive --output")
    archive.add_argument(
        "--cutoff", required=True, type=date.fromisoformat, metavar="DAY"
    )
    query = add_command("query", _query, "--data --output")
    query.add_argument("name", choices=NAMED_QUERIES, **choice_kwargs)
    sql = add_command("sql", _sql, "--warehouse --output")
    sql.add_argument("file", type=Path, help="a file with one query")
    sql.add_argument(
        "--cleansed", metavar="URI", help="also offer the views over this zone"
    )
    follow = add_command("follow", _follow, "--data --table", "every")
    follow.add_argument("name", choices=LIVE_TABLES, **choice_kwargs)
    follow.add_argument("--max-bytes", type=int, help="input per micro-batch")
    export = add_command("export", _export, "--table --output")
    export.add_argument("name", choices=LIVE_TABLES, **choice_kwargs)
    superseded = add_command("superseded", _superseded, "--folder")
    superseded.add_argument(
        "--keep-versions", type=int, default=2, help="default: %(default)s"
    )
    return parser


def main(
    argv: Sequence[str] | None = None, spark: SparkSession | None = None
) -> ExitCode:
    """Run one job, on the given session or a new one, and return its exit code."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("faremart").setLevel(logging.INFO)
    try:
        args = _build_parser().parse_args(argv)
        args.job(spark or build_session(), args)
    except _UsageError as error:
        log.error("%s", error)
        return ExitCode.SETTINGS_MISSING
    except cleansing.IncompleteRunError as error:
        log.error(
            "Repeat the command with --time '%s' to finish the run: %s",
            args.time,
            error,
        )
        return ExitCode.NOT_ALL_WRITTEN
    except Exception:
        log.exception("The job failed")
        return ExitCode.JOB_FAILED
    return ExitCode.ALL_WRITTEN

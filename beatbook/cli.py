"""Command-line interface to ingest, publish and export data, and run streaming or batch jobs."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from beatbook.functions.times import TIME_PATTERN
from beatbook.jobs import find_jobs, has_destination
from beatbook.plans.ingest.fetch import ingest
from beatbook.plans.publish.daily import run_daily
from beatbook.plans.publish.table import publish
from beatbook.schemas import AREAS, DATASETS
from beatbook.session import build_session
from beatbook.sinks.raw_zone import RawZone
from beatbook.sinks.single_file import write_single_file
from beatbook.sinks.tables import read_table, write_overwrite
from beatbook.sources.csv_files import scan_areas
from beatbook.sources.updates import stream_updates
from beatbook.sources.urls import Extract
from beatbook.sources.web import PAGE_LIMIT
from beatbook.streaming.corrections import CorrectedCounts
from beatbook.streaming.counts import DailyAreaCounts, SlidingDistrictCounts
from beatbook.streaming.deliveries import DeliveryRegistry, stream_snapshots
from beatbook.streaming.follow_ups import ArrestFollowUps
from beatbook.streaming.publish import PublishUpdates
from beatbook.streaming.sessions import BlockSessions

_STREAM_JOBS = {
    "publish": PublishUpdates,
    "deliveries": DeliveryRegistry,
    "corrected-counts": CorrectedCounts,
    "daily-area-counts": DailyAreaCounts,
    "sliding-district-counts": SlidingDistrictCounts,
    "block-sessions": BlockSessions,
    "arrest-follow-ups": ArrestFollowUps,
}
_TARGET_HELP = "a folder, or table:NAME for a catalog table"


def _parse_extract(text: str) -> Extract:
    try:
        dataset, source_id, url = text.split(":", 2)
        if dataset in DATASETS:
            return Extract(dataset, int(source_id), url)
    except ValueError:
        pass
    raise argparse.ArgumentTypeError(
        f"expected incidents:NUMBER:URL or areas:NUMBER:URL: {text}"
    )


def _parse_option(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE: {text}")
    return name, value


def _ingest_options(args: argparse.Namespace) -> dict:
    return {"gated": args.gate, "page_limit": args.page_limit}


def _publish_options(args: argparse.Namespace) -> dict:
    return {
        "write_options": {"format": args.format, **dict(args.write_option)},
        "time_pattern": args.time_pattern,
        "whole_records": args.multi_line,
        **dict(args.read_option),
    }


def _report_failures(failures: dict[Extract, Exception]) -> int:
    for extract in failures:
        print(
            f"kept the old copy of {extract.dataset} {extract.source_id}",
            file=sys.stderr,
        )
    return 1 if failures else 0


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> int:
    """Fetch extracts into the raw zone. Exits with 1 if any extract fails to refresh."""
    return _report_failures(
        ingest(spark, args.extract, args.raw_root, **_ingest_options(args))
    )


def _run_publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the published table from the raw zone."""
    publish(spark, args.raw_root, args.target, **_publish_options(args))


def _run_daily(spark: SparkSession, args: argparse.Namespace) -> int:
    """Ingest, then publish. Exits with 1 if any extract fails to refresh."""
    options = _ingest_options(args) | _publish_options(args)
    result = run_daily(spark, args.extract, args.raw_root, args.target, **options)
    return _report_failures(result.failures)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a table as a single CSV file and print its path."""
    print(write_single_file(read_table(spark, args.table), args.folder))


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process the files that have arrived in an inbox since the last run."""
    job_kwargs = {}
    if args.job == "publish":
        job_kwargs["areas"] = scan_areas(
            spark, RawZone(spark, args.raw_root).folder(AREAS)
        )
    job = _STREAM_JOBS[args.job](spark, args.folder, **job_kwargs)
    read_stream = stream_snapshots if args.job == "deliveries" else stream_updates
    job.catch_up(
        read_stream(spark, args.inbox, maxFilesPerTrigger=args.files_per_batch)
    )
    if args.output:
        write_overwrite(job.result(), args.output)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job over the stored tables, and show or store its result."""
    destination_args = [args.destination] if args.destination else []
    result_df = find_jobs()[args.job](spark, args.data_dir, *destination_args)
    if args.output:
        write_overwrite(result_df, args.output)
    else:
        result_df.show()


def _list_jobs() -> None:
    for name, job in find_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="beatbook", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("jobs", help="List the jobs that `run` knows.").set_defaults(
        action=None
    )

    def add_command(name: str, action: Callable) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    ingest_cmd = add_command("ingest", _run_ingest)
    publish_cmd = add_command("publish", _run_publish)
    daily_cmd = add_command("daily", _run_daily)
    for cmd in (ingest_cmd, publish_cmd, daily_cmd):
        cmd.add_argument(
            "--raw-root", required=True, help="the root folder of the raw zone"
        )
    for cmd in (ingest_cmd, daily_cmd):
        cmd.add_argument(
            "--extract",
            required=True,
            action="append",
            type=_parse_extract,
            metavar="DATASET:NUMBER:URL",
        )
        cmd.add_argument(
            "--gate",
            action="store_true",
            help="refuse empty, shrunken and misshapen downloads",
        )
        cmd.add_argument(
            "--page-limit",
            type=int,
            default=PAGE_LIMIT,
            help="the records to ask a paged URL for",
        )
    for cmd in (publish_cmd, daily_cmd):
        cmd.add_argument("--target", required=True, help=_TARGET_HELP)
        cmd.add_argument(
            "--time-pattern", default=TIME_PATTERN, help="how the files write times"
        )
        cmd.add_argument(
            "--multi-line", action="store_true", help="values may hold line breaks"
        )
        cmd.add_argument(
            "--format", default="parquet", help="a file format or a connector's name"
        )
        for flag, consumer in (
            ("--read-option", "the CSV reader"),
            ("--write-option", "the writer"),
        ):
            cmd.add_argument(
                flag,
                action="append",
                default=[],
                type=_parse_option,
                help=f"NAME=VALUE for {consumer}",
            )

    export_cmd = add_command("export", _export)
    export_cmd.add_argument("--table", required=True, help=_TARGET_HELP)
    export_cmd.add_argument(
        "--folder", required=True, help="the folder to replace with the export"
    )

    stream_cmd = add_command("stream", _run_stream)
    stream_cmd.add_argument("job", choices=_STREAM_JOBS)
    stream_cmd.add_argument(
        "--inbox", required=True, help="the folder in which files arrive"
    )
    stream_cmd.add_argument(
        "--folder", required=True, help="the job's tables and checkpoints"
    )
    stream_cmd.add_argument(
        "--raw-root", help="the raw zone with the areas; for publish only"
    )
    stream_cmd.add_argument("--files-per-batch", type=int, default=10_000)
    stream_cmd.add_argument(
        "--output", help=f"where to copy the result so far: {_TARGET_HELP}"
    )

    run_cmd = add_command("run", _run_job)
    run_cmd.add_argument("job", choices=find_jobs(), metavar="JOB")
    run_cmd.add_argument(
        "--data-dir", required=True, help="the folder of the stored tables"
    )
    run_cmd.add_argument(
        "--destination", help="where a job that writes keeps its tables or model"
    )
    run_cmd.add_argument("--output", help=f"where to store the result: {_TARGET_HELP}")
    return parser


def _find_argument_conflict(args: argparse.Namespace) -> str | None:
    """Return an error message if the combination of arguments is invalid, otherwise None."""
    if args.action is _run_stream and args.job == "publish" and not args.raw_root:
        return "stream publish needs --raw-root"
    if (
        args.action is _run_job
        and args.destination
        and not has_destination(find_jobs()[args.job])
    ):
        return f"{args.job} takes no --destination; store its result with --output"
    return None


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.action is None:
        _list_jobs()
        return 0
    if conflict := _find_argument_conflict(args):
        parser.error(conflict)
    return args.action(spark or build_session(), args) or 0

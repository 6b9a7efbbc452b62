"""Run ingest and publish together, so the published table never lags behind the raw zone."""

from collections.abc import Iterable, Mapping
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from beatbook import storage
from beatbook.operators.rows import count_by
from beatbook.plans.ingest.fetch import ingest
from beatbook.plans.publish.table import publish
from beatbook.sinks.folders import create_folder_atomically
from beatbook.sources.downloads import DownloadLog
from beatbook.sources.urls import Extract
from beatbook.sources.web import PAGE_LIMIT
from beatbook.workspace import new_output_path


class DailyRun(NamedTuple):
    table: DataFrame
    failures: dict[Extract, Exception]


def run_daily(
    spark: SparkSession,
    extracts: Iterable[Extract],
    raw_root: str,
    target: str,
    *,
    gated: bool = False,
    page_limit: int = PAGE_LIMIT,
    **options: Any,
) -> DailyRun:
    """Ingest `extracts`, then publish the whole raw zone. Failed extracts use their previous copy.

    Both stages are idempotent, so an interrupted run is safe to retry. `options` are passed
    to `publish`.
    """
    failures = ingest(spark, extracts, raw_root, gated=gated, page_limit=page_limit)
    return DailyRun(publish(spark, raw_root, target, **options), failures)


def catch_up(
    spark: SparkSession,
    runs: Mapping[date, Iterable[Extract]],
    raw_root: str,
    target: str,
    run_log_path: str,
    **options: Any,
) -> DataFrame:
    """Backfill the daily runs missing from the run log, in date order, and return the log.

    The log stores the published row count per community after each run. A run's entry is written
    last, so a restart resumes from the first incomplete run.
    """
    storage.make_folder(spark, run_log_path)
    for run_date in sorted(runs):
        partition_path = f"{run_log_path}/run_date={run_date}"
        if storage.exists(spark, partition_path):
            continue
        table = run_daily(spark, runs[run_date], raw_root, target, **options).table
        counts = count_by(
            table, table["COMMUNITY"].alias("community"), name="published_rows"
        )
        create_folder_atomically(spark, partition_path, counts.write.parquet)
    reader = spark.read.schema("run_date date, community string, published_rows bigint")
    return reader.parquet(run_log_path).select(
        "run_date", "community", "published_rows"
    )


def ingest_and_publish(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest each extract's latest successful download to `folder/raw`; publish `folder/table`."""
    folder = folder or new_output_path(spark, "daily")
    extracts = DownloadLog.load(spark, data_dir).latest().serve()
    return run_daily(
        spark, extracts, f"{folder}/raw", f"{folder}/table", lineSep="\n"
    ).table


def republish_after_each_run(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Replay and publish every daily run; return the published row counts per run and community."""
    folder = folder or new_output_path(spark, "daily")
    runs = DownloadLog.load(spark, data_dir).serve_by_day()
    return catch_up(
        spark,
        runs,
        f"{folder}/raw",
        f"{folder}/table",
        f"{folder}/ledger",
        lineSep="\n",
    )

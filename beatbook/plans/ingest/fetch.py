"""Daily ingestion: copy every extract from its URL into the raw zone."""

import logging
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from beatbook.operators.skew import join_lookup
from beatbook.plans.ingest.gate import validate_replacement
from beatbook.schemas import INCIDENT_FIELDS, INCIDENTS
from beatbook.sinks.folders import VersionedFolder
from beatbook.sinks.raw_zone import RawZone
from beatbook.sources.downloads import DownloadLog
from beatbook.sources.urls import Extract, fetch_extracts, read_lines
from beatbook.sources.web import PAGE_LIMIT
from beatbook.workspace import new_output_path

PARALLEL_EXTRACTS = 8

_log = logging.getLogger(__name__)


def ingest(
    spark: SparkSession,
    extracts: Iterable[Extract],
    raw_root: str,
    *,
    gated: bool = False,
    page_limit: int = PAGE_LIMIT,
) -> dict[Extract, Exception]:
    """Overwrite each extract's raw copy with the lines at its URL, and return the failures.

    Each extract runs as a separate Spark job, so a failure leaves its existing copy intact and does
    not affect the others. An extract listed several times is fetched in the order listed. Content
    is validated only if `gated` is true; otherwise even an empty file replaces the copy. Paginated
    URLs are requested `page_limit` records at a time, though a page may contain fewer.
    """
    raw_zone = RawZone(spark, raw_root)
    raw_zone.create()
    extracts_by_folder: dict[VersionedFolder, list[Extract]] = {}
    for extract in extracts:
        extracts_by_folder.setdefault(
            raw_zone.extract(extract.dataset, extract.source_id), []
        ).append(extract)
    failures = {}

    def fetch_to_staging(
        extract: Extract, current_path: str, staging_path: str
    ) -> None:
        _copy_lines(read_lines(spark, extract.url, page_limit), staging_path)
        if gated:
            validate_replacement(spark, extract.dataset, staging_path, current_path)

    def refresh(folder: VersionedFolder) -> None:
        for extract in extracts_by_folder[folder]:
            try:
                folder.replace(partial(fetch_to_staging, extract, folder.path))
            except Exception as error:
                _log.warning(
                    "could not ingest %s: %s",
                    extract.url,
                    str(error).partition("\n")[0],
                )
                failures[extract] = error

    with ThreadPoolExecutor(PARALLEL_EXTRACTS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(refresh), folder)
            for folder in extracts_by_folder
        ]
    for future in futures:
        future.result()
    return failures


def _copy_lines(lines: DataFrame, path: str) -> None:
    """Write lines without a shuffle. Partitioning by `piece` keeps them ordered by file path."""
    lines = lines.sortWithinPartitions("piece", "line_no")
    lines.select("piece", "line_text").write.partitionBy("piece").text(path)


def _replay_daily_downloads(
    spark: SparkSession, log: DownloadLog, raw_root: str, *, gated: bool
) -> DataFrame:
    raw_zone = RawZone(spark, raw_root)
    raw_zone.create()
    for extracts in log.serve_by_day().values():
        ingest(spark, extracts, raw_root, gated=gated)
    return raw_zone.lines()


def ingest_daily_extracts(
    spark: SparkSession, data_dir: str, raw_root: str | None = None
) -> DataFrame:
    """Replay the download log day by day into a raw zone, and return the resulting lines."""
    log = DownloadLog.load(spark, data_dir)
    return _replay_daily_downloads(
        spark, log, raw_root or new_output_path(spark, "raw"), gated=False
    )


def ingest_gated_extracts(
    spark: SparkSession, data_dir: str, raw_root: str | None = None
) -> DataFrame:
    """Replay the daily ingestion, rejecting empty, truncated or malformed downloads."""
    log = DownloadLog.load(spark, data_dir)
    return _replay_daily_downloads(
        spark, log, raw_root or new_output_path(spark, "raw"), gated=True
    )


def fetch_extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the numbered text records of every successful incident download from its URL."""
    log = DownloadLog.load(spark, data_dir).of(INCIDENTS).succeeded()
    urls = {extract.download_id: extract.url for extract in log.serve()}
    records = fetch_extracts(spark, urls, key="download_id")
    sources = log.downloads.select("download_id", "source_id")
    return join_lookup(records, sources, ["download_id"]).select(
        "download_id", "source_id", "row_no", *INCIDENT_FIELDS
    )


def fetch_latest_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the numbered text records from the latest download of each incident extract."""
    log = DownloadLog.load(spark, data_dir).of(INCIDENTS).latest()
    urls = {extract.source_id: extract.url for extract in log.serve()}
    return fetch_extracts(spark, urls)

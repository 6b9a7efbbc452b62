"""The download log, which records every attempt to fetch an extract and the lines it returned.

Serving the log as files allows ingestion to be replayed, to rebuild a raw zone or test a change.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import col, lit, max_by, struct, to_date

from beatbook import storage
from beatbook.operators.skew import join_lookup
from beatbook.schemas import AREAS, DATASETS, INCIDENTS
from beatbook.sources.tables import load_tables
from beatbook.sources.urls import Extract
from beatbook.workspace import new_scratch_path

EXTRACT_KEY = ("dataset", "source_id")
_MAX_SERVED_DOWNLOADS = 100_000


def download_order_window() -> WindowSpec:
    """Return a window over each extract's downloads, ordered oldest first."""
    return Window.partitionBy(*EXTRACT_KEY).orderBy("started_at", "download_id")


@dataclass(frozen=True)
class ServedDownload(Extract):
    download_id: int
    run_date: date


@dataclass(frozen=True)
class DownloadLog:
    """Download attempts, one per row, and the lines of both datasets, tagged with `dataset`."""

    downloads: DataFrame
    lines: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "DownloadLog":
        downloads, incident_lines, area_lines = load_tables(
            spark, data_dir, "downloads", "incident_lines", "area_lines"
        )
        lines = incident_lines.withColumn("dataset", lit(INCIDENTS)).union(
            area_lines.withColumn("dataset", lit(AREAS))
        )
        return cls(downloads, lines)

    def _where(self, condition: Column | str) -> "DownloadLog":
        return replace(self, downloads=self.downloads.filter(condition))

    def of(self, dataset: str) -> "DownloadLog":
        """Filter the log to one dataset."""
        dataset_filter = col("dataset") == dataset
        return DownloadLog(
            self.downloads.filter(dataset_filter), self.lines.filter(dataset_filter)
        )

    def succeeded(self) -> "DownloadLog":
        return self._where("succeeded")

    def latest(self) -> "DownloadLog":
        """Filter the log to the latest successful download of each extract."""
        latest_row = max_by(struct("*"), struct("started_at", "download_id")).alias(
            "last"
        )
        latest_downloads = (
            self.succeeded()
            .downloads.groupBy(*EXTRACT_KEY)
            .agg(latest_row)
            .select("last.*")
        )
        return replace(self, downloads=latest_downloads)

    def delivered_lines(self, *columns: str) -> DataFrame:
        """Return the lines of this log's downloads, joined with the given download `columns`."""
        join_keys = ["dataset", "download_id"]
        return join_lookup(
            self.lines, self.downloads.select(*join_keys, *columns), join_keys
        )

    def write_files(self) -> str:
        """Write ordered lines to a scratch folder partitioned by `download_id`; return its path."""
        folder = new_scratch_path(self.lines.sparkSession, "downloads")
        (
            self.delivered_lines()
            .repartitionByRange("download_id", "line_id")
            .sortWithinPartitions("download_id", "line_id")
            .select("download_id", "line_text")
            .write.partitionBy("download_id")
            .text(folder)
        )
        return folder

    def _served(self, folder: str) -> Iterator[ServedDownload]:
        attempts = self.downloads.take(_MAX_SERVED_DOWNLOADS + 1)
        if len(attempts) > _MAX_SERVED_DOWNLOADS:
            raise ValueError(
                f"one run cannot fetch more than {_MAX_SERVED_DOWNLOADS:,} downloads"
            )
        for row in sorted(attempts, key=lambda row: (row.started_at, row.download_id)):
            url = f"{folder}/download_id={row.download_id}"
            if row.succeeded:
                storage.make_folder(self.downloads.sparkSession, url)
            run_date = row.started_at.date()
            yield ServedDownload(
                row.dataset, row.source_id, url, row.download_id, run_date
            )

    def serve(self) -> list[ServedDownload]:
        """Return downloads with URLs, oldest first. Failed downloads point to nonexistent paths."""
        filtered_log = self._where(col("dataset").isin(*DATASETS))
        return list(filtered_log._served(filtered_log.succeeded().write_files()))

    def serve_by_day(self) -> dict[date, Iterator[ServedDownload]]:
        """Return the same downloads as `serve`, grouped into daily runs in date order.

        Each day's downloads are collected lazily, so there is no limit on the total log size.
        """
        filtered_log = self._where(col("dataset").isin(*DATASETS))
        start_date = to_date("started_at")
        folder = filtered_log.succeeded().write_files()
        run_dates = sorted(
            run_date
            for (run_date,) in filtered_log.downloads.select(start_date)
            .distinct()
            .collect()
        )
        return {
            run_date: filtered_log._where(start_date == run_date)._served(folder)
            for run_date in run_dates
        }

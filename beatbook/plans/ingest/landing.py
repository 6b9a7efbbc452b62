"""Write records to the raw zone and scan raw files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, greatest, lit

from beatbook.operators.cap import ROW_CAP, cap_rows_per_source
from beatbook.operators.enrich import rename_columns
from beatbook.schemas import AREAS, INCIDENTS
from beatbook.sinks.raw_zone import RawZone, land_raw_zone, refresh_raw_zone
from beatbook.sources.csv_files import scan_areas, scan_incidents, union_extracts
from beatbook.sources.downloads import DownloadLog
from beatbook.sources.tables import load
from beatbook.sources.urls import fetch_extracts
from beatbook.workspace import new_output_path

PREVIEW_ROW_LIMIT = 100


def land_incidents(
    spark: SparkSession, data_dir: str, raw_root: str | None = None
) -> DataFrame:
    """Write the incident records as CSV, one directory per extract, and read them back."""
    raw_root = raw_root or new_output_path(spark, "raw")
    land_raw_zone(load(spark, data_dir, "incidents"), raw_root, INCIDENTS)
    return RawZone(spark, raw_root).records(INCIDENTS)


def refresh_landed_incidents(
    spark: SparkSession, data_dir: str, raw_root: str | None = None
) -> DataFrame:
    """Land the incident records, then refresh each extract from its latest successful download.

    An extract with no successful download keeps its records. An empty download clears them.
    """
    raw_root = raw_root or new_output_path(spark, "raw")
    land_raw_zone(load(spark, data_dir, "incidents"), raw_root, INCIDENTS)
    log = DownloadLog.load(spark, data_dir).of(INCIDENTS).latest()
    urls = {download.source_id: download.url for download in log.serve()}
    refresh_raw_zone(fetch_extracts(spark, urls), raw_root, INCIDENTS, fetched=urls)
    return RawZone(spark, raw_root).records(INCIDENTS)


def scan_latest_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all lines of each extract's latest incident file, using the 30 source column names."""
    directory = DownloadLog.load(spark, data_dir).of(INCIDENTS).latest().write_files()
    return scan_incidents(spark, directory, lineSep="\n")


def scan_incident_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all lines of each extract's latest incident file, using the warehouse column names."""
    return rename_columns(scan_latest_incidents(spark, data_dir))


def scan_area_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all lines of every downloaded area file, as if old files were never cleaned up."""
    directory = DownloadLog.load(spark, data_dir).of(AREAS).succeeded().write_files()
    return scan_areas(spark, directory, lineSep="\n")


def union_incident_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all successful incident downloads without deduplicating records across them."""
    log = DownloadLog.load(spark, data_dir).of(INCIDENTS).succeeded()
    paths = [download.url for download in log.serve()]
    return rename_columns(union_extracts(spark, paths, lineSep="\n"))


def apply_row_limits(incidents: DataFrame, limits: tuple[int, ...]) -> DataFrame:
    """For each limit, return the retained rows and the number dropped from their extract."""
    limit = col("row_cap")
    return (
        cap_rows_per_source(
            incidents.select("row_no", "source_id", "id"), n=max(limits)
        )
        .withColumn("row_cap", explode(lit(list(limits))))
        .filter(col("place") <= limit)
        .withColumn("rows_cut", greatest(col("source_rows") - limit, lit(0)))
        .select("row_cap", "row_no", "source_id", "id", "place", "rows_cut")
    )


def limit_rows_per_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the source row limit and the 100-row preview limit to each extract."""
    return apply_row_limits(
        load(spark, data_dir, "incidents"), (ROW_CAP, PREVIEW_ROW_LIMIT)
    )

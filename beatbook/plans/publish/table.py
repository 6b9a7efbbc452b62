"""The main job: transform the raw zone into the nine-column table that analysts query."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from beatbook.functions.times import TIME_PATTERN
from beatbook.operators.enrich import as_file_layout, enrich_incidents
from beatbook.schemas import AREAS, INCIDENTS, PUBLISHED_COLUMNS, build_string_schema
from beatbook.sinks.raw_zone import LOSSLESS_READ_OPTIONS, RawZone, land_raw_zone
from beatbook.sinks.single_file import read_single_file, write_single_file
from beatbook.sinks.tables import read_table, write_and_read_back, write_overwrite
from beatbook.sources.csv_files import scan_areas, scan_incidents
from beatbook.sources.tables import load_tables
from beatbook.workspace import new_output_path


def enrich_raw_zone(
    spark: SparkSession,
    raw_root: str,
    time_pattern: str = TIME_PATTERN,
    whole_records: bool = False,
    **csv_options: str | bool,
) -> DataFrame:
    """Read all files in the raw zone and return the enriched rows to publish.

    By default each line is one record. If quoted values contain line breaks, set `whole_records`,
    which supports standard CSV only. Files written by `land_raw_zone` never end mid-record, so
    for those, passing `LOSSLESS_READ_OPTIONS` as `csv_options` is equivalent and faster.
    """
    zone = RawZone(spark, raw_root)
    zone.settle()
    if not whole_records:
        incidents = scan_incidents(spark, zone.folder(INCIDENTS), **csv_options)
        areas = scan_areas(spark, zone.folder(AREAS), **csv_options)
    elif csv_options:
        raise ValueError(
            f"whole records are read without CSV options: {sorted(csv_options)}"
        )
    else:
        incidents = zone.whole_records(INCIDENTS)
        areas = zone.whole_records(AREAS)
    return enrich_incidents(incidents, areas, time_pattern=time_pattern)


def publish(
    spark: SparkSession,
    raw_root: str,
    target: str,
    write_options: Mapping[str, str] | None = None,
    **read_options: str | bool,
) -> DataFrame:
    """Overwrite `target` with the output of `enrich_raw_zone` and return the written table.

    Writes Parquet unless `write_options` specifies another `format`, such as a warehouse connector.
    """
    write_options = write_options or {}
    write_overwrite(
        enrich_raw_zone(spark, raw_root, **read_options), target, **write_options
    )
    return read_table(
        spark, target, build_string_schema(PUBLISHED_COLUMNS), **write_options
    )


def publish_incident_table(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Land the stored incidents and areas as CSV in a new raw zone, and publish from the files."""
    incidents, areas = load_tables(spark, data_dir, "incidents", "areas")
    folder = new_output_path(spark, "publish")
    raw_root = f"{folder}/raw"
    land_raw_zone(incidents, raw_root, INCIDENTS)
    land_raw_zone(areas.withColumn("source_id", lit(0)), raw_root, AREAS)
    return publish(
        spark, raw_root, target or f"{folder}/table", **LOSSLESS_READ_OPTIONS
    )


def enrich_stored_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows to publish from the stored incidents and areas, without writing anything."""
    incidents, areas = load_tables(spark, data_dir, "incidents", "areas")
    return enrich_incidents(
        as_file_layout(incidents, INCIDENTS), as_file_layout(areas, AREAS)
    )


def publish_stored_incidents(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the published table directly from the stored tables, bypassing the raw zone."""
    return write_and_read_back(
        enrich_stored_incidents(spark, data_dir), target, "publish"
    )


def export_single_file(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the published rows as one CSV file, for consumers that cannot read a directory."""
    target = target or f"{new_output_path(spark, 'export')}/file"
    file_path = write_single_file(enrich_stored_incidents(spark, data_dir), target)
    return read_single_file(spark, file_path, PUBLISHED_COLUMNS)

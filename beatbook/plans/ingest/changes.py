"""Change detection between consecutive full snapshots of an extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    lag,
    lit,
    replace,
    substring_index,
    when,
    zeroifnull,
)

from beatbook.functions.csv_text import parse_record
from beatbook.functions.numbers import coerce_join_key
from beatbook.functions.text import fingerprint
from beatbook.operators.rows import count_by, select_non_null
from beatbook.operators.skew import join_lookup
from beatbook.schemas import AREAS, FILE_SCHEMAS, INCIDENTS
from beatbook.sources.downloads import DownloadLog, download_order_window
from beatbook.sources.tables import load

_COMPARISON_KEYS = ("download_id", "source_id", "previous_download_id")


def compare_snapshots(
    entries: DataFrame, downloads: DataFrame, key_col: str, value_col: str
) -> DataFrame:
    """Return the keys whose set of values differs between a download and the previous one.

    `entries` must contain `download_id`, `key_col` and `value_col`. The result has both download
    ids, the key and a `change_kind` of 'added', 'removed' or 'changed'. The sets are compared using
    two aggregations, so a key's values are never collected in a single task.
    """
    download_pairs = downloads.withColumn(
        "previous_download_id", lag("download_id").over(download_order_window())
    ).dropna(subset=["previous_download_id"])
    sides = download_pairs.select(
        *_COMPARISON_KEYS,
        explode(array("download_id", "previous_download_id")).alias("side")
    )
    is_current_side = col("side") == col("download_id")
    in_current = col("now")
    in_previous = col("before")
    change_kind = (
        when(~in_previous, "added").when(~in_current, "removed").otherwise("changed")
    )
    return (
        join_lookup(entries.withColumnRenamed("download_id", "side"), sides, ["side"])
        .groupBy(*_COMPARISON_KEYS, key_col, value_col)
        .agg(
            bool_or(is_current_side).alias("now"),
            bool_or(~is_current_side).alias("before"),
        )
        .groupBy(*_COMPARISON_KEYS, key_col)
        .agg(
            bool_or(in_current != in_previous).alias("differs"),
            bool_or(in_current).alias("now"),
            bool_or(in_previous).alias("before"),
        )
        .filter("differs")
        .select(*_COMPARISON_KEYS, key_col, change_kind.alias("change_kind"))
    )


def diff_incident_downloads(log: DownloadLog) -> DataFrame:
    """Return the ids whose lines differ between consecutive incident downloads."""
    log = log.of(INCIDENTS).succeeded()
    first_field = replace(substring_index("line_text", ",", 1), lit('"'))
    entries = log.lines.select(
        "download_id", first_field.alias("id"), fingerprint("line_text").alias("line")
    ).filter(col("id").rlike(r"^\d+\z"))
    return compare_snapshots(entries, log.downloads, "id", "line").select(
        "download_id", "id", "source_id", "previous_download_id", "change_kind"
    )


def diff_extract_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed of added, removed and changed incident ids from daily full snapshots."""
    return diff_incident_downloads(DownloadLog.load(spark, data_dir))


def diff_area_downloads(log: DownloadLog, incidents: DataFrame) -> DataFrame:
    """Return the area numbers that differ between consecutive downloads, with incident counts."""
    log = log.of(AREAS).succeeded()
    area = parse_record("line_text", FILE_SCHEMAS[AREAS].names)
    entries = select_non_null(
        log.lines.select("download_id", area.alias("area")),
        "download_id",
        "area.COMMUNITY",
        area_number=coerce_join_key("area.AREA_NUMBA"),
    )
    incident_counts = count_by(incidents, col("community_area").alias("area_number"))
    return (
        compare_snapshots(entries, log.downloads, "area_number", "COMMUNITY")
        .replace("changed", "renamed", subset=["change_kind"])
        .join(incident_counts, "area_number", "left")
        .select(
            "download_id",
            "area_number",
            "change_kind",
            zeroifnull("incidents").alias("incident_rows"),
        )
    )


def report_area_refresh_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the areas each new area file adds, removes or renames, and the incidents affected."""
    return diff_area_downloads(
        DownloadLog.load(spark, data_dir), load(spark, data_dir, "incidents")
    )

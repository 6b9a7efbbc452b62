"""Detect probable duplicate incidents reported under different ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from beatbook.functions.text import clean_label
from beatbook.functions.times import HOUR, epoch_seconds
from beatbook.operators.running import (
    integer_range_buckets,
    running,
    time_range_buckets,
    with_hot_key_range_buckets,
)
from beatbook.operators.skew import sample_rows
from beatbook.operators.versions import first_reports
from beatbook.sources.tables import load

_MATCH_KEYS = ["block", "iucr"]


def find_duplicate_reports(
    incidents: DataFrame, max_gap_seconds: int = HOUR
) -> DataFrame:
    """Return first reports at most `max_gap_seconds` after one with the same block and offense."""
    parsed_columns = {"block": clean_label("block"), "time": epoch_seconds("date_text")}
    reports = first_reports(
        incidents.withColumns(parsed_columns), *_MATCH_KEYS, "time", "case_number"
    )
    bucket_levels = [
        *time_range_buckets("time"),
        col("time"),
        *integer_range_buckets("row_no"),
    ]
    reports, buckets = with_hot_key_range_buckets(
        reports.dropna(subset=[*_MATCH_KEYS, "time"]),
        sample_rows(incidents).withColumns(parsed_columns),
        _MATCH_KEYS,
        bucket_levels,
    )
    report = struct("row_no", "id", "case_number", "time")
    same_case = col("case_number") == col("earlier.case_number")
    return (
        running(
            reports,
            _MATCH_KEYS,
            buckets,
            ["time", "row_no"],
            previous={"earlier": report},
        )
        .select(
            "row_no",
            "id",
            col("earlier.row_no").alias("earlier_row_no"),
            col("earlier.id").alias("earlier_id"),
            (col("time") - col("earlier.time")).alias("gap_seconds"),
            same_case.eqNullSafe(True).alias("same_case"),
        )
        .filter(col("gap_seconds") <= max_gap_seconds)
    )


def probable_double_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports that follow another with the same block and offense code within an hour."""
    return find_duplicate_reports(load(spark, data_dir, "incidents"))

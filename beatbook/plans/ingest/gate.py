"""Data quality checks that a download must pass before it replaces the current copy.

A successful transfer can still deliver an error page, a header-only file or a truncated file.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, count, lit, min_by, struct, when

from beatbook import storage
from beatbook.schemas import HEADERS
from beatbook.sources.urls import read_lines

ACCEPTED = "ok"


class RejectedDownloadError(Exception):
    """Raised when a download fails validation. The message is the validation status."""


def content_validation_status(baseline_count: Column) -> Column:
    """Return the first failed check on `line_count` and `has_header`, or `ACCEPTED` if all pass."""
    line_count = col("line_count")
    return (
        when(line_count == 0, "empty")
        .when(~col("has_header"), "wrong_header")
        .when(line_count == 1, "header_only")
        .when(2 * line_count < baseline_count, "shrunk")
        .otherwise(ACCEPTED)
    )


def validate_replacement(
    spark: SparkSession, dataset: str, staging_path: str, current_path: str
) -> None:
    """Raise `RejectedDownloadError` unless `staging_path` can safely replace `current_path`."""
    baseline_count = (
        read_lines(spark, current_path).count()
        if storage.exists(spark, current_path)
        else 0
    )
    line_position = struct("piece", "line_no")
    has_header = min_by(col("line_text") == HEADERS[dataset], line_position)
    (status,) = (
        read_lines(spark, staging_path)
        .agg(count("*").alias("line_count"), has_header.alias("has_header"))
        .select(content_validation_status(lit(baseline_count)))
        .first()
    )
    if status != ACCEPTED:
        raise RejectedDownloadError(status)

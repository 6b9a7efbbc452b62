"""Handle schema drift and malformed lines in downloaded files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    get,
    lit,
    lower,
    min_by,
    regexp_replace,
    struct,
    transform,
    trim,
    when,
)

from beatbook.functions.csv_text import (
    count_char,
    field_by_parity,
    field_count_by_parity,
    parse_field_values,
    split_fields,
)
from beatbook.functions.numbers import strict_int
from beatbook.functions.times import parse_either_timestamp
from beatbook.operators.rows import select_non_null
from beatbook.operators.skew import join_lookup
from beatbook.schemas import INCIDENT_FIELDS, INCIDENTS
from beatbook.sinks.tables import write_and_read_back
from beatbook.sources.downloads import DownloadLog
from beatbook.sources.tables import load
from beatbook.workspace import materialize

# Maps each output column to its source header name.
COLUMN_HEADERS = {
    "id": "ID",
    "date_text": "Date",
    "primary_type": "Primary Type",
    "description": "Description",
    "community_area": "Community Area",
    "zip_codes": "Zip Codes",
}


def _normalize_header_name(name: Column) -> Column:
    return lower(regexp_replace(name, "[^A-Za-z0-9]", ""))


def map_columns_by_header(
    lines: DataFrame, columns: dict[str, str] = COLUMN_HEADERS
) -> DataFrame:
    """Return `line_id`, `download_id` and the string `columns`, located by each download's header.

    The header is the first line. Matching ignores case and non-alphanumeric characters. Columns
    missing from a file are null.
    """
    header_names = transform(split_fields("header"), _normalize_header_name)
    positions = (
        array_position(header_names, _normalize_header_name(lit(name)))
        for name in columns.values()
    )
    headers = (
        lines.groupBy("download_id")
        .agg(
            F.min("line_id").alias("header_id"),
            min_by("line_text", "line_id").alias("header"),
        )
        .select(
            "download_id",
            "header_id",
            array(*positions).cast("array<int>").alias("places"),
        )
    )
    headers = materialize(headers, "headers")
    values = (
        get("fields", col("places")[index] - 1).alias(name)
        for index, name in enumerate(columns)
    )
    records = join_lookup(lines, headers, ["download_id"]).filter("line_id > header_id")
    parsed = records.withColumn("fields", parse_field_values("line_text"))
    return select_non_null(
        parsed, "line_id", "download_id", record=struct(*values)
    ).select("line_id", "download_id", "record.*")


def read_extracts_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read core fields of all downloaded records, handling reordered columns and ISO timestamps."""
    lines = (
        DownloadLog.load(spark, data_dir).of(INCIDENTS).succeeded().delivered_lines()
    )
    return (
        map_columns_by_header(lines)
        .filter(col("id").rlike(r"^\d+\z"))
        .select(
            "line_id",
            "download_id",
            "id",
            parse_either_timestamp("date_text").alias("occurred_at"),
            "primary_type",
            "description",
            strict_int("community_area").alias("community_area"),
            "zip_codes",
        )
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add each line's `field_count` and first rejection `reason`, which is null for valid lines."""
    expected_count = len(INCIDENT_FIELDS)
    area = field_by_parity("line_text", INCIDENT_FIELDS.index("community_area") + 1)
    field_count = col("field_count")
    reason = (
        when(trim("line_text") == "", "blank")
        .when(lower(field_by_parity("line_text", 1)) == "id", "header")
        .when(count_char('"', "line_text") % 2 == 1, "open_quote")
        .when(field_count < expected_count, "too_few_fields")
        .when(field_count > expected_count, "too_many_fields")
        .when((col("area") != "") & strict_int("area").isNull(), "bad_area")
    )
    parsed = lines.withColumns(
        {"field_count": field_count_by_parity("line_text"), "area": area}
    )
    return parsed.select(
        "line_id", "download_id", reason.alias("reason"), "field_count", "line_text"
    )


def quarantine_malformed_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all incident lines partitioned by validation status and return the quarantined ones.

    The `status=clean` and `status=quarantined` partitions of `target` are written in a single pass,
    so every line ends up in exactly one of them.
    """
    status = when(col("reason").isNull(), "clean").otherwise("quarantined")
    validated = validate_lines(load(spark, data_dir, "incident_lines")).withColumn(
        "status", status
    )
    stored = write_and_read_back(
        validated, target, "checked-lines", partition_by=["status"]
    )
    return stored.filter(col("status") == "quarantined").drop("status")

"""Audits of the incidents that the area join drops or duplicates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, equal_null, when, zeroifnull

from beatbook.functions.csv_text import parse_record
from beatbook.functions.numbers import coerce_join_key, strict_int
from beatbook.functions.text import null_if_empty
from beatbook.functions.times import parse_date
from beatbook.operators.enrich import numbered_areas
from beatbook.operators.rows import count_by
from beatbook.operators.skew import join_lookup
from beatbook.schemas import INCIDENT_FIELDS, INCIDENTS
from beatbook.sinks.tables import write_and_read_back
from beatbook.sources.downloads import DownloadLog
from beatbook.sources.tables import load, load_tables


def _compute_join_fan_out(areas: DataFrame) -> DataFrame:
    """Return the number of rows the join produces per incident for each `community_area`."""
    return count_by(numbered_areas(areas), "community_area", name="fan_out")


def build_area_key_audit(incidents: DataFrame, areas: DataFrame) -> DataFrame:
    """Return one row per raw area key, with its parsed join key and matching row counts."""
    raw_key_counts = (
        areas.withColumn("community_area", coerce_join_key("area_numba"))
        .groupBy("area_numba", "community_area")
        .agg(
            count("*").alias("area_rows"),
            count_if(~equal_null("area_num_1", "community_area")).alias(
                "disagreeing_rows"
            ),
        )
    )
    return (
        raw_key_counts.join(_compute_join_fan_out(areas), "community_area", "left")
        .join(count_by(incidents, "community_area"), "community_area", "left")
        .select(
            "area_numba",
            col("community_area").alias("area_number"),
            "area_rows",
            zeroifnull("fan_out").alias("fan_out"),
            zeroifnull("incidents").alias("incident_rows"),
            "disagreeing_rows",
        )
    )


def audit_area_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each raw area key is parsed, and where the join drops or duplicates incidents."""
    return build_area_key_audit(*load_tables(spark, data_dir, "incidents", "areas"))


def build_incident_key_audit(lines: DataFrame, areas: DataFrame) -> DataFrame:
    """Return one row per raw area key in the incident lines, with its parsed value and `outcome`.

    The scan parses incident keys more strictly than the join parses area keys. So besides
    'matched' and 'lost', a key can be 'recoverable': currently dropped, but a match once coerced.
    """
    raw_key = parse_record("line_text", INCIDENT_FIELDS)["community_area"]
    outcome = (
        when(col("fan_out").isNull(), "lost")
        .when(strict_int("key_text").isNull(), "recoverable")
        .otherwise("matched")
    )
    return (
        count_by(lines, raw_key.alias("key_text"), name="line_count")
        .withColumn("area_number", coerce_join_key("key_text"))
        .join(
            _compute_join_fan_out(areas).toDF("area_number", "fan_out"),
            "area_number",
            "left",
        )
        .select("key_text", "area_number", "line_count", outcome.alias("outcome"))
    )


def audit_incident_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw area keys in the downloaded incident lines, and which cause dropped rows."""
    lines = (
        DownloadLog.load(spark, data_dir).of(INCIDENTS).succeeded().delivered_lines()
    )
    return build_incident_key_audit(lines, load(spark, data_dir, "areas"))


def find_unmatched_incidents(incidents: DataFrame, areas: DataFrame) -> DataFrame:
    """Return the records that match no area, with all their columns and a `reason`."""
    reason = when(col("community_area").isNull(), "null_key").otherwise("unknown_area")
    unmatched = join_lookup(
        incidents, numbered_areas(areas), ["community_area"], "left_anti"
    )
    return unmatched.select(*incidents.columns, reason.alias("reason"))


def quarantine_unjoined_rows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine the records that the area join silently drops; return their keys and reasons."""
    unmatched = find_unmatched_incidents(
        *load_tables(spark, data_dir, "incidents", "areas")
    )
    return write_and_read_back(unmatched, target, "unjoined").select(
        "row_no", "source_id", "id", "case_number", "community_area", "reason"
    )


def reconcile_published_counts(incidents: DataFrame, areas: DataFrame) -> DataFrame:
    """Reconcile each extract's input row count with its dropped, matched and published counts."""
    no_location = (
        null_if_empty("latitude").isNull() | null_if_empty("longitude").isNull()
    )
    area_counts = incidents.groupBy("source_id", "community_area").agg(
        count("*").alias("rows"),
        count_if(parse_date("date_text").isNull()).alias("no_date"),
        count_if(no_location).alias("no_location"),
    )
    has_key = col("community_area").isNotNull()
    fan_out = zeroifnull("fan_out")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    return (
        area_counts.join(_compute_join_fan_out(areas), "community_area", "left")
        .groupBy("source_id")
        .agg(
            F.sum("rows").alias("input_rows"),
            count_rows_where(~has_key).alias("null_key_rows"),
            count_rows_where(has_key & (fan_out == 0)).alias("unmatched_rows"),
            count_rows_where(fan_out > 0).alias("matched_rows"),
            F.sum(fan_out * col("rows")).alias("published_rows"),
            F.sum(fan_out * col("no_date")).alias("null_date_rows"),
            F.sum(fan_out * col("no_location")).alias("no_location_rows"),
        )
    )


def reconcile_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account for every publish input row as dropped, matched, duplicated or incomplete."""
    return reconcile_published_counts(
        *load_tables(spark, data_dir, "incidents", "areas")
    )

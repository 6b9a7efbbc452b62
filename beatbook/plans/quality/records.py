"""Column profiling and rule-based validation of the incident records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, length, lit, trim, when

from beatbook.functions.places import has_point
from beatbook.functions.text import null_if_empty, parse_flag
from beatbook.functions.times import epoch_seconds, year_text
from beatbook.operators.rows import most_frequent, count_by
from beatbook.operators.skew import salted_join
from beatbook.operators.versions import find_duplicate_keys
from beatbook.schemas import INCIDENT_FIELDS
from beatbook.sinks.tables import write_and_read_back
from beatbook.sources.tables import load


def profile_columns(
    incidents: DataFrame, columns: Sequence[str] = INCIDENT_FIELDS
) -> DataFrame:
    """Compute exact statistics per extract and column from a single value-count aggregation."""
    stack_args = ", ".join(
        f"{index}, string(`{name}`)" for index, name in enumerate(columns)
    )
    stack_expr = f"stack({len(columns)}, {stack_args}) AS (column_no, value)"
    unpivoted = incidents.selectExpr("source_id", stack_expr)
    value, row_count = col("value"), col("rows")
    statistics = {
        "total_rows": F.sum(row_count),
        "null_rows": F.sum(when(value.isNull(), row_count).otherwise(0)),
        "blank_rows": F.sum(when(trim(value) == "", row_count).otherwise(0)),
        "distinct_values": count(value),
        "max_length": F.max(length(value)),
        "top_value": most_frequent(value, row_count),
        "top_rows": F.max(when(value.isNotNull(), row_count).otherwise(0)),
    }
    column_name = lit(list(columns))[col("column_no")].alias("column_name")
    return (
        count_by(unpivoted, "column_no", "source_id", "value", name="rows")
        .groupBy("column_no", "source_id")
        .agg(*(statistic.alias(name) for name, statistic in statistics.items()))
        .select("source_id", column_name, *statistics)
    )


def profile_incident_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the 30 fields per extract, to detect shifted or empty columns before publishing."""
    return profile_columns(load(spark, data_dir, "incidents"))


def _build_row_level_rules() -> dict[str, Column]:
    """Return the violation condition of each row-level rule, keyed by rule name."""
    occurred = col("occurred")
    same_year = col("year_text").eqNullSafe(year_text("date_text"))
    return {
        "missing_id": null_if_empty("id").isNull(),
        "bad_date": occurred.isNull(),
        "year_mismatch": occurred.isNotNull() & ~same_year,
        "updated_before_date": epoch_seconds("updated_on") < occurred,
        "bad_flag": parse_flag("arrest").isNull() | parse_flag("domestic").isNull(),
        "bad_point": ~has_point(),
    }


def rule_breaches(incidents: DataFrame) -> DataFrame:
    """Return one row per record and violated rule. Only the ids are shuffled."""
    rule_results = (
        when(violated, name) for name, violated in _build_row_level_rules().items()
    )
    row_level_violations = (
        incidents.withColumn("occurred", epoch_seconds("date_text"))
        .select("row_no", explode(array(*rule_results)).alias("rule_name"), "source_id")
        .dropna(subset=["rule_name"])
    )
    ids = incidents.filter(col("id") != "").select("row_no", "source_id", "id")
    duplicate_id_violations = (
        salted_join(ids, find_duplicate_keys(ids, "id", "first_row_no"), ["id"])
        .filter(col("row_no") > col("first_row_no"))
        .select("row_no", lit("repeated_id").alias("rule_name"), "source_id")
    )
    return row_level_violations.union(duplicate_id_violations)


def validate_incident_rules(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all violations of the basic validation rules that the permissive reader accepts."""
    return write_and_read_back(
        rule_breaches(load(spark, data_dir, "incidents")), target, "rule-breaches"
    )

"""Derive the offense code lookup table, which the source does not provide."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from beatbook.functions.text import offense_code
from beatbook.functions.times import parse_date
from beatbook.operators.rows import most_frequent, select_non_null
from beatbook.sinks.tables import write_and_read_back
from beatbook.sources.tables import load

_ATTRIBUTES = ["primary_type", "description", "fbi_code"]


def offense_codes(incidents: DataFrame) -> DataFrame:
    """Return one row per code, with its most frequent offense type, description and FBI code."""
    coded_incidents = select_non_null(
        incidents,
        *_ATTRIBUTES,
        parse_date("date_text").alias("day"),
        code=offense_code("iucr"),
    )
    value_counts = (
        coded_incidents.unpivot(["code", "day"], _ATTRIBUTES, "attribute", "value")
        .groupBy("code", "attribute", "value")
        .agg(
            count("*").alias("rows"),
            F.min("day").alias("first"),
            F.max("day").alias("last"),
        )
    )

    def when_attribute(attribute: str, column: str) -> Column:
        return when(col("attribute") == attribute, col(column))

    type_count = when(
        when_attribute("primary_type", "value").isNotNull(), col("rows")
    ).otherwise(0)
    return value_counts.groupBy("code").agg(
        *(
            most_frequent(when_attribute(name, "value"), "rows").alias(name)
            for name in _ATTRIBUTES
        ),
        F.sum(when_attribute("primary_type", "rows")).alias("incident_rows"),
        (F.sum(type_count) - F.max(type_count)).alias("conflicting_rows"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )


def offense_code_dimension(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build and write the offense code dimension, including counts of conflicting records."""
    return write_and_read_back(
        offense_codes(load(spark, data_dir, "incidents")), target, "offense-codes"
    )

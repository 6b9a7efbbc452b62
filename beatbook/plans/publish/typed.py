"""The incident table with timestamp, boolean and numeric columns instead of strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from beatbook.functions.numbers import digits_int
from beatbook.functions.places import point
from beatbook.functions.text import clean_label, parse_flag
from beatbook.functions.times import parse_either_timestamp
from beatbook.sinks.tables import write_and_read_back
from beatbook.sources.tables import load


def typed_incidents(incidents: DataFrame) -> DataFrame:
    """Return one typed row per record. Values that cannot be parsed become null."""
    parsed_columns = {
        "occurred_at": parse_either_timestamp("date_text"),
        "point": point(),
    }
    return incidents.withColumns(parsed_columns).select(
        "row_no",
        "id",
        clean_label("case_number").alias("case_number"),
        "occurred_at",
        parse_either_timestamp("updated_on").alias("updated_at"),
        year("occurred_at").alias("incident_year"),
        clean_label("primary_type").alias("primary_type"),
        parse_flag("arrest", letters=True).alias("arrest"),
        parse_flag("domestic", letters=True).alias("domestic"),
        digits_int("district").alias("district"),
        "community_area",
        "point.latitude",
        "point.longitude",
    )


def publish_typed_incident_table(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the typed rows partitioned by year, so year filters can use partition pruning."""
    typed_df = typed_incidents(load(spark, data_dir, "incidents"))
    return write_and_read_back(
        typed_df, target, "typed-incidents", partition_by=["incident_year"]
    )

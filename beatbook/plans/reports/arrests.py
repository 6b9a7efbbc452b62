"""Reports on arrest rates and the factors associated with arrests."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    floor,
    grouping_id,
    struct,
    try_divide,
)

from beatbook.functions.numbers import digits_int
from beatbook.functions.text import is_true, parse_flag
from beatbook.functions.times import epoch_seconds, hour_of_day
from beatbook.operators.rows import select_non_null, sum_columns
from beatbook.sources.tables import load

_STRATUM_KEYS = ["primary_type", "location_description"]
_ATTRIBUTES = [*_STRATUM_KEYS, "district", "day_quarter"]


def compute_standardized_rates(incidents: DataFrame) -> DataFrame:
    """Compare district arrests with those expected at citywide rates per offense and premises."""
    valid_df = select_non_null(
        incidents, *_STRATUM_KEYS, "district", arrested=parse_flag("arrest")
    )
    counts = valid_df.groupBy(*_STRATUM_KEYS, "district").agg(
        count("*").alias("incidents"), count_if("arrested").alias("arrests")
    )
    stratum_window = Window.partitionBy(*_STRATUM_KEYS)
    city_rate = F.sum("arrests").over(stratum_window) / F.sum("incidents").over(
        stratum_window
    )
    return (
        counts.withColumn("expected_arrests", col("incidents") * city_rate)
        .groupBy(digits_int("district").alias("district"))
        .agg(*sum_columns("incidents", "arrests", "expected_arrests"))
        .withColumn("arrest_ratio", try_divide("arrests", "expected_arrests"))
    )


def standardized_arrest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare arrest rates across districts using indirect standardization."""
    return compute_standardized_rates(load(spark, data_dir, "incidents"))


def find_frequent_patterns(
    incidents: DataFrame, min_rows: int = 5, support_divisor: int = 1000
) -> DataFrame:
    """Return attribute combinations matching at least `min_rows` and 1/`support_divisor` of rows.

    A null attribute is a wildcard. Four attributes have only 15 non-empty subsets, so a cube over
    the finest-grained counts finds every pattern in one scan.
    """
    day_quarter = floor(hour_of_day(epoch_seconds("date_text")) / 6).cast("int")
    base_counts = (
        incidents.withColumns(
            {"district": digits_int("district"), "day_quarter": day_quarter}
        )
        .groupBy(*_ATTRIBUTES)
        .agg(
            count("*").alias("incidents"), count_if(is_true("arrest")).alias("arrests")
        )
    )
    city_totals = base_counts.agg(struct(*sum_columns("incidents", "arrests"))).scalar()
    null_count = sum(col(name).isNull().cast("int") for name in _ATTRIBUTES)
    support = col("incidents")
    city_rate = col("city.arrests") / col("city.incidents")
    return (
        base_counts.cube(*_ATTRIBUTES)
        .agg(
            *sum_columns("incidents", "arrests"),
            bit_count(grouping_id()).alias("left_open")
        )
        .filter((null_count == col("left_open")) & (null_count < len(_ATTRIBUTES)))
        .withColumn("city", city_totals)
        .filter(
            (support >= min_rows) & (support * support_divisor >= col("city.incidents"))
        )
        .withColumn("lift", try_divide(col("arrests") / support, city_rate))
        .select(*_ATTRIBUTES, "incidents", "arrests", "lift")
    )


def frequent_incident_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent patterns of offense, premises, district and time of day, with arrest lift."""
    return find_frequent_patterns(load(spark, data_dir, "incidents"))

"""Restatements of published monthly counts caused by late reports and corrections."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    equal_null,
    lag,
    struct,
    to_date,
    trunc,
    unix_date,
)

from beatbook.functions.times import parse_date, epoch_week, week_start
from beatbook.operators.rows import sum_columns
from beatbook.operators.versions import select_versioned_rows
from beatbook.sources.tables import load_tables


def compute_restatements(incidents: DataFrame, updates: DataFrame) -> DataFrame:
    """Count the ids gained, lost and in total per arrival week, month and offense class.

    The extracts are the baseline and have a null week, which sorts first. Versions are deduplicated
    to one per id and week before any window, so the number of weeks bounds every window partition.
    """
    month = trunc(parse_date("date_text"), "month").alias("month_start")
    group = struct(month, "primary_type").alias("group")
    arrival_week = epoch_week(unix_date(to_date("received_at"))).alias("week")
    versions = select_versioned_rows(
        updates, [group, arrival_week], is_update=True
    ).unionByName(
        select_versioned_rows(incidents, [group], is_update=False),
        allowMissingColumns=True,
    )
    id_window, group_window = (
        Window.partitionBy(key).orderBy("week") for key in ("id", "group")
    )
    deltas_expr = "stack(2, group, 1, 0, former, 0, 1) AS (moved, gained, lost)"
    return (
        versions.groupBy("id", "week")
        .agg(F.max(struct("version", "group")).alias("newest"))
        .withColumn("group", F.max("newest").over(id_window)["group"])
        .withColumn("former", lag("group").over(id_window))
        .filter(~equal_null("group", "former"))
        .selectExpr("week", deltas_expr)
        .filter("moved IS NOT NULL")
        .groupBy("week", col("moved").alias("group"))
        .agg(*sum_columns("gained", "lost"))
        .withColumn("incidents", F.sum(col("gained") - col("lost")).over(group_window))
        .filter("week IS NOT NULL")
        .select(
            week_start("week").alias("week_start"),
            "group.*",
            "gained",
            "lost",
            "incidents",
        )
    )


def restate_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly counts as of each week, along with that week's changes."""
    return compute_restatements(
        *load_tables(spark, data_dir, "incidents", "incident_updates")
    )

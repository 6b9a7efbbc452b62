"""Incident change history, which a daily overwrite does not preserve."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    equal_null,
    lit,
    max_by,
    min_by,
    struct,
)

from beatbook.functions.text import normalize_label, is_true
from beatbook.functions.times import timestamp_from_epoch
from beatbook.operators.rows import select_non_null
from beatbook.operators.running import (
    running,
    time_range_buckets,
    with_hot_key_range_buckets,
)
from beatbook.operators.skew import sample_rows
from beatbook.operators.versions import union_versions
from beatbook.sinks.tables import write_and_read_back
from beatbook.sources.tables import load_tables

TRACKED_FIELDS = ["iucr", "primary_type", "arrest", "community_area"]


def version_history(incidents: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of `TRACKED_FIELDS` per id, with contiguous validity periods."""
    versions = union_versions(
        incidents, updates, [struct(*TRACKED_FIELDS).alias("state")]
    )
    updated_at = col("version.updated")
    states = (
        select_non_null(versions, "id", "state", "version", time=updated_at)
        .groupBy("id", "time")
        .agg(max_by("state", "version").alias("state"))
    )
    sample = sample_rows(versions.select("id", updated_at.alias("time")))
    states, bucket_cols = with_hot_key_range_buckets(
        states, sample, ["id"], time_range_buckets("time")
    )
    window_args = (["id"], bucket_cols, ["time"])

    changes = running(states, *window_args, previous={"former": "state"}).filter(
        ~equal_null("state", "former")
    )
    numbered = running(changes, *window_args, totals={"earlier_versions": lit(1)})
    return running(
        numbered, *window_args, previous={"next_time": "time"}, descending=True
    ).select(
        "id",
        (col("earlier_versions") + 1).cast("int").alias("version_no"),
        "state.*",
        timestamp_from_epoch("time").alias("valid_from"),
        timestamp_from_epoch("next_time").alias("valid_to"),
        col("next_time").isNull().alias("is_current"),
    )


def build_incident_version_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each incident's offense, arrest and area history, with validity periods."""
    history = version_history(
        *load_tables(spark, data_dir, "incidents", "incident_updates")
    )
    return write_and_read_back(history, target, "version-history")


def count_reclassifications(incidents: DataFrame, updates: DataFrame) -> DataFrame:
    """Count ids by first and last offense class, and how many of them gained an arrest."""
    state = struct(
        normalize_label("primary_type").alias("type"), is_true("arrest").alias("arrest")
    )
    id_count = col("incident_ids")
    return (
        union_versions(incidents, updates, [state.alias("state")])
        .groupBy("id")
        .agg(
            min_by("state", "version").alias("first"),
            max_by("state", "version").alias("last"),
        )
        .groupBy(
            col("first.type").alias("first_type"), col("last.type").alias("last_type")
        )
        .agg(
            count("*").alias("incident_ids"),
            count_if(col("last.arrest") & ~col("first.arrest")).alias("gained_arrest"),
        )
        .withColumn(
            "share", id_count / F.sum(id_count).over(Window.partitionBy("first_type"))
        )
    )


def build_reclassification_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the offense class transition matrix between incidents' first and last versions."""
    return count_reclassifications(
        *load_tables(spark, data_dir, "incidents", "incident_updates")
    )

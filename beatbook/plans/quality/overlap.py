"""Measure the overlap between extracts, since a shared record is published once per extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    flatten,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    try_divide,
    when,
)

from beatbook.functions.text import fingerprint
from beatbook.operators.rows import count_by
from beatbook.operators.skew import join_lookup
from beatbook.schemas import INCIDENT_FIELDS
from beatbook.sources.tables import load
from beatbook.workspace import materialize


def _count_overlap_patterns(incidents: DataFrame) -> DataFrame:
    """Count `ids` by their exact set of `sources` and the `equal_groups` with identical records.

    Ids are aggregated into a few patterns before extracts are compared pairwise. The sets contain
    only source ids, so they do not grow with the duplicates of an id. Most ids appear in a single
    extract and only need to be counted.
    """
    min_source = F.min("source_id")
    max_source = F.max("source_id")
    id_sources = (
        incidents.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(
            min_source.alias("source_id"), (min_source != max_source).alias("is_shared")
        )
        .withColumn("id", when(col("is_shared"), col("id")))
    )
    id_counts = materialize(
        count_by(id_sources, "id", "source_id", name="ids"), "shared-ids"
    )
    unshared = id_counts.filter(col("id").isNull()).selectExpr(
        "array(source_id) AS sources", "ids"
    )

    record_hash = fingerprint(to_json(struct(*INCIDENT_FIELDS))).alias("record")
    records = incidents.select("row_no", "source_id", "id", record_hash)
    groups = col("groups")
    shared = (
        join_lookup(records, id_counts.select("id"), ["id"], "left_semi")
        .groupBy("id", "record")
        .agg(sort_array(collect_set("source_id")).alias("holders"))
        .groupBy("id")
        .agg(sort_array(collect_set("holders")).alias("groups"))
        .groupBy(
            sort_array(array_distinct(flatten(groups))).alias("sources"),
            F.filter(groups, lambda source_ids: size(source_ids) > 1).alias(
                "equal_groups"
            ),
        )
        .agg(count("*").alias("ids"))
    )
    return shared.unionByName(unshared, allowMissingColumns=True)


def _explode_source_pairs(df: DataFrame) -> DataFrame:
    """Explode the sorted `sources` array into one row per pair of extracts."""
    later_sources = F.slice("sources", col("place") + 2, size("sources"))
    return df.select("*", posexplode("sources").alias("place", "source_a")).withColumn(
        "source_b", explode(later_sources)
    )


def build_overlap_matrix(incidents: DataFrame) -> DataFrame:
    """Count the ids each pair of extracts shares, and how many of them have identical records."""
    patterns = materialize(_count_overlap_patterns(incidents), "sharing-patterns")
    is_identical = exists(
        "equal_groups",
        lambda source_ids: array_contains(source_ids, col("source_a"))
        & array_contains(source_ids, col("source_b")),
    )
    shared_counts = (
        _explode_source_pairs(patterns)
        .groupBy("source_a", "source_b")
        .agg(
            F.sum("ids").alias("shared_ids"),
            F.sum(when(is_identical, col("ids"))).alias("identical_ids"),
        )
    )
    id_counts = (
        patterns.withColumn("source", explode("sources")).groupBy("source").sum("ids")
    )
    extracts = incidents.select("source_id").distinct()
    pairs = _explode_source_pairs(
        extracts.agg(sort_array(collect_list("source_id")).alias("sources"))
    )
    shared_ids = col("shared_ids")
    return (
        pairs.join(shared_counts, ["source_a", "source_b"], "left")
        .join(id_counts.toDF("source_a", "ids_a"), "source_a", "left")
        .join(id_counts.toDF("source_b", "ids_b"), "source_b", "left")
        .fillna(0)
        .select(
            "source_a",
            "source_b",
            "shared_ids",
            "identical_ids",
            (shared_ids - col("identical_ids")).alias("conflicting_ids"),
            try_divide(shared_ids, col("ids_a") + col("ids_b") - shared_ids).alias(
                "overlap_share"
            ),
        )
    )


def extract_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared, identical and conflicting ids for each pair of extracts."""
    return build_overlap_matrix(load(spark, data_dir, "incidents"))

"""Record linkage for cases that span shared ids and changed case numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, when

from beatbook.functions.text import normalize_label, null_if_empty
from beatbook.operators.components import connected_components, relabel
from beatbook.operators.skew import find_hot_keys, salted_join, sample_rows
from beatbook.operators.versions import find_duplicate_keys
from beatbook.sources.tables import load
from beatbook.workspace import materialize


def _find_first_rows_for_shared_keys(incidents: DataFrame) -> DataFrame:
    """For each row, find the first `row_no` of its id and of its case number (null if unshared)."""
    case_number = when(col("case_number").rlike(r"\d"), normalize_label("case_number"))
    keyed = incidents.select(
        "row_no", null_if_empty("id").alias("id"), case_number.alias("case")
    )
    result = keyed.withColumn("has_id", col("id").isNotNull())
    for key in ("id", "case"):
        duplicate_keys = find_duplicate_keys(keyed, key, f"first_of_{key}")
        hot_keys = find_hot_keys(sample_rows(keyed), [key])
        result = salted_join(result, duplicate_keys, [key], "left", hot_keys).drop(key)
    return result


def _find_connected_components(linked: DataFrame) -> DataFrame:
    """Group linked records into connected components and add each component's statistics.

    Records with the same id form one node, so only case numbers shared across ids create edges.
    """
    id_node = when(col("has_id"), coalesce("first_of_id", "row_no"))
    edges = linked.select(id_node.alias("a"), col("first_of_case").alias("b")).dropna()
    row_nodes = linked.select(
        "row_no",
        coalesce(id_node, "first_of_case").alias("group"),
        (id_node == col("row_no")).alias("brings_id"),
    )
    members = materialize(
        relabel(row_nodes, "group", connected_components(edges)), "members"
    )
    group_stats = members.groupBy("group").agg(
        F.min("row_no").alias("group_row_no"),
        count("*").alias("group_rows"),
        count_if("brings_id").alias("group_ids"),
    )
    return salted_join(members.select("row_no", "group"), group_stats, ["group"]).drop(
        "group"
    )


def compute_case_groups(incidents: DataFrame) -> DataFrame:
    """Return the first `row_no`, row count and id count of each record's connected component.

    Most records share no key with any other. These singletons skip the graph computation.
    """
    first_rows = materialize(_find_first_rows_for_shared_keys(incidents), "first-rows")
    is_singleton = coalesce("first_of_id", "first_of_case").isNull()
    singletons = first_rows.filter(is_singleton).selectExpr(
        "row_no",
        "row_no AS group_row_no",
        "1L AS group_rows",
        "bigint(has_id) AS group_ids",
    )
    return singletons.unionByName(
        _find_connected_components(first_rows.filter(~is_singleton))
    )


def link_case_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group records that are linked, directly or transitively, by an id or a case number."""
    return compute_case_groups(load(spark, data_dir, "incidents"))

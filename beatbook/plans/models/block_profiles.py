"""Cluster street blocks by offense distribution using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    map_from_arrays,
    sort_array,
    sqrt,
    struct,
)
from pyspark.sql.types import StructType

from beatbook.functions.text import clean_label, normalize_label
from beatbook.operators.ranking import rank_all
from beatbook.operators.rows import count_by, select_non_null
from beatbook.operators.skew import join_lookup
from beatbook.plans.models import warn_if_not_converged
from beatbook.sources.tables import load
from beatbook.workspace import materialize, new_scratch_path


def offense_shares(incidents: DataFrame, min_incidents: int) -> DataFrame:
    """Return the `share` of each offense `type` per `block` with at least `min_incidents`."""
    offenses = select_non_null(
        incidents, block=clean_label("block"), type=normalize_label("primary_type")
    )
    return (
        count_by(offenses, "block", "type", name="of_type")
        .withColumn("incidents", F.sum("of_type").over(Window.partitionBy("block")))
        .filter(col("incidents") >= min_incidents)
        .selectExpr("block", "incidents", "type", "of_type / incidents AS share")
    )


def _build_profile_vectors(shares: DataFrame) -> DataFrame:
    """Encode each block's shares as a sparse vector with one dimension per offense type.

    Spark has no built-in function to create one, so an equivalent struct is written to Parquet and
    read back as `VectorUDT`.
    """
    type_index = rank_all(shares.select("type").distinct(), ["type"])
    entry = struct((col("place") - 1).cast("int").alias("axis"), "share")
    vector = struct(
        lit(0).cast("byte").alias("type"),
        lit(type_index.count()).alias("size"),
        col("entries.axis").alias("indices"),
        col("entries.share").alias("values"),
    )
    scratch_path = new_scratch_path(shares.sparkSession, "profiles")
    (
        join_lookup(shares, type_index, ["type"])
        .groupBy("block")
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select("block", vector.alias("features"))
        .write.parquet(scratch_path)
    )
    schema = StructType().add("block", "string").add("features", VectorUDT())
    return shares.sparkSession.read.schema(schema).parquet(scratch_path)


def _fill_empty_clusters(
    assignments: DataFrame, sizes: list[int], num_clusters: int
) -> DataFrame:
    """Reassign one block from the largest cluster to each empty cluster, leaving at least one."""
    sizes = sizes + [0] * (num_clusters - len(sizes))
    empty_clusters = [
        cluster_no for cluster_no, size in enumerate(sizes, 1) if not size
    ][: max(sizes) - 1]
    if not empty_clusters:
        return assignments
    largest_cluster = assignments.filter(
        col("cluster_no") == sizes.index(max(sizes)) + 1
    )
    blocks_to_move = [
        row.block for row in largest_cluster.orderBy("block").take(len(empty_clusters))
    ]
    new_cluster_no = map_from_arrays(lit(blocks_to_move), lit(empty_clusters))[
        col("block")
    ]
    return assignments.withColumn("cluster_no", coalesce(new_cluster_no, "cluster_no"))


def _assign_clusters(
    shares: DataFrame, num_clusters: int, max_passes: int
) -> DataFrame:
    if shares.isEmpty():
        return shares.select("block", lit(1).alias("cluster_no"))
    profiles = _build_profile_vectors(shares)
    model = KMeans(k=num_clusters, seed=1, maxIter=max_passes, tol=1e-3).fit(profiles)
    warn_if_not_converged(model.summary.numIter < max_passes, "clustering", max_passes)
    assignments = model.transform(profiles).selectExpr(
        "block", "prediction + 1 AS cluster_no"
    )
    return _fill_empty_clusters(assignments, model.summary.clusterSizes, num_clusters)


def compute_block_clusters(
    incidents: DataFrame,
    num_clusters: int = 5,
    min_incidents: int = 5,
    max_passes: int = 100,
) -> DataFrame:
    """Return each block's 1-based `cluster_no` and its Euclidean `distance` to the centroid."""
    shares = materialize(offense_shares(incidents, min_incidents), "offense-shares")
    assignments = _assign_clusters(shares, num_clusters, max_passes)
    shares = materialize(shares.join(assignments, "block"), "clustered")

    # Each block's shares sum to 1, so a cluster's shares sum to its block count.
    cluster_window = Window.partitionBy("cluster_no")
    mean, share = col("mean"), col("share")
    centroids = (
        shares.groupBy("cluster_no", "type")
        .agg(F.sum(share).alias("total"))
        .withColumn("mean", col("total") / F.sum("total").over(cluster_window))
        .withColumn("mean_square", F.sum(mean * mean).over(cluster_window))
    )
    squared_distance = F.sum(share * (share - 2 * mean)) + F.max("mean_square")
    return (
        shares.join(centroids, ["cluster_no", "type"])
        .groupBy("block", "incidents", "cluster_no")
        .agg(sqrt(greatest(squared_distance, lit(0))).alias("distance"))
    )


def cluster_block_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group street blocks with at least five incidents into five clusters."""
    return compute_block_clusters(load(spark, data_dir, "incidents"))

"""Assign cluster IDs to near-duplicates using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from beatbook.operators.components import connected_components
from beatbook.operators.skew import salted_join


def with_component_id(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add `component_id`, the minimum `first_id` in the connected component of each `node`.

    `edges_df` holds the endpoints of each edge in columns `a` and `b`.
    """
    components_df = connected_components(edges_df)
    component_ids_df = (
        components_df.join(nodes_df.select("node", "first_id"), "node")
        .groupBy("component")
        .agg(F.min("first_id").alias("component_id"))
    )
    labeled_df = salted_join(components_df, component_ids_df, ["component"]).drop(
        "component"
    )
    return nodes_df.join(labeled_df, "node", "left").withColumn(
        "component_id", coalesce("component_id", "first_id")
    )

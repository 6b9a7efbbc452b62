"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020).

Each iteration merges every node into the neighbor with the smallest hash. This shrinks any graph,
including long chains, by a constant factor, so the number of iterations is logarithmic and each is
cheaper than the last.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from beatbook.operators.skew import salted_join
from beatbook.workspace import materialize, release_materialized

# Once at most this many edges (1.6 MB) remain, finish in memory instead of contracting further.
MAX_IN_MEMORY_EDGES = 100_000


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize(ordered.filter("a != b").distinct(), "edges")


def _choose_parents(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the lowest-ranked node among itself and its neighbors.

    The first iteration ranks by node ID instead of hash, which immediately contracts every star
    centered on its smallest node.
    """

    def priority(node_col: str) -> Column:
        rank = xxhash64(node_col, lit(iteration)) if iteration else col(node_col)
        return struct(rank.alias("rank"), col(node_col).alias("node"))

    best_endpoint = least(priority("a"), priority("b")).alias("best")
    return (
        edges.select(explode(array("a", "b")).alias("node"), best_endpoint)
        .groupBy("node")
        .agg(F.min("best")["node"].alias("component"))
    )


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component, leaving unmatched nodes unchanged."""
    labelled = salted_join(df, components.toDF(column, "_component"), [column], "left")
    return labelled.withColumn(column, coalesce("_component", column)).select(
        *df.columns
    )


def find_component_labels(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label nodes 0 to `num_nodes` - 1 with the smallest node in their component, in memory."""
    labels = np.arange(num_nodes)
    while (labels[a] != labels[b]).any():
        np.minimum.at(
            labels, np.maximum(labels[a], labels[b]), np.minimum(labels[a], labels[b])
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _label_in_memory(edges: pa.Table) -> pa.Table:
    endpoints = np.stack([edges["a"].to_numpy(), edges["b"].to_numpy()])
    nodes, node_idx = np.unique(endpoints, return_inverse=True)
    labels = find_component_labels(len(nodes), *node_idx.reshape(2, -1))
    return pa.table({"node": nodes, "component": nodes[labels]})


def connected_components(
    edges: DataFrame, max_in_memory_edges: int = MAX_IN_MEMORY_EDGES
) -> DataFrame:
    """Return `node` and `component` for the undirected edges in the bigint columns `a` and `b`.

    Each component is identified by one of its nodes. Nodes with only self-loops are omitted.
    """
    edges = _normalize_edges(edges)
    parent_mappings = []
    while edges.count() > max_in_memory_edges:
        parents = materialize(_choose_parents(edges, len(parent_mappings)), "parents")
        contracted = _normalize_edges(
            relabel(relabel(edges, "a", parents), "b", parents)
        )
        release_materialized(edges)
        edges = contracted
        parent_mappings.append(parents)

    labels = edges.groupBy().applyInArrow(
        _label_in_memory, "node bigint, component bigint"
    )
    components = materialize(labels, "components")
    release_materialized(edges)
    for parents in reversed(parent_mappings):
        expanded = materialize(relabel(parents, "component", components), "components")
        release_materialized(parents, components)
        components = expanded
    return components

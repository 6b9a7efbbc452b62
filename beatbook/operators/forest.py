"""Root resolution for a forest of parent links of any depth.

Each task first applies path compression to its own rows. Only the nodes at which paths leave a
task are then resolved across tasks, by pointer doubling, in a logarithmic number of joins.
"""

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from beatbook.operators.skew import salted_join
from beatbook.session import get_shuffle_partitions
from beatbook.workspace import materialize, release_materialized

_MAX_IN_MEMORY_BATCHES = 200


def _compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find each node's farthest locally known `ancestor`, the `hops` to it, and if it is a root."""
    while buffered := list(islice(batches, _MAX_IN_MEMORY_BATCHES)):
        links = pa.concat_batches(buffered)
        node_idx = np.arange(len(links))
        parent_idx = (
            pc.index_in(links["parent"], links["node"]).fill_null(-1).to_numpy()
        )
        ancestor_idx = np.where(parent_idx < 0, node_idx, parent_idx)
        hops = (parent_idx >= 0).astype(np.int64)
        while (ancestor_idx != ancestor_idx[ancestor_idx]).any():
            hops = hops + hops[ancestor_idx]
            ancestor_idx = ancestor_idx[ancestor_idx]
        external_parent = links["parent"].take(ancestor_idx)
        yield pa.record_batch(
            {
                "node": links["node"],
                "parent": links["parent"],
                "ancestor": pc.coalesce(
                    external_parent, links["node"].take(ancestor_idx)
                ),
                "hops": pc.add(hops, external_parent.is_valid().cast(pa.int64())),
                "is_done": external_parent.is_null(),
            }
        )


def _jump_pointers(paths: DataFrame, ancestor_paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with its ancestor's path from `ancestor_paths`."""
    steps = ancestor_paths.selectExpr(
        "node AS ancestor", "struct(ancestor, hops, is_done) AS step"
    )
    extended = salted_join(paths.filter("NOT is_done"), steps, ["ancestor"]).selectExpr(
        "node", "parent", "step.ancestor", "hops + step.hops AS hops", "step.is_done"
    )
    return paths.filter("is_done").union(extended)


def trace_roots(links: DataFrame, locality: Sequence[str]) -> DataFrame:
    """Return `node`, `parent`, `root` and `hops` for every node in a forest.

    `links` has a bigint `node` and a nullable `parent`. Sorting by the `locality` columns should
    put most nodes close to their parent.
    """
    colocated = (
        links.repartitionByRange(
            get_shuffle_partitions(links.sparkSession), *locality, "node"
        )
        .sortWithinPartitions(*locality)
        .select("node", "parent")
    )
    schema = "node bigint, parent bigint, ancestor bigint, hops bigint, is_done boolean"
    paths = materialize(colocated.mapInArrow(_compress_paths, schema), "paths")

    exit_nodes = paths.filter("NOT is_done").selectExpr("ancestor AS node").distinct()
    exit_paths = materialize(paths.join(exit_nodes, "node", "left_semi"), "exits")
    while not exit_paths.filter("NOT is_done").isEmpty():
        previous = exit_paths
        exit_paths = materialize(_jump_pointers(exit_paths, exit_paths), "exits")
        release_materialized(previous)
    return _jump_pointers(paths, exit_paths).selectExpr(
        "node", "parent", "ancestor AS root", "hops"
    )

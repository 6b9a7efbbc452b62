"""Near-duplicate embedding detection with binary-code filtering and exact cosine verification.

1. Identical vectors are deduplicated into one node, and each node is encoded once.
2. Nodes are bucketed by banded random-hyperplane locality-sensitive hashing (LSH). The bits per
   band grow with the group size, so that the work per vector stays nearly constant.
3. Large buckets are split into blocks. Each pair of blocks forms a tile, which bounds task size.
4. Only the codes are shuffled to the tiles. Full vectors are joined in for the few nodes in a
   candidate pair, whose confidence bound reaches the threshold, and only those pairs are verified.

A tile returns a link count and one spanning edge per node, so pairs are never materialized as rows.

A dense cluster of near duplicates would need a quadratic number of tiles. To avoid this, the nodes
within half the threshold angle of a pivot form a *core*. By the triangle inequality they all link
to each other, so their links are counted directly, and tiles compare them only with outside nodes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    arrow_udf,
    ceil,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    log2,
    min_by,
    mode,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from beatbook.llm.binary_codes import CODE_SCHEMA, Codes, Encoder
from beatbook.llm.clusters import with_component_id
from beatbook.operators.components import find_component_labels
from beatbook.operators.skew import join_lookup, salted_join
from beatbook.session import get_shuffle_partitions
from beatbook.workspace import materialize, release_materialized

_GROUP_KEYS = ["label", "dimensions"]
_BUCKET_KEYS = [*_GROUP_KEYS, "band", "key"]
_TILE_KEYS = [*_BUCKET_KEYS, "left_block", "right_block"]
_ROUNDING_MARGIN = 1e-9


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _scale_vectors(
    vectors: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 vectors and their norms, scaled by powers of two to keep squares in range."""
    matrix = _to_matrix(vectors).astype(np.float64)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)


def _cosine_similarities(left: pa.Array, right: pa.Array) -> pa.Array:
    """Compute the exact row-wise cosine similarity. Paired vectors must have equal dimensions."""
    cosines = np.zeros(len(left))
    dimensions = left.value_lengths().to_numpy()
    for mask in (dimensions == size for size in np.unique(dimensions)):
        (a, a_norms), (b, b_norms) = _scale_vectors(left.filter(mask)), _scale_vectors(
            right.filter(mask)
        )
        cosines[mask] = (a * b).sum(axis=1) / (a_norms * b_norms)
    return pa.array(cosines)


@dataclass(frozen=True)
class CosineSearch:
    """Cosine similarity search with a configurable threshold and recall.

    A pair exactly at `threshold` shares no bucket with probability at most `miss_rate`, at any
    group size; closer pairs are missed even less often. `deviations` is the width of the
    confidence bound. A block holds about `block_rows` nodes.
    """

    threshold: float = 0.98
    miss_rate: float = 1e-6
    deviations: float = 6.0
    block_rows: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1:
            raise ValueError("the threshold must lie between 0 and 1")

    @property
    def core_cosine(self) -> float:
        """Minimum similarity to a shared pivot that guarantees two vectors meet the threshold."""
        return math.cos(math.acos(self.threshold) / 2) + _ROUNDING_MARGIN

    def band_shape(self, nodes: int) -> tuple[int, int]:
        """Return the lowest-cost (bands, bits per band) for a group with the given node count."""
        collision_prob = 1 - math.acos(self.threshold) / math.pi
        shapes = [(1, 0)] + [
            (
                math.ceil(
                    math.log(self.miss_rate) / math.log1p(-(collision_prob**bits))
                ),
                bits,
            )
            for bits in range(1, 48)
        ]
        return min(
            shapes,
            key=lambda shape: shape[0] * (self.block_rows + nodes / 2 ** shape[1]),
        )

    def _band_keys(self, unit_vectors: np.ndarray, nodes: int) -> pa.Array:
        bands, bits = self.band_shape(nodes)
        planes = np.random.default_rng(self.seed).standard_normal(
            (unit_vectors.shape[1], bands * bits)
        )
        keys = (unit_vectors @ planes > 0).reshape(len(unit_vectors), bands, bits) @ (
            1 << np.arange(bits)
        )
        return pa.FixedSizeListArray.from_arrays(keys.ravel(), bands).cast(
            pa.list_(pa.int64())
        )

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add each node's binary `code` and its LSH bucket `keys`, one per band."""
        get_encoder = lru_cache(maxsize=4)(
            lambda dimensions: Encoder(dimensions, self.seed)
        )
        for batch in batches:
            shapes = np.stack([batch["dimensions"], batch["size_class"]], axis=1)
            for dimensions, size_class in np.unique(shapes, axis=0).tolist():
                group = batch.filter((shapes == (dimensions, size_class)).all(axis=1))
                vectors, norms = _scale_vectors(group["vector"])
                unit_vectors = vectors / norms[:, None]
                encoded = group.append_column(
                    "code", get_encoder(dimensions).encode(unit_vectors)
                )
                yield encoded.append_column(
                    "keys", self._band_keys(unit_vectors, 2**size_class)
                )

    def _open_pairs(self, tile: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (row, candidate rows) for pairs that pass the code filter and share no core."""
        block_ids = tile["block"].to_numpy()
        left_block, right_block = (tile[name][0].as_py() for name in _TILE_KEYS[-2:])
        left = np.flatnonzero(block_ids == left_block)
        right = np.flatnonzero(block_ids == right_block)
        if not len(left) or not len(right):
            return
        codes = tile["code"].combine_chunks()
        left_codes = Codes.from_arrow(codes.take(left))
        right_codes = Codes.from_arrow(codes.take(right))
        is_candidate = left_codes.may_reach(
            right_codes, self.threshold, self.deviations
        )
        core_ids = tile["core"].fill_null(-1).to_numpy()
        is_candidate &= np.not_equal.outer(core_ids[left], core_ids[right]) | (
            core_ids[right] < 0
        )
        if left_block == right_block:
            is_candidate &= np.less.outer(
                tile["node"].to_numpy(), tile["node"].to_numpy()
            )
        for row in np.flatnonzero(is_candidate.any(axis=1)):
            yield left[row], right[is_candidate[row]]

    def screen(self, tile: pa.Table) -> pa.Table:
        """Return the rows of a tile that need their full vector for exact verification."""
        needs_vector = np.zeros(len(tile), bool)
        for row, candidates in self._open_pairs(tile):
            needs_vector[row] = needs_vector[candidates] = True
        return tile.drop_columns("code").filter(needs_vector)

    def confirm(self, tile: pa.Table) -> pa.Table:
        """Verify a tile's candidates and return each linked `node`, its link count and its `hub`.

        Links count input rows, and the hub represents the node's connected component in the tile.
        A pair is counted only in the first band in which it collides.
        """
        node_ids = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        vectors, norms = _scale_vectors(tile["vector"])
        earlier_keys = _to_matrix(tile["keys"])[:, : tile["band"][0].as_py()]
        edges = [np.zeros((2, 0), np.int64)]
        for row, candidates in self._open_pairs(tile):
            candidates = candidates[
                (earlier_keys[candidates] != earlier_keys[row]).all(axis=1)
            ]
            cosines = (
                vectors[candidates] @ vectors[row] / (norms[candidates] * norms[row])
            )
            edges.append(
                np.stack(
                    np.broadcast_arrays(row, candidates[cosines >= self.threshold])
                )
            )
        src, dst = np.concatenate(edges, axis=1)
        link_counts = np.bincount(src, copies[dst], len(tile)) + np.bincount(
            dst, copies[src], len(tile)
        )
        hub_ids = node_ids[find_component_labels(len(tile), src, dst)]
        result = pa.table(
            {"node": node_ids, "links": link_counts.astype(np.int64), "hub": hub_ids}
        )
        return result.filter(link_counts > 0)


def _vector_digest() -> Column:
    """Return a 128-bit hash of the label and vector, or null if the row cannot be compared."""
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    has_no_nulls = F.size(array_compact("vector")) == F.size("vector")
    is_valid = (
        col("label").isNotNull() & has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    )
    halves = (
        xxhash64(lit(half), "label", "vector").alias(half) for half in ("high", "low")
    )
    return when(is_valid, struct(*halves))


def _build_encoded_nodes(df: DataFrame, search: CosineSearch) -> DataFrame:
    deduplicated = (
        df.groupBy("digest", "label")
        .agg(
            first("vector").alias("vector"),
            count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
        .withColumns(
            {"node": monotonically_increasing_id(), "dimensions": F.size("vector")}
        )
    )
    deduplicated = materialize(deduplicated, "distinct-vectors")
    size_classes = deduplicated.groupBy(*_GROUP_KEYS).agg(
        ceil(log2(count("*"))).alias("size_class")
    )
    with_size_class = join_lookup(deduplicated, size_classes, _GROUP_KEYS)
    schema = f"{with_size_class.schema.toDDL()}, code {CODE_SCHEMA}, keys array<bigint>"
    nodes = materialize(
        with_size_class.mapInArrow(search.encode, schema), "coded-vectors"
    )
    release_materialized(deduplicated)
    return nodes


def _explode_buckets(nodes: DataFrame, *columns: str) -> DataFrame:
    return nodes.select(
        *_GROUP_KEYS, posexplode("keys").alias("band", "key"), "node", *columns
    )


def _find_cores(nodes: DataFrame, search: CosineSearch) -> DataFrame:
    """Return each `node` that belongs to a core, with its `copies` and its pivot's ID as `core`.

    Each bucket larger than one block uses its node with the smallest hash as a candidate pivot.
    Most buckets of a dense cluster then share the same one, and each node is tested against its
    most frequent candidate.
    """
    bucket_pivots = (
        _explode_buckets(nodes)
        .groupBy(*_BUCKET_KEYS)
        .agg(count("*").alias("size"), min_by("node", xxhash64("node")).alias("core"))
        .filter(col("size") > search.block_rows)
    )
    bucket_pivots = materialize(bucket_pivots, "crowded-buckets")
    candidates = join_lookup(_explode_buckets(nodes), bucket_pivots, _BUCKET_KEYS)
    assignments = candidates.groupBy("node").agg(
        mode("core", deterministic=True).alias("core")
    )
    assignments = materialize(assignments, "chosen-pivots")
    pivots = nodes.selectExpr("node AS core", "vector AS pivot")
    pivots = join_lookup(pivots, bucket_pivots.select("core"), ["core"], "left_semi")
    cosine = arrow_udf(_cosine_similarities, "double")("vector", "pivot")
    with_pivot = join_lookup(
        join_lookup(nodes, assignments, ["node"]), pivots, ["core"]
    )
    members = with_pivot.filter(cosine >= search.core_cosine).select(
        "node", "core", "copies"
    )
    cores = materialize(members, "cores")
    release_materialized(bucket_pivots, assignments)
    return cores


def _plan_blocks(bucketed: DataFrame, block_rows: int) -> DataFrame:
    """Plan the blocks of each bucket that has pairs to screen.

    Returns the bucket's largest core as `main`, and the block counts inside and outside that core.
    """
    core_sizes = (
        bucketed.filter("core IS NOT NULL").groupBy(*_BUCKET_KEYS, "core").count()
    )
    largest_cores = core_sizes.groupBy(*_BUCKET_KEYS).agg(
        F.max(struct("count", "core")).alias("largest")
    )
    main_core_size = zeroifnull("largest.count")
    return (
        bucketed.groupBy(*_BUCKET_KEYS)
        .count()
        .join(largest_cores, _BUCKET_KEYS, "left")
        .filter(col("count") > greatest(main_core_size, lit(1)))
        .select(
            *_BUCKET_KEYS,
            col("largest.core").alias("main"),
            ceil(main_core_size / block_rows).alias("blocks_in"),
            ceil((col("count") - main_core_size) / block_rows).alias("blocks_out"),
        )
    )


def _tiles(nodes: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each node's code to every tile that it belongs to.

    The blocks of a bucket's main core are numbered last and are never paired with each other.
    """
    bucketed = _explode_buckets(nodes, "core", "code")
    in_main = col("core") == col("main")
    node_hash = xxhash64("node")
    blocks_in = col("blocks_in")
    blocks_out = col("blocks_out")
    block = when(in_main, blocks_out + pmod(node_hash, blocks_in)).otherwise(
        pmod(node_hash, blocks_out)
    )
    num_tiles = when(in_main, blocks_out).otherwise(blocks_out + blocks_in)
    return (
        join_lookup(
            bucketed,
            materialize(_plan_blocks(bucketed, block_rows), "blocks"),
            _BUCKET_KEYS,
        )
        .withColumn("block", block)
        .withColumn("other", explode(sequence(lit(0), num_tiles - 1)))
        .withColumn("left_block", least("block", "other"))
        .withColumn("right_block", greatest("block", "other"))
        .select(*_TILE_KEYS, "block", "node", "core", "code")
    )


def _links(nodes: DataFrame, search: CosineSearch) -> DataFrame:
    # Tiles are compute-heavy for their size in bytes, so their partitions must not be coalesced.
    num_partitions = get_shuffle_partitions(nodes.sparkSession)
    tiles = _tiles(nodes, search.block_rows).repartition(num_partitions, *_TILE_KEYS)
    candidates = tiles.groupBy(*_TILE_KEYS).applyInArrow(
        lambda tile: search.screen(tile), tiles.drop("code").schema
    )
    candidates = materialize(candidates, "open-nodes")
    vectors = nodes.select("node", "code", "keys", "vector", "copies")
    vectors = join_lookup(
        vectors, candidates.select("node").distinct(), ["node"], "left_semi"
    )
    vector_tiles = (
        candidates.join(vectors, "node")
        .repartition(num_partitions, *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
    )
    schema = "node bigint, links bigint, hub bigint"
    links = materialize(
        vector_tiles.applyInArrow(lambda tile: search.confirm(tile), schema), "links"
    )
    release_materialized(candidates)
    return links


def find_near_duplicate_vectors(
    vectors: DataFrame,
    within: str | None = "label",
    search: CosineSearch = CosineSearch(),
) -> DataFrame:
    """Link rows that have a near-duplicate `embedding` and the same value in the column `within`.

    Returns each row's `vec_id`, `n_links` (the number of other rows it links to), `component_id`
    (the smallest ID in its connected component) and `kept` (whether it has that smallest ID).

    A row has no links if its `within` value is null, or if its vector is null, empty, zero or
    contains a null or non-finite value. Vectors of different dimensions never link. Duplicate rows
    link to each other. A row with a null ID can link too, but is never kept.
    """
    label = col(within) if within else lit(0)
    rows = vectors.select(
        "vec_id", label.alias("label"), col("embedding").alias("vector")
    )
    rows = rows.withColumn("digest", _vector_digest())
    valid_rows = rows.filter("digest IS NOT NULL")
    nodes = _build_encoded_nodes(valid_rows, search)
    cores = _find_cores(nodes, search)
    links = _links(join_lookup(nodes, cores.drop("copies"), ["node"], "left"), search)

    edges = (
        links.select("node", "hub").union(cores.select("node", "core")).toDF("a", "b")
    )
    core_sizes = cores.groupBy("core").agg(F.sum("copies").alias("size"))
    core_link_counts = join_lookup(cores, core_sizes, ["core"]).selectExpr(
        "node", "size - copies"
    )
    link_counts = links.select("node", "links").union(core_link_counts)
    node_results = (
        with_component_id(nodes, edges)
        .join(
            link_counts.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .selectExpr(
            "digest", "copies - 1 + coalesce(links, 0) AS n_links", "component_id"
        )
    )
    valid_results = salted_join(
        valid_rows.select("vec_id", "digest"), node_results, ["digest"]
    ).drop("digest")
    invalid_results = rows.filter("digest IS NULL").selectExpr(
        "vec_id", "0L", "vec_id AS component_id"
    )
    return valid_results.union(invalid_results).withColumn(
        "kept", expr("(vec_id = component_id) IS TRUE")
    )

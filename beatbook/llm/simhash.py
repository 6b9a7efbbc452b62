"""SimHash near-duplicate detection (Charikar, 2002) with a meet-in-the-middle Hamming ball search.

Two fingerprints are within a given distance if and only if some value is within half that distance
of both. Each distinct fingerprint therefore emits all variants within half the distance, and a
shuffle on the variant co-locates nearby fingerprints. The number of fingerprints per variant is
bounded by the ball size (65 at distance 2), so no corpus can turn a variant into a hot key.
"""

from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    explode,
    expr,
    first,
    greatest,
    isnull,
    least,
    lit,
    lower,
    lpad,
    min_by,
    split,
    struct,
    to_json,
    xxhash64,
)

from beatbook.functions import ColumnOrName
from beatbook.llm.clusters import with_component_id
from beatbook.llm.rows import null_safe_key, pack_rows, unpack_rows
from beatbook.llm.texts import map_texts
from beatbook.operators.skew import join_lookup, salted_join
from beatbook.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    packed = b"".join(_compute_fingerprint(text, shingle_words) for text in encoded)
    return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))


def fingerprint(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half of the word shingles' XXH64 hashes.

    ASCII letters are lowercased first. Text with fewer than `shingle_words` words forms a single
    shingle. Returns zero if the text is null or has no words.
    """
    return map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint", text
    )


def _hamming_ball_masks(radius: int) -> Column:
    """Return all 64-bit masks with at most `radius` bits set."""
    flips = (
        bits for count in range(radius + 1) for bits in combinations(range(64), count)
    )
    masks = np.array([sum(1 << bit for bit in bits) for bits in flips], np.uint64).view(
        np.int64
    )
    return split(lit(" ".join(map(str, masks))), " ").cast("array<bigint>")


def link_fingerprints(nodes: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Return edges (`a`, `b`) connecting the distinct fingerprints in `node` within `max_distance`.

    Fingerprints that share a variant are each linked to the one nearest that variant. This yields
    the same connected components as linking every close pair. At distances 3 and 4, each
    fingerprint expands to 2,081 variants.
    """
    variant_window = Window.partitionBy("variant").orderBy(bit_count("mask"), "mask")
    return (
        nodes.select(
            "node", explode(_hamming_ball_masks((max_distance + 1) // 2)).alias("mask")
        )
        .selectExpr("node ^ mask AS variant", "mask")
        .withColumn("nearest", first("mask").over(variant_window))
        .filter("mask != nearest")
        .selectExpr("variant ^ mask AS a", "variant ^ nearest AS b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
        .filter(expr("bit_count(a ^ b)") <= max_distance)
    )


def _with_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    fingerprints = documents.select(
        "doc_id", fingerprint("text", shingle_words).alias("node")
    )
    return materialize(fingerprints, "fingerprints")


def _find_components(
    fingerprints: DataFrame, id_col: ColumnOrName, max_distance: int
) -> DataFrame:
    nodes = fingerprints.groupBy("node").agg(F.min(id_col).alias("first_id"))
    return with_component_id(nodes, link_fingerprints(nodes, max_distance))


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, hex `fingerprint` and `component_id` (its group's smallest id).

    Null and empty texts have fingerprint zero and are linked like any other. Duplicate rows and ids
    are preserved. Rows with a null id are also linked; a group containing only such rows has a null
    `component_id`.
    """
    hex_fingerprint = lower(lpad(F.hex("node"), 16, "0"))
    fingerprints = _with_fingerprints(documents, shingle_words)
    labelled = salted_join(
        fingerprints, _find_components(fingerprints, "doc_id", max_distance), ["node"]
    )
    return labelled.select(
        "doc_id", hex_fingerprint.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest id is kept, nulls last. Ties are broken by fingerprint and then by row
    content. Texts are shuffled only if the set of ids to drop is too large to broadcast.
    """
    fingerprints = _with_fingerprints(documents, shingle_words)
    sort_key = struct(isnull("doc_id").alias("is_unnamed"), "doc_id", "node")
    representatives = _find_components(fingerprints, sort_key, max_distance).filter(
        "first_id = component_id"
    )
    representatives = representatives.select(
        null_safe_key("first_id.doc_id").alias("id"), "node"
    )
    representatives = materialize(representatives, "winners")

    duplicate_ids = (
        fingerprints.groupBy(null_safe_key("doc_id").alias("id"))
        .agg((F.count("*") > 1).alias("is_repeated"))
        .join(
            representatives.select("id", lit(True).alias("wins")).distinct(),
            "id",
            "left",
        )
        .filter("is_repeated OR wins IS NULL")
    )
    duplicate_ids = materialize(duplicate_ids, "contested-ids")
    packed = pack_rows(documents, id=null_safe_key("doc_id"))
    unique_rows = join_lookup(
        packed, duplicate_ids.select("id"), ["id"], "left_anti"
    ).select("row")

    tied_ids = duplicate_ids.filter("wins").select("id")
    if tied_ids.isEmpty():
        return unpack_rows(unique_rows)
    resolved_ties = (
        join_lookup(packed, tied_ids, ["id"], "left_semi")
        .withColumn("node", fingerprint("row.text", shingle_words))
        .groupBy("id", "node")
        .agg(min_by("row", xxhash64(to_json("row"))).alias("row"))
        .join(representatives, ["id", "node"], "left_semi")
    )
    return unpack_rows(unique_rows.union(resolved_ties.select("row")))

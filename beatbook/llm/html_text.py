"""Main text extraction from web pages, using a wrapper induced from all pages of each host.

Only page skeletons are shuffled, never the full HTML. A host's trees are aligned in small groups,
round by round, until one is left (a tree reduction). A skewed host with a third of the crawl
therefore takes a few more rounds, but its tasks are no larger than any other host's.
"""

import math
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from beatbook.llm.dom import parse
from beatbook.llm.rows import pack_rows, unpack_rows
from beatbook.llm.texts import map_texts, sanitize_text
from beatbook.llm.wrappers import (
    CONSTANT_SHARE,
    Slot,
    Wrapper,
    align_trees,
    build_wrapper,
    build_outline,
    skeleton_of,
)
from beatbook.operators.skew import join_lookup
from beatbook.session import get_shuffle_partitions
from beatbook.workspace import materialize, release_materialized

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"


def _extract_host() -> Column:
    return nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit(""))


def _parse_pages(pages: pa.Array) -> pa.Array:
    skeletons = (skeleton_of(parse(html)) for html in pages.to_pylist())
    rows = [
        {"digests": page.digests(), "skeleton": page.to_json()} for page in skeletons
    ]
    return pa.array(
        rows, pa.struct({"digests": pa.list_(pa.int64()), "skeleton": pa.string()})
    )


def _outline_pages(skeletons: pa.Array, constants: pa.Array) -> pa.Array:
    outlines = [
        build_outline(
            Slot.from_json(skeleton.as_py()), set(host_constants.as_py() or ())
        ).to_json()
        for skeleton, host_constants in zip(skeletons, constants)
    ]
    return pa.array(outlines, pa.string())


def _align_groups(groups: pa.Array) -> pa.Array:
    aligned = [
        align_trees(map(Slot.from_json, trees.as_py())).to_json() for trees in groups
    ]
    return pa.array(aligned, pa.string())


def _build_wrappers(trees: pa.Array) -> pa.Array:
    return pa.array(
        [build_wrapper(Slot.from_json(tree.as_py())) for tree in trees], pa.string()
    )


def _extract_text_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    load_wrapper = lru_cache(maxsize=256)(Wrapper)
    for wrappers, pages in batches:
        pairs = zip(wrappers, pages)
        texts = [
            load_wrapper(wrapper.as_py()).main_text(parse(html.as_py()))
            for wrapper, html in pairs
        ]
        yield pa.array(texts, pa.string())


def _distinct_skeletons(pages: DataFrame) -> DataFrame:
    """Deduplicate skeletons by `host` and `digests`, with `place` as a pseudorandom sort key."""
    page = map_texts(
        _parse_pages, "struct<digests: array<bigint>, skeleton: string>", "html"
    )
    return (
        pages.filter(_extract_host().isNotNull())
        .select(_extract_host().alias("host"), page.alias("page"))
        .groupBy("host", xxhash64("page.digests").alias("place"))
        .agg(F.min("page").alias("page"))
        .select("host", "place", "page.*")
        .filter(size("digests") > 0)
    )


def _find_host_constants(skeletons: DataFrame) -> DataFrame:
    """Return hosts with multiple `trees`, and the block digests most trees share as `constants`.

    A host has fewer than twice as many constants as its average page has blocks.
    """
    tree_counts = (
        skeletons.groupBy("host").agg(count("*").alias("trees")).filter("trees > 1")
    )
    blocks = skeletons.select("host", explode("digests").alias("digest"))
    repeated_blocks = blocks.groupBy("host", "digest").count().filter("count > 1")
    constants = (
        join_lookup(repeated_blocks, tree_counts, ["host"])
        .filter(col("count") >= CONSTANT_SHARE * col("trees"))
        .groupBy("host")
        .agg(collect_list("digest").alias("constants"))
    )
    return tree_counts.join(constants, "host", "left")


def _align_once(trees: DataFrame, fan_in: int) -> DataFrame:
    """Align each host's trees in groups of about `fan_in`, in a deterministic order."""
    num_groups = ceil(col("trees") / fan_in)
    sorted_trees = sort_array(collect_list("member"))["tree"]
    return (
        trees.select(
            "host", num_groups, pmod("place", num_groups), struct("place", "tree")
        )
        .toDF("host", "trees", "place", "member")
        # Alignment is compute-heavy for its input size, so partitions must not be coalesced.
        .repartition(get_shuffle_partitions(trees.sparkSession), "host", "place")
        .groupBy("host", "trees", "place")
        .agg(arrow_udf(_align_groups, "string")(sorted_trees).alias("tree"))
    )


def induce_wrappers(pages: DataFrame, fan_in: int = 32) -> DataFrame:
    """Induce a `wrapper` from `url` and `html` for each `host` with at least two distinct pages.

    Pages are not sampled, but those with identical text are deduplicated, and those without a host
    or text are skipped. `fan_in` is the number of trees aligned in one step.
    """
    if fan_in < 2:
        raise ValueError("at least two trees must be aligned in a step")
    skeletons = materialize(_distinct_skeletons(pages), "skeletons")
    hosts = materialize(_find_host_constants(skeletons), "hosts")
    outline = arrow_udf(_outline_pages, "string")("skeleton", "constants")
    trees = join_lookup(skeletons, hosts, ["host"]).withColumn("tree", outline)
    (max_trees,) = hosts.agg(zeroifnull(F.max("trees"))).first()
    while max_trees > 1:
        trees = _align_once(trees, fan_in)
        max_trees = math.ceil(max_trees / fan_in)
    wrapper = arrow_udf(_build_wrappers, "string")("tree")
    wrappers = materialize(trees.select("host", wrapper.alias("wrapper")), "wrappers")
    release_materialized(skeletons, hosts)
    return wrappers


def extract_main_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Add each page's main content as `text`: its blocks in document order, joined by a space.

    Excludes the host's template, as well as variable text outside the content slot or in elements
    marked up as menus, ads, forms or comments. Pages without a host or wrapper rely on that markup
    alone. Null or empty `html` gives an empty string, and duplicate rows are preserved.
    """
    packed = pack_rows(pages, host=_extract_host())
    joined = join_lookup(packed, wrappers.select("host", "wrapper"), ["host"], "left")
    return unpack_rows(
        joined,
        text=arrow_udf(_extract_text_batches, "string")(
            "wrapper", sanitize_text("row.html")
        ),
    )

import random
from collections import Counter
from itertools import cycle, pairwise

import pytest
from pyspark.sql.functions import avg, lit, xxhash64

from beatbook.llm.mixing import allocate_copies, mix_sources, assign_cyclic_weights
from beatbook.llm.queries import source_mix
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    add_conflicting_columns,
    split_words,
)
from tests.made_up import make_df
from tests.plans import assert_scalable, recorded_writes, shuffled_columns


def _make_weights_df(spark, *rows):
    return make_df(spark, "source string, weight double", rows)


def _rows():
    rng = random.Random(1)
    counts = {"Z": 4, "a": 900, "b10": 300, "b2": 60, "￿": 200, "😀": 30, None: 150}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (i, "w " * rng.randint(1, 200), None, source)
        for i, source in enumerate(sources)
    ]
    rows += [(None, text, None, "a") for text in EDGE_CASE_TEXTS] + [rows[9]] * 2
    return rows + [(-1, None, None, "empty"), (-2, "w " * 40_000, None, "long")]


def _compute_expected_targets(sizes):
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    targets = {}
    while True:
        remaining = sum(sizes.values()) - sum(targets.values())
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [name for name in shares if shares[name] > 3 * sizes[name]]
        if not capped_sources:
            return targets | shares
        for name in capped_sources:
            targets[name] = 3 * sizes[name]
            del weights[name]


def test_mix_meets_targets_using_lowest_pareto_ranks(spark, strained, tmp_path):
    docs_df = documents(spark, _rows())
    sizes = Counter()
    for _, text, _, source in _rows():
        sizes[source] += len(split_words(text))
    add_conflicting_columns(docs_df, "size", "target").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    with recorded_writes() as writes:
        mix_df = source_mix(spark, str(tmp_path))
    assert_scalable(mix_df, *writes)
    mix_rows = mix_df.collect()
    assert Counter(row.doc_id for row in mix_rows) == Counter(row[0] for row in _rows())

    hashes = dict(
        to_sorted_rows(docs_df.select("doc_id", xxhash64(lit(0), "doc_id", "text")))
    )

    def pareto_rank(row):
        uniform = hashes[row.doc_id] % 2**64 / 2**64
        return uniform / (1 - uniform) / (row.inclusion / (1 - row.inclusion))

    for source, target in _compute_expected_targets(sizes).items():
        source_rows = [row for row in mix_rows if row.source == source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert source_rows[0].target == pytest.approx(target)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert max(row.copies for row in source_rows) <= min(
            3, 1 + min(row.copies for row in source_rows)
        )
        ranked = sorted(
            (row for row in source_rows if row.inclusion and row.doc_id is not None),
            key=pareto_rank,
        )
        assert all(
            earlier.copies >= later.copies for earlier, later in pairwise(ranked)
        )


def test_sampling_rate_matches_inclusion_probability(spark):
    docs_df = documents(
        spark, [(i, "w " * (5, 300)[i % 2], None, "a") for i in range(8000)]
    )
    allocated_df = allocate_copies(
        docs_df, _make_weights_df(spark, ("a", 1.0)), total_share=1.4
    )
    means_df = allocated_df.groupBy("size").agg(avg("inclusion"), avg("copies") - 1)
    (_, short_prob, short_rate), (_, long_prob, long_rate) = sorted(
        to_sorted_rows(means_df)
    )
    assert short_prob < 0.25 and long_prob == pytest.approx(0.403, abs=0.001)
    assert (short_rate, long_rate) == pytest.approx((short_prob, long_prob), abs=0.02)


def test_replicates_rows_as_allocated_regardless_of_partitioning(spark):
    docs_df = add_conflicting_columns(documents(spark, _rows()), "copies")
    weights_df = _make_weights_df(
        spark, ("a", 1.0), ("a", 2.0), (None, 1.0), ("Z", -1.0), ("b2", None)
    )
    allocations = to_sorted_rows(
        allocate_copies(docs_df, weights_df).select("doc_id", "source", "copies")
    )
    assert {source for _, source, copies in allocations if copies} == {"a", None}
    mixed_df = mix_sources(docs_df.coalesce(1).sortWithinPartitions("text"), weights_df)
    assert mixed_df.dtypes == docs_df.dtypes and not shuffled_columns(mixed_df)
    expected = [(*row, "mine") for *row, copies in allocations for _ in range(copies)]
    assert_rows_equal(mixed_df.select("doc_id", "source", "copies"), expected)


def test_empty_input_returns_empty_mix(spark):
    docs_df = documents(spark, [])
    assert allocate_copies(docs_df, assign_cyclic_weights(docs_df, [1])).isEmpty()

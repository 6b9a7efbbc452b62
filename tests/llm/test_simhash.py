import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import lit, xxhash64

from beatbook.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    link_fingerprints,
    find_near_duplicate_groups,
)
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    get_component_min_ids,
    add_conflicting_columns,
    split_words,
)
from tests.made_up import make_df
from tests.plans import assert_scalable, recorded_writes, shuffled_columns


def _reference_simhash(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def _find_pairs_within_distance(fingerprints, max_distance):
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def test_near_duplicate_groups_match_brute_force(spark, strained):
    rng = random.Random(1)
    originals = [generate_text(rng, 400) for _ in range(6)]
    variants = [
        f"{text} {generate_text(rng, extra_words)}"
        for text in originals
        for extra_words in range(1, 9)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *variants,
        *originals,
        originals[1].upper(),
        *[originals[0]] * 60,
    ]
    rows = [
        *enumerate([*texts, generate_text(rng, 70_000)]),
        (3, "one"),
        (None, "one"),
        (None, "alone"),
    ]
    doc_ids = [row[0] for row in rows]
    fingerprints = [_reference_simhash(text) for _, text in rows]
    group_ids = get_component_min_ids(
        doc_ids, _find_pairs_within_distance(fingerprints, 2)
    )
    assert len(set(group_ids)) < len(set(fingerprints))

    with recorded_writes() as writes:
        groups_df = find_near_duplicate_groups(
            add_conflicting_columns(documents(spark, rows), "fingerprint")
        )
    assert_rows_equal(
        groups_df, list(zip(doc_ids, map("{:016x}".format, fingerprints), group_ids))
    )
    assert_scalable(groups_df, *writes)


def test_single_shingle_fingerprint_equals_shingle_hash(spark):
    docs_df = documents(spark, [(1, " A\tb\nÉ ")])
    assert docs_df.select(fingerprint("text") == xxhash64(lit("a b É"))).first()[0]


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_connected_components_match_all_pairs_comparison(spark, distance):
    rng, fingerprints = random.Random(distance), {0, -1, -(2**63)}
    for _ in range(150):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(40, 64), rng.randint(1, 5))
        )
        fingerprints.add(
            ((rng.choice(sorted(fingerprints)) ^ flip_mask) + 2**63) % 2**64 - 2**63
        )
    fingerprints = sorted(fingerprints)
    nodes_df = make_df(spark, "node bigint", [(value,) for value in fingerprints])
    edges = [
        tuple(map(fingerprints.index, pair))
        for pair in to_sorted_rows(link_fingerprints(nodes_df, distance))
    ]
    reference_edges = _find_pairs_within_distance(fingerprints, distance)
    assert set(edges) <= set(reference_edges) and len(set(edges)) == len(edges)
    assert get_component_min_ids(fingerprints, edges) == get_component_min_ids(
        fingerprints, reference_edges
    )


def test_deduplication_keeps_one_row_per_group(spark, strained):
    duplicates = [(5, "a b c"), *[(2, "a b c")] * 60, (None, "A B C")]
    shared_id_rows = [
        (7, "d e f"),
        (7, "g h i"),
        (7, "a b c"),
        (None, "j k l"),
        (None, "j k l"),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, [*duplicates, *shared_id_rows, (9, ""), (8, None), (1, "m")])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [
        (1, "m"),
        (2, "a b c"),
        (7, "d e f"),
        (7, "g h i"),
        (8, None),
        (None, "j k l"),
    ]
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text", "node"),
        [(*row, "mine") for row in expected],
    )


def test_texts_are_not_shuffled(spark):
    deduplicated_df = drop_near_duplicates(documents(spark, [(2, "a"), (1, "a")]))
    assert not shuffled_columns(deduplicated_df)
    assert_rows_equal(deduplicated_df.select("doc_id"), [(1,)])


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()

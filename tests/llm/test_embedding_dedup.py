import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from beatbook.llm import embedding_dedup
from beatbook.llm.binary_codes import Codes, Encoder
from beatbook.llm.embedding_dedup import CosineSearch, find_near_duplicate_vectors
from beatbook.llm.queries import EMBEDDING_DUPLICATES_SQL, embedding_duplicates
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.llm.corpus import get_component_min_ids, add_conflicting_columns
from tests.made_up import make_df
from tests.plans import assert_scalable, recorded_writes

_EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def _normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _generate_vectors_at_cosine(rng, unit_vectors, cosine):
    """For each unit vector, generate a random unit vector with the given cosine similarity."""
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = _normalize_vectors(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def _encode_vectors(unit_vectors, seed=0):
    return Codes.from_arrow(Encoder(unit_vectors.shape[1], seed).encode(unit_vectors))


def _generate_rows_with_duplicates():
    rng = np.random.default_rng(0)
    base = _normalize_vectors(rng.standard_normal((120, 24)))
    cluster = _generate_vectors_at_cosine(rng, base[[0] * 120], 0.99)
    chain = [base[1:2]]
    for _ in range(12):
        chain.append(_generate_vectors_at_cosine(rng, chain[-1], 0.982))
    above_threshold = _generate_vectors_at_cosine(rng, base[2:40], 0.9801)
    below_threshold = _generate_vectors_at_cosine(rng, base[40:80], 0.9799)
    vectors = np.concatenate(
        [base, cluster, *chain, 5 * above_threshold, below_threshold, base[[2] * 70]]
    ).tolist()
    rows = [
        (int(vec_id), vector, 0)
        for vec_id, vector in zip(rng.permutation(999), vectors)
    ]
    duplicate = vectors[0]
    invalid_vectors = [
        None,
        [],
        [0.0] * 24,
        *([value, *duplicate[1:]] for value in (None, math.nan, -math.inf)),
    ]
    rows += [(1000 + i, vector, 0) for i, vector in enumerate(2 * invalid_vectors)]
    rows += [
        (-1, duplicate, None),
        (-2, duplicate, None),
        (-3, duplicate, 1),
        (None, duplicate, 0),
        rows[5],
    ]
    return rows + [
        (-4, [1.0], 0),
        (-5, [2.0], 0),
        (-6, [-1.0], 0),
        (None, [1.0, 2.0], 0),
    ]


def _find_duplicates_brute_force(vectors):
    with duckdb.connect() as connection:
        connection.register("embeddings", vectors.toArrow())
        return to_sorted_rows(pa.table(connection.sql(EMBEDDING_DUPLICATES_SQL)))


@pytest.mark.parametrize("cosine", [0.0, 0.5, 0.98])
def test_estimates_are_unbiased(cosine):
    first = np.eye(20)[:1]
    second = _generate_vectors_at_cosine(np.random.default_rng(1), first, cosine)
    estimates = [
        _encode_vectors(first, seed).estimate(_encode_vectors(second, seed)).item()
        for seed in range(600)
    ]
    assert abs(np.mean(estimates) - cosine) < 4 * np.std(estimates) / math.sqrt(600)


@pytest.mark.parametrize("dimensions", [64, 200])
def test_bounds_keep_similar_pairs_and_prune_nearly_all_others(dimensions):
    rng = np.random.default_rng(2)
    unit_vectors = _normalize_vectors(rng.standard_normal((1000, dimensions)))
    is_candidate = _encode_vectors(unit_vectors).may_reach(
        _encode_vectors(_generate_vectors_at_cosine(rng, unit_vectors, 0.98)),
        0.98,
        deviations=6,
    )
    assert is_candidate.diagonal().all() and is_candidate.sum() < 1010


@pytest.fixture
def tiles(monkeypatch):
    """Capture the tiles generated by each search."""
    captured = []
    original_tiles = embedding_dedup._tiles

    def capture_tiles(*args):
        captured.append(original_tiles(*args))
        return captured[-1]

    monkeypatch.setattr(embedding_dedup, "_tiles", capture_tiles)
    return captured


def test_counts_dense_cluster_without_all_pairs_comparison(spark, strained, tiles):
    rng = np.random.default_rng(3)
    base = _normalize_vectors(rng.standard_normal((100, 24)))
    neighbor = _generate_vectors_at_cosine(rng, base[:1], 0.98)
    clusters = [
        _generate_vectors_at_cosine(rng, base[[0] * 800], 0.9995),
        _generate_vectors_at_cosine(rng, neighbor[[0] * 40], 0.9999),
    ]
    boundary_vectors = [
        _generate_vectors_at_cosine(rng, base[[0] * 3], cosine)
        for cosine in (0.995, 0.99, 0.981, 0.979)
    ]
    vectors = np.concatenate(
        [base, *clusters, *boundary_vectors, clusters[0][:20]]
    ).tolist()
    df = make_df(
        spark, _EMBEDDINGS_SCHEMA, [(i, vector, 0) for i, vector in enumerate(vectors)]
    )
    search = CosineSearch(block_rows=32)
    with recorded_writes() as writes:
        result = find_near_duplicate_vectors(df, search=search)
    assert_scalable(result, *writes)

    unit_vectors = _normalize_vectors(np.float32(vectors).astype(np.float64))
    adjacency = unit_vectors @ unit_vectors.T >= search.threshold
    min_ids = get_component_min_ids(
        list(range(len(unit_vectors))), np.argwhere(adjacency).tolist()
    )
    degrees = (adjacency.sum(axis=1) - 1).tolist()
    assert_rows_equal(
        result,
        [(i, degrees[i], min_id, i == min_id) for i, min_id in enumerate(min_ids)],
    )
    bands, _ = search.band_shape(1024)
    assert tiles[0].count() < 4 * bands * len(vectors)


def test_embedding_duplicates_matches_brute_force(spark, tmp_path):
    vectors = make_df(spark, _EMBEDDINGS_SCHEMA, _generate_rows_with_duplicates())
    add_conflicting_columns(vectors, "kept", "n_links").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    with recorded_writes() as writes:
        result = embedding_duplicates(spark, str(tmp_path))
    assert_rows_equal(result, _find_duplicates_brute_force(vectors))
    assert_scalable(result, *writes)


def test_counts_each_pair_once_across_bands_and_blocks(spark, strained):
    search = CosineSearch(block_rows=24)
    assert min(search.band_shape(512)) > 1
    vectors = make_df(spark, _EMBEDDINGS_SCHEMA, _generate_rows_with_duplicates())
    assert_rows_equal(
        find_near_duplicate_vectors(vectors, search=search),
        _find_duplicates_brute_force(vectors),
    )


def test_band_count_and_bucket_size_stay_small_at_scale():
    bands, bits = CosineSearch().band_shape(10**10)
    assert bands < 100 and 10**10 / 2**bits < 1024


def test_handles_unlabeled_vectors_with_extreme_magnitudes(spark):
    rows = [(1, [1e200, 1e200]), (2, [1e-200, 1.01e-200]), (3, [1.0, -1.0])]
    result = find_near_duplicate_vectors(
        make_df(spark, "vec_id int, embedding array<double>", rows), None
    )
    assert_rows_equal(result, [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)])


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicate_vectors(make_df(spark, _EMBEDDINGS_SCHEMA, [])).isEmpty()

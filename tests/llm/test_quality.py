import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col

from beatbook.llm.decision_list import Rule, Threshold, first_match, learn_rules
from beatbook.llm.quality import assess_quality, drop_low_quality, learn_quality_rules
from beatbook.llm.queries import load, quality_verdicts
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.made_up import make_df
from tests.plans import shuffled_columns, find_plan_operators

_LABELS_SCHEMA = "doc_id bigint, quality int"


def _compute_baseline_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def _generate_labeled_points(seed, noise):
    rng = np.random.default_rng(seed)
    features = pd.DataFrame(rng.random((3000, 4)), columns=list("abcd"))
    labels = (features.a > 0.8) | (features.b <= 0.3) & (features.c > 0.6)
    return features, labels.to_numpy() ^ (rng.random(3000) < noise)


@pytest.mark.parametrize("noise", [0, 0.05])
def test_learns_compact_rules_for_known_target_concept(noise):
    rules = learn_rules(*_generate_labeled_points(1, noise))
    features, labels = _generate_labeled_points(2, noise=0)
    assert (
        np.any([rule.covers(features) for rule in rules], axis=0) == labels
    ).mean() > 0.98
    assert sum(len(rule.thresholds) for rule in rules) <= (10 if noise else 4)


def test_constant_features_produce_no_rules():
    features = pd.DataFrame({"a": [1.0] * 30})
    for labels in (np.arange(30) % 2 == 0, np.ones(30, bool), np.zeros(30, bool)):
        assert learn_rules(features, labels) == []


def test_first_matching_rule_is_reported_as_reason(spark):
    lower_bound = Threshold("n", True, 1.5)
    upper_bound = Threshold("n", False, 2.0)
    reason = first_match(
        [Rule((lower_bound, upper_bound)), Rule((lower_bound,))], {"n": col("id")}
    )
    expected = [(1, None), (2, "n > 1.5 AND n <= 2"), (3, "n > 1.5")]
    assert_rows_equal(spark.range(1, 4).select("id", reason), expected)


def test_quality_metrics_match_brute_force(spark, tiny_batches, tmp_path):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "é😀 ", "#|\t", "\n", "\r\n", "a\x0b", "a a a a\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(50))) for _ in range(300)]
    borderline_text = " ".join(f"w{i}" for i in [*range(9), *range(51)])
    texts += [
        borderline_text,
        borderline_text.removesuffix(" w50"),
        generate_text(rng, 60_000) + generate_text(rng, 500) * 2,
    ]
    rows = [*enumerate(EDGE_CASE_TEXTS + texts), *[(None, generate_text(rng, 20))] * 2]
    add_conflicting_columns(documents(spark, rows), "kept").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    make_df(spark, _LABELS_SCHEMA, [(None, 0), (9, None)]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    expected = [
        (doc_id, *(metrics := _compute_baseline_metrics(text)), not metrics[-1])
        for doc_id, text in rows
    ]
    assert_rows_equal(quality_verdicts(spark, str(tmp_path)).drop("reason"), expected)


def test_filter_evaluates_udf_once_and_preserves_row_values(spark):
    rng = random.Random(2)
    docs = [
        (i, generate_text(rng, 40).replace(" ", " | " if i % 4 else " "))
        for i in range(80)
    ]
    labels_df = make_df(
        spark, _LABELS_SCHEMA, [(i, int(i % 4 == 0)) for i in range(40)] * 2
    )
    docs = add_conflicting_columns(documents(spark, docs), "kept")
    filtered_df = drop_low_quality(docs, learn_quality_rules(docs, labels_df))
    assert_rows_equal(
        filtered_df.select("doc_id", "kept"), [(i, "mine") for i in range(0, 80, 4)]
    )
    (udf_operator,) = find_plan_operators(filtered_df, "ArrowEvalPython")
    assert udf_operator.count("by_chunk") == 1 and not shuffled_columns(filtered_df)


def test_empty_input_returns_no_rules_and_no_rows(spark):
    docs_df = documents(spark, [])
    assert learn_quality_rules(docs_df, make_df(spark, _LABELS_SCHEMA, [(1, 0)])) == []
    assert assess_quality(docs_df, []).isEmpty()


def test_held_out_accuracy(spark, sample_dir):
    docs_df = load(spark, sample_dir, "documents")
    labels_df = load(spark, sample_dir, "labels")
    rules = learn_quality_rules(docs_df, labels_df.where("doc_id % 2 = 0"))
    held_out_df = assess_quality(docs_df, rules).join(
        labels_df.where("doc_id % 2 = 1"), "doc_id"
    )
    accuracy = avg((col("kept") == (col("quality") == 1)).cast("int"))
    assert held_out_df.where("NOT base_failed").agg(accuracy).first()[0] > 0.98

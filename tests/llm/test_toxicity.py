import random
import string

import numpy as np
import pytest

from beatbook.llm import toxicity
from beatbook.llm.features import SparseRows
from beatbook.llm.queries import load
from beatbook.llm.samples import sample_labelled_documents
from beatbook.llm.toxicity import (
    ChainTraining,
    score_toxicity,
    train_chain,
    train_chain_from_flag,
)
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.made_up import make_df
from tests.plans import shuffled_columns

_CATEGORIES = ["insult", "threat", "toxic"]
_LABELS_SCHEMA = "doc_id bigint, insult int, threat int, toxic int"


def _generate_toxicity_text(rng, insult, threat, num_words=60):
    # "Blorp" and "zang" are synthetic placeholders for abusive words.
    return (
        generate_text(rng, num_words) + " Blorp, blorp!" * insult + " zang" * 2 * threat
    )


@pytest.fixture(scope="module")
def chain(spark):
    rng = random.Random(1)
    doc_flags = [
        (doc_id, int(doc_id % 7 == 0), int(doc_id % 11 == 0)) for doc_id in range(600)
    ]
    docs = [
        (doc_id, _generate_toxicity_text(rng, *flags)) for doc_id, *flags in doc_flags
    ] + [(None, "a"), (600, None)]
    labels = [(*row, max(row[1:])) for row in doc_flags]
    labels += [
        labels[0],
        (None, 1, 1, 1),
        (1, None, 1, 1),
        (600, 0, 0, 0),
        (999, 1, 1, 1),
    ]
    docs = add_conflicting_columns(documents(spark, docs + docs[:5]), "flags", "toxic")
    return train_chain(docs, make_df(spark, _LABELS_SCHEMA, labels), _CATEGORIES)


def test_classifies_unseen_texts_by_category(spark, chain):
    rng = random.Random(2)
    labels = [(0, 0), (0, 1), (1, 0), (1, 1)] * 10
    docs_df = documents(
        spark,
        [
            (doc_id, _generate_toxicity_text(rng, *flags))
            for doc_id, flags in enumerate(labels)
        ],
    )
    scored_df = score_toxicity(docs_df, chain)
    predictions_df = scored_df.selectExpr(
        "doc_id", "p_insult > 0.5", "p_threat > 0.5", "is_toxic"
    )
    assert_rows_equal(
        predictions_df,
        [(doc_id, a > 0, b > 0, a + b > 0) for doc_id, (a, b) in enumerate(labels)],
    )
    assert not shuffled_columns(scored_df)


@pytest.mark.parametrize("stem", ["zug", "taremix"])
def test_detects_unseen_variants_of_abusive_words(spark, stem):
    # The stems are synthetic. The longer one shares a prefix with the non-toxic words.
    rng = random.Random(4)

    def make_text(doc_id):
        prefix = stem if doc_id % 5 == 0 else "taremil"
        variants = (
            prefix + "".join(rng.choices(string.ascii_lowercase, k=4)) for _ in range(3)
        )
        return f"{generate_text(rng, 60)} {' '.join(variants)}"

    docs_df = documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(300)])
    labels_df = spark.range(200).selectExpr("id AS doc_id", "int(id % 5 = 0) AS toxic")
    scored_df = score_toxicity(
        docs_df.filter("doc_id >= 200"), train_chain_from_flag(docs_df, labels_df)
    )
    assert_rows_equal(
        scored_df.select("doc_id", "is_toxic"),
        [(i, i % 5 == 0) for i in range(200, 300)],
    )


def test_last_classifier_uses_earlier_predictions(chain):
    assert [len(model.dense_weights) for model in chain.links.values()] == [1, 2, 3]
    assert min(chain.links["toxic"].dense_weights[1:]) > 0


def test_later_classifiers_train_on_out_of_fold_predictions(monkeypatch):
    seen_inputs = []

    class MemorizingModel:
        def __init__(self, rows, dense, labels, train_mask, penalty):
            self.known = labels & train_mask
            seen_inputs.append(dense)

        def predict(self, rows, dense):
            return 0.25 + self.known / 2

    monkeypatch.setattr(toxicity, "fit_logistic", MemorizingModel)
    features = SparseRows(8, np.arange(8), np.arange(8), np.ones(8))
    ChainTraining().fit(
        features, {"first": np.ones(8, bool), "second": np.ones(8, bool)}
    )
    assert seen_inputs[-1].tolist() == [[1, 0.25]] * 8


def test_flags_abuse_at_end_of_long_text_but_not_edge_cases(spark, chain):
    rng = random.Random(3)
    rows = [(None, text) for text in 2 * EDGE_CASE_TEXTS]
    rows += [
        (1, _generate_toxicity_text(rng, 0, 0, 50_000)),
        (2, _generate_toxicity_text(rng, 100, 0, 50_000)),
    ]
    scored_df = score_toxicity(
        add_conflicting_columns(documents(spark, rows), "is_toxic"), chain
    )
    expected = [(doc_id, doc_id == 2, "mine") for doc_id, _ in rows]
    assert_rows_equal(scored_df.select("doc_id", "is_toxic", "chances"), expected)


@pytest.mark.parametrize("rows", [[], [(1, "some words")]])
def test_flags_nothing_when_trained_without_labels(spark, rows):
    docs_df = documents(spark, rows)
    scored_df = score_toxicity(
        docs_df, train_chain_from_flag(docs_df, make_df(spark, _LABELS_SCHEMA, []))
    )
    assert_rows_equal(
        scored_df.select("p_toxic", "is_toxic"), [(0.5, False)] * len(rows)
    )


def test_training_sample_respects_size_limits(spark, monkeypatch):
    docs_df = documents(spark, [(i % 50, "one two six") for i in range(200)])
    labels_df = spark.range(100).selectExpr("id AS doc_id", "1 AS toxic")
    assert (
        sample_labelled_documents(
            docs_df, labels_df, [labels_df.toxic == 1], 20
        ).count()
        == 20
    )
    monkeypatch.setattr(ChainTraining, "fit", lambda self, sample, targets: sample.size)
    assert (
        train_chain(docs_df, labels_df, ["toxic"], ChainTraining(max_entries=31)) == 10
    )


def test_held_out_precision_and_recall(spark, large_dir):
    docs_df = load(spark, large_dir, "documents")
    labels_df = load(spark, large_dir, "labels")
    chain = train_chain_from_flag(docs_df, labels_df.filter("doc_id % 4 > 0"))
    held_out_df = score_toxicity(
        docs_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id"), chain
    )
    y_true, y_pred = np.array(
        to_sorted_rows(held_out_df.select("toxic", "is_toxic")), bool
    ).T
    assert y_true[y_pred].mean() > 0.97 and y_pred[y_true].mean() > 0.85

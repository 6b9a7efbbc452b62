import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from beatbook.llm.features import count_char_ngrams, count_words_and_stems
from beatbook.llm.language import (
    LanguageTraining,
    identify_language,
    train_language_model,
)
from beatbook.llm.queries import document_languages, load
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.llm.corpus import documents, generate_text, add_conflicting_columns
from tests.plans import shuffled_columns

# Syllables for synthetic languages. The second language is written in two scripts.
_LANGUAGES = [
    ("aa", "ta re mi no lu"),
    ("bb", "zh ko wy cz ebd"),
    ("bb", "жы ко вы чэ бд"),
]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (1, generate_text(rng, rng.randint(5, 200), syllables), lang)
        for lang, syllables in _LANGUAGES * 60
    ]
    rows += [rows[0]] * 100 + [
        (None, None, "cc"),
        (2, "123", "cc"),
        (3, "some words", None),
    ]
    config = LanguageTraining(max_rows_per_language=40)
    return train_language_model(add_conflicting_columns(documents(spark, rows)), config)


def test_hashed_feature_counts_match_exact_counts():
    texts = ["", "Éa éA, éab!", "42", "a", "walking walked WALKING walk 𝒳😀ж"]
    ngrams = count_char_ngrams(pa.array(texts), 3, 30)
    stems = count_words_and_stems(pa.array(texts), 20)
    for text, (_, ngram_counts), (_, stem_counts) in zip(texts, ngrams, stems):
        words = re.findall(r"[^\W\d_]+", text.lower())
        expected_ngrams = Counter(
            f" {word} "[i : i + size]
            for word in words
            for size in (1, 2, 3)
            for i in range(len(word) + 3 - size)
        )
        del expected_ngrams[" "]
        assert sorted(ngram_counts) == sorted(expected_ngrams.values())
        prefixes = [
            word[:size] for word in words for size in (3, 5, 7) if len(word) > size
        ]
        expected_terms = Counter(words + prefixes)
        assert sorted(stem_counts) == sorted(expected_terms.values())


def test_each_script_of_a_language_has_its_own_centroid(spark, model):
    rng = random.Random(2)
    rows = [
        (1, generate_text(rng, 100, syllables), lang)
        for lang, syllables in _LANGUAGES * 5
    ]
    predictions_df = identify_language(documents(spark, rows), model)
    assert set(model.languages) == {"aa", "bb"} and not shuffled_columns(predictions_df)
    assert predictions_df.filter(
        "accepted_lang = lang AND score BETWEEN 0.9 AND 1"
    ).count() == len(rows)


def test_rejects_unknown_languages_and_accepts_short_text(spark, model):
    unknown_text = generate_text(random.Random(3), 100, "tu ra ex qui om fi")
    predictions_df = identify_language(
        documents(spark, [(1, unknown_text), (2, "漢字"), (3, "tare")]), model
    )
    assert_rows_equal(
        predictions_df.select("doc_id", "accepted_lang"),
        [(1, "und"), (2, "und"), (3, "aa")],
    )
    assert {row.nearest_lang for row in predictions_df.collect()} == {"aa"}


def test_handles_edge_case_rows_and_scores_full_text(spark, model):
    rng = random.Random(4)
    long_text = generate_text(rng, 20, _LANGUAGES[0][1]) + generate_text(
        rng, 60_000, _LANGUAGES[2][1]
    )
    rows = [(None, None), (1, ""), (2, "12 !"), (2, "12 !"), (3, long_text)]
    predictions_df = identify_language(
        add_conflicting_columns(documents(spark, rows), "score"), model
    )
    expected = [(doc_id, "und", False, "mine") for doc_id, _ in rows[:-1]]
    actual_df = predictions_df.selectExpr(
        "doc_id", "nearest_lang", "score > 0", "nearest"
    )
    assert_rows_equal(actual_df, [*expected, (3, "bb", True, "mine")])


@pytest.mark.parametrize("rows", [[], [(1, "words without a language")]])
def test_language_is_undetermined_without_training_data(spark, rows):
    docs_df = documents(spark, rows)
    predictions_df = identify_language(docs_df, train_language_model(docs_df))
    assert_rows_equal(
        predictions_df.select("nearest_lang", "score"), [("und", 0.0)] * len(rows)
    )


def test_held_out_accuracy(spark, sample_dir):
    labeled_df = load(spark, sample_dir, "documents")
    predictions_df = document_languages(spark, sample_dir).join(labeled_df, "doc_id")
    rows = to_sorted_rows(
        predictions_df.selectExpr("doc_id", "held_out", "accepted_lang = lang")
    )
    assert all(
        is_held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, is_held_out, _ in rows
    )
    correct = [is_correct for _, is_held_out, is_correct in rows if is_held_out]
    assert sum(correct) > 0.98 * len(correct)

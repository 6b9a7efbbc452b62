import os
import random
from dataclasses import replace
from functools import cache
from itertools import cycle, islice
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from beatbook.llm.pieces import DEFAULT_MODEL, decode, encode, load_model
from beatbook.llm.queries import document_tokens
from beatbook.llm.viterbi import Segmenter
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.made_up import make_df

# Protobuf fragments appended to a model file to override its type and whitespace handling.
_UNIGRAM_MODEL_PROTO = bytes([0x12, 2, 0x18, 1])
_NO_DUMMY_PREFIX_PROTO = bytes([0x1A, 2, 0x18, 0])
_REMOVE_EXTRA_WHITESPACE_PROTO = bytes([0x1A, 2, 0x20, 1])


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def _reference_bpe_merge(text, scores):
    pieces = list(text)
    while candidates := [
        i for i in range(len(pieces) - 1) if pieces[i] + pieces[i + 1] in scores
    ]:
        i = max(candidates, key=lambda i: scores[pieces[i] + pieces[i + 1]])
        pieces[i : i + 2] = [pieces[i] + pieces[i + 1]]
    return pieces


@pytest.mark.parametrize("seed", range(20))
def test_segmentation_matches_brute_force(seed):
    rng = random.Random(seed)
    pieces = [
        "a",
        "b",
        *("".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(20)),
    ]
    scores = {piece: -float(rng.randint(1, 9)) for piece in pieces}
    text = "".join(rng.choices(["a", "b", "a" * 12], [9, 9, 1], k=120))

    @cache
    def best_score(start):
        candidates = (piece for piece in scores if text.startswith(piece, start))
        return max(
            (scores[piece] + best_score(start + len(piece)) for piece in candidates),
            default=0,
        )

    path = list(Segmenter(scores, is_bpe=False).segment(text))
    assert "".join(path) == text and sum(map(scores.get, path)) == best_score(0)
    assert list(Segmenter(scores, is_bpe=True).segment(text)) == _reference_bpe_merge(
        text, scores
    )


@pytest.mark.parametrize("is_bpe", [False, True])
def test_segments_infinite_stream_with_bounded_lookahead(is_bpe):
    consumed = []
    stream = (
        consumed.append(char) or char for char in cycle("anunbrokenstreamofletters")
    )
    emitted_length = 0
    for piece in islice(Segmenter(load_model().scores, is_bpe).segment(stream), 2000):
        emitted_length += len(piece)
        assert len(consumed) - emitted_length <= 2 * 16


def test_token_ids_match_sentencepiece_and_round_trip(spark, model_file, tmp_path):
    rng = random.Random(1)
    fragments = [
        *"aet .-\n\r\té漢😀",
        "the",
        "ing",
        "   ",
        " " * 17,
        "====",
        "<s>",
        "<0x41>",
        ");",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(500)]
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *texts, generate_text(rng, 50_000), "a" * 50_001]
        ),
        *[(None, "x")] * 2,
    ]
    add_conflicting_columns(documents(spark, rows), "ids").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    reference = SentencePieceProcessor(model_file=str(model_file))
    expected = [(0, None, None, True)]
    expected += [
        (doc_id, ids := reference.encode(text), len(ids), True)
        for doc_id, text in rows[1:]
    ]
    assert_rows_equal(document_tokens(spark, str(tmp_path)), expected)


def test_literal_whitespace_marker_round_trips(spark):
    model = load_model()
    decoded_df = documents(spark, [(1, "▁a ▁")]).select(
        decode(encode("text", model), model)
    )
    assert_rows_equal(decoded_df, [("▁a ▁",)])


def test_decodes_special_and_invalid_token_ids(spark):
    model = load_model()
    word_id = model.ids[" the"]
    lead_byte_id = model.byte_ids[0xC3]
    cases = [
        ([1, word_id, 2], "the"),
        ([word_id, -1, 10**6, None], "the" + " ⁇ " * 3),
        ([], ""),
    ]
    cases += [([lead_byte_id], "�"), (None, None)]
    ids_df = make_df(spark, "ids array<int>", [(ids,) for ids, _ in cases])
    assert_rows_equal(ids_df.select("ids", decode("ids", model)), cases)


def test_supports_unigram_models_and_models_without_byte_fallback(
    spark, model_file, tmp_path
):
    (tmp_path / "unigram").write_bytes(
        model_file.read_bytes() + _UNIGRAM_MODEL_PROTO + _NO_DUMMY_PREFIX_PROTO
    )
    model = load_model(str(tmp_path / "unigram"))
    reference = SentencePieceProcessor(model_file=str(tmp_path / "unigram"))
    # Avoid spaces: their -1e9 score in this vocabulary makes SentencePiece's 32-bit sums imprecise.
    text = (
        "theinternationalquestion"
        + generate_text(random.Random(2), 60).replace(" ", "")[:50]
    )
    docs_df = documents(spark, [(1, text)])
    assert_rows_equal(
        docs_df.select(encode("text", model)), [(reference.encode(text),)]
    )
    ids_without_fallback = encode("text", replace(model, byte_ids={}))
    assert_rows_equal(
        documents(spark, [(1, "\n")]).select(ids_without_fallback), [([0],)]
    )


def test_rejects_model_with_normalization(model_file, tmp_path):
    (tmp_path / "trimming").write_bytes(
        model_file.read_bytes() + _REMOVE_EXTRA_WHITESPACE_PROTO
    )
    with pytest.raises(ValueError, match="normalize"):
        load_model(str(tmp_path / "trimming"))


@pytest.mark.parametrize("rows", [[], [(1, "")]])
def test_encode_handles_empty_input_and_empty_text(spark, rows):
    assert_rows_equal(
        documents(spark, rows).select(encode("text", load_model())), [([],)] * len(rows)
    )

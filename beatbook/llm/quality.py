"""Quality filtering: two fixed rules, followed by interpretable rules learned from labels."""

import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from beatbook.functions import ColumnOrName
from beatbook.llm.decision_list import Rule, first_match, learn_rules
from beatbook.llm.rows import pack_rows, unpack_rows
from beatbook.llm.samples import sample_labelled_documents, sample_order
from beatbook.llm.texts import get_bytes_and_offsets, map_texts

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# UTF-8 bytes counted by each statistic. Every code point has exactly one byte outside 0x80-0xBF.
_BYTE_CLASSES = {
    "word_chars": bytes(
        {*range(0x80), *range(0xC0, 0x100)} - {*string.whitespace.encode()}
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_stops": b".!?",
}
STATISTICS = [
    "n_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_BYTE_CLASSES,
]


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign each distinct (first, second) pair a zero-based code in order of first appearance."""
    return pd.factorize(first.astype(np.int64) << 32 | second)[0]


def _factorize_tokens(token_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each non-blank token's row index and a code shared by equal tokens in that row."""
    tokens = token_lists.flatten().dictionary_encode()
    is_non_blank = pc.not_equal(pc.ascii_trim_whitespace(tokens.dictionary), "")
    mask = is_non_blank.to_numpy(zero_copy_only=False)[tokens.indices]
    row_indices = np.repeat(np.arange(len(token_lists)), token_lists.value_lengths())[
        mask
    ]
    return row_indices, _factorize_pairs(row_indices, tokens.indices.to_numpy()[mask])


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _in_repeated_window(word_codes: np.ndarray) -> np.ndarray:
    """Return a mask of words in repeated 8-grams. N-grams that span documents never repeat."""
    starts = np.arange(len(word_codes))
    ngrams = word_codes
    for half_width in (1, 2, 4):
        repeated_at = np.full(len(word_codes) + half_width, -1)
        repeated_at[starts] = np.where(np.bincount(ngrams)[ngrams] > 1, ngrams, -1)
        starts = np.flatnonzero(
            (repeated_at[:-half_width] >= 0) & (repeated_at[half_width:] >= 0)
        )
        ngrams = _factorize_pairs(repeated_at[starts], repeated_at[starts + half_width])
    starts = starts[np.bincount(ngrams)[ngrams] > 1]
    is_covered = np.zeros(len(word_codes), bool)
    for offset in range(8):
        is_covered[starts + offset] = True
    return is_covered


def _compute_statistics(texts: pa.Array) -> pa.Array:
    word_rows, word_codes = _factorize_tokens(pc.ascii_split_whitespace(texts))
    line_rows, line_codes = _factorize_tokens(pc.split_pattern(texts, "\n"))
    rows_by_stat = {
        "n_words": word_rows,
        "n_distinct_words": word_rows[_is_first_occurrence(word_codes)],
        "n_repeat_words": word_rows[_in_repeated_window(word_codes)],
        "n_lines": line_rows,
        "n_dup_lines": line_rows[~_is_first_occurrence(line_codes)],
    }
    counts = {
        name: np.bincount(rows, minlength=len(texts))
        for name, rows in rows_by_stat.items()
    }
    data, offsets = get_bytes_and_offsets(texts)
    byte_counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    counts |= {
        name: byte_counts[:, [*members]].sum(axis=1)
        for name, members in _BYTE_CLASSES.items()
    }
    return pa.record_batch(counts).to_struct_array()


def text_statistics(text: ColumnOrName) -> Column:
    """Compute a struct of `STATISTICS` over the full text. All counts are zero for null text.

    Words are split on ASCII whitespace. Lines are split on line feeds, and blank lines are ignored.
    `n_dup_lines` counts lines that duplicate an earlier line. `n_repeat_words` counts words in any
    8-gram that occurs more than once in the text.
    """
    fields = ", ".join(f"{name}: bigint" for name in STATISTICS)
    return map_texts(_compute_statistics, f"struct<{fields}>", text)


def _rule_features(statistics: Column) -> dict[str, Column]:
    """Return the features available to learned rules."""

    def ratio(numerator: str, denominator: str) -> Column:
        return statistics[numerator] / greatest(statistics[denominator], lit(1))

    return {
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "repeat_word_share": ratio("n_repeat_words", "n_words"),
        "dup_line_share": ratio("n_dup_lines", "n_lines"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "stops_per_word": ratio("n_stops", "n_words"),
        "chars_per_word": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "n_words": statistics["n_words"],
    }


def _base_failure_reason(statistics: Column) -> Column:
    n_words = statistics["n_words"]
    n_repeat_words = statistics["n_repeat_words"]
    return when(n_words < MIN_WORDS, f"n_words < {MIN_WORDS}").when(
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words,
        f"repeat_word_share > {MAX_REPEAT_PERCENT / 100}",
    )


def _rejection_reason(statistics: Column, rules: list[Rule]) -> Column:
    return coalesce(
        _base_failure_reason(statistics), first_match(rules, _rule_features(statistics))
    )


def learn_quality_rules(
    documents: DataFrame, labels: DataFrame, max_rows: int = 20_000
) -> list[Rule]:
    """Learn rules that reject documents whose `quality` in `labels` is 0.

    Training samples at most `max_rows` labelled documents, then excludes those that fail a fixed
    rule. Returns no rules unless both classes have usable labels.
    """
    statistics = col("statistics")
    features = _rule_features(col("statistics"))
    sample = (
        sample_labelled_documents(
            documents, labels, [~col("quality").cast("boolean")], max_rows
        )
        .select("doc_id", "flags", text_statistics("text").alias("statistics"))
        .orderBy(*sample_order())
        .limit(max_rows)
        .where(_base_failure_reason(statistics).isNull())
        .withColumns(features)
        .select(*features, col("flags")[0].alias("is_poor"))
        .toArrow()
        .to_pandas()
    )
    return learn_rules(sample[list(features)], sample["is_poor"].to_numpy(bool))


def assess_quality(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add the `STATISTICS`, `base_failed`, `kept` and `reason` (the rule that rejected the row).

    Each row is evaluated independently on its full text, without a shuffle. Null or empty text is
    rejected as too short.
    """
    statistics = col("statistics")
    return unpack_rows(
        pack_rows(documents, statistics=text_statistics("text")),
        **{name: statistics[name] for name in STATISTICS},
        base_failed=_base_failure_reason(statistics).isNotNull(),
        kept=_rejection_reason(statistics, rules).isNull(),
        reason=_rejection_reason(statistics, rules),
    )


def drop_low_quality(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """Return the rows that pass `assess_quality`, unchanged."""
    return documents.where(_rejection_reason(text_statistics("text"), rules).isNull())

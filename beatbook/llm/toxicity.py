"""Toxicity scoring with a linear classifier chain (Read, Pfahringer, Holmes and Frank, 2011).

Categories are predicted in sequence, and each model takes the probabilities of the preceding
categories as extra features. Training uses out-of-fold predictions for those features, so later
models learn how reliable the earlier ones are on unseen data.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, size, when, xxhash64

from beatbook.llm.features import SPARSE_ROW_SCHEMA, SparseRows, count_words_and_stems
from beatbook.llm.logistic import LinearModel, fit_logistic
from beatbook.llm.rows import pack_rows, unpack_rows
from beatbook.llm.samples import sample_labelled_documents
from beatbook.llm.texts import map_texts
from beatbook.workspace import materialize, release_materialized

# Common English words used to assign an abuse category to text already labelled as toxic.
SEED_WORDS = {
    "insult": (
        "idiot",
        "moron",
        "stupid",
        "dumb",
        "fool",
        "clown",
        "loser",
        "imbecile",
    ),
    "contempt": (
        "scum",
        "trash",
        "garbage",
        "vermin",
        "disgusting",
        "pathetic",
        "worthless",
    ),
}

_HASH_BITS = 20


def _extract_features(texts: pa.Array) -> SparseRows:
    """Return log term counts, mildly length-normalized so long texts do not dilute abusive words."""
    counts = count_words_and_stems(texts, _HASH_BITS)
    scale = (1 + counts.row_sums(counts.value) / 100) ** -0.25
    return counts.with_values(np.log1p(counts.value) * scale[counts.row])


@dataclass(frozen=True)
class ToxicityChain:
    """One model per category, in prediction order. The last model predicts overall toxicity."""

    links: Mapping[str, LinearModel]

    def probabilities(self, texts: pa.Array) -> pa.Array:
        features = _extract_features(texts)
        dense_features = np.ones((len(texts), 1))
        for model in self.links.values():
            dense_features = np.column_stack(
                [dense_features, model.predict(features, dense_features)]
            )
        return pa.StructArray.from_arrays(list(dense_features.T[1:]), list(self.links))


@dataclass(frozen=True)
class ChainTraining:
    """Training configuration for a classifier chain.

    The sample is capped at `max_rows` labelled documents and `max_entries` nonzero features in total
    (one per distinct word or stem in each document). `penalty` is the L2 regularization strength.
    """

    max_rows: int = 20_000
    max_entries: int = 6_000_000
    folds: int = 4
    penalty: float = 0.5

    def fit(
        self, features: SparseRows, targets: Mapping[str, np.ndarray]
    ) -> ToxicityChain:
        """Fit the chain, assigning duplicate texts to the same fold to prevent label leakage."""
        fold_ids = features.row_sums(features.column).astype(np.int64) % self.folds
        models = {}
        dense_features = np.ones((features.size, 1))
        for category, labels in targets.items():
            models[category] = fit_logistic(
                features, dense_features, labels, fold_ids >= 0, self.penalty
            )
            if len(models) == len(targets):
                break
            oof_predictions = np.zeros(features.size)
            for held_out in (fold_ids == fold for fold in range(self.folds)):
                model = fit_logistic(
                    features, dense_features, labels, ~held_out, self.penalty
                )
                oof_predictions[held_out] = model.predict(features, dense_features)[
                    held_out
                ]
            dense_features = np.column_stack([dense_features, oof_predictions])
        return ToxicityChain(models)


def _collect_within_budget(sample: DataFrame, max_entries: int) -> pa.Table:
    """Collect rows to the driver in pseudorandom order, up to `max_entries` features in total."""
    sample = materialize(
        sample.withColumn("draw", xxhash64("doc_id")), "toxicity-sample"
    )
    sizes = sample.select("draw", size("features.columns")).toArrow().sort_by("draw")
    over_budget = sizes["draw"].filter(
        np.cumsum(sizes[1], dtype=np.int64) > max_entries
    )
    is_within_budget = (
        col("draw") < over_budget[0].as_py() if len(over_budget) else lit(True)
    )
    collected = sample.filter(is_within_budget).toArrow().sort_by("draw")
    release_materialized(sample)
    return collected


def _train(
    sample: DataFrame, targets: Mapping[str, Column], training: ChainTraining
) -> ToxicityChain:
    features = map_texts(
        lambda texts: _extract_features(texts).to_arrow(), SPARSE_ROW_SCHEMA, "text"
    )
    labels = array(*targets.values()).alias("answers")
    rows = _collect_within_budget(
        sample.select("doc_id", labels, features.alias("features")),
        training.max_entries,
    )
    label_matrix = (
        np.array(rows["answers"].to_pylist(), bool).reshape(-1, len(targets)).T
    )
    return training.fit(
        SparseRows.from_arrow(rows["features"]), dict(zip(targets, label_matrix))
    )


def train_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    training: ChainTraining = ChainTraining(),
) -> ToxicityChain:
    """Train a chain on the binary `categories` columns of `labels`. List overall toxicity last.

    Labels with a null ID or category are ignored, and duplicate labels are counted once.
    """
    flags = [col(category).cast("boolean") for category in categories]
    sample = sample_labelled_documents(documents, labels, flags, training.max_rows)
    targets = {
        category: col("flags")[index] for index, category in enumerate(categories)
    }
    return _train(sample, targets, training)


def train_chain_from_flag(
    documents: DataFrame,
    labels: DataFrame,
    seed_words: Mapping[str, Sequence[str]] = SEED_WORDS,
    training: ChainTraining = ChainTraining(),
) -> ToxicityChain:
    """Train a chain when `labels` only provides a binary `toxic` flag.

    A toxic document is assigned to every category with a matching seed word, or to `implicit` if
    none match. Seed words are only used to derive training labels, not at inference time.
    """
    sample = sample_labelled_documents(
        documents, labels, [col("toxic").cast("boolean")], training.max_rows
    )
    is_toxic = col("flags")[0]

    def contains_any(words: Sequence[str]) -> Column:
        pattern = rf"(?iU)\b(?:{'|'.join(map(re.escape, words))})\b"
        return col("text").rlike(pattern).eqNullSafe(True)

    targets = {
        category: is_toxic & contains_any(words)
        for category, words in seed_words.items()
    }
    all_words = [word for words in seed_words.values() for word in words]
    targets |= {"implicit": is_toxic & ~contains_any(all_words), "toxic": is_toxic}
    return _train(sample, targets, training)


def score_toxicity(
    documents: DataFrame, chain: ToxicityChain, threshold: float = 0.5
) -> DataFrame:
    """Score the full `text`, adding a `p_CATEGORY` probability per category and an `is_toxic` flag.

    A text is toxic if the last probability exceeds `threshold`. Null texts and texts with no letters
    score 0. A chain trained on no rows scores 0.5, so it flags nothing at the default threshold.
    Rows are scored independently, without a shuffle.
    """
    fields = ", ".join(f"`{category}`: double" for category in chain.links)
    scored = pack_rows(
        documents,
        chances=map_texts(chain.probabilities, f"struct<{fields}>", "text"),
        has_letter=col("text").rlike(r"\p{L}"),
    )
    probabilities = {
        f"p_{category}": when(col("has_letter"), col("chances")[category]).otherwise(
            0.0
        )
        for category in chain.links
    }
    return unpack_rows(
        scored, **probabilities, is_toxic=list(probabilities.values())[-1] > threshold
    )

"""Nearest-centroid language identification with several centroids per language.

Each text is represented as a unit vector of TF-IDF weighted character n-grams. Spherical k-means
fits a few centroids per language, so that its scripts or registers need not share one. A text is
assigned the language of the centroid with the highest cosine similarity. It is rejected if it is
much farther from that centroid than training texts of the same language and similar length are.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    when,
    xxhash64,
)

from beatbook.llm.features import SPARSE_ROW_SCHEMA, SparseRows, count_char_ngrams
from beatbook.llm.rows import pack_rows, unpack_rows
from beatbook.llm.samples import sample_hashes_per_group
from beatbook.llm.texts import iter_chunks, map_texts, sanitize_text

UNDETERMINED = "und"

_MAX_MODEL_BYTES = 256 * 1024 * 1024
_MIN_TEXTS_PER_RADIUS = 5
_MIN_DEVIATION = 0.05


@dataclass(frozen=True)
class LanguageTraining:
    """Training parameters for a language identification model.

    Document frequencies and rejection radii are computed from all training texts. Only clustering
    uses a sample, of at most `max_rows_per_language` distinct texts. A rejection radius is the
    mean distance plus `deviations` standard deviations.
    """

    longest_gram: int = 3
    hash_bits: int = 16
    centroids_per_language: int = 4
    max_rows_per_language: int = 1000
    deviations: float = 4.0

    def count_grams(self, texts: pa.Array) -> SparseRows:
        return count_char_ngrams(texts, self.longest_gram, self.hash_bits)


@dataclass(frozen=True)
class _Vectorizer:
    training: LanguageTraining
    idf: np.ndarray

    def __call__(self, texts: pa.Array) -> SparseRows:
        counts = self.training.count_grams(texts)
        tfidf = (1 + np.log(counts.value)) * self.idf[counts.column]
        norms = np.sqrt(counts.row_sums(tfidf**2), dtype=np.float32)
        return counts.with_values(tfidf / norms[counts.row])


def _cosine_similarities(vectors: SparseRows, centroids: np.ndarray) -> np.ndarray:
    return np.array(
        [values @ centroids.take(columns, axis=0) for columns, values in vectors]
    )


@dataclass(frozen=True)
class LanguageModel:
    """A nearest-centroid classifier with one column of `centroids` per entry of `languages`.

    `radii` maps each language to its length classes and the cosine distance threshold for each.
    """

    vectorize: _Vectorizer
    languages: list[str]
    centroids: np.ndarray
    radii: dict[str, tuple[list[int], list[float]]] = field(default_factory=dict)

    def _nearest(self, texts: pa.Array) -> pa.Array:
        vectors = self.vectorize(texts)
        cosines = (
            _cosine_similarities(vectors, self.centroids).astype(np.float64).clip(0, 1)
        )
        languages = np.array(self.languages)[cosines.argmax(axis=1)]
        length_class = np.log2(1 + np.bincount(vectors.row, minlength=len(texts)))
        radius = np.ones(len(texts))
        for language in self.radii.keys() & set(languages):
            mask = languages == language
            radius[mask] = np.interp(length_class[mask], *self.radii[language], left=1)
        predictions = {
            "lang": languages,
            "score": cosines.max(axis=1),
            "radius": radius,
        }
        return pa.record_batch(
            predictions | {"length_class": length_class}
        ).to_struct_array()

    def nearest(self, text_col: str) -> Column:
        """Return the nearest centroid's `lang`, cosine `score` and `radius`, and `length_class`."""
        return_type = (
            "struct<lang: string, score: double, radius: double, length_class: double>"
        )
        return map_texts(self._nearest, return_type, text_col)


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}").eqNullSafe(True)


def _fit_vectorizer(
    labelled: DataFrame, num_docs: int, training: LanguageTraining
) -> _Vectorizer:
    num_features = 1 << training.hash_bits

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(num_features, np.int64)
        for texts in (chunk for batch in batches for chunk in iter_chunks(batch[0])):
            doc_freqs += np.bincount(
                training.count_grams(texts).column, minlength=num_features
            )
        yield pa.record_batch(
            {"gram": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    sanitized = labelled.select(sanitize_text("text").alias("text"))
    totals = (
        sanitized.mapInArrow(count_doc_freqs, "gram bigint, holders bigint")
        .groupBy("gram")
        .sum("holders")
    )
    ngram_ids, doc_freqs = (column.to_numpy() for column in totals.toArrow().columns)
    idf = 1 + np.log(
        (1 + num_docs) / (1 + np.bincount(ngram_ids, doc_freqs, num_features))
    )
    return _Vectorizer(training, idf.astype(np.float32))


def _spherical_kmeans(vectors: SparseRows, k: int, num_features: int) -> np.ndarray:
    """Run spherical k-means to convergence, initialized from the first `k` vectors.

    Returns the centroids as unit-norm columns.
    """
    assignments = np.where(np.arange(vectors.size) < k, np.arange(vectors.size), k)
    score = 0.0
    while True:
        flat_indices = (
            vectors.column.astype(np.int64) * (k + 1) + assignments[vectors.row]
        )
        sums = np.bincount(flat_indices, vectors.value, num_features * (k + 1)).reshape(
            num_features, -1
        )[:, :-1]
        sums = sums[:, sums.any(axis=0)]
        centroids = np.ascontiguousarray(
            sums / np.linalg.norm(sums, axis=0), np.float32
        )
        cosines = _cosine_similarities(vectors, centroids)
        if not cosines.size:
            return centroids
        assignments = cosines.argmax(axis=1)
        prev_score = score
        score = cosines.max(axis=1).mean()
        if score < prev_score + 1e-5:
            return centroids


def _fit_centroids(labelled: DataFrame, vectorizer: _Vectorizer) -> pa.Table:
    training = vectorizer.training

    def cluster_sample(sample: pa.Table) -> pa.Table:
        vectors = SparseRows.from_arrow(sample.sort_by("draw")["vector"])
        centroids = _spherical_kmeans(
            vectors, training.centroids_per_language, 1 << training.hash_bits
        )
        return pa.table(
            {"lang": sample["lang"][:1], "centroids": [centroids.T.tobytes()]}
        )

    hashed = labelled.withColumn("draw", xxhash64("text"))
    sampled_hashes = sample_hashes_per_group(
        hashed, "lang", training.max_rows_per_language
    )
    vector = map_texts(
        lambda texts: vectorizer(texts).to_arrow(), SPARSE_ROW_SCHEMA, "text"
    )
    return (
        hashed.join(broadcast(sampled_hashes), ["lang", "draw"], "left_semi")
        .dropDuplicates(["lang", "draw"])
        .select("lang", "draw", vector.alias("vector"))
        .groupBy("lang")
        .applyInArrow(cluster_sample, "lang string, centroids binary")
        .toArrow()
        .sort_by("lang")
    )


def _fit_rejection_radii(
    labelled: DataFrame, model: LanguageModel
) -> dict[str, tuple[list[int], list[float]]]:
    distance = 1 - col("nearest.score")
    stddev = greatest(F.stddev(distance), lit(_MIN_DEVIATION))
    radius = F.round(avg(distance) + model.vectorize.training.deviations * stddev, 6)
    radii = (
        labelled.select("lang", model.nearest("text").alias("nearest"))
        .groupBy("lang", F.round("nearest.length_class").alias("length_class"))
        .agg(radius.alias("radius"), count("*").alias("texts"))
        .where(col("texts") >= _MIN_TEXTS_PER_RADIUS)
        .toArrow()
        .sort_by("length_class")
        .to_pandas()
    )
    by_language = radii.groupby("lang")
    return {
        lang: (list(group.length_class), list(group.radius))
        for lang, group in by_language
    }


def train_language_model(
    documents: DataFrame, training: LanguageTraining = LanguageTraining()
) -> LanguageModel:
    """Train a model on the rows with a non-null `lang` and at least one letter in `text`."""
    labelled = documents.select("lang", "text").where(
        col("lang").isNotNull() & _has_letter()
    )
    num_docs, num_languages = labelled.agg(count("*"), count_distinct("lang")).first()
    num_features = 1 << training.hash_bits
    if (
        4 * num_features * num_languages * training.centroids_per_language
        > _MAX_MODEL_BYTES
    ):
        raise ValueError(
            f"too many centroids or hash bits for a model of {num_languages} languages"
        )
    vectorizer = _fit_vectorizer(labelled, num_docs, training)
    labelled_centroids = [
        (row["lang"], centroid)
        for row in _fit_centroids(labelled, vectorizer).to_pylist()
        for centroid in np.frombuffer(row["centroids"], np.float32).reshape(
            -1, num_features
        )
    ]
    if not labelled_centroids:
        return LanguageModel(
            vectorizer, [UNDETERMINED], np.zeros((num_features, 1), np.float32)
        )
    languages, centroids = zip(*labelled_centroids)
    model = LanguageModel(vectorizer, list(languages), np.column_stack(centroids))
    return replace(model, radii=_fit_rejection_radii(labelled, model))


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Classify each full `text`, adding `nearest_lang`, its cosine `score` and `accepted_lang`.

    `accepted_lang` is `und` for a text outside the rejection radius. Both languages are `und`,
    with score 0, if the text is null or has no letters, or if the model was trained on no rows.
    Ties go to the language that sorts first. Rows are classified independently, without a shuffle.
    """
    packed = pack_rows(
        documents, nearest=model.nearest("text"), has_letter=_has_letter()
    )
    has_letter = col("has_letter")
    language = col("nearest.lang")
    is_within_radius = 1 - col("nearest.score") < least("nearest.radius", lit(1.0))
    return unpack_rows(
        packed,
        nearest_lang=when(has_letter, language).otherwise(UNDETERMINED),
        score=when(has_letter, col("nearest.score")).otherwise(0.0),
        accepted_lang=when(has_letter & is_within_radius, language).otherwise(
            UNDETERMINED
        ),
    )

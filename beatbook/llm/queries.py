"""Queries that run each corpus operator on a full stored table with its default settings.

`data_dir` holds the tables as `NAME.parquet`: `documents` (doc_id, text, lang, source, n_chars),
`labels` (doc_id, quality, toxic), `embeddings` (vec_id, embedding, label) and `pages` (page_id,
url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from beatbook.llm import pieces
from beatbook.llm.embedding_dedup import find_near_duplicate_vectors
from beatbook.llm.html_text import extract_main_text, induce_wrappers
from beatbook.llm.language import identify_language, train_language_model
from beatbook.llm.mixing import allocate_copies, assign_cyclic_weights
from beatbook.llm.quality import assess_quality, learn_quality_rules
from beatbook.llm.secret_scan import BASE_DETECTORS, find_secrets
from beatbook.llm.simhash import find_near_duplicate_groups
from beatbook.llm.toxicity import score_toxicity, train_chain_from_flag

SOURCE_WEIGHTS = (5, 2, 1)

# DuckDB reference query for `embedding_duplicates`, using an all-pairs comparison.
EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, vec_id, label,
        CASE WHEN len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
            AND len(list_filter(embedding, lambda x: x != 0)) > 0
        THEN embedding::DOUBLE[] END AS vector
    FROM embeddings
), links AS MATERIALIZED (
    SELECT a.row_no, b.row_no AS other
    FROM vectors a JOIN vectors b ON a.label = b.label AND a.row_no != b.row_no
    WHERE CASE WHEN len(a.vector) = len(b.vector)
        THEN list_cosine_similarity(a.vector, b.vector) >= 0.98 END
), reached AS (
    SELECT row_no, vec_id FROM vectors
    UNION
    SELECT links.other, reached.vec_id FROM reached JOIN links USING (row_no)
)
SELECT vec_id,
    (SELECT count(*) FROM links WHERE links.row_no = vectors.row_no) AS n_links,
    component_id,
    coalesce(vec_id = component_id, false) AS kept
FROM vectors
JOIN (SELECT row_no, min(vec_id) AS component_id FROM reached GROUP BY 1) USING (row_no)
"""


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and group, at cosine similarity >= 0.98 within its label."""
    return find_near_duplicate_vectors(load(spark, data_dir, "embeddings"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and near-duplicate group, at Hamming distance <= 2."""
    return find_near_duplicate_groups(load(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, type of toxicity and toxic flag."""
    documents = load(spark, data_dir, "documents").select("doc_id", "text")
    chain = train_chain_from_flag(documents, load(spark, data_dir, "labels"))
    return score_toxicity(documents, chain).drop("text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with a 20% holdout.

    Documents with a null id are in neither the training set nor the holdout set.
    """
    documents = load(spark, data_dir, "documents")
    fold = crc32(col("doc_id").cast("string")) % 5
    return identify_language(
        documents, train_language_model(documents.filter(fold != 0))
    ).select(
        "doc_id",
        fold.eqNullSafe(0).alias("held_out"),
        col("nearest_lang").alias("lang_pred"),
        "score",
        "accepted_lang",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base finding counts and checksum, and the spans of all findings."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(findings, lambda x: concat_ws(":", x.kind, x.start, x.end))
        return array_join(spans, ",")

    base_kinds = [detector.name for detector in BASE_DETECTORS]
    return find_secrets(
        load(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            size(filter_findings(name)).cast("bigint").alias(f"n_{name}")
            for name in base_kinds
        ),
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def document_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    model = pieces.load_model(model_path)
    documents = load(spark, data_dir, "documents")
    return documents.withColumn("ids", pieces.encode("text", model)).select(
        "doc_id",
        "ids",
        array_size("ids").cast("bigint").alias("n_tokens"),
        pieces.decode("ids", model).eqNullSafe(col("text")).alias("round_trip"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    pages = load(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, induce_wrappers(pages)).select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix weighted by `SOURCE_WEIGHTS`."""
    documents = load(spark, data_dir, "documents")
    sampled_words = (col("size") * col("copies")).alias("taken")
    return allocate_copies(
        documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "copies",
        "inclusion",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, whether it is kept, and any rejection reason."""
    documents = load(spark, data_dir, "documents")
    rules = learn_quality_rules(documents, load(spark, data_dir, "labels"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return assess_quality(documents, rules).select(
        "doc_id", *count_cols, "base_failed", "kept", "reason"
    )

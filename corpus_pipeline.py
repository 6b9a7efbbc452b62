"""Build a tokenized corpus from raw documents: filter, deduplicate, redact, mix and tokenize.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages but the last preserve their input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, length

from beatbook.llm import mixing, pieces, quality, secret_scan, simhash
from beatbook.llm.queries import SOURCE_WEIGHTS, load
from beatbook.workspace import materialize, release_materialized


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have null text or fail the fixed rules or those learned from `labels`."""
    rules = quality.learn_quality_rules(docs, load(spark, sf_dir, "labels"))
    return quality.drop_low_quality(docs, rules)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, the one with the smallest id, per group of exact or near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute `n_chars`. No rows are dropped."""
    return secret_scan.redact_secrets(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times so that every source, including null, meets its weight."""
    return mixing.mix_sources(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token ids. Null text yields null ids."""
    token_ids = pieces.encode("text", pieces.load_model()).alias("ids")
    encoded = docs.select("doc_id", "lang", "source", token_ids)
    return encoded.withColumn("n_tokens", array_size("ids").cast("bigint"))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mix", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the `STAGES` to `documents`, writing each result to shared storage as Parquet."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir), name)
        release_materialized(previous_docs)
    return docs

"""Size-bounded samples for model training. Results do not depend on partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, broadcast, col, lit, pmod, xxhash64


def sample_order() -> list[Column]:
    """Return sort keys for a deterministic pseudorandom ordering of documents."""
    return [xxhash64("doc_id"), col("doc_id")]


def sample_hashes_per_group(
    df: DataFrame, group_col: str, max_per_group: int
) -> DataFrame:
    """Sample at most `max_per_group` distinct values of the hash column `draw` per group.

    Takes the minimum from each of `max_per_group` hash buckets, so a group's rows never have to be
    shuffled to a single partition.
    """
    buckets = df.groupBy(group_col, pmod("draw", lit(max_per_group)))
    return buckets.agg(F.min("draw").alias("draw")).select(group_col, "draw")


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, flags: list[Column], max_rows: int
) -> DataFrame:
    """Sample at most `max_rows` labelled documents, returning `doc_id`, `text` and a `flags` array.

    `flags` are boolean expressions over `labels`. Labels with a null id or flag are ignored. If an
    id has multiple labels, a flag is true when it is true for any of them. If an id has multiple
    texts, the lexicographically smallest is used.
    """
    label_flags = labels.select(
        "doc_id", *(flag.alias(f"flag_{i}") for i, flag in enumerate(flags))
    )
    sampled_labels = (
        label_flags.dropna()
        .groupBy("doc_id")
        .agg(array(*map(bool_or, label_flags.columns[1:])).alias("flags"))
        .join(documents.select("doc_id").distinct(), "doc_id")
        .orderBy(*sample_order())
        .limit(max_rows)
    )
    return (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "flags")
        .agg(F.min("text").alias("text"))
    )

"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source whose target is 2.4 times its size contributes two guaranteed copies of every document.
The remaining 0.4 is sampled without replacement: each document gets an inclusion probability,
documents are ranked by their random odds divided by their inclusion odds, and the lowest ranks are
selected. The sample size is fixed in words rather than rows, because targets are set in words.

Only sizes and hashes are shuffled. Each source's sample reduces to a single cutoff rank, so
selection can be evaluated independently for each document.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    regexp_count,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from beatbook.llm.rows import null_safe_key, pack_rows, unpack_rows
from beatbook.llm.texts import WORD_PATTERN
from beatbook.operators.ranking import rank_all
from beatbook.operators.running import running, with_range_buckets
from beatbook.operators.skew import join_lookup
from beatbook.workspace import materialize, release_materialized

_STUB_WORDS = 50


def prefer_full_documents(size: Column) -> Column:
    """Return a sampling preference near 0 for stubs and near 1 for several hundred words."""
    return size / (size + _STUB_WORDS)


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight`, cycling through `pattern` in code point order, nulls last."""
    sources = rank_all(
        documents.select("source").distinct(), [asc_nulls_last("source")]
    )
    weight = lit([float(weight) for weight in pattern])[
        (col("place") - 1) % len(pattern)
    ]
    return sources.select("source", weight.alias("weight"))


def _with_targets(sources: DataFrame, total_share: float, max_copies: int) -> DataFrame:
    """Allocate target word counts by weight, redistributing the excess from capped sources."""
    weight = col("weight")
    capacity = max_copies * col("source_size")
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= words_per_weight * weight
        remaining = total_share * F.sum("source_size") - zeroifnull(
            F.sum(when(is_capped, capacity))
        )
        (next_rate,) = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()
        if next_rate is None or next_rate <= words_per_weight:
            return sources.withColumn(
                "target", least(capacity, words_per_weight * weight)
            )
        words_per_weight = next_rate


def _compute_quotas(
    doc_stats: DataFrame, weights: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Compute each source's `target`, guaranteed copies (`certain`) and words left `to_sample`."""
    weights = weights.groupBy(null_safe_key("source").alias("source")).agg(
        F.max(nanvl("weight", lit(0.0))).alias("weight")
    )
    mean_preference = try_divide(F.sum(col("size") * col("preference")), F.sum("size"))
    sources = (
        doc_stats.groupBy("source")
        # Round to remove floating-point noise caused by the order in which partitions are summed.
        .agg(
            F.sum("size").alias("source_size"),
            F.round(mean_preference, 6).alias("typical"),
        )
        .join(weights, "source", "left")
        .withColumn("weight", greatest("weight", lit(0.0)))
    )
    return (
        _with_targets(materialize(sources, "sources"), total_share, max_copies)
        .withColumn("certain", zeroifnull(floor(try_divide("target", "source_size"))))
        .withColumn("to_sample", expr("target - certain * source_size"))
    )


def _odds(probability: Column) -> Column:
    return try_divide(probability, 1 - probability)


def _sampling_fraction() -> Column:
    return zeroifnull(try_divide("to_sample", "source_size"))


def _inclusion_probability() -> Column:
    """Return a probability in [0, 1] whose size-weighted sum is the number of words to sample."""
    fraction = _sampling_fraction()
    return fraction + fraction * (1 - fraction) * zeroifnull(
        col("preference") - col("typical")
    )


def _pareto_rank() -> Column:
    return try_divide(_odds(col("draw")), _odds(_inclusion_probability()))


def _compute_rank_cutoffs(doc_stats: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find the rank per source at which the cumulative word count is closest to `to_sample`."""
    ranked = (
        join_lookup(doc_stats, quotas.filter("to_sample > 0"), ["source"])
        .withColumns(
            {"rank": _pareto_rank(), "source_odds": _odds(_sampling_fraction())}
        )
        .groupBy("source", "to_sample", "source_odds", "rank")
        .agg(F.sum("size").alias("size"))
    )
    # Increases with rank and is nearly uniform, so buckets are balanced for any source size.
    quantile = 1 - 1 / (1 + col("rank") * col("source_odds"))
    bucketed, bucket_cols = with_range_buckets(
        ranked, [floor(quantile * 2**bits) for bits in (8, 18)]
    )
    return (
        running(bucketed, ["source"], bucket_cols, ["rank"], totals={"before": "size"})
        .filter("before + size / 2 <= to_sample")
        .groupBy("source")
        .agg(F.max("rank").alias("cutoff"))
    )


def _with_copies(
    documents: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_copies: int = 3,
    preference: Callable[[Column], Column] = prefer_full_documents,
    seed: int = 0,
) -> DataFrame:
    size = zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("bigint")
    draw = (shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12) + 0.5) / 2**52
    packed = pack_rows(documents, source=null_safe_key("source"), size=size, draw=draw)
    clamped_preference = least(greatest(preference(col("size")), lit(0.0)), lit(1.0))
    packed = packed.withColumn("preference", clamped_preference)

    doc_stats = materialize(packed.drop("row"), "sizes")
    quotas = _compute_quotas(doc_stats, weights, total_share, max_copies)
    plan = materialize(
        quotas.join(_compute_rank_cutoffs(doc_stats, quotas), "source", "left"), "mix"
    )
    release_materialized(doc_stats)
    is_sampled = (_pareto_rank() <= col("cutoff")).eqNullSafe(True)
    copies = col("certain") + is_sampled.cast("bigint")
    return join_lookup(packed, plan, ["source"]).withColumn("copies", copies)


def allocate_copies(documents: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Add each row's `size`, `source_size`, `target`, `inclusion` probability and `copies`.

    `weights` has a `weight` for each `source`. Options:

    - `total_share`: output word count as a multiple of the input word count. Default 1.
    - `max_copies`: maximum number of copies of a document, as an integer. Default 3.
    - `preference`: maps size to a value in [0, 1]; higher values are more likely to be sampled.
    - `seed`: random seed. The sample does not depend on row order or partitioning.

    A source deviates from its target by at most half a document. Rows with the same id and text
    count as one document and are sampled together. Null sources form their own group, and null text
    has size 0. Sources with no words or no positive weight contribute nothing. If a source has
    multiple weights, the largest is used.
    """
    output_cols = {name: name for name in ("size", "source_size", "target", "copies")}
    return unpack_rows(
        _with_copies(documents, weights, **options),
        **output_cols,
        inclusion=_inclusion_probability()
    )


def mix_sources(documents: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Return each row of `documents` unchanged, once per copy assigned by `allocate_copies`."""
    repeats = array_repeat(lit(0), col("copies").cast("int"))
    return unpack_rows(
        _with_copies(documents, weights, **options).select("row", explode(repeats))
    )

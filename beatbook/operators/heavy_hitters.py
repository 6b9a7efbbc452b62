"""Single-pass heavy hitters using mergeable Misra-Gries summaries (Agarwal et al., 2012)."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from beatbook.workspace import materialize


def _merge_summaries(
    summaries: list[pa.Table], keys: Sequence[str], max_counters: int
) -> pa.Table:
    """Sum `estimate` by key, then decrement all equally until at most `max_counters` remain."""
    merged = pa.concat_tables(summaries).group_by(keys, use_threads=False)
    merged = merged.aggregate([("estimate", "sum")])
    counts = merged["estimate_sum"].to_numpy()
    if len(counts) > max_counters:
        counts = counts - np.partition(counts, -max_counters - 1)[-max_counters - 1]
    return (
        merged.select(keys)
        .append_column("estimate", pa.array(counts))
        .filter(counts > 0)
    )


def find_heavy_hitters(df: DataFrame, keys: Sequence[str], one_in: int) -> DataFrame:
    """Return the keys found in at least 1/`one_in` of the rows, with `estimate` and `total_rows`.

    Estimates never overcount, and undercount by less than a quarter of the threshold. There are
    therefore no false negatives, and no key below three quarters of the threshold is returned. Each
    task emits a bounded number of counters, so the long tail is never shuffled. `keys` must not
    contain nulls.
    """
    max_counters = 4 * one_in
    weighted = df.select(*keys, lit(1).cast("long").alias("estimate"))

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries, row_count = [], 0
        for batch in batches:
            row_count += len(batch)
            summaries.append(pa.table(batch.columns, names=batch.schema.names))
            if sum(map(len, summaries)) > 16 * max_counters:
                summaries = [_merge_summaries(summaries, keys, max_counters)]
        if summaries:
            summary = _merge_summaries(summaries, keys, max_counters)
            yield from summary.to_batches()
            # A sentinel row with null keys carries the partition's exact row count.
            yield pa.RecordBatch.from_pylist([{"estimate": row_count}], summary.schema)

    estimates = (
        weighted.mapInArrow(summarize_partition, weighted.schema.toNullable())
        .groupBy(*keys)
        .agg(F.sum("estimate").alias("estimate"))
    )
    estimates = materialize(estimates, "estimates")
    total_rows = estimates.filter(col(keys[0]).isNull()).select("estimate").scalar()
    return (
        estimates.dropna(subset=list(keys))
        .withColumn("total_rows", total_rows)
        .filter(col("estimate") * max_counters >= 3 * col("total_rows"))
    )

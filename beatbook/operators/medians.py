"""Exact medians for groups of any size, using iterative histogram refinement to avoid a full sort.

A per-group histogram identifies the buckets containing the median and counts the values on either
side. Only values in those buckets are processed further, with a finer histogram if too many remain.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, floor, greatest, lit

from beatbook.operators.rows import count_by
from beatbook.operators.skew import join_lookup
from beatbook.workspace import materialize


def _find_median_buckets(
    df: DataFrame, keys: Sequence[str], bucket: Column
) -> DataFrame:
    """Return the one or two buckets per group that contain its middle values.

    A bucket qualifies when its `below` and `above` counts are each at most half the group size.
    """
    # Values from the same parent bucket share the same `below` and `above` counts.
    partition_cols = [*keys, "below", "above"]
    bucket_window = Window.partitionBy(*partition_cols).orderBy("bucket")
    running_count = F.sum("inside").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    total_count = F.sum("inside").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    below = col("below")
    inside = col("inside")
    above = col("above")
    return (
        count_by(df, *partition_cols, bucket.alias("bucket"), name="inside")
        .withColumns(
            {
                "below": below + running_count - inside,
                "above": above + total_count - running_count,
            }
        )
        .filter(2 * greatest(below, above) <= below + inside + above)
    )


def exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    bucket_bits: Sequence[int] = (14, 30, 46),
    max_sorted: int = 100_000,
) -> DataFrame:
    """Compute the exact median of the double column `value`, grouped by `keys`.

    Returns each group's `median` and row count (`values`). For an even count, the median is the
    mean of the two middle values. `df` must not contain nulls and is scanned once per histogram.

    `bucket_bits` sets each histogram's precision in fractional bits, so a fine bucket never spans
    two coarse ones. The defaults suit coordinates in degrees. Refinement stops early once no median
    bucket has more than `max_sorted` rows.
    """
    candidates = df.withColumns({"below": lit(0), "above": lit(0)})
    for bits in bucket_bits:
        bucket = floor(col("value") * 2.0**bits)
        median_buckets = materialize(
            _find_median_buckets(candidates, keys, bucket), "middle-buckets"
        )
        candidates = join_lookup(
            candidates.select(*keys, "value", bucket.alias("bucket")),
            median_buckets,
            [*keys, "bucket"],
        )
        if median_buckets.filter(col("inside") > max_sorted).isEmpty():
            break
    return (
        _find_median_buckets(candidates, keys, col("value"))
        .groupBy(*keys)
        .agg(
            avg("bucket").alias("median"), expr("max(below + inside + above) AS values")
        )
    )

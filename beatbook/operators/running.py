"""Running totals and previous values over ordered groups of any size.

A regular window sends a whole group to one task. Here a group is split into *range buckets*,
contiguous ranges of its sort order. Each bucket is windowed independently and then combined with
the aggregates of the preceding buckets. Buckets nest from coarse to fine, so the windows over those
aggregates are bounded too.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    last,
    max_by,
    min_by,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from beatbook.functions import ColumnOrName, as_column
from beatbook.operators.skew import find_hot_keys


def integer_range_buckets(number: ColumnOrName) -> list[Column]:
    """Return range buckets for 64-bit integers; the finest hold at most 16,384 distinct values."""
    return [shiftright(number, 39), shiftright(number, 14)]


def time_range_buckets(seconds: ColumnOrName) -> list[Column]:
    """Return range buckets for epoch seconds, each about three days long."""
    return [shiftright(seconds, 18)]


def with_range_buckets(
    df: DataFrame, buckets: Sequence[Column]
) -> tuple[DataFrame, list[str]]:
    """Add range bucket columns and return the DataFrame and the new column names.

    `buckets` must be listed from coarse to fine and increase with the sort order.
    """
    columns = {f"_slice_{level}": bucket for level, bucket in enumerate(buckets)}
    return df.withColumns(columns), list(columns)


def with_hot_key_range_buckets(
    df: DataFrame, sample: DataFrame, keys: Sequence[str], buckets: Sequence[Column]
) -> tuple[DataFrame, list[str]]:
    """Like `with_range_buckets`, but split only hot keys, and only as finely as their skew needs.

    All other groups stay unsplit and cost a regular window. Hot keys are detected in `sample`, the
    result of `sample_rows` on `df` or on a cheaper DataFrame with the same distribution.
    """
    bucket_cols: list[str] = []
    for bucket in buckets:
        hot_keys = find_hot_keys(
            sample.dropna(subset=[*keys, *bucket_cols]), [*keys, *bucket_cols]
        )
        if not hot_keys:
            break
        bucket_id = when(col("_tasks").isNotNull(), bucket).otherwise(
            0 if bucket_cols else None
        )
        bucket_cols.append(f"_slice_{len(bucket_cols)}")
        df = (
            hot_keys.with_tasks(df)
            .withColumn(bucket_cols[-1], bucket_id)
            .drop("_tasks")
        )
        sample = (
            hot_keys.with_tasks(sample)
            .withColumn(bucket_cols[-1], bucket_id)
            .drop("_tasks")
        )
    return df, bucket_cols


def running(
    df: DataFrame,
    keys: Sequence[str],
    bucket_cols: Sequence[str],
    order_by: Sequence[str],
    *,
    totals: Mapping[str, ColumnOrName] | None = None,
    previous: Mapping[str, ColumnOrName] | None = None,
    descending: bool = False,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group, excluding the current row.

    `totals` maps output columns to the values to sum, giving 0 for the first row. `previous` maps
    output columns to the values whose last non-null occurrence to take. `keys` must not be null.
    The order of tied rows is nondeterministic.
    """
    totals = {name: as_column(value) for name, value in (totals or {}).items()}
    previous = {name: as_column(value) for name, value in (previous or {}).items()}
    partition_cols = [*keys, *bucket_cols]
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*(desc(name) if descending else asc(name) for name in order_by))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    windowed = df.withColumns(
        {name: zeroifnull(F.sum(value).over(window)) for name, value in totals.items()}
        | {
            name: last(value, ignorenulls=True).over(window)
            for name, value in previous.items()
        }
    )
    if not bucket_cols:
        return windowed

    last_by = min_by if descending else max_by
    # Filtering on every partition column lets the coarser levels reuse the same bucket aggregates.
    is_bucketed = " AND ".join(f"`{name}` IS NOT NULL" for name in partition_cols)
    bucket_aggregates = (
        df.filter(is_bucketed)
        .groupBy(*partition_cols)
        .agg(
            *(F.sum(value).alias(name) for name, value in totals.items()),
            *(
                last_by(value, when(value.isNotNull(), struct(*order_by))).alias(name)
                for name, value in previous.items()
            ),
        )
    )
    carry_cols = {name: f"_carried_{name}" for name in totals | previous}
    carryover = running(
        bucket_aggregates,
        keys,
        bucket_cols[:-1],
        bucket_cols[-1:],
        totals={carry_cols[name]: name for name in totals},
        previous={carry_cols[name]: name for name in previous},
        descending=descending,
    )
    return (
        windowed.join(
            carryover.select(*partition_cols, *carry_cols.values()),
            partition_cols,
            "left",
        )
        .withColumns(
            {name: col(name) + zeroifnull(carry_cols[name]) for name in totals}
            | {name: coalesce(name, carry_cols[name]) for name in previous}
        )
        .drop(*carry_cols.values())
    )

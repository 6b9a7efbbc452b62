"""Apply the source's row limit to each incident extract."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from beatbook.operators.running import (
    integer_range_buckets,
    running,
    with_range_buckets,
)
from beatbook.operators.skew import join_lookup
from beatbook.workspace import materialize

ROW_CAP = 300_000

_MAX_FILTER_TERMS = 100


def _pushdown_filter(selected_buckets: DataFrame, order_by: str) -> Column:
    """Build a Parquet pushdown predicate that skips rows past each source's selected buckets.

    Returns an always-true predicate if there are no sources or more than `_MAX_FILTER_TERMS`.
    """
    upper_bounds = (
        selected_buckets.groupBy("source_id").max("last").take(_MAX_FILTER_TERMS + 1)
    )
    terms = [
        f"(source_id = {source_id} AND `{order_by}` <= {bound})"
        for source_id, bound in upper_bounds
    ]
    return (
        expr(" OR ".join(terms)) if 0 < len(terms) <= _MAX_FILTER_TERMS else lit(True)
    )


def cap_rows_per_source(
    df: DataFrame, order_by: str = "row_no", n: int = ROW_CAP
) -> DataFrame:
    """Keep the first `n` rows per integer `source_id`, ordered by the unique integer `order_by`.

    Adds `place`, the 1-based row number, and `source_rows`, the extract's row count before capping.
    Rows are first counted per range bucket, so only buckets starting below the limit are read in full.
    """
    bucketed, bucket_columns = with_range_buckets(
        df, integer_range_buckets(col(order_by).cast("long"))
    )
    bucket_keys = ["source_id", bucket_columns[-1]]
    bucket_sizes = bucketed.groupBy("source_id", *bucket_columns).agg(
        count("*").alias("slice_rows"), F.max(order_by).alias("last")
    )
    bucket_sizes = materialize(bucket_sizes, "slice-sizes")
    bucket_offsets = running(
        bucket_sizes,
        ["source_id"],
        bucket_columns[:-1],
        bucket_columns[-1:],
        totals={"rows_before": "slice_rows"},
    )
    source_sizes = bucket_sizes.groupBy("source_id").agg(
        F.sum("slice_rows").alias("source_rows")
    )
    selected_buckets = (
        bucket_offsets.filter(col("rows_before") < n)
        .join(source_sizes, "source_id")
        .select(*bucket_keys, "rows_before", "source_rows", "last")
    )
    selected_buckets = materialize(selected_buckets, "capped-slices")
    row_number = col("rows_before") + F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy(order_by)
    )
    return (
        join_lookup(
            bucketed.filter(_pushdown_filter(selected_buckets, order_by)),
            selected_buckets.drop("last"),
            bucket_keys,
        )
        .select(*df.columns, row_number.alias("place"), "source_rows")
        .filter(col("place") <= n)
    )

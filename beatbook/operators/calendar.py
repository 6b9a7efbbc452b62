"""Gap filling for sparse time series of counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence

from beatbook.workspace import materialize


def fill_periods(
    counts: DataFrame, keys: Sequence[str], period_column: str
) -> DataFrame:
    """Sum `incidents` by key and period, zero-filling gaps from the earliest to the latest period.

    `period_column` holds an integer day, week or month index. The result is partitioned by key, so a
    window over each series needs no further shuffle. Rows per key are bounded by the period count.
    """
    counts = materialize(
        counts.select(*keys, period_column, "incidents"), "period-counts"
    )
    periods = counts.agg(sequence(F.min(period_column), F.max(period_column))).scalar()
    zero_counts = (
        counts.select(*keys).distinct().select(*keys, explode(periods), lit(0))
    )
    return (
        counts.union(zero_counts)
        .repartition(*keys)
        .groupBy(*keys, period_column)
        .agg(F.sum("incidents").alias("incidents"))
    )

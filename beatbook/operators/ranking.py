"""Distributed global ranking that avoids the single task of an unpartitioned window."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from beatbook.functions import ColumnOrName
from beatbook.operators.rows import sum_columns
from beatbook.workspace import materialize


def _compute_partition_offsets(
    partitioned: DataFrame, totals: Sequence[str]
) -> DataFrame:
    """Compute the row count and the sums of `totals` that precede each range partition.

    Only one row per shuffle partition is collected to the driver, regardless of data size.
    """
    partition_stats = (
        partitioned.groupBy("_range")
        .agg(
            F.min("_serial").alias("_first"),
            count("*").alias("_rows"),
            *sum_columns(*totals),
        )
        .toArrow()
        .sort_by("_range")
    )
    offsets = partition_stats.select(["_range", "_first"])
    for name in ["_rows", *totals]:
        sums = partition_stats[name].to_numpy()
        offsets = offsets.append_column(
            f"{name}_before", pa.array(np.cumsum(sums) - sums)
        )
    return partitioned.sparkSession.createDataFrame(offsets)


def rank_all(
    df: DataFrame, order_by: Sequence[ColumnOrName], totals: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based rank as `place`. `order_by` must not produce ties.

    For each column NAME in `totals`, `NAME_before` is its sum over all preceding rows. Each range
    partition is sorted and numbered independently, then shifted by its global offset.
    """
    numbered = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partitioned = materialize(numbered, "ranges")
    window = Window.partitionBy("_range").orderBy("_serial")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    running_totals = (
        (col(f"{name}_before") + zeroifnull(F.sum(name).over(preceding))).alias(
            f"{name}_before"
        )
        for name in totals
    )
    rank = expr("_rows_before + _serial - _first + 1 AS place")
    offsets = broadcast(_compute_partition_offsets(partitioned, totals))
    return partitioned.join(offsets, "_range").select(
        *df.columns, rank, *running_totals
    )

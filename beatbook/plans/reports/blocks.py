"""Reports by street block."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, pmod, when

from beatbook.functions.text import clean_label
from beatbook.functions.times import DAY, epoch_seconds, timestamp_from_epoch
from beatbook.operators.ranking import rank_all
from beatbook.operators.rows import count_by, select_non_null
from beatbook.operators.running import (
    running,
    time_range_buckets,
    with_hot_key_range_buckets,
)
from beatbook.operators.skew import find_hot_keys, sample_rows
from beatbook.session import get_shuffle_partitions
from beatbook.sources.tables import load
from beatbook.workspace import materialize


def compute_block_concentration(incidents: DataFrame) -> DataFrame:
    """Rank all blocks by descending incident count, with their cumulative share of incidents."""
    counts = count_by(select_non_null(incidents, block=clean_label("block")), "block")
    blocks = rank_all(counts, [desc("incidents"), "block"], totals=["incidents"])
    total = blocks.agg(F.sum("incidents")).scalar()
    preceding_total = col("incidents_before")
    return blocks.select(
        "block",
        "incidents",
        "place",
        ((preceding_total + col("incidents")) / total).alias("cumulative_share"),
        (2 * preceding_total < total).alias("in_top_half"),
    )


def block_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all street blocks to show how few of them account for most incidents."""
    return compute_block_concentration(load(spark, data_dir, "incidents"))


def _get_timestamped_records(incidents: DataFrame) -> DataFrame:
    time = epoch_seconds("date_text")
    return select_non_null(incidents, "row_no", "primary_type", "block", time=time)


def _compute_lookback_by_window(records: DataFrame, seconds: int) -> DataFrame:
    """Compute lookback counts by subtracting expanding windows; a sliding window is quadratic."""

    def build_window(lag_seconds: int, *keys: str) -> WindowSpec:
        time_window = Window.partitionBy("block", *keys).orderBy("time")
        return time_window.rangeBetween(Window.unboundedPreceding, -lag_seconds)

    def count_recent(column: str, *keys: str) -> Column:
        count = F.count(column)
        return count.over(build_window(1, *keys)) - count.over(
            build_window(seconds + 1, *keys)
        )

    return records.withColumns(
        {
            "previous_time": F.max("time").over(build_window(1)),
            "prior": count_recent("block"),
        }
    ).withColumn("prior_same_type", count_recent("primary_type", "primary_type"))


def _build_sweep_events(records: DataFrame, seconds: int) -> DataFrame:
    """Expand each record into sweep-line events that query, increment and decrement a block count.

    The increment comes one second after the query, and the decrement `seconds` after that.
    `tick` is in half seconds, so updates sort before queries within the same second.
    """
    event_exprs = (
        f"named_struct('tick', 2 * (time + {delay}) + {int(delta == 0)}, 'step', {delta})"
        for delay, delta in ((0, 0), (1, 1), (seconds + 1, -1))
    )
    return records.selectExpr("*", f"inline(array({', '.join(event_exprs)}))")


def _compute_lookback_by_range_bucket(records: DataFrame, seconds: int) -> DataFrame:
    """Compute lookback counts as running totals over `_build_sweep_events`.

    Equivalent to `_compute_lookback_by_window`, but the events can be split into range buckets
    at any point, even within a second.
    """
    records = materialize(records, "hot-blocks")
    salt = pmod(F.hash("row_no"), 4 * get_shuffle_partitions(records.sparkSession))
    bucket_levels = [*time_range_buckets("tick"), col("tick"), salt]
    events = _build_sweep_events(records, seconds)
    sample = _build_sweep_events(sample_rows(records), seconds)
    events, buckets = with_hot_key_range_buckets(
        events, sample, ["block"], bucket_levels
    )
    delta = col("step")
    previous = {"previous_time": when(delta > 0, col("time"))}
    events = running(
        events, ["block"], buckets, ["tick"], totals={"prior": delta}, previous=previous
    )
    same_type_totals = {"prior_same_type": when(col("primary_type").isNotNull(), delta)}
    events = running(
        events, ["block", "primary_type"], buckets, ["tick"], totals=same_type_totals
    )
    return events.filter(delta == 0)


def compute_repeat_intervals(incidents: DataFrame, days: int = 30) -> DataFrame:
    """Return each record's time since the previous incident on its block, and its lookback counts.

    A regular block is one window partition. Hot blocks are split across tasks to mitigate skew.
    """
    incidents = incidents.withColumn("block", clean_label("block")).dropna(
        subset=["block"]
    )
    hot_keys = find_hot_keys(sample_rows(incidents), ["block"])
    hot_df, regular_df = hot_keys.split(incidents) if hot_keys else (None, incidents)
    records = _compute_lookback_by_window(
        _get_timestamped_records(regular_df), days * DAY
    )
    if hot_keys:
        hot_records = _compute_lookback_by_range_bucket(
            _get_timestamped_records(hot_df), days * DAY
        )
        records = records.union(hot_records.select(*records.columns))
    return records.select(
        "row_no",
        "block",
        timestamp_from_epoch("time").alias("occurred_at"),
        (col("time") - col("previous_time")).alias("seconds_since_previous"),
        col("prior").alias(f"prior_{days}_days"),
        "prior_same_type",
    )


def block_repeat_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's time since the previous one on its block, and prior 30-day counts."""
    return compute_repeat_intervals(load(spark, data_dir, "incidents"))

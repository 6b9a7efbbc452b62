"""Outbreak detection with the space-time permutation scan statistic (Kulldorff et al., 2005)."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    explode,
    expr,
    greatest,
    inline,
    lit,
    log,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from beatbook.functions.places import position
from beatbook.functions.times import epoch_day
from beatbook.operators.grid import CELL_KEYS, with_cell
from beatbook.operators.rows import count_by
from beatbook.operators.skew import join_lookup
from beatbook.operators.versions import first_reports
from beatbook.session import get_shuffle_partitions
from beatbook.sources.tables import load
from beatbook.workspace import materialize


def _sum_if(condition: Column, column: str) -> Column:
    return F.sum(when(condition, col(column)).otherwise(0))


def _explode_window_end_days(df: DataFrame, window_days: int) -> DataFrame:
    """Replicate each row for the `end` day of every time window that contains it.

    `back` is the number of days from the row's `day` to `end`.
    """
    exploded_df = df.withColumn("back", explode(lit(list(range(window_days)))))
    return exploded_df.withColumn("end", col("day") + col("back"))


def _count_in_spatial_windows(
    counts: DataFrame, side_lengths: Sequence[int]
) -> DataFrame:
    """Count incidents in square windows centered on each non-empty cell.

    For each side length, `in_<side>` is the daily count and `ever_<side>` is the all-time total.
    """
    offsets = lit(list(range(-(max(side_lengths) // 2), max(side_lengths) // 2 + 1)))
    shifted_counts = (
        counts.withColumn("east", explode(offsets))
        .withColumn("north", explode(offsets))
        .withColumns(
            {"cell_x": expr("cell_x + east"), "cell_y": expr("cell_y + north")}
        )
    )
    required_side = 2 * greatest(F.abs("east"), F.abs("north")) + 1
    cell_window = Window.partitionBy(*CELL_KEYS)
    return (
        join_lookup(
            shifted_counts, counts.select(*CELL_KEYS).distinct(), CELL_KEYS, "left_semi"
        )
        .repartition(get_shuffle_partitions(counts.sparkSession), *CELL_KEYS)
        .groupBy(*CELL_KEYS, "day")
        .agg(
            *(
                _sum_if(required_side <= side, "incidents").alias(f"in_{side}")
                for side in side_lengths
            )
        )
        .withColumns(
            {
                f"ever_{side}": F.sum(f"in_{side}").over(cell_window)
                for side in side_lengths
            }
        )
    )


def find_strongest_outbreaks(
    incidents: DataFrame,
    side_lengths: Sequence[int] = (1, 3, 5),
    day_spans: Sequence[int] = (1, 3, 7),
) -> DataFrame:
    """Return the space-time window with the most significant excess for each end date.

    Windows are ranked by log-likelihood ratio. Incidents are pre-aggregated by cell and day, so
    the work per cell is bounded by the number of days.
    """
    columns = {**position(), "day": epoch_day("date_text")}
    events = first_reports(incidents.withColumns(columns), *columns).dropna()
    counts = materialize(count_by(with_cell(events), *CELL_KEYS, "day"), "cell-days")
    (total,) = counts.agg(zeroifnull(F.sum("incidents"))).first()

    day_offset = col("back")
    citywide_counts = (
        _explode_window_end_days(
            counts.groupBy("day").agg(F.sum("incidents").alias("city")), max(day_spans)
        )
        .groupBy("end")
        .agg(
            F.min(day_offset),
            *(_sum_if(day_offset < span, "city") for span in day_spans),
        )
        .toDF("end", "idle_days", *(f"city_{span}" for span in day_spans))
        .filter("idle_days = 0")
    )
    window_aggs = [
        struct(
            lit(side).alias("side_cells"),
            lit(span).alias("span_days"),
            _sum_if(day_offset < span, f"in_{side}").alias("observed"),
            F.max(expr(f"double(ever_{side}) * city_{span}")).alias("margins"),
        )
        for side, span in product(side_lengths, day_spans)
    ]
    candidates = (
        join_lookup(
            _explode_window_end_days(
                _count_in_spatial_windows(counts, side_lengths), max(day_spans)
            ),
            citywide_counts,
            ["end"],
        )
        .groupBy(*CELL_KEYS, "end")
        .agg(array(*window_aggs).alias("shapes"))
        .select(*CELL_KEYS, "end", inline("shapes"))
        .withColumn("expected", try_divide("margins", lit(total)))
        .filter("observed > 1 AND observed > expected")
    )
    observed = col("observed")
    expected = col("expected")
    observed_outside = total - observed
    score = observed * log(observed / expected) + observed_outside * log(
        observed_outside / (total - expected)
    )
    size_columns = ["side_cells", "span_days"]
    sort_key = struct(
        (-score).alias("rank"), *size_columns, *CELL_KEYS, "observed", "expected"
    )
    return (
        candidates.groupBy(date_from_unix_date("end").alias("end_date"))
        .agg(F.min(sort_key).alias("best"))
        .select("end_date", "best.*")
        .selectExpr(
            "end_date",
            *CELL_KEYS,
            *size_columns,
            "observed",
            "expected",
            "-rank AS score",
        )
    )


def detect_space_time_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's strongest local outbreak of incidents, regardless of area boundaries."""
    return find_strongest_outbreaks(load(spark, data_dir, "incidents"))

"""Forecast incident counts and return them alongside the actuals."""

import math
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    exp,
    explode,
    lit,
    min_by,
    posexplode,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from beatbook.functions.places import position
from beatbook.functions.times import (
    epoch_day,
    date_to_epoch_day,
    date_to_epoch_week,
    week_start,
)
from beatbook.operators.grid import CELL_KEYS, with_cell, explode_adjacent_cells
from beatbook.operators.rows import select_non_null
from beatbook.plans.models import TRAINING_END
from beatbook.plans.reports.trends import area_weeks
from beatbook.sources.tables import load
from beatbook.workspace import materialize

FIRST_FORECAST_MONDAY = date(2023, 10, 2)

_YEAR_WEEKS = 52
_BACKTEST_QUARTERS = 4
_QUARTER_WEEKS = 13
_HALF_LIFE_YEARS = 3
_NEIGHBOR_WEIGHT = 0.15


def _forecast_citywide(history: np.ndarray, horizon_weeks: int) -> list[float]:
    """Forecast weekly totals as the last year's weekly mean times historical seasonal factors."""
    level = history[-_YEAR_WEEKS:].mean() if len(history) else 0.0
    origins = range(len(history) - _YEAR_WEEKS, _YEAR_WEEKS - 1, -_YEAR_WEEKS)
    past_levels = sum(
        history[origin - _YEAR_WEEKS : origin].mean() for origin in origins
    )
    if not past_levels:
        return [float(level)] * horizon_weeks
    moving_avg = np.convolve(history, np.ones(5), "same") / np.convolve(
        np.ones_like(history), np.ones(5), "same"
    )
    seasonal_totals = sum(
        moving_avg[origin : origin + horizon_weeks] for origin in origins
    )
    return (level * seasonal_totals / past_levels).tolist()


def _candidate_recency_weights(age: Column) -> list[Column]:
    """Return candidate weights by age in weeks: a flat one-year window and exponential decays."""
    decay_weights = [F.pow(0.5, age / half_life) for half_life in (6, 13, 26, 52, 156)]
    return [(age <= _YEAR_WEEKS).cast("double"), *decay_weights]


def _select_best_weighting(past_counts: DataFrame) -> int:
    """Return the index of the best weighting in `_candidate_recency_weights`.

    Candidates are backtested on how well they predict each area's share in recent quarters.
    """
    origins = [_QUARTER_WEEKS * (quarter + 1) for quarter in range(_BACKTEST_QUARTERS)]
    age = col("age") - col("origin")
    incidents = col("incidents")
    weight, actual = col("weight"), col("actual")
    scale = try_divide(F.sum(actual), F.sum(weight))
    squared_error = (
        scale**2 * F.sum(weight**2)
        - 2 * scale * F.sum(weight * actual)
        + F.sum(actual**2)
    )
    (best_index,) = (
        past_counts.withColumn("origin", explode(lit(origins)))
        .select(
            "*",
            posexplode(array(*_candidate_recency_weights(age))).alias(
                "memory", "recall"
            ),
        )
        .filter(age > -_QUARTER_WEEKS)
        .groupBy("memory", "origin", "community_area")
        .agg(
            F.sum(when(age > 0, incidents * col("recall")).otherwise(0)).alias(
                "weight"
            ),
            F.sum(when(age > 0, 0).otherwise(incidents)).alias("actual"),
        )
        .groupBy("memory", "origin")
        .agg(squared_error.alias("error"))
        .groupBy("memory")
        .agg(F.round(F.sum("error"), 3).alias("error"))
        .agg(min_by("memory", struct("error", "memory")))
        .first()
    )
    return best_index or 0


def compute_weekly_forecasts(
    incidents: DataFrame,
    first_monday: date = FIRST_FORECAST_MONDAY,
    horizon_weeks: int = 13,
) -> DataFrame:
    """Return each area's forecast and actual weekly counts for a horizon of up to 52 weeks.

    Forecasts use only weeks before `first_monday`. Seasonality and trend are estimated citywide,
    where counts are large. That forecast is then allocated to areas by historical share, using the
    recency weighting that backtested best over the last year.
    """
    origin = date_to_epoch_week(first_monday)
    counts = materialize(area_weeks(incidents), "area-weeks")
    past_counts = counts.withColumn("age", origin - col("week")).filter(col("age") > 0)

    totals = dict(past_counts.groupBy("age").sum("incidents").collect())
    history = np.array(
        [totals.get(age, 0) for age in range(max(totals, default=0), 0, -1)], float
    )
    city_forecast = posexplode(lit(_forecast_citywide(history, horizon_weeks))).alias(
        "ahead", "city"
    )

    weight = F.sum(
        col("incidents")
        * _candidate_recency_weights(col("age"))[_select_best_weighting(past_counts)]
    )
    share = zeroifnull(try_divide("weight", past_counts.agg(weight).scalar()))
    return (
        past_counts.groupBy("community_area")
        .agg(weight.alias("weight"))
        .select("*", city_forecast)
        .withColumn("week", origin + col("ahead"))
        .join(counts, ["community_area", "week"], "left")
        .select(
            "community_area",
            week_start("week").alias("week_start"),
            zeroifnull("incidents").alias("actual"),
            (share * col("city")).alias("forecast"),
        )
    )


def forecast_area_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each area's weekly incident count a quarter ahead."""
    return compute_weekly_forecasts(load(spark, data_dir, "incidents"))


def compute_hot_cell_forecast(
    incidents: DataFrame, year: int = TRAINING_END.year, top_n: int = 100
) -> DataFrame:
    """Return the `top_n` grid cells by forecast count for `year`, based only on earlier records.

    A cell's daily rate is an exponentially weighted mean, lightly smoothed with adjacent cells.
    """
    start = date_to_epoch_day(date(year, 1, 1))
    end = date_to_epoch_day(date(year + 1, 1, 1))
    decay_rate = math.log(2) / (_HALF_LIFE_YEARS * 365)
    age = when(col("day") < start, start - col("day"))
    events = with_cell(
        select_non_null(incidents, **position(), day=epoch_day("date_text"))
    )
    history = events.groupBy(*CELL_KEYS).agg(
        F.sum(exp(-decay_rate * age)).alias("weight"),
        F.max(age).alias("oldest"),
        count_if(col("day").between(start, end - 1)).alias("actual"),
    )
    history = materialize(history.dropna(subset=["weight"]), "cell-history")

    effective_days = history.agg(
        (1 - exp(-decay_rate * F.max("oldest"))) / decay_rate
    ).scalar()
    spatial_weight = when(col("is_own"), 1 - _NEIGHBOR_WEIGHT).otherwise(
        _NEIGHBOR_WEIGHT / 8
    )
    return (
        explode_adjacent_cells(history)
        .groupBy(*CELL_KEYS)
        .agg(
            F.max(when(col("is_own"), col("actual"))).alias("actual"),
            F.sum(spatial_weight * col("weight")).alias("weight"),
        )
        .dropna(subset=["actual"])
        .select(
            *CELL_KEYS,
            "actual",
            (col("weight") / effective_days * (end - start)).alias("forecast")
        )
        .orderBy(desc("forecast"), *CELL_KEYS)
        .limit(top_n)
    )


def forecast_hot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the 100 grid cells with the most incidents in the coming year."""
    return compute_hot_cell_forecast(load(spark, data_dir, "incidents"))

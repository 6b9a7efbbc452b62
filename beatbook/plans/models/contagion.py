"""A self-exciting spatiotemporal model of incidents, based on Mohler et al. (2011).

The daily count in a grid cell is modeled as Poisson, with mean

    background(cell) * season(day) + sum over bands of offspring(band) * exposure(band, cell, day)

A *band* combines a spatial range (the same cell or adjacent cells) with a range of lags in days.
Its exposure is the number of incidents within those ranges, averaged over the band's cells and
days. `offspring` is the expected number of further incidents one incident triggers in the band.

Exposures are computed from cumulative sums, which avoids a self-join of incidents. The model is fit
by maximum likelihood: in each iteration, tasks solve for their cells' background rates and sum the
derivatives for one Newton step on the small vector of offspring coefficients.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    greatest,
    least,
    lit,
    struct,
    zeroifnull,
)

from beatbook.functions.places import position
from beatbook.functions.times import epoch_day
from beatbook.operators.grid import CELL_KEYS, with_cell
from beatbook.operators.rows import count_by
from beatbook.operators.skew import join_lookup
from beatbook.operators.tiles import Tiling
from beatbook.operators.versions import first_reports
from beatbook.plans.models import warn_if_not_converged
from beatbook.sinks.tables import write_and_read_back, write_overwrite
from beatbook.sources.tables import load
from beatbook.workspace import materialize, new_output_path


class Band(NamedTuple):
    reach: str
    first_day: int
    last_day: int

    @property
    def days(self) -> int:
        return self.last_day - self.first_day + 1


BANDS = tuple(
    Band(reach, *lag_range)
    for reach in ("same_cell", "touching_cell")
    for lag_range in ((1, 3), (4, 7), (8, 14))
)

_TILING = Tiling(ring=1, span=max(band.last_day for band in BANDS))
_SEASON_DAYS = 28
# Pseudocount that keeps every background rate and offspring coefficient positive.
_PRIOR_INCIDENTS = 0.01


@dataclass(frozen=True)
class ContagionModel:
    """`kernel` holds `offspring` per band; `cells` holds background and triggered counts."""

    kernel: DataFrame
    cells: DataFrame
    converged: bool


def _compute_exposures(cell_days: pa.RecordBatch) -> pa.RecordBatch:
    """Compute per-band exposures for the `is_due` rows as differences of prefix sums."""
    keys = cell_days["key"].to_numpy()
    prefix_sums = np.append(0, np.cumsum(cell_days["incidents"]))
    targets = cell_days.filter(cell_days["is_due"])
    offsets = _TILING.steps

    def compute_exposure(band: Band) -> np.ndarray:
        band_keys = (
            offsets[(offsets == 0) == (band.reach == "same_cell"), None]
            + targets["key"].to_numpy()
        )
        start_sums = prefix_sums[np.searchsorted(keys, band_keys - band.last_day)]
        end_sums = prefix_sums[
            np.searchsorted(keys, band_keys - band.first_day, "right")
        ]
        return (end_sums - start_sums).mean(axis=0) / band.days

    values = np.column_stack([compute_exposure(band) for band in BANDS]).ravel()
    exposures = pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, len(BANDS)), values
    )
    return targets.select([*CELL_KEYS, "day", "incidents"]).append_column(
        "exposures", exposures
    )


def _build_cell_histories(
    counts: DataFrame, min_day: int, max_day: int, total: int
) -> DataFrame:
    """Collect each cell's `days` with incidents into an array, bounded by the date range."""
    period = floor((col("day") - min_day) / _SEASON_DAYS).alias("period")
    period_days = least(
        lit(_SEASON_DAYS), max_day + 1 - min_day - col("period") * _SEASON_DAYS
    )
    seasonal_factors = (
        counts.groupBy(period)
        .agg(F.sum("incidents").alias("in_period"))
        .select("period", (col("in_period") / total / period_days).alias("season"))
    )
    exposures = _TILING.look_back(
        counts.selectExpr("*", "day AS time", "0 AS kind"),
        _compute_exposures,
        "cell_x int, cell_y int, day int, incidents bigint, exposures array<double>",
    ).withColumn("period", period)
    days = collect_list(struct("incidents", "season", "exposures")).alias("days")
    return (
        join_lookup(exposures, seasonal_factors, ["period"])
        .groupBy(*CELL_KEYS)
        .agg(days)
    )


def _count_observed_parents(counts: DataFrame, max_day: int) -> np.ndarray:
    """Count parent incidents per band, weighted by the fraction of it observed by `max_day`."""

    def count_observed(band: Band) -> Column:
        days_left = max_day - col("day") - band.first_day + 1
        observed_days = least(greatest(days_left, lit(0)), lit(band.days))
        return zeroifnull(F.sum(col("incidents") * observed_days / band.days))

    return np.array(counts.agg(*map(count_observed, BANDS)).first())


class _CellFit:
    """Maximum likelihood background rates for a batch of cells, given offspring coefficients."""

    def __init__(self, cells: pa.RecordBatch, offspring: np.ndarray):
        days = cells["days"].flatten()
        self._cell = cells["days"].value_parent_indices().to_numpy()
        self._count = days.field("incidents").to_numpy()
        self._season = days.field("season").to_numpy()
        self._exposure = (
            days.field("exposures").flatten().to_numpy().reshape(-1, len(BANDS))
        )
        triggered_rate = self._exposure @ offspring

        # At the optimum, a cell's background rate equals the incident count attributed to it.
        # Newton's method converges to that fixed point from above.
        self.incidents = self._per_cell(self._count)
        self._background = self.incidents + _PRIOR_INCIDENTS
        for _ in range(100):
            background_rate = self._background[self._cell] * self._season
            self._mean = background_rate + triggered_rate
            self.explained = self._per_cell(self._count * background_rate / self._mean)
            derivative = self._per_cell(
                self._count * self._season * triggered_rate / self._mean**2
            )
            step = (self._background - self.explained - _PRIOR_INCIDENTS) / (
                1 - derivative
            )
            if (step <= 1e-10 * self._background).all():
                break
            self._background = self._background - step

    def _per_cell(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self._cell, values)

    def derivatives(self) -> np.ndarray:
        """Return the log-likelihood gradient w.r.t. offspring, stacked on the negative Hessian."""
        gradient = (self._count / self._mean) @ self._exposure
        weight = self._count / self._mean**2
        weighted = weight[:, None] * self._exposure
        cross_terms = np.stack(
            [self._per_cell(self._season * band) for band in weighted.T]
        )
        curvature = (
            self._per_cell(weight * self._season**2)
            + _PRIOR_INCIDENTS / self._background**2
        )
        return np.vstack(
            [
                gradient,
                weighted.T @ self._exposure - cross_terms / curvature @ cross_terms.T,
            ]
        )


def _compute_derivatives(histories: DataFrame, offspring: np.ndarray) -> np.ndarray:
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for cells in batches:
            terms = _CellFit(cells, offspring).derivatives().ravel()
            yield pa.record_batch({"term": np.arange(len(terms)), "value": terms})

    terms = (
        histories.mapInArrow(compute_partial_sums, "term bigint, value double")
        .groupBy("term")
        .sum("value")
    )
    totals = np.zeros((len(BANDS) + 1, len(BANDS)))
    for term, value in terms.collect():
        totals.flat[term] = value
    return totals


def _fit_offspring(
    histories: DataFrame, parent_counts: np.ndarray, max_passes: int
) -> tuple[np.ndarray, bool]:
    """Fit the offspring coefficients with a damped Newton's method that keeps them positive."""
    offspring = np.full(len(BANDS), 0.01)
    for _ in range(max_passes):
        derivatives = _compute_derivatives(histories, offspring)
        gradient = derivatives[0] - parent_counts - 1 + _PRIOR_INCIDENTS / offspring
        damping = (_PRIOR_INCIDENTS / offspring + np.maximum(-gradient, 0)) / offspring
        step = np.linalg.solve(derivatives[1:] + np.diag(damping), gradient)
        offspring = np.maximum(offspring + step, offspring / 100)
        # Stop when the step is under 0.1 standard errors or too small to change a printed digit.
        if gradient @ step < 0.01 or (np.abs(step) < 1e-4 * offspring).all():
            return offspring, True
    return offspring, False


def _attribute_incidents(
    histories: DataFrame, offspring: np.ndarray, years: float
) -> DataFrame:
    def attribute_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for cells in batches:
            fit = _CellFit(cells, offspring)
            yield (
                cells.select(CELL_KEYS)
                .append_column("incidents", pa.array(fit.incidents, "int64"))
                .append_column("background_incidents", pa.array(fit.explained))
            )

    schema = "cell_x int, cell_y int, incidents bigint, background_incidents double"
    triggered = greatest(col("incidents") - col("background_incidents"), lit(0))
    return histories.mapInArrow(attribute_batches, schema).withColumns(
        {
            "triggered_incidents": triggered,
            "triggered_share": triggered / col("incidents"),
            "background_per_year": col("background_incidents") / years,
        }
    )


def fit_contagion(
    incidents: DataFrame, cell_feet: int = 500, max_passes: int = 40
) -> ContagionModel:
    """Fit the model to the first report per id, skipping those without a position or time."""
    columns = {**position(), "day": epoch_day("date_text")}
    events = first_reports(incidents.withColumns(columns), *columns).dropna()
    counts = materialize(
        count_by(with_cell(events, cell_feet), *CELL_KEYS, "day"), "cell-days"
    )
    stats = counts.agg(F.min("day"), F.max("day"), F.sum("incidents"))
    min_day, max_day, total = stats.fillna(1).first()

    histories = materialize(
        _build_cell_histories(counts, min_day, max_day, total), "cell-histories"
    )
    offspring, converged = _fit_offspring(
        histories, _count_observed_parents(counts, max_day), max_passes
    )
    warn_if_not_converged(converged, "contagion model", max_passes)
    kernel = [
        {**band._asdict(), "offspring": coef} for band, coef in zip(BANDS, offspring)
    ]
    return ContagionModel(
        kernel=incidents.sparkSession.createDataFrame(pa.Table.from_pylist(kernel)),
        cells=_attribute_incidents(
            histories, offspring, years=(max_day - min_day + 1) / 365.25
        ),
        converged=converged,
    )


def fit_contagion_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the model, write `kernel` and `cells` under `output_dir`, and return the cells."""
    output_dir = output_dir or new_output_path(spark, "contagion")
    model = fit_contagion(load(spark, data_dir, "incidents"))
    kernel = model.kernel.withColumn("converged", lit(model.converged))
    write_overwrite(kernel, f"{output_dir}/kernel")
    return write_and_read_back(model.cells, f"{output_dir}/cells", "contagion")

"""Exact, linear-time counts of point pairs that are close in space and time.

Duplicate points are aggregated into weights, then bucketed into space-time boxes. A point in a
sparse box is compared with the bounded number of points in the neighboring sparse boxes. A dense
box is never compared pairwise: it is indexed by one-foot rows, so a nearby point needs only two
lookups per row regardless of density. Pairs are never materialized as rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    sequence,
)

from beatbook.functions.times import epoch_period
from beatbook.operators.grid import CELL_KEYS, with_cell, explode_cells_within_radius
from beatbook.operators.rows import count_by
from beatbook.operators.skew import join_lookup
from beatbook.operators.tiles import Tiling
from beatbook.workspace import materialize

DENSE_BOX_THRESHOLD = 2048
POINTS_PER_GROUP = 100_000

_PROBE_BATCH_SIZE = 128
_BOX_KEYS = ["kind", *CELL_KEYS, "period"]
_POINT_COLUMNS = ["x", "y", "time", "weight"]
# Some pairs are found from both endpoints, so every pair is counted as two half pairs.
_HALF_PAIRS_SCHEMA = "kind string, max_feet int, max_days int, halves bigint"


@dataclass(frozen=True)
class Bands:
    """Ascending upper bounds of the distance and date-difference bands."""

    feet: Sequence[int] = (0, 400, 800)
    days: Sequence[int] = (0, 7, 14)

    @property
    def tiling(self) -> Tiling:
        return Tiling(ring=1, span=self.days[-1])

    @property
    def box_days(self) -> int:
        return 2 * self.days[-1] or 1


def _counts_to_record_batch(
    kinds: pa.Array, half_pairs: np.ndarray, bands: Bands
) -> pa.RecordBatch:
    """Return one row per nonzero count in an array indexed by kind, distance band and day band."""
    kind_idx, feet_idx, days_idx = np.nonzero(half_pairs)
    return pa.record_batch(
        {
            "kind": kinds.take(kind_idx),
            "max_feet": np.array(bands.feet, np.int32)[feet_idx],
            "max_days": np.array(bands.days, np.int32)[days_idx],
            "halves": half_pairs[kind_idx, feet_idx, days_idx],
        }
    )


def _compare_sparse_points(bands: Bands, points: pa.RecordBatch) -> pa.RecordBatch:
    """Count the half pairs that points flagged `is_due` form with themselves and earlier points."""
    x, y, day, weight, key, arrival = (
        points[n].to_numpy() for n in [*_POINT_COLUMNS, "key", "arrival"]
    )
    kinds = points["kind"].dictionary_encode()
    kind_idx = kinds.indices.to_numpy()
    half_pairs = np.zeros(
        (len(kinds.dictionary), len(bands.feet), len(bands.days)), np.int64
    )
    squared_limits = np.square(bands.feet)

    due_idx = np.flatnonzero(points["is_due"])
    search_keys = (bands.tiling.steps[:, None] + key[due_idx]).ravel()
    starts = np.searchsorted(key, search_keys - bands.days[-1])
    candidate_counts = np.searchsorted(key, search_keys, "right") - starts
    count_order = np.argsort(candidate_counts, kind="stable")
    probe_idx = np.tile(due_idx, len(bands.tiling.steps))[count_order]
    starts = starts[count_order]
    candidate_counts = candidate_counts[count_order]

    for offset in range(candidate_counts.max(initial=0)):
        active = slice(np.searchsorted(candidate_counts, offset, "right"), None)
        left = probe_idx[active]
        right = starts[active] + offset
        squared_dist = (x[left] - x[right]) ** 2 + (y[left] - y[right]) ** 2
        in_radius = np.flatnonzero(squared_dist <= squared_limits[-1])
        left, right = left[in_radius], right[in_radius]
        feet_idx = np.searchsorted(squared_limits, squared_dist[in_radius])
        days_idx = np.searchsorted(bands.days, day[left] - day[right])
        counts = (
            weight[left] * weight[right] * (1 + np.sign(arrival[left] - arrival[right]))
        )
        np.add.at(
            half_pairs.ravel(),
            np.ravel_multi_index(
                (kind_idx[left], feet_idx, days_idx), half_pairs.shape
            ),
            counts,
        )
    return _counts_to_record_batch(kinds.dictionary, half_pairs, bands)


def _count_sparse_box_pairs(points: DataFrame, bands: Bands) -> DataFrame:
    compare = partial(_compare_sparse_points, bands)
    return bands.tiling.look_back(
        points, compare, _HALF_PAIRS_SCHEMA, tie_order=["x", "y"]
    )


class _DenseBox:
    """Spatial index of one box. Distinct positions (*spots*) are numbered in row-major order."""

    def __init__(self, build_points: pa.Table):
        x, y, self._day, self._weight = (
            build_points[name].to_numpy() for name in _POINT_COLUMNS
        )
        self._west, self._width = x.min(), np.ptp(x) + 1
        self._rows, row_idx = np.unique(y, return_inverse=True)
        occupied = np.zeros((len(self._rows), self._width + 1), np.int32)
        occupied[row_idx, x - self._west + 1] = 1
        self._spots_before = occupied.cumsum(dtype=np.int32)
        self._spot = self._next_spot(row_idx, x)

    def _next_spot(self, row_idx: np.ndarray, x: np.ndarray) -> np.ndarray:
        """Return the index of the first position at or east of `x` in row `row_idx`."""
        clipped_x = np.minimum(np.maximum(x, self._west), self._west + self._width)
        return self._spots_before.take(
            clipped_x + (row_idx * (self._width + 1) - self._west)
        )

    def _cover(self, probe_points: pa.Table, radius: int, days: range) -> np.ndarray:
        """Count the half pairs from probe points within `radius` feet, per position and day.

        A probe point covers one contiguous range of positions per row, so only the endpoints are
        recorded, in a difference array. A probe point flagged `is_crowded` skips the rows to its
        south, because those pairs are counted when its own box is probed.
        """
        deltas = np.zeros((self._spots_before[-1] + 1, len(days)), np.int64)
        for batch in probe_points.to_batches(_PROBE_BATCH_SIZE):
            x, y, day, weight = (batch[name].to_numpy() for name in _POINT_COLUMNS)
            is_dense = np.asarray(batch["is_crowded"])
            min_y = np.where(is_dense, y, y - radius).min()
            row_idx = np.arange(
                *np.searchsorted(self._rows, [min_y, y.max() + radius + 1])
            )[:, None]
            dy = self._rows[row_idx] - y
            max_dx_squared = radius**2 - dy**2
            half_chord = np.sqrt(np.maximum(max_dx_squared, 0)).astype(np.int64)
            counts = (
                (max_dx_squared >= 0) * weight * np.where(is_dense, 1 + np.sign(dy), 2)
            ).ravel()
            for ufunc, endpoint in (
                (np.add, x - half_chord),
                (np.subtract, x + 1 + half_chord),
            ):
                flat_idx = self._next_spot(row_idx, endpoint) * len(days) + (
                    day - days.start
                )
                ufunc.at(deltas.ravel(), flat_idx.ravel(), counts)
        return deltas.cumsum(axis=0, out=deltas)

    def meet(self, probe_points: pa.Table, bands: Bands) -> np.ndarray:
        """Count the half pairs between indexed and probe points, by distance band and day band."""
        probe_points = probe_points.sort_by("y")
        probe_days = probe_points["time"].to_numpy()
        days = range(probe_days.min() - 1, probe_days.max() + 1)
        day_limits = np.array(bands.days)[:, None]
        lower, upper = (
            np.clip(self._day + offset - days.start, 0, len(days) - 1)
            for offset in (-day_limits - 1, day_limits)
        )
        cumulative_counts = []
        for radius in bands.feet:
            coverage = self._cover(probe_points, radius, days)
            prefix_sums = coverage.cumsum(axis=1, out=coverage)
            cumulative_counts.append(
                (prefix_sums[self._spot, upper] - prefix_sums[self._spot, lower])
                @ self._weight
            )
        return np.diff(np.diff(cumulative_counts, axis=1, prepend=0), axis=0, prepend=0)


def _count_dense_box_pairs(
    points: DataFrame, dense_boxes: DataFrame, bands: Bands, group_points: int
) -> DataFrame:
    """Count the half pairs with at least one endpoint in a dense box.

    Counts are additive, so a box's own points (the build side) are hashed into `strip` buckets and
    its probe points into `party` buckets, each of about `group_points` points. Every combination
    of the two is processed as a separate group.
    """
    radius, max_days = bands.feet[-1], bands.days[-1]
    periods = (
        epoch_period(col("time") + lag, bands.box_days) for lag in (-max_days, max_days)
    )
    points_by_period = points.withColumn("period", explode(sequence(*periods)))
    candidates = explode_cells_within_radius(points_by_period, radius, radius)
    bucket_counts = (
        join_lookup(candidates, dense_boxes, _BOX_KEYS)
        .groupBy(*_BOX_KEYS, ceil(col("residents") / group_points).alias("strips"))
        .agg(ceil(count("*") / group_points).alias("parties"))
    )
    bucket_counts = materialize(bucket_counts, "box-shares")
    columns = [*_BOX_KEYS, *_POINT_COLUMNS, "is_crowded"]
    probe_df = join_lookup(candidates, bucket_counts, _BOX_KEYS).selectExpr(
        *columns,
        "explode(sequence(0, strips - 1)) AS strip",
        "pmod(hash(x, y), parties) AS party",
    )
    build_df = join_lookup(
        points.filter("is_crowded"), bucket_counts, _BOX_KEYS
    ).selectExpr(
        *columns,
        "pmod(hash(y), strips) AS strip",
        "explode(sequence(0, parties - 1)) AS party",
    )

    def count_group_pairs(probe_points: pa.Table, build_points: pa.Table) -> pa.Table:
        half_pairs = np.zeros((1, len(bands.feet), len(bands.days)), np.int64)
        if len(probe_points) and len(build_points):
            half_pairs[0] = _DenseBox(build_points).meet(probe_points, bands)
        return pa.Table.from_batches(
            [
                _counts_to_record_batch(
                    build_points["kind"][:1].combine_chunks(), half_pairs, bands
                )
            ]
        )

    def group_by_bucket(df: DataFrame) -> GroupedData:
        # Both sides share a lineage, so re-alias the columns to avoid ambiguity in the cogroup.
        return df.toDF(*df.columns).groupBy(*_BOX_KEYS, "strip", "party")

    return (
        group_by_bucket(probe_df)
        .cogroup(group_by_bucket(build_df))
        .applyInArrow(count_group_pairs, _HALF_PAIRS_SCHEMA)
    )


def count_close_pairs(
    points: DataFrame,
    bands: Bands = Bands(),
    dense_box_threshold: int = DENSE_BOX_THRESHOLD,
    group_points: int = POINTS_PER_GROUP,
) -> DataFrame:
    """Count the unordered `pairs` of rows with the same `kind`, by `max_feet` and `max_days`.

    `points` has a string `kind`, positive bigint `x` and `y` in feet, and a `day` number.
    """
    weighted = count_by(
        points, "kind", "x", "y", col("day").alias("time"), name="weight"
    )
    boxed = with_cell(materialize(weighted, "points"), bands.feet[-1]).withColumn(
        "period", epoch_period("time", bands.box_days)
    )
    box_counts = count_by(boxed, *_BOX_KEYS, name="residents")
    dense_boxes = materialize(
        box_counts.filter(col("residents") > dense_box_threshold), "crowded-boxes"
    )
    if dense_boxes.isEmpty():
        half_pairs = _count_sparse_box_pairs(boxed, bands)
    else:
        flagged = join_lookup(boxed, dense_boxes, _BOX_KEYS, "left")
        flagged = flagged.withColumn("is_crowded", isnotnull("residents")).drop(
            "residents"
        )
        sparse_counts = _count_sparse_box_pairs(flagged.filter("NOT is_crowded"), bands)
        half_pairs = sparse_counts.union(
            _count_dense_box_pairs(flagged, dense_boxes, bands, group_points)
        )

    self_pair_correction = boxed.select(
        "kind", lit(bands.feet[0]), lit(bands.days[0]), -col("weight")
    )
    return (
        half_pairs.union(self_pair_correction)
        .groupBy("kind", "max_feet", "max_days")
        .agg(expr("sum(halves) div 2").alias("pairs"))
        .filter(col("pairs") > 0)
    )

"""Lookup of each event's latest nearby predecessor, without a pairwise neighborhood join.

Cells are small enough that any two events in the same cell are within the search radius, so an
event's parent is no older than the previous event in its own cell. Each event is therefore a parent
candidate only for the next event in each cell within the radius. This bounds the candidate rows
generated per event by a constant, regardless of event density.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct, when

from beatbook.functions.places import squared_distance
from beatbook.functions.times import epoch_period
from beatbook.operators.grid import CELL_KEYS, is_cell_within_radius, with_cell
from beatbook.operators.skew import join_lookup, salted_join
from beatbook.operators.tiles import Tiling
from beatbook.workspace import materialize

_POINT_KEYS = ["time", "x", "y", "kind"]
_CANDIDATE_SCHEMA = (
    "time bigint, x bigint, y bigint, kind string, row_no bigint, "
    "cell_x int, cell_y int, next_time bigint"
)
_MAX_TIME_SENTINEL = 2**62


def _find_next_events(
    tiling: Tiling, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Scan in descending time order to find each point's next event in every neighboring cell."""
    carryover = []
    for batch in batches:
        buffered = pa.concat_batches([*carryover, batch])
        keys = tiling.keys(buffered)
        local_idx = np.flatnonzero(buffered["is_local"])
        event_keys, first_idx = np.unique(keys[local_idx], return_index=True)
        event_rows = local_idx[first_idx]

        candidate_rows = (
            np.flatnonzero(batch["row_no"].is_valid()) + len(buffered) - len(batch)
        )
        search_keys = tiling.steps[:, None] + keys[candidate_rows]
        next_idx = np.searchsorted(event_keys, search_keys, "right")
        step_idx, candidate_idx = np.nonzero(
            np.append(event_keys, _MAX_TIME_SENTINEL)[next_idx] - search_keys
            <= tiling.span
        )
        candidates = buffered.select([*_POINT_KEYS, "row_no"]).take(
            candidate_rows[candidate_idx]
        )
        next_events = buffered.select([*CELL_KEYS, "time"]).take(
            event_rows[next_idx[step_idx, candidate_idx]]
        )
        names = [*candidates.column_names, *CELL_KEYS, "next_time"]
        yield pa.record_batch(candidates.columns + next_events.columns, names)

        # Carry over two timestamps per cell: the next batch may start at the cell's earliest time
        # so far, in which case it needs the following one.
        cell_ids = event_keys // tiling.keys_per_cell
        rank_in_cell = np.arange(len(cell_ids)) - np.searchsorted(cell_ids, cell_ids)
        in_last_tile = event_keys >= keys[-1] - buffered["key_in_tile"][-1].as_py()
        carryover = [buffered.take(event_rows[in_last_tile & (rank_in_cell < 2)])]


def _build_parent_candidates(
    points: DataFrame, cell_size: int, feet: int, seconds: int
) -> DataFrame:
    """Emit each point as a candidate (`offer`) per cell in range, with its next event's `time`.

    Each cell's first event in a period is replicated to the previous period, so that matches
    across a period boundary are found.
    """
    tiling = Tiling(ring=math.ceil(feet / cell_size), span=seconds, spans_per_period=1)
    points = with_cell(points, cell_size).withColumn(
        "period", epoch_period("time", tiling.period_length)
    )
    previous_period = (col("period") - 1).alias("period")
    lookahead = points.groupBy("kind", *CELL_KEYS, previous_period).agg(
        F.min("time").alias("time")
    )
    events = points.unionByName(lookahead, allowMissingColumns=True)
    candidate = struct("x", "y", "time", "row_no").alias("offer")
    return (
        tiling.sweep(
            events,
            [desc("time")],
            partial(_find_next_events, tiling),
            _CANDIDATE_SCHEMA,
        )
        .filter(is_cell_within_radius(cell_size, feet))
        .select("kind", *CELL_KEYS, col("next_time").alias("time"), candidate)
    )


def _with_parents(points: DataFrame, feet: int, seconds: int) -> DataFrame:
    """Add each point's latest candidate in range as `parent_row_no`.

    The grouping includes the join keys to avoid an extra shuffle.
    """
    cell_size = math.isqrt(feet * feet // 2) + 1
    candidates = _build_parent_candidates(
        points.drop("has_twins"), cell_size, feet, seconds
    )
    squared_dist = squared_distance(
        col("offer.x") - col("x"), col("offer.y") - col("y")
    )
    sort_key = struct((-col("offer.time")).alias("age"), "offer.row_no")
    best_candidate = F.min(when(squared_dist <= feet * feet, sort_key))
    return (
        salted_join(
            with_cell(points, cell_size),
            candidates,
            ["time", *CELL_KEYS, "kind"],
            "left",
        )
        .groupBy(*points.columns, *CELL_KEYS)
        .agg(best_candidate["row_no"].alias("parent_row_no"))
        .drop(*CELL_KEYS)
    )


def with_latest_nearby_event(events: DataFrame, feet: int, seconds: int) -> DataFrame:
    """Add `parent_row_no`: the latest strictly earlier event of the same `kind` within range.

    `events` consists of `row_no`, `kind`, integer `x` and `y` in feet, and `time` in seconds, and
    is read more than once. Ties on time are broken by the smallest `row_no`. Events that differ
    only in `row_no` are deduplicated to the first one for the search, and all share its parent.
    """
    points = events.groupBy(*_POINT_KEYS).agg(
        F.min("row_no").alias("row_no"), (count("*") > 1).alias("has_twins")
    )
    linked = materialize(
        _with_parents(materialize(points, "spots"), feet, seconds), "links"
    )
    representatives = linked.filter("has_twins").withColumnRenamed(
        "row_no", "first_row_no"
    )
    duplicates = join_lookup(events, representatives, _POINT_KEYS).filter(
        "row_no > first_row_no"
    )
    columns = [*events.columns, "parent_row_no"]
    return linked.select(*columns).union(duplicates.select(*columns))

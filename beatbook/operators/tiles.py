"""Spatiotemporal neighbor search without a self-join.

Events are partitioned into *tiles*: a square of grid cells during one period. An event near a
border is replicated to the adjacent tile, for an average replication factor below two. Spark sorts
each tile by time and a task reads it batch by batch, so no tile has to fit in memory.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, floor, sequence, xxhash64

from beatbook.functions import ColumnOrName
from beatbook.functions.times import epoch_period

_TILE_KEYS = ["kind", "tile_x", "tile_y", "period"]
_RINGS_PER_SIDE = 8

TileSearchFn = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
BatchVisitor = Callable[[pa.RecordBatch], pa.RecordBatch]


@dataclass(frozen=True)
class Tiling:
    """A tiling scheme for finding neighbors within `ring` cells and `span` time units.

    Events must have a non-null `kind`, `cell_x`, `cell_y` and integer `time`. Within a task, each
    event gets an integer `key` that sorts by tile, cell and time. Adding one of the `steps` to a
    key shifts it to a neighboring cell, and adding up to `span` shifts it in time, so neighbors can
    be found by binary search.
    """

    ring: int
    span: int
    spans_per_period: int = 8

    @property
    def period_length(self) -> int:
        return max(self.span, 1) * self.spans_per_period

    @property
    def keys_per_cell(self) -> int:
        """The period length, padded so that a time offset never reaches another cell's keys."""
        return self.period_length + 4 * self.span

    @property
    def _side(self) -> int:
        return _RINGS_PER_SIDE * self.ring

    @property
    def _side_with_margins(self) -> int:
        return self._side + 4 * self.ring

    @property
    def steps(self) -> np.ndarray:
        """The key offset to each cell within the ring, including 0 for the cell itself."""
        dx, dy = np.array(list(product(range(-self.ring, self.ring + 1), repeat=2))).T
        return (dx * self._side_with_margins + dy) * self.keys_per_cell

    def keys(self, events: pa.RecordBatch) -> np.ndarray:
        """Compute the keys for a batch of consecutive `events` from `sweep`."""
        is_tile_start = np.zeros(len(events), bool)
        for name in _TILE_KEYS:
            is_tile_start[1:] |= np.asarray(
                pc.not_equal(events[name][1:], events[name][:-1])
            )
        keys_per_tile = self._side_with_margins**2 * self.keys_per_cell
        return (
            np.cumsum(is_tile_start) * keys_per_tile + events["key_in_tile"].to_numpy()
        )

    def sweep(
        self,
        events: DataFrame,
        order_by: Sequence[ColumnOrName],
        search_fn: TileSearchFn,
        schema: str,
    ) -> DataFrame:
        """Apply `search_fn` to the events, partitioned by tile and sorted by `order_by` in each.

        `events` must already have a `period` column. An `is_local` column is added, which is false
        for rows replicated from adjacent tiles.
        """
        offsets = []
        for axis in "xy":
            cell = col(f"cell_{axis}")
            tile_bounds = (
                floor((cell + step) / self._side) for step in (-self.ring, self.ring)
            )
            events = events.withColumn(f"tile_{axis}", explode(sequence(*tile_bounds)))
            offsets.append(cell - col(f"tile_{axis}") * self._side)
        dx, dy = offsets
        elapsed = col("time") - col("period") * self.period_length
        position_cols = {
            "is_local": dx.between(0, self._side - 1) & dy.between(0, self._side - 1),
            "key_in_tile": (dx * self._side_with_margins + dy) * self.keys_per_cell
            + elapsed,
        }
        # Spark sorts much faster when the first sort key alone decides most comparisons.
        tile_sort_keys = [xxhash64(*_TILE_KEYS), *_TILE_KEYS]
        return (
            events.withColumns(position_cols)
            .repartition(*_TILE_KEYS)
            .sortWithinPartitions(*tile_sort_keys, *order_by)
            .mapInArrow(search_fn, schema)
        )

    def look_back(
        self,
        events: DataFrame,
        visitor: BatchVisitor,
        schema: str,
        tie_order: Sequence[str] = (),
    ) -> DataFrame:
        """Call `visitor` on batches of events together with their earlier neighbors.

        Each event is flagged `is_due` exactly once. Batches are sorted by `key`, and `arrival`
        numbers their events by time and then by `tie_order`. A task buffers one `span` of a tile,
        so the event density per cell must be bounded.
        """

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lookback = []
            for batch in batches:
                buffer = pa.concat_batches([*lookback, batch])
                key = self.keys(buffer)
                time = buffer["time"].to_numpy()
                arrival = np.arange(len(batch) - len(buffer), len(batch))
                in_period = time // self.period_length == buffer["period"].to_numpy()
                is_due = (arrival >= 0) & in_period & np.asarray(buffer["is_local"])
                annotated = pa.record_batch(
                    [*buffer.columns, key, arrival, is_due],
                    [*buffer.column_names, "key", "arrival", "is_due"],
                )
                yield visitor(annotated.take(np.argsort(key)))
                tile = key - buffer["key_in_tile"].to_numpy()
                lookback = [
                    buffer.filter((tile == tile[-1]) & (time >= time[-1] - self.span))
                ]

        bounds = (
            epoch_period(col("time") + lag, self.period_length)
            for lag in (0, self.span)
        )
        events_by_period = events.withColumn("period", explode(sequence(*bounds)))
        return self.sweep(
            events_by_period, ["time", *tie_order], search_partition, schema
        )

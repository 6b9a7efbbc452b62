"""A Parquet table with batch upserts that write and shuffle only the incoming batch.

Each batch atomically adds one layer, stored as a folder. A layer is either a full snapshot or a
delta with the new rows for the changed keys. Reads merge the deltas into the latest snapshot
(merge-on-read). Deltas are periodically compacted together, and a new snapshot is written only when
they reach a significant fraction of the table size. All layers share one bucket spec and are sorted
by key, so joins on the key do not shuffle stored rows and key filters skip most files.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from beatbook import storage
from beatbook.operators.skew import hint_shuffle_hash_if_small
from beatbook.session import get_shuffle_partitions
from beatbook.sinks.buckets import BucketSpec
from beatbook.sinks.folders import create_folder_atomically

_FULL = "full"
_MERGED = "merged"
_CHANGES = "changes"
_RETIRED = "_retired"
_REWRITE_THRESHOLD_RATIO = 0.25
# Estimated ratio of in-memory size to Parquet size on disk.
_EXPANSION_FACTOR = 10


class _Layer(NamedTuple):
    number: int
    buckets: int
    kind: str
    batch: str

    @classmethod
    def parse(cls, folder_name: str) -> "_Layer":
        number, num_buckets, kind, batch_id = folder_name.split("-", 3)
        return cls(int(number), int(num_buckets), kind, batch_id)

    @property
    def folder(self) -> str:
        return f"{self.number:09d}-{self.buckets}-{self.kind}-{self.batch}"


def _get_active_layers(layers: Sequence[_Layer]) -> list[_Layer]:
    """Drop all layers superseded by a snapshot and all deltas superseded by a merged layer."""
    active_layers = []
    for layer in layers:
        if layer.kind != _CHANGES:
            active_layers = [
                base
                for base in active_layers
                if base.kind == _FULL and layer.kind == _MERGED
            ]
        active_layers.append(layer)
    return active_layers


class KeyedTable:
    """A merge-on-read table stored at `path`, with columns defined by the DDL string `schema`.

    Keys may be non-unique or null, but bucketed joins apply only to keys that `schema` declares
    NOT NULL. A snapshot's bucket count is the session's number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = 32,
    ):
        self._spark = spark
        self._path = storage.qualify_uri(spark, path)
        self._schema = StructType.fromDDL(f"{schema}, _layer int")
        self._keys = keys
        self._compact_after = compact_after

    def exists(self) -> bool:
        """Return whether any batch has been applied."""
        return bool(self._layers())

    def has(self, batch_id: str) -> bool:
        """Return whether the given batch has been applied."""
        is_listed = any(layer.batch == batch_id for layer in self._layers())
        return is_listed or storage.exists(
            self._spark, f"{self._path}/{_RETIRED}/{batch_id}"
        )

    def read(self, key_filter: Column | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by a predicate on the key columns."""
        return self._overlay(self._live_layers(), key_filter)

    def _overlay(
        self, layers: Sequence[_Layer], key_filter: Column | None = None
    ) -> DataFrame:
        """Merge the layers. The large base layer needs only an anti join on the changed keys."""
        key_filter = lit(True) if key_filter is None else key_filter
        df = self._scan(layers).filter(key_filter)
        if len(layers) > 1:
            latest_layer = F.max("_layer").alias("_last")
            changed_keys = (
                self._scan(layers[1:])
                .filter(key_filter)
                .groupBy(*self._keys)
                .agg(latest_layer)
            )
            is_outdated = [
                *self._same_key(df, changed_keys),
                col("_layer") < col("_last"),
            ]
            hinted_keys = hint_shuffle_hash_if_small(
                changed_keys, _EXPANSION_FACTOR * self._bytes(layers[1:])
            )
            df = df.join(hinted_keys, is_outdated, "left_anti")
        return df.drop("_layer")

    def written_by(self, batch_id: str) -> DataFrame:
        """Return the rows written by the given batch."""
        layers = [layer for layer in self._layers() if layer.batch == batch_id]
        return self._scan(layers).drop("_layer")

    def overwrite(self, batch_id: str, df: DataFrame) -> None:
        """Overwrite the table with `df`, unless the batch has already been applied."""
        if not self.has(batch_id):
            self._add(_FULL, batch_id, df)

    def upsert(self, batch_id: str, df: DataFrame) -> None:
        """Replace all rows for the keys in `df`, unless the batch has already been applied."""
        if not self.has(batch_id):
            self._add(_CHANGES, batch_id, df)
        layers = self._live_layers()
        if len(layers) <= self._compact_after:
            return
        delta_layers = layers[1:] if layers[0].kind == _FULL else layers
        self._add(_MERGED, f"merged-{batch_id}", self._overlay(delta_layers))
        *base_layers, merged_layer = self._live_layers()
        if self._bytes([merged_layer]) > _REWRITE_THRESHOLD_RATIO * self._bytes(
            base_layers
        ):
            self._add(_FULL, f"compacted-{batch_id}", self.read())

    def _layers(self) -> list[_Layer]:
        return [
            _Layer.parse(name) for name in storage.list_folder(self._spark, self._path)
        ]

    def _live_layers(self) -> list[_Layer]:
        return _get_active_layers(self._layers())

    def _bytes(self, layers: Sequence[_Layer]) -> int:
        return sum(
            storage.get_size_bytes(self._spark, f"{self._path}/{layer.folder}")
            for layer in layers
        )

    def _same_key(self, left: DataFrame, right: DataFrame) -> list[Column]:
        return [
            (
                left[key].eqNullSafe(right[key])
                if self._schema[key].nullable
                else left[key] == right[key]
            )
            for key in self._keys
        ]

    def _scan(self, layers: Sequence[_Layer]) -> DataFrame:
        if not layers:
            return self._spark.read.schema(self._schema).parquet()
        layer_numbers = ",".join(f"{layer.number:09d}" for layer in layers)
        bucket_spec = BucketSpec(self._keys, layers[0].buckets)
        return bucket_spec.read(
            self._spark, f"{self._path}/{{{layer_numbers}}}-*", self._schema
        )

    def _add(self, kind: str, batch_id: str, df: DataFrame) -> None:
        layers = self._layers()
        if kind != _CHANGES:
            # Archive layers superseded by an earlier compaction to keep the folder listing short.
            for stale_layer in set(layers) - set(_get_active_layers(layers)):
                if not batch_id.endswith(f"-{stale_layer.batch}"):
                    retired_path = f"{self._path}/{_RETIRED}/{stale_layer.batch}"
                    storage.rename(
                        self._spark, f"{self._path}/{stale_layer.folder}", retired_path
                    )
        latest_layer = max(layers, default=None)
        num_buckets = (
            latest_layer.buckets
            if latest_layer and kind == _CHANGES
            else get_shuffle_partitions(self._spark)
        )
        layer = _Layer(
            latest_layer.number + 1 if latest_layer else 0, num_buckets, kind, batch_id
        )
        layer_df = df.withColumn("_layer", lit(layer.number)).select(
            *self._schema.names
        )
        write_layer = partial(BucketSpec(self._keys, num_buckets).write, layer_df)
        create_folder_atomically(
            self._spark, f"{self._path}/{layer.folder}", write_layer
        )

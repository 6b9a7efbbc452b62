"""Streaming counts in which a correction reassigns an incident instead of double-counting it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import DataStreamWriter

from beatbook.functions.text import is_true
from beatbook.operators.rows import sum_columns
from beatbook.operators.versions import (
    VERSION_TYPE,
    build_id_pruning_filter,
    filter_newer_than_stored,
    select_versioned_rows,
)
from beatbook.sinks.keyed_table import KeyedTable
from beatbook.streaming.job import StreamJob
from beatbook.streaming.replay import replay_updates
from beatbook.workspace import new_output_path

_GROUP_KEYS = ["community_area", "primary_type"]
_STATE_TYPE = "struct<community_area: int, primary_type: string, arrested: boolean>"
_LATEST_STATE_SCHEMA = f"id string NOT NULL, version {VERSION_TYPE}, state {_STATE_TYPE}, former {_STATE_TYPE}"
_COUNTS_SCHEMA = (
    "community_area int, primary_type string, incidents bigint, arrests bigint"
)


def _compute_count_deltas(
    changes: DataFrame, state_column: str, sign: int
) -> DataFrame:
    return changes.filter(col(state_column).isNotNull()).selectExpr(
        *(f"{state_column}.{key}" for key in _GROUP_KEYS),
        f"{sign} AS incidents",
        f"{sign} * int({state_column}.arrested) AS arrests",
    )


class CorrectedCounts(StreamJob):
    """Maintains the latest state per id in `folder/newest` and the counts in `folder/counts`.

    Each micro-batch stores the new and previous state of every changed id. Count deltas are derived
    from that change log alone, so a run that fails between the two writes can resume safely.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._newest = KeyedTable(
            spark, f"{folder}/newest", _LATEST_STATE_SCHEMA, keys=["id"]
        )
        self._counts = KeyedTable(
            spark, f"{folder}/counts", _COUNTS_SCHEMA, keys=_GROUP_KEYS
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        state = struct(*_GROUP_KEYS, is_true("arrest").alias("arrested")).alias("state")
        versions = select_versioned_rows(stream, [state], is_update=True)
        return {"counts": versions.writeStream.foreachBatch(self._apply)}

    def _apply(self, versions: DataFrame, batch_id: int) -> None:
        batch_key = str(batch_id)
        stored = self._newest.read(build_id_pruning_filter(versions))
        newer_versions = filter_newer_than_stored(versions, stored.drop("former"))
        self._newest.upsert(
            batch_key, newer_versions.withColumn("former", col("stored.state"))
        )

        changes = self._newest.written_by(batch_key)
        counts = (
            self._counts.read()
            .union(_compute_count_deltas(changes, "state", 1))
            .union(_compute_count_deltas(changes, "former", -1))
            .groupBy(*_GROUP_KEYS)
            .agg(*sum_columns("incidents", "arrests"))
        )
        self._counts.overwrite(batch_key, counts.filter(col("incidents") > 0))

    def result(self) -> DataFrame:
        return self._counts.read()


def stream_corrected_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count incidents and arrests per area and offense type, using each id's latest version."""
    job = CorrectedCounts(spark, folder or new_output_path(spark, "corrected-counts"))
    return replay_updates(job, data_dir, "id", "updated_on", "arrest", *_GROUP_KEYS)

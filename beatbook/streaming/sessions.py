"""Sessionize the reports for each city block using a three-day inactivity gap."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag
from pyspark.sql.streaming import DataStreamWriter

from beatbook.functions.text import clean_label
from beatbook.functions.times import (
    HOUR,
    epoch_seconds,
    epoch_period,
    timestamp_from_epoch,
)
from beatbook.operators.rows import select_non_null, sum_columns
from beatbook.sinks.keyed_table import KeyedTable
from beatbook.streaming.job import StreamJob, deduplicate_messages, upsert_into
from beatbook.streaming.replay import replay_updates
from beatbook.workspace import new_output_path

SESSION_GAP_SECONDS = 72 * HOUR

_SLOT_SCHEMA = "block string NOT NULL, slot bigint NOT NULL, first bigint, last bigint, messages bigint"


class BlockSessions(StreamJob):
    """Maintains `folder/slots`, from which each block's sessions are derived.

    Slots are tumbling windows as long as the session gap, so a slot's reports always share a
    session and reduce to a min time, max time and count. Unlike a session window, this needs no
    watermark: any late report can merge two sessions, and a hot key's state grows only with time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._slots = KeyedTable(
            spark, f"{folder}/slots", _SLOT_SCHEMA, keys=["block", "slot"]
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        block = clean_label("block")
        event_time = epoch_seconds("date_text")
        reports = select_non_null(
            stream, "update_id", "received_at", block=block, time=event_time
        )
        slots = (
            deduplicate_messages(reports)
            .groupBy("block", epoch_period("time", SESSION_GAP_SECONDS).alias("slot"))
            .agg(
                F.min("time").alias("first"),
                F.max("time").alias("last"),
                count("*").alias("messages"),
            )
        )
        return {"slots": upsert_into(self._slots, slots)}

    def result(self) -> DataFrame:
        block_window = Window.partitionBy("block").orderBy("slot")
        gap_seconds = col("first") - lag("last").over(block_window)
        return (
            self._slots.read()
            .withColumn("starts_session", gap_seconds > SESSION_GAP_SECONDS)
            .withColumn("session", count_if("starts_session").over(block_window))
            .groupBy("block", "session")
            .agg(
                timestamp_from_epoch(F.min("first")).alias("first_at"),
                timestamp_from_epoch(F.max("last")).alias("last_at"),
                *sum_columns("messages"),
            )
            .drop("session")
        )


def stream_block_sessions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Group each block's incoming reports into sessions separated by gaps of over three days."""
    job = BlockSessions(spark, folder or new_output_path(spark, "block-sessions"))
    return replay_updates(job, data_dir, "block", "date_text")

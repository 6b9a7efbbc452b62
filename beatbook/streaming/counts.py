"""Streaming message counts by event date and by arrival time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, to_date, window
from pyspark.sql.streaming import DataStreamWriter

from beatbook.functions.numbers import digits_int
from beatbook.functions.text import is_true
from beatbook.functions.times import parse_timestamp
from beatbook.operators.rows import select_non_null
from beatbook.schemas import INCIDENT_FIELDS, TABLE_SCHEMAS
from beatbook.sinks.keyed_table import KeyedTable
from beatbook.streaming.job import StreamJob, deduplicate_messages, upsert_into
from beatbook.streaming.replay import replay_updates
from beatbook.workspace import new_output_path

LATENESS_THRESHOLD = "INTERVAL 7 DAYS"


class DailyAreaCounts(StreamJob):
    """Maintains `folder/counts` per day and area; invalid event times go to `folder/untimed`.

    Lateness is computed from each message's own timestamps rather than a watermark, so a replay
    matches the live run and late messages are counted instead of dropped.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "event_date date, community_area int, on_time bigint, late bigint"
        keys = ["event_date", "community_area"]
        self._counts = KeyedTable(spark, f"{folder}/counts", schema, keys)
        self._untimed = f"{folder}/untimed"

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        event_time = parse_timestamp("date_text")
        valid = select_non_null(
            stream, "update_id", "received_at", "community_area", time=event_time
        )
        is_late = col("received_at") > col("time") + expr(LATENESS_THRESHOLD)
        counts = (
            deduplicate_messages(valid)
            .groupBy(to_date("time").alias("event_date"), "community_area")
            .agg(count_if(~is_late).alias("on_time"), count_if(is_late).alias("late"))
        )
        quarantined = deduplicate_messages(stream.filter(event_time.isNull()))
        return {
            "counts": upsert_into(self._counts, counts),
            "untimed": quarantined.writeStream.format("parquet").option(
                "path", self._untimed
            ),
        }

    def result(self) -> DataFrame:
        return self._counts.read()

    def untimed(self) -> DataFrame:
        """Return the full messages quarantined for a missing or unparseable event time."""
        return self.spark.read.schema(TABLE_SCHEMAS["incident_updates"]).parquet(
            self._untimed
        )


def stream_daily_area_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count messages per event date and area, counting those over a week late separately."""
    job = DailyAreaCounts(spark, folder or new_output_path(spark, "daily-area-counts"))
    return replay_updates(job, data_dir, *INCIDENT_FIELDS)


class SlidingDistrictCounts(StreamJob):
    """Maintains `folder/counts` per district and 24-hour arrival window, sliding by six hours."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "window_start timestamp_ntz, district int, messages bigint, domestic_cases bigint"
        self._counts = KeyedTable(
            spark, f"{folder}/counts", schema, ["window_start", "district"]
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        messages = stream.select(
            "update_id",
            "received_at",
            digits_int("district").alias("district"),
            is_true("domestic").alias("domestic"),
        )
        counts = (
            deduplicate_messages(messages)
            .groupBy(window("received_at", "24 hours", "6 hours"), "district")
            .agg(
                count("*").alias("messages"),
                count_if("domestic").alias("domestic_cases"),
            )
            .withColumn("window_start", col("window.start"))
        )
        return {"counts": upsert_into(self._counts, counts)}

    def result(self) -> DataFrame:
        return self._counts.read()


def stream_sliding_district_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count messages per district in sliding 24-hour windows."""
    job = SlidingDistrictCounts(
        spark, folder or new_output_path(spark, "sliding-district-counts")
    )
    return replay_updates(job, data_dir, "district", "domestic")

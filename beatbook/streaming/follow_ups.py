"""Match non-arrest reports to later messages that report an arrest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, collect_set, explode, lit, pmod, when
from pyspark.sql.streaming import DataStreamWriter

from beatbook.functions.text import parse_flag
from beatbook.functions.times import DAY, MICROS, epoch_micros, epoch_period
from beatbook.operators.skew import join_lookup, salted_join
from beatbook.sinks.batch_log import BatchLog, DailyBatchLog
from beatbook.streaming.job import StreamJob
from beatbook.streaming.replay import replay_updates
from beatbook.workspace import new_output_path

MAX_WAIT_DAYS = 14
MAX_WAIT_MICROS = MAX_WAIT_DAYS * DAY * MICROS

_MESSAGE_SCHEMA = "update_id bigint, id string, primary_type string, arrested boolean, received bigint"
_PAIR_SCHEMA = (
    "report_update_id bigint, arrest_update_id bigint, id string, primary_type string, "
    "wait_seconds bigint"
)


def _find_new_pairs(messages: DataFrame) -> DataFrame:
    """Return the (report, follow-up) pairs in which at least one message has `is_new` set.

    Besides the id, the join key includes the follow-up's two-week time bucket and `is_new` flag,
    so the join skips messages that are far apart or were already paired.
    """
    received = col("received")
    time_bucket = received - pmod(received, MAX_WAIT_MICROS)
    is_new_values = when(col("is_new"), lit([True, False])).otherwise(lit([True]))
    reports = (
        messages.filter("NOT arrested")
        .withColumn(
            "fortnight", explode(array(time_bucket, time_bucket + MAX_WAIT_MICROS))
        )
        .withColumn("is_new", explode(is_new_values))
    )
    follow_ups = messages.filter("arrested").select(
        "id",
        time_bucket.alias("fortnight"),
        "is_new",
        col("update_id").alias("arrest_update_id"),
        received.alias("arrest_received"),
    )
    return (
        salted_join(reports, follow_ups, ["id", "fortnight", "is_new"])
        .withColumn("wait", col("arrest_received") - received)
        .filter(col("wait").between(1, MAX_WAIT_MICROS))
        .selectExpr(
            "update_id AS report_update_id",
            "arrest_update_id",
            "id",
            "primary_type",
            f"wait div {MICROS} AS wait_seconds",
        )
    )


class ArrestFollowUps(StreamJob):
    """Appends each message once to `folder/messages`, and each pair once to `folder/pairs`.

    Each micro-batch is joined to stored messages with the same ids from the days within two weeks
    of it. A stream-stream join would need either a watermark, which drops late messages, or
    unbounded state, with all rows for a hot key in one task.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._messages = DailyBatchLog(spark, f"{folder}/messages", _MESSAGE_SCHEMA)
        self._pairs = BatchLog(spark, f"{folder}/pairs", _PAIR_SCHEMA)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        messages = stream.select(
            "update_id",
            "id",
            "primary_type",
            parse_flag("arrest").alias("arrested"),
            epoch_micros("received_at").alias("received"),
        ).dropna(subset=["id", "arrested"])
        return {"pairs": messages.writeStream.foreachBatch(self._apply)}

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df.withColumn("day", epoch_period("received", DAY * MICROS))
        (days,) = batch_df.agg(collect_set("day")).first()
        if not days:
            return
        stored = self._messages.read(days).filter(col("batch") != batch_id)
        self._messages.append(
            batch_id, batch_df.distinct().join(stored, "update_id", "left_anti")
        )

        candidate_days = {
            day + offset
            for day in days
            for offset in range(-MAX_WAIT_DAYS, MAX_WAIT_DAYS + 1)
        }
        ids = batch_df.select("id").distinct()
        candidates = join_lookup(
            self._messages.read(candidate_days), ids, ["id"], "left_semi"
        )
        pairs = _find_new_pairs(
            candidates.withColumn("is_new", col("batch") == batch_id)
        )
        self._pairs.append(batch_id, pairs)

    def result(self) -> DataFrame:
        return self._pairs.read().drop("batch")


def stream_arrest_follow_up(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Pair streamed non-arrest reports with arrest messages that follow within two weeks."""
    job = ArrestFollowUps(spark, folder or new_output_path(spark, "arrest-follow-ups"))
    return replay_updates(job, data_dir, "id", "primary_type", "arrest")

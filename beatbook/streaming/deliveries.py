"""A registry of when each incident was first and last delivered in a snapshot.

The file stream source never reprocesses a path, so it cannot monitor the raw zone's fixed paths.
It monitors an inbox where each snapshot lands in a new `started=MICROS` partition directory, named
for the download's start time in epoch microseconds.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import DataStreamWriter

from beatbook.functions.csv_text import READ_OPTIONS
from beatbook.functions.files import path_partition_value
from beatbook.functions.times import epoch_micros, timestamp_from_epoch
from beatbook.schemas import FILE_SCHEMAS, INCIDENTS
from beatbook.sinks.keyed_table import KeyedTable
from beatbook.sources.downloads import DownloadLog
from beatbook.sources.updates import assign_batch_number
from beatbook.streaming.job import StreamJob, upsert_into
from beatbook.streaming.replay import replay
from beatbook.workspace import new_output_path

_REGISTRY_SCHEMA = "id string NOT NULL, first_seen timestamp_ntz, last_seen timestamp_ntz, deliveries bigint"


def stream_snapshots(
    spark: SparkSession, inbox: str, **options: str | int
) -> DataFrame:
    """Stream rows from the incident CSV files under `inbox`, adding a `started_at` column."""
    options = {**READ_OPTIONS, "recursiveFileLookup": True, "lineSep": "\n", **options}
    records = (
        spark.readStream.schema(FILE_SCHEMAS[INCIDENTS]).options(**options).csv(inbox)
    )
    return records.withColumn(
        "started_at",
        timestamp_from_epoch(path_partition_value("started"), "MICROSECOND"),
    )


class DeliveryRegistry(StreamJob):
    """Maintains `folder/register`, with one row per id delivered with a parseable area key."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._register = KeyedTable(
            spark, f"{folder}/register", _REGISTRY_SCHEMA, keys=["id"]
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        delivery_stats = (
            stream.dropna(subset=["ID", "Community Area"])
            .groupBy(col("ID").alias("id"))
            .agg(
                F.min("started_at").alias("first_seen"),
                F.max("started_at").alias("last_seen"),
                count("*").alias("deliveries"),
            )
        )
        return {"register": upsert_into(self._register, delivery_stats)}

    def result(self) -> DataFrame:
        return self._register.read()


def stream_raw_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Replay successful incident downloads into the registry as a stream of CSV files."""
    log = DownloadLog.load(spark, data_dir).of(INCIDENTS).succeeded()
    lines = log.delivered_lines("started_at").select(
        "line_text",
        assign_batch_number(log.downloads, "started_at").alias("batch"),
        epoch_micros("started_at").alias("started"),
    )
    job = DeliveryRegistry(spark, folder or new_output_path(spark, "deliveries"))
    return replay(
        job, lines.write.partitionBy("batch", "started").text, stream_snapshots
    )

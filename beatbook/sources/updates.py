"""Read update messages as a file stream, or split them into batches by arrival time."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, md5, xxhash64

from beatbook.schemas import TABLE_SCHEMAS

NUM_BATCHES = 3


def stream_updates(spark: SparkSession, inbox: str, **options: str | int) -> DataFrame:
    """Stream update messages from the Parquet files that arrive under `inbox`."""
    reader = spark.readStream.schema(TABLE_SCHEMAS["incident_updates"])
    return reader.options(recursiveFileLookup=True, **options).parquet(inbox)


def _to_timestamp_literal(timestamp: datetime) -> Column:
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def assign_batch_number(
    df: DataFrame, time_col: str, num_batches: int = NUM_BATCHES
) -> Column:
    """Return a zero-based batch number, splitting the range of `time_col` into equal intervals."""
    min_time, max_time = df.agg(F.min(time_col), F.max(time_col)).first()
    if min_time is None:
        return lit(0)
    cutoffs = (
        min_time + (max_time - min_time) * i / num_batches
        for i in range(1, num_batches)
    )
    return sum(
        (
            (col(time_col) > _to_timestamp_literal(cutoff)).cast("int")
            for cutoff in cutoffs
        ),
        lit(0),
    )


def split_into_arrival_batches(
    updates: DataFrame, num_batches: int = NUM_BATCHES
) -> dict[str, DataFrame]:
    """Split the messages into batches by `received_at`, oldest first.

    Each batch ID is a hash of its message IDs, so a table can detect batches it has already merged.
    """
    batch_number = assign_batch_number(updates, "received_at", num_batches)
    checksum = F.sum(xxhash64("update_id").cast("decimal(38, 0)"))
    batched_updates = updates.withColumn("batch", batch_number)
    batch_ids = batched_updates.groupBy("batch").agg(
        md5(concat_ws(" ", count("*"), checksum))
    )
    return {
        batch_id: updates.filter(batch_number == number)
        for number, batch_id in sorted(batch_ids.collect())
    }

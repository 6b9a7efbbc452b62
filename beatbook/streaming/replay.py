"""Replay historical data through a streaming job, batch by batch in arrival order."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from beatbook import storage
from beatbook.sinks.folders import create_folder_atomically
from beatbook.sources.tables import load
from beatbook.sources.updates import assign_batch_number, stream_updates
from beatbook.streaming.job import StreamJob


def _process_all_available(queries: list[StreamingQuery]) -> None:
    for query in queries:
        query.processAllAvailable()


def replay(
    job: StreamJob,
    write_batches: Callable[[str], None],
    open_stream: Callable[[SparkSession, str], DataFrame],
) -> DataFrame:
    """Run `job` on each subdirectory written by `write_batches` in turn and return its result.

    An interrupted replay resumes where it left off when called again with the same job folder.
    """
    spark = job.spark
    pending_dir = f"{job.folder}/waiting"
    inbox_dir = f"{job.folder}/inbox"
    if not storage.exists(spark, pending_dir):
        create_folder_atomically(spark, pending_dir, write_batches)
    storage.make_folder(spark, inbox_dir)
    with job.running(open_stream(spark, inbox_dir)) as queries:
        _process_all_available(queries)
        for batch in storage.list_folder(spark, pending_dir):
            storage.rename(spark, f"{pending_dir}/{batch}", f"{inbox_dir}/{batch}")
            _process_all_available(queries)
    return job.result()


def replay_updates(job: StreamJob, data_dir: str, *columns: str) -> DataFrame:
    """Replay the stored update messages, copying only the `columns` that the job reads."""
    updates = load(job.spark, data_dir, "incident_updates")
    batch = assign_batch_number(updates, "received_at").alias("batch")
    writer = updates.select(
        "update_id", "received_at", *columns, batch
    ).write.partitionBy("batch")
    return replay(job, writer.parquet, stream_updates)

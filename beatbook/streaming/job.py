"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from beatbook.session import with_defaults
from beatbook.sinks.keyed_table import KeyedTable

# Streaming state holds one entry per message or incident, which would outgrow the executor heaps.
ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """One or more streaming queries and the tables they maintain under `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by name, with no checkpoint location or trigger set."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result for all input processed so far."""

    @contextmanager
    def running(
        self, stream: DataFrame, **trigger: str | bool
    ) -> Iterator[list[StreamingQuery]]:
        """Start or resume the queries, and stop them when the context exits."""
        with ExitStack() as stack:
            queries = []
            for name, writer in self.writers(stream).items():
                writer = writer.option(
                    "checkpointLocation", f"{self.folder}/checkpoints/{name}"
                )
                with with_defaults(self.spark, ROCKSDB_STATE_STORE_SETTINGS):
                    queries.append(
                        (writer.trigger(**trigger) if trigger else writer).start()
                    )
                stack.callback(queries[-1].stop)
            yield queries

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        with self.running(stream, availableNow=True) as queries:
            for query in queries:
                query.awaitTermination()


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate a stream by `update_id`, regardless of how often or how late duplicates arrive.

    Spark's streaming deduplication shuffles every row, so one message stuck in a redelivery loop
    would overload a single task. A salted first pass therefore keeps one copy per input partition.
    """
    salted = messages.withColumn("_origin", spark_partition_id())
    partially_deduplicated = salted.dropDuplicates(["update_id", "_origin"]).drop(
        "_origin"
    )
    return partially_deduplicated.dropDuplicates(["update_id"])


def upsert_into(table: KeyedTable, aggregates: DataFrame) -> DataStreamWriter:
    """Return a writer that upserts the changed groups of a streaming aggregation into `table`."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(str(batch_id)):
            # A retried batch must still be executed so that Spark commits its state.
            batch_df.write.format("noop").mode("overwrite").save()
        table.upsert(str(batch_id), batch_df)

    return aggregates.writeStream.outputMode("update").foreachBatch(upsert_batch)

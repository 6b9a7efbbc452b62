"""Append-only Parquet tables with exactly-once writes, keyed by batch ID."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from beatbook import storage
from beatbook.sinks.folders import VERSIONS_FOLDER, create_folder_atomically


@dataclass(frozen=True)
class BatchLog:
    """An append-only table at `path`, partitioned by `batch`."""

    spark: SparkSession
    path: str
    schema: str

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch unless it has already been written."""
        batch_path = f"{self.path}/batch={batch_id}"
        if not storage.exists(self.spark, batch_path):
            create_folder_atomically(self.spark, batch_path, df.write.parquet)

    def read(self) -> DataFrame:
        """Read all rows, including the `batch` partition column."""
        paths = [self.path] if storage.exists(self.spark, self.path) else []
        return self.spark.read.schema(f"{self.schema}, batch bigint").parquet(*paths)


@dataclass(frozen=True)
class DailyBatchLog:
    """A `BatchLog` that is partitioned by `day` first, so a reader lists only the days it needs."""

    spark: SparkSession
    path: str
    schema: str

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch to each of its day partitions that lacks it. Retry if interrupted."""
        with storage.staging_folder(
            self.spark, f"{self.path}/{VERSIONS_FOLDER}"
        ) as staging_path:
            df.write.partitionBy("day").parquet(staging_path)
            for partition in storage.list_folder(self.spark, staging_path):
                if not storage.exists(
                    self.spark,
                    batch_path := f"{self.path}/{partition}/batch={batch_id}",
                ):
                    storage.rename(
                        self.spark, f"{staging_path}/{partition}", batch_path
                    )

    def read(self, days: Iterable[int]) -> DataFrame:
        """Read the given days, including the `day` and `batch` partition columns."""
        partitions = storage.list_folder(self.spark, self.path).keys() & {
            f"day={day}" for day in days
        }
        reader = self.spark.read.schema(f"{self.schema}, day bigint, batch bigint")
        if partitions:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{partition}" for partition in partitions))

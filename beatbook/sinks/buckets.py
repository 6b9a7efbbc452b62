"""Parquet folders bucketed by join key to avoid a shuffle.

Spark stores bucketing metadata only in its catalog. Each call registers the folder as an external
table and then drops the table, which leaves the files intact.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"beatbook_buckets_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@dataclass(frozen=True)
class BucketSpec:
    """A layout of `count` buckets, hash-partitioned by `keys`."""

    keys: Sequence[str]
    count: int

    def write(self, df: DataFrame, path: str) -> None:
        """Write one sorted file per bucket. Input with matching partitioning is not reshuffled."""
        spark = df.sparkSession
        writer = df.repartition(self.count, *self.keys).write.bucketBy(
            self.count, *self.keys
        )
        with _temporary_catalog_table(spark) as table_name:
            writer.sortBy(*self.keys).saveAsTable(table_name, "parquet", path=path)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read bucketed data from a folder or glob pattern. The path must be absolute."""
        with _temporary_catalog_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet"
                f" CLUSTERED BY ({', '.join(self.keys)}) INTO {self.count} BUCKETS"
                " LOCATION {folders}",
                folders=path,
            )
            return spark.table(table_name)

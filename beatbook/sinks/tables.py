"""Full-table overwrites that preserve the previous table on failure.

A target is a folder path, or `table:NAME` for a table in the session's catalog.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from beatbook.session import UNSORTED_WRITE_SETTINGS, with_defaults
from beatbook.sinks.catalog import CatalogTable, TableLayout
from beatbook.sinks.folders import VersionedFolder
from beatbook.workspace import new_output_path

CATALOG_PREFIX = "table:"
FILE_FORMATS = ("parquet", "orc", "avro", "csv", "json", "xml", "text")


def write_overwrite(
    df: DataFrame,
    target: str,
    format: str = "parquet",
    partition_by: Sequence[str] = (),
    **options: str | bool,
) -> None:
    """Overwrite all of `target` with `df`, writing in parallel.

    Any `format` other than Spark's file formats is treated as a warehouse connector, which receives
    `target` and `options` unchanged and uses its own commit protocol.
    """
    format = format.lower()
    writer = df.write.format(format).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if format not in FILE_FORMATS:
        writer.mode("overwrite").save(target)
    elif not target.startswith(CATALOG_PREFIX):
        with with_defaults(df.sparkSession, UNSORTED_WRITE_SETTINGS):
            VersionedFolder.at(df.sparkSession, target).replace(writer.save)
    else:
        table = CatalogTable(df.sparkSession, target.removeprefix(CATALOG_PREFIX))
        table.replace(
            writer.save, TableLayout(df.schema, format, partition_by, options)
        )


def read_table(
    spark: SparkSession,
    target: str,
    schema: StructType | None = None,
    format: str = "parquet",
    **options: str | bool,
) -> DataFrame:
    """Read a table written by `write_overwrite` with the same `target`, `format` and `options`."""
    reader = spark.read.format(format).options(**options)
    if format.lower() not in FILE_FORMATS:
        return reader.load(target)
    if target.startswith(CATALOG_PREFIX):
        df = CatalogTable(spark, target.removeprefix(CATALOG_PREFIX)).read()
        return df.select(*schema.names) if schema else df
    folder = VersionedFolder.at(spark, target).current()
    if schema is None:
        return reader.load(folder)
    return reader.schema(schema).load(folder).select(*schema.names)


def write_and_read_back(
    df: DataFrame, target: str | None, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite `target` (by default a new output folder named after `label`) and read it back."""
    target = target or f"{new_output_path(df.sparkSession, label)}/table"
    write_overwrite(df, target, partition_by=partition_by)
    return read_table(df.sparkSession, target, df.schema)

"""Read raw CSV files, mapping columns to the declared schemas by position.

By default each line is one record, so large files are splittable. Malformed lines never fail the
scan: missing fields become null, extra fields are dropped, and a header is read as a row whose
integer column is null. Reader options such as `header=True` or `multiLine=True` pass through to
Spark.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from beatbook.functions.csv_text import READ_OPTIONS
from beatbook.schemas import AREAS, FILE_SCHEMAS, INCIDENTS


def union_extracts(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType = FILE_SCHEMAS[INCIDENTS],
    **options: str | bool,
) -> DataFrame:
    """Read all files at or under `paths` without deduplicating rows. Paths may be globs."""
    if not paths:
        return spark.createDataFrame([], schema)
    options = {**READ_OPTIONS, "recursiveFileLookup": True, **options}
    return spark.read.schema(schema).options(**options).csv(list(paths))


def scan_incidents(spark: SparkSession, path: str, **options: str | bool) -> DataFrame:
    """Read all incident files under `path` with the declared 30-column schema."""
    return union_extracts(spark, [path], FILE_SCHEMAS[INCIDENTS], **options)


def scan_areas(spark: SparkSession, path: str, **options: str | bool) -> DataFrame:
    """Read all area files under `path` with the declared 10-column schema."""
    return union_extracts(spark, [path], FILE_SCHEMAS[AREAS], **options)

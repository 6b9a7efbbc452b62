"""Export a table as a single CSV file.

Rows are written to part files in parallel, then concatenated with the cheapest method the storage
supports: native concatenation, parallel writes at byte offsets or a multipart upload. If none is
available, a single task copies the already serialized bytes.
"""

import csv
import io
import shutil
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from beatbook import storage
from beatbook.functions.csv_text import parse_record
from beatbook.operators.records import has_broken_records, get_single_line_records
from beatbook.sinks.folders import VersionedFolder
from beatbook.sinks.multipart import concat_by_multipart_upload
from beatbook.sinks.raw_zone import LOSSLESS_WRITE_OPTIONS
from beatbook.sources.urls import fetch_extracts, read_lines

FILE_NAME = "export.csv"
_RECORDS_PER_PART = 200_000


def write_single_file(df: DataFrame, target: str) -> str:
    """Overwrite the folder `target` so it contains one CSV file, and return the file's path."""
    spark = df.sparkSession
    folder = VersionedFolder.at(spark, target)

    def write_export(staging_path: str) -> None:
        output_path = f"{staging_path}/{FILE_NAME}"
        with storage.staging_folder(spark, folder.versions) as parts_path:
            sizes = _write_parts(df, parts_path)
            if storage.can_concatenate(spark, parts_path):
                storage.concatenate(spark, list(sizes), f"{parts_path}/{FILE_NAME}")
                storage.rename(spark, f"{parts_path}/{FILE_NAME}", output_path)
            elif parts_path.startswith("file:"):
                storage.make_folder(spark, staging_path)
                _copy_parts_to_offsets(spark, sizes, output_path)
            elif storage.supports_multipart_upload(spark, parts_path):
                storage.make_folder(spark, staging_path)
                concat_by_multipart_upload(spark, sizes, output_path)
            else:
                storage.rename(
                    spark,
                    _concat_in_single_task(spark, list(sizes), f"{parts_path}/all"),
                    output_path,
                )

    folder.replace(write_export)
    return f"{folder.path}/{FILE_NAME}"


def _write_parts(df: DataFrame, folder: str) -> dict[str, int]:
    """Write the header and part files to `folder` and return their sizes by path, header first."""
    spark = df.sparkSession
    df.write.options(maxRecordsPerFile=_RECORDS_PER_PART, **LOSSLESS_WRITE_OPTIONS).csv(
        folder
    )
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(df.columns)
    storage.write_text(spark, f"{folder}/header", header.getvalue())
    sizes = storage.list_folder(spark, folder)
    return {f"{folder}/{name}": size for name, size in sizes.items() if size}


def _copy_parts_to_offsets(
    spark: SparkSession, sizes: dict[str, int], output_path: str
) -> None:
    """Copy each part to its output offset on a mounted file system. Tasks are idempotent."""
    local_path = output_path.removeprefix("file:")
    part_paths = [path.removeprefix("file:") for path in sizes]
    offsets = [0, *accumulate(sizes.values())]
    with open(local_path, "xb") as output_file:
        output_file.truncate(offsets[-1])

    def copy_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part_index in batch["id"].to_pylist():
                with open(part_paths[part_index], "rb") as source, open(
                    local_path, "r+b"
                ) as sink:
                    sink.seek(offsets[part_index])
                    shutil.copyfileobj(source, sink)
            yield batch

    num_tasks = min(len(part_paths), spark.sparkContext.defaultParallelism)
    copied_parts = spark.range(0, len(part_paths), numPartitions=num_tasks).mapInArrow(
        copy_parts, "id bigint"
    )
    copied_parts.write.format("noop").mode("overwrite").save()


def _concat_in_single_task(
    spark: SparkSession, part_paths: list[str], folder: str
) -> str:
    """Concatenate the parts, header first, into one file in `folder` and return its path."""
    header_path, *data_paths = part_paths
    read_binary = spark.read.format("binaryFile").load
    binary_df = (
        read_binary(header_path).union(read_binary(data_paths))
        if data_paths
        else read_binary(header_path)
    )
    text_df = binary_df.selectExpr(
        "string(substring(content, 1, length(content) - 1)) AS text"
    )
    text_df.coalesce(1).write.text(folder, lineSep="\n")
    (file_name,) = storage.list_folder(spark, folder)
    return f"{folder}/{file_name}"


def read_single_file(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an exported CSV file in parallel, with all columns as strings.

    Records are reassembled from lines only if a value contains a line feed. Both code paths use
    the same parser.
    """
    lines = read_lines(spark, path)
    if has_broken_records(lines):
        return fetch_extracts(spark, [path], columns).select(*columns)
    records = get_single_line_records(lines.filter("line_no > 0"))
    return records.select(parse_record("record_text", columns).alias("fields")).select(
        "fields.*"
    )

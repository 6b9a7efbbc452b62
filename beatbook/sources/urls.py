"""Read extracts directly from their URLs in parallel chunks.

A URL points to a file on a web server or on any file system that Spark can access. A file system
URL may also point to a folder, whose files are read in name order as one extract. A URL with
`{offset}` and `{limit}` placeholders is fetched page by page.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from pathlib import Path
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from beatbook import storage
from beatbook.functions.csv_text import parse_record
from beatbook.operators.records import assemble_records
from beatbook.schemas import INCIDENT_FIELDS
from beatbook.sources.mounted import HIDDEN_PREFIXES, MountedFiles
from beatbook.sources.pieces import read_chunks
from beatbook.sources.web import (
    PAGE_LIMIT,
    probe_web_file,
    probe_paginated_file,
    is_paginated,
)

_WEB_SCHEMES = ("http", "https", "data")


@dataclass(frozen=True)
class Extract:
    """The location of the extract identified by `dataset` and `source_id`."""

    dataset: str
    source_id: int
    url: str


def read_lines(
    spark: SparkSession, url: str, page_limit: int = PAGE_LIMIT
) -> DataFrame:
    """Read the lines at a URL into `line_text`. Sort by `piece` and `line_no` for file order.

    When reading a single file, `line_no` is 0 for the first line only.
    """
    if is_paginated(url):
        return read_chunks(spark, probe_paginated_file(url, page_limit))
    if urlsplit(url).scheme in _WEB_SCHEMES:
        return read_chunks(spark, probe_web_file(url))

    path = storage.qualify_uri(
        spark, unquote(url) if url.startswith("file://") else url
    )
    if path.startswith("file:"):
        files = MountedFiles(Path(path.removeprefix("file:")))
        if not files.suit_spark:
            return read_chunks(spark, files)
    elif path.rpartition("/")[2].startswith(HIDDEN_PREFIXES):
        raise OSError(
            f"Spark would take {url} for a hidden file, and so for an empty one"
        )
    return _read_text(spark, re.sub(r"[][{}*?\\]", r"\\\g<0>", path))


def _read_text(spark: SparkSession, glob: str) -> DataFrame:
    lines = spark.read.text(glob, lineSep="\n", recursiveFileLookup=True)
    return lines.selectExpr(
        # Include the parent folder in `piece` because the raw zone stores one folder per chunk.
        "concat_ws('-', replace(substring_index(_metadata.file_path, '/', -2), '/', '-'),"
        " lpad(_metadata.file_block_start, 16, '0')) AS piece",
        "monotonically_increasing_id() AS line_no",
        "value AS line_text",
    )


def read_records(spark: SparkSession, urls: Mapping[int, str], key: str) -> DataFrame:
    """Read complete RFC 4180 records as their file's `key`, `record_no` and `record_text`."""
    line_dfs = [
        read_lines(spark, urls[file_id]).selectExpr("*", f"{file_id:d}L AS {key}")
        for file_id in urls
    ]
    if not line_dfs:
        schema = f"piece string, line_no bigint, line_text string, {key} bigint"
        line_dfs.append(spark.createDataFrame([], schema))
    return assemble_records(reduce(DataFrame.union, line_dfs), key)


def fetch_extracts(
    spark: SparkSession,
    urls: Mapping[int, str] | Sequence[str],
    columns: Sequence[str] = INCIDENT_FIELDS,
    key: str = "source_id",
) -> DataFrame:
    """Parse RFC 4180 files into `key`, `row_no` and the given string `columns`.

    The `key` column holds the URL's mapping key or list index. Each file's first record is dropped
    as its header, and `row_no` numbers the rest from 1. Line breaks in quoted values are preserved.
    """
    records = read_records(
        spark, urls if isinstance(urls, Mapping) else dict(enumerate(urls)), key
    )
    fields = parse_record("record_text", columns)
    return (
        records.filter(col("record_no") > 1)
        .select(key, (col("record_no") - 1).alias("row_no"), fields.alias("fields"))
        .select(key, "row_no", "fields.*")
    )

"""The raw zone, which stores the latest version of each extract at `root/DATASET/source_id=N`."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import IntegerType

from beatbook import storage
from beatbook.functions.csv_text import DOUBLED_QUOTES
from beatbook.functions.files import path_partition_value
from beatbook.functions.numbers import strict_int
from beatbook.operators.enrich import as_file_layout
from beatbook.schemas import DATASETS, FIELDS, FILE_SCHEMAS
from beatbook.session import UNSORTED_WRITE_SETTINGS, with_defaults
from beatbook.sinks.folders import VERSIONS_FOLDER, VersionedFolder
from beatbook.sources.csv_files import union_extracts
from beatbook.sources.urls import fetch_extracts, read_lines

# CSV options that preserve whitespace, quotes, backslashes and line breaks in values.
LOSSLESS_WRITE_OPTIONS = {
    **DOUBLED_QUOTES,
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
LOSSLESS_READ_OPTIONS = {**DOUBLED_QUOTES, "lineSep": "\n", "multiLine": True}

# Multiline CSV files cannot be split across tasks, so keep landed files small.
_RECORDS_PER_FILE = 400_000


@dataclass(frozen=True)
class RawZone:
    spark: SparkSession
    root: str

    def folder(self, dataset: str) -> str:
        """Return the dataset's folder, which contains only its current extracts."""
        if dataset not in DATASETS:
            raise ValueError(f"unknown dataset {dataset!r}; expected one of {DATASETS}")
        return f"{self.root}/{dataset}"

    def extract(self, dataset: str, source_id: int) -> VersionedFolder:
        """Return an extract's versioned folder, whose path is stable across versions."""
        partition = f"source_id={source_id}"
        versions_path = f"{self.root}/{VERSIONS_FOLDER}/{dataset}/{partition}"
        return VersionedFolder(
            self.spark, f"{self.folder(dataset)}/{partition}", versions_path
        )

    def create(self) -> None:
        """Create the dataset folders so that a dataset with no extracts reads as empty."""
        for dataset in DATASETS:
            storage.make_folder(self.spark, self.folder(dataset))

    def settle(self) -> None:
        """Complete any replacements committed by an interrupted run."""
        for dataset in DATASETS:
            for source_id in _list_source_ids(
                self.spark, f"{self.root}/{VERSIONS_FOLDER}/{dataset}"
            ):
                self.extract(dataset, source_id).settle()

    def copies(self, dataset: str) -> dict[int, str]:
        """Return the folder of each stored extract, keyed by `source_id`."""
        source_ids = _list_source_ids(self.spark, self.folder(dataset))
        return {
            source_id: self.extract(dataset, source_id).path for source_id in source_ids
        }

    def lines(self) -> DataFrame:
        """Return `dataset`, `source_id` and `line_text` for every stored line."""
        schema = "dataset string, source_id bigint, line_text string"
        all_lines = self.spark.read.schema(schema).parquet()
        for dataset in DATASETS:
            for source_id, folder in self.copies(dataset).items():
                lines = read_lines(self.spark, folder)
                all_lines = all_lines.union(
                    lines.select(lit(dataset), lit(source_id), "line_text")
                )
        return all_lines

    def records(self, dataset: str) -> DataFrame:
        """Read the records written by `land_raw_zone` as `source_id` and the dataset's fields."""
        df = union_extracts(
            self.spark,
            [self.folder(dataset)],
            FILE_SCHEMAS[dataset],
            header=True,
            **LOSSLESS_READ_OPTIONS,
        )
        return df.select(path_partition_value("source_id"), "*").toDF(
            "source_id", *FIELDS[dataset]
        )

    def whole_records(self, dataset: str) -> DataFrame:
        """Read all extracts with the dataset's file schema, including multiline records.

        Ingestion may split an extract into files at any line, even within a multiline record, so
        each extract's files are read as if concatenated.
        """
        extract_paths = self.copies(dataset)
        schema = FILE_SCHEMAS[dataset]
        records = fetch_extracts(
            self.spark, extract_paths or [self.folder(dataset)], schema.names
        )
        int_columns = (
            field.name for field in schema if field.dataType == IntegerType()
        )
        return records.select(*schema.names).withColumns(
            {name: strict_int(name) for name in int_columns}
        )


def _list_source_ids(spark: SparkSession, folder: str) -> list[int]:
    return [
        int(name.removeprefix("source_id="))
        for name in storage.list_folder(spark, folder)
    ]


def refresh_raw_zone(
    records: DataFrame, root: str, dataset: str, fetched: Iterable[int]
) -> None:
    """Overwrite the extracts in `records` and truncate any `fetched` extracts with no records.

    `records` contains `source_id` and the dataset's fields. Other extracts are left unchanged.
    """
    spark = records.sparkSession
    raw_zone = RawZone(spark, root)
    raw_zone.create()
    writer = (
        as_file_layout(records, dataset, keep=["source_id"])
        .write.partitionBy("source_id")
        .options(
            header=True, maxRecordsPerFile=_RECORDS_PER_FILE, **LOSSLESS_WRITE_OPTIONS
        )
    )
    with storage.staging_folder(spark, f"{root}/{VERSIONS_FOLDER}") as staging_path:
        with with_defaults(spark, UNSORTED_WRITE_SETTINGS):
            writer.csv(staging_path)
        for source_id in fetched:
            storage.make_folder(spark, f"{staging_path}/source_id={source_id}")
        for source_id in _list_source_ids(spark, staging_path):
            raw_zone.extract(dataset, source_id).swap_in(
                f"{staging_path}/source_id={source_id}"
            )


def land_raw_zone(records: DataFrame, root: str, dataset: str) -> None:
    """Write records as CSV files with headers, overwriting only the extracts they belong to."""
    refresh_raw_zone(records, root, dataset, fetched=())

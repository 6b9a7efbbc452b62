"""Catalog table replacement, regardless of the existing schema, partitioning or bucketing.

Data is written to a new folder first. An unpartitioned table created by this module with the same
layout only has its location updated, which is atomic for readers. Otherwise the folder is
registered as a staging table and renamed into place. The previous table's files are never deleted.
"""

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from beatbook import storage
from beatbook.sinks.folders import VERSIONS_FOLDER, Writer, create_folder_atomically
from beatbook.workspace import new_output_path

_LAYOUT_PROPERTY = "beatbook.layout"


def _to_sql_literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@dataclass(frozen=True)
class TableLayout:
    schema: StructType
    format: str = "parquet"
    partition_by: Sequence[str] = ()
    options: Mapping[str, str | bool] = field(default_factory=dict)

    @property
    def clauses(self) -> str:
        """The CREATE TABLE clauses for this layout."""
        clauses = f"({self.schema.toNullable().toDDL()}) USING {self.format}"
        if self.options:
            pairs = (
                f"{_to_sql_literal(key)} {_to_sql_literal(value)}"
                for key, value in self.options.items()
            )
            clauses += f" OPTIONS ({', '.join(pairs)})"
        if self.partition_by:
            clauses += f" PARTITIONED BY ({', '.join(map(_quote_identifier, self.partition_by))})"
        return clauses

    @property
    def digest(self) -> str:
        return hashlib.sha256(self.clauses.encode()).hexdigest()


@dataclass(frozen=True)
class CatalogTable:
    """A catalog table named `table` or `database.table`. Assumes a single writer per table."""

    spark: SparkSession
    name: str

    def __str__(self) -> str:
        return ".".join(map(_quote_identifier, self.name.split(".")))

    def _sibling(self, suffix: str) -> "CatalogTable":
        return CatalogTable(self.spark, f"{self.name}__{suffix.replace('-', '_')}")

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Read the current version, even between the two renames of a replacement."""
        ready_table = self._sibling("ready")
        return self.spark.table(
            ready_table.name
            if not self.exists() and ready_table.exists()
            else self.name
        )

    def new_version(self, write_fn: Writer) -> str:
        """Write a new version under the database location with `write_fn` and return its path."""
        catalog = self.spark.catalog
        database, _, table = self.name.rpartition(".")
        database_uri = catalog.getDatabase(
            database or catalog.currentDatabase()
        ).locationUri
        version_path = f"{database_uri}/{VERSIONS_FOLDER}/{table}/{storage.generate_unique_name('from')}"
        create_folder_atomically(self.spark, version_path, write_fn)
        return version_path

    def replace(self, write_fn: Writer, layout: TableLayout) -> None:
        """Replace the table with the output of `write_fn`. A failed write leaves it unchanged."""
        self.settle()
        location = _to_sql_literal(self.new_version(write_fn))
        if not layout.partition_by and self._has(layout):
            self.spark.sql(f"ALTER TABLE {self} SET LOCATION {location}")
            self.spark.catalog.refreshTable(self.name)
            return
        staging_table = self._sibling("staged")
        staging_table._set_aside()
        self.spark.sql(
            f"CREATE TABLE {staging_table} {layout.clauses} LOCATION {location}"
            f" TBLPROPERTIES ('{_LAYOUT_PROPERTY}' = '{layout.digest}')"
        )
        if layout.partition_by:
            self.spark.catalog.recoverPartitions(staging_table.name)
        staging_table._rename(self._sibling("ready"))
        self.settle()

    def settle(self) -> None:
        """Finalize a committed replacement, including one left by an interrupted run."""
        ready_table = self._sibling("ready")
        if ready_table.exists():
            self._set_aside()
            ready_table._rename(self)

    def replace_partition(self, column: str, value: int, path: str) -> None:
        """Atomically set a partition's location to `path`, adding the partition if needed."""
        partition = f"PARTITION ({_quote_identifier(column)} = {value:d})"
        location = _to_sql_literal(path)
        self.spark.sql(
            f"ALTER TABLE {self} ADD IF NOT EXISTS {partition} LOCATION {location}"
        )
        self.spark.sql(f"ALTER TABLE {self} {partition} SET LOCATION {location}")

    def _has(self, layout: TableLayout) -> bool:
        if not self.exists() or self.read().schema != layout.schema.toNullable():
            return False
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self}").collect())
        return properties.get(_LAYOUT_PROPERTY) == layout.digest

    def _rename(self, target: "CatalogTable") -> None:
        self.spark.sql(f"ALTER TABLE {self} RENAME TO {target}")

    def _set_aside(self) -> None:
        """Free the table name. Managed tables are renamed, as dropping would delete their files."""
        if not self.exists():
            return
        if self.spark.catalog.getTable(self.name).tableType == "EXTERNAL":
            self.spark.sql(f"DROP TABLE {self}")
        else:
            self._rename(self._sibling(storage.generate_unique_name("until")))


def create_database(spark: SparkSession, name: str, path: str | None = None) -> None:
    """Create a database if it does not exist, at `path` or in the default warehouse location."""
    location = (
        f" LOCATION {_to_sql_literal(storage.qualify_uri(spark, path))}" if path else ""
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)}{location}")


def create_default_output_database(spark: SparkSession, label: str) -> str:
    """Create a database in a new working folder, for jobs run without a target database."""
    name = storage.generate_unique_name(label).replace("-", "_").lower()
    create_database(spark, name, new_output_path(spark, label))
    return name

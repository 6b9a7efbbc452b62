"""Fake warehouse connector that stores each table as a JSON file under the `home` option's path."""

import json
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage


def make_warehouse_data_source() -> type[DataSource]:
    """Return the fake warehouse data source class.

    The classes are defined locally so they are pickled by value and executors need no import.
    """

    @dataclass
    class Writer(DataSourceWriter):
        file: Path

        def write(self, rows):
            message = WriterCommitMessage()
            message.rows = [row.asDict() for row in rows]
            return message

        def commit(self, messages):
            self.file.write_text(
                json.dumps([row for message in messages for row in message.rows])
            )

    class Warehouse(DataSource):
        @classmethod
        def name(cls):
            return "warehouse"

        def schema(self):
            return "ID string"

        def writer(self, schema, overwrite):
            if not overwrite:
                raise ValueError("expected the whole table to be replaced")
            return Writer(Path(self.options["home"], self.options["path"]))

    return Warehouse

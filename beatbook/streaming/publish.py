"""Streaming version of the publish job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from beatbook import storage
from beatbook.operators.enrich import (
    as_file_layout,
    join_areas,
    project_output,
    rename_columns,
)
from beatbook.schemas import (
    INCIDENT_FIELDS,
    INCIDENTS,
    PUBLISHED_COLUMNS,
    build_string_schema,
)
from beatbook.sources.tables import load
from beatbook.streaming.job import StreamJob, deduplicate_messages
from beatbook.streaming.replay import replay_updates
from beatbook.workspace import new_output_path


class PublishUpdates(StreamJob):
    """Appends each message to `folder/table` exactly once, in the published schema."""

    def __init__(self, spark: SparkSession, folder: str, areas: DataFrame):
        super().__init__(spark, folder)
        self._areas = areas
        self._table = f"{folder}/table"

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        records = rename_columns(as_file_layout(stream, INCIDENTS, keep=["update_id"]))
        projected = project_output(records, keep=["update_id", "community_area"])
        messages = deduplicate_messages(projected)
        published = join_areas(messages, self._areas).select(
            "update_id", *PUBLISHED_COLUMNS
        )
        return {
            "table": published.writeStream.format("parquet").option("path", self._table)
        }

    def result(self) -> DataFrame:
        storage.make_folder(self.spark, self._table)
        schema = f"update_id bigint, {build_string_schema(PUBLISHED_COLUMNS).toDDL()}"
        return self.spark.read.schema(schema).parquet(self._table)


def stream_publish_updates(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Enrich each incoming record and append it to a table exactly once."""
    areas = load(spark, data_dir, "areas")
    job = PublishUpdates(
        spark, folder or new_output_path(spark, "published-updates"), areas
    )
    return replay_updates(job, data_dir, *INCIDENT_FIELDS)

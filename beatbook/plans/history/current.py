"""Incrementally updated tables that hold the latest version of every incident."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from beatbook.operators.enrich import (
    as_file_layout,
    numbered_areas,
    project_output,
    rename_columns,
)
from beatbook.operators.skew import join_lookup
from beatbook.operators.versions import (
    VERSION_TYPE,
    get_current_records,
    build_id_pruning_filter,
    filter_newer_than_stored,
    get_latest_per_id,
    select_versioned_rows,
)
from beatbook.schemas import (
    INCIDENT_FIELDS,
    INCIDENTS,
    PUBLISHED_COLUMNS,
    build_string_schema,
)
from beatbook.sinks.keyed_table import KeyedTable
from beatbook.sources.tables import load, load_tables
from beatbook.sources.updates import split_into_arrival_batches
from beatbook.workspace import new_output_path

_INITIAL_BATCH = "initial"
_NON_ID_FIELDS = INCIDENT_FIELDS[1:]


def deduplicate_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the overlapping extracts, keeping the latest record per incident id."""
    return get_current_records(load(spark, data_dir, "incidents"))


class MergedIncidents:
    """A table of the latest full record per id, with its cumulative merge `outcome`.

    Every row stores its version, so late, duplicate and out-of-order updates are safe.
    """

    def __init__(self, spark: SparkSession, path: str):
        fields_ddl = build_string_schema(_NON_ID_FIELDS, "community_area").toDDL()
        schema = (
            f"id string NOT NULL, {fields_ddl}, outcome string, version {VERSION_TYPE}"
        )
        self._table = KeyedTable(spark, path, schema, keys=["id"])

    def create(self, incidents: DataFrame) -> None:
        """Run the initial load from the extracts, unless the table already exists."""
        if self._table.exists():
            return
        latest = select_versioned_rows(
            get_current_records(incidents), _NON_ID_FIELDS, is_update=False
        )
        self._table.overwrite(_INITIAL_BATCH, latest.withColumn("outcome", lit("kept")))

    def merge(self, batch_id: str, updates: DataFrame) -> None:
        """Upsert updates newer than the stored records, unless the batch was already applied."""
        if self._table.has(batch_id):
            return
        newer_rows = filter_newer_than_stored(
            select_versioned_rows(updates, _NON_ID_FIELDS, is_update=True),
            self._table.read(build_id_pruning_filter(updates)).select(
                "id", "version", "outcome"
            ),
        )
        in_extracts = col("stored.outcome").isin("kept", "updated")
        outcome = when(in_extracts, "updated").otherwise("inserted")
        self._table.upsert(batch_id, newer_rows.withColumn("outcome", outcome))

    def read(self) -> DataFrame:
        return self._table.read().drop("version")


def merge_incident_updates(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store the incidents, upsert the updates in batches by arrival time, and return the table."""
    incidents, updates = load_tables(spark, data_dir, "incidents", "incident_updates")
    table = MergedIncidents(spark, target or new_output_path(spark, "merged-incidents"))
    table.create(incidents)
    for batch_id, batch in split_into_arrival_batches(updates).items():
        table.merge(batch_id, batch)
    return table.read()


class PublishedIncidents:
    """An incrementally maintained table of the published rows for each id's latest version.

    If an id's latest version matches no area, it is kept as a tombstone (a soft-deleted row). The
    tombstone's version prevents an older message from restoring the incident.
    """

    def __init__(self, spark: SparkSession, path: str, areas: DataFrame):
        fields_ddl = build_string_schema(PUBLISHED_COLUMNS[1:]).toDDL()
        schema = (
            f"ID string NOT NULL, {fields_ddl}, deleted boolean, version {VERSION_TYPE}"
        )
        self._table = KeyedTable(spark, path, schema, keys=["ID"])
        self._names = numbered_areas(areas, "COMMUNITY").withColumn(
            "deleted", lit(False)
        )

    @staticmethod
    def _versions(records: DataFrame, *, is_update: bool) -> DataFrame:
        versions = select_versioned_rows(records, _NON_ID_FIELDS, is_update=is_update)
        renamed = rename_columns(as_file_layout(versions, INCIDENTS, keep=["version"]))
        return project_output(renamed, keep=["version", "community_area"])

    def _with_names(self, versions: DataFrame) -> DataFrame:
        enriched = join_lookup(versions, self._names, ["community_area"], "left")
        return enriched.fillna({"deleted": True})

    def create(self, incidents: DataFrame) -> None:
        """Run the initial load from the extracts, unless the table already exists."""
        if self._table.exists():
            return
        latest = get_latest_per_id(self._versions(incidents, is_update=False))
        self._table.overwrite(_INITIAL_BATCH, self._with_names(latest))

    def merge(self, batch_id: str, updates: DataFrame) -> None:
        """Insert, update or soft-delete the rows of ids that have a newer version in the batch."""
        if self._table.has(batch_id):
            return
        stored = self._table.read(build_id_pruning_filter(updates)).select(
            "ID", "version"
        )
        newer_rows = filter_newer_than_stored(
            self._versions(updates, is_update=True), stored
        )
        self._table.upsert(
            batch_id, self._with_names(newer_rows.drop("stored").distinct())
        )

    def read(self) -> DataFrame:
        return self._table.read().filter(~col("deleted")).select(*PUBLISHED_COLUMNS)


def incremental_publish(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the incidents once, then merge batches of corrections incrementally."""
    incidents, updates, areas = load_tables(
        spark, data_dir, "incidents", "incident_updates", "areas"
    )
    table = PublishedIncidents(
        spark, target or new_output_path(spark, "published-incidents"), areas
    )
    table.create(incidents)
    for batch_id, batch in split_into_arrival_batches(updates).items():
        table.merge(batch_id, batch)
    return table.read()

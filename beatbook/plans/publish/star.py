"""Incident star schema: a fact table, and offense and place dimensions with stable surrogate keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, zeroifnull

from beatbook import storage
from beatbook.functions.times import parse_date
from beatbook.operators.enrich import numbered_areas
from beatbook.operators.ranking import rank_all
from beatbook.operators.skew import join_lookup
from beatbook.sinks.catalog import (
    CatalogTable,
    TableLayout,
    create_database,
    create_default_output_database,
)
from beatbook.sources.tables import load_tables

# Natural key columns of each dimension. Each distinct combination gets a surrogate key.
DIMENSIONS = {
    "offense": ["iucr", "primary_type", "description", "fbi_code"],
    "place": ["block", "beat", "district", "ward", "community_area"],
}
_MEASURES = ["row_no", "source_id", "id", "incident_date", "arrest", "domestic"]


class IncidentStar:
    """A star schema stored as the `facts`, `offense` and `place` tables of one database.

    A load extends the dimensions first, then atomically replaces each extract's fact partition.
    An interrupted load therefore preserves referential integrity and is safe to retry.
    """

    def __init__(self, spark: SparkSession, database: str):
        create_database(spark, database)
        self._spark = spark
        self._facts = CatalogTable(spark, f"{database}.facts")
        self._dimensions = {
            name: CatalogTable(spark, f"{database}.{name}") for name in DIMENSIONS
        }

    def _extended(self, dimension: str, incidents: DataFrame) -> DataFrame:
        """Return a dimension's existing and new rows, giving new rows the next surrogate keys."""
        table = self._dimensions[dimension]
        fields = DIMENSIONS[dimension]
        key = f"{dimension}_key"
        table.settle()
        empty_df = incidents.withColumn(key, lit(0).cast("bigint")).limit(0)
        existing = (table.read() if table.exists() else empty_df).select(key, *fields)
        new = rank_all(
            incidents.select(*fields).distinct().subtract(existing.drop(key)), fields
        )
        return existing.union(new.select(col("place") + existing.count(), *fields))

    def load(self, incidents: DataFrame, areas: DataFrame) -> None:
        """Overwrite the facts of each extract in `incidents`, which must hold complete extracts."""
        area_names = numbered_areas(areas, "community").groupBy("community_area")
        area_names = area_names.agg(F.min("community").alias("community"))
        facts = incidents.withColumn("incident_date", parse_date("date_text"))
        for dimension, table in self._dimensions.items():
            dimension_df = self._extended(dimension, incidents)
            if dimension == "place":
                dimension_df = join_lookup(
                    dimension_df, area_names, ["community_area"], "left"
                )
            table.replace(dimension_df.write.parquet, TableLayout(dimension_df.schema))
            natural_key = struct(*DIMENSIONS[dimension])
            key_lookup = table.read().select(
                natural_key.alias(dimension), f"{dimension}_key"
            )
            facts = join_lookup(
                facts.withColumn(dimension, natural_key), key_lookup, [dimension]
            )
        self._replace_extracts(facts.select(*_MEASURES, "offense_key", "place_key"))

    def _replace_extracts(self, facts: DataFrame) -> None:
        self._facts.settle()
        if not self._facts.exists():
            layout = TableLayout(facts.schema, partition_by=["source_id"])
            self._facts.replace(
                lambda folder: storage.make_folder(self._spark, folder), layout
            )
        folder = self._facts.new_version(facts.write.partitionBy("source_id").parquet)
        for partition_dir in storage.list_folder(self._spark, folder):
            source_id = int(partition_dir.removeprefix("source_id="))
            self._facts.replace_partition(
                "source_id", source_id, f"{folder}/{partition_dir}"
            )

    def read(self) -> DataFrame:
        """Return the fact table joined to the offense and place dimensions."""
        df, columns = self._facts.read(), list(_MEASURES)
        for dimension, table in self._dimensions.items():
            df = join_lookup(df, table.read(), [f"{dimension}_key"])
            columns += [f"{dimension}_key", *DIMENSIONS[dimension]]
        return df.select(*columns, "community")


def load_star_schema(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Load the earlier extracts into a star schema, then the latest; return the joined facts."""
    incidents, areas = load_tables(spark, data_dir, "incidents", "areas")
    star = IncidentStar(
        spark, database or create_default_output_database(spark, "star")
    )
    (max_source_id,) = incidents.agg(zeroifnull(F.max("source_id"))).first()
    for batch_filter in (
        col("source_id") < max_source_id,
        col("source_id") == max_source_id,
    ):
        star.load(incidents.filter(batch_filter), areas)
    return star.read()

"""Individual steps of the publish job, for inspecting each step's output on the stored records."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions.places import format_location
from beatbook.functions.times import (
    epoch_seconds,
    format_date,
    parse_timestamp,
    timestamp_from_epoch,
)
from beatbook.operators.cap import cap_rows_per_source
from beatbook.operators.enrich import (
    as_file_layout,
    drop_null_keys,
    join_areas,
    project_output,
    rename_columns,
)
from beatbook.schemas import INCIDENTS
from beatbook.sources.tables import load, load_tables


def get_row_limited_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records within the source's row limit, with their position in the extract."""
    return cap_rows_per_source(load(spark, data_dir, "incidents"))


def get_renamed_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records with columns renamed to match the warehouse schema."""
    return rename_columns(
        as_file_layout(load(spark, data_dir, "incidents"), INCIDENTS, ["row_no"])
    )


def get_projected_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records projected to the output columns, before the area name is joined."""
    return project_output(get_renamed_incidents(spark, data_dir), keep=["row_no"])


def get_incidents_with_area_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records with a non-null area key, which are the input to the area join."""
    return drop_null_keys(load(spark, data_dir, "incidents"))


def get_incident_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (record, area name) pairs produced by the area join."""
    incidents, areas = load_tables(spark, data_dir, "incidents", "areas")
    keys = incidents.select("row_no", "id", "community_area")
    return join_areas(keys, areas, "community").select(*keys.columns, "community")


def get_incident_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw and parsed timestamp."""
    occurred_at = parse_timestamp("date_text").alias("occurred_at")
    return load(spark, data_dir, "incidents").select("row_no", "date_text", occurred_at)


def get_incident_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's date in the published format."""
    formatted_date = format_date("occurred_at").alias("day_text")
    return get_incident_times(spark, data_dir).select("row_no", formatted_date)


def get_incident_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's location in the published format."""
    location = format_location("latitude", "longitude").alias("lat_lon")
    return load(spark, data_dir, "incidents").select("row_no", location)


def normalize_times_and_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the time, date and location of all records, including those the area join drops."""
    return (
        load(spark, data_dir, "incidents")
        .withColumn("epoch_seconds", epoch_seconds("date_text"))
        .select(
            "row_no",
            "epoch_seconds",
            format_date(timestamp_from_epoch("epoch_seconds")).alias("day_text"),
            format_location("latitude", "longitude").alias("lat_lon"),
        )
    )

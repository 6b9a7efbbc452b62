"""Near-repeat analysis: offenses of the same type that occur close together in space and time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from beatbook.functions.places import position
from beatbook.functions.times import DAY, epoch_day, epoch_seconds
from beatbook.operators.close_pairs import Bands, count_close_pairs
from beatbook.operators.forest import trace_roots
from beatbook.operators.latest_nearby import with_latest_nearby_event
from beatbook.operators.versions import first_reports
from beatbook.sources.tables import load
from beatbook.workspace import materialize


def _get_geolocated_reports(incidents: DataFrame, **required: Column) -> DataFrame:
    """Return each id's first report, dropping those with a null position or `required` value."""
    columns = {**position(), **required}
    return first_reports(incidents.withColumns(columns), *columns).drop("id").dropna()


def build_knox_table(incidents: DataFrame, bands: Bands = Bands()) -> DataFrame:
    """Build a Knox table per offense class: incident pair counts by distance and time band."""
    points = _get_geolocated_reports(
        incidents, kind=col("primary_type"), day=epoch_day("date_text")
    )
    return count_close_pairs(points, bands).withColumnRenamed("kind", "primary_type")


def count_near_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pairs of same-class incidents within 800 feet and 14 days of each other."""
    return build_knox_table(load(spark, data_dir, "incidents"))


def build_offense_chains(
    incidents: DataFrame, radius_feet: int = 800, lookback_days: int = 7
) -> DataFrame:
    """Link each incident to its parent and to the root of its chain.

    The parent is the latest preceding nearby incident with the same IUCR code.
    """
    events = _get_geolocated_reports(
        incidents, kind=col("iucr"), time=epoch_seconds("date_text")
    )
    parent_links = with_latest_nearby_event(
        materialize(events, "events"), radius_feet, lookback_days * DAY
    ).selectExpr("kind", "time", "row_no AS node", "parent_row_no AS parent")
    chains = trace_roots(parent_links, locality=["kind", "time"])
    return chains.toDF("row_no", "parent_row_no", "root_row_no", "hops")


def trace_near_repeat_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace same-offense chains to their roots, linking incidents within 800 feet and 7 days."""
    return build_offense_chains(load(spark, data_dir, "incidents"))

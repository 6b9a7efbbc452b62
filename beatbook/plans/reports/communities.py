"""Reports by community area."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    row_number,
    sum_distinct,
    when,
)

from beatbook.functions.numbers import digits_int, plain_decimal
from beatbook.functions.places import SQUARE_FEET_PER_MILE
from beatbook.functions.text import is_true
from beatbook.functions.times import parse_date
from beatbook.operators.enrich import drop_null_keys, join_areas, numbered_areas
from beatbook.operators.rows import count_by, select_non_null, sum_columns
from beatbook.sources.tables import load, load_tables


def _total_incidents_by(key: str) -> Column:
    return F.sum("incidents").over(Window.partitionBy(key))


def build_incident_cube(incidents: DataFrame, areas: DataFrame) -> DataFrame:
    """Build a cube of counts by community, offense type and year.

    `summed_over` is the grouping id: bit values 4, 2 and 1 mark which of these are rolled up.
    """
    year = F.year(parse_date("date_text")).alias("incident_year")
    base_counts = incidents.groupBy("community_area", "primary_type", year).agg(
        count("*").alias("incidents"),
        count_if(is_true("arrest")).alias("arrests"),
        count_if(is_true("domestic")).alias("domestic_cases"),
    )
    dimensions = ["community", "primary_type", "incident_year"]
    measures = ["incidents", "arrests", "domestic_cases"]
    return (
        join_areas(base_counts, areas, "community")
        .cube(*dimensions)
        .agg(grouping_id().cast("int").alias("summed_over"), *sum_columns(*measures))
        .select("summed_over", *dimensions, *measures)
        .withColumn("arrest_rate", col("arrests") / col("incidents"))
    )


def community_type_year_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents, arrests and domestic cases by community, type and year, with subtotals."""
    return build_incident_cube(*load_tables(spark, data_dir, "incidents", "areas"))


def get_top_offense_types(
    incidents: DataFrame, areas: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each community's `top_n` offense types, comparing their local and citywide shares."""
    area_counts = count_by(
        incidents.dropna(subset=["primary_type"]), "community_area", "primary_type"
    )
    counts = (
        join_areas(area_counts, areas, "community")
        .groupBy("community", "primary_type")
        .agg(*sum_columns("incidents"))
    )
    city_share = (
        _total_incidents_by("primary_type") / counts.agg(F.sum("incidents")).scalar()
    )
    rank_window = Window.partitionBy("community").orderBy(
        desc("incidents"), "primary_type"
    )
    share = col("incidents") / _total_incidents_by("community")
    return (
        counts.withColumn("city_share", city_share)
        .select(
            "community",
            row_number().over(rank_window).alias("place"),
            "primary_type",
            "incidents",
            share.alias("share"),
            (share / col("city_share")).alias("location_quotient"),
        )
        .filter(col("place") <= top_n)
    )


def top_types_per_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's five most frequent offense types and their location quotients."""
    return get_top_offense_types(*load_tables(spark, data_dir, "incidents", "areas"))


def compute_area_densities(incidents: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute distinct incident ids per square mile by area number, ignoring duplicate rows."""
    square_feet = plain_decimal("shape_area")
    square_miles = (
        sum_distinct(when(square_feet > 0, square_feet)) / SQUARE_FEET_PER_MILE
    )
    area_sizes = (
        numbered_areas(areas, "community", "shape_area")
        .groupBy("community_area")
        .agg(F.min("community").alias("community"), square_miles.alias("square_miles"))
    )
    id_counts = incidents.groupBy("community_area").agg(
        count_distinct("id").alias("incident_ids")
    )
    return (
        area_sizes.join(id_counts, "community_area", "left")
        .fillna({"incident_ids": 0})
        .withColumn("per_square_mile", col("incident_ids") / col("square_miles"))
        .withColumnRenamed("community_area", "area_number")
    )


def area_incident_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incidents per square mile for a choropleth map, including areas with no incidents."""
    return compute_area_densities(*load_tables(spark, data_dir, "incidents", "areas"))


def build_ward_area_crosswalk(incidents: DataFrame) -> DataFrame:
    """Return each overlapping (ward, area) pair's share of the ward's and the area's incidents."""
    valid_df = select_non_null(
        drop_null_keys(incidents), "community_area", ward=digits_int("ward")
    )
    return count_by(valid_df, "ward", "community_area").withColumns(
        {
            "share_of_ward": col("incidents") / _total_incidents_by("ward"),
            "share_of_area": col("incidents") / _total_incidents_by("community_area"),
        }
    )


def ward_area_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weights for converting metrics between council wards and community areas."""
    return build_ward_area_crosswalk(load(spark, data_dir, "incidents"))

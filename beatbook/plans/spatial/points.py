"""Location repair: derive areas from coordinates and impute missing coordinates by block."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from beatbook.functions.places import point
from beatbook.functions.text import clean_label
from beatbook.operators.enrich import numbered_areas
from beatbook.operators.medians import exact_medians
from beatbook.operators.polygons import with_containing_polygon
from beatbook.operators.rows import select_non_null
from beatbook.operators.skew import salted_join
from beatbook.sources.tables import load, load_tables
from beatbook.workspace import materialize

_COORDINATE_COLUMNS = ["latitude", "longitude"]


def locate_incidents_in_areas(incidents: DataFrame, areas: DataFrame) -> DataFrame:
    """Find the area containing each geolocated record and compare it with `community_area`."""
    points = select_non_null(incidents, "row_no", "community_area", point=point())
    polygons = numbered_areas(areas, "the_geom").toDF("label", "geometry")
    reported_area = col("community_area")
    located_area = col("located_area")
    outcome = (
        when(located_area.isNull(), "outside")
        .when(reported_area.isNull(), "filled")
        .when(reported_area == located_area, "agrees")
        .otherwise("differs")
    )
    located_df = with_containing_polygon(
        points.select("row_no", reported_area, "point.*"), polygons, "located_area"
    )
    return located_df.select(
        "row_no", reported_area, located_area, outcome.alias("outcome")
    )


def locate_points_in_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatially join incidents to areas to fill missing area keys and detect incorrect ones."""
    return locate_incidents_in_areas(
        *load_tables(spark, data_dir, "incidents", "areas")
    )


def compute_median_points(block_points: DataFrame) -> DataFrame:
    """Return the median coordinates and the non-null `point` count (`donors`) per `block`."""
    donors = block_points.dropna().select("block", "point.*")
    medians = exact_medians(
        donors.unpivot("block", _COORDINATE_COLUMNS, "axis", "value"), ["block", "axis"]
    )
    return (
        medians.groupBy("block", col("values").alias("donors"))
        .pivot("axis", _COORDINATE_COLUMNS)
        .agg(F.max("median"))
    )


def imputed_points(incidents: DataFrame) -> DataFrame:
    """Return the block's median coordinates, if available, for each record without a point."""
    block_points = incidents.select(
        "row_no", clean_label("block").alias("block"), point().alias("point")
    )
    block_points = materialize(block_points, "block-points")
    missing_df = block_points.filter(col("point").isNull()).drop("point")
    return salted_join(
        missing_df, compute_median_points(block_points), ["block"], "left"
    ).select("row_no", zeroifnull("donors").alias("donors"), *_COORDINATE_COLUMNS)


def impute_missing_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid coordinates with the block median, for display on a map."""
    return imputed_points(load(spark, data_dir, "incidents"))

"""Pre-aggregated map layers, so that maps never need to load individual points."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    ln,
    radians,
    sequence,
    tan,
)

from beatbook.functions.places import (
    SQUARE_FEET_PER_MILE,
    point,
    position,
    squared_distance,
)
from beatbook.functions.text import is_true
from beatbook.operators.rows import select_non_null, sum_columns
from beatbook.sources.tables import load

_MERCATOR_LIMIT = 85


def build_tile_pyramid(
    incidents: DataFrame, min_zoom: int = 10, max_zoom: int = 16
) -> DataFrame:
    """Return counts per Web Mercator tile, rolling up lower zoom levels from `max_zoom`."""
    points = select_non_null(incidents, "arrest", point=point())
    tiles_per_axis = 2**max_zoom
    lat_rad = radians("point.latitude")
    tile_x = least(
        floor(tiles_per_axis * (col("point.longitude") + 180) / 360),
        lit(tiles_per_axis - 1),
    )
    tile_y = floor(
        tiles_per_axis * (1 - ln(tan(lat_rad) + 1 / cos(lat_rad)) / math.pi) / 2
    )
    max_zoom_tiles = (
        points.filter(F.abs("point.latitude") <= _MERCATOR_LIMIT)
        .groupBy(tile_x.cast("int").alias("x"), tile_y.cast("int").alias("y"))
        .agg(
            count("*").alias("incidents"), count_if(is_true("arrest")).alias("arrests")
        )
    )
    tile_coords = (
        expr(f"{axis} >> ({max_zoom} - zoom) AS tile_{axis}") for axis in "xy"
    )
    return (
        max_zoom_tiles.withColumn(
            "zoom", explode(sequence(lit(min_zoom), lit(max_zoom)))
        )
        .groupBy("zoom", *tile_coords)
        .agg(*sum_columns("incidents", "arrests"))
    )


def map_tile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents and arrests per web map tile at zoom levels 10 to 16."""
    return build_tile_pyramid(load(spark, data_dir, "incidents"))


def estimate_kernel_density(
    incidents: DataFrame, spacing: int = 500, bandwidth: int = 1000
) -> DataFrame:
    """Estimate incidents per square mile at each grid node using a quartic kernel.

    Each record is exploded map-side to the nodes within the bandwidth (about 12 by default), so
    only per-node partial sums are shuffled.
    """

    def explode_grid_nodes(axis: str) -> Column:
        start = (floor((col(axis) - bandwidth) / spacing) + 1) * spacing
        stop = greatest(start, col(axis) + bandwidth - 1)
        return explode(sequence(start, stop, lit(spacing).cast("long")))

    distance_sq = squared_distance(col("node_x") - col("x"), col("node_y") - col("y"))
    kernel_term = 1 - distance_sq / bandwidth**2
    scale = 3 / (math.pi * bandwidth**2) * SQUARE_FEET_PER_MILE
    return (
        select_non_null(incidents, **position())
        .withColumn("node_x", explode_grid_nodes("x"))
        .withColumn("node_y", explode_grid_nodes("y"))
        .filter(distance_sq < bandwidth**2)
        .groupBy("node_x", "node_y")
        .agg(
            count("*").alias("incidents"),
            (F.sum(kernel_term * kernel_term) * scale).alias("density"),
        )
    )


def density_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a smoothed heat map of incidents on a 500-foot grid."""
    return estimate_kernel_density(load(spark, data_dir, "incidents"))

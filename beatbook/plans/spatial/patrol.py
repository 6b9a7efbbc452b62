"""Patrol base placement using k-means.

Spark ML's k-means does not accept initial centers, and fixed initialization is what makes the
result reproducible. Each iteration here is a single aggregation over the distinct positions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, hypot, lit, try_divide

from beatbook.functions.places import position
from beatbook.operators.rows import count_by, select_non_null
from beatbook.sources.tables import load
from beatbook.workspace import materialize

Centers = list[tuple[float, float]]

_SCHEMA = "center_no int, center_x double, center_y double, incidents bigint, mean_feet double"


def _assign_nearest_center(points: DataFrame, centers: Centers) -> DataFrame:
    """Add the 1-based `center_no` of the nearest center, breaking ties by lowest number."""
    distance_exprs = {
        f"to_{center_no}": f"(x - {x!r}D) * (x - {x!r}D) + (y - {y!r}D) * (y - {y!r}D)"
        for center_no, (x, y) in enumerate(centers, 1)
    }
    when_clauses = " ".join(
        f"WHEN {name} THEN {center_no}"
        for center_no, name in enumerate(distance_exprs, 1)
    )
    return (
        points.selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in distance_exprs.items())
        )
        .selectExpr(
            "*", f"least(double('inf'), {', '.join(distance_exprs)}) AS nearest"
        )
        .selectExpr(*points.columns, f"CASE nearest {when_clauses} END AS center_no")
    )


def _update_centers(assignments: DataFrame, centers: Centers) -> Centers:
    weight = col("incidents").cast("double")
    centroids = assignments.groupBy("center_no").agg(
        *(F.sum(col(axis) * weight) / F.sum(weight) for axis in "xy")
    )
    new_centers = {center_no: (x, y) for center_no, x, y in centroids.collect()}
    return [
        new_centers.get(center_no, center)
        for center_no, center in enumerate(centers, 1)
    ]


def fit_centers(
    incidents: DataFrame, num_centers: int = 12, max_iterations: int = 10
) -> DataFrame:
    """Fit centers with Lloyd's algorithm, initialized at the positions with the most incidents."""
    points = materialize(
        count_by(select_non_null(incidents, **position()), "x", "y"), "spots"
    )
    seed_points = points.orderBy(desc("incidents"), "x", "y").take(num_centers)
    if not seed_points:
        return incidents.sparkSession.createDataFrame([], _SCHEMA)

    centers = [(float(point.x), float(point.y)) for point in seed_points]
    for _ in range(max_iterations):
        assignments = _assign_nearest_center(points, centers)
        centers, previous_centers = _update_centers(assignments, centers), centers
        if centers == previous_centers:
            break

    center_x, center_y = (
        lit(list(coords))[col("center_no") - 1] for coords in zip(*centers)
    )
    weighted_distance = hypot(col("x") - center_x, col("y") - center_y) * col(
        "incidents"
    )
    center_ids = incidents.sparkSession.range(1, len(centers) + 1, numPartitions=1)
    return (
        assignments.select("center_no", "incidents", weighted_distance.alias("feet"))
        .union(center_ids.selectExpr("int(id)", "0", "0D"))
        .groupBy("center_no", center_x.alias("center_x"), center_y.alias("center_y"))
        .agg(
            F.sum("incidents").alias("incidents"),
            try_divide(F.sum("feet"), F.sum("incidents")).alias("mean_feet"),
        )
    )


def compute_patrol_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose 12 patrol base locations by clustering incident positions."""
    return fit_centers(load(spark, data_dir, "incidents"))

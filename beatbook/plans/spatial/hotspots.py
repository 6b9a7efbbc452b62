"""Hotspot detection on a grid of 1000-foot cells. Cells without incidents are excluded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    sqrt,
    struct,
    try_divide,
    when,
)

from beatbook.operators.components import connected_components, relabel
from beatbook.operators.grid import (
    CELL_KEYS,
    count_incidents_per_cell,
    explode_adjacent_cells,
)
from beatbook.operators.skew import salted_join
from beatbook.sources.tables import load
from beatbook.workspace import materialize

_COLUMN_STRIDE = 2**32
_FORWARD_NEIGHBOR_OFFSETS = [1, _COLUMN_STRIDE - 1, _COLUMN_STRIDE, _COLUMN_STRIDE + 1]


def compute_getis_ord_scores(cells: DataFrame) -> DataFrame:
    """Compute the Gi* `z_score` of each cell's neighborhood (itself and its adjacent cells)."""
    neighborhoods = (
        explode_adjacent_cells(cells)
        .groupBy(*CELL_KEYS)
        .agg(
            F.max(when(col("is_own"), col("incidents"))).alias("incidents"),
            count("*").cast("int").alias("near_cells"),
            F.sum("incidents").alias("near_incidents"),
        )
        .dropna(subset=["incidents"])
    )
    citywide_stats = cells.selectExpr(
        "struct(count(*) AS cells, avg(incidents) AS mean, stddev_pop(incidents) AS deviation)"
    ).scalar()
    neighborhood_size = col("near_cells")
    total_cells = col("city.cells")
    excess = col("near_incidents") - col("city.mean") * neighborhood_size
    variance_factor = try_divide(
        neighborhood_size * (total_cells - neighborhood_size), total_cells - 1
    )
    std_error = col("city.deviation") * sqrt(variance_factor)
    stats_df = neighborhoods.withColumn("city", citywide_stats)
    return stats_df.withColumn("z_score", try_divide(excess, std_error)).drop("city")


def grid_hotspot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score grid cells as hot or cold spots using the Getis-Ord Gi* statistic."""
    return compute_getis_ord_scores(
        count_incidents_per_cell(load(spark, data_dir, "incidents"))
    )


def find_hotspot_regions(cells: DataFrame, mean_multiplier: float = 2) -> DataFrame:
    """Label cells with at least `mean_multiplier` times the mean count by connected region."""
    is_hot = col("incidents") >= mean_multiplier * cells.agg(avg("incidents")).scalar()
    node_id = col("cell_x") * _COLUMN_STRIDE + col("cell_y")
    hot_cells = materialize(
        cells.filter(is_hot).withColumn("region", node_id), "hot-cells"
    )

    nodes = hot_cells.selectExpr("region AS a")
    neighbor_id = explode(
        array(*(col("a") + offset for offset in _FORWARD_NEIGHBOR_OFFSETS))
    )
    edges = nodes.withColumn("b", neighbor_id).join(nodes.toDF("b"), "b", "left_semi")
    labeled_cells = relabel(hot_cells, "region", connected_components(edges))

    min_cell = F.min(struct(*CELL_KEYS))
    regions = labeled_cells.groupBy("region").agg(
        min_cell["cell_x"].alias("region_x"),
        min_cell["cell_y"].alias("region_y"),
        count("*").alias("region_cells"),
        F.sum("incidents").alias("region_incidents"),
    )
    return salted_join(labeled_cells, regions, ["region"]).drop("region")


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent high-count cells into hotspot regions of any shape."""
    return find_hotspot_regions(
        count_incidents_per_cell(load(spark, data_dir, "incidents"))
    )

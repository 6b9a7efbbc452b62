"""Point-in-polygon lookup by ray casting against a tile index of the boundaries.

The plane is split into strips about as tall as one boundary edge, and each strip into tiles. A tile
lists the rings that overlap it, each with only its edges in that strip. A ray cast along a point's
strip is then tested against only a few edges, however detailed the boundaries are.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_min,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from beatbook.operators.skew import join_lookup
from beatbook.workspace import materialize

_TILE_KEYS = ["strip", "column"]


def _wkt_list_pattern(item: str) -> str:
    return rf"\(\s*+{item}(?:\s*+,\s*+{item})*+\s*+\)"


_NUMBER = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[Ee][+-]?+\d++)?+"
_MULTIPOLYGON = (
    r"(?i)^\s*+MULTIPOLYGON\s*+"
    + _wkt_list_pattern(
        _wkt_list_pattern(_wkt_list_pattern(rf"{_NUMBER}\s++{_NUMBER}"))
    )
    + r"\s*+\z"
)


def boundary_edges(shapes: DataFrame) -> DataFrame:
    """Extract the non-horizontal edges of the `shapes` whose `geometry` is MULTIPOLYGON WKT.

    `ring` identifies each edge's ring: its `polygon` contains the shape's `label`, and its `number`
    is 0 for an exterior ring and positive for a hole. Malformed geometries are skipped.
    """
    rings = (
        shapes.select("label", "geometry")
        .filter(col("geometry").rlike(_MULTIPOLYGON))
        .select("label", explode(split("geometry", r"\)\s*\)\s*,")).alias("text"))
        .distinct()
        .select(
            struct("label", xxhash64("text").alias("hash")).alias("polygon"),
            posexplode(split("text", r"\)\s*,")).alias("number", "text"),
        )
    )
    coords = col("numbers")

    def build_edge(start: Column) -> Column:
        names = ("x1", "y1", "x2", "y2")
        return struct(
            *(
                coords[(start + offset) % size(coords)].alias(n)
                for offset, n in enumerate(names)
            )
        )

    edge_starts = sequence(lit(0), size(coords) - 2, lit(2))
    return (
        rings.select(
            struct("polygon", "number").alias("ring"),
            regexp_extract_all("text", lit(_NUMBER), 0)
            .cast("array<double>")
            .alias("numbers"),
        )
        .select("ring", inline(transform(edge_starts, build_edge)))
        .filter(col("y1") != col("y2"))
    )


def _explode_bins(low: Column, high: Column, bin_size: float) -> Column:
    return explode(sequence(floor(low / bin_size), floor(high / bin_size)))


def _compute_tile_size(edges: DataFrame) -> tuple[float, float]:
    """Return the mean edge height and half the mean ring width, which keep index size linear."""
    ring_stats = edges.groupBy("ring").agg(
        count("*").alias("edges"),
        F.sum(F.abs(col("y2") - col("y1"))).alias("rise"),
        (F.max(greatest("x1", "x2")) - F.min(least("x1", "x2"))).alias("width"),
    )
    height, width = ring_stats.selectExpr(
        "sum(rise) / sum(edges)", "sum(width * rise) / sum(rise) / 2"
    ).first()
    return height or 1.0, width or 1.0


def _build_tile_index(edges: DataFrame, height: float, width: float) -> DataFrame:
    crossings = (
        edges.withColumn(
            "strip", _explode_bins(least("y1", "y2"), greatest("y1", "y2"), height)
        )
        .groupBy("strip", "ring")
        .agg(
            collect_list(struct("x1", "y1", "x2", "y2")).alias("edges"),
            F.min(least("x1", "x2")).alias("west"),
            F.max(greatest("x1", "x2")).alias("east"),
        )
    )
    return (
        crossings.withColumn("column", _explode_bins(col("west"), col("east"), width))
        .groupBy(*_TILE_KEYS)
        .agg(collect_list(struct("ring", "edges")).alias("_crossings"))
    )


def with_containing_polygon(
    points: DataFrame, shapes: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col`: the smallest `label` of any shape containing the point, or null if none.

    `points` has `longitude` and `latitude`; `shapes` has `label` and `geometry`. A polygon contains
    the points inside its exterior ring and outside all of its holes. If the index is small enough
    to broadcast, the points are not shuffled.
    """
    edges = materialize(boundary_edges(shapes), "boundary-edges")
    height, width = _compute_tile_size(edges)
    tile_index = materialize(_build_tile_index(edges, height, width), "tile-index")

    x, y = col("longitude"), col("latitude")

    def intersects_ray(edge: Column) -> Column:
        x_at_y = edge.x1 + (y - edge.y1) * (edge.x2 - edge.x1) / (edge.y2 - edge.y1)
        return ((edge.y1 > y) != (edge.y2 > y)) & (x < x_at_y)

    def contains_point(crossing: Column) -> Column:
        return size(F.filter(crossing.edges, intersects_ray)) % 2 == 1

    exteriors = F.filter("_around", lambda ring: ring.number == 0)["polygon"]
    holes = F.filter("_around", lambda ring: ring.number > 0)["polygon"]
    tiled = points.withColumns({"strip": floor(y / height), "column": floor(x / width)})
    return (
        join_lookup(tiled, tile_index, _TILE_KEYS, "left")
        .withColumn("_around", F.filter("_crossings", contains_point)["ring"])
        .select(
            *points.columns,
            array_min(array_except(exteriors, holes)["label"]).alias(output_col),
        )
    )

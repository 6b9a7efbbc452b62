"""A square grid over coordinates in feet, used to express distance queries as equi-joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, greatest, lit, sequence

from beatbook.functions.places import cell_index, position, squared_distance
from beatbook.operators.rows import count_by, select_non_null

CELL_FEET = 1000
CELL_KEYS = ["cell_x", "cell_y"]


def with_cell(df: DataFrame, cell_size: int = CELL_FEET) -> DataFrame:
    """Add `cell_x` and `cell_y` for the grid cell containing each row's `x` and `y`."""
    return df.withColumns(
        {"cell_x": cell_index("x", cell_size), "cell_y": cell_index("y", cell_size)}
    )


def count_incidents_per_cell(
    incidents: DataFrame, cell_size: int = CELL_FEET
) -> DataFrame:
    """Count the `incidents` in each non-empty cell."""
    return count_by(
        with_cell(select_non_null(incidents, **position()), cell_size), *CELL_KEYS
    )


def is_cell_within_radius(cell_size: int, radius: int) -> Column:
    """Check whether cell (`cell_x`, `cell_y`) comes within `radius` feet of point (`x`, `y`)."""

    def axis_distance(axis: str) -> Column:
        offset = col(axis) - col(f"cell_{axis}").cast("long") * cell_size
        return greatest(-offset, offset - (cell_size - 1), lit(0))

    return squared_distance(axis_distance("x"), axis_distance("y")) <= radius * radius


def explode_cells_within_radius(
    df: DataFrame, cell_size: int, radius: int
) -> DataFrame:
    """Replicate each row to every cell that comes within `radius` feet of its `x` and `y`."""

    def explode_axis(axis: str) -> Column:
        coord = col(axis)
        return explode(
            sequence(
                cell_index(coord - radius, cell_size),
                cell_index(coord + radius, cell_size),
            )
        )

    exploded = df.withColumn("cell_x", explode_axis("x")).withColumn(
        "cell_y", explode_axis("y")
    )
    return exploded.filter(is_cell_within_radius(cell_size, radius))


def explode_adjacent_cells(cells: DataFrame) -> DataFrame:
    """Replicate each row to its own cell, flagged `is_own`, and the eight adjacent cells."""
    offsets = expr("array(-1, 0, 1)")
    dx, dy = col("_east"), col("_north")
    neighbor_columns = {
        "cell_x": col("cell_x") + dx,
        "cell_y": col("cell_y") + dy,
        "is_own": (dx == 0) & (dy == 0),
    }
    exploded = cells.withColumn("_east", explode(offsets)).withColumn(
        "_north", explode(offsets)
    )
    return exploded.withColumns(neighbor_columns).drop("_east", "_north")

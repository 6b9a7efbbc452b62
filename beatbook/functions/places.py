"""Incident location expressions: a *point* is in degrees, a *position* in feet on the city grid."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    floor,
    lit,
    nullif,
    struct,
    when,
)

from beatbook.functions import ColumnOrName, as_column
from beatbook.functions.numbers import digits_int

SQUARE_FEET_PER_MILE = 5280 * 5280

# Validate the range with a regex, which is cheaper than casting the string to a number.
_UP_TO_90 = r"^-?0*(?:[1-8]?\d(?:\.\d++)?|90(?:\.0++)?)\z"
_UP_TO_180 = r"^-?0*(?:(?:\d|1[0-7])?\d(?:\.\d++)?|180(?:\.0++)?)\z"


def format_location(
    latitude: ColumnOrName, longitude: ColumnOrName, null_token: str = "None"
) -> Column:
    """Format the raw values as 'latitude,longitude', replacing nulls with `null_token`."""
    coords = (coalesce(coord, lit(null_token)) for coord in (latitude, longitude))
    return concat_ws(",", *coords)


def has_point() -> Column:
    """Return whether `latitude` and `longitude` are plain decimals in valid range; never null."""
    in_range = col("latitude").rlike(_UP_TO_90) & col("longitude").rlike(_UP_TO_180)
    return coalesce(in_range, lit(False))


def point() -> Column:
    """Return a struct of `latitude` and `longitude` in degrees, or null if `has_point` is false."""
    coords = (
        col(axis).try_cast("double").alias(axis) for axis in ("latitude", "longitude")
    )
    return when(has_point(), struct(*coords))


def grid_feet(text: ColumnOrName) -> Column:
    """Parse a grid coordinate in feet. The source uses 0 for unknown values, so 0 becomes null."""
    return nullif(digits_int(text), lit(0)).cast("long")


def position() -> dict[str, Column]:
    """Return an incident's `x` and `y` grid columns, each null if missing or invalid."""
    return {"x": grid_feet("x_coordinate"), "y": grid_feet("y_coordinate")}


def cell_index(coord: ColumnOrName, cell_size: int) -> Column:
    """Return a coordinate's grid cell index along one axis, for cells `cell_size` feet wide."""
    return floor(as_column(coord) / cell_size).cast("int")


def squared_distance(dx: Column, dy: Column) -> Column:
    """Return the squared Euclidean distance for the given x and y offsets."""
    return dx * dx + dy * dy

"""Numeric parsers for string columns, with varying levels of strictness."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, when

from beatbook.functions import ColumnOrName, as_column


def _cast_matching(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return when(text.rlike(rf"^{pattern}\z"), text.try_cast(data_type))


def coerce_join_key(text: ColumnOrName) -> Column:
    """Cast an area key to int, trimming whitespace and truncating decimals: ' 7.9' becomes 7."""
    return regexp_extract(text, r"^\s*([+-]?\d+)(?:\.\d*)?\s*\z", 1).try_cast("int")


def strict_int(text: ColumnOrName) -> Column:
    """Parse a 32-bit integer as the CSV reader does: optional sign, no whitespace or fraction."""
    return _cast_matching(text, r"[+-]?\d+", "int")


def digits_int(text: ColumnOrName) -> Column:
    """Parse one to nine digits as an integer, so that '007' and '7' identify the same zone."""
    return _cast_matching(text, r"\d{1,9}", "int")


def plain_decimal(text: ColumnOrName) -> Column:
    """Parse a double with an optional minus and fraction. Exponents, NaN and padding give null."""
    return _cast_matching(text, r"-?\d+(?:\.\d+)?", "double")

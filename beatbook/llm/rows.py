"""Helpers for passing input rows through joins without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from beatbook.functions import ColumnOrName, as_column


def pack_rows(df: DataFrame, **derived_cols: ColumnOrName) -> DataFrame:
    """Pack each row into a `row` struct, alongside the `derived_cols` computed from it."""
    aliased_cols = (
        as_column(value).alias(name) for name, value in derived_cols.items()
    )
    return df.select(struct("*").alias("row"), *aliased_cols)


def unpack_rows(packed: DataFrame, **extra_cols: ColumnOrName) -> DataFrame:
    """Restore the original columns and append `extra_cols`, replacing any with the same name."""
    names = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return packed.select(
        *(col("row").getField(name).alias(name) for name in names),
        *(as_column(value).alias(name) for name, value in extra_cols.items()),
    )


def null_safe_key(key: ColumnOrName) -> Column:
    """Wrap a join key in a struct so that nulls match each other."""
    return struct(as_column(key).alias("value"))

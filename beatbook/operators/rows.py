"""Projection and aggregation helpers shared by most jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, struct, when

from beatbook.functions import ColumnOrName, as_column


def select_non_null(
    df: DataFrame, *kept: ColumnOrName, **required: Column
) -> DataFrame:
    """Select the `kept` and `required` columns, dropping rows where any `required` value is null.

    The expressions are evaluated in a single-row generator. Catalyst would otherwise inline each
    one into the filter and parse every timestamp or coordinate twice.
    """
    required_struct = struct(*(value.alias(name) for name, value in required.items()))
    all_non_null = " AND ".join(f"`{name}` IS NOT NULL" for name in required)
    return df.select(*kept, inline(array(required_struct))).filter(all_non_null)


def count_by(df: DataFrame, *keys: ColumnOrName, name: str = "incidents") -> DataFrame:
    """Count rows grouped by `keys`, in a column called `name`."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def most_frequent(value: ColumnOrName, count: ColumnOrName) -> Column:
    """Aggregate pre-counted values to their non-null mode, breaking ties by the smallest value."""
    value = as_column(value)
    sort_key = struct((-as_column(count)).alias("rank"), value.alias("value"))
    return F.min(when(value.isNotNull(), sort_key))["value"]


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each of `columns`, aliased to its original name."""
    return [F.sum(name).alias(name) for name in columns]

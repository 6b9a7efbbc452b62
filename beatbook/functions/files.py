"""Column expressions derived from a row's source file path."""

from pyspark.sql import Column
from pyspark.sql.functions import col, substring_index


def path_partition_value(key: str) -> Column:
    """Extract N from the innermost `key=N` partition directory in a row's source file path."""
    path_suffix = substring_index(col("_metadata.file_path"), f"/{key}=", -1)
    return substring_index(path_suffix, "/", 1).cast("long").alias(key)

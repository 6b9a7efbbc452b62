"""Load input tables, each stored as a Parquet file or folder `NAME.parquet` in one data folder."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.schemas import TABLE_SCHEMAS


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a table with its declared schema from `TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def load_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Load several tables in the order given."""
    return [load(spark, data_dir, table_name) for table_name in table_names]

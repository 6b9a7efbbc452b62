"""Working folders in the shared storage that the cluster names in `spark.checkpoint.dir`."""

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from beatbook import storage

_MATERIALIZED: WeakKeyDictionary[DataFrame, storage.SessionFolder] = WeakKeyDictionary()


def get_shared_root(spark: SparkSession) -> str:
    """Return a path all executors can access: the checkpoint directory, or one in the warehouse."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/beatbook-work"


def new_output_path(spark: SparkSession, label: str) -> str:
    """Return a unique output path for a job whose caller did not specify one."""
    return f"{get_shared_root(spark)}/{storage.generate_unique_name(label)}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path for intermediate files, which are deleted on application exit."""
    return f"{storage.SessionFolder(spark, get_shared_root(spark), label).uri}/files"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to shared storage and read it back.

    The result can be reused without recomputation and survives executor loss. The files are kept
    until `release_materialized` is called or the application exits.
    """
    spark = df.sparkSession
    folder = storage.SessionFolder(spark, get_shared_root(spark), label)
    df.write.parquet(f"{folder.uri}/files")
    materialized = spark.read.schema(df.schema).parquet(f"{folder.uri}/files")
    _MATERIALIZED[materialized] = folder
    return materialized


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing `materialize` results that will not be read again.

    Any other DataFrame is ignored.
    """
    for df in dfs:
        if folder := _MATERIALIZED.pop(df, None):
            folder.remove()

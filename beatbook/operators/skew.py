"""Hot key detection and joins that handle data skew."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from beatbook.session import get_shuffle_partitions

# Session config keys and their defaults.
BROADCAST_BYTES = "spark.beatbook.broadcastBytes"
SAMPLE_FRACTION = "spark.beatbook.hotKeySampleFraction"
TASK_ROWS = "spark.beatbook.taskRows"
_DEFAULTS = {
    BROADCAST_BYTES: 64 * 1024 * 1024,
    SAMPLE_FRACTION: 0.01,
    TASK_ROWS: 250_000,
}

_SALTS_PER_PARTITION = 16
_ROW_OVERHEAD_BYTES = 64


def _get_config_value(df: DataFrame, key: str) -> float:
    return float(df.sparkSession.conf.get(key, str(_DEFAULTS[key])))


@dataclass(frozen=True)
class HotKeys:
    """The values of `keys` that have enough rows to overload a single task.

    `shares` has one row per hot key: its `_hash` and the number of `_tasks` to spread it across.
    """

    keys: Sequence[str]
    shares: pa.Table

    def __bool__(self) -> bool:
        return self.shares.num_rows > 0

    def with_tasks(self, df: DataFrame) -> DataFrame:
        """Add a `_tasks` column, which is null unless the row's key is hot."""
        task_counts = broadcast(df.sparkSession.createDataFrame(self.shares))
        hashed = df.withColumn("_hash", xxhash64(*self.keys))
        return hashed.join(task_counts, "_hash", "left").drop("_hash")

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows with a hot key and all other rows."""
        df = self.with_tasks(df)
        is_hot = col("_tasks").isNotNull()
        return df.filter(is_hot).drop("_tasks"), df.filter(~is_hot).drop("_tasks")


def sample_rows(df: DataFrame) -> DataFrame:
    """Sample rows for hot key detection. The sample affects partitioning, never job results."""
    return df.sample(_get_config_value(df, SAMPLE_FRACTION), seed=1)


def find_hot_keys(sample: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find keys whose row count reaches both the per-task limit and the average partition size.

    As a result, there are at most as many hot keys as shuffle partitions.
    """
    counts = sample.groupBy(xxhash64(*keys).alias("_hash")).count()
    partition_rows = counts.agg(
        F.sum("count") / get_shuffle_partitions(sample.sparkSession)
    ).scalar()
    task_limit = lit(
        _get_config_value(sample, TASK_ROWS)
        * _get_config_value(sample, SAMPLE_FRACTION)
    )
    num_tasks = ceil(_SALTS_PER_PARTITION * col("count") / partition_rows)
    hot_counts = counts.filter(col("count") >= greatest(partition_rows, task_limit))
    return HotKeys(
        keys, hot_counts.select("_hash", num_tasks.alias("_tasks")).toArrow()
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys to spread them across tasks.

    The `lookup` rows of a hot key are replicated for each salt value. A row's salt is derived from
    its values and source partition, so exact duplicates are spread too, and a retried task assigns
    the same salts. The join keys must have the same types on both sides. Pass `hot_keys` when the
    keys can be sampled more cheaply than by evaluating `df`.
    """
    if hot_keys is None:
        hot_keys = find_hot_keys(sample_rows(df), on)
    if not hot_keys:
        return df.join(lookup, list(on), how)
    num_salts = coalesce("_tasks", lit(1))
    values = struct(*(df[i] for i in range(len(df.columns))))
    if "map<" in df.schema.simpleString():  # Spark cannot hash a map.
        values = values.cast("string")
    salt = when(
        num_salts > 1, pmod(F.hash(values, spark_partition_id()), num_salts)
    ).otherwise(0)
    salted = hot_keys.with_tasks(df).withColumn("_salt", salt)
    replicated = hot_keys.with_tasks(lookup).withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(replicated.drop("_tasks"), [*on, "_salt"], how).drop(
        "_salt", "_tasks"
    )


def measure_size_bytes(df: DataFrame) -> int:
    """Measure the in-memory size, since Spark's estimate from compressed files can be far off."""
    row_bytes = octet_length(struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    (size_bytes,) = df.agg(F.sum(row_bytes)).first()
    return size_bytes or 0


def hint_shuffle_hash_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a shuffle hash join if the size per partition is small, otherwise a sort-merge join.

    A shuffle hash join avoids sorting the other side.
    """
    partition_bytes = size_bytes / get_shuffle_partitions(df.sparkSession)
    return df.hint(
        "shuffle_hash"
        if partition_bytes <= _get_config_value(df, BROADCAST_BYTES)
        else "merge"
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a typically small lookup table, using the cheapest strategy for its measured size.

    `lookup` is broadcast if it is within the broadcast threshold. Otherwise this falls back to
    `salted_join` (or an unsalted join for streams), which still avoids sorting `df` as long as the
    size of `lookup` per partition is within the threshold. Measuring evaluates `lookup` an extra
    time, so materialize it first if it is expensive to compute.
    """
    size_bytes = measure_size_bytes(lookup)
    if size_bytes <= _get_config_value(lookup, BROADCAST_BYTES):
        return df.join(broadcast(lookup), list(on), how)
    lookup = hint_shuffle_hash_if_small(lookup, size_bytes)
    if df.isStreaming:
        return df.join(lookup, list(on), how)
    return salted_join(df, lookup, on, how)

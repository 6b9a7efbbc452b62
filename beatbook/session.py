"""Spark session configuration. Only the CLI builds a session; jobs use the one passed in."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.app.name": "beatbook",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
}

# Concurrent writers let a task skip the sort when it writes to a few extracts, years or buckets.
UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def build_session() -> SparkSession:
    """Build a session with `DEFAULT_SETTINGS`, leaving master and resources to `spark-submit`."""
    conf = SparkConf().setAll(list(DEFAULT_SETTINGS.items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()


@contextmanager
def with_defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before any AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))

"""Citywide heavy hitters: the most frequent combinations of block and offense class."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from beatbook.functions.text import clean_label
from beatbook.operators.heavy_hitters import find_heavy_hitters
from beatbook.operators.rows import select_non_null
from beatbook.sources.tables import load


def find_heavy_hitter_blocks(
    incidents: DataFrame, inverse_support: int = 2000
) -> DataFrame:
    """Return all (block, offense class) pairs in at least `1 / inverse_support` of the records.

    The result may include false positives just below the threshold.
    """
    block_offenses = select_non_null(
        incidents, block=clean_label("block"), primary_type=col("primary_type")
    )
    heavy_hitters = find_heavy_hitters(
        block_offenses, ["block", "primary_type"], inverse_support
    )
    return heavy_hitters.withColumnRenamed("estimate", "approx_incidents")


def approx_heavy_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent block and offense combinations without counting the long tail exactly."""
    return find_heavy_hitter_blocks(load(spark, data_dir, "incidents"))

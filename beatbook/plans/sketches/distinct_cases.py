"""Distinct case counts from HyperLogLog sketches, which can be merged without double counting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from beatbook.functions.text import clean_label
from beatbook.operators.enrich import drop_null_keys
from beatbook.operators.rows import select_non_null, sum_columns
from beatbook.sinks.tables import write_and_read_back
from beatbook.sources.tables import load

# 2^14 registers: a sketch of at most 16 KB with a standard error of 0.8%.
LOG_REGISTERS = 14
_GROUP_KEYS = ["community_area", "source_id"]


def case_sketches(incidents: DataFrame) -> DataFrame:
    """Return an HLL sketch of case numbers and the exact row count per area and extract."""
    cases = select_non_null(
        drop_null_keys(incidents), *_GROUP_KEYS, case=clean_label("case_number")
    )
    return cases.groupBy(*_GROUP_KEYS).agg(
        count("*").alias("incident_rows"),
        hll_sketch_agg("case", LOG_REGISTERS).alias("sketch"),
    )


def estimate_case_totals(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct cases per area and extract, with all subtotals."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.cube(*_GROUP_KEYS).agg(
        *sum_columns("incident_rows"), estimate.alias("approx_cases")
    )


def approx_distinct_cases(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the case sketches and use them to estimate distinct cases, with all subtotals."""
    sketches = case_sketches(load(spark, data_dir, "incidents"))
    return estimate_case_totals(write_and_read_back(sketches, target, "case-sketches"))

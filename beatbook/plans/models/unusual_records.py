"""Detect anomalous records by scoring unlikely combinations of field values.

Each check computes the surprisal of one field conditioned on another that should nearly determine
it. Surprisal is measured in bits, estimated leave-one-out, and centered on the mean for the
conditioning value. A rare offense is therefore not an anomaly, but a beat in the wrong district is.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    floor,
    get,
    greatest,
    hour,
    lit,
    log2,
    max_by,
    when,
    year,
)

from beatbook.functions.numbers import digits_int
from beatbook.functions.places import cell_index, point, position
from beatbook.functions.text import clean_label, offense_code
from beatbook.functions.times import parse_timestamp
from beatbook.operators.ranking import rank_all
from beatbook.operators.rows import count_by
from beatbook.operators.skew import join_lookup
from beatbook.sources.tables import load
from beatbook.workspace import materialize

# Each check is a (target field, conditioning field) pair.
CHECKS = (
    ("offense_class", "offense_code"),
    ("fbi_code", "offense_code"),
    ("premises", "offense_class"),
    ("time_of_day", "offense_class"),
    ("stated_year", "year"),
    ("district", "beat"),
    ("ward", "beat"),
    ("area", "beat"),
    ("area", "grid_square"),
    ("whole_degrees", "district"),
)

_CELL_FEET = 4000


def _facts(incidents: DataFrame) -> DataFrame:
    """Return one row per record and `check`, with hashes of the checked values.

    `given` hashes the conditioning value. `fact` hashes both values and is null if either is null.
    """

    def pair_or_null(first: Column, second: Column) -> Column:
        return when(first.isNotNull() & second.isNotNull(), array(first, second))

    parsed = {"time": parse_timestamp("date_text"), "point": point(), **position()}
    fields = {
        "offense_class": clean_label("primary_type"),
        "offense_code": offense_code("iucr"),
        "premises": clean_label("location_description"),
        "time_of_day": floor(hour("time") / 3),
        "stated_year": col("year_text"),
        "year": year("time"),
        "area": col("community_area"),
        "grid_square": pair_or_null(
            cell_index("x", _CELL_FEET), cell_index("y", _CELL_FEET)
        ),
        "whole_degrees": pair_or_null(
            floor("point.latitude"), floor("point.longitude")
        ),
        **{zone: digits_int(zone) for zone in ("beat", "district", "ward")},
    }
    fact_exprs = (
        f"named_struct('check', {index}, 'given', xxhash64({index}, {given}), 'fact',"
        f" if({given} IS NULL OR {target} IS NULL, NULL, xxhash64({index}, {given}, {target})))"
        for index, (target, given) in enumerate(CHECKS)
    )
    records = incidents.withColumns(parsed).withColumns(fields)
    return records.selectExpr("row_no", f"inline(array({', '.join(fact_exprs)}))")


def _compute_surprisal(facts: DataFrame) -> DataFrame:
    """Compute the mean-centered surprisal (`surprise`) of each observed `fact`."""
    given_window = Window.partitionBy("given")
    count = col("incidents")
    total = F.sum(count).over(given_window)
    cardinality = F.count("*").over(given_window)
    surprisal = log2((total - 1 + cardinality / 2) / (count - 1 / 2))
    mean_surprisal = F.sum(count * col("bits")).over(given_window) / total
    return (
        count_by(facts.dropna(subset=["fact"]), "given", "fact")
        .withColumn("bits", surprisal)
        .select("fact", (col("bits") - mean_surprisal).alias("surprise"))
    )


def compute_anomaly_scores(incidents: DataFrame) -> DataFrame:
    """Return each record's anomaly `score`, descending rank (`place`) and top-scoring check."""
    facts = _facts(incidents)
    surprisals = materialize(_compute_surprisal(facts), "surprises")
    excess_surprisal = greatest("surprise", lit(0.0))
    scores = (
        join_lookup(facts.drop("given"), surprisals, ["fact"], "left")
        .groupBy("row_no")
        .agg(
            F.round(F.sum(excess_surprisal), 9).alias("score"),
            max_by("check", when(excess_surprisal > 1e-9, excess_surprisal)).alias(
                "worst"
            ),
        )
    )
    reasons = lit([f"{target}_for_{given}" for target, given in CHECKS])
    return rank_all(scores, [desc("score"), "row_no"]).select(
        "row_no", "place", "score", get(reasons, "worst").alias("main_reason")
    )


def score_anomalous_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all records by anomaly score across their offense, location, time and zone fields."""
    return compute_anomaly_scores(load(spark, data_dir, "incidents"))

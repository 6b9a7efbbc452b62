"""Impute a record's community area from its other location fields.

Each field is a categorical feature, as is the record's grid cell at each of several resolutions.
Training finds the most frequent area for each feature value and how reliably it predicts that area.
The prediction is a weighted vote over the record's features.
"""

import operator
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, floor, lit, when, xxhash64

from beatbook.functions.numbers import digits_int
from beatbook.functions.places import cell_index, point, position
from beatbook.functions.text import clean_label
from beatbook.functions.times import epoch_day, date_to_epoch_day
from beatbook.operators.rows import most_frequent, count_by
from beatbook.operators.skew import join_lookup
from beatbook.plans.models import TRAINING_END
from beatbook.sources.tables import load
from beatbook.workspace import materialize

_CELL_FEET = (250, 1000, 4000)
_CELL_DEGREES = 0.002


def _hash_feature(name: str, *cols: Column) -> Column:
    """Return a 64-bit hash of `name` and `cols`, or null if any column is null."""
    all_non_null = reduce(operator.and_, (col.isNotNull() for col in cols), lit(True))
    return when(all_non_null, xxhash64(lit(name), *cols))


def _explode_features(records: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per record and hashed feature (`clue`).

    The constant citywide feature guarantees at least one row per record.
    """
    locations = records.withColumns(
        {
            "block": clean_label("block"),
            "point": point(),
            "beat_text": F.col("beat"),
            **{zone: digits_int(zone) for zone in ("beat", "district", "ward")},
            **position(),
        }
    )
    lat_lon_bins = (
        floor(F.col("point")[axis] / _CELL_DEGREES)
        for axis in ("latitude", "longitude")
    )
    features = array(
        _hash_feature("city"),
        *(
            _hash_feature(name, F.col(name))
            for name in ("block", "beat", "beat_text", "district", "ward")
        ),
        _hash_feature("beat and ward", F.col("beat"), F.col("ward")),
        *(
            _hash_feature(f"{feet} feet", cell_index("x", feet), cell_index("y", feet))
            for feet in _CELL_FEET
        ),
        _hash_feature("degrees", *lat_lon_bins),
    )
    return locations.select(*keep_cols, explode(features).alias("clue")).dropna(
        subset=["clue"]
    )


def fit_area_model(records: DataFrame) -> DataFrame:
    """Return each feature's most frequent `area` and the smoothed odds it is correct (`vote`)."""
    counts = count_by(
        _explode_features(records, "community_area"), "clue", "community_area"
    )
    mode_count = F.max("incidents")
    total_count = F.sum("incidents")
    return counts.groupBy("clue").agg(
        most_frequent("community_area", "incidents").alias("area"),
        (mode_count / (total_count - mode_count + 1)).alias("vote"),
    )


def predict_areas(model: DataFrame, records: DataFrame) -> DataFrame:
    """Return each record's `row_no`, `community_area` and `predicted_area` by weighted vote."""
    key_cols = ["row_no", "community_area"]
    return (
        join_lookup(_explode_features(records, *key_cols), model, ["clue"], "left")
        .groupBy(*key_cols, "area")
        .agg(F.sum(F.col("vote").cast("decimal(24, 6)")).alias("votes"))
        .groupBy(*key_cols)
        .agg(most_frequent("area", "votes").alias("predicted_area"))
    )


def predict_missing_area(
    spark: SparkSession, data_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Train on records before `training_end` that have an area, and predict one for the rest."""
    is_before_cutoff = epoch_day("date_text") < date_to_epoch_day(training_end)
    is_training = F.col("community_area").isNotNull() & is_before_cutoff.eqNullSafe(
        True
    )
    incidents = load(spark, data_dir, "incidents")
    model = materialize(fit_area_model(incidents.filter(is_training)), "area-model")
    return predict_areas(model, incidents.filter(~is_training))

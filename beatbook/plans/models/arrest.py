"""Predict arrest probability with logistic regression on features known when a report is filed."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, floor, lit

from beatbook.functions.numbers import digits_int
from beatbook.functions.text import clean_label, offense_code, parse_flag
from beatbook.functions.times import DAY, date_to_epoch_day, epoch_seconds, hour_of_day
from beatbook.operators.rows import count_by, select_non_null
from beatbook.plans.models import TRAINING_END, warn_if_not_converged
from beatbook.sinks.folders import VersionedFolder
from beatbook.sources.tables import load
from beatbook.workspace import materialize, new_output_path

FEATURES = [
    "offense_class",
    "offense_code",
    "premises",
    "district",
    "domestic",
    "watch",
]

_PRIOR_VARIANCE = 0.5
_MIN_PROBABILITY = 1e-6


def get_labelled_reports(incidents: DataFrame) -> DataFrame:
    """Return `row_no`, `time`, `FEATURES` and `arrested` for rows with a time and arrest flag."""
    columns = [
        "row_no",
        "primary_type",
        "iucr",
        "location_description",
        "district",
        "domestic",
    ]
    return select_non_null(
        incidents,
        *columns,
        time=epoch_seconds("date_text"),
        arrested=parse_flag("arrest"),
    ).select(
        "row_no",
        "time",
        "arrested",
        clean_label("primary_type").alias("offense_class"),
        offense_code("iucr").alias("offense_code"),
        clean_label("location_description").alias("premises"),
        digits_int("district").alias("district"),
        parse_flag("domestic", letters=True).alias("domestic"),
        floor(hour_of_day("time") / 3).alias("watch"),
    )


def _with_feature_tokens(reports: DataFrame) -> DataFrame:
    """Add `traits`, the `FEATURES` as tokens such as 'district=7'. Nulls also produce a token."""
    tokens = (concat_ws("=", lit(name), name) for name in FEATURES)
    return reports.withColumn("traits", array(*tokens))


def fit_arrest_model(
    reports: DataFrame, num_features: int = 2**16, max_passes: int = 100
) -> PipelineModel:
    """Fit the model on the distinct feature combinations, weighted by their counts.

    The data scanned per iteration is therefore bounded by the number of combinations. One all-null
    example per class acts as a prior that keeps the intercept finite. Hashing tokens into
    `num_features` buckets bounds the model size without dropping any token.
    """
    prior = reports.sparkSession.range(0, 2, numPartitions=1).selectExpr(
        "id = 1 AS arrested", "1L AS weight"
    )
    counts = count_by(reports, *FEATURES, "arrested", name="weight")
    examples = materialize(
        counts.unionByName(prior, allowMissingColumns=True), "examples"
    )
    (total_weight,) = examples.agg(F.sum("weight")).first()

    encoder = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=num_features
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=1 / (_PRIOR_VARIANCE * total_weight),
        standardization=False,
        maxIter=max_passes,
        tol=1e-4,
    )
    labelled = _with_feature_tokens(examples).withColumn(
        "label", col("arrested").cast("double")
    )
    model = Pipeline(stages=[encoder, regression]).fit(labelled)
    warn_if_not_converged(
        model.stages[-1].summary.totalIterations < max_passes,
        "arrest model",
        max_passes,
    )
    return model


def score_arrests(model: PipelineModel, reports: DataFrame) -> DataFrame:
    """Return each report's label and predicted `probability`, strictly between 0 and 1."""
    probability = vector_to_array("probability")[1]
    bounded_probability = _MIN_PROBABILITY + (1 - 2 * _MIN_PROBABILITY) * probability
    scored = model.transform(_with_feature_tokens(reports))
    return scored.select("row_no", "arrested", bounded_probability.alias("probability"))


def predict_arrest(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    training_end: date = TRAINING_END,
) -> DataFrame:
    """Train on reports before `training_end`, save to `target`, then reload and score the rest."""
    reports = get_labelled_reports(load(spark, data_dir, "incidents"))
    is_training = col("time") < date_to_epoch_day(training_end) * DAY
    model_dir = VersionedFolder.at(
        spark, target or f"{new_output_path(spark, 'arrest')}/model"
    )
    model_dir.replace(fit_arrest_model(reports.filter(is_training)).save)
    return score_arrests(
        PipelineModel.load(model_dir.path), reports.filter(~is_training)
    )

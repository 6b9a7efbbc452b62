"""Update lag percentiles, for choosing the lookback window of a refresh."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, percentile_approx

from beatbook.functions.times import epoch_seconds
from beatbook.operators.rows import select_non_null
from beatbook.sources.tables import load

PERCENTILES = (50, 90, 99)


def compute_lag_quantiles(
    incidents: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate percentiles of the seconds from incident to last update, per offense class."""
    lag_seconds = epoch_seconds("updated_on") - epoch_seconds("date_text")
    quantiles = percentile_approx(
        "lag", [p / 100 for p in PERCENTILES], int(1 / rank_error)
    )
    return (
        select_non_null(incidents, "primary_type", lag=lag_seconds)
        .filter(col("lag") >= 0)
        .groupBy("primary_type")
        .agg(
            count("*").alias("incidents"),
            *(
                quantiles[index].alias(f"p{p}_seconds")
                for index, p in enumerate(PERCENTILES)
            ),
        )
    )


def approx_update_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 update lag for each offense class."""
    return compute_lag_quantiles(load(spark, data_dir, "incidents"))

"""Data quality and freshness reports for downloads."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    struct,
    to_date,
    when,
)

from beatbook.operators.cap import ROW_CAP
from beatbook.plans.ingest.gate import content_validation_status
from beatbook.schemas import AREAS, HEADERS, INCIDENTS
from beatbook.sources.downloads import EXTRACT_KEY, DownloadLog, download_order_window


def compute_download_stats(log: DownloadLog) -> DataFrame:
    """Add each download's `line_count` and `has_header` (its first line is the expected header)."""
    expected_header = when(col("dataset") == INCIDENTS, HEADERS[INCIDENTS]).otherwise(
        HEADERS[AREAS]
    )
    first_header_id = F.min(when(col("line_text") == expected_header, col("line_id")))
    line_stats = log.lines.groupBy("dataset", "download_id").agg(
        count("*").alias("line_count"),
        first_header_id.eqNullSafe(F.min("line_id")).alias("has_header"),
    )
    return log.downloads.join(line_stats, ["dataset", "download_id"], "left").fillna(
        {"line_count": 0, "has_header": False}
    )


def compute_download_statuses(log: DownloadLog, row_cap: int = ROW_CAP) -> DataFrame:
    """Return each download's first failed check, or 'ok' if it can replace a valid snapshot."""
    line_count = col("line_count")
    prior_window = download_order_window().rowsBetween(Window.unboundedPreceding, -1)
    status = when(
        col("succeeded"), content_validation_status(col("earlier_max"))
    ).otherwise("failed")
    return (
        compute_download_stats(log)
        .withColumn(
            "earlier_max", F.max(when(col("succeeded"), line_count)).over(prior_window)
        )
        .select(
            "download_id",
            *EXTRACT_KEY,
            "line_count",
            "earlier_max",
            status.alias("verdict"),
            ((col("dataset") == INCIDENTS) & (line_count > row_cap)).alias("at_cap"),
        )
    )


def validate_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag downloads that failed, are empty, changed schema, shrank or hit the row limit."""
    return compute_download_statuses(DownloadLog.load(spark, data_dir))


def compute_freshness(log: DownloadLog) -> DataFrame:
    """Return attempt counts and the latest successful download per extract as of each run date."""
    downloads = compute_download_stats(log).withColumn(
        "run_date", to_date("started_at")
    )
    snapshot = when(col("succeeded"), struct("started_at", "download_id", "line_count"))
    daily_stats = downloads.groupBy("run_date", *EXTRACT_KEY).agg(
        count("*").alias("attempts"),
        count_if(~col("succeeded")).alias("failures"),
        F.max(snapshot).alias("copy"),
    )
    run_dates = log.downloads.agg(collect_set(to_date("started_at"))).scalar()
    date_spine = (
        log.downloads.select(*EXTRACT_KEY)
        .distinct()
        .withColumn("run_date", explode(run_dates))
    )
    cumulative_window = Window.partitionBy(*EXTRACT_KEY).orderBy("run_date")
    return (
        date_spine.join(daily_stats, ["run_date", *EXTRACT_KEY], "left")
        .fillna({"attempts": 0, "failures": 0})
        .withColumn("copy", F.max("copy").over(cumulative_window))
        .select(
            "run_date",
            *EXTRACT_KEY,
            "attempts",
            "failures",
            "copy.download_id",
            "copy.line_count",
            datediff("run_date", to_date("copy.started_at")).alias("age_days"),
        )
    )


def report_raw_zone_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each extract's current snapshot after every run, with its line count and age."""
    return compute_freshness(DownloadLog.load(spark, data_dir))

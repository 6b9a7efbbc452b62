"""Time series reports. Records with an unparseable timestamp are excluded."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    collect_list,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    lag,
    lit,
    make_date,
    map_from_entries,
    month,
    row_number,
    sequence,
    sqrt,
    struct,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from beatbook.functions.numbers import digits_int
from beatbook.functions.times import (
    epoch_day,
    epoch_seconds,
    hour_of_day,
    parse_date,
    epoch_week,
    week_start,
    weekday_index,
)
from beatbook.operators.calendar import fill_periods
from beatbook.operators.enrich import drop_null_keys, join_areas
from beatbook.operators.rows import count_by, select_non_null
from beatbook.sources.tables import load, load_tables
from beatbook.workspace import materialize

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)


def compute_monthly_trend(incidents: DataFrame) -> DataFrame:
    """Return gap-filled monthly counts per offense class, with YTD and prior-year values."""
    dated_df = select_non_null(incidents, "primary_type", day=parse_date("date_text"))
    month_index = (F.year("day") * 12 + month("day") - 1).alias("month")
    monthly_counts = fill_periods(
        count_by(dated_df, "primary_type", month_index), ["primary_type"], "month"
    )

    year = floor(col("month") / 12).cast("int")
    offense_window = Window.partitionBy("primary_type").orderBy("month")
    ytd_window = Window.partitionBy("primary_type", year).orderBy("month")
    yoy_change = col("incidents") - col("year_before")
    return monthly_counts.select(
        "primary_type",
        make_date(year, col("month") % 12 + 1, lit(1)).alias("month_start"),
        "incidents",
        F.sum("incidents").over(ytd_window).alias("year_to_date"),
        lag("incidents", 12).over(offense_window).alias("year_before"),
    ).withColumn("change_rate", try_divide(yoy_change, "year_before"))


def monthly_type_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly counts per offense class, with YTD totals and year-over-year change."""
    return compute_monthly_trend(load(spark, data_dir, "incidents"))


def build_daily_series(incidents: DataFrame, areas: DataFrame) -> DataFrame:
    """Return gap-filled daily counts per community, with moving averages.

    Each moving average is null until its window is full.
    """
    dated_df = select_non_null(incidents, "community_area", day=epoch_day("date_text"))
    daily_counts = join_areas(
        count_by(dated_df, "community_area", "day"), areas, "community"
    )
    community_window = Window.partitionBy("community").orderBy("day")

    def moving_average(days: int) -> Column:
        mean = avg("incidents").over(community_window.rowsBetween(1 - days, 0))
        return when(row_number().over(community_window) >= days, mean).alias(
            f"mean_{days}"
        )

    return fill_periods(daily_counts, ["community"], "day").select(
        "community",
        date_from_unix_date("day").alias("incident_date"),
        "incidents",
        moving_average(7),
        moving_average(28),
    )


def daily_community_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a gap-filled daily series per community, with 7- and 28-day averages for charts."""
    return build_daily_series(*load_tables(spark, data_dir, "incidents", "areas"))


def count_by_hour_and_weekday(incidents: DataFrame) -> DataFrame:
    """Return 24 hourly rows per offense class, with one count column per weekday."""
    timestamped_df = select_non_null(
        incidents, "primary_type", time=epoch_seconds("date_text")
    )
    hour_of_week = (weekday_index("time") * 24 + hour_of_day("time")).alias(
        "hour_of_week"
    )
    counts_by_hour = map_from_entries(collect_list(struct("hour_of_week", "incidents")))
    weekday_columns = (
        zeroifnull(col("week")[col("hour_of_day") + 24 * index]).alias(name)
        for index, name in enumerate(WEEKDAYS)
    )
    return (
        count_by(timestamped_df, "primary_type", hour_of_week)
        .groupBy("primary_type")
        .agg(counts_by_hour.alias("week"))
        .withColumn("hour_of_day", explode(sequence(lit(0), lit(23))))
        .select("primary_type", "hour_of_day", *weekday_columns)
    )


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts by hour and weekday per offense class.

    Uses the time of day, which the published table drops.
    """
    return count_by_hour_and_weekday(load(spark, data_dir, "incidents"))


def build_period_report(incidents: DataFrame) -> DataFrame:
    """Return period counts per district and offense class, as of the latest date in the data."""
    dated_df = select_non_null(
        incidents, "district", "primary_type", day=parse_date("date_text")
    )
    daily_counts = materialize(
        count_by(dated_df, "district", "primary_type", "day"), "district-days"
    )
    as_of = col("as_of")
    year_ago = add_months(as_of, -12)
    periods = {
        "last_7": (as_of - 6, as_of),
        "last_28": (as_of - 27, as_of),
        "previous_28": (as_of - 55, as_of - 28),
        "year_to_date": (trunc(as_of, "year"), as_of),
        "previous_year_to_date": (trunc(year_ago, "year"), year_ago),
    }
    period_aggs = (
        F.sum(when(col("day").between(*bounds), col("incidents")).otherwise(0)).alias(
            name
        )
        for name, bounds in periods.items()
    )
    return (
        daily_counts.withColumn("as_of", daily_counts.agg(F.max("day")).scalar())
        .groupBy(digits_int("district").alias("district"), "primary_type", "as_of")
        .agg(*period_aggs)
    )


def district_period_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 7-day, 28-day and year-to-date counts per district, with prior-period counts."""
    return build_period_report(load(spark, data_dir, "incidents"))


def area_weeks(incidents: DataFrame) -> DataFrame:
    """Count `incidents` per `community_area` and `week`, omitting weeks with no incidents."""
    dated_df = select_non_null(
        drop_null_keys(incidents), "community_area", day=epoch_day("date_text")
    )
    return count_by(dated_df, "community_area", epoch_week("day").alias("week"))


def detect_weekly_spikes(
    incidents: DataFrame,
    baseline_weeks: int = 8,
    min_score: float = 3,
    min_incidents: int = 5,
) -> DataFrame:
    """Flag spikes in weekly counts per area, using a Poisson z-score against the trailing mean."""
    area_window = Window.partitionBy("community_area").orderBy("week")
    baseline = avg("incidents").over(area_window.rowsBetween(-baseline_weeks, -1))
    count = col("incidents")
    score = (count - col("baseline")) / sqrt(greatest("baseline", lit(1)))
    return (
        fill_periods(area_weeks(incidents), ["community_area"], "week")
        .withColumns({"baseline": baseline, "place": row_number().over(area_window)})
        .filter(col("place") > baseline_weeks)
        .select(
            "community_area",
            week_start("week").alias("week_start"),
            "incidents",
            "baseline",
            score.alias("score"),
            ((score >= min_score) & (count >= min_incidents)).alias("is_spike"),
        )
    )


def weekly_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the weeks in which an area's incident count far exceeds its recent baseline."""
    return detect_weekly_spikes(load(spark, data_dir, "incidents"))

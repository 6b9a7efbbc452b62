"""Test models against baselines on held-out rows and on synthetic data with known ground truth."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when

from beatbook.functions.times import parse_date
from beatbook.plans.models.arrest import predict_arrest
from beatbook.plans.models.block_profiles import (
    compute_block_clusters,
    cluster_block_profiles,
)
from beatbook.plans.models.contagion import fit_contagion, fit_contagion_model
from beatbook.plans.models.forecasts import (
    compute_hot_cell_forecast,
    compute_weekly_forecasts,
)
from beatbook.plans.models.missing_area import predict_missing_area
from beatbook.plans.models.unusual_records import (
    score_anomalous_records,
    compute_anomaly_scores,
)
from beatbook.sources.tables import load
from tests import made_up
from tests.compare import query_rows, assert_rows_equal


@pytest.fixture(params=["sample_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _query_to_pandas(data_dir: str, columns: str, sql: str) -> pd.DataFrame:
    return pd.DataFrame(query_rows(data_dir, sql), columns=columns.split())


def _compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / (
        len(labels) - positives
    )


def _compute_log_loss(labels: pd.Series, probabilities) -> float:
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def test_arrest_model_outperforms_class_rate_baseline(spark, data_dir, tmp_path):
    reports = _query_to_pandas(
        data_dir,
        "row_no kind label is_past",
        """SELECT row_no, coalesce(primary_type, '?'), is_arrest, year(occurred_at) < 2023
        FROM reports WHERE occurred_at IS NOT NULL AND lower(arrest) IN ('true', 'false')""",
    )
    train = reports[reports.is_past]
    held_out = reports[~reports.is_past]
    predictions = predict_arrest(spark, data_dir, str(tmp_path / "model")).toPandas()
    scored = held_out.merge(predictions, on="row_no", validate="one_to_one")

    assert len(scored) == len(held_out) == len(predictions)
    assert (scored.arrested == scored.label).all()
    baseline = scored.kind.map(train.groupby("kind").label.mean()).fillna(
        train.label.mean()
    )
    labels = scored.label
    assert _compute_roc_auc(labels, scored.probability) > _compute_roc_auc(
        labels, baseline
    )
    assert _compute_log_loss(labels, scored.probability) < _compute_log_loss(
        labels, train.label.mean()
    )
    assert PipelineModel.load(str(tmp_path / "model")).stages


def test_arrest_probability_is_nonzero_without_positive_labels(spark, tmp_path):
    timestamps = [datetime(2022, 1, 1)] * 50 + [datetime(2023, 1, 1)]
    rows = [
        {
            "row_no": row_no,
            "date_text": made_up.format_timestamp(timestamp),
            "arrest": "false",
        }
        for row_no, timestamp in enumerate(timestamps)
    ]
    (prediction,) = predict_arrest(
        spark, made_up.write_tables(tmp_path, incidents=rows)
    ).collect()
    assert 0 < prediction.probability < 0.1


def test_weekly_forecasts_are_competitive_with_prior_year_mean(spark, data_dir):
    incidents = load(spark, data_dir, "incidents")
    forecasts = compute_weekly_forecasts(incidents)
    weeks = _query_to_pandas(
        data_dir,
        "community_area week_start true mean",
        """SELECT community_area, DATE '2023-10-02' + 7 * ahead::INTEGER,
            count(*) FILTER (age BETWEEN 7 * ahead AND 7 * ahead + 6),
            count(*) FILTER (age BETWEEN -364 AND -1) / 52
        FROM (SELECT community_area, occurred_on - DATE '2023-10-02' AS age,
                unnest(range(13)) AS ahead
            FROM reports WHERE community_area IS NOT NULL)
        GROUP BY community_area, ahead HAVING min(age) < 0""",
    ).merge(forecasts.toPandas(), how="outer")

    assert (weeks.actual == weeks.true).all() and (weeks.forecast >= 0).all()
    rmse = [
        np.sqrt(((weeks[column] - weeks.true) ** 2).mean())
        for column in ("forecast", "mean")
    ]
    assert rmse[0] <= 1.02 * rmse[1]
    train_only_forecasts = compute_weekly_forecasts(
        incidents.where(parse_date("date_text") < "2023-10-02")
    )
    assert_rows_equal(
        train_only_forecasts.drop("actual"), forecasts.drop("actual").collect()
    )


def test_weekly_forecasts_adapt_to_renumbered_area(spark, large_dir):
    incidents = load(spark, large_dir, "incidents")
    area = col("community_area")
    old_area, new_area = (
        incidents.groupBy(area).count().dropna().orderBy(desc("count")).take(2)
    )
    is_renumbered = (area == old_area[0]) & (parse_date("date_text") >= "2022-01-01")
    incidents = incidents.withColumn(
        "community_area", when(is_renumbered, new_area[0]).otherwise(area)
    )
    last_year = incidents.where(
        parse_date("date_text").between("2022-10-03", "2023-10-01")
    )
    means = last_year.groupBy(area).agg((count("*") / 52).alias("mean"))
    weeks = (
        compute_weekly_forecasts(incidents)
        .join(means, "community_area", "left")
        .fillna(0)
        .toPandas()
    )
    rmse = [
        np.sqrt(((weeks[column] - weeks.actual) ** 2).mean())
        for column in ("forecast", "mean")
    ]
    assert rmse[0] <= 1.1 * rmse[1]


def test_hot_cell_forecast_is_competitive_with_historical_top_cells(spark, data_dir):
    incidents = load(spark, data_dir, "incidents")
    forecasts = compute_hot_cell_forecast(incidents)
    cells = _query_to_pandas(
        data_dir,
        "cell_x cell_y past true",
        """SELECT x // 1000, y // 1000, count(*) FILTER (year(occurred_at) < 2023),
            count(*) FILTER (year(occurred_at) = 2023)
        FROM reports WHERE has_position GROUP BY ALL""",
    )
    hot_cells = cells.merge(forecasts.toPandas())

    assert (
        len(hot_cells) == 100
        and (hot_cells.actual == hot_cells.true).all()
        and (hot_cells.past > 0).all()
    )
    assert hot_cells.true.sum() >= 0.95 * cells.nlargest(100, "past").true.sum()
    assert hot_cells.forecast.sum() == pytest.approx(hot_cells.true.sum(), rel=0.25)
    train_only_forecasts = compute_hot_cell_forecast(
        incidents.where(parse_date("date_text") < "2023-01-01")
    )
    assert_rows_equal(
        train_only_forecasts.drop("actual"), forecasts.drop("actual").collect()
    )


def test_area_model_outperforms_per_beat_mode_baseline(spark, data_dir):
    reports = _query_to_pandas(
        data_dir,
        "row_no beat area trains",
        """SELECT row_no, beat, community_area,
            coalesce(community_area IS NOT NULL AND year(occurred_at) < 2023, false)
        FROM reports""",
    )
    train = reports[reports.trains]
    held_out = reports[~reports.trains]
    predictions = predict_missing_area(spark, data_dir).toPandas()
    scored = held_out.merge(predictions, on="row_no", how="outer")

    assert len(scored) == len(held_out) and scored.predicted_area.isin(train.area).all()
    baseline = scored.beat.map(
        train.groupby("beat").area.agg(lambda areas: areas.mode().min())
    )
    assert (scored.predicted_area == scored.area).sum() > (
        baseline == scored.area
    ).sum()


def test_area_model_predicts_without_usable_features(spark, tmp_path):
    train_timestamp = made_up.format_timestamp(datetime(2020, 1, 1))
    rows = [
        {"row_no": 1, "date_text": train_timestamp, "community_area": 4},
        {"row_no": 2, "beat": "junk"},
    ]
    predictions = predict_missing_area(
        spark, made_up.write_tables(tmp_path, incidents=rows)
    )
    assert_rows_equal(predictions, [(2, None, 4)])


def test_area_model_supports_non_numeric_beats(spark, tmp_path):
    rows = [
        {"row_no": row_no, "beat": f"B{row_no % 10}", "community_area": row_no % 10}
        | {
            "date_text": made_up.format_timestamp(
                datetime(2020 if row_no >= 10 else 2023, 1, 1)
            )
        }
        for row_no in range(200)
    ]
    predictions = predict_missing_area(
        spark, made_up.write_tables(tmp_path, incidents=rows)
    )
    assert_rows_equal(predictions, [(row_no,) * 3 for row_no in range(10)])


def test_clustering_separates_blocks_by_rare_classes(spark):
    common_types = [f"COMMON {i}" for i in range(256)]
    rows = [
        {"block": f"{block % 5} {block}", "primary_type": primary_type}
        for block in range(20)
        for primary_type in [*common_types, *[f"RARE {block % 5}"] * 4]
    ]
    with pytest.warns(UserWarning, match="not converged in 1 passes"):
        blocks = compute_block_clusters(
            made_up.incidents(spark, rows), max_passes=1
        ).collect()
    assert len({(row.block[0], row.cluster_no) for row in blocks}) == 5
    assert max(row.distance for row in blocks) < 1e-6


def test_block_clusters_are_compact_and_converged(spark, data_dir):
    counts = _query_to_pandas(
        data_dir,
        "block kind count",
        """SELECT block_name, upper(trim(primary_type, ' ')), count(*) FROM reports
        WHERE block_name IS NOT NULL AND primary_type IS NOT NULL GROUP BY ALL""",
    ).pivot_table("count", "block", "kind", fill_value=0)
    counts = counts[counts.sum(axis=1) >= 5]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    blocks = (
        cluster_block_profiles(spark, data_dir)
        .toPandas()
        .set_index("block")
        .sort_index()
    )

    assert (blocks.incidents == counts.sum(axis=1)).all()
    centroids = profiles.groupby(blocks.cluster_no).mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(blocks)), blocks.cluster_no - 1]
    assert np.allclose(blocks.distance, assigned_distances, rtol=0, atol=1e-7)
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.98
    assert (assigned_distances**2).sum() <= 0.8 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_identical_blocks_leave_no_empty_clusters(spark):
    rows = [{"block": f"B{i % 9}", "primary_type": "THEFT"} for i in range(45)]
    blocks = compute_block_clusters(made_up.incidents(spark, rows)).collect()
    assert {(row.cluster_no, row.distance) for row in blocks} == {
        (n, 0) for n in range(1, 6)
    }


def _generate_self_exciting_incidents(branching_ratio: float) -> list[dict]:
    """Generate synthetic incidents from a self-exciting process.

    Each incident triggers on average `branching_ratio` more in the same cell within three days.
    """
    rng = np.random.default_rng(1)
    cells = [(x, y) for x in range(1, 21) for y in range(1, 21)]
    pending = [
        (cell, day)
        for cell in cells
        for day in rng.integers(0, 1500, rng.integers(5, 60))
    ]
    rows = []
    while pending:
        (x, y), day = pending.pop()
        pending += [
            ((x, y), day + rng.integers(1, 4))
            for _ in range(rng.poisson(branching_ratio))
        ]
        timestamp = made_up.format_timestamp(
            datetime(2019, 1, 1) + timedelta(days=int(day))
        )
        coordinates = {"x_coordinate": str(500 * x), "y_coordinate": str(500 * y)}
        rows.append({"id": str(len(rows)), "date_text": timestamp, **coordinates})
    return rows


@pytest.mark.parametrize("offspring", [0.0, 0.4])
def test_contagion_model_recovers_triggering_kernel(spark, offspring):
    model = fit_contagion(
        made_up.incidents(spark, _generate_self_exciting_incidents(offspring))
    )
    assert model.converged
    for band in model.kernel.collect():
        expected = offspring if (band.reach, band.first_day) == ("same_cell", 1) else 0
        assert band.offspring == pytest.approx(expected, abs=0.03)
    (triggered_share,) = model.cells.agg(
        F.sum("triggered_incidents") / F.sum("incidents")
    ).first()
    assert triggered_share == pytest.approx(offspring, abs=0.04)


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_contagion_model_accounts_for_every_incident(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    cells = fit_contagion_model(spark, data_dir, str(tmp_path))
    expected_sql = """SELECT x // 500, y // 500, count(*), count(*)::DOUBLE FROM first_reports
        WHERE has_position AND occurred_at IS NOT NULL GROUP BY ALL"""
    attributed_total = col("background_incidents") + col("triggered_incidents")
    assert_rows_equal(
        cells.select("cell_x", "cell_y", "incidents", attributed_total),
        query_rows(data_dir, expected_sql),
    )
    assert all(
        band.converged
        for band in spark.read.parquet(str(tmp_path / "kernel")).collect()
    )


def test_inconsistent_records_rank_above_rare_records(spark):
    rows = [
        {"iucr": f"010{n % 4}", "primary_type": "AB"[n % 2]}
        | {"beat": f"{n % 6}", "district": f"{n % 3}"}
        for n in range(600)
    ]
    # Inject anomalies: a beat in the wrong district and an offense code with the wrong class.
    rows[10]["district"], rows[20]["primary_type"] = "2", "B"
    rows[30] |= {"iucr": "9999", "primary_type": "RARE"}
    ranked = compute_anomaly_scores(made_up.incidents(spark, rows)).where("score > 0")
    expected = [(21, 1, "offense_class_for_offense_code"), (11, 2, "district_for_beat")]
    assert_rows_equal(ranked.drop("score"), expected)


def test_every_record_gets_unique_anomaly_rank(spark, strained, messy_dir):
    ranked = score_anomalous_records(spark, messy_dir).toPandas().sort_values("place")
    assert list(ranked.place) == list(
        range(1, load(spark, messy_dir, "incidents").count() + 1)
    )
    assert ranked.row_no.is_unique and ranked.score.is_monotonic_decreasing

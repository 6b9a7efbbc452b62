"""Test the physical plan properties that job performance depends on at cluster scale."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import row_number, udf

from beatbook.operators.cap import cap_rows_per_source
from beatbook.operators.skew import BROADCAST_BYTES
from beatbook.operators.versions import get_current_records, first_reports
from beatbook.plans.history.current import MergedIncidents, PublishedIncidents
from beatbook.plans.ingest.fetch import ingest
from beatbook.plans.publish.table import enrich_stored_incidents, publish_incident_table
from beatbook.plans.publish.typed import publish_typed_incident_table
from beatbook.plans.quality.overlap import extract_overlap
from beatbook.plans.spatial.points import locate_points_in_areas
from beatbook.schemas import INCIDENT_FIELDS, INCIDENTS
from beatbook.sources.tables import load, load_tables
from beatbook.sources.urls import Extract
from tests.compare import assert_matches_sql
from tests.plans import (
    assert_scalable,
    plan_of,
    recorded_writes,
    shuffled_columns,
    find_plan_operators,
)


@pytest.fixture(autouse=True)
def whole_plans(configure):
    truncation_keys = (
        "spark.sql.debug.maxToStringFields",
        "spark.sql.maxMetadataStringLength",
    )
    configure(dict.fromkeys(truncation_keys, "10000"))


def test_assert_scalable_rejects_unscalable_plans(spark):
    df = spark.range(9)
    for query in (
        df.crossJoin(df),
        df.select(row_number().over(Window.orderBy(-df.id))),
        df.select(udf(str, useArrow=False)("id")),
    ):
        with pytest.raises(AssertionError):
            assert_scalable(query)


def test_publish_uses_column_pruning_and_broadcast_join(spark, sample_dir):
    with recorded_writes() as written_dfs:
        publish_incident_table(spark, sample_dir)
    assert not any(
        find_plan_operators(df, "Exchange") or "Python" in plan_of(df)
        for df in written_dfs
    )
    assert len(find_plan_operators(written_dfs[-1], "BroadcastHashJoin")) == 1

    scans = find_plan_operators(written_dfs[-1], "FileScan csv")
    assert [scan.partition("ReadSchema: ")[2].count(":") for scan in scans] == [10, 2]
    assert "PushedFilters: [IsNotNull(Community Area)]" in scans[0]


def test_area_table_above_threshold_is_not_broadcast(spark, configure, sample_dir):
    configure({BROADCAST_BYTES: "100"})
    assert "Broadcast" not in plan_of(enrich_stored_incidents(spark, sample_dir))


def test_ingest_does_not_shuffle(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a\nb\n")
    with recorded_writes() as written_dfs:
        ingest(
            spark,
            [Extract(INCIDENTS, 0, str(tmp_path / "a.csv"))],
            str(tmp_path / "raw"),
        )
    assert [find_plan_operators(df, "Exchange") for df in written_dfs] == [[]]


def test_row_limit_is_pushed_down_to_scan(spark, sample_dir):
    scan = find_plan_operators(
        cap_rows_per_source(load(spark, sample_dir, "incidents")), "FileScan"
    )[0]
    assert "LessThanOrEqual(row_no," in scan.partition("PushedFilters")[2]


def test_duplicate_ids_are_dropped_before_shuffle(spark, sample_dir):
    plan = plan_of(first_reports(load(spark, sample_dir, "incidents"), "block"))
    assert re.search(
        r"Exchange hashpartitioning\(id.*\n.*WindowGroupLimit .*Partial", plan
    )


@pytest.mark.parametrize(("limit", "shuffles"), [(1_000_000, 0), (10_000, 2)])
def test_deduplication_does_not_sort_whole_records(
    spark, configure, sample_dir, limit, shuffles
):
    configure({BROADCAST_BYTES: str(limit)})
    records = get_current_records(load(spark, sample_dir, "incidents"))
    assert (
        not find_plan_operators(records, "Sort")
        and len(find_plan_operators(records, "Exchange")) == shuffles
    )
    assert_matches_sql(records, sample_dir, "deduplicate_incidents")


def test_overlap_shuffles_fingerprints_instead_of_records(spark, strained, messy_dir):
    with recorded_writes() as written_dfs:
        extract_overlap(spark, messy_dir)
    shuffled_cols = set().union(*map(shuffled_columns, written_dfs))
    assert "record" in shuffled_cols and shuffled_cols & set(INCIDENT_FIELDS) == {"id"}


@pytest.mark.parametrize("kind", [MergedIncidents, PublishedIncidents])
def test_merge_shuffles_only_incoming_batch(
    spark, configure, sample_dir, tmp_path, kind
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    incidents, updates = load_tables(spark, sample_dir, "incidents", "incident_updates")
    extra_args = (
        [load(spark, sample_dir, "areas")] if kind is PublishedIncidents else []
    )
    table = kind(spark, str(tmp_path), *extra_args)
    table.create(incidents)
    table.merge("first", updates)
    with recorded_writes() as written_dfs:
        table.merge("second", updates)
    assert [len(find_plan_operators(df, "Exchange")) for df in written_dfs] == [1]


def test_point_in_polygon_lookup_does_not_shuffle(spark, sample_dir):
    assert not find_plan_operators(
        locate_points_in_areas(spark, sample_dir), "Exchange"
    )


def test_year_filter_prunes_partitions(spark, sample_dir):
    filtered_df = publish_typed_incident_table(spark, sample_dir).filter(
        "incident_year = 2020"
    )
    assert re.search(
        r"PartitionFilters: \[.*incident_year#\d+ = 2020", plan_of(filtered_df)
    )

"""Merges and streams must be invariant to batching, ordering, duplicate delivery and restarts."""

import re
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from beatbook.cli import main
from beatbook.functions.times import epoch_micros
from beatbook.plans.history.current import MergedIncidents, PublishedIncidents
from beatbook.plans.publish.star import DIMENSIONS, IncidentStar
from beatbook.schemas import INCIDENTS
from beatbook.sinks.catalog import CatalogTable
from beatbook.sources.downloads import DownloadLog
from beatbook.sources.tables import load
from beatbook.sources.updates import split_into_arrival_batches, stream_updates
from beatbook.streaming.corrections import CorrectedCounts
from beatbook.streaming.counts import SlidingDistrictCounts
from beatbook.streaming.deliveries import DeliveryRegistry
from beatbook.streaming.follow_ups import ArrestFollowUps
from beatbook.streaming.job import ROCKSDB_STATE_STORE_SETTINGS, deduplicate_messages
from beatbook.streaming.publish import PublishUpdates
from beatbook.streaming.sessions import stream_block_sessions
from tests import made_up
from tests.compare import query_rows, assert_matches_sql, assert_rows_equal
from tests.faults import Stopped, stop_before_rename_to
from tests.plans import recorded_writes


@pytest.fixture
def scrambled(spark, messy_dir):
    """Split all updates into two out-of-order batches, with a third of the updates in both."""
    updates = load(spark, messy_dir, "incident_updates")
    bucket = pmod(F.hash("update_id"), 3)
    return [updates.filter(bucket != 0), updates.filter(bucket != 1)]


def _build_incremental_table(table_cls, spark, table_dir, data_dir):
    needs_areas = table_cls in (PublishedIncidents, PublishUpdates)
    return table_cls(
        spark,
        str(table_dir),
        *([load(spark, data_dir, "areas")] if needs_areas else []),
    )


@pytest.mark.parametrize(
    ("kind", "statement"),
    [
        (MergedIncidents, "merge_incident_updates"),
        (PublishedIncidents, "incremental_publish"),
    ],
)
def test_merge_handles_out_of_order_batches_and_crash_recovery(
    spark, messy_dir, tmp_path, scrambled, kind, statement
):
    table = _build_incremental_table(kind, spark, tmp_path, messy_dir)
    table.create(load(spark, messy_dir, "incidents"))
    table.merge("one", scrambled[0])
    rows_before_crash = table.read().collect()
    with stop_before_rename_to("two"), pytest.raises(Stopped):
        table.merge("two", scrambled[1])
    assert_rows_equal(table.read(), rows_before_crash)

    table.create(load(spark, messy_dir, "incidents"))
    for batch_name, batch_index in [
        ("one", 0),
        ("two", 1),
        ("one under another name", 0),
    ]:
        table.merge(batch_name, scrambled[batch_index])
    assert_matches_sql(table.read(), messy_dir, statement)


def test_arrival_batch_names_are_derived_from_content(spark, messy_dir):
    updates = load(spark, messy_dir, "incident_updates")
    batches = split_into_arrival_batches(updates)
    assert sum(batch.count() for batch in batches.values()) == updates.count()
    assert list(split_into_arrival_batches(updates.repartition(3))) == list(batches)
    assert list(split_into_arrival_batches(updates.filter("update_id != 9"))) != list(
        batches
    )


def _delete_last_commit(job_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing and committing."""
    for commits_dir in job_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("kind", "second_write", "statement"),
    [
        (CorrectedCounts, "-full-1", "stream_corrected_counts"),
        (ArrestFollowUps, "pairs/batch=1", "stream_arrest_follow_up"),
    ],
)
def test_stream_recovers_from_partially_written_batch(
    spark, messy_dir, tmp_path, scrambled, kind, second_write, statement
):
    inbox = str(tmp_path / "inbox")
    for batch in scrambled:
        batch.coalesce(1).write.mode("append").parquet(inbox)
    job = kind(spark, str(tmp_path))
    stream = stream_updates(spark, inbox, maxFilesPerTrigger=1)
    with stop_before_rename_to(second_write, OSError), pytest.raises(
        StreamingQueryException
    ):
        job.catch_up(stream)
    job.catch_up(stream)
    assert_matches_sql(job.result(), messy_dir, statement)


def test_replay_resumes_after_crash(spark, messy_dir, tmp_path):
    with stop_before_rename_to("inbox/batch=2"), pytest.raises(Stopped):
        stream_block_sessions(spark, messy_dir, str(tmp_path))
    for _ in range(2):
        sessions = stream_block_sessions(spark, messy_dir, str(tmp_path))
        assert_matches_sql(sessions, messy_dir, "stream_block_sessions")


def test_snapshot_files_are_counted_once_across_runs(spark, messy_dir, tmp_path):
    log = DownloadLog.load(spark, messy_dir).of(INCIDENTS).succeeded()
    lines = log.delivered_lines("started_at").withColumn(
        "started", epoch_micros("started_at")
    )
    inbox = str(tmp_path / "inbox")
    for parity in (0, 1):
        batch = lines.filter(col("download_id") % 2 == parity).select(
            "started", "line_text"
        )
        batch.write.mode("append").partitionBy("started").text(inbox)
        main(
            ["stream", "deliveries", "--inbox", inbox, "--folder", str(tmp_path)], spark
        )
        _delete_last_commit(tmp_path)
    registry = DeliveryRegistry(spark, str(tmp_path))
    assert_matches_sql(registry.result(), messy_dir, "stream_raw_files")


def test_stream_uses_rocksdb_state_store_without_changing_session_conf(
    spark, tmp_path, scrambled
):
    inbox = str(tmp_path / "inbox")
    scrambled[0].write.parquet(inbox)
    job = SlidingDistrictCounts(spark, str(tmp_path))
    with job.running(stream_updates(spark, inbox)) as (query,):
        query.processAllAvailable()
        state_operators = query.lastProgress.stateOperators
    assert state_operators and all(
        "rocksdbPutCount" in op.customMetrics for op in state_operators
    )
    assert not any(spark.conf.get(key, None) for key in ROCKSDB_STATE_STORE_SETTINGS)


def test_follow_up_batch_reads_only_partitions_in_join_window(spark, tmp_path):
    job = ArrestFollowUps(spark, str(tmp_path))
    inbox = str(tmp_path / "inbox")
    for days in ([1, 16, 17], [31]):
        rows = [
            {
                "update_id": day,
                "received_at": datetime(1970, 1, day),
                "arrest": str(day == 31),
            }
            for day in days
        ]
        batch = made_up.table(spark, "incident_updates", rows).withColumn(
            "id", lit("1")
        )
        batch.write.mode("append").parquet(inbox)
        with recorded_writes() as written_dfs:
            job.catch_up(stream_updates(spark, inbox))
    assert set(re.findall(r"day=(\d+)", " ".join(written_dfs[-1].inputFiles()))) == {
        "16",
        "30",
    }
    assert_rows_equal(job.result(), [(17, 31, "1", None, 14 * 86_400)])


def test_surrogate_keys_are_stable_across_crashes_and_reloads(
    spark, messy_dir, monkeypatch
):
    incidents = load(spark, messy_dir, "incidents")
    areas = load(spark, messy_dir, "areas")
    star_schema = IncidentStar(spark, "incident_star")
    star_schema.load(incidents.filter("source_id <= 1"), areas)
    rows_before_crash = star_schema.read().collect()
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(CatalogTable, "replace_partition", Mock(side_effect=Stopped))
        star_schema.load(incidents.filter("source_id >= 1"), areas)
    assert_rows_equal(star_schema.read(), rows_before_crash)

    star_schema.load(incidents.filter("source_id >= 1"), areas)
    facts = star_schema.read()
    assert_rows_equal(facts.filter("source_id <= 1"), rows_before_crash)
    expected_sql = """SELECT row_no, source_id, id, occurred_on, arrest, domestic, iucr, primary_type,
        description, fbi_code, block, beat, district, ward, community_area,
        (SELECT min(community) FROM numbered_areas WHERE area_number = community_area)
        FROM reports"""
    assert_rows_equal(
        facts.drop("offense_key", "place_key"), query_rows(messy_dir, expected_sql)
    )
    for dimension, fields in DIMENSIONS.items():
        surrogate_keys = spark.table(f"incident_star.{dimension}").select(
            f"{dimension}_key"
        )
        distinct_count = incidents.select(*fields).distinct().count()
        assert_rows_equal(surrogate_keys, [(key + 1,) for key in range(distinct_count)])


def test_redelivered_messages_are_deduplicated_with_native_operators(spark, tmp_path):
    inbox, output_dir, checkpoint = (
        str(tmp_path / name) for name in ("inbox", "kept", "checkpoint")
    )
    messages = spark.range(0, 4000, 1, 4).selectExpr(
        "if(id % 1000 = 0, id, 7) AS update_id"
    )
    messages.write.parquet(inbox)
    writer = deduplicate_messages(
        spark.readStream.schema(messages.schema).parquet(inbox)
    ).writeStream
    query = writer.trigger(availableNow=True).start(
        output_dir, checkpointLocation=checkpoint
    )
    query.awaitTermination()

    assert_rows_equal(
        spark.read.parquet(output_dir), [(0,), (7,), (1000,), (2000,), (3000,)]
    )
    id_dedup_operator, _ = query.lastProgress.stateOperators
    assert id_dedup_operator.customMetrics["numDroppedDuplicateRows"] < 4

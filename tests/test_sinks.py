import csv
import random
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from beatbook import storage, workspace
from beatbook.operators.versions import build_id_pruning_filter
from beatbook.schemas import HEADERS, INCIDENT_FIELDS, INCIDENTS
from beatbook.sinks import multipart, single_file
from beatbook.sinks.batch_log import BatchLog
from beatbook.sinks.catalog import CatalogTable
from beatbook.sinks.folders import VersionedFolder
from beatbook.sinks.keyed_table import KeyedTable
from beatbook.sinks.raw_zone import RawZone, land_raw_zone, refresh_raw_zone
from beatbook.sinks.tables import read_table, write_overwrite
from tests import made_up
from tests.compare import assert_rows_equal
from tests.faults import Stopped, make_failing_df, stop_before_rename_to
from tests.plans import plan_of, recorded_writes, find_plan_operators


def _generate_edge_case_text(rng: random.Random) -> str:
    return "".join(rng.choices('a ,"\\\n\r\t#é\ufeff\uffff', k=3))


@pytest.fixture(params=["folder", "catalog"])
def target(request, tmp_path):
    if request.param == "folder":
        return str(tmp_path / "t")
    return f"table:{request.function.__name__}"


def test_overwrite_replaces_the_whole_table(spark, target):
    for df in (spark.range(10), spark.range(0), spark.range(20, 22)):
        write_overwrite(df, target)
        assert_rows_equal(read_table(spark, target), df.collect())


def test_failed_overwrite_keeps_the_table(spark, target):
    write_overwrite(spark.range(2), target)
    with pytest.raises(Exception, match="made-up failure"):
        write_overwrite(make_failing_df(spark), target)
    assert_rows_equal(read_table(spark, target), [(0,), (1,)])


@pytest.mark.parametrize(
    "layout", ["partitioned", "bucketed", "other_columns", "other_format"]
)
def test_overwrite_replaces_catalog_table_of_any_layout(spark, layout):
    old_df, new_df = (
        spark.range(start, start + 4).selectExpr("id % 2 AS n", "id")
        for start in (0, 9)
    )
    writers = {
        "partitioned": old_df.write.partitionBy("id"),
        "bucketed": old_df.write.bucketBy(2, "id"),
        "other_columns": old_df.toDF("a", "b").write,
        "other_format": old_df.write.format("json"),
    }
    writers[layout].saveAsTable(layout)
    with pytest.raises(Exception, match="made-up failure"):
        write_overwrite(make_failing_df(spark), f"table:{layout}")
    assert_rows_equal(spark.table(layout), old_df.collect())

    for partition_by in ([], ["n"], []):
        write_overwrite(new_df, f"table:default.{layout}", partition_by=partition_by)
        assert_rows_equal(spark.table(layout).select("n", "id"), new_df.collect())
        columns = spark.catalog.listColumns(layout)
        assert [
            col.name for col in columns if col.isPartition or col.isBucket
        ] == partition_by


@pytest.mark.parametrize(("step", "visible"), [("ready", "old"), ("stopped", "new")])
def test_catalog_overwrite_is_atomic_when_killed_at_any_rename(
    spark, monkeypatch, step, visible
):
    table_name = f"{visible}_stopped"
    original_rename = CatalogTable._rename

    def failing_rename(table, destination):
        if destination.name.endswith(step):
            raise Stopped
        original_rename(table, destination)

    write_overwrite(spark.sql("SELECT 'old' AS a"), f"table:{table_name}")
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(CatalogTable, "_rename", failing_rename)
        write_overwrite(spark.sql("SELECT 'new' AS b"), f"table:{table_name}")
    assert_rows_equal(read_table(spark, f"table:{table_name}"), [(visible,)])
    write_overwrite(spark.sql("SELECT 'newest' AS c"), f"table:{table_name}")
    assert_rows_equal(spark.table(table_name), [("newest",)])


def test_formats_and_options_pass_through(spark, tmp_path):
    write_overwrite(spark.range(3), str(tmp_path / "t"), "csv", header=True)
    assert spark.read.csv(str(tmp_path / "t"), header=True).columns == ["id"]
    write_overwrite(spark.range(3), "any.table", "noop")


@pytest.mark.parametrize(("step", "visible"), [("/ready", "old"), ("/t", "new")])
def test_folder_overwrite_is_atomic_when_killed_at_any_rename(
    spark, tmp_path, step, visible
):
    target = str(tmp_path / "t")
    write_overwrite(spark.sql("SELECT 'old'"), target)
    with stop_before_rename_to(step), pytest.raises(Stopped):
        write_overwrite(spark.sql("SELECT 'new'"), target)
    assert_rows_equal(read_table(spark, target), [(visible,)])

    write_overwrite(spark.sql("SELECT 'newest'"), target)
    assert_rows_equal(spark.read.parquet(target), [("newest",)])


def test_overwrite_retains_existing_contents_as_earlier_version(spark, tmp_path):
    (tmp_path / "t").mkdir()
    (tmp_path / "t" / "notes.txt").write_text("mine")
    write_overwrite(spark.range(1), f"{tmp_path}/t/")
    (earlier_version,) = VersionedFolder.at(spark, f"{tmp_path}/t").earlier_versions()
    assert list(storage.list_folder(spark, earlier_version)) == ["notes.txt"]


def test_raw_zone_round_trip_preserves_values(spark, tmp_path):
    rng = random.Random(3)
    fields = ("id", "block", "police_beats")
    rows = [
        {"source_id": i % 3, **{name: _generate_edge_case_text(rng) for name in fields}}
        for i in range(3000)
    ]
    rows += [{"description": 'long, "text"\n' * 20_000, "community_area": -7}, {}]
    records_df = made_up.incidents(spark, rows).select("source_id", *INCIDENT_FIELDS)
    for _ in range(2):
        land_raw_zone(records_df, str(tmp_path), INCIDENTS)
    assert_rows_equal(
        RawZone(spark, str(tmp_path)).records(INCIDENTS), records_df.collect()
    )

    files = list((tmp_path / INCIDENTS).glob("*/*.csv"))
    assert {file.parent.name for file in files} == {
        "source_id=0",
        "source_id=1",
        "source_id=2",
    }
    assert all(file.read_text().startswith(HEADERS[INCIDENTS] + "\n") for file in files)


def test_refresh_replaces_or_clears_only_fetched_extracts(spark, tmp_path):
    old_df = made_up.incidents(spark, [{"source_id": n, "id": "old"} for n in range(3)])
    land_raw_zone(old_df, str(tmp_path), INCIDENTS)
    new_df = made_up.incidents(spark, [{"source_id": 0, "id": "new"}])
    refresh_raw_zone(new_df, str(tmp_path), INCIDENTS, fetched=[0, 1])
    stored_df = RawZone(spark, str(tmp_path)).records(INCIDENTS)
    assert_rows_equal(stored_df.select("source_id", "id"), [(0, "new"), (2, "old")])


@pytest.fixture
def multipart_folder(spark, tmp_path, monkeypatch):
    """Expose `tmp_path` as a store that supports multipart upload, using 500-byte parts."""
    hadoop = spark._jvm.org.apache.hadoop
    source = Path(__file__).with_name("MultipartStore.java")
    store_class = multipart._compile_and_load_class(spark.sparkContext, source)
    hadoop_conf = hadoop.conf.Configuration()
    hadoop_conf.setClassLoader(store_class.getClassLoader())
    hadoop_conf.set("fs.multipart.impl", store_class.getName())
    hadoop.fs.Path("multipart:/").getFileSystem(hadoop_conf)
    monkeypatch.setattr(multipart, "_PART_BYTES", 500)
    return f"multipart:{tmp_path}"


@pytest.fixture(params=["mounted", "concatenating", "multipart", "write-once"])
def export_folder(request, spark, tmp_path, monkeypatch):
    """Expose the same local folder through each of the four storage types."""
    if request.param == "multipart":
        return f"{request.getfixturevalue('multipart_folder')}/export"
    if request.param == "write-once":
        hadoop_conf = spark._jsc.hadoopConfiguration()
        hadoop_conf.set(
            "fs.viewfs.mounttable.plain.link./disk", tmp_path.parent.as_uri()
        )
        return f"viewfs://plain/disk/{tmp_path.name}/export"
    if request.param == "concatenating":
        original_resolve = storage._resolve

        def resolve_without_checksums(spark, uri):
            fs, path = original_resolve(spark, uri)
            return fs.getRawFileSystem(), path

        monkeypatch.setattr(storage, "_resolve", resolve_without_checksums)
        assert storage.can_concatenate(spark, str(tmp_path))
    return str(tmp_path / "export")


def test_export_writes_single_standard_csv_file(spark, tmp_path, export_folder):
    rng = random.Random(4)
    rows = [(str(i), _generate_edge_case_text(rng)) for i in range(500)]
    df = made_up.make_df(spark, "n string, `odd, name` string", rows).repartition(5)
    single_file.write_single_file(df.limit(0), export_folder)
    export_path = single_file.write_single_file(df, export_folder)

    assert list(storage.list_folder(spark, export_folder)) == [single_file.FILE_NAME]
    with open(
        tmp_path / "export" / single_file.FILE_NAME, newline="", encoding="utf-8"
    ) as file:
        header, *records = map(tuple, csv.reader(file))
    assert header == ("n", "odd, name")
    assert sorted(records) == sorted(rows)
    assert_rows_equal(
        single_file.read_single_file(spark, export_path, df.columns), rows
    )


@pytest.mark.parametrize("max_parts, tasks", [(10_000, 13), (4, 4)])
def test_each_task_uploads_one_part(
    spark, tmp_path, monkeypatch, multipart_folder, max_parts, tasks
):
    monkeypatch.setattr(multipart, "_MAX_PARTS", max_parts)
    df = spark.range(0, 1000, numPartitions=3).selectExpr(
        "format_string('é%03d', id) AS text"
    )
    single_file.write_single_file(df, f"{multipart_folder}/export")

    expected = "text\n" + "".join(f"é{number:03}\n" for number in range(1000))
    assert (
        tmp_path / "export" / single_file.FILE_NAME
    ).read_bytes() == expected.encode()
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    (stage_id,) = tracker.getJobInfo(max(tracker.getJobIdsForGroup())).stageIds
    assert tracker.getStageInfo(stage_id).numTasks == tasks


def test_failed_upload_leaves_no_files(spark, tmp_path, multipart_folder):
    missing_files = {f"{multipart_folder}/missing": 100}
    with pytest.raises(Exception, match="FileNotFoundException"):
        multipart.concat_by_multipart_upload(
            spark, missing_files, f"{multipart_folder}/joined.csv"
        )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("line_break", ["\n", "_"])
def test_large_export_round_trips_across_input_splits(
    spark, configure, tmp_path, line_break
):
    rng = random.Random(5)
    rows = [
        (str(i), _generate_edge_case_text(rng).replace("\n", line_break))
        for i in range(500)
    ]
    df = made_up.make_df(spark, "n string, text string", rows)
    export_path = single_file.write_single_file(df, str(tmp_path / "export"))
    configure({"spark.sql.files.maxPartitionBytes": "512"})
    assert_rows_equal(
        single_file.read_single_file(spark, export_path, df.columns), rows
    )


@pytest.mark.parametrize("piece_bytes", ["16", "100", "1000000"])
def test_export_without_embedded_newlines_is_read_in_one_scan(
    spark, configure, tmp_path, piece_bytes
):
    rows = 20 * [("n", "text"), ("1", 'a\uffffb,"'), ("2", "\r"), (None, None)]
    df = made_up.make_df(spark, "n string, text string", rows)
    export_path = single_file.write_single_file(df, str(tmp_path / "export"))
    sizes = {"maxPartitionBytes": piece_bytes, "openCostInBytes": "0"}
    configure({f"spark.sql.files.{name}": size for name, size in sizes.items()})
    with recorded_writes() as writes:
        result_df = single_file.read_single_file(spark, export_path, df.columns)
    assert (
        not writes
        and not find_plan_operators(result_df, "Exchange")
        and not find_plan_operators(result_df, "MapInArrow")
    )
    assert_rows_equal(result_df, rows)


def test_keyed_table_upserts_match_dict_model(spark, tmp_path):
    rng = random.Random(6)
    table = KeyedTable(
        spark, str(tmp_path / "t"), "k int, v int", ["k"], compact_after=3
    )
    model = {}
    assert table.read().collect() == []
    for batch_id in range(7):
        changes = {
            key: [batch_id] * rng.randrange(1, 3)
            for key in rng.sample([None, *range(6)], 3)
        }
        rows = [(key, value) for key, values in changes.items() for value in values]
        table.upsert(f"batch-{batch_id}", made_up.make_df(spark, "k int, v int", rows))
        table.upsert("batch-0", made_up.make_df(spark, "k int, v int", [(99, 99)]))
        model |= changes
        assert_rows_equal(
            table.read(), [(key, value) for key in model for value in model[key]]
        )
    assert any("-full-" in folder.name for folder in (tmp_path / "t").iterdir())


def test_small_batches_avoid_full_table_scan_and_rewrite(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id string NOT NULL, v int", ["id"], compact_after=2
    )
    table.overwrite(
        "base", spark.range(50_000).selectExpr("string(id) AS id", "0 AS v")
    )
    for batch_id in range(6):
        batch_df = spark.sql(f"SELECT '{batch_id}' AS id, 1 AS v")
        table.upsert(str(batch_id), batch_df)
    assert [folder.name[-4:] for folder in tmp_path.glob("*-full-*")] == ["base"]
    assert len(list(tmp_path.glob("0*"))) <= 4 and all(map(table.has, "012345"))
    assert len(list(tmp_path.glob("*-changes-5/*.parquet"))) == 1
    assert_rows_equal(table.read().groupBy("v").count(), [(0, 49_994), (1, 6)])

    pruned_df = table.read(build_id_pruning_filter(batch_df))
    assert plan_of(pruned_df).count("SelectedBucketsCount: 1 out of 8") == 2
    assert_rows_equal(pruned_df, [("5", 1)])


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), "id bigint", ["id"])
    table.overwrite("first", spark.range(2))
    with pytest.raises(Exception, match="made-up failure"):
        table.upsert("second", make_failing_df(spark))
    assert not table.has("second")
    assert_rows_equal(table.read(), [(0,), (1,)])


def test_batch_log_append_is_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "t"), "id bigint")
    for batch_id in (0, 1, 1):
        log.append(batch_id, spark.range(1))
    assert_rows_equal(log.read(), [(0, 0), (0, 1)])


def test_materialize_writes_to_checkpoint_dir(spark):
    df = workspace.materialize(
        spark.range(5).select(F.col("id") + 1).toDF("n"), "numbers"
    )
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file for file in df.inputFiles()
    )


def test_shared_root_falls_back_to_warehouse_without_checkpoint_dir():
    session = Mock(conf={"spark.sql.warehouse.dir": "hdfs:///warehouse/"})
    session.sparkContext.getCheckpointDir.return_value = None
    assert workspace.get_shared_root(session) == "hdfs:///warehouse/beatbook-work"
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_release_deletes_only_materialized_files(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "input"))
    input_df = spark.read.parquet(str(tmp_path / "input"))
    materialized_df = workspace.materialize(input_df, "copy")
    workspace.release_materialized(input_df, materialized_df)
    assert not any(storage.exists(spark, file) for file in materialized_df.inputFiles())
    assert input_df.count() == 3

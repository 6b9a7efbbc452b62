"""End-to-end ingest and publish tests, including failures and restarts."""

import gzip
import json
from datetime import date, datetime

import pytest

from beatbook.cli import main
from beatbook.plans.ingest.fetch import ingest
from beatbook.plans.publish.daily import catch_up, run_daily
from beatbook.plans.publish.table import publish
from beatbook.schemas import AREAS, HEADERS, INCIDENTS, PUBLISHED_COLUMNS
from beatbook.sinks.raw_zone import RawZone
from beatbook.sources import downloads
from beatbook.sources.urls import Extract, read_lines
from tests import made_up
from tests.compare import assert_rows_equal
from tests.faults import Stopped, stop_before_rename_to
from tests.warehouse import make_warehouse_data_source


@pytest.fixture
def serve(tmp_path):
    """Return a factory that writes a dataset header and lines to a new CSV extract."""
    site_dir = tmp_path / "site"
    site_dir.mkdir()

    def create_extract(dataset: str, source_id: int, *lines: str) -> Extract:
        path = site_dir / f"{len(list(site_dir.iterdir()))}.csv"
        path.write_text("".join(f"{line}\n" for line in (HEADERS[dataset], *lines)))
        return Extract(dataset, source_id, path.as_uri())

    return create_extract


@pytest.fixture
def raw(tmp_path):
    return str(tmp_path / "raw")


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "published")


def _make_incident_line(incident_id: str, area: object = 7, **fields) -> str:
    return made_up.format_incident_line(id=incident_id, community_area=area, **fields)


def _make_area_line(key: str, name: str) -> str:
    return made_up.format_area_line(area_numba=key, community=name, area_num_1=99)


def _read_stored_ids(spark, raw_root) -> list[tuple]:
    lines = RawZone(spark, raw_root).lines().filter("dataset = 'incidents'").collect()
    ids = [(line.source_id, line.line_text.split(",")[0]) for line in lines]
    return sorted(entry for entry in ids if entry[1] != "ID")


def test_daily_run_publishes_expected_rows(spark, serve, raw, target):
    complete_line = _make_incident_line(
        "001",
        case_number="JA1",
        date_text="01/05/2020 11:00:00 PM",
        iucr="0486",
        description="not, published",
        primary_type="THEFT",
        arrest="true",
        domestic="false",
        latitude="41.80",
        longitude="-87.6",
        location_text="(0, 0)",
        community_areas="8",
    )
    extracts = [
        serve(
            INCIDENTS,
            0,
            complete_line,
            _make_incident_line("no key", None),
            _make_incident_line("unknown", 99),
        ),
        serve(
            INCIDENTS,
            1,
            complete_line,
            _make_incident_line("2", 8, date_text="soon", latitude="1"),
        ),
        serve(
            AREAS,
            0,
            _make_area_line("07", "SEVEN"),
            _make_area_line("8", "A"),
            _make_area_line("8.0", "B"),
            _make_area_line("9", "C"),
        ),
    ]
    published_df, failures = run_daily(spark, extracts, raw, target)

    assert not failures and published_df.columns == PUBLISHED_COLUMNS
    shared_row = (
        "001",
        "JA1",
        "true",
        "false",
        "0486",
        "2020-1-5",
        "THEFT",
        "SEVEN",
        "41.80,-87.6",
    )
    sparse_rows = [
        ("2", None, None, None, None, None, None, name, "1,None") for name in "AB"
    ]
    assert_rows_equal(published_df, [shared_row, shared_row, *sparse_rows])


def test_header_only_files_publish_an_empty_table(spark, serve, raw, target):
    run_daily(spark, [serve(INCIDENTS, 0), serve(AREAS, 0)], raw, target)
    assert spark.read.parquet(target).columns == PUBLISHED_COLUMNS
    assert spark.read.parquet(target).isEmpty()


def test_missing_raw_zone_does_not_truncate_table(spark, serve, raw, target):
    extracts = [
        serve(INCIDENTS, 0, _make_incident_line("1")),
        serve(AREAS, 0, _make_area_line("7", "A")),
    ]
    run_daily(spark, extracts, raw, target)
    for whole_records in (False, True):
        with pytest.raises(Exception, match="PATH_NOT_FOUND"):
            publish(spark, raw + "-typo", target, whole_records=whole_records)
    assert spark.read.parquet(target).count() == 1


def test_ingest_isolates_failures_per_extract(spark, serve, raw, tmp_path):
    ingest(
        spark,
        [
            serve(INCIDENTS, source_id, _make_incident_line("old"))
            for source_id in range(5)
        ],
        raw,
    )
    (tmp_path / "empty.csv").touch()
    # Simulate a download that is truncated after many valid lines.
    compressed = gzip.compress("".join(f"{i}\n" for i in range(200_000)).encode())
    (tmp_path / "cut.csv.gz").write_bytes(compressed[: len(compressed) // 2])
    missing, truncated, empty = (
        Extract(INCIDENTS, source_id, str(tmp_path / name))
        for source_id, name in enumerate(["missing.csv", "cut.csv.gz", "empty.csv"])
    )

    failures = ingest(
        spark,
        [missing, truncated, empty, serve(INCIDENTS, 3, _make_incident_line("new"))],
        raw,
    )

    assert set(failures) == {missing, truncated}
    assert _read_stored_ids(spark, raw) == [
        (0, "old"),
        (1, "old"),
        (3, "new"),
        (4, "old"),
    ]


def test_keeps_previous_copy_when_download_fails_validation(
    spark, serve, raw, tmp_path
):
    old_lines = [_make_incident_line("old")] * 5
    assert not ingest(
        spark, [serve(INCIDENTS, n, *old_lines) for n in range(5)], raw, gated=True
    )
    (tmp_path / "empty.csv").touch()
    # Simulate a server returning an HTML error page instead of the file.
    (tmp_path / "error.csv").write_text(f"<html>\n{HEADERS[INCIDENTS]}\n" * 9)
    extracts = [
        Extract(INCIDENTS, 0, str(tmp_path / "empty.csv")),
        Extract(INCIDENTS, 1, str(tmp_path / "error.csv")),
        serve(INCIDENTS, 2),
        serve(INCIDENTS, 3, _make_incident_line("new")),
        serve(INCIDENTS, 4, _make_incident_line("new"), _make_incident_line("new")),
    ]

    failures = ingest(spark, extracts, raw, gated=True)

    failure_reasons = {
        extract.source_id: str(error) for extract, error in failures.items()
    }
    assert failure_reasons == {
        0: "empty",
        1: "wrong_header",
        2: "header_only",
        3: "shrunk",
    }
    assert set(_read_stored_ids(spark, raw)) == {
        *((n, "old") for n in range(4)),
        (4, "new"),
    }


def test_ingest_preserves_line_order(spark, configure, serve, raw):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    lines = [f' "{i}\r' if i % 7 else "" for i in range(600)]
    ingest(spark, [serve(INCIDENTS, 0, *lines)], raw)
    stored_df = read_lines(spark, RawZone(spark, raw).extract(INCIDENTS, 0).path)
    stored_lines = [row.line_text for row in sorted(stored_df.collect())]
    assert stored_lines == [HEADERS[INCIDENTS], *lines]


def test_publish_reassembles_multiline_records_split_by_ingest(
    spark, configure, serve, raw, target
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    records = [_make_incident_line(str(n), primary_type="ONE\n" * 9) for n in range(50)]
    extracts = [
        serve(INCIDENTS, 0, *records),
        serve(AREAS, 0, _make_area_line("7", "TWO\nLINES")),
    ]
    published_df = run_daily(spark, extracts, raw, target, whole_records=True).table
    expected = [(str(n), "ONE\n" * 9, "TWO\nLINES") for n in range(50)]
    assert_rows_equal(published_df.select("ID", "primary_type", "COMMUNITY"), expected)


@pytest.mark.parametrize(
    ("step", "published"), [("0/ready", "old"), ("raw/incidents/source_id=0", "new")]
)
def test_interrupted_ingest_leaves_one_complete_copy(
    spark, serve, raw, target, step, published
):
    ingest(
        spark,
        [
            serve(INCIDENTS, 0, _make_incident_line("old")),
            serve(AREAS, 0, _make_area_line("7", "A")),
        ],
        raw,
    )
    new_extracts = [serve(INCIDENTS, 0, _make_incident_line("new"))]
    with stop_before_rename_to(step), pytest.raises(Stopped):
        run_daily(spark, new_extracts, raw, target)
    assert_rows_equal(publish(spark, raw, target).select("ID"), [(published,)])
    assert_rows_equal(
        run_daily(spark, new_extracts, raw, target).table.select("ID"), [("new",)]
    )


def test_backfill_resumes_from_incomplete_run(spark, serve, raw, target, tmp_path):
    day1, day2, day3 = (date(2024, 1, day) for day in (1, 2, 3))
    runs = {
        day3: [serve(INCIDENTS, 0, _make_incident_line("3"), _make_incident_line("4"))],
        day1: [
            serve(INCIDENTS, 0, _make_incident_line("1")),
            serve(AREAS, 0, _make_area_line("7", "OLD NAME")),
        ],
        day2: [
            serve(INCIDENTS, 1, _make_incident_line("2")),
            serve(AREAS, 0, _make_area_line("7", "NEW NAME")),
        ],
    }
    ledger_path = str(tmp_path / "ledger")
    with stop_before_rename_to(f"run_date={day2}"), pytest.raises(Stopped):
        catch_up(spark, runs, raw, target, ledger_path)

    ledger_df = catch_up(spark, runs, raw, target, ledger_path)

    assert_rows_equal(
        ledger_df, [(day1, "OLD NAME", 1), (day2, "NEW NAME", 2), (day3, "NEW NAME", 3)]
    )
    assert len(RawZone(spark, raw).extract(INCIDENTS, 0).earlier_versions()) == 1


def test_cli_ingests_urls_and_exports_single_file(spark, serve, raw, tmp_path, capsys):
    incidents = serve(
        INCIDENTS,
        0,
        _make_incident_line("1", date_text="2020-01-05", description="a\nb"),
    )
    areas = serve(AREAS, 0, _make_area_line("7", "SEVEN"))
    args = [
        "daily",
        "--raw-root",
        raw,
        "--target",
        "table:from_command_line",
        "--multi-line",
    ]
    args += ["--time-pattern", "yyyy-MM-dd"]
    args += [
        "--extract",
        f"incidents:0:{incidents.url}",
        "--extract",
        f"areas:0:{areas.url}",
    ]

    assert main(args, spark) == 0
    assert main([*args, "--extract", f"incidents:1:{tmp_path}/missing"], spark) == 1
    assert "kept the old copy of incidents 1" in capsys.readouterr().err
    main(
        ["export", "--table", "table:from_command_line", "--folder", f"{tmp_path}/out"],
        spark,
    )

    exported_lines = (tmp_path / "out" / "export.csv").read_text().splitlines()
    assert exported_lines == [
        ",".join(PUBLISHED_COLUMNS),
        '1,,,,,2020-1-5,,SEVEN,"None,None"',
    ]


def test_cli_lists_and_runs_jobs(spark, sample_dir, target, capsys):
    main(["jobs"])
    assert "reconcile_publish: Account for" in capsys.readouterr().out
    main(
        ["run", "reconcile_publish", "--data-dir", sample_dir, "--output", target],
        spark,
    )
    assert "published_rows" in spark.read.parquet(target).columns


def test_cli_passes_destination_to_job(spark, sample_dir, target):
    args = ["--data-dir", sample_dir, "--destination", target]
    main(["run", "quarantine_unjoined_rows", *args], spark)
    assert {"description", "reason"} <= set(spark.read.parquet(target).columns)
    with pytest.raises(SystemExit):
        main(["run", "reconcile_publish", *args], spark)


def test_cli_publishes_through_connector(spark, serve, raw, tmp_path):
    spark.dataSource.register(make_warehouse_data_source())
    ingest(spark, [serve(AREAS, 0, _make_area_line("7", "SEVEN"))], raw)
    args = [
        "publish",
        "--raw-root",
        raw,
        "--target",
        "city.incidents",
        "--format",
        "warehouse",
    ]
    for incident_id in ("old", "new"):
        ingest(spark, [serve(INCIDENTS, 0, _make_incident_line(incident_id))], raw)
        assert main([*args, "--write-option", f"home={tmp_path}"], spark) == 0
    (row,) = json.loads((tmp_path / "city.incidents").read_text())
    assert (row["ID"], row["COMMUNITY"]) == ("new", "SEVEN")


def test_download_log_over_single_run_limit_is_replayed_by_day(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(downloads, "_MAX_SERVED_DOWNLOADS", 2)
    start_times = [
        datetime(2024, 1, 2, 23, 59),
        datetime(2024, 1, 2),
        datetime(2024, 1, 1, 23, 59),
    ]
    attempts = made_up.named(
        "download_id dataset source_id started_at succeeded",
        *(
            (i, INCIDENTS, 1, started_at, True)
            for i, started_at in enumerate(start_times)
        ),
    )
    log = downloads.DownloadLog.load(
        spark, made_up.write_tables(tmp_path, downloads=attempts)
    )
    runs = [
        (day, [item.download_id for item in run])
        for day, run in log.serve_by_day().items()
    ]
    assert runs == [(date(2024, 1, 1), [2]), (date(2024, 1, 2), [1, 0])]
    with pytest.raises(ValueError, match="one run"):
        log.serve()

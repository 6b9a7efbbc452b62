import base64
import csv
import io
import random
from email.message import Message
from urllib.error import HTTPError

import pytest

from beatbook.plans.ingest.fetch import ingest
from beatbook.schemas import HEADERS, INCIDENTS, build_string_schema
from beatbook.sinks.raw_zone import RawZone
from beatbook.sources import web
from beatbook.sources.csv_files import scan_incidents, union_extracts
from beatbook.sources.mounted import MountedFiles
from beatbook.sources.pieces import ChunkedSource
from beatbook.sources.urls import Extract, fetch_extracts, read_lines
from tests import made_up
from tests.compare import assert_rows_equal

TINY_PARTITIONS_CONF = {
    "spark.sql.files.maxPartitionBytes": "64",
    "spark.sql.files.openCostInBytes": "0",
}


def test_scan_maps_fields_to_columns_by_position(spark, tmp_path):
    # Synthetic lines, most of them intentionally malformed.
    expected_by_line = {
        "x,k,y": ("x", None, "y"),
        "short,2": ("short", 2, None),
        "long,3,b,c": ("long", 3, "b"),
        "very long,3" + ",b" * 100_000: ("very long", 3, "b"),
        "bad,zz,b": ("bad", None, "b"),
        "space, 4,b": ("space", None, "b"),
        "decimal,5.0,b": ("decimal", None, "b"),
        ',+6,""': (None, 6, None),
        '"c,d",07, b ': ("c,d", 7, " b "),
        '"say ""hi"", ok",8,b': ('say "hi", ok', 8, "b"),
        '"open,1,b': ("open,1,b", None, None),
        'closed",9,b': ('closed"', 9, "b"),
        "#not a comment,1,b": ("#not a comment", 1, "b"),
    }
    (tmp_path / "a.csv").write_text("\n\n   \n".join(expected_by_line) + "\n")
    scanned_df = union_extracts(
        spark, [str(tmp_path)], build_string_schema("xky", integer="k")
    )
    assert_rows_equal(scanned_df, list(expected_by_line.values()))


def test_union_keeps_duplicates_and_headers_by_default(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(
            f"{HEADERS[INCIDENTS]}\r\n{made_up.format_incident_line(id='1')}\r\n"
        )
    glob = f"{tmp_path}/*"
    assert_rows_equal(
        scan_incidents(spark, glob).select("ID"), [("1",), ("1",), ("ID",), ("ID",)]
    )
    assert_rows_equal(
        scan_incidents(spark, glob, header=True).select("Police Beats"), [(None,)] * 2
    )


def _reference_parse_csv(content: str) -> list[tuple]:
    records = [
        record for record in csv.reader(io.StringIO(content, newline="")) if record
    ]
    return [
        (row_no, *([value or None for value in record] + [None] * 3)[:3])
        for row_no, record in enumerate(records[1:], 1)
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_are_preserved_across_split_boundaries(
    spark, configure, tmp_path, line_end
):
    configure(TINY_PARTITIONS_CONF)
    rng = random.Random(2)
    expected, urls = [], []
    for source_id in range(2):
        records = ["", '"head\ner",b', '"' + "longer than a piece\n" * 12 + '",x']
        for _ in range(150):
            values = [
                "".join(rng.choices('ab,"\n\n\\', k=rng.randrange(5))) for _ in range(4)
            ]
            record = made_up.format_csv_record(values[: rng.randrange(2, 5)])
            records.append(rng.choice([record] * 9 + [""]))
        content = line_end.join(records) + line_end
        (tmp_path / f"{source_id}.csv").write_bytes(content.encode())
        urls.append((tmp_path / f"{source_id}.csv").as_uri())
        expected += [(source_id, *record) for record in _reference_parse_csv(content)]

    assert read_lines(spark, urls[0]).select("piece").distinct().count() > 20
    assert_rows_equal(fetch_extracts(spark, urls, columns=["a", "b", "c"]), expected)


def test_quote_in_unquoted_field_does_not_affect_later_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a,b\n1,5" pipe\n2,x\n3,"y\nz"\n')
    records_df = fetch_extracts(spark, {9: str(tmp_path / "a.csv")}, columns=["a", "b"])
    assert_rows_equal(
        records_df, [(9, 1, "1", '5" pipe'), (9, 2, "2", "x"), (9, 3, "3", "y\nz")]
    )


def test_web_files_are_fetched_by_tasks(spark):
    content = base64.b64encode('a,b\n1,"é\nx"\n2,'.encode()).decode()
    records_df = fetch_extracts(
        spark, [f"data:text/csv;base64,{content}"], columns=["a", "b"]
    )
    assert_rows_equal(records_df, [(0, 1, "1", "é\nx"), (0, 2, "2", None)])


class FakeHttpServer:
    """A `urlopen` replacement that simulates an HTTP server without network access."""

    URL = "https://extracts.invalid/a.csv"

    def __init__(self, content: bytes):
        self.content = content
        self.tag = '"one"'
        self.answers_head = True
        self.withheld_bytes = 0

    def __call__(self, request, timeout):
        if request.get_method() == "HEAD" and not self.answers_head:
            raise HTTPError(self.URL, 405, "not allowed", Message(), None)
        is_partial = request.get_header("If-range") == self.tag
        start = (
            int(request.get_header("Range")[len("bytes=") : -1]) if is_partial else 0
        )
        response = io.BytesIO(
            self.content[start : len(self.content) - self.withheld_bytes]
        )
        response.status = 206 if is_partial else 200
        size = str(len(self.content) - start)
        response.headers = {
            "ETag": self.tag,
            "Accept-Ranges": "bytes",
            "Content-Length": size,
        }
        return response


@pytest.fixture
def site(monkeypatch):
    server = FakeHttpServer(
        b"first\n\n\na much longer line than any range\nx\nno line end"
    )
    monkeypatch.setattr(web, "urlopen", server)
    return server


def _read_all_lines(source: ChunkedSource) -> list[bytes]:
    return [
        line
        for chunk_index in range(source.pieces)
        for _, line in source.lines(chunk_index)
    ]


@pytest.mark.parametrize("range_bytes", [1, 2, 3, 6, 7, 20, 1000])
def test_byte_ranges_yield_each_line_exactly_once(site, range_bytes):
    assert _read_all_lines(
        web.probe_web_file(site.URL, range_bytes)
    ) == site.content.split(b"\n")


def test_falls_back_to_single_stream_without_range_support(site):
    site.answers_head = False
    source = web.probe_web_file(site.URL, range_bytes=5)
    assert source.pieces == 1
    assert _read_all_lines(source) == site.content.split(b"\n")


def test_range_read_raises_when_etag_changes(site):
    source = web.probe_web_file(site.URL, range_bytes=5)
    site.tag = '"two"'
    with pytest.raises(OSError, match="changed"):
        _read_all_lines(source)


def test_truncated_download_raises(site):
    site.withheld_bytes = 4
    with pytest.raises(OSError, match="ended early"):
        _read_all_lines(web.probe_web_file(site.URL))


def test_transient_errors_are_retried(site, monkeypatch):
    errors = [HTTPError(site.URL, 503, "busy", Message(), None), ConnectionResetError()]

    def flaky_urlopen(request, timeout):
        if errors:
            raise errors.pop()
        return site(request, timeout)

    monkeypatch.setattr(web, "urlopen", flaky_urlopen)
    monkeypatch.setattr(web, "RETRY_SECONDS", (0, 0))
    assert web.probe_web_file(site.URL).size == len(site.content)


def _write_api_pages(folder, records: list[str], cap: int, step: int = 1) -> str:
    """Write fake API pages of at most `cap` records as files and return their URL template."""
    for offset in range(0, 2 * len(records) + 3 * cap, step):
        (folder / f"{offset}.csv").write_text(
            "".join(["a,b\n", *records[offset:][:cap]])
        )
    return folder.as_uri() + "/{offset}.csv#{limit}"


@pytest.mark.parametrize("size", [0, 1, 3, 4, 6, 7, 12, 13, 20])
def test_pagination_yields_header_and_each_record_exactly_once(tmp_path, size):
    records = [f'{i},"x\n\n""y"\n' if i % 2 else '5" pipe\n' for i in range(size)]
    source = web.probe_paginated_file(_write_api_pages(tmp_path, records, cap=3))
    assert _read_all_lines(source) == "".join(["a,b\n", *records]).encode().splitlines()


@pytest.mark.parametrize(
    ("offset", "left"), [(1000, 999), (2000, 0), (3000, 0), (3000, None)]
)
def test_paginated_api_ingest_is_atomic(spark, tmp_path, offset, left):
    records = [f"{i},x\n" for i in range(5000)]
    extract = Extract(
        INCIDENTS, 0, _write_api_pages(tmp_path, records, cap=1000, step=1000)
    )
    raw_zone = RawZone(spark, str(tmp_path / "raw"))
    assert not ingest(spark, [extract], raw_zone.root)

    (tmp_path / f"{offset}.csv").unlink()
    if left is not None:
        (tmp_path / f"{offset}.csv").write_text("a,b\n" + "changed,x\n" * left)
    assert list(ingest(spark, [extract], raw_zone.root)) == [extract]
    landed_df = fetch_extracts(spark, raw_zone.copies(INCIDENTS), columns=["a"])
    assert_rows_equal(landed_df, [(0, i + 1, str(i)) for i in range(5000)])


def test_probe_raises_when_api_ignores_offset(site):
    with pytest.raises(OSError, match="every offset"):
        web.probe_paginated_file(site.URL + "?skip={offset}")


def test_files_with_special_names_are_ingested_unchanged(spark, tmp_path):
    names = [
        "_export.csv",
        ".a.csv",
        "my file.csv",
        "a[1]{2}*.csv",
        "50%25.csv",
        "marked.csv",
    ]
    extracts, expected = [], []
    for source_id, name in enumerate(names):
        lines = ["\ufeff" * (name == "marked.csv") + "a,b", name]
        (tmp_path / name).write_text("\n".join(lines), encoding="utf-8")
        extracts.append(Extract(INCIDENTS, source_id, (tmp_path / name).as_uri()))
        expected += [(INCIDENTS, source_id, line) for line in lines]
    assert not ingest(spark, extracts, str(tmp_path / "raw"))
    assert_rows_equal(RawZone(spark, str(tmp_path / "raw")).lines(), expected)


def test_header_validation_rejects_byte_order_mark(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{HEADERS[INCIDENTS]}\n1\n", encoding="utf-8-sig")
    extract = Extract(INCIDENTS, 0, str(tmp_path / "a.csv"))
    failures = ingest(spark, [extract], str(tmp_path / "raw"), gated=True)
    assert str(failures[extract]) == "wrong_header"


@pytest.mark.parametrize("range_bytes", [1, 2, 7, 1000])
def test_mounted_file_ranges_yield_each_line_exactly_once(site, tmp_path, range_bytes):
    (tmp_path / "a").write_bytes(site.content)
    assert _read_all_lines(MountedFiles(tmp_path, range_bytes)) == site.content.split(
        b"\n"
    )

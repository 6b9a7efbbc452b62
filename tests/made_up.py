"""Small synthetic tables for tests. Many of the records are deliberately malformed."""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from beatbook.schemas import (
    AREA_FIELDS,
    AREAS,
    HEADERS,
    INCIDENT_FIELDS,
    INCIDENTS,
    TABLE_SCHEMAS,
)


def _to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every table to `folder` as Parquet. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema, filling missing fields with null."""
    return spark.createDataFrame(_to_arrow_table(name, rows), TABLE_SCHEMAS[name])


def add_row_numbers(rows: list[dict]) -> list[dict]:
    """Add a 1-based `row_no` and a `source_id` of 0 to each incident, unless already set."""
    return [
        {"row_no": row_no, "source_id": 0, **row} for row_no, row in enumerate(rows, 1)
    ]


def named(fields: str, *rows: tuple) -> list[dict]:
    """Convert tuples to dicts keyed by the space-separated names in `fields`."""
    return [dict(zip(fields.split(), row, strict=True)) for row in rows]


def incidents(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return table(spark, "incidents", add_row_numbers(rows))


def make_df(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def format_timestamp(timestamp: datetime) -> str:
    return timestamp.strftime("%m/%d/%Y %I:%M:%S %p")


def format_csv_record(values: list, **options) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n", **options).writerow(values)
    return buffer.getvalue().removesuffix("\n")


def format_incident_line(**fields) -> str:
    return format_csv_record([fields.get(name) for name in INCIDENT_FIELDS])


def format_area_line(**fields) -> str:
    return format_csv_record([fields.get(name) for name in AREA_FIELDS])


_START_TIME = datetime(2021, 12, 20)
_OFFENSE_CLASSES = ["THEFT", "FRAUD", "ARSON", "AFFRAY", "NOISE", "LITTER"]
_EDGE_CASE_TEXTS = [
    "",
    " ",
    "  padded ",
    'say "hi", ok',
    "back\\",
    '\\"',
    "two\nlines",
    "été 🚓",
    "#1",
]
_EDGE_CASE_TIMESTAMPS = [
    "",
    "03/13/2022 02:30:00 AM",
    "11/6/2022 1:30:00 am",
    "02/29/2024 12:00:00 PM",
    "02/30/2022 01:00:00 AM",
    "01/05/2022 13:00:00 PM",
    "01/05/2022 00:10:00 AM",
    "001/05/2022 01:00:00 AM",
    "1/5/22 1:00:00 AM",
    " 01/05/2022 01:00:00 AM",
    "01/05/2022 01:00:00 AM\n",
    "2022-03-13T02:30:00.250",
]
_EDGE_CASE_NUMBERS = [
    "",
    "0",
    "007",
    " 7",
    "+7",
    "-7",
    "7.0",
    "1e3",
    "NaN",
    "4,5",
    "999999999",
    "9" * 10,
]
_EDGE_CASES_BY_FIELD = {
    "id": ["", "007", "7", " 7", "id"],
    "case_number": ["", " ", "PENDING", " k7 ", "K7"],
    "date_text": _EDGE_CASE_TIMESTAMPS,
    "updated_on": _EDGE_CASE_TIMESTAMPS,
    "block": ["", "  ", " main st ", "Rue Été"],
    "iucr": ["", " ", "486", " 0486", "a1", "12345"],
    "primary_type": ["", " theft ", "Theft", "OTHER, UNSORTED", "Ébène", "￮", "🚓"],
    "arrest": ["TRUE", "False", "Y", "n", " true", ""],
    "domestic": ["TRUE", "y", "N", "no"],
    "community_area": [0, -3, 77, 2**31 - 1],
    "latitude": [*_EDGE_CASE_NUMBERS, "90", "-90.0", "85", "85.01", "90.1", "1."],
    "longitude": [*_EDGE_CASE_NUMBERS, "180", "-180", "180.5"],
    **dict.fromkeys(
        ("district", "ward", "beat", "x_coordinate", "y_coordinate"), _EDGE_CASE_NUMBERS
    ),
}


def _generate_skewed_record(rng: random.Random) -> dict:
    """Generate an incident in which each key takes a fixed hot value with probability 1/3."""

    def choose_skewed(hot_value, other_value):
        return hot_value if rng.random() < 1 / 3 else other_value

    days = rng.choice([rng.randrange(45), rng.randrange(500)])
    event_time = choose_skewed(
        _START_TIME, _START_TIME + timedelta(days=days, minutes=30 * rng.randrange(48))
    )
    record = {name: f"{name} {rng.randrange(2)}" for name in INCIDENT_FIELDS} | {
        "id": choose_skewed("1000", str(rng.randrange(2500))),
        "case_number": choose_skewed("K1", f"K{rng.randrange(2500)}"),
        "date_text": format_timestamp(event_time),
        "updated_on": format_timestamp(
            event_time + timedelta(days=rng.randrange(-1, 6))
        ),
        "year_text": str(event_time.year),
        "block": choose_skewed("MAIN ST", f"{rng.randrange(40)}XX SIDE ST"),
        "iucr": choose_skewed("0486", rng.choice(["0486", "0820", "141A"])),
        "primary_type": choose_skewed("THEFT", rng.choice(_OFFENSE_CLASSES)),
        "arrest": rng.choice(["true", "false"]),
        "domestic": rng.choice(["true", "false"]),
        "district": f"{rng.randrange(4):03d}",
        "ward": str(rng.randrange(9)),
        "beat": str(rng.randrange(20)),
        "community_area": choose_skewed(7, rng.randrange(1, 10)),
        "x_coordinate": str(
            choose_skewed(4000, rng.choice([1, 80, 400]) * rng.randrange(1, 40))
        ),
        "y_coordinate": str(
            choose_skewed(4000, rng.choice([1, 80, 400]) * rng.randrange(1, 40))
        ),
        "latitude": choose_skewed("0.2500", f"{rng.uniform(-1, 5):.7f}"),
        "longitude": f"{rng.uniform(-1, 9):.7f}",
    }
    for name in record:
        if rng.random() < 0.08:
            record[name] = rng.choice(
                [None, None, *_EDGE_CASES_BY_FIELD.get(name, _EDGE_CASE_TEXTS)]
            )
    return record


def _make_square_wkt_ring(x: float, y: float, side: float) -> str:
    corners = [(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)]
    return "(" + ", ".join(f"{lon} {lat}" for lon, lat in corners) + ")"


_DISJOINT_MULTIPOLYGON_WKT = f"MULTIPOLYGON(({_make_square_wkt_ring(2.1, 2.1, 2)}),({_make_square_wkt_ring(7.1, 0.1, 1)}))"
_AREAS = [
    (
        "1",
        "ONE",
        1,
        "27878400",
        f"MULTIPOLYGON (({_make_square_wkt_ring(0.1, 0.1, 3)}, {_make_square_wkt_ring(1.1, 1.1, 1)}))",
    ),
    (
        "1",
        "ONE",
        1,
        "27878400.00",
        f"MULTIPOLYGON (({_make_square_wkt_ring(0.1, 0.1, 0.5)}))",
    ),
    ("02", "TWO, UPPER", 3, "-5", _DISJOINT_MULTIPOLYGON_WKT),
    (
        "+3",
        "",
        None,
        "1e5",
        "MULTIPOLYGON (((4.1 0.1, 6.5 0.3, 5.2 4.4, 5.1 1.2, 4.1 0.1)))",
    ),
    (" 4 ", None, 4, None, "MULTIPOLYGON (((0 0, 9 0, 9 9, 0"),
    ("5.", "ONE", 5, "100.5", "MULTIPOLYGON EMPTY"),
    ("7", "SEVEN ", 7, "300", None),
    (
        "7.9",
        "Île",
        7,
        "200",
        f"MULTIPOLYGON (({_make_square_wkt_ring(1.2, 1.2, 0.7)}))",
    ),
    ("8e0", "EIGHT", 8, "1", f"MULTIPOLYGON (({_make_square_wkt_ring(-5, -5, 20)}))"),
    ("-3", "BELOW", -3, "1", ""),
    ("12", "QUIET", 12, "50", None),
    ("2147483648", "HUGE", None, "1", None),
    (None, "NO KEY", 9, "1", None),
    (None, "NO KEY", None, "1", None),
]
_AREA_COLUMNS = ("area_numba", "community", "area_num_1", "shape_area", "the_geom")


def _generate_incident_lines(rng: random.Random, records: list[dict]) -> list[str]:
    header, fields = HEADERS[INCIDENTS], INCIDENT_FIELDS
    if rng.random() < 0.2:
        header = '"date","primary_type",x,"id","community_area",ID'
        fields = ["date_text", "primary_type", "ward", "id", "community_area", "beat"]
    lines = [header]
    for record in records:
        if rng.random() < 0.1:
            record = record | {"community_area": rng.choice(_EDGE_CASE_NUMBERS)}
        values = [record[name] for name in fields]
        line = rng.choice(
            [format_csv_record(values)] * 25
            + [
                format_csv_record(values, quoting=csv.QUOTE_ALL),
                format_csv_record([*values, "extra"]),
            ]
            + [format_csv_record(values[:15]), header, "", "   "]
        )
        lines += line.split("\n") * rng.choice([1] * 9 + [0, 2])
    return lines


def _generate_download_log(
    rng: random.Random, areas: list[dict]
) -> dict[str, list[dict]]:
    log = {"downloads": [], "incident_lines": [], "area_lines": []}
    line_id = 0
    for dataset, source_id in [
        (INCIDENTS, 0),
        (INCIDENTS, 1),
        (INCIDENTS, 2**40),
        (AREAS, 0),
    ]:
        records = [_generate_skewed_record(rng) for _ in range(80)]
        for attempt, day in enumerate([10, 10, 11, 13, 13][source_id == 1 :]):
            download_id = 500 - len(log["downloads"])
            log["downloads"].append(
                {
                    "download_id": download_id,
                    "dataset": dataset,
                    "source_id": source_id,
                    "started_at": datetime(2024, 3, day, 2, 30),
                    "succeeded": rng.random() < 0.8,
                }
            )
            if dataset == AREAS:
                sampled_areas = [area for area in areas if rng.random() < 0.8]
                lines = [
                    HEADERS[AREAS],
                    "",
                    *(format_area_line(**area) for area in sampled_areas),
                ]
            else:
                lines = _generate_incident_lines(rng, records)
                lines = lines if attempt % 3 != 1 else lines[: rng.choice([0, 1, 20])]
            for line in lines:
                line_id += rng.choice([1, 1, 2**33])
                row = {
                    "line_id": line_id,
                    "download_id": download_id,
                    "line_text": line,
                }
                log["incident_lines" if dataset == INCIDENTS else "area_lines"].append(
                    row
                )
    log["incident_lines"].append(
        {"line_id": -1, "download_id": 1, "line_text": 'a"b,"c'}
    )
    return log


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all six tables, unordered, with skew, ties, duplicates, nulls and malformed values."""
    rng = random.Random(seed)
    records = [_generate_skewed_record(rng) for _ in range(2400)] + [
        dict.fromkeys(INCIDENT_FIELDS)
    ]
    rows, row_no = [], -(2**41)
    for record in records + rng.sample(records, 200):
        row_no += rng.choice([1, 1, 1, 5000, 2**36])
        rows.append(
            {"row_no": row_no, "source_id": rng.choice([0, 0, 1, -2, 2**40]), **record}
        )

    updates = []
    for update_id in range(400):
        delay = timedelta(hours=6 * rng.randrange(160))
        delay += timedelta(microseconds=rng.choice([0, 0, 1, 999_999]))
        received_at = rng.choice([_START_TIME, datetime(2022, 3, 1, 2, 30)]) + delay
        update = {
            "update_id": update_id,
            "received_at": received_at,
            "source_id": 0,
            **_generate_skewed_record(rng),
        }
        updates += [update] * (150 if update_id == 5 else rng.choice([1, 1, 1, 2]))

    areas = [
        dict.fromkeys(AREA_FIELDS) | dict(zip(_AREA_COLUMNS, area)) for area in _AREAS
    ]
    tables = {"incidents": rows, "incident_updates": updates, "areas": areas}
    tables |= _generate_download_log(rng, areas)
    for table_rows in tables.values():
        rng.shuffle(table_rows)
    return tables

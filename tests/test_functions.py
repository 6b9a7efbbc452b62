import csv
import random
from datetime import date, datetime

import pytest

from beatbook.functions import csv_text, numbers, places, text, times
from tests import made_up
from tests.compare import assert_rows_equal


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression on column `v` maps each `cases` key to its value."""

    def assert_expression_results(expression, cases, data_type="string"):
        df = made_up.make_df(spark, f"v {data_type}", [(value,) for value in cases])
        assert dict(df.select("v", expression).collect()) == cases

    return assert_expression_results


def test_dates_are_parsed_strictly_and_formatted_without_padding(check):
    valid_cases = {
        "01/05/2020 12:00:00 AM": "2020-1-5",
        "1/5/2020 12:30:00 PM": "2020-1-5",
        "12/31/2019 11:59:59 PM": "2019-12-31",
        "02/29/2020 01:02:03 pm": "2020-2-29",
        "12/31/1969 11:59:59 PM": "1969-12-31",
    }
    invalid_inputs = [
        "02/30/2020 01:00:00 AM",
        "01/05/2020 13:00:00 PM",
        "01/05/2020 00:10:00 AM",
        "01/05/2020 01:00:60 AM",
        "2020-01-05T13:00:00.000",
        "01/05/2020 01:00:00 AM x",
        "01/05/2020 01:00:00 AM\n",
        " 01/05/2020 01:00:00 AM",
        "001/05/2020 01:00:00 AM",
        "01/05/-2020 01:00:00 AM",
        "1/5/20 1:00:00 AM",
        "Date",
        "",
        None,
    ]
    check(
        times.format_date(times.parse_timestamp("v")),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_timestamps_are_independent_of_session_time_zone_and_ansi_mode(
    check, configure, zone, ansi
):
    configure({"spark.sql.session.timeZone": zone, "spark.sql.ansi.enabled": ansi})
    dst_gap_timestamp = "03/08/2020 02:30:00 AM"
    check(times.parse_timestamp("v"), {dst_gap_timestamp: datetime(2020, 3, 8, 2, 30)})
    check(times.epoch_seconds("v"), {dst_gap_timestamp: 1583634600})
    micros_cases = {datetime(2020, 3, 8, 2, 30, 0, 7): 1583634600000007}
    check(times.epoch_micros("v"), micros_cases, "timestamp_ntz")


def test_timestamp_parsing_matches_strptime(check):
    rng, cases = random.Random(8), {}
    for _ in range(5000):
        month, day, hour = (
            f"{rng.randrange(limit):0{rng.randrange(1, 3)}d}" for limit in (14, 33, 14)
        )
        year = rng.choice([7, 1582, 1900, 1969, 2000, 2023, 2024, 9999])
        time_text = f"{hour}:{rng.randrange(60):02d}:{rng.randrange(60):02d}"
        timestamp_text = f"{month}/{day}/{year:04d} {time_text} {rng.choice(['AM', 'PM', 'am', 'pM'])}"
        try:
            timestamp = datetime.strptime(timestamp_text, "%m/%d/%Y %I:%M:%S %p")
            cases[timestamp_text] = (timestamp - datetime(1970, 1, 1)).total_seconds()
        except ValueError:
            cases[timestamp_text] = None
    check(times.epoch_seconds("v"), cases)
    check(
        times.epoch_day("v"),
        {key: value and value // times.DAY for key, value in cases.items()},
    )


def test_parses_alternative_timestamp_formats(check):
    cases = {
        "2020-01-05T13:00:00.250": datetime(2020, 1, 5, 13, 0, 0, 250_000),
        "01/05/2020 01:00:00 PM": datetime(2020, 1, 5, 13),
        "2020-01-05T13:00:00.25": None,
        "2020-01-05t13:00:00.250": None,
    }
    check(times.parse_either_timestamp("v"), cases)
    check(
        times.parse_timestamp("v", "dd.MM.yyyy"),
        {"05.01.2020": datetime(2020, 1, 5), "x": None},
    )


def test_weeks_start_on_monday(check):
    cases = {
        "10/01/2023 11:59:59 PM": date(2023, 9, 25),
        "10/02/2023 12:00:00 AM": date(2023, 10, 2),
        "12/28/1969 06:00:00 PM": date(1969, 12, 22),
    }
    check(times.week_start(times.epoch_week(times.epoch_day("v"))), cases)


def test_area_join_keys_are_parsed_leniently(check):
    key_variants = ["7", "07", "+7", " 7 ", "7.0", "7.", "7.9", "0000000000007"]
    invalid_inputs = [
        ".5",
        "1e1",
        "7e0",
        "abc",
        "",
        "2147483648",
        "7 7",
        "AREA_NUMBA",
        None,
    ]
    cases = (
        dict.fromkeys(key_variants, 7) | dict.fromkeys(invalid_inputs) | {"-7.9": -7}
    )
    check(numbers.coerce_join_key("v"), cases)


def test_non_key_numbers_are_parsed_strictly(check):
    invalid_cases = dict.fromkeys([" 7", "7\n", "7.", "1e1", "NaN", "٧", "", None])
    check(
        numbers.strict_int("v"),
        invalid_cases | {"+07": 7, "-7": -7, "7.0": None, "2147483648": None},
    )
    check(
        numbers.digits_int("v"),
        invalid_cases | {"007": 7, "+7": None, "0000000007": None},
    )
    check(
        numbers.plain_decimal("v"),
        invalid_cases | {"-7.50": -7.5, "7": 7.0, "+7": None, ".5": None},
    )


def test_format_location_preserves_text_and_renders_nulls_as_none(spark):
    coords = [
        ("41.80", "-87.6"),
        (None, "-87.6"),
        ("41.8", None),
        (None, None),
        ("", "x"),
    ]
    df = made_up.make_df(spark, "a string, b string", coords)
    assert [
        row[0] for row in df.select(places.format_location("a", "b")).collect()
    ] == [
        "41.80,-87.6",
        "None,-87.6",
        "41.8,None",
        "None,None",
        ",x",
    ]


def test_points_require_plain_decimals_within_coordinate_bounds(spark):
    decimals = [
        f"{sign}{integer_part}{fraction}"
        for sign in ("", "-", "00", "-0")
        for integer_part in range(201)
        for fraction in ("", ".000", ".001")
    ]
    coords = [(number, "1") for number in decimals] + [
        ("1", number) for number in decimals
    ]
    expected = [(float(lat), float(lon)) for lat, lon in coords]
    coords += [
        (invalid, "1")
        for invalid in (None, "", "-", "1.", ".5", "+1", " 1", "1\n", "1e1", "NaN")
    ]
    df = made_up.make_df(spark, "latitude string, longitude string", coords)
    points_df = df.select(places.point().alias("point")).dropna().select("point.*")
    assert_rows_equal(
        points_df,
        [(lat, lon) for lat, lon in expected if abs(lat) <= 90 and abs(lon) <= 180],
    )


def test_normalizes_labels_and_offense_codes(check):
    check(
        text.clean_label("v"),
        {" straße ": "STRASSE", "\tx": "\tX", "  ": None, None: None},
    )
    check(text.offense_code("v"), {" 86a": "086A", "12345": "12345", " ": None})


def test_parses_boolean_flags(check):
    check(text.is_true("v"), {"TRUE": True, " true": False, "Y": False, None: False})
    check(text.parse_flag("v"), {"True": True, "FALSE": False, "Y": None})
    check(text.parse_flag("v", letters=True), {"Y": True, "n": False, "yes": None})


def test_csv_parsing_matches_standard_library(spark):
    rng = random.Random(1)
    edge_case_tokens = [*'a ,"\\#é\uffff\ufeff\0\t', ",\r"]
    lines = ['a,"unclosed, to the end', 'a 5" pipe,b', '"' + 'long"",' * 50_000 + '",x']
    for _ in range(2000):
        values = [
            "".join(rng.choices(edge_case_tokens, k=rng.randrange(4))) for _ in range(3)
        ]
        lines.append(made_up.format_csv_record(values))
    parsed_df = made_up.make_df(spark, "v string", [(line,) for line in lines]).select(
        "v", csv_text.split_fields("v"), csv_text.parse_record("v", list("abc"))
    )
    csv.field_size_limit(10**6)
    for line, fields, record in parsed_df.collect():
        expected = [value or None for value in next(csv.reader([line]))]
        assert len(fields) == len(expected) and ",".join(fields) == line
        assert list(record) == (expected + [None])[:3]

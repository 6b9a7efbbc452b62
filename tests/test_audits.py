"""Audit tests on synthetic records, with hand-computed results for ties, nulls and boundaries."""

from datetime import date

from beatbook.plans.quality import area_join, double_reports, offense_codes, overlap
from beatbook.plans.quality.records import (
    profile_incident_columns,
    validate_incident_rules,
)
from tests.compare import assert_rows_equal
from tests.made_up import named

NOON = "1/5/2022 12:00:00 PM"


def test_equivalent_join_keys_report_same_fan_out(run_job):
    key_variants = [("07", 7), ("07", None), ("7.9", 7), ("7e0", 7)]
    areas = named(
        "area_numba area_num_1", *key_variants, ("2147483648", None), (None, None)
    )
    incidents = [{"community_area": area} for area in (7, 7, None)]
    assert_rows_equal(
        run_job(area_join.audit_area_keys, incidents, areas),
        [
            ("07", 7, 2, 3, 2, 1),
            ("7.9", 7, 1, 3, 2, 0),
            ("7e0", None, 1, 0, 0, 1),
            ("2147483648", None, 1, 0, 0, 0),
            (None, None, 1, 0, 0, 0),
        ],
    )


def test_quarantines_null_join_key_even_if_an_area_key_is_null(run_job):
    areas = named("area_numba area_num_1", ("+7", 7), (None, 8))
    incidents = named("id community_area", ("1", 7), ("2", 8), ("2", 8), ("3", None))
    assert_rows_equal(
        run_job(area_join.quarantine_unjoined_rows, incidents, areas),
        [
            (2, 0, "2", None, 8, "unknown_area"),
            (3, 0, "2", None, 8, "unknown_area"),
            (4, 0, "3", None, None, "null_key"),
        ],
    )


def test_reconciliation_counts_rows_before_and_after_join(run_job):
    incidents = named(
        "source_id community_area date_text latitude longitude",
        (0, 7, NOON, "junk", "2"),
        (0, 7, "2022-01-05", "", "2"),
        (0, 8, None, None, None),
        (0, None, None, None, None),
        (1, None, None, None, None),
    )
    areas = [{"area_numba": "7"}, {"area_numba": "07"}]
    assert_rows_equal(
        run_job(area_join.reconcile_publish, incidents, areas),
        [(0, 4, 1, 1, 2, 4, 2, 2), (1, 1, 1, 0, 0, 0, 0, 0)],
    )


def test_profile_uses_code_points_for_length_and_ordering(run_job):
    blocks = ["🚓🚓🚓", "🚓🚓🚓", "￮", "￮", "", "  ", "\t", None]
    profile_df = run_job(
        profile_incident_columns, [{"block": block} for block in blocks]
    )
    assert profile_df.count() == 30
    assert_rows_equal(
        profile_df.filter("column_name IN ('block', 'ward')"),
        [(0, "block", 8, 1, 2, 5, 3, "￮", 2), (0, "ward", 8, 8, 0, 0, None, None, 0)],
    )


def test_validation_rules_flag_values_just_past_their_boundaries(run_job):
    (valid_record,) = named(
        "date_text updated_on year_text arrest domestic latitude longitude",
        (NOON, NOON, "2022", "TRUE", "false", "90", "-180.0"),
    )
    cases = [
        ({"id": "1"}, None),
        ({"id": "01"}, None),
        ({"id": "1"}, "repeated_id"),
        ({"id": ""}, "missing_id"),
        ({"id": ""}, "missing_id"),
        ({"id": "2", "date_text": f" {NOON}", "year_text": None}, "bad_date"),
        ({"id": "3", "year_text": "02022"}, "year_mismatch"),
        ({"id": "4", "updated_on": "1/5/2022 11:59:59 AM"}, "updated_before_date"),
        ({"id": "5", "domestic": None}, "bad_flag"),
        ({"id": "6", "latitude": "90.001"}, "bad_point"),
    ]
    assert_rows_equal(
        run_job(
            validate_incident_rules,
            [valid_record | overrides for overrides, _ in cases],
        ),
        [(row_no, rule, 0) for row_no, (_, rule) in enumerate(cases, 1) if rule],
    )


def test_shared_id_is_identical_if_any_version_matches(run_job):
    first_extract = [(0, "1", "a"), (0, "1", "b"), (0, "2", None), (0, "3", None)]
    second_extract = [(1, "1", "b"), (1, "2", ""), (1, "03", None)]
    incidents = named(
        "source_id id block",
        *first_extract,
        *second_extract,
        (2, None, "a"),
        (3, None, "a"),
    )
    disjoint_pairs = [(a, b, 0, 0, 0, 0.0) for a in (0, 1) for b in (2, 3)]
    assert_rows_equal(
        run_job(overlap.extract_overlap, incidents),
        [(0, 1, 2, 1, 1, 0.5), *disjoint_pairs, (2, 3, 0, 0, 0, None)],
    )


def test_offense_codes_are_padded_but_not_truncated(run_job):
    incidents = named(
        "iucr primary_type date_text",
        (" 486", "b", NOON),
        ("0486", "B", "12/31/2021 11:00:00 PM"),
        ("486", None, "junk"),
        ("a1", None, None),
        ("12345", None, None),
        (" ", "b", NOON),
    )
    assert_rows_equal(
        run_job(offense_codes.offense_code_dimension, incidents),
        [
            ("0486", "B", None, None, 3, 1, date(2021, 12, 31), date(2022, 1, 5)),
            ("00A1", None, None, None, 1, 0, None, None),
            ("12345", None, None, None, 1, 0, None, None),
        ],
    )


def test_detects_duplicate_reports_with_different_ids_within_one_hour(run_job):
    reports = named(
        "id case_number date_text",
        ("1", "K", NOON),
        ("2", "K", "1/5/2022 1:00:00 PM"),
        ("3", None, "1/5/2022 2:00:01 PM"),
        ("4", None, "1/5/2022 2:00:01 PM"),
        ("1", "K", "1/5/2022 1:30:00 PM"),
    )
    incidents = [report | {"block": "a", "iucr": "0486"} for report in reports]
    assert_rows_equal(
        run_job(double_reports.probable_double_reports, incidents),
        [(2, "2", 1, "1", 3600, True), (4, "4", 3, "3", 0, False)],
    )

"""Report tests on small synthetic datasets, with hand-computed ties, nulls and boundaries."""

from datetime import date, datetime

from beatbook.plans.reports import arrests, blocks, communities, trends
from tests.compare import assert_rows_equal
from tests.made_up import named

AREAS = named("area_numba community", ("1", "North"), ("2", None))


def make_incident_on_day(day: str, **fields) -> dict:
    return {"date_text": f"{day} 11:59:59 PM", **fields}


def test_cube_distinguishes_null_values_from_subtotals(run_job):
    incidents = [
        make_incident_on_day(
            "12/31/2022",
            community_area=7,
            primary_type="THEFT",
            arrest="TRUE",
            domestic="Y",
        ),
        make_incident_on_day(
            "2/30/2022", community_area=7, arrest="false", domestic="true"
        ),
        make_incident_on_day("12/31/2022", community_area=9),
    ]
    duplicate_areas = named("area_numba community", ("07", "North"), ("7.9", "North"))
    theft = (2, 2, 0, 1.0)
    null_type = (2, 0, 2, 0.0)
    total = (4, 2, 2, 0.5)
    community_rows = [
        (0, "THEFT", 2022, *theft),
        (0, None, None, *null_type),
        (1, "THEFT", None, *theft),
        (1, None, None, *null_type),
        (2, None, 2022, *theft),
        (2, None, None, *null_type),
        (3, None, None, *total),
    ]
    assert_rows_equal(
        run_job(communities.community_type_year_cube, incidents, duplicate_areas),
        [(level, "North", *rest) for level, *rest in community_rows]
        + [(level + 4, None, *rest) for level, *rest in community_rows],
    )


def test_top_types_break_ties_by_code_point_and_compute_share_over_all_types(run_job):
    primary_types = ["b", "b", "🚓", "￮", "a", "C", "A", None]
    incidents = named(
        "community_area primary_type", *((1, name) for name in primary_types), (2, "b")
    )
    tied_rows = [
        ("North", rank, name, 1, 1 / 7, 8 / 7) for rank, name in enumerate("ACa￮", 2)
    ]
    assert_rows_equal(
        run_job(communities.top_types_per_community, incidents, AREAS),
        [
            ("North", 1, "b", 2, 2 / 7, 16 / 21),
            *tied_rows,
            (None, 1, "b", 1, 1.0, 8 / 3),
        ],
    )


def test_density_deduplicates_ids_and_shape_areas(run_job):
    areas = named(
        "area_numba community shape_area",
        ("1", "b", "27878400"),
        ("01", "B", "27878400"),
        ("1", None, "55756800"),
        ("2", None, "0"),
        ("7e0", "Unnumbered", "1"),
    )
    incidents = named(
        "community_area id", (1, "7"), (1, "7"), (1, "07"), (1, None), (7, "8")
    )
    assert_rows_equal(
        run_job(communities.area_incident_density, incidents, areas),
        [(1, "B", 3.0, 2, 2 / 3), (2, None, None, 0, None)],
    )


def test_crosswalk_accepts_only_wards_of_one_to_nine_digits(run_job):
    valid_pairs = [("07", 1), ("7", 1), ("7", 2), ("8", 2)]
    incidents = named(
        "ward community_area", *valid_pairs, ("+7", 1), ("0" * 9 + "7", 1), ("7", None)
    )
    assert_rows_equal(
        run_job(communities.ward_area_crosswalk, incidents),
        [(7, 1, 2, 2 / 3, 1.0), (7, 2, 1, 1 / 3, 0.5), (8, 2, 1, 1.0, 0.5)],
    )


def test_monthly_trend_distinguishes_empty_from_out_of_range_months(run_job):
    days = ["12/31/2020"] * 2 + ["1/1/2021"] + ["12/1/2021"] * 3 + ["2/28/2022"]
    trend_df = run_job(
        trends.monthly_type_trend, [make_incident_on_day(day) for day in days]
    )
    assert trend_df.count() == 15
    assert_rows_equal(
        trend_df.filter("month_start >= '2021-11-01'"),
        [
            (None, date(2021, 11, 1), 0, 1, None, None),
            (None, date(2021, 12, 1), 3, 4, 2, 0.5),
            (None, date(2022, 1, 1), 0, 0, 1, -1.0),
            (None, date(2022, 2, 1), 1, 1, 0, None),
        ],
    )


def test_moving_averages_start_at_first_full_window(run_job):
    days = (
        [("1/1/2022", 1)] * 7
        + [("1/28/2022", 1)] * 21
        + [("1/29/2022", 2), ("3/1/2022", 9)]
    )
    incidents = [make_incident_on_day(day, community_area=area) for day, area in days]
    series_df = run_job(trends.daily_community_series, incidents, AREAS)
    assert series_df.count() == 2 * 29
    assert_rows_equal(
        series_df.filter(
            "community = 'North' AND day(incident_date) IN (6, 7, 27, 28, 29)"
        ),
        [
            ("North", date(2022, 1, 6), 0, None, None),
            ("North", date(2022, 1, 7), 0, 1.0, None),
            ("North", date(2022, 1, 27), 0, 0.0, None),
            ("North", date(2022, 1, 28), 21, 3.0, 1.0),
            ("North", date(2022, 1, 29), 0, 3.0, 0.75),
        ],
    )


def test_hour_profile_handles_midnight_noon_and_dst_gap(run_job):
    times = ["1/3/2022 12:00:00 AM", "1/3/2022 12:59:59 pm", "3/13/2022 2:30:00 AM"]
    incidents = [{"date_text": time} for time in [*times, "1/3/2022 13:00:00 PM"]]
    assert_rows_equal(
        run_job(trends.weekday_hour_profile, incidents),
        [
            (None, hour, int(hour in (0, 12)), 0, 0, 0, 0, 0, int(hour == 2))
            for hour in range(24)
        ],
    )


def test_period_report_handles_periods_ending_on_leap_day(run_job):
    this_year = [f"{day}/2024" for day in "2/29 2/23 2/22 2/2 2/1 1/5 1/4 1/1".split()]
    last_year = [f"{day}/2023" for day in "12/31 3/1 2/28 1/1".split()]
    incidents = [
        *(make_incident_on_day(day, district="01") for day in this_year),
        *(make_incident_on_day(day, district="1") for day in last_year),
        make_incident_on_day("12/31/2022", district="x"),
    ]
    as_of = date(2024, 2, 29)
    assert_rows_equal(
        run_job(trends.district_period_report, incidents),
        [(1, None, as_of, 2, 4, 2, 8, 2), (None, None, as_of, 0, 0, 0, 0, 0)],
    )


def test_spike_requires_score_of_three_and_five_incidents(run_job):
    counts = [
        (1, "1/9/2022", 32),
        (1, "2/28/2022", 10),
        (2, "3/6/2022", 4),
        (3, "2/27/2022", 8),
    ]
    incidents = [
        make_incident_on_day(day, community_area=area)
        for area, day, count in counts
        for _ in range(count)
    ]
    week = date(2022, 2, 28)
    assert_rows_equal(
        run_job(
            trends.weekly_spike_alerts, [*incidents, make_incident_on_day("6/1/2022")]
        ),
        [
            (1, week, 10, 4.0, 3.0, True),
            (2, week, 4, 0.0, 4.0, False),
            (3, week, 0, 1.0, -1.0, False),
        ],
    )


def test_expected_arrests_use_citywide_rate(run_job):
    incidents = named(
        "district primary_type arrest",
        ("001", "THEFT", "true"),
        ("1", "THEFT", "FALSE"),
        ("1", "THEFT", " true"),
        ("2", "THEFT", "True"),
        ("2", "THEFT", "true"),
        ("x", None, "false"),
    )
    assert_rows_equal(
        run_job(arrests.standardized_arrest_rates, incidents),
        [(1, 2, 1, 1.5, 2 / 3), (2, 2, 2, 1.5, 4 / 3), (None, 1, 0, 0.0, None)],
    )


def test_frequent_patterns_require_support_of_five_and_exclude_null_items(run_job):
    thefts = [("THEFT", "01", "true")] * 2 + [("THEFT", "1", "Y")] * 3
    non_thefts = [("FRAUD", None, None)] * 4 + [(None, None, None)]
    incidents = named("primary_type district arrest", *thefts, *non_thefts)
    patterns = [
        ("THEFT", None, None, None),
        (None, None, 1, None),
        ("THEFT", None, 1, None),
    ]
    assert_rows_equal(
        run_job(arrests.frequent_incident_patterns, incidents),
        [(*pattern, 5, 2, 2.0) for pattern in patterns],
    )


def test_top_half_flag_ends_at_cumulative_share_of_exactly_half(run_job):
    names = [" été ", "ÉTÉ", "b", "B", "a", "A ", "z", "c", "", "  ", None]
    assert_rows_equal(
        run_job(blocks.block_concentration, [{"block": name} for name in names]),
        [
            ("A", 2, 1, 0.25, True),
            ("B", 2, 2, 0.5, True),
            ("ÉTÉ", 2, 3, 0.75, False),
            ("C", 1, 4, 0.875, False),
            ("Z", 1, 5, 1.0, False),
        ],
    )


def test_repeat_lookback_window_is_exactly_thirty_days(run_job):
    incidents = named(
        "block date_text primary_type",
        ("a", "1/1/2022 12:00:00 AM", "THEFT"),
        ("A", "1/1/2022 12:00:00 AM", None),
        ("a", "1/31/2022 12:00:00 AM", "THEFT"),
        ("a", "1/31/2022 12:00:01 AM", None),
        (" ", "1/31/2022 12:00:01 AM", None),
    )
    assert_rows_equal(
        run_job(blocks.block_repeat_intervals, incidents),
        [
            (1, "A", datetime(2022, 1, 1), None, 0, 0),
            (2, "A", datetime(2022, 1, 1), None, 0, 0),
            (3, "A", datetime(2022, 1, 31), 2_592_000, 2, 1),
            (4, "A", datetime(2022, 1, 31, 0, 0, 1), 1, 1, 0),
        ],
    )

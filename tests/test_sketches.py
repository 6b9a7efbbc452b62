"""Validate sketch estimates against exact results."""

from bisect import bisect_left, bisect_right

import pytest

from beatbook.plans.sketches.distinct_cases import approx_distinct_cases
from beatbook.plans.sketches.heavy_blocks import approx_heavy_blocks
from beatbook.plans.sketches.update_lag import approx_update_lag_quantiles
from tests.compare import query_rows


@pytest.fixture(params=["large_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_case_estimates_are_within_five_percent(spark, data_dir):
    exact_counts = query_rows(
        data_dir,
        """SELECT community_area, source_id, count(*), count(DISTINCT upper(trim(case_number, ' ')))
        FROM incidents WHERE community_area IS NOT NULL AND trim(case_number, ' ') <> ''
        GROUP BY CUBE (community_area, source_id)""",
    )
    estimates = {
        row[:2]: row[2:] for row in approx_distinct_cases(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact_counts)
    for area, source_id, row_count, case_count in exact_counts:
        assert estimates[area, source_id] == (
            row_count,
            pytest.approx(case_count, rel=0.05, abs=2),
        )


def test_lag_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    lags_by_type = dict(
        query_rows(
            data_dir,
            """SELECT primary_type, list_sort(list(date_diff('second', occurred_at, updated_at)))
            FROM reports WHERE updated_at >= occurred_at GROUP BY primary_type""",
        )
    )
    estimates = approx_update_lag_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(lags_by_type)
    for primary_type, count, *quantiles in estimates:
        lags = lags_by_type[primary_type]
        assert count == len(lags) and quantiles == sorted(quantiles)
        for probability, lag in zip((0.5, 0.9, 0.99), quantiles):
            assert lag in lags
            assert bisect_right(lags, lag) >= (probability - 0.005) * count - 1
            assert bisect_left(lags, lag) <= (probability + 0.005) * count + 1


def test_heavy_hitters_include_all_frequent_blocks_and_exclude_rare_ones(
    spark, data_dir
):
    rows = query_rows(
        data_dir,
        """SELECT block_name, primary_type, count(*) FROM reports
        WHERE block_name IS NOT NULL AND primary_type IS NOT NULL GROUP BY ALL""",
    )
    exact_counts = {(block, primary_type): count for block, primary_type, count in rows}
    total = sum(exact_counts.values())
    estimates = {
        row[:2]: row[2:] for row in approx_heavy_blocks(spark, data_dir).collect()
    }
    assert {key for key in exact_counts if exact_counts[key] >= total / 2000} <= set(
        estimates
    )
    for key, metrics in estimates.items():
        assert exact_counts[key] >= total / 4000
        assert metrics == (pytest.approx(exact_counts[key], abs=total / 4000), total)

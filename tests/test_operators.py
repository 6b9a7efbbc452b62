"""Test generic operators against brute force, using inputs that force distributed code paths."""

import math
import random
import statistics
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count_distinct,
    desc,
    spark_partition_id,
    xxhash64,
)

from beatbook.operators.cap import cap_rows_per_source
from beatbook.operators.close_pairs import Bands, count_close_pairs
from beatbook.operators.components import connected_components
from beatbook.operators.forest import trace_roots
from beatbook.operators.heavy_hitters import find_heavy_hitters
from beatbook.operators.latest_nearby import with_latest_nearby_event
from beatbook.operators.medians import exact_medians
from beatbook.operators.polygons import with_containing_polygon
from beatbook.operators.ranking import rank_all
from beatbook.operators.running import (
    integer_range_buckets,
    running,
    with_hot_key_range_buckets,
    with_range_buckets,
)
from beatbook.operators.skew import (
    BROADCAST_BYTES,
    TASK_ROWS,
    HotKeys,
    find_hot_keys,
    join_lookup,
    salted_join,
    sample_rows,
)
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.made_up import make_df
from tests.plans import plan_of


def _make_skewed_df(spark, num_rows: int):
    return spark.range(num_rows).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 1000, 1)) AS key"
    )


def test_only_keys_exceeding_task_row_limit_are_hot(spark, configure):
    df = _make_skewed_df(spark, 300_000)
    assert not find_hot_keys(sample_rows(df), ["key"])
    configure({TASK_ROWS: "50000"})
    hot_df, cold_df = find_hot_keys(sample_rows(df), ["key"]).split(df)
    assert_rows_equal(hot_df.groupBy("key").count(), [(0, 100_200)])
    assert cold_df.count() == 199_800
    assert not find_hot_keys(sample_rows(df), ["id"])


def test_query_plan_stays_small_with_many_hot_keys(spark):
    hashes = spark.range(10_000).select(xxhash64("id")).toArrow()[0]
    hot_keys = HotKeys(["id"], pa.table({"_hash": hashes, "_tasks": [4] * 10_000}))
    hot_df, _ = hot_keys.split(spark.range(20_000))
    assert "INSET" not in plan_of(hot_df) and len(plan_of(hot_df)) < 2000
    assert hot_df.count() == 10_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", ["0", "100"])
def test_lookup_join_matches_plain_join(spark, strained, configure, how, limit):
    configure({BROADCAST_BYTES: limit})
    df = _make_skewed_df(spark, 3000)
    lookup = make_df(
        spark, "key bigint, name string", [(0, "a"), (0, "b"), (2, "c"), (None, "d")]
    )
    assert_rows_equal(
        join_lookup(df, lookup, ["key"], how),
        to_sorted_rows(df.join(lookup, ["key"], how)),
    )


def test_salted_join_balances_partitions(spark, strained, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    joined = salted_join(
        _make_skewed_df(spark, 30_000), spark.range(1000).toDF("key"), ["key"]
    )
    sizes = [
        row["count"] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(sizes) < 1.5 * sum(sizes) / 8


def test_salted_join_distributes_duplicate_rows_across_partitions(
    spark, strained, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    duplicates = spark.range(0, 6400, numPartitions=64).selectExpr("id div 6400 AS key")
    joined = salted_join(duplicates, spark.range(1000).toDF("key"), ["key"])
    sizes = [
        row["count"] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 6400 and max(sizes) < 6400 / 3


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("only_hot", [False, True])
def test_running_aggregates_match_sequential_scan(
    spark, strained, descending, only_hot
):
    rng = random.Random(1)
    positions = {
        rng.randrange(-(2**bits), 2**bits)
        for bits in (8, 16, 30, 62)
        for _ in range(200)
    }
    rows = [
        (
            rng.choice(["hot", f"cold {pos % 50}"]),
            pos,
            rng.choice([None, None, pos % 9]),
        )
        for pos in positions
    ]
    expected, totals, last_values = [], Counter(), {}
    for key, pos, value in sorted(rows, key=lambda row: row[1], reverse=descending):
        expected.append((pos, totals[key], last_values.get(key)))
        if value is not None:
            totals[key] += value
            last_values[key] = value

    df = make_df(spark, "key string, place bigint, value int", rows)
    buckets = integer_range_buckets("place")
    bucketed_df, bucket_cols = (
        with_hot_key_range_buckets(df, df, ["key"], buckets)
        if only_hot
        else with_range_buckets(df, buckets)
    )
    assert len(bucket_cols) == 2
    result = running(
        bucketed_df,
        ["key"],
        bucket_cols,
        ["place"],
        totals={"total": "value"},
        previous={"last": "value"},
        descending=descending,
    )
    assert_rows_equal(result.select("place", "total", "last"), expected)


def test_global_ranking_matches_local_sort(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    rng = random.Random(6)
    rows = [(rng.choice([1, rng.randrange(50)]), f"name {i}") for i in range(2000)]
    expected, running_total = [], 0
    for rank, (size, name) in enumerate(
        sorted(rows, key=lambda row: (-row[0], row[1])), 1
    ):
        expected.append((size, name, rank, running_total))
        running_total += size
    df = make_df(spark, "size bigint, name string", rows)
    assert_rows_equal(rank_all(df, [desc("size"), "name"], totals=["size"]), expected)


@pytest.mark.parametrize("max_sorted", [0, 10_000])
def test_exact_medians_match_statistics_median(spark, max_sorted):
    rng = random.Random(5)
    groups = {size: [rng.uniform(-1, 1) for _ in range(size)] for size in range(1, 7)}
    groups[7] = [
        36.2 + rng.randrange(-50, 50) * 1e-15 * 10 ** rng.randrange(12)
        for _ in range(999)
    ]
    groups[8] = [0.0, -0.0, 1.0, 1.0]
    for edge in range(9, 200):
        groups[edge] = [
            math.nextafter(edge * 1e-4, toward) for toward in (0, edge * 1e-4, 1, 1)
        ]
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = make_df(spark, "key int, value double", rows)
    medians = exact_medians(df, ["key"], max_sorted=max_sorted)
    assert to_sorted_rows(medians) == to_sorted_rows(
        make_df(
            spark,
            "key int, median double, values bigint",
            [
                (key, statistics.median(values), len(values))
                for key, values in groups.items()
            ],
        )
    )


def test_row_limit_applies_per_source(spark):
    df = spark.range(330_000).selectExpr(
        "id * 3 AS row_no", "bigint(id % 33 = 0) AS source_id"
    )
    capped_by_source = cap_rows_per_source(df).groupBy("source_id", "source_rows")
    summary = capped_by_source.agg(
        count_distinct("place"), F.max("place"), F.max("row_no")
    )
    assert_rows_equal(
        summary,
        [
            (0, 320_000, 300_000, 300_000, 3 * 309_374),
            (1, 10_000, 10_000, 10_000, 3 * 329_967),
        ],
    )


@pytest.mark.parametrize("in_memory_edges", [0, 60, 10_000])
def test_connected_components_of_chains_stars_and_cycles(spark, in_memory_edges):
    nodes = random.Random(2).sample(range(-(10**12), 10**12), 260)
    chain = nodes[:150]
    star = nodes[150:250]
    cycle = nodes[250:258]
    pair = nodes[258:]
    edges = [
        *zip(chain, chain[1:]),
        *zip(cycle, cycle[1:] + cycle),
        *((star[0], n) for n in star),
    ]
    edges += [tuple(pair), tuple(reversed(pair))]
    components = connected_components(
        make_df(spark, "a bigint, b bigint", edges), in_memory_edges
    )
    groups = components.groupBy("component").agg(collect_list("node")).collect()
    assert sorted(sorted(members) for _, members in groups) == sorted(
        map(sorted, (chain, star, cycle, pair))
    )
    assert all(component_id in members for component_id, members in groups)


def test_trace_roots_follows_chains_across_partitions(spark, strained):
    rng = random.Random(3)
    edges, expected = [], []
    for node in range(3000):
        parent = (
            None if node % 1000 == 0 else rng.choice([node - 1] * 300 + [0, node // 2])
        )
        root, hops = (node, -1) if parent is None else expected[parent][2:]
        edges.append((node, parent, rng.random()))
        expected.append((node, parent, root, hops + 1))
    forest = make_df(spark, "node bigint, parent bigint, place double", edges)
    assert_rows_equal(trace_roots(forest, locality=["place"]), expected)


def _generate_lattice_point(rng: random.Random) -> tuple[int, int]:
    """Return a random lattice point, so that ties and distances of exactly 800 feet are common.

    Points fall at the edge of the grid or around one of two corners where four tiles meet.
    """
    step = rng.choice([1, 80, 160])
    offset = rng.choice([1, 5600, 8300])
    return tuple(
        offset + step * rng.randrange(extent // step) for extent in (2000, 1500)
    )


@pytest.mark.parametrize("crowded_box", [0, 25, 10_000])
def test_close_pair_counts_match_brute_force(spark, tiny_batches, crowded_box):
    rng, bands = random.Random(4), Bands()
    points = [
        (rng.choice("aab"), *_generate_lattice_point(rng), rng.randrange(-30, 40))
        for _ in range(1800)
    ]
    points += [points[0]] * 200 + [
        ("a", 900, rng.randrange(1, 900), 3) for _ in range(100)
    ]
    expected = Counter()
    for (kind, x, y, day), (other_kind, other_x, other_y, other_day) in combinations(
        points, 2
    ):
        distance_bands = [
            f for f in bands.feet if (x - other_x) ** 2 + (y - other_y) ** 2 <= f * f
        ]
        time_bands = [d for d in bands.days if abs(day - other_day) <= d]
        if kind == other_kind and distance_bands and time_bands:
            expected[kind, distance_bands[0], time_bands[0]] += 1

    df = make_df(spark, "kind string, x bigint, y bigint, day int", points)
    pair_counts = count_close_pairs(df, bands, crowded_box, group_points=60)
    assert_rows_equal(pair_counts, [(*band, count) for band, count in expected.items()])


@pytest.mark.parametrize("moments", [3, 60, 3000])
def test_latest_nearby_event_matches_brute_force(spark, tiny_batches, moments):
    rng = random.Random(moments)
    events = [
        (
            row_no,
            rng.choice("aab"),
            *_generate_lattice_point(rng),
            10 * rng.randrange(moments) - 100,
        )
        for row_no in rng.sample(range(5000), 2100)
    ]
    expected = []
    for row_no, kind, x, y, time in events:
        candidates = [
            (time - other_time, other_row_no)
            for other_row_no, other_kind, other_x, other_y, other_time in events
            if other_kind == kind
            and 0 < time - other_time <= 250
            and (x - other_x) ** 2 + (y - other_y) ** 2 <= 800**2
        ]
        expected.append((row_no, min(candidates, default=(None, None))[1]))

    df = make_df(
        spark, "row_no bigint, kind string, x bigint, y bigint, time bigint", events
    )
    result = with_latest_nearby_event(df, feet=800, seconds=250)
    assert_rows_equal(result.select("row_no", "parent_row_no"), expected)


def test_point_in_polygon_handles_holes_islands_and_overlaps(spark):
    exterior = "(0 0, 9 0, 9 9, 0 9, 0 0)"
    hole = "(2 2, 6 2, 6 6, 2 6, 2 2)"
    polygons = [
        (5, f"MULTIPOLYGON (({exterior}, {hole}), ((3 3, 5 3, 4 5)))"),
        (2, "multipolygon(((8 8,1.2e1 8,12 12,10 9,8 12,8 8)))"),
        (1, "MULTIPOLYGON (((0 0, 9 0, 9 nine, 0 0)))"),
        (0, None),
    ]
    expected = [
        (1.0, 1.0, 5),
        (1.0, 2.0, 5),
        (2.5, 4.0, None),
        (4.0, 4.0, 5),
        (8.5, 8.5, 2),
        (10.0, 11.0, None),
        (11.0, 9.0, 2),
        (-1.0, 4.0, None),
        (170.0, -80.0, None),
    ]
    points = make_df(spark, "longitude double, latitude double", expected)
    duplicated_polygons = make_df(spark, "label int, geometry string", polygons * 2)
    assert_rows_equal(
        with_containing_polygon(points, duplicated_polygons, "area"), expected
    )


def test_heavy_hitters_satisfy_error_bounds(spark):
    df = spark.range(0, 200_000, numPartitions=3).selectExpr(
        "string(int(pow(100000, pmod(hash(id), 100000) / 100000))) AS key"
    )
    exact_counts = dict(df.groupBy("key").count().collect())
    heavy_hitters = find_heavy_hitters(df, ["key"], one_in=100).collect()
    assert {key for key in exact_counts if exact_counts[key] >= 2000} <= {
        row.key for row in heavy_hitters
    }
    for key, estimate, total in heavy_hitters:
        assert total == 200_000
        assert 1500 <= estimate <= exact_counts[key] < estimate + 500

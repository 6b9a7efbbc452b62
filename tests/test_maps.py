"""Test spatial jobs on synthetic ties, nulls and boundary cases against hand-computed results."""

import math

from beatbook.plans.spatial import hotspots, maps, points
from tests.compare import assert_rows_equal
from tests.made_up import named


def at(*positions: tuple[int, int]) -> list[dict]:
    return named("x_coordinate y_coordinate", *((str(x), str(y)) for x, y in positions))


def ring(low: int, high: int) -> str:
    return f"({low} {low}, {high} {low}, {high} {high}, {low} {high}, {low} {low})"


def test_antimeridian_maps_to_edge_tiles(run_job):
    valid_rows = [("0", "180", "TRUE"), ("0", "180", "Y"), ("0", "-180", None)]
    incidents = named(
        "latitude longitude arrest",
        *valid_rows,
        ("85.01", "0", None),
        (" 1", "1", None),
    )
    zooms = range(10, 17)
    assert_rows_equal(
        run_job(maps.map_tile_counts, incidents),
        [(zoom, 2**zoom - 1, 2**zoom // 2, 2, 1) for zoom in zooms]
        + [(zoom, 0, 2**zoom // 2, 1, 0) for zoom in zooms],
    )


def test_density_kernel_excludes_nodes_at_exact_bandwidth(run_job):
    peak = 2 * 3 / (math.pi * 1000**2) * 27_878_400
    sides = [(500, 1000), (1500, 1000), (1000, 500), (1000, 1500)]
    corners = [(x, y) for x in (500, 1500) for y in (500, 1500)]
    assert_rows_equal(
        run_job(maps.density_surface, at((1000, 1000), (1000, 1000), (0, 1000))),
        [
            (1000, 1000, 2, peak),
            *((*node, 2, peak * 9 / 16) for node in sides),
            *((*node, 2, peak / 4) for node in corners),
        ],
    )


def test_hotspot_scores_include_diagonal_neighbors(run_job):
    incidents = at((999, 999), (1000, 1000), *[(3000, 1000)] * 4)
    z_score = math.sqrt(2)
    assert_rows_equal(
        run_job(hotspots.grid_hotspot_scores, incidents),
        [
            (0, 0, 1, 2, 2, -z_score),
            (1, 1, 1, 2, 2, -z_score),
            (3, 1, 4, 1, 4, z_score),
        ],
    )


def test_hotspot_scores_are_null_for_uniform_counts(run_job):
    assert_rows_equal(
        run_job(hotspots.grid_hotspot_scores, at((1, 1), (5000, 1))),
        [(0, 0, 1, 1, 1, None), (5, 0, 1, 1, 1, None)],
    )


def test_adjacent_cells_at_exactly_twice_the_mean_form_regions(run_job):
    connected_cells = [(1, 2), (2, 1), (3, 2)]
    cold_cells = [(4, y) for y in range(1, 9)]
    cells = [*connected_cells, (5, 2)] * 4 + cold_cells
    assert_rows_equal(
        run_job(
            hotspots.hotspot_regions, at(*((1000 * x, 1000 * y) for x, y in cells))
        ),
        [*((*cell, 4, 1, 2, 3, 12) for cell in connected_cells), (5, 2, 4, 5, 2, 1, 4)],
    )


def test_imputation_uses_per_coordinate_median(run_job):
    donors = [("a", "1", "40"), ("a", "2", "10"), ("A", "4", "20"), ("a", "9", "30")]
    rows_to_impute = [(" a ", "50", None), ("", "90.1", "1"), ("b", None, None)]
    incidents = named(
        "block latitude longitude", *rows_to_impute, *donors, ("", "1", "1")
    )
    assert_rows_equal(
        run_job(points.impute_missing_points, incidents),
        [(1, 4, 3.0, 25.0), (2, 0, None, None), (3, 0, None, None)],
    )


def test_area_lookup_excludes_holes_and_resolves_overlaps_to_lowest_number(run_job):
    areas = named(
        "area_numba the_geom",
        *[("2", f"MULTIPOLYGON (({ring(0, 10)}, {ring(4, 6)}))")] * 2,
        ("01", f"MULTIPOLYGON (({ring(8, 12)}))"),
        ("junk", f"MULTIPOLYGON (({ring(0, 12)}))"),
        ("3", None),
    )
    valid_rows = [("1", "2", 2), ("5", "5", 2), ("9", "9", 2), ("11", "9", None)]
    incidents = named("latitude longitude community_area", *valid_rows, ("NaN", "1", 2))
    assert_rows_equal(
        run_job(points.locate_points_in_areas, incidents, areas),
        [
            (1, 2, 2, "agrees"),
            (2, 2, None, "outside"),
            (3, 2, 1, "differs"),
            (4, None, 1, "filled"),
        ],
    )

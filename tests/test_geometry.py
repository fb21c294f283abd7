import math
import random
from itertools import combinations, product

import pytest

from tests.support import brute_force
from tests.support.builders import event, frame, make_polygon_layer
from tests.support.comparison import assert_same_rows
from tremorlake.operators.containment import BROADCAST_EDGE_LIMIT, PolygonGrid
from tremorlake.operators.polygon_overlap import compute_overlap_ratios
from tremorlake.plans.geography.assignment import find_gap_events
from tremorlake.plans.geography.layers import polygon_overlap_shares
from tremorlake.plans.inputs import read_districts, read_regions

SHAPES = {
    "A": [(0, 0), (4, 0), (4, 4), (0, 4)],
    "B": [(3, 0), (7, 0), (7, 4), (3, 4)],
    "C": [(10, 0), (10, 4), (12, 4), (12, 2), (12, 2), (14, 2), (14, 0)],
}


def generate_star_polygons(count: int, seed: int) -> dict[str, list[tuple]]:
    """Generate concave polygons on an integer grid, with random winding order and start vertex."""
    rng = random.Random(seed)
    rays = [(1, 0), (1, 1), (0, 1), (-1, 1), (-1, 0), (-1, -1), (0, -1), (1, -1)]
    polygons = {}
    for i in range(count):
        x, y, start = rng.randint(-4, 4), rng.randint(-4, 4), rng.randrange(8)
        lengths = [rng.randint(1, 4) for _ in rays]
        points = [
            (x + dx * length, y + dy * length)
            for (dx, dy), length in zip(rays, lengths)
        ]
        polygons[f"star {i}"] = (points[start:] + points[:start])[
            :: rng.choice((1, -1))
        ]
    return polygons


def test_containment_excludes_edges_vertices_notches_and_gaps(spark):
    outside_points = [(0.0, 2.0), (0.0, 0.0), (13.0, 3.0), (13.0, 2.0), (8.0, 1.0)]
    cases = [
        (1.0, 1.0, "A", 1),
        (3.5, 1.0, "A", 2),
        (4.0, 2.0, "B", 1),
        (11.0, 2.0, "C", 1),
        *((x, y, None, 0) for x, y in outside_points),
        *((x, 1.0, None, 0) for x in (None, math.nan, math.inf, 1e300)),
    ]
    points_df = frame(spark, "lon double, lat double", cases)
    assert_same_rows(
        PolygonGrid.build(make_polygon_layer(spark, SHAPES)).tag(points_df), cases
    )


@pytest.mark.parametrize("broadcast_limit", [BROADCAST_EDGE_LIMIT, 0])
def test_containment_matches_exact_arithmetic(spark, broadcast_limit):
    polygons = generate_star_polygons(8, seed=broadcast_limit)
    points = list(product([step / 2 for step in range(-17, 18)], repeat=2))
    grid = PolygonGrid.build(make_polygon_layer(spark, polygons), broadcast_limit)
    assert grid.fits_broadcast == (broadcast_limit > 0)
    expected = [
        (*point, name)
        for point, (name, ring) in product(points, polygons.items())
        if brute_force.is_strictly_inside(ring, *point)
    ]
    assert_same_rows(
        grid.join(frame(spark, "lon double, lat double", points)), expected
    )


def run_find_gap_events(spark, points: list[tuple], polygons: dict):
    events = [event(str(n), lon=x, lat=y) for n, (x, y) in enumerate(points)]
    events_df = frame(spark, "feed_events", events).selectExpr(
        "*", "'feed' AS catalog_name"
    )
    return find_gap_events(events_df, make_polygon_layer(spark, polygons)).drop(
        "catalog_name"
    )


def test_finds_nearest_polygon_at_any_distance(spark):
    polygons = generate_star_polygons(5, seed=1) | {
        "far": [(300, 0), (302, 0), (301, 1)]
    }
    rng = random.Random(2)
    points = [
        (rng.gauss(0, sigma), rng.gauss(0, sigma))
        for sigma in (5, 50, 5000)
        for _ in range(40)
    ]
    points += [(float(x), float(y)) for ring in polygons.values() for x, y in ring]
    expected = []
    for i, point in enumerate(points):
        if not any(
            brute_force.is_strictly_inside(ring, *point) for ring in polygons.values()
        ):
            distances = {
                n: brute_force.distance_to_ring(ring, *point)
                for n, ring in polygons.items()
            }
            min_distance = min(distances.values())
            expected.append(
                (
                    str(i),
                    min(n for n in distances if distances[n] <= min_distance + 1e-9),
                    min_distance,
                )
            )
    assert_same_rows(run_find_gap_events(spark, points, polygons), expected)


def test_nearest_polygon_handles_ties_null_coordinates_and_empty_layer(spark):
    points = [(8.5, 1.0), (None, 1.0)]
    assert_same_rows(
        run_find_gap_events(spark, points, SHAPES), [("0", "B", 1.5), ("1", None, None)]
    )
    assert_same_rows(
        run_find_gap_events(spark, points, {}), [("0", None, None), ("1", None, None)]
    )


def test_overlap_ratios_for_nested_equal_crossing_and_touching_polygons(spark):
    polygons = SHAPES | {
        "D": SHAPES["C"][::-1],
        "inner": [(1, 1), (2, 1), (1, 2)],
        "notch": [(12, 2), (14, 2), (14, 4), (12, 4)],
        "tilted": [(6, 4), (7, 3), (8, 4), (7, 5)],
    }
    assert_same_rows(
        compute_overlap_ratios(make_polygon_layer(spark, polygons)),
        [("A", "B", 0.25), ("A", "inner", 1.0), ("B", "tilted", 0.25), ("C", "D", 1.0)],
    )


def test_overlap_ratios_match_brute_force_on_stored_layers(spark, data_dir):
    actual = {
        tuple(row[:3]): row[3]
        for row in polygon_overlap_shares(spark, data_dir).collect()
    }
    southwest_df = read_districts(spark, data_dir).filter(
        "ring[0].x < -68.5 AND ring[0].y < 17.4"
    )
    overlap_count = 0
    for layer_name, layer_df in (
        ("region", read_regions(spark, data_dir)),
        ("district", southwest_df),
    ):
        rings = {name: list(map(tuple, ring)) for name, ring in layer_df.collect()}
        areas = {
            name: brute_force.intersection_area(ring) for name, ring in rings.items()
        }
        for a, b in combinations(sorted(rings), 2):
            if max(rings[a]) >= min(rings[b]) and max(rings[b]) >= min(rings[a]):
                ratio = brute_force.intersection_area(rings[a], rings[b]) / min(
                    areas[a], areas[b]
                )
                assert actual.get((layer_name, a, b), 0) == pytest.approx(
                    ratio, abs=5e-4
                )
                overlap_count += ratio > 0.004
    assert overlap_count > 20

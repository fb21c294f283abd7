"""Brute-force reference implementations used to verify results."""

import math
from fractions import Fraction
from itertools import pairwise


def haversine_km(a: dict, b: dict) -> float:
    lat_a, lat_b, delta_lon = map(
        math.radians, (a["lat"], b["lat"], b["lon"] - a["lon"])
    )
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin(delta_lon / 2) ** 2
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


def seconds_between(a: dict, b: dict) -> int:
    return int((b["date_time"] - a["date_time"]).total_seconds())


def are_near(a: dict, b: dict, seconds: int, km: float) -> bool:
    return abs(seconds_between(a, b)) <= seconds and haversine_km(a, b) <= km


def filter_valid_events(events: list[dict], min_mag: float = 1) -> list[dict]:
    return [e for e in events if e["lon"] is not None and (e["mag"] or 0) >= min_mag]


def largest_first(event: dict) -> tuple:
    return -event["mag"], event["date_time"], event["id"]


def connected_groups(items: list, is_linked) -> list[list]:
    groups, unvisited = [], list(items)
    while unvisited:
        group = [unvisited.pop()]
        for member in group:
            link_mask = [is_linked(member, other) for other in unvisited]
            group += [other for other, linked in zip(unvisited, link_mask) if linked]
            unvisited = [
                other for other, linked in zip(unvisited, link_mask) if not linked
            ]
        groups.append(group)
    return groups


def ring_edges(points: list[tuple]) -> list[tuple]:
    return list(pairwise([*points, points[0]]))


def is_strictly_inside(points: list[tuple], x: float, y: float) -> bool:
    """Run a winding-number point-in-polygon test in exact arithmetic, excluding the boundary."""
    x, y, winding = Fraction(x), Fraction(y), 0
    for (x0, y0), (x1, y1) in ring_edges(
        [tuple(map(Fraction, point)) for point in points]
    ):
        cross = (x1 - x0) * (y - y0) - (y1 - y0) * (x - x0)
        if cross == 0 and (x - x0) * (x - x1) + (y - y0) * (y - y1) <= 0:
            return False
        winding += (y0 <= y < y1 and cross > 0) - (y1 <= y < y0 and cross < 0)
    return winding != 0


def distance_to_ring(points: list[tuple], x: float, y: float) -> float:
    def distance_to_edge(start: complex, end: complex) -> float:
        projection = min(1, max(0, ((complex(x, y) - start) / (end - start)).real))
        return abs(complex(x, y) - start - projection * (end - start))

    return min(
        distance_to_edge(complex(*a), complex(*b))
        for a, b in ring_edges(points)
        if a != b
    )


def intersection_area(*rings: list[tuple], num_scanlines: int = 1500) -> float:
    """Approximate the intersection area of the rings by integrating over horizontal scanlines."""
    min_y = max(min(y for _, y in ring) for ring in rings)
    step = (min(max(y for _, y in ring) for ring in rings) - min_y) / num_scanlines
    area = 0.0
    for y in (
        min_y + (i + 0.5) * step for i in range(num_scanlines if step > 0 else 0)
    ):
        spans = [(-math.inf, math.inf)]
        for ring in rings:
            crossings = sorted(
                x0 + (y - y0) / (y1 - y0) * (x1 - x0)
                for (x0, y0), (x1, y1) in ring_edges(ring)
                if (y0 > y) != (y1 > y)
            )
            ring_spans = list(zip(crossings[::2], crossings[1::2]))
            spans = [(max(a, c), min(b, d)) for a, b in spans for c, d in ring_spans]
        area += step * sum(max(0, end - start) for start, end in spans)
    return area

"""Planar geometry on plain columns, with x as longitude and y as latitude.

A *ring* is a closed ``array<struct<x, y>>``; *edges* are an ``array<struct<x0, y0, x1, y1>>``.
Arguments that are strings name columns.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    col,
    expr,
    lit,
    printf,
    size,
    struct,
    transform,
    when,
)

from tremorlake.functions.text import matches


def point(lon: str = "lon", lat: str = "lat") -> Column:
    return struct(col(lon).alias("x"), col(lat).alias("y"))


def _parse_points(listed: Column, pattern: str) -> Column:
    """The points whose two numbers are the groups of ``pattern``; a bad number becomes null."""
    x, y = (
        matches(listed, pattern, group).try_cast("array<double>") for group in (1, 2)
    )
    return arrays_zip(x, y).cast("array<struct<x: double, y: double>>")


def rings_from_wkt(wkt: Column) -> Column:
    """The outer rings of a ``POLYGON`` or ``MULTIPOLYGON`` text, spaced in any way, Z or not."""
    listed = matches(wkt, r"\(\s*+(\([^()]*+)\)")
    return transform(
        listed, lambda ring: _parse_points(ring, r"[(,]\s*+([^\s,]*+)\s*+([^\s,]*+)")
    )


def ring_from_kml(coordinates: Column) -> Column:
    """The ring in KML coordinates: ``lon,lat,altitude`` triples separated by white space."""
    return _parse_points(coordinates, r"(?=\S)([^\s,]*+),?([^\s,]*+)\S*+")


def rings_to_wkt(rings: str, always_multi: bool = False) -> Column:
    """Two-dimensional well-known text from which the same doubles are read back.

    One ring is a ``POLYGON`` unless ``always_multi`` is set, and several are a ``MULTIPOLYGON``.
    """
    pairs = "array_join(transform(ring, p -> concat_ws(' ', string(p.x), string(p.y))), ', ')"
    parts = expr(
        f"array_join(transform({rings}, ring -> '((' || {pairs} || '))'), ', ')"
    )
    is_single = (size(rings) == 1) & lit(not always_multi)
    return printf(when(is_single, "POLYGON %s").otherwise("MULTIPOLYGON (%s)"), parts)


def are_closed_rings(rings: str) -> Column:
    """Whether each ring has at least four finite points, the last being the first."""
    return expr(f"""
        true <=> forall({rings}, ring ->
            size(ring) >= 4
            AND forall(ring, p -> abs(p.x) + abs(p.y) < double('inf'))
            AND try_element_at(ring, 1) = try_element_at(ring, -1))""")


def ring_edges(ring: str) -> Column:
    """The edges in the ring's own direction. A repeated point makes no edge."""
    return expr(f"""
        filter(
            transform(
                slice({ring}, 2, size({ring})),
                (p, i) -> struct({ring}[i].x AS x0, {ring}[i].y AS y0, p.x AS x1, p.y AS y1)),
            e -> e.x0 != e.x1 OR e.y0 != e.y1)""")


def orient_edges_north(edges: str) -> Column:
    """Edges turned to point north, so that arithmetic on them is the same for both windings."""
    return expr(
        f"""
        transform({edges}, e ->
            if(e.y0 <= e.y1, e, struct(e.x1 AS x0, e.y1 AS y0, e.x0 AS x1, e.y0 AS y1)))"""
    )


def bounding_box(ring: str) -> dict[str, Column]:
    """The columns of a ring's bounding box."""
    return {
        "min_lon": array_min(f"{ring}.x"),
        "max_lon": array_max(f"{ring}.x"),
        "min_lat": array_min(f"{ring}.y"),
        "max_lat": array_max(f"{ring}.y"),
    }


def area_and_centroid(edges: str) -> Column:
    """``struct<signed_area, lon, lat>`` by the shoelace formula; anticlockwise is positive.

    Coordinates are taken relative to the first point, or a small polygon far from the origin
    would lose most of its digits.
    """
    x = f"get({edges}, 0).x0"
    y = f"get({edges}, 0).y0"
    cross = f"((e.x0 - {x}) * (e.y1 - {y}) - (e.x1 - {x}) * (e.y0 - {y}))"
    return expr(f"""
        aggregate(
            {edges},
            struct(0D AS twice_area, 0D AS x, 0D AS y),
            (s, e) -> struct(
                s.twice_area + {cross} AS twice_area,
                s.x + {cross} * (e.x0 - {x} + (e.x1 - {x})) AS x,
                s.y + {cross} * (e.y0 - {y} + (e.y1 - {y})) AS y),
            s -> struct(
                s.twice_area / 2 AS signed_area,
                {x} + try_divide(s.x, 3 * s.twice_area) AS lon,
                {y} + try_divide(s.y, 3 * s.twice_area) AS lat))""")


def strictly_inside_sql(edges: str, x: str, y: str) -> str:
    """SQL that tells whether a point is inside :func:`rising` edges and on none of them.

    It counts the edges that a ray going east crosses (Hormann and Agathos, 2001), so edges wholly
    north, south or west of the point may be left out.
    """
    side = f"(e.x1 - e.x0) * ({y} - e.y0) - (e.y1 - e.y0) * ({x} - e.x0)"
    crossed = f"e.y0 <= {y} AND {y} < e.y1 AND {side} > 0"
    touched = (
        f"e.y0 <= {y} AND {y} <= e.y1 AND {side} = 0 "
        f"AND least(e.x0, e.x1) <= {x} AND {x} <= greatest(e.x0, e.x1)"
    )
    return (
        f"(aggregate({edges}, false, (odd, e) -> odd != ({crossed})) "
        f"AND NOT exists({edges}, e -> {touched}))"
    )


def distance_to_edge(x: str, y: str) -> Column:
    """The distance from a point to the edge in the columns ``x0, y0, x1, y1``."""
    dx = "(x1 - x0)"
    dy = "(y1 - y0)"
    px = f"({x} - x0)"
    py = f"({y} - y0)"
    along = f"try_divide({px} * {dx} + {py} * {dy}, {dx} * {dx} + {dy} * {dy})"
    clamped = f"least(1D, greatest(0D, {along}))"
    return expr(f"hypot({px} - {clamped} * {dx}, {py} - {clamped} * {dy})")

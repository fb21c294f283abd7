"""Exact intersection areas between the polygons of a layer, without clipping.

On a vertical line, the length inside two polygons is ``-1/2 * sum(s * t * |y - z|)`` over the edges
crossing it at heights ``y`` and ``z``, where ``s`` and ``t`` are +1 for a lower edge and -1 for an
upper one. Integrating along x turns the area into a sum over edge pairs, computed with a join and
an aggregation. Shared edges and touching corners need no special cases.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline

from tremorlake.operators.execution import ensure_parallelism
from tremorlake.operators.polygons import with_area_and_centroid
from tremorlake.storage.scratch import materialize

# Adjacent polygons can overlap by a sliver because their coordinates are rounded.
MIN_OVERLAP_RATIO = 1e-5


def compute_overlap_ratios(
    layer: DataFrame, min_ratio: float = MIN_OVERLAP_RATIO
) -> DataFrame:
    """Return overlapping polygon pairs with their intersection area divided by the smaller area."""
    polygons = materialize(
        with_area_and_centroid(ensure_parallelism(layer)).drop("ring")
    )
    cell_size, strip_width = polygons.selectExpr(
        "coalesce(sqrt(avg(pow(max_lon - min_lon, 2) + pow(max_lat - min_lat, 2))), 1)",
        "coalesce(8 * try_divide(sum(max_lon - min_lon), sum(size(edges))), 1)",
    ).first()
    edges = _explode_edges_by_strip(polygons, strip_width)
    west = "greatest(e.west, f.west)"
    east = "least(e.east, f.east)"
    # To avoid duplicates, join two edges only in the strip where their shared x range begins.
    join_condition = f"""
        f.name = second_name AND f.strip = e.strip
        AND {west} < {east} AND e.strip = floor({west} / {strip_width}D)"""

    def vertical_gap_sql(x: str) -> str:
        return f"e.y + ({x} - e.west) * e.slope - (f.y + ({x} - f.west) * f.slope)"

    # Mean absolute gap over the shared x range. The second branch handles edges that cross.
    mean_gap = "if(a * b >= 0, abs(a + b), (a * a + b * b) / abs(a - b)) / 2"
    return (
        _find_bbox_overlaps(polygons, cell_size)
        .join(edges.alias("e"), expr("e.name = first_name"))
        .join(edges.alias("f"), expr(join_condition))
        .selectExpr(
            "first_name",
            "second_name",
            f"-e.side * f.side * ({east} - {west}) / (2 * smaller_area) AS factor",
            f"{vertical_gap_sql(west)} AS a",
            f"{vertical_gap_sql(east)} AS b",
        )
        .groupBy("first_name", "second_name")
        .agg(expr(f"least(1D, sum(factor * {mean_gap})) AS overlap_share"))
        .filter(col("overlap_share") > min_ratio)
    )


def _find_bbox_overlaps(polygons: DataFrame, cell_size: float) -> DataFrame:
    """Find polygon pairs with overlapping bounding boxes using a grid self-join.

    To avoid duplicates, a pair is kept only in the cell containing the south-west corner of the
    boxes' intersection.
    """
    bbox_cells = (
        polygons.filter("signed_area != 0")
        .selectExpr(
            "*",
            f"explode(sequence(floor(min_lon / {cell_size}D), floor(max_lon / {cell_size}D))) x",
        )
        .selectExpr(
            "*",
            f"explode(sequence(floor(min_lat / {cell_size}D), floor(max_lat / {cell_size}D))) y",
        )
    )
    join_condition = f"""
        p.x = q.x AND p.y = q.y AND p.name < q.name
        AND p.min_lon < q.max_lon AND q.min_lon < p.max_lon
        AND p.min_lat < q.max_lat AND q.min_lat < p.max_lat
        AND p.x = floor(greatest(p.min_lon, q.min_lon) / {cell_size}D)
        AND p.y = floor(greatest(p.min_lat, q.min_lat) / {cell_size}D)"""
    return (
        bbox_cells.alias("p")
        .join(bbox_cells.alias("q"), expr(join_condition))
        .selectExpr(
            "p.name AS first_name",
            "q.name AS second_name",
            "least(abs(p.signed_area), abs(q.signed_area)) AS smaller_area",
        )
    )


def _explode_edges_by_strip(polygons: DataFrame, strip_width: float) -> DataFrame:
    """Return one row per non-vertical edge and north-south strip that it intersects."""
    return (
        polygons.select("name", "signed_area", inline("edges"))
        .filter("x0 != x1")
        .selectExpr(
            "name",
            "least(x0, x1) AS west",
            "greatest(x0, x1) AS east",
            "if(x0 < x1, y0, y1) AS y",
            "(y1 - y0) / (x1 - x0) AS slope",
            "sign(x1 - x0) * sign(signed_area) AS side",
        )
        .selectExpr(
            "*",
            f"explode(sequence(floor(west / {strip_width}D), floor(east / {strip_width}D))) strip",
        )
    )

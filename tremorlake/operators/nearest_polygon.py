"""Nearest-polygon search using a tile pyramid of edge bounding boxes.

Edges are grouped into successively finer tiles. At each level, a point prunes the tiles whose
bounding box is farther away than a known vertex, then equi-joins to the remaining tiles' children.
Each point is thus compared with only a few tiles per level and finally a few edges, even if it lies
far outside the layer's extent.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
)

from tremorlake.functions.planar import distance_to_edge, ring_edges
from tremorlake.storage.scratch import materialize

# Distances, in degrees, that differ by less than this are treated as equal.
TOLERANCE = 1e-9

# Number of child tiles along each axis.
_BRANCHING_FACTOR = 4
_TILE_KEY = ["_column", "_row"]


def find_nearest_polygon(points: DataFrame, layer: DataFrame) -> DataFrame:
    """Return the ``name`` of the polygon with the nearest edge and the ``distance`` to that edge.

    The result has one row per distinct finite ``lon`` and ``lat``, unless the layer is empty. Ties
    are broken by the smallest name.
    """
    edges, num_levels = _assign_leaf_tiles(
        layer.select("name", inline(ring_edges("ring")))
    )
    tile_bounds = materialize(_build_tile_bounds(edges, num_levels))
    point_window = Window.partitionBy("lon", "lat")
    bbox_distance = expr(
        "hypot(greatest(0, west - lon, lon - east), greatest(0, south - lat, lat - north))"
    )
    vertex_distance = expr("hypot(lon - vertex.x0, lat - vertex.y0) * (1 + 1e-12)")
    candidates = (
        points.select("lon", "lat")
        .distinct()
        .withColumns(dict.fromkeys(_TILE_KEY, lit(0)))
    )
    for level in reversed(range(num_levels)):
        for axis in _TILE_KEY:
            first_child = col(axis) * _BRANCHING_FACTOR
            children = sequence(first_child, first_child + _BRANCHING_FACTOR - 1)
            candidates = candidates.withColumn(axis, explode(children))
        candidates = (
            candidates.join(tile_bounds.filter(col("level") == level), _TILE_KEY)
            .withColumn("at_most", F.min(vertex_distance).over(point_window))
            .filter(bbox_distance <= col("at_most") + 2 * TOLERANCE)
            .select("lon", "lat", *_TILE_KEY)
        )
    return (
        candidates.join(edges, _TILE_KEY)
        .withColumn("distance", distance_to_edge("lon", "lat"))
        .withColumn("least", F.min("distance").over(point_window))
        .filter(col("distance") <= col("least") + TOLERANCE)
        .groupBy("lon", "lat")
        .agg(
            F.min("name").alias("name"),
            expr(f"if(min(distance) < {TOLERANCE}D, 0D, min(distance)) AS distance"),
        )
    )


def _assign_leaf_tiles(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return the edges with the leaf tile of their start vertex, and the number of levels.

    The grid is sized to have roughly as many leaf tiles as there are edges.
    """
    edge_count, west, south, extent = edges.selectExpr(
        "greatest(count(*), 2)",
        "coalesce(min(x0), 0)",
        "coalesce(min(y0), 0)",
        "greatest(max(x0) - min(x0), max(y0) - min(y0), 1e-9)",
    ).first()
    num_levels = math.ceil(math.log(edge_count, _BRANCHING_FACTOR**2))
    tile_size = 1.001 * extent / _BRANCHING_FACTOR**num_levels
    tile_coords = floor((col("x0") - west) / tile_size), floor(
        (col("y0") - south) / tile_size
    )
    return materialize(edges.withColumns(dict(zip(_TILE_KEY, tile_coords)))), num_levels


def _build_tile_bounds(edges: DataFrame, num_levels: int) -> DataFrame:
    """Compute the bounding box of each tile's unclipped edges, plus one representative vertex.

    The result covers all levels, with level 0 being the finest.
    """
    tile_coords = (
        expr(f"{axis} div bigint(pow({_BRANCHING_FACTOR}, level)) AS {axis}")
        for axis in _TILE_KEY
    )
    return (
        edges.withColumn("level", explode(lit(list(range(num_levels)))))
        .groupBy("level", *tile_coords)
        .agg(
            F.min(least("x0", "x1")).alias("west"),
            F.max(greatest("x0", "x1")).alias("east"),
            F.min(least("y0", "y1")).alias("south"),
            F.max(greatest("y0", "y1")).alias("north"),
            F.min(struct("x0", "y0")).alias("vertex"),
        )
    )

"""Point-in-polygon join using a grid index.

Polygons are indexed once on a square grid. Each point is equi-joined to its cell and tested only
against the edges relevant to that cell; cells entirely inside a polygon need no test. The index has
one row per cell, so the join does not fan out and needs no aggregation afterwards.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    broadcast,
    col,
    collect_list,
    explode_outer,
    expr,
    size,
)

from tremorlake.functions.planar import orient_edges_north, strictly_inside_sql
from tremorlake.operators.execution import ensure_parallelism
from tremorlake.operators.polygons import with_edges_and_bbox
from tremorlake.storage.scratch import materialize

# Broadcast a grid if its worst-case edge count is within this limit (48 bytes per edge).
BROADCAST_EDGE_LIMIT = 2_000_000
# Small layers get more cells than edges, so that most points skip the containment test.
_MIN_CELLS = 8_000
_REPARTITION_EDGE_THRESHOLD = 10_000
_MIN_CELL_SIZE = 2.0**-30


@dataclass(frozen=True)
class PolygonGrid:
    """Grid index over a polygon layer, for tagging points that have ``lon`` and ``lat``."""

    cells: DataFrame
    cell_size: float
    fits_broadcast: bool

    @classmethod
    def build(
        cls, layer: DataFrame, broadcast_limit: int = BROADCAST_EDGE_LIMIT
    ) -> PolygonGrid:
        """Index a layer, choosing a cell size that gives roughly as many cells as edges."""
        stats = (
            with_edges_and_bbox(layer)
            .selectExpr(
                "sum(size(edges)) AS edges",
                "sum((max_lon - min_lon) * (max_lat - min_lat)) AS area",
                "sum(max_lon - min_lon + max_lat - min_lat) AS span",
                "max(max_lon - min_lon) AS widest",
                "sum(aggregate(edges, 0D, (total, e) -> total + abs(e.y1 - e.y0))) AS climb",
            )
            .fillna(0)
            .first()
        )
        edge_count = stats.edges
        target_cells = max(stats.edges, _MIN_CELLS)
        ideal_size = max(
            math.sqrt(stats.area / target_cells),
            stats.span / target_cells,
            _MIN_CELL_SIZE,
        )
        # A power of two avoids rounding errors when computing cell indices and boundaries.
        cell_size = 2.0 ** math.ceil(math.log2(ideal_size))
        # Worst case: an edge is stored in every grid column of its polygon, in each row it spans.
        max_edges = (stats.widest / cell_size + 2) * (
            stats.climb / cell_size + 2 * edge_count
        )
        source = (
            ensure_parallelism(layer)
            if edge_count >= _REPARTITION_EDGE_THRESHOLD
            else layer
        )
        grid = cls(
            _build_cell_index(source, cell_size),
            cell_size,
            max_edges <= broadcast_limit,
        )
        return grid if grid.fits_broadcast else grid.materialized()

    def materialized(self) -> PolygonGrid:
        """Return a copy with its cells materialized, e.g. for reuse across streaming batches."""
        return replace(self, cells=materialize(self.cells))

    def with_matches(self, points: DataFrame) -> DataFrame:
        """Add ``matches``, the names of all polygons that strictly contain the point.

        A grid that may be too large to broadcast is already materialized. If it is too large,
        Spark uses a shuffle join and splits the points of a skewed cell across several tasks.
        """
        cells = broadcast(self.cells) if self.fits_broadcast else self.cells
        inside_sql = strictly_inside_sql("p.edges", "lon", "lat")
        matches_sql = f"coalesce(filter(_pieces, p -> p.edges IS NULL OR {inside_sql}).name, array())"
        keyed_points = points.selectExpr(
            "*",
            f"floor(nanvl(lon, NULL) / {self.cell_size}D) AS _column",
            f"floor(nanvl(lat, NULL) / {self.cell_size}D) AS _row",
        )
        joined = keyed_points.join(cells, ["_column", "_row"], "left")
        return joined.select(
            *points.columns, array_distinct(expr(matches_sql)).alias("matches")
        )

    def join(self, points: DataFrame, name: str = "region") -> DataFrame:
        """Return one row for each pair of point and containing polygon."""
        return (
            self.with_matches(points)
            # A plain explode would add a filter that runs the containment test a second time.
            .select(*points.columns, explode_outer("matches").alias(name)).filter(
                col(name).isNotNull()
            )
        )

    def tag(self, points: DataFrame) -> DataFrame:
        """Set ``region`` to the first match in sort order, or null, and add ``match_count``."""
        tags = {"region": array_min("matches"), "match_count": size("matches")}
        return self.with_matches(points).withColumns(tags).drop("matches")


def _build_cell_index(layer: DataFrame, cell_size: float) -> DataFrame:
    """Build one row per cell, with ``_pieces`` listing polygon names and any edges to test."""
    size_sql = f"{cell_size}D"
    centre_inside_sql = strictly_inside_sql(
        "edges", f"(_column + 0.5D) * {size_sql}", f"(_row + 0.5D) * {size_sql}"
    )
    return (
        with_edges_and_bbox(layer)
        .withColumn("edges", orient_edges_north("edges"))
        .selectExpr(
            "name",
            "edges",
            f"explode(sequence(floor(min_lat / {size_sql}), floor(max_lat / {size_sql}))) AS _row",
        )
        .withColumn(
            "edges",
            expr(
                f"filter(edges, e -> e.y1 >= _row * {size_sql} AND e.y0 < (_row + 1) * {size_sql})"
            ),
        )
        .selectExpr(
            "*",
            f"""explode(sequence(
                floor(least(array_min(edges.x0), array_min(edges.x1)) / {size_sql}),
                floor(greatest(array_max(edges.x0), array_max(edges.x1)) / {size_sql}))) AS _column""",
        )
        .withColumn(
            "edges",
            expr(f"filter(edges, e -> greatest(e.x0, e.x1) >= _column * {size_sql})"),
        )
        .selectExpr(
            "_column",
            "_row",
            f"""CASE WHEN exists(edges, e -> least(e.x0, e.x1) < (_column + 1) * {size_sql})
                     THEN struct(name, edges)
                     WHEN {centre_inside_sql} THEN struct(name, NULL AS edges) END AS piece""",
        )
        .groupBy("_column", "_row")
        .agg(collect_list("piece").alias("_pieces"))
    )

"""Hotspot detection from epicenter density, independent of the manually defined regions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, explode, expr, lit

from tremorlake.functions.numbers import weighted_mean
from tremorlake.operators.components import connected_components
from tremorlake.plans.inputs import filter_valid_coordinates, read_report_events
from tremorlake.storage.scratch import materialize

# A cell's id is x * _CELL_X_STRIDE + y. Checking the northern neighbor and the three eastern
# neighbors visits each pair of adjacent cells exactly once.
_CELL_X_STRIDE = 2**32
_NEIGHBOUR_OFFSETS = [1, _CELL_X_STRIDE - 1, _CELL_X_STRIDE, _CELL_X_STRIDE + 1]


def find_hotspots(
    events: DataFrame, cells_per_degree: int = 32, density_factor: float = 2
) -> DataFrame:
    """Find the connected components of dense grid cells and return one row per component.

    A cell is dense if its event count is at least ``density_factor`` times the mean count of the
    non-empty cells.
    """
    cells = materialize(
        filter_valid_coordinates(events)
        .groupBy(
            expr(f"int(floor(lon * {cells_per_degree})) AS x"),
            expr(f"int(floor(lat * {cells_per_degree})) AS y"),
        )
        .agg(
            count("*").alias("events"),
            F.max("mag").alias("mag"),
            avg("lon").alias("lon"),
            avg("lat").alias("lat"),
        )
    )
    threshold = cells.agg(density_factor * avg("events")).scalar()
    dense_cells = cells.filter(col("events") >= threshold).selectExpr(
        "*", f"x * {_CELL_X_STRIDE} + y AS node"
    )
    edges = (
        dense_cells.select("node", explode(lit(_NEIGHBOUR_OFFSETS)).alias("step"))
        .selectExpr("node AS source", "node + step AS target")
        .join(dense_cells.selectExpr("node AS target"), "target", "left_semi")
    )
    return (
        dense_cells.join(connected_components(edges), "node", "left")
        .groupBy(coalesce("component", "node").alias("hotspot"))
        .agg(
            expr("min(struct(-events, x, y)).x AS peak_x"),
            expr("min(struct(-events, x, y)).y AS peak_y"),
            count("*").alias("cell_count"),
            F.sum("events").alias("event_count"),
            F.max("mag").alias("max_mag"),
            weighted_mean("lon", "events").alias("mean_lon"),
            weighted_mean("lat", "events").alias("mean_lat"),
        )
        .drop("hotspot")
    )


def hotspot_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clusters of adjacent dense grid cells over the full history."""
    return find_hotspots(read_report_events(spark, data_dir))

"""Assignment of events to hand-drawn polygons, which can have gaps and overlaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, size, sort_array

from tremorlake.operators.containment import PolygonGrid
from tremorlake.operators.execution import filter_without_pushdown
from tremorlake.operators.nearest_polygon import find_nearest_polygon
from tremorlake.operators.polygons import parse_polygon_layer, aggregate_region_geometry
from tremorlake.plans.inputs import (
    filter_valid_coordinates,
    read_all_events,
    read_districts,
    read_region_grid,
    read_regions,
    read_report_events,
)
from tremorlake.plans.reports.measures import magnitude_figures
from tremorlake.sources.tables import read_table
from tremorlake.storage.scratch import materialize
from tremorlake.storage.warehouse import Warehouse


def join_to_regions(records: DataFrame, grid: PolygonGrid) -> DataFrame:
    """Return one row for each distinct feed record and region that contains it."""
    points = records.select("record_id", "id", "lon", "lat").distinct()
    return grid.join(points).select("record_id", "region", "id", "lon", "lat")


def audit_region_assignment(records: DataFrame, grid: PolygonGrid) -> DataFrame:
    """Count the records that match one, several or no regions in each polled batch.

    ``verdict`` is the batch's most severe outcome: 'overlap', then 'unassigned', then 'clean'.
    """
    points = records.select("record_id", "batch_id", "lon", "lat").distinct()
    verdict_sql = """CASE WHEN overlap_count > 0 THEN 'overlap'
                      WHEN unassigned_count > 0 THEN 'unassigned'
                      ELSE 'clean' END"""
    return (
        grid.tag(points)
        .groupBy("batch_id")
        .agg(
            expr("count(*) AS record_count"),
            expr("count_if(match_count = 1) AS assigned_count"),
            expr("count_if(match_count > 1) AS overlap_count"),
            expr("count_if(match_count = 0) AS unassigned_count"),
        )
        .withColumn("verdict", expr(verdict_sql))
    )


def find_overlap_events(events: DataFrame, grid: PolygonGrid) -> DataFrame:
    """Return events inside multiple polygons, with the sorted names; loads assign the first."""
    matched = grid.with_matches(events.select("catalog_name", "id", "lon", "lat"))
    return (
        filter_without_pushdown(matched, size("matches") > 1)
        .withColumn("regions", sort_array("matches"))
        .drop("matches")
    )


def find_gap_events(events: DataFrame, layer: DataFrame) -> DataFrame:
    """Return events outside all polygons, with the nearest polygon and its distance in degrees."""
    tagged = PolygonGrid.build(layer).tag(
        events.select("catalog_name", "id", "lon", "lat")
    )
    unmatched = materialize(
        tagged.filter("match_count = 0").drop("region", "match_count")
    )
    return unmatched.join(
        find_nearest_polygon(filter_valid_coordinates(unmatched), layer),
        ["lon", "lat"],
        "left",
    ).selectExpr(
        "catalog_name", "id", "name AS nearest_region", "distance AS distance_deg"
    )


def stats_by_polygon(events: DataFrame, layer: DataFrame) -> DataFrame:
    """Compute magnitude statistics per polygon, counting an event in every polygon containing it."""
    points = events.select("lon", "lat", "mag", "weight", "date_time")
    stats = (
        PolygonGrid.build(layer)
        .join(points, "name")
        .groupBy("name")
        .agg(*magnitude_figures(), F.max("date_time").alias("latest_time"))
    )
    return layer.select("name").join(stats, "name", "left").fillna({"event_count": 0})


def stats_by_stored_region(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Compute geometry and magnitude statistics for each stored region, including multipart ones.

    An event counts once in each region that contains it. Events matching several regions or none
    are written to the ``ambiguous_events`` table, replacing its contents.
    """
    layer = materialize(parse_polygon_layer(warehouse.regions.read()))
    points = events.select("catalog_name", "id", "lon", "lat", "mag", "weight")
    matched = materialize(
        PolygonGrid.build(layer).with_matches(points).drop("lon", "lat")
    )
    ambiguous = matched.filter("size(matches) != 1").select(
        "catalog_name", "id", "matches"
    )
    warehouse.table("ambiguous_events").replace(ambiguous)
    events_by_region = matched.withColumn("region", explode("matches")).groupBy(
        "region"
    )
    return (
        aggregate_region_geometry(layer)
        .select("region", size("rings").alias("part_count"), "area", "lon", "lat")
        .join(events_by_region.agg(*magnitude_figures()), "region", "left")
        .fillna({"event_count": 0})
    )


def point_in_polygon_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each delivered feed record to every region that contains it."""
    records = read_table(spark, data_dir, "feed_records")
    return join_to_regions(records, read_region_grid(spark, data_dir))


def assignment_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the region assignment of every polled batch."""
    records = read_table(spark, data_dir, "feed_records")
    return audit_region_assignment(records, read_region_grid(spark, data_dir))


def events_in_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored events that match multiple regions under the current polygons."""
    return find_overlap_events(
        read_all_events(spark, data_dir), read_region_grid(spark, data_dir)
    )


def nearest_region_for_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored events outside all regions, each with its nearest region."""
    return find_gap_events(
        read_all_events(spark, data_dir), read_regions(spark, data_dir)
    )


def district_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-time magnitude statistics for each of the thousands of districts."""
    stats = stats_by_polygon(
        read_report_events(spark, data_dir), read_districts(spark, data_dir)
    )
    return stats.withColumnRenamed("name", "district")

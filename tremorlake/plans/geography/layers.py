"""Geometry metrics, overlap checks and exports for the stored polygon layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tremorlake.operators.execution import run_concurrently
from tremorlake.operators.polygon_overlap import compute_overlap_ratios
from tremorlake.operators.polygons import with_area_and_centroid
from tremorlake.plans.inputs import read_districts, read_regions
from tremorlake.storage.geojson import read_polygons, write_polygons
from tremorlake.storage.warehouse import Warehouse


def describe_polygons(layer: DataFrame) -> DataFrame:
    """Return each polygon's point count, bounding box, area in square degrees and area centroid."""
    return with_area_and_centroid(layer).selectExpr(
        "name AS polygon_name",
        "size(ring) AS point_count",
        "min_lon",
        "max_lon",
        "min_lat",
        "max_lat",
        "abs(signed_area) AS area",
        "lon",
        "lat",
    )


def export_regions(layer: DataFrame, path: str) -> DataFrame:
    """Write the polygons with their centroids as GeoJSON, and return the features read back."""
    write_polygons(
        with_area_and_centroid(layer).selectExpr("name AS Name", "lat", "lon", "ring"),
        path,
    )
    features = read_polygons(
        layer.sparkSession, path, "Name string, lat double, lon double"
    )
    return features.withColumnRenamed("Name", "region")


def _union_layers(regions_df: DataFrame, districts_df: DataFrame) -> DataFrame:
    return regions_df.select(lit("region").alias("layer_name"), "*").unionByName(
        districts_df.withColumn("layer_name", lit("district"))
    )


def polygon_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geometry metrics of all regions and districts."""
    return _union_layers(
        describe_polygons(read_regions(spark, data_dir)),
        describe_polygons(read_districts(spark, data_dir)),
    )


def polygon_overlap_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overlapping pairs of hand-drawn polygons in each layer, with their overlap ratios."""
    region_overlaps, district_overlaps = run_concurrently(
        spark,
        lambda: compute_overlap_ratios(read_regions(spark, data_dir)),
        lambda: compute_overlap_ratios(read_districts(spark, data_dir)),
    )
    return _union_layers(region_overlaps, district_overlaps)


def geojson_region_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the regions as a GeoJSON FeatureCollection and read them back as a GIS tool would."""
    return export_regions(
        read_regions(spark, data_dir), Warehouse.fresh(spark).path("regions")
    )

"""Polygon layers: DataFrames with a ``name`` and a ``ring`` for each polygon.

A multipart region has one row per part, all with the same name.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode

from tremorlake.functions.numbers import weighted_mean
from tremorlake.functions.planar import (
    area_and_centroid,
    bounding_box,
    ring_edges,
    rings_from_wkt,
)


def parse_polygon_layer(wkt_df: DataFrame, name_col: str = "region") -> DataFrame:
    """Parse a table of names and ``wkt`` strings into a polygon layer."""
    ring = explode(rings_from_wkt(col("wkt")))
    return wkt_df.select(col(name_col).alias("name"), ring.alias("ring"))


def with_edges_and_bbox(layer: DataFrame) -> DataFrame:
    """Add each polygon's ``edges`` and bounding box."""
    return layer.withColumns({"edges": ring_edges("ring"), **bounding_box("ring")})


def with_area_and_centroid(layer: DataFrame) -> DataFrame:
    """Add ``edges``, the bounding box, ``signed_area`` and the area centroid (``lon``, ``lat``)."""
    with_measures = with_edges_and_bbox(layer).withColumn(
        "_measures", area_and_centroid("edges")
    )
    return with_measures.select("*", "_measures.*").drop("_measures")


def aggregate_region_geometry(layer: DataFrame) -> DataFrame:
    """Aggregate each region's parts into ``rings``, a total ``area`` and an area-weighted centroid."""
    parts = with_area_and_centroid(layer).withColumn("area", F.abs("signed_area"))
    return parts.groupBy(col("name").alias("region")).agg(
        F.sum("area").alias("area"),
        weighted_mean("lat", "area").alias("lat"),
        weighted_mean("lon", "area").alias("lon"),
        collect_list("ring").alias("rings"),
    )

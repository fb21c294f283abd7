"""Read and write polygon layers as GeoJSON FeatureCollections for GIS tools.

Regardless of size, a layer is one collection in one file, with one feature per line. Features are
serialized in parallel and streamed to the file, so no task holds the whole layer in memory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    expr,
    from_json,
    inline,
    lit,
    ltrim,
    monotonically_increasing_id,
    struct,
    to_json,
)

from tremorlake.storage.filesystem import glob, rename
from tremorlake.storage.versions import (
    list_versions,
    find_latest_committed,
    write_version,
)

FILE_NAME = "features.json"

_GEOJSON_HEADER = '{"type":"FeatureCollection","features":['
_GEOJSON_FOOTER = "]}"


def write_polygons(polygons: DataFrame, path: str) -> str:
    """Write a new version of the layer at ``path`` and return its directory.

    Each row becomes a feature with ``ring`` as its polygon and the other columns as properties.
    """
    spark = polygons.sparkSession
    property_columns = [name for name in polygons.columns if name != "ring"]
    geometry_expr = "struct('Polygon' AS type, array(transform(ring, p -> array(p.x, p.y))) coordinates)"
    feature = struct(
        lit("Feature").alias("type"),
        struct(*property_columns).alias("properties"),
        expr(geometry_expr).alias("geometry"),
    )
    features = polygons.select(lit(1), to_json(feature, {"ignoreNullFields": "false"}))
    header_and_footer = spark.sql(
        "SELECT stack(2, 0, ?, 2, ?) AS (section, line)",
        [_GEOJSON_HEADER, _GEOJSON_FOOTER],
    )
    lines = (
        header_and_footer.union(features)
        .repartition(1)
        .sortWithinPartitions("section", "line")
        .withColumn("line_no", monotonically_increasing_id())
        .selectExpr("if(section = 1 AND line_no > 1, ',', '') || line")
    )
    version_dir = write_version(spark, lines.write.format("text"), path)
    [part_file] = glob(spark, f"{version_dir}/part-*")
    rename(spark, part_file, f"{version_dir}/{FILE_NAME}")
    return version_dir


def read_polygons(spark: SparkSession, path: str, properties_ddl: str) -> DataFrame:
    """Read the layer at ``path`` as the given property columns, ``geometry_type`` and ``ring``."""
    if (version := find_latest_committed(spark, list_versions(spark, path))) is None:
        raise FileNotFoundError(f"nothing has been written to {path}")
    schema = f"""
        properties struct<{properties_ddl}>,
        geometry struct<type: string, coordinates: array<array<array<double>>>>"""
    feature = from_json(ltrim("value", lit(",")), schema, {"mode": "FAILFAST"})
    return (
        spark.read.text(version.path)
        .filter(~col("value").isin(_GEOJSON_HEADER, _GEOJSON_FOOTER))
        .select(inline(array(feature)))
        .selectExpr(
            "properties.*",
            "geometry.type AS geometry_type",
            "transform(geometry.coordinates[0], p -> struct(p[0] AS x, p[1] AS y)) AS ring",
        )
    )

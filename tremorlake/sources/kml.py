"""Parser for hand-drawn KML maps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    from_xml,
    isnull,
    posexplode_outer,
    regexp_replace,
    size,
    transform,
    when,
)

from tremorlake.functions.planar import are_closed_rings, ring_from_kml
from tremorlake.functions.text import empty_to_null, matches, trim_whitespace

PLACEMARK_SCHEMA = "name string"
POLYGON_SCHEMA = "outerBoundaryIs struct<LinearRing: struct<coordinates: string>>"
MALFORMED = "file_malformed"

# Comments and CDATA sections may contain tags, so they are matched as a whole and skipped.
_COMMENT_OR_CDATA_PATTERN = r"<!--.*?-->|<!\[CDATA\[.*?\]\]>"
_PREFIXED_TAG_PATTERN = rf"(?s)({_COMMENT_OR_CDATA_PATTERN})|(</?)[\w.-]++:"
_TRAILING_CONTENT_PATTERN = r"</(?:[\w.-]++:)?kml\s*+>\s*+(?!<\?)\S"


def _is_well_formed(kml: Column) -> Column:
    options = {"columnNameOfCorruptRecord": "damage"}
    corrupt_record = from_xml(kml, "_xmlns string, damage string", options)["damage"]
    # The parser stops at the end of the root element, so check for trailing content separately.
    return corrupt_record.isNull() & ~regexp_replace(
        kml, f"(?s){_COMMENT_OR_CDATA_PATTERN}", ""
    ).rlike(_TRAILING_CONTENT_PATTERN)


def _extract_elements(xml: Column, tag: str) -> Column:
    """Extract all ``tag`` elements at any depth as XML fragments, in document order."""
    name_pattern = rf"{tag}(?=[\s/>])"
    content_pattern = rf"(?:[^<]++|{_COMMENT_OR_CDATA_PATTERN}|<(?!/{name_pattern}))*+</{name_pattern}\s*+>"
    elements = matches(
        xml,
        rf"(?s){_COMMENT_OR_CDATA_PATTERN}|(<{name_pattern}[^>]*+(?:(?<=/)>|>{content_pattern}))",
    )
    return array_remove(elements, "")


def parse_placemarks(files: DataFrame) -> DataFrame:
    """Parse each placemark's ``name`` and outer ``rings``, setting ``problem`` if it is invalid.

    A file that is malformed or has no placemarks yields a single row with that problem. Folders and
    ``MultiGeometry`` can nest to any depth, which a schema cannot express, so placemarks and
    polygons are extracted first and then parsed individually. ``position`` follows document order.
    """

    def parse_outer_ring(polygon: Column) -> Column:
        return ring_from_kml(polygon["outerBoundaryIs"]["LinearRing"]["coordinates"])

    unprefixed_kml = when(
        col("is_sound"), regexp_replace("kml", _PREFIXED_TAG_PATTERN, "$1$2")
    )
    placemarks = posexplode_outer(_extract_elements(unprefixed_kml, "Placemark")).alias(
        "position", "xml"
    )
    polygons = transform(
        _extract_elements(col("xml"), "Polygon"),
        lambda polygon: from_xml(polygon, POLYGON_SCHEMA),
    )
    problem = (
        when(~col("is_sound"), MALFORMED)
        .when(isnull("position"), "no_placemarks")
        .when(isnull("name"), "no_name")
        .when(size("rings") == 0, "no_polygon")
        .when(~are_closed_rings("rings"), "ring_not_closed")
    )
    return (
        files.withColumn("is_sound", _is_well_formed(col("kml")).eqNullSafe(True))
        .select("map_id", "file_path", "is_sound", placemarks)
        .withColumn(
            "name",
            empty_to_null(trim_whitespace(from_xml("xml", PLACEMARK_SCHEMA)["name"])),
        )
        .withColumn("rings", transform(polygons, parse_outer_ring))
        .select(
            "map_id", "file_path", "position", "name", "rings", problem.alias("problem")
        )
    )

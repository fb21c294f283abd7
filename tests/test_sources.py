"""Tests for the source readers. All malformed documents here are synthetic."""

import csv
import io
import json
import os
import re
from html import escape, unescape

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.builders import (
    CATALOG_HEADER,
    IN_BOTH,
    NOON,
    SQUARE_REGIONS,
    event,
    frame,
    make_kml,
    make_placemark,
)
from tests.support.comparison import assert_same_rows
from tremorlake.plans.geography.assignment import stats_by_stored_region
from tremorlake.plans.inputs import union_catalogs, filter_reportable
from tremorlake.plans.loads.regions import load_regions
from tremorlake.sources.exports import parse_exports

CELLS = st.text(alphabet='ab1 ,"<>&;\n\té', max_size=6)
TABLES = st.lists(
    st.lists(st.tuples(*[CELLS] * 6), max_size=4), min_size=5, max_size=10
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)


def to_csv(rows: list[tuple], header: tuple = CATALOG_HEADER) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerows([header, *rows])
    return buffer.getvalue()


@HYPOTHESIS_SETTINGS
@given(tables=TABLES)
def test_arbitrary_cells_round_trip_through_csv(spark, tables):
    files = [(n, NOON, "saved.csv", to_csv(rows)) for n, rows in enumerate(tables)]
    expected = [
        ((NOON, n, row_no), *(cell.strip() for cell in row))
        for n, rows in enumerate(tables)
        for row_no, row in enumerate(rows, start=1)
    ]
    assert_same_rows(parse_exports(frame(spark, "catalog_exports", files)), expected)


def test_each_csv_file_is_parsed_with_its_own_header(spark):
    texts = [
        '\ufeff"Mag",UTC Time\r\n\r\n1,a,surplus\r\n2',
        "UTC Time,Lat,Mag\n  \nb,,3\n",
    ]
    texts += ["", None]
    files_df = frame(
        spark, "catalog_exports", [(n, NOON, "f", text) for n, text in enumerate(texts)]
    )
    assert_same_rows(
        parse_exports(files_df).select("utc_time", "mag", "lat"),
        [("a", "1", None), (None, "2", None), ("b", "3", "")],
    )


def test_keeps_last_valid_placemark_from_latest_well_formed_map(spark, warehouse):
    west, east = SQUARE_REGIONS.values()
    first_kml = make_kml(
        make_placemark("Kept", west),
        make_placemark("Twice", west),
        f"<Folder><Folder>{make_placemark(' Twice ', east)}</Folder></Folder>",
        make_placemark("A &amp; B", west),
    )
    second_kml = make_kml(
        make_placemark("<![CDATA[A & B]]>", east),
        make_placemark("Kept", east, closed=False),
        make_placemark("Short", east[:2]),
        make_placemark(" ", east),
        "<Placemark/><Placemark><name>Point</name><Point><coordinates/></Point></Placemark>",
        f"<!-- {make_placemark('Commented out', east)} -->",
    )
    valid_kml = make_kml(make_placemark("Kept", east))
    malformed = [
        valid_kml.replace("</kml>", ""),
        valid_kml.replace("map", "a & b"),
        valid_kml + "junk",
        "",
    ]
    files = [
        (n, "map.kml", kml)
        for n, kml in enumerate([first_kml, first_kml, second_kml, *malformed])
    ]
    regions_df = load_regions(warehouse, frame(spark, "region_files", files))
    assert_same_rows(
        regions_df.selectExpr("region", "map_id", "ring[0].x", "size(ring)"),
        [("Kept", 1, -68.0, 5), ("Twice", 1, -67.0, 5), ("A & B", 2, -67.0, 5)],
    )


def test_parses_namespace_prefixes_and_nested_geometries(spark, warehouse):
    west, east = (
        re.search("(?s)<Polygon>.*</Polygon>", make_placemark(*s))[0]
        for s in SQUARE_REGIONS.items()
    )
    nested = (
        f"<MultiGeometry>{west}<MultiGeometry>{east}</MultiGeometry></MultiGeometry>"
    )
    description = f"<description><![CDATA[{west}]]></description>"
    plain_kml = make_kml(
        f"<Placemark><name>Both</name>{description}{nested}</Placemark>",
        f"<Placemark><name>Wrapped</name><MultiGeometry>{east}</MultiGeometry></Placemark>",
        make_placemark("Open", SQUARE_REGIONS["West"], closed=False),
    )
    prefixed_kml = re.sub(
        "<(/?)(?=[A-Za-z])",
        r"<\1kml:",
        make_kml(make_placemark("a:b", SQUARE_REGIONS["West"])),
    )
    texts = [plain_kml, prefixed_kml.replace("xmlns", "xmlns:kml"), plain_kml[:-20]]
    files_df = frame(
        spark, "region_files", [(n, "map.kml", kml) for n, kml in enumerate(texts)]
    )
    assert_same_rows(
        load_regions(warehouse, files_df).selectExpr("region", "split(wkt, ' ')[0]"),
        [("Both", "MULTIPOLYGON"), ("Wrapped", "POLYGON"), ("a:b", "POLYGON")],
    )
    assert_same_rows(
        warehouse.table("skipped_placemarks")
        .read()
        .select("map_id", "name", "problem"),
        [(0, "Open", "ring_not_closed"), (2, None, "file_malformed")],
    )
    events_df = frame(
        spark, "feed_events", [event("a", lon=IN_BOTH), event("b", lon=None)]
    )
    stats_df = stats_by_stored_region(
        warehouse, filter_reportable(union_catalogs(events_df, events_df.limit(0)))
    )
    multipart_df = stats_df.filter("region = 'Both'").select(
        "part_count", "area", "lon", "event_count"
    )
    assert_same_rows(multipart_df, [(2, 2.25 + 3, (-67.25 * 2.25 - 66 * 3) / 5.25, 1)])

"""Builders for small synthetic test inputs."""

import json
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tremorlake.operators.polygons import parse_polygon_layer
from tremorlake.schemas import TABLE_SCHEMAS

NOON = datetime(2020, 3, 8, 12)

# Two regions in the study area. They overlap from -67 to -66.5, and leave a gap east of -65.
SQUARE_REGIONS = {
    "West": [(-68, 17.5), (-66.5, 17.5), (-66.5, 19), (-68, 19)],
    "East": [(-67, 17.5), (-65, 17.5), (-65, 19), (-67, 19)],
}
IN_WEST = -67.5
IN_BOTH = -66.75
IN_EAST = -66.0
IN_GAP = -64.0
CATALOG_HEADER = ("UTC Time", "Mag", "Lat", "Long", "Depth", "Network")


def _resolve_schema(table_or_ddl: str) -> StructType:
    return TABLE_SCHEMAS.get(table_or_ddl) or StructType.fromDDL(table_or_ddl)


def _to_arrow_table(table_or_ddl: str, rows: Iterable) -> pa.Table:
    schema = _resolve_schema(table_or_ddl)
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def frame(spark: SparkSession, table_or_ddl: str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples or dicts and a table name or DDL; missing values are null."""
    return spark.createDataFrame(
        _to_arrow_table(table_or_ddl, rows), _resolve_schema(table_or_ddl)
    )


def append_parquet(data_dir: Path, table: str, rows: Iterable) -> None:
    """Append one Parquet part file to a table in ``data_dir``."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(table, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def to_wkt(points: list[tuple]) -> str:
    return f"POLYGON(({' , '.join(f'{x} {y}' for x, y in [*points, points[0]])} ))"


def make_polygon_layer(
    spark: SparkSession, polygons: Mapping[str, list[tuple]]
) -> DataFrame:
    rows = [(name, to_wkt(points)) for name, points in polygons.items()]
    return parse_polygon_layer(frame(spark, "region_polygons", rows))


def make_placemark(name: str, points: list[tuple], closed: bool = True) -> str:
    coordinates = "\n\t".join(f"{x},{y},0" for x, y in points + points[:closed])
    ring = f"<LinearRing><coordinates> {coordinates} </coordinates></LinearRing>"
    polygon = f"<Polygon><outerBoundaryIs>{ring}</outerBoundaryIs></Polygon>"
    return f"<Placemark><name>{name}</name>{polygon}</Placemark>"


def make_kml(*content: str) -> str:
    document = f"<Document><name>map</name>{''.join(content)}</Document>"
    return f'<?xml version="1.0" encoding="UTF-8"?>\n<kml xmlns="urn:example">{document}</kml>\n'


def to_epoch_millis(timestamp: datetime) -> int:
    return (timestamp - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def event(event_id: str, **values) -> dict:
    """Build a stored event row for either catalog."""
    defaults = {
        "date_time": NOON,
        "updated_datetime": NOON,
        "mag": 2.0,
        "lat": 18.0,
        "lon": IN_WEST,
    }
    return {"id": event_id, **defaults, **values}


def record(record_id: int, event_id: str | None, **values) -> dict:
    """Build an incoming feed record."""
    timestamps = {
        "fetched_at": NOON,
        "time_ms": to_epoch_millis(NOON),
        "updated_ms": to_epoch_millis(NOON),
    }
    return event(event_id, record_id=record_id, batch_id=1) | timestamps | values


def make_feature(
    event_id, updated=NOON, time=NOON, mag=2.0, lon=IN_WEST, lat=18.0
) -> dict:
    properties = {
        "time": to_epoch_millis(time),
        "updated": to_epoch_millis(updated),
        "mag": mag,
        "magType": "Md",
    }
    return {
        "id": event_id,
        "properties": properties,
        "geometry": {"coordinates": [lon, lat, 5]},
    }


def make_feed_document(document_id: int, *features: dict, **values) -> dict:
    body = json.dumps({"metadata": {"count": len(features)}, "features": features})
    defaults = {"fetched_at": NOON, "http_status": 200, "body": body}
    return {"document_id": document_id, **defaults, **values}


def make_listing(time: object, mag: str = "2.0 Md", lon: float = IN_WEST) -> tuple:
    return str(time), mag, "18.0", str(lon), "5", "QK"


def make_catalog_page(
    page_id: int, *listings: tuple, fetched_at: datetime = NOON
) -> dict:
    rows = (
        "".join(f"<td>{cell}</td>" for cell in row)
        for row in (CATALOG_HEADER, *listings)
    )
    rows_html = "".join(f"<tr>{row}</tr>" for row in rows)
    html = f"<table><tr><td><br><table>{rows_html}</table></td></tr></table>"
    return {"page_id": page_id, "fetched_at": fetched_at, "html": html}


def make_catalog_row(row_id: int, *values) -> tuple:
    """Build a ``catalog_rows`` row, passing ``values`` to :func:`make_listing`."""
    return row_id, 1, NOON, *make_listing(*values)


def generate_event_swarm(
    count: int, seconds: int, degrees: float, seed: int, centre: tuple = (-66.0, 18.0)
) -> list[dict]:
    """Generate random events around a centre, with magnitude ties, duplicates and a null longitude."""
    rng = random.Random(seed)
    events = [
        event(
            f"s{seed}-{rng.randrange(10**6)}-{i}",
            date_time=NOON + timedelta(seconds=rng.randrange(seconds)),
            lon=(centre[0] + rng.uniform(-degrees, degrees) + 180) % 360 - 180,
            lat=centre[1] + rng.uniform(-degrees, degrees),
            mag=rng.randrange(30, 55) / 10,
        )
        for i in range(count)
    ]
    duplicates = [events[0] | {"id": f"s{seed}-copy-{i}"} for i in range(count // 3)]
    return [*events, *duplicates, event(f"s{seed}-nowhere", lon=None, mag=6.0)]

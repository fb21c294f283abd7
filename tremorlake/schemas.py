"""Schemas of the landing and warehouse tables. Timestamps are timezone-naive and in UTC."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
NUMBER = DoubleType()
TIME = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


FEED_DOCUMENTS = build_schema(
    document_id=LONG, fetched_at=TIME, request_url=TEXT, http_status=INT, body=TEXT
)
FEED_RECORDS = build_schema(
    record_id=LONG,
    batch_id=LONG,
    fetched_at=TIME,
    id=TEXT,
    time_ms=LONG,
    updated_ms=LONG,
    title=TEXT,
    mag=NUMBER,
    mag_type=TEXT,
    lon=NUMBER,
    lat=NUMBER,
    depth=NUMBER,
    sources=TEXT,
    url=TEXT,
)
FEED_EVENTS = build_schema(
    id=TEXT,
    title=TEXT,
    mag=NUMBER,
    mag_type=TEXT,
    sources=TEXT,
    url=TEXT,
    date_time=TIME,
    updated_datetime=TIME,
    lat=NUMBER,
    lon=NUMBER,
    depth=NUMBER,
    region=TEXT,
)
CATALOG_PAGES = build_schema(page_id=LONG, fetched_at=TIME, url=TEXT, html=TEXT)
CATALOG_EXPORTS = build_schema(
    file_id=LONG, saved_at=TIME, file_name=TEXT, csv_text=TEXT
)
CATALOG_ROWS = build_schema(
    row_id=LONG,
    scrape_id=LONG,
    fetched_at=TIME,
    utc_time=TEXT,
    mag=TEXT,
    lat=TEXT,
    lon=TEXT,
    depth=TEXT,
    network=TEXT,
)
CATALOG_EVENTS = build_schema(
    id=TEXT,
    date_time=TIME,
    lat=NUMBER,
    lon=NUMBER,
    mag=NUMBER,
    mag_type=TEXT,
    sources=TEXT,
    depth=NUMBER,
    region=TEXT,
)
REGION_POLYGONS = build_schema(region=TEXT, wkt=TEXT)
DISTRICT_POLYGONS = build_schema(district=TEXT, wkt=TEXT)
REGION_FILES = build_schema(map_id=LONG, file_path=TEXT, kml=TEXT)

TABLE_SCHEMAS = {
    "feed_documents": FEED_DOCUMENTS,
    "feed_records": FEED_RECORDS,
    "feed_events": FEED_EVENTS,
    "catalog_pages": CATALOG_PAGES,
    "catalog_exports": CATALOG_EXPORTS,
    "catalog_rows": CATALOG_ROWS,
    "catalog_events": CATALOG_EVENTS,
    "region_polygons": REGION_POLYGONS,
    "district_polygons": DISTRICT_POLYGONS,
    "region_files": REGION_FILES,
}

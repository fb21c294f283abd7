"""Compute watermarks for incremental loads and build the next request for each source."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when

from tremorlake.extents import BoundingBox
from tremorlake.functions.time import (
    date_parts,
    floor_to_minute,
    iso_text,
    time_literal,
)
from tremorlake.plans.inputs import read_catalogs
from tremorlake.settings import AS_OF, REVISION_OVERLAP, STUDY_BOX
from tremorlake.storage.warehouse import FEED, LOCAL

# Query string for requesting the feed's events within a bounding box.
_FEED_QUERY_TEMPLATE = (
    "format=geojson&minlatitude={box.min_lat}&maxlatitude={box.max_lat}"
    "&minlongitude={box.min_lon}&maxlongitude={box.max_lon}"
)
_LAST_MINUTE = time(23, 59)


def build_feed_query(bbox: BoundingBox, **time_params: Column) -> Column:
    """Build the feed query string for a bounding box; null if any time parameter is null."""
    parts = [lit(_FEED_QUERY_TEMPLATE.format(box=bbox))]
    for name, timestamp in time_params.items():
        parts += [lit(f"&{name}="), iso_text(timestamp)]
    return concat(*parts)


def get_feed_watermark(
    events: DataFrame, lookback: timedelta = REVISION_OVERLAP
) -> DataFrame:
    """Return one row with the latest stored update time and the time to resume reading from.

    The lookback window catches revisions that the feed publishes late.
    """
    watermark = events.agg(F.max("updated_datetime").alias("high_water_mark"))
    return watermark.withColumn("resume_from", col("high_water_mark") - lit(lookback))


def get_catalog_watermark(events: DataFrame) -> DataFrame:
    """Return one row with the latest stored event time and the time to resume reading from.

    The resume time is truncated to the minute because the search form has no seconds field.
    """
    watermark = events.agg(F.max("date_time").alias("high_water_mark"))
    return watermark.withColumn("resume_from", floor_to_minute(col("high_water_mark")))


def since(column: str, resume_from: datetime | None) -> Column:
    """Return the predicate ``column >= resume_from``.

    Matches all rows if ``resume_from`` is None, as it is for an empty table.
    """
    return (
        lit(True) if resume_from is None else col(column) >= time_literal(resume_from)
    )


def build_delta_requests(
    feed_events: DataFrame,
    local_events: DataFrame,
    as_of: date,
    bbox: BoundingBox = STUDY_BOX,
) -> DataFrame:
    """Build one request row per source: the feed's query string or the catalog's ten form fields.

    For an empty table, every column except ``catalog_name`` is null, which signals a full load.
    """
    resume_from = col("resume_from")
    end_time = time_literal(datetime.combine(as_of, _LAST_MINUTE))
    form_fields = when(
        resume_from.isNotNull(), concat(date_parts(resume_from), date_parts(end_time))
    )
    query_string = build_feed_query(bbox, updatedafter=resume_from)
    feed_request = get_feed_watermark(feed_events).select(
        lit(FEED).alias("catalog_name"), "*", query_string.alias("request_text")
    )
    local_request = get_catalog_watermark(local_events).select(
        lit(LOCAL).alias("catalog_name"), "*", form_fields.alias("form_fields")
    )
    return feed_request.unionByName(local_request, allowMissingColumns=True)


def delta_request_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next incremental request the fetchers should send to each source."""
    return build_delta_requests(*read_catalogs(spark, data_dir), AS_OF)

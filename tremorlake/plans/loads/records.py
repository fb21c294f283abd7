"""Clean and upsert feed records and raw catalog rows that were extracted upstream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tremorlake.extents import BoundingBox
from tremorlake.functions.numbers import is_positive
from tremorlake.operators.cleaning import (
    filter_complete_records,
    normalize_feed_records,
)
from tremorlake.operators.upsert import ALWAYS_REPLACE, VERSION_DIFFERS, apply_upsert
from tremorlake.plans.inputs import parse_catalog_events, create_seeded_warehouse
from tremorlake.plans.loads.catalog import catalog_candidates
from tremorlake.plans.loads.marks import get_feed_watermark, since
from tremorlake.plans.loads.steps import Load, untagged
from tremorlake.schemas import CATALOG_EVENTS, FEED_EVENTS
from tremorlake.settings import STUDY_BOX
from tremorlake.sources.tables import read_table
from tremorlake.storage.warehouse import FEED, LOCAL, Warehouse


def clean_feed_records(records: DataFrame) -> DataFrame:
    """Normalize positive-magnitude feed records to the event schema, without deduplicating."""
    columns = [name for name in FEED_EVENTS.names if name != "region"]
    return normalize_feed_records(records.filter(is_positive("mag"))).select(
        "record_id", *columns
    )


def filter_delta_records(
    records: DataFrame, stored_events: DataFrame, bbox: BoundingBox = STUDY_BOX
) -> DataFrame:
    """Return the distinct cleaned records that the next delta request covers.

    These lie within the bounding box and were updated at or after the watermark's ``resume_from``.
    """
    resume_from = get_feed_watermark(stored_events).first().resume_from
    delta_records = clean_feed_records(records).filter(
        bbox.contains() & since("updated_datetime", resume_from)
    )
    return delta_records.distinct()


def clean_catalog_cells(warehouse: Warehouse, raw_rows: DataFrame) -> DataFrame:
    """Parse raw catalog rows into distinct typed events.

    Rows without a time or latitude are quarantined.
    """
    Load(warehouse, LOCAL).set_aside(catalog_candidates(raw_rows))
    columns = [name for name in CATALOG_EVENTS.names if name != "region"]
    return parse_catalog_events(raw_rows).select(*columns).distinct()


def upsert_feed_records(
    warehouse: Warehouse,
    records: DataFrame,
    update_condition: str = VERSION_DIFFERS,
    run_id: str | None = None,
) -> DataFrame:
    """Upsert the latest feed record for each id, without region tagging.

    Returns the merged table with a ``load_action`` column.
    """
    events = normalize_feed_records(filter_complete_records(records))
    incoming_events = events.withColumn("origin", struct("updated_ms", "record_id"))
    return _upsert_events(
        Load(warehouse, FEED, run_id), incoming_events, update_condition
    )


def upsert_catalog_cells(
    warehouse: Warehouse, raw_rows: DataFrame, run_id: str | None = None
) -> DataFrame:
    """Upsert the latest scraped row for each id, without region tagging.

    Returns the merged table with a ``load_action`` column.
    """
    incoming_events = parse_catalog_events(raw_rows).withColumn(
        "origin", struct("fetched_at", "row_id")
    )
    return _upsert_events(
        Load(warehouse, LOCAL, run_id), incoming_events, ALWAYS_REPLACE
    )


def _upsert_events(load: Load, events: DataFrame, update_condition: str) -> DataFrame:
    staged_events = load.stage(untagged(events))
    changes = load.merge(staged_events, update_condition)
    load.log(staged_events, changes)
    return apply_upsert(load.stored(), changes)


def clean_feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw feed records normalized to the event schema."""
    return clean_feed_records(read_table(spark, data_dir, "feed_records"))


def revisions_since_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the next delta request against the raw feed records."""
    return filter_delta_records(
        read_table(spark, data_dir, "feed_records"),
        read_table(spark, data_dir, "feed_events"),
    )


def clean_catalog_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scraped catalog rows as typed, deduplicated events."""
    return clean_catalog_cells(
        Warehouse.fresh(spark), read_table(spark, data_dir, "catalog_rows")
    )


def upsert_versioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed table after an upsert that replaces rows whose version differs."""
    records = read_table(spark, data_dir, "feed_records")
    return upsert_feed_records(create_seeded_warehouse(spark, data_dir), records)


def upsert_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local catalog after an upsert that always replaces matching rows."""
    raw_rows = read_table(spark, data_dir, "catalog_rows")
    return upsert_catalog_cells(create_seeded_warehouse(spark, data_dir), raw_rows)

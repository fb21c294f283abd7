"""Checks on the local catalog, whose ids derive from timestamps and corrections are unversioned."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from tremorlake.extents import BoundingBox
from tremorlake.operators.cleaning import violations
from tremorlake.operators.ranking import latest_per_key
from tremorlake.plans.inputs import parse_catalog_events
from tremorlake.plans.loads.marks import get_catalog_watermark
from tremorlake.settings import STUDY_BOX
from tremorlake.sources.tables import read_table

_VALUE_COLUMNS = ("lat", "lon", "depth", "mag", "mag_type", "sources")


def find_id_collisions(raw_rows: DataFrame) -> DataFrame:
    """Return the ids with conflicting values, and the row that a load would keep for each."""
    variants = (
        parse_catalog_events(raw_rows)
        .groupBy("id", "date_time", *_VALUE_COLUMNS)
        .agg(
            count("*").alias("rows"),
            F.max(struct("fetched_at", "row_id")).alias("last"),
        )
    )
    return (
        variants.groupBy("id", "date_time")
        .agg(
            F.sum("rows").alias("row_count"),
            count("*").alias("variant_count"),
            F.min("mag").alias("min_mag"),
            F.max("mag").alias("max_mag"),
            F.max("last")["row_id"].alias("winning_row_id"),
        )
        .filter("variant_count > 1")
    )


def find_missed_corrections(
    raw_rows: DataFrame, stored: DataFrame, box: BoundingBox = STUDY_BOX
) -> DataFrame:
    """Return scraped events too old for the incremental load that are new or have changed."""
    resume_from = get_catalog_watermark(stored).select("resume_from").scalar()
    before_cutoff = parse_catalog_events(raw_rows).filter(
        col("date_time") < resume_from
    )
    scraped = latest_per_key(before_cutoff, ["id"], ["fetched_at", "row_id"]).filter(
        box.contains()
    )
    change_conditions = {
        name: f"stored.id IS NOT NULL AND NOT listed.{name} <=> stored.{name}"
        for name in _VALUE_COLUMNS
    }
    return (
        scraped.alias("listed")
        .join(stored.alias("stored"), expr("listed.id = stored.id"), "left")
        .select(
            "listed.id",
            "listed.date_time",
            expr("if(stored.id IS NULL, 'missing', 'changed')").alias("finding"),
            violations(change_conditions).alias("changed_columns"),
            col("stored.mag").alias("stored_mag"),
            col("listed.mag").alias("listed_mag"),
        )
        .filter("finding = 'missing' OR size(changed_columns) > 0")
    )


def catalog_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scraped ids that would violate the table's primary key."""
    return find_id_collisions(read_table(spark, data_dir, "catalog_rows"))


def missed_catalog_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrections in a new scrape that the incremental load misses."""
    return find_missed_corrections(
        read_table(spark, data_dir, "catalog_rows"),
        read_table(spark, data_dir, "catalog_events"),
    )

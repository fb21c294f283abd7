"""Write the event tables with constraint validation, since Parquet does not enforce constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, size, struct, when

from tremorlake.functions.numbers import is_positive
from tremorlake.operators.cleaning import (
    CATALOG_TABLE_RULES,
    FEED_TABLE_RULES,
    first_violation,
    parse_catalog_cells,
    normalize_feed_records,
    violations,
    replace_nan_with_null,
)
from tremorlake.operators.execution import run_concurrently
from tremorlake.operators.ranking import latest_per_key
from tremorlake.operators.upsert import find_duplicate_keys
from tremorlake.schemas import CATALOG_EVENTS, FEED_EVENTS
from tremorlake.sources.tables import read_table
from tremorlake.storage.scratch import materialize
from tremorlake.storage.warehouse import FEED, LOCAL, Warehouse

REQUIRED_COLUMNS = ("id", "date_time", "updated_datetime", "lat")
_VERSION_ORDER = ("updated_ms", "record_id")


class ConstraintError(RuntimeError):
    """Raised when a stored event table has a duplicate id or a null in a required column."""


def check_constraints(events: DataFrame) -> None:
    """Raise :class:`ConstraintError` unless ids are unique and required columns are non-null."""
    null_condition = " OR ".join(
        f"{name} IS NULL" for name in REQUIRED_COLUMNS if name in events.columns
    )
    null_violations = events.filter(null_condition).selectExpr(
        "id", "'lacks a required value' AS fault"
    )
    duplicate_ids = find_duplicate_keys(events, "id").selectExpr(
        "id", "'is stored more than once' AS fault"
    )
    if violation := null_violations.union(duplicate_ids).first():
        raise ConstraintError(f"event {violation.id!r} {violation.fault}")


def write_validated_feed(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Overwrite the feed table with the latest valid record for each id.

    Records that fail validation go to ``feed_quarantine``; strings are never truncated. Returns
    each record's violations and its outcome: 'written', 'superseded' or 'rejected'.
    """
    is_valid = first_violation(FEED_TABLE_RULES).isNull()
    checked_records = records.withColumn("violations", violations(FEED_TABLE_RULES))
    valid_records = records.filter(is_valid)
    events = (
        normalize_feed_records(
            replace_nan_with_null(
                latest_per_key(valid_records, ["id"], _VERSION_ORDER)
            ),
            case=col,
        )
        .withColumn("region", lit(None).cast("string"))
        .select(*FEED_EVENTS.names)
    )
    run_concurrently(
        warehouse.spark,
        lambda: check_constraints(warehouse.events(FEED).replace(events)),
        lambda: warehouse.table("feed_quarantine").replace(
            checked_records.filter(~is_valid).distinct()
        ),
    )
    # Join on record_id rather than id, which a single heavily revised event can skew.
    written_records = latest_per_key(
        valid_records.select("id", *_VERSION_ORDER), ["id"], _VERSION_ORDER
    )
    return (
        checked_records.select("record_id", "id", "violations")
        .distinct()
        .join(
            written_records.selectExpr("record_id", "true AS is_written"),
            "record_id",
            "left",
        )
        .selectExpr(
            "record_id",
            "id",
            "violations",
            """CASE WHEN size(violations) > 0 THEN 'rejected'
                    WHEN is_written THEN 'written'
                    ELSE 'superseded' END AS outcome""",
        )
    )


def write_validated_catalog(warehouse: Warehouse, raw_rows: DataFrame) -> DataFrame:
    """Overwrite the local catalog with the latest valid scraped row for each id.

    Rows that fail validation go to ``local_quarantine`` with their raw values. Returns every
    parsed row with its violations and its outcome: 'written', 'superseded', 'rejected', or
    'filtered' if it has no positive magnitude.
    """
    columns = [name for name in CATALOG_EVENTS.names if name != "region"]
    is_rejected = size("violations") > 0
    checked_rows = materialize(
        parse_catalog_cells(raw_rows.withColumn("original", struct("*")))
        .withColumn("id", when(isnotnull("date_time"), col("id")))
        .withColumn("violations", violations(CATALOG_TABLE_RULES))
        .withColumn("original", when(is_rejected, col("original")))
    )
    valid_rows = checked_rows.filter(~is_rejected & is_positive("mag")).drop(
        "original", "violations"
    )
    written_rows = materialize(
        latest_per_key(valid_rows, ["id"], ["fetched_at", "row_id"])
    )
    events = written_rows.withColumn("region", lit(None).cast("string")).select(
        *CATALOG_EVENTS.names
    )
    quarantined_rows = checked_rows.filter(is_rejected).select(
        "original.*", "violations"
    )
    run_concurrently(
        warehouse.spark,
        lambda: check_constraints(warehouse.events(LOCAL).replace(events)),
        lambda: warehouse.table("local_quarantine").replace(quarantined_rows),
    )
    outcome = (
        when(is_rejected, "rejected")
        .when(col("is_written"), "written")
        .when(is_positive("mag"), "superseded")
        .otherwise("filtered")
    )
    flagged_rows = checked_rows.join(
        written_rows.selectExpr("row_id", "true AS is_written"), "row_id", "left"
    )
    return flagged_rows.select(
        "row_id", *columns, "violations", outcome.alias("outcome")
    )


def typed_catalog_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the local catalog with constraints enforced and return each scraped row's outcome."""
    raw_rows = read_table(spark, data_dir, "catalog_rows")
    return write_validated_catalog(Warehouse.fresh(spark), raw_rows)


def typed_event_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed table with constraints enforced and return each record's outcome."""
    return write_validated_feed(
        Warehouse.fresh(spark), read_table(spark, data_dir, "feed_records")
    )

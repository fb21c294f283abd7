"""Feed event revisions and their effect on the incremental load.

The records can be heavily skewed towards one frequently revised event, so every job here aggregates
them first and never sorts all records of an id in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    max_by,
    unix_date,
    xxhash64,
)

from tremorlake.extents import BoundingBox
from tremorlake.functions.time import SECONDS_PER_DAY, from_epoch_millis
from tremorlake.operators.cleaning import filter_complete_records, replace_nan_with_null
from tremorlake.operators.containment import PolygonGrid
from tremorlake.operators.execution import filter_without_pushdown
from tremorlake.operators.ranking import with_adjacent_rows, latest_per_key
from tremorlake.plans.inputs import read_region_grid
from tremorlake.settings import STUDY_BOX
from tremorlake.sources.tables import read_table
from tremorlake.storage.scratch import materialize
from tremorlake.storage.warehouse import Warehouse

TESTED_OVERLAP_DAYS = (0, 1, 3, 7, 14, 30)

_MILLIS_PER_DAY = 1000 * SECONDS_PER_DAY
_REVISION_BAND_MS = 2**20
# 2^14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def build_revision_history(records: DataFrame) -> DataFrame:
    """Return every revision of every event, with its validity interval and magnitude change."""
    value_columns = ("time_ms", "mag", "lat", "lon", "depth")
    revisions = (
        replace_nan_with_null(records.dropna(subset=["id", "updated_ms"]))
        .select("id", "updated_ms", "record_id", "fetched_at", *value_columns)
        .distinct()
        .groupBy("id", "updated_ms")
        .agg(
            count("*").alias("delivery_count"),
            F.min("fetched_at").alias("first_fetched_at"),
            *(max_by(name, "record_id").alias(name) for name in value_columns),
        )
    )
    sequenced = with_adjacent_rows(
        materialize(revisions), "id", "updated_ms", _REVISION_BAND_MS, ["mag"]
    )
    return sequenced.selectExpr(
        "id",
        "updated_ms",
        "int(position) AS revision_no",
        "next_updated_ms AS valid_to_ms",
        "delivery_count",
        "first_fetched_at",
        *value_columns,
        "mag - previous.mag AS mag_change",
    )


def replay_daily_loads(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the row counts that one versioned upsert per fetch day would have logged.

    After any load, an id's stored version equals its staged version. Each day can therefore be
    compared with the id's previous load day, without replaying the loads sequentially.
    """
    staged = (
        filter_complete_records(records)
        .groupBy("id", col("fetched_at").cast("date").alias("load_day"))
        .agg(from_epoch_millis(F.max("updated_ms")).alias("version"))
    )
    previous_version = lag("version").over(Window.partitionBy("id").orderBy("load_day"))
    daily_counts = (
        staged.join(stored.select("id", "updated_datetime"), "id", "left")
        .withColumn("held", coalesce(previous_version, "updated_datetime"))
        .groupBy("load_day")
        .agg(
            expr("count(*) AS staged"),
            expr("count_if(held IS NULL) AS inserted"),
            expr("count_if(version <> held) AS replaced"),
            expr("count_if(version < held) AS regressed"),
        )
    )
    cumulative_inserts = F.sum("inserted").over(Window.orderBy("load_day"))
    rows_after = stored.agg(count("*")).scalar() + cumulative_inserts
    return daily_counts.withColumn("rows_after", rows_after).selectExpr(
        "load_day",
        "rows_after - inserted AS rows_before",
        "staged",
        "inserted",
        "replaced",
        "regressed",
        "rows_after - inserted - replaced AS rows_after_delete",
        "rows_after",
    )


def count_late_revisions(
    records: DataFrame, overlap_days: Sequence[int] = TESTED_OVERLAP_DAYS
) -> DataFrame:
    """Count the revisions that arrived too far behind the watermark to be read, per overlap window.

    ``stale_event_count`` is the number of events whose latest revision was missed.
    """
    fetched = records.dropna(subset=["id", "updated_ms"]).selectExpr(
        "id", "updated_ms", "date(fetched_at) AS day"
    )
    preceding_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    daily_watermarks = (
        fetched.groupBy("day")
        .agg(F.max("updated_ms").alias("newest"))
        .select("day", F.max("newest").over(preceding_days).alias("mark"))
    )
    late_conditions = {
        days: f"lateness > {days * _MILLIS_PER_DAY}" for days in overlap_days
    }
    per_event = (
        fetched.groupBy("id", "updated_ms")
        .agg(F.min("day").alias("day"))
        # Safe to broadcast: one row per calendar day, regardless of the number of records.
        .join(broadcast(daily_watermarks), "day")
        .withColumn("lateness", expr("mark - updated_ms"))
        .groupBy("id")
        .agg(
            count("*").alias("revisions"),
            max_by("lateness", "updated_ms").alias("lateness"),
            *(
                expr(f"count_if({is_late}) AS missed_{days}")
                for days, is_late in late_conditions.items()
            ),
        )
    )
    overlap_structs = ", ".join(
        f"""struct({days} AS overlap_days,
                   coalesce(sum(revisions), 0) AS revision_count,
                   coalesce(sum(missed_{days}), 0) AS missed_count,
                   count_if({is_late}) AS stale_event_count)"""
        for days, is_late in late_conditions.items()
    )
    return per_event.selectExpr(f"array({overlap_structs}) AS overlaps").select(
        inline("overlaps")
    )


def find_stale_events(
    records: DataFrame,
    stored: DataFrame,
    grid: PolygonGrid,
    box: BoundingBox = STUDY_BOX,
) -> DataFrame:
    """Return stored events that remain stale because the load filters out their latest revision."""
    revisions = filter_complete_records(records).select(
        "id", "updated_ms", "record_id", "mag", "lat", "lon"
    )
    existing = stored.selectExpr(
        "id", "updated_datetime", "mag AS stored_mag", "region AS stored_region"
    )
    newer_revisions = (
        latest_per_key(revisions, ["id"], ["updated_ms", "record_id"])
        .join(existing, "id")
        .filter(from_epoch_millis(col("updated_ms")) > col("updated_datetime"))
    )
    with_reason = grid.tag(
        newer_revisions.withColumn("in_box", box.contains())
    ).selectExpr(
        "id",
        """CASE WHEN in_box IS NOT TRUE THEN 'outside_box'
                WHEN (mag > 0) IS NOT TRUE THEN 'no_magnitude'
                WHEN match_count = 0 THEN 'no_region' END AS reason""",
        "stored_mag",
        "stored_region",
        "record_id",
        "mag AS revised_mag",
        "lat AS revised_lat",
        "lon AS revised_lon",
    )
    return filter_without_pushdown(with_reason, col("reason").isNotNull())


def estimate_distinct_events(records: DataFrame) -> DataFrame:
    """Estimate the daily, rolling 7-day and cumulative distinct event counts for each fetch day.

    Each day is aggregated into one HyperLogLog sketch, and longer windows union the daily sketches.
    """
    day_window = Window.orderBy(unix_date("fetch_day"))
    week_sketch = hll_union_agg("sketch").over(day_window.rangeBetween(-6, 0))
    cumulative_sketch = hll_union_agg("sketch").over(
        day_window.rangeBetween(Window.unboundedPreceding, 0)
    )
    return (
        records.filter("id IS NOT NULL")
        .groupBy(col("fetched_at").cast("date").alias("fetch_day"))
        .agg(
            count("*").alias("record_count"),
            # Hash the id first, because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("id"), _SKETCH_BITS).alias("sketch"),
        )
        .select(
            "fetch_day",
            "record_count",
            hll_sketch_estimate("sketch").alias("day_events"),
            hll_sketch_estimate(week_sketch).alias("week_events"),
            hll_sketch_estimate(cumulative_sketch).alias("total_events"),
        )
    )


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the full revision history, which an upsert alone would discard."""
    history = build_revision_history(read_table(spark, data_dir, "feed_records"))
    return Warehouse.fresh(spark).table("revision_history").replace(history)


def daily_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts before and after each daily load of the incoming feed records."""
    return replay_daily_loads(
        read_table(spark, data_dir, "feed_records"),
        read_table(spark, data_dir, "feed_events"),
    )


def overlap_window_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving revisions that overlap windows of several lengths would miss."""
    return count_late_revisions(read_table(spark, data_dir, "feed_records"))


def stale_stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored feed events whose latest revision an incremental load drops, and the reason."""
    return find_stale_events(
        read_table(spark, data_dir, "feed_records"),
        read_table(spark, data_dir, "feed_events"),
        read_region_grid(spark, data_dir),
    )


def approx_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct event counts alongside the number of polled records."""
    return estimate_distinct_events(read_table(spark, data_dir, "feed_records"))

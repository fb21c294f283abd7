"""Daily statistics and the incremental refresh of the table that stores them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tremorlake.extents import Period
from tremorlake.functions.time import local_to_utc, time_literal, utc_to_local
from tremorlake.operators.calendar import fill_missing_days
from tremorlake.operators.cleaning import normalize_feed_records
from tremorlake.operators.ranking import latest_per_key
from tremorlake.operators.upsert import VERSION_IS_NEWER, get_changed_rows
from tremorlake.plans.inputs import read_report_events, filter_reportable
from tremorlake.plans.reports.measures import event_day, magnitude_figures
from tremorlake.settings import LOCAL_ZONE, REPORT_YEAR
from tremorlake.sources.tables import read_table
from tremorlake.storage.scratch import materialize
from tremorlake.storage.table import Table
from tremorlake.storage.versions import new_run_id
from tremorlake.storage.warehouse import Warehouse


def aggregate_by_day(events: DataFrame) -> DataFrame:
    """Compute magnitude statistics for each day that has events."""
    return events.groupBy(event_day()).agg(*magnitude_figures())


def build_daily_table(events: DataFrame) -> DataFrame:
    """Compute magnitude statistics for every day from the first event to the last."""
    return fill_missing_days(aggregate_by_day(events))


def to_local_time(events: DataFrame, period: Period, time_zone: str) -> DataFrame:
    """Filter events to a period given in local time and convert ``date_time`` to that time zone."""
    start, end = (
        local_to_utc(time_literal(bound), time_zone)
        for bound in (period.start, period.end)
    )
    event_time = col("date_time")
    in_period = events.filter((event_time >= start) & (event_time < end))
    return in_period.withColumn("date_time", utc_to_local(event_time, time_zone))


def build_local_daily_table(
    events: DataFrame, period: Period, time_zone: str
) -> DataFrame:
    """Build the daily table in local time, including the time of each day's largest event."""
    peak_time = expr("min(struct(-mag, date_time)).date_time AS peak_local_time")
    by_day = to_local_time(events, period, time_zone).groupBy(event_day())
    filled = fill_missing_days(by_day.agg(*magnitude_figures(), peak_time))
    return filled.withColumnRenamed("event_day", "local_day")


def write_daily_table(warehouse: Warehouse, stored: DataFrame) -> Table:
    """Write the :func:`build_daily_table` result for stored feed events to ``feed_daily_stats``."""
    table = warehouse.table("feed_daily_stats")
    table.replace(build_daily_table(filter_reportable(stored)))
    return table


def refresh_daily_table(
    table: Table, stored: DataFrame, records: DataFrame, run_id: str | None = None
) -> DataFrame:
    """Recompute the days affected by new or updated ``records``; return their old and new values.

    A maximum cannot be retracted incrementally, so each affected day is recomputed from its
    events. A revision that moves an event to another day affects both the old and the new day.
    """
    run_id = run_id or new_run_id()
    valid_records = normalize_feed_records(
        records.dropna(subset=["id", "time_ms", "updated_ms"])
    )
    order_by = ["updated_ms", "record_id"]
    versions = valid_records.select(
        "id", "date_time", "mag", "updated_datetime", *order_by
    )
    latest = latest_per_key(versions, ["id"], order_by)
    changes = get_changed_rows(stored, latest, VERSION_IS_NEWER)
    upserts = materialize(changes.select("id", "date_time", "mag"))
    existing = stored.select(*upserts.columns)
    affected_days = materialize(
        existing.join(upserts, "id", "left_semi")
        .union(upserts)
        .select(event_day())
        .distinct()
    )
    affected_events = (
        existing.select("*", event_day())
        .join(affected_days, "event_day", "left_semi")
        .join(upserts, "id", "left_anti")
        .select(*upserts.columns)
        .union(upserts)
    )
    recomputed = affected_days.join(
        aggregate_by_day(filter_reportable(affected_events)), "event_day", "left"
    )
    before = table.read(before=run_id)
    after = materialize(recomputed.fillna({"event_count": 0}))
    merged = before.join(affected_days, "event_day", "left_anti").unionByName(after)
    table.replace_once(fill_missing_days(merged.filter("event_count > 0")), run_id)
    return (
        after.alias("new")
        .join(before.alias("old"), "event_day", "left")
        .selectExpr(
            "event_day",
            "coalesce(old.event_count, 0) AS count_before",
            "old.max_mag AS max_before",
            "old.mean_mag AS mean_before",
            "new.event_count AS count_after",
            "new.max_mag AS max_after",
            "new.mean_mag AS mean_after",
        )
    )


def daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily statistics for the full history."""
    return build_daily_table(read_report_events(spark, data_dir))


def local_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily statistics for the report year, in local time."""
    events = read_report_events(spark, data_dir)
    return build_local_daily_table(events, Period.year(REPORT_YEAR), LOCAL_ZONE)


def daily_stats_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored daily table with incoming feed records and return the affected days."""
    stored = read_table(spark, data_dir, "feed_events")
    table = write_daily_table(Warehouse.fresh(spark), stored)
    return refresh_daily_table(
        table, stored, read_table(spark, data_dir, "feed_records")
    )

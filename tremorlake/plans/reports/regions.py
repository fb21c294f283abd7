"""Statistics and trends by each event's stored region."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number, unix_date, zeroifnull

from tremorlake.functions.numbers import weighted_mean
from tremorlake.functions.time import format_year_month
from tremorlake.operators.polygons import aggregate_region_geometry
from tremorlake.operators.ranking import top_n_per_group
from tremorlake.plans.inputs import (
    EVENT_ORDER,
    read_regions,
    read_report_events,
    filter_region_tagged,
)
from tremorlake.plans.reports.measures import (
    event_count,
    event_day,
    event_month,
    event_year,
    magnitude_figures,
)
from tremorlake.settings import STRONG_MAG, SWARM_START


def _activity_rank(*period_cols: str) -> Column:
    return row_number().over(
        Window.partitionBy(*period_cols).orderBy(desc("event_count"), "region")
    )


def rank_regions(
    events: DataFrame,
    *period_cols: str,
    measures: Callable[[], list[Column]] = magnitude_figures,
) -> DataFrame:
    """Compute magnitude statistics by period and region, with ``activity_rank`` within each period.

    For rows that are already aggregated, pass :func:`~.measures.combined_figures` as ``measures``.
    """
    stats = (
        filter_region_tagged(events).groupBy(*period_cols, "region").agg(*measures())
    )
    return stats.withColumn("activity_rank", _activity_rank(*period_cols))


def build_region_table(events: DataFrame, regions: DataFrame) -> DataFrame:
    """Join yearly :func:`rank_regions` results to centroids, null if missing from ``regions``."""
    centroids = aggregate_region_geometry(regions).select("region", "lat", "lon")
    stat_cols = ("event_count", "mean_mag", "max_mag", "min_mag", "activity_rank")
    return (
        rank_regions(events.select("*", event_year()), "event_year")
        .join(centroids, "region", "left")
        .select("event_year", "region", *stat_cols, "lat", "lon")
    )


def rank_regions_by_month(events: DataFrame) -> DataFrame:
    """Compute each region's monthly count, share and rank, with the prior month's count and rank."""
    month_index = expr("12 * year(event_month) + month(event_month)")
    prev_month_window = (
        Window.partitionBy("region").orderBy(month_index).rangeBetween(-1, -1)
    )
    month_total = F.sum("event_count").over(Window.partitionBy("event_month"))
    return (
        filter_region_tagged(events)
        .groupBy(event_month(), "region")
        .agg(event_count())
        .withColumn("month_share", col("event_count") / month_total)
        .withColumn("activity_rank", _activity_rank("event_month"))
        .withColumns(
            {
                "event_month": format_year_month(col("event_month")),
                "previous_count": zeroifnull(
                    F.max("event_count").over(prev_month_window)
                ),
                "previous_rank": F.max("activity_rank").over(prev_month_window),
            }
        )
    )


def detect_activity_spikes(
    events: DataFrame,
    baseline_days: int = 30,
    spike_factor: int = 5,
    min_count: int = 5,
) -> DataFrame:
    """Compute rolling counts per region and day, and flag spikes.

    A spike is a day with at least ``min_count`` events and at least ``spike_factor`` times the
    daily mean of the preceding ``baseline_days``.
    """
    day_window = Window.partitionBy("region").orderBy(unix_date("event_day"))
    count = col("event_count")
    meets_threshold = baseline_days * count >= spike_factor * col("baseline_count")
    return (
        filter_region_tagged(events)
        .groupBy("region", event_day())
        .agg(event_count())
        .select(
            "*",
            F.sum(count).over(day_window.rangeBetween(-6, 0)).alias("week_count"),
            F.sum(count)
            .over(day_window.rangeBetween(-baseline_days, -1))
            .alias("baseline_count"),
        )
        .fillna({"baseline_count": 0})
        .withColumn("is_spike", (count >= min_count) & meets_threshold)
    )


def compare_before_after(
    events: DataFrame, cutoff_date: date, strong_mag: float = STRONG_MAG
) -> DataFrame:
    """Compare activity before and since ``cutoff_date``: by region, untagged and overall."""
    day = "date(date_time)"
    cutoff = f"DATE '{cutoff_date}'"
    by_region = events.groupBy(
        expr(f"if({day} < {cutoff}, 'before', 'since') AS phase"), "region"
    ).agg(
        *magnitude_figures(),
        expr(f"sum(if(mag >= {strong_mag}, weight, 0)) AS strong_count"),
        expr(
            f"max(greatest(datediff({cutoff}, {day}), datediff({day}, {cutoff}) + 1)) AS days"
        ),
    )
    rollup_levels = """stack(2,
        if(region IS NULL, 'untagged', 'region'), coalesce(region, ''),
        'all', '') AS (level_name, level_region)"""
    phase_days = F.max("days").over(Window.partitionBy("phase"))
    return (
        by_region.withColumn("days", phase_days)
        .selectExpr("*", rollup_levels)
        .groupBy("level_name", col("level_region").alias("region"), "phase")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.sum("strong_count").alias("strong_count"),
            weighted_mean("mean_mag", "event_count").alias("mean_mag"),
            F.max("max_mag").alias("max_mag"),
            (F.sum("event_count") / F.max("days")).alias("events_per_day"),
        )
    )


def get_strongest_events(events: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` events by magnitude in each region; ties go to the earliest event."""
    columns = ("catalog_name", "id", "mag", "date_time", "lat", "lon", "depth")
    order_by = [desc("mag"), *EVENT_ORDER]
    ranked = top_n_per_group(
        filter_region_tagged(events), "region", order_by, n, "mag_rank"
    )
    return ranked.select("region", "mag_rank", *columns)


def region_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked region statistics for every year."""
    return build_region_table(
        read_report_events(spark, data_dir), read_regions(spark, data_dir)
    )


def region_monthly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month region ranking."""
    return rank_regions_by_month(read_report_events(spark, data_dir))


def region_activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's rolling event counts, flagging spikes against a 30-day baseline."""
    return detect_activity_spikes(read_report_events(spark, data_dir))


def activity_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare event counts, rates and magnitudes before and since the start of the swarm."""
    return compare_before_after(read_report_events(spark, data_dir), SWARM_START)


def strongest_events_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest stored events for each region."""
    return get_strongest_events(read_report_events(spark, data_dir))

"""Headline statistics for reports, computed for any number of periods at once."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by

from tremorlake.functions.numbers import weighted_mean
from tremorlake.functions.time import format_year_month
from tremorlake.operators.calendar import fill_missing_days
from tremorlake.operators.quantiles import quantile, with_cumulative_weights
from tremorlake.plans.inputs import read_report_events, filter_region_tagged
from tremorlake.plans.reports.distribution import MAGNITUDE_BAND_WIDTH
from tremorlake.plans.reports.measures import (
    preaggregate_events,
    event_count,
    event_day,
    event_month,
)
from tremorlake.storage.scratch import materialize


def compute_headline_stats(
    events: DataFrame,
    period: Column,
    daily_stats: DataFrame | None = None,
    region_stats: DataFrame | None = None,
) -> DataFrame:
    """Return one row of headline statistics for each ``period`` that has events.

    ``events`` is scanned several times, so pre-aggregate it first. Pass ``daily_stats`` (including
    days with no events) or ``region_stats``, if already available for these periods, to avoid
    recomputing the counts by day or by region.
    """
    period_events = events.withColumn("period", period)
    if daily_stats is None:
        daily_counts = fill_missing_days(
            period_events.groupBy("period", event_day()).agg(event_count()), ["period"]
        )
    else:
        daily_counts = daily_stats.withColumn("period", period)
    if region_stats is None:
        region_counts = (
            filter_region_tagged(period_events)
            .groupBy("period", "region")
            .agg(event_count())
        )
    else:
        region_counts = region_stats.withColumn("period", period)
    stats_dfs = (
        _magnitude_stats(period_events),
        _most_and_least_frequent(daily_counts, "event_day", "day"),
        _most_and_least_frequent(region_counts, "region", "region"),
    )
    return reduce(lambda acc, df: acc.join(df, "period", "left"), stats_dfs)


def _magnitude_stats(events: DataFrame) -> DataFrame:
    counts = events.groupBy("period", "mag").agg(
        F.sum("weight").alias("weight"), F.min("date_time").alias("first_time")
    )
    return (
        with_cumulative_weights(counts, "period", "mag", MAGNITUDE_BAND_WIDTH)
        .groupBy("period")
        .agg(
            event_count(),
            weighted_mean("mag", "weight").alias("mean_mag"),
            quantile("mag", 0.5).alias("median_mag"),
            expr("min(struct(-weight, mag)).mag AS mode_mag"),
            F.max("mag").alias("peak_mag"),
            max_by("first_time", "mag").alias("peak_time"),
        )
    )


def _most_and_least_frequent(counts: DataFrame, column: str, suffix: str) -> DataFrame:
    """Return each period's most and least frequent ``column`` value; ties go to the smallest."""
    return counts.groupBy("period").agg(
        expr(f"min(struct(-event_count, {column})).{column} AS busiest_{suffix}"),
        F.max("event_count").alias(f"busiest_{suffix}_count"),
        expr(f"min(struct(event_count, {column})).{column} AS quietest_{suffix}"),
        F.min("event_count").alias(f"quietest_{suffix}_count"),
    )


def compute_monthly_headlines(events: DataFrame) -> DataFrame:
    """Compute headline statistics for every month that has events."""
    return compute_headline_stats(
        materialize(preaggregate_events(events)), event_month()
    ).select(
        format_year_month(col("period")).alias("event_month"),
        "event_count",
        "mean_mag",
        "median_mag",
        "mode_mag",
        "peak_mag",
        "peak_time",
        "busiest_day",
        "quietest_day",
        "busiest_region",
    )


def monthly_report_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly headline statistics for the full history."""
    return compute_monthly_headlines(read_report_events(spark, data_dir))

"""Column expressions and aggregates shared by the reports.

Reports read *weighted* events: each row represents ``weight`` events. A job that builds many tables
can therefore scan the events once with :func:`preaggregate_events` and derive every table from the
result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, lit, stack, trunc, year

from tremorlake.functions.numbers import weighted_mean
from tremorlake.functions.time import format_year_month

PERIOD_KEY = ["report_type", "period_name"]


def event_day() -> Column:
    return col("date_time").cast("date").alias("event_day")


def event_year() -> Column:
    return year("date_time").alias("event_year")


def event_month() -> Column:
    """Return the first day of the event's month."""
    return trunc("date_time", "month").alias("event_month")


def explode_periods(events: DataFrame) -> DataFrame:
    """Emit two rows per event: one for its month ('m', e.g. 2020-01) and one for its year ('y')."""
    month = format_year_month(col("date_time"))
    periods = stack(lit(2), lit("m"), month, lit("y"), left(month, lit(4)))
    return events.select("*", periods.alias(*PERIOD_KEY))


def event_count() -> Column:
    return F.sum("weight").alias("event_count")


def magnitude_figures() -> list[Column]:
    """Return the ``event_count``, ``min_mag``, ``max_mag`` and ``mean_mag`` aggregates."""
    return [
        event_count(),
        F.min("mag").alias("min_mag"),
        F.max("mag").alias("max_mag"),
        weighted_mean("mag", "weight").alias("mean_mag"),
    ]


def combined_figures() -> list[Column]:
    """Return aggregates that roll up rows already aggregated with :func:`magnitude_figures`."""
    return [
        F.sum("event_count").alias("event_count"),
        F.min("min_mag").alias("min_mag"),
        F.max("max_mag").alias("max_mag"),
        weighted_mean("mean_mag", "event_count").alias("mean_mag"),
    ]


def preaggregate_events(events: DataFrame) -> DataFrame:
    """Sum event weights by day, region and magnitude, keeping the earliest timestamp."""
    return (
        events.groupBy(event_day(), "region", "mag")
        .agg(F.min("date_time").alias("date_time"), F.sum("weight").alias("weight"))
        .drop("event_day")
    )

"""Conversions between epoch values, timezone-naive timestamps and strings.

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert a naive timestamp through the
session time zone, which shifts times that fall in a daylight-saving gap. These helpers avoid that.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    convert_timezone,
    date_format,
    dayofmonth,
    floor,
    hour,
    lit,
    minute,
    month,
    substring,
    translate,
    year,
)

EPOCH = datetime(1970, 1, 1)
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def time_literal(moment: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal; ``F.lit`` alone would apply the system time zone."""
    return lit(moment and moment.isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_since_epoch(moment: datetime) -> int:
    """Convert a naive UTC ``datetime`` to whole seconds since the Unix epoch."""
    return (moment - EPOCH) // timedelta(seconds=1)


def epoch_seconds(moment: Column) -> Column:
    """Convert a whole-second timestamp to epoch seconds, which are negative before 1970."""
    return (moment - time_literal(EPOCH)).cast("long")


def from_epoch_seconds(seconds: Column) -> Column:
    return time_literal(EPOCH) + seconds.cast("interval second")


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds, flooring to the second: -1500 becomes 1969-12-31 23:59:58."""
    return from_epoch_seconds(floor(millis / 1000))


def floor_to_minute(moment: Column) -> Column:
    return from_epoch_seconds(floor(epoch_seconds(moment) / 60) * 60)


def utc_to_local(moment: Column, zone: str) -> Column:
    """Convert a UTC timestamp to local time in ``zone`` (a time zone name or offset)."""
    return convert_timezone(lit("UTC"), lit(zone), moment)


def local_to_utc(moment: Column, zone: str) -> Column:
    """Convert a local timestamp in ``zone`` to UTC."""
    return convert_timezone(lit(zone), lit("UTC"), moment)


def iso_text(moment: Column) -> Column:
    """Format a timestamp as ISO 8601, e.g. ``2020-03-04T05:06:07``."""
    return translate(substring(moment.cast("string"), 1, 19), " ", "T")


def format_year_month(date_col: Column) -> Column:
    """Format a date as year and month, e.g. ``2020-01``."""
    return substring(date_col.cast("string"), 1, 7)


def format_month_label(date_col: Column) -> Column:
    """The month of a date, written like ``January-2020``."""
    return date_format(date_col, "MMMM-yyyy")


def format_day_label(date_col: Column) -> Column:
    """Format a date as month, day and year, e.g. ``01/31/2020``."""
    return date_format(date_col, "MM/dd/yyyy")


def date_parts(moment: Column) -> Column:
    """Return year, month, day, hour and minute as an array of strings without leading zeros."""
    extractors = (year, month, dayofmonth, hour, minute)
    return array(*(extract(moment) for extract in extractors)).cast("array<string>")

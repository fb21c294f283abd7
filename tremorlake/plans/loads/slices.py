"""Plan the time slices used to backfill history from each source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from tremorlake.extents import BoundingBox, Period, calendar_periods, periods_between
from tremorlake.functions.time import epoch_seconds, iso_text, seconds_since_epoch
from tremorlake.operators.bisection import bisect_by_row_limit
from tremorlake.operators.ranking import with_row_number
from tremorlake.plans.inputs import read_catalogs
from tremorlake.plans.loads.marks import build_feed_query
from tremorlake.settings import (
    CATALOG_MONTHS,
    CATALOG_YEARS,
    FEED_REQUEST_LIMIT,
    FEED_SLICE_BOUNDS,
    STUDY_BOX,
)
from tremorlake.sources.tables import read_table
from tremorlake.storage.warehouse import FEED, LOCAL

CONSERVATIVE_REQUEST_LIMIT = 500


def count_events_per_slice(events: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Return each period's first second, last second and event count. Periods must not overlap."""
    bounds = {
        slice_no: (f"TIMESTAMP_NTZ '{period.start}'", f"TIMESTAMP_NTZ '{period.end}'")
        for slice_no, period in enumerate(sorted(periods), start=1)
    }
    values_sql = ", ".join(
        f"({slice_no}, {start}, {end} - INTERVAL 1 SECOND)"
        for slice_no, (start, end) in bounds.items()
    )
    when_clauses = " ".join(
        f"WHEN date_time >= {start} AND date_time < {end} THEN {slice_no}"
        for slice_no, (start, end) in bounds.items()
    )
    slices = events.sparkSession.sql(
        f"VALUES {values_sql} AS t(slice_no, first_second, last_second)"
    )
    counts = events.groupBy(expr(f"CASE {when_clauses} END").alias("slice_no")).agg(
        count("*").alias("event_count")
    )
    return slices.join(counts, "slice_no", "left").fillna({"event_count": 0})


def plan_fixed_slices(
    feed_events: DataFrame,
    local_events: DataFrame,
    feed_periods: Sequence[Period],
    local_periods: Sequence[Period],
    bbox: BoundingBox = STUDY_BOX,
    request_limit: int = FEED_REQUEST_LIMIT,
) -> DataFrame:
    """Return the backfill slices for both sources.

    Feed slices also include their query string and whether they exceed ``request_limit``.
    """
    first_second = col("first_second")
    last_second = col("last_second")
    common_columns = (
        "slice_no",
        iso_text(first_second).alias("start_text"),
        iso_text(last_second).alias("end_text"),
        "event_count",
    )
    feed_slices = count_events_per_slice(feed_events, feed_periods).select(
        lit(FEED).alias("catalog_name"),
        *common_columns,
        (col("event_count") > request_limit).alias("over_limit"),
        build_feed_query(bbox, starttime=first_second, endtime=last_second).alias(
            "request_text"
        ),
    )
    local_slices = count_events_per_slice(local_events, local_periods).select(
        lit(LOCAL).alias("catalog_name"), *common_columns
    )
    return feed_slices.unionByName(local_slices, allowMissingColumns=True)


def plan_adaptive_slices(
    events: DataFrame, period: Period, row_limits: Sequence[int]
) -> DataFrame:
    """For each row limit, bisect ``period`` until every slice fits, and number the slices."""
    event_times = events.filter(period.contains()).select(
        epoch_seconds(col("date_time")).alias("value")
    )
    start = seconds_since_epoch(period.start)
    end = seconds_since_epoch(period.end)
    slices = bisect_by_row_limit(event_times, start, end, row_limits)
    return with_row_number(
        slices, ["start"], "slice_no", group=["row_limit"]
    ).selectExpr(
        "row_limit",
        "int(slice_no) AS slice_no",
        "start AS start_s",
        "end AS end_s",
        "depth AS split_count",
        "rows AS event_count",
    )


def backfill_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fixed backfill slices for both sources, with the stored event count of each."""
    return plan_fixed_slices(
        *read_catalogs(spark, data_dir),
        periods_between(FEED_SLICE_BOUNDS),
        calendar_periods(CATALOG_YEARS, CATALOG_MONTHS),
    )


def adaptive_backfill_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed backfill slices sized for its request limit and for a more conservative limit."""
    return plan_adaptive_slices(
        read_table(spark, data_dir, "feed_events"),
        Period(FEED_SLICE_BOUNDS[0], FEED_SLICE_BOUNDS[-1]),
        (FEED_REQUEST_LIMIT, CONSERVATIVE_REQUEST_LIMIT),
    )

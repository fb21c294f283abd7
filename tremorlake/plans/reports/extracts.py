"""Event-level extracts and views for reports and analysts."""

from pyspark.sql import DataFrame, SparkSession

from tremorlake.extents import Period
from tremorlake.operators.ranking import with_row_number
from tremorlake.plans.inputs import EVENT_ORDER, read_all_events, read_report_events
from tremorlake.settings import REPORT_MONTH, REPORT_YEAR

ALL_EVENTS_VIEW = "all_events"
_EXTRACT_COLUMNS = ("mag", "date_time", "lat", "lon", "region")


def register_temp_view(events: DataFrame, name: str = ALL_EVENTS_VIEW) -> DataFrame:
    """Register the events as the temporary view ``name`` and return it."""
    events.createOrReplaceTempView(name)
    return events.sparkSession.table(name)


def extract_period(events: DataFrame, period: Period) -> DataFrame:
    """Return the report columns of a period's events, with row numbers in chronological order."""
    in_period = events.filter(period.contains()).select(
        "catalog_name", "id", *_EXTRACT_COLUMNS
    )
    return with_row_number(in_period, EVENT_ORDER, "row_no").select(
        "row_no", *_EXTRACT_COLUMNS
    )


def all_events_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the union of both stored catalogs as the temporary view ``all_events``."""
    return register_temp_view(read_all_events(spark, data_dir))


def yearly_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input events for the yearly report."""
    year = Period.year(REPORT_YEAR)
    return extract_period(read_report_events(spark, data_dir, year), year)


def monthly_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input events for the monthly report."""
    month = Period.month(REPORT_YEAR, REPORT_MONTH)
    return extract_period(read_report_events(spark, data_dir, month), month)

"""The end-to-end daily job: load both catalogs, then refresh the reports whose events changed.

The tables under ``reports/all`` cover every month and year, and ``reports/all/input`` is a snapshot
of the events they were built from. Diffing against that snapshot detects every later change,
whichever job made it, even if a run is interrupted between the loads and the report refresh.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnull, lit, struct, xxhash64

from tremorlake.extents import BoundingBox
from tremorlake.operators.calendar import fill_missing_days
from tremorlake.operators.containment import PolygonGrid
from tremorlake.operators.execution import run_concurrently
from tremorlake.plans.inputs import (
    EVENT_ORDER,
    read_region_grid,
    create_seeded_warehouse,
    read_warehouse_report_events,
)
from tremorlake.plans.loads.scheduled import run_delta_loads
from tremorlake.plans.reports.headlines import compute_headline_stats
from tremorlake.plans.reports.measures import (
    PERIOD_KEY,
    combined_figures,
    event_day,
    event_month,
    explode_periods,
    magnitude_figures,
)
from tremorlake.plans.reports.regions import rank_regions
from tremorlake.settings import AS_OF, STUDY_BOX
from tremorlake.sources.tables import read_table
from tremorlake.storage.scratch import materialize
from tremorlake.storage.warehouse import Warehouse

REPORTS_PATH = "reports/all"

_INPUT_COLUMNS = ("mag", "date_time", "lat", "lon", "region")
_SUMMARY_COLUMNS = (
    "event_count",
    "mean_mag",
    "median_mag",
    "mode_mag",
    "peak_mag",
    "peak_time",
    "peak_region",
    "busiest_day",
    "quietest_day",
    "busiest_region",
    "quietest_region",
)


def run_loads_and_refresh_reports(
    warehouse: Warehouse,
    documents: DataFrame,
    pages: DataFrame,
    grid: PolygonGrid,
    as_of: date,
    bbox: BoundingBox = STUDY_BOX,
    reports_path: str = REPORTS_PATH,
) -> DataFrame:
    """Run the delta loads and return :func:`refresh_reports`. A rerun returns the same rows."""
    snapshot_table = warehouse.table(f"{reports_path}/input")
    if snapshot_table.current() is None:
        events = read_warehouse_report_events(warehouse)
        _write_report_tables(
            events,
            lambda name, df: warehouse.table(f"{reports_path}/{name}").replace(df),
        )
        snapshot_table.replace(events.select(*_INPUT_COLUMNS))
    loads = run_delta_loads(warehouse, documents, pages, grid, as_of, bbox)
    run_id = "_".join(sorted(row.run_id for row in loads.select("run_id").collect()))
    return refresh_reports(warehouse, run_id, reports_path)


def refresh_reports(
    warehouse: Warehouse, run_id: str, reports_path: str = REPORTS_PATH
) -> DataFrame:
    """Overwrite changed periods in the report tables; return their change counts and headlines."""
    snapshot_table, changes_table = (
        warehouse.table(f"{reports_path}/{name}") for name in ("input", "changed")
    )
    if snapshot_table.written_by(run_id) is None:
        events = read_warehouse_report_events(warehouse)
        changed_periods = changes_table.replace(
            find_changed_periods(snapshot_table.read(), events), run_id
        )
        changed_years = changed_periods.selectExpr(
            "int(left(period_name, 4)) AS changed_year"
        )
        changed_year_events = events.join(
            changed_years, expr("year(date_time) = changed_year"), "left_semi"
        )

        def overwrite_changed_periods(name: str, df: DataFrame) -> DataFrame:
            table = warehouse.table(f"{reports_path}/{name}")
            unchanged = table.read().join(changed_periods, PERIOD_KEY, "left_anti")
            return table.replace(
                unchanged.unionByName(
                    df.join(changed_periods, PERIOD_KEY, "left_semi")
                ),
                run_id,
            )

        _write_report_tables(changed_year_events, overwrite_changed_periods)
        snapshot_table.replace(events.select(*_INPUT_COLUMNS), run_id)
    headlines = warehouse.table(f"{reports_path}/headlines").written_by(run_id)
    refreshed = changes_table.written_by(run_id).join(
        headlines[*PERIOD_KEY, *_SUMMARY_COLUMNS], PERIOD_KEY, "left"
    )
    return refreshed.fillna({"event_count": 0})


def find_changed_periods(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the months and years whose input changed, with previous, added and removed row counts.

    Daily checksums identify the changed days, so only those days' events are shuffled and compared.
    """
    signed_events = before.select(
        *_INPUT_COLUMNS, event_day(), lit(-1).alias("sign")
    ).union(after.select(*_INPUT_COLUMNS, event_day(), lit(1)))
    # xxhash64 skips nulls, so also hash a null flag for each column.
    row_hash = xxhash64(*_INPUT_COLUMNS, *map(isnull, _INPUT_COLUMNS)).cast(
        "decimal(20)"
    )
    daily_checksums = materialize(
        signed_events.groupBy("event_day").agg(
            count_if(col("sign") < 0).alias("count_before"),
            F.sum(row_hash * col("sign")).alias("imbalance"),
        )
    )
    row_deltas = (
        signed_events.join(
            daily_checksums.filter("imbalance != 0"), "event_day", "left_semi"
        )
        .groupBy(*_INPUT_COLUMNS)
        .agg(F.sum("sign").alias("surplus"))
        .selectExpr("date_time", "0L AS count_before", "surplus")
    )
    previous_counts = daily_checksums.selectExpr(
        "cast(event_day AS timestamp_ntz)", "count_before", "0L"
    )
    return (
        explode_periods(row_deltas.union(previous_counts))
        .groupBy(*PERIOD_KEY)
        .agg(
            F.sum("count_before").alias("count_before"),
            expr("sum(greatest(surplus, 0)) AS added_count"),
            expr("sum(greatest(-surplus, 0)) AS removed_count"),
        )
        .filter("added_count + removed_count > 0")
    )


def _write_report_tables(
    events: DataFrame, write_table: Callable[[str, DataFrame], DataFrame]
) -> None:
    """Build the headline, daily and region tables by month and year, and call ``write_table`` on each.

    Events are aggregated before being exploded into month and year rows. The headlines reuse the
    day and region counts from the other two tables, as returned by ``write_table``.
    """
    spark = events.sparkSession
    totals, magnitudes = run_concurrently(
        spark,
        lambda: explode_periods(materialize(_aggregate_by_day_and_region(events))),
        lambda: explode_periods(materialize(_aggregate_monthly_magnitudes(events))),
    )
    daily_totals = totals.filter("event_day IS NOT NULL").select(
        *PERIOD_KEY, "event_day", "event_count", "min_mag", "max_mag", "mean_mag"
    )
    daily_stats, region_stats = run_concurrently(
        spark,
        partial(write_table, "daily", fill_missing_days(daily_totals, PERIOD_KEY)),
        partial(
            write_table,
            "regions",
            rank_regions(totals, *PERIOD_KEY, measures=combined_figures),
        ),
    )
    peak_regions = magnitudes.groupBy(*PERIOD_KEY).agg(
        expr("min(struct(-mag, earliest)).earliest.region AS peak_region")
    )
    headline_stats = compute_headline_stats(
        magnitudes, col("period_name"), daily_stats, region_stats
    )
    write_table(
        "headlines",
        peak_regions.join(headline_stats, expr("period = period_name")).drop("period"),
    )


def _aggregate_by_day_and_region(events: DataFrame) -> DataFrame:
    """Compute magnitude statistics by day (null ``region``) and by month and region (null day)."""
    grouping_sets = [["event_day"], ["event_month", "region"]]
    return (
        events.select("*", event_day(), event_month())
        .groupingSets(grouping_sets, "event_day", "event_month", "region")
        .agg(F.min("date_time").alias("date_time"), *magnitude_figures())
        .drop("event_month")
    )


def _aggregate_monthly_magnitudes(events: DataFrame) -> DataFrame:
    """Sum weights by month and magnitude, keeping the ``earliest`` event and its region."""
    earliest = F.min(struct(*EVENT_ORDER, "region")).alias("earliest")
    return (
        events.groupBy(event_month(), "mag")
        .agg(earliest, F.sum("weight").alias("weight"))
        .select("mag", "weight", "earliest", "earliest.date_time")
    )


def load_and_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute one scheduled run and return the months and years whose reports were refreshed."""
    return run_loads_and_refresh_reports(
        create_seeded_warehouse(spark, data_dir),
        read_table(spark, data_dir, "feed_documents"),
        read_table(spark, data_dir, "catalog_pages"),
        read_region_grid(spark, data_dir),
        AS_OF,
    )

"""Reports for a single month or year."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, zeroifnull

from tremorlake.extents import Period
from tremorlake.functions.numbers import round_half_even
from tremorlake.functions.time import format_day_label, format_month_label
from tremorlake.operators.execution import run_concurrently
from tremorlake.operators.polygons import aggregate_region_geometry
from tremorlake.plans.geography.layers import export_regions
from tremorlake.plans.inputs import EVENT_ORDER, read_regions, read_report_events
from tremorlake.plans.reports.daily import build_daily_table, to_local_time
from tremorlake.plans.reports.distribution import (
    estimate_kernel_density,
    histogram,
    count_by_magnitude,
)
from tremorlake.plans.reports.headlines import compute_headline_stats
from tremorlake.plans.reports.maps import (
    MAP_STYLES,
    build_period_choropleths,
    build_choropleth,
    write_map,
)
from tremorlake.plans.reports.measures import (
    PERIOD_KEY,
    preaggregate_events,
    event_year,
)
from tremorlake.plans.reports.regions import build_region_table
from tremorlake.settings import REPORT_MONTH, REPORT_YEAR
from tremorlake.storage.scratch import materialize
from tremorlake.storage.warehouse import Warehouse

MONTHLY = "monthly"
YEARLY = "yearly"

_HEADLINE_TEMPLATE = """\
Events:          {event_count}
Magnitude:       mean {mean_mag:g}, median {median_mag:g}, mode {mode_mag:g}
Largest:         {peak_mag:g} at {peak_time} in {peak_region}
Busiest day:     {busiest_day} ({busiest_day_count})
Quietest day:    {quietest_day} ({quietest_day_count})
Busiest region:  {busiest_region} ({busiest_region_count})
Quietest region: {quietest_region} ({quietest_region_count})"""


def get_report_period(report_type: str, year: int, month: int | None = None) -> Period:
    """Return the period a report covers. Raises ``ValueError`` for an invalid type or month."""
    if report_type not in (MONTHLY, YEARLY):
        raise ValueError(f"a report is {MONTHLY!r} or {YEARLY!r}, not {report_type!r}")
    if (report_type == MONTHLY) != (month is not None):
        raise ValueError("a monthly report needs a month, and a yearly one takes none")
    return Period.year(year) if month is None else Period.month(year, month)


def _format_period_name(year: int, month: int | None) -> str:
    return f"{year:04d}-{month:02d}" if month else f"{year:04d}"


def write_report(
    warehouse: Warehouse,
    events: DataFrame,
    regions: DataFrame,
    report_type: str,
    year: int,
    month: int | None = None,
    zone: str | None = None,
) -> DataFrame:
    """Write a period's report and return its single row of headline statistics.

    The tables ``headlines``, ``daily``, ``regions``, ``histogram`` and ``density`` and the GeoJSON
    layers ``polygons``, ``activity_map`` and ``quieter_map`` are written under ``reports/<year>``
    or ``reports/<year>-<month>``. Times are UTC unless a time ``zone`` is given.
    """
    period = get_report_period(report_type, year, month)
    period_events = (
        to_local_time(events, period, zone)
        if zone
        else events.filter(period.contains())
    )
    preaggregated = materialize(preaggregate_events(period_events))
    report_dir = f"reports/{_format_period_name(year, month)}"

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return warehouse.table(f"{report_dir}/{name}").replace(df)

    def write_distribution() -> None:
        counts = count_by_magnitude(preaggregated, event_year())
        write_table("histogram", histogram(counts))
        write_table("density", estimate_kernel_density(counts))

    def write_layer(name: str) -> None:
        choropleth = build_choropleth(preaggregated, regions, MAP_STYLES[name])
        write_map(choropleth, warehouse.path(f"{report_dir}/{name}_map"))

    label_cols = (
        [_month_of_second_event(preaggregated).alias("period_label")] if month else []
    )
    headlines, *_ = run_concurrently(
        warehouse.spark,
        lambda: write_table(
            "headlines",
            _build_headline_row(period_events, preaggregated).select(*label_cols, "*"),
        ),
        lambda: write_table("daily", build_daily_table(preaggregated)),
        lambda: write_table("regions", build_region_table(preaggregated, regions)),
        lambda: export_regions(regions, warehouse.path(f"{report_dir}/polygons")),
        write_distribution,
        *(partial(write_layer, name) for name in MAP_STYLES),
    )
    return headlines


def publish_period_maps(
    warehouse: Warehouse,
    events: DataFrame,
    regions: DataFrame,
    report_type: str,
    year: int,
    month: int | None = None,
) -> DataFrame:
    """Write and return ``reports/map_layers``; export one period's maps to its report directory."""
    get_report_period(report_type, year, month)
    period_name = _format_period_name(year, month)
    layers = warehouse.table("reports/map_layers").replace(
        build_period_choropleths(events, regions)
    )
    geometries = aggregate_region_geometry(regions).select("region", "rings")
    period_layers = layers.filter(col("period_name") == period_name).join(
        geometries, "region"
    )
    for name in MAP_STYLES:
        choropleth = period_layers.filter(col("map_name") == name).drop(
            *PERIOD_KEY, "map_name"
        )
        write_map(choropleth, warehouse.path(f"reports/{period_name}/{name}_map"))
    return layers


def _build_headline_row(events: DataFrame, preaggregated: DataFrame) -> DataFrame:
    """Return exactly one row of headline statistics, even for a period with no events."""
    stats = compute_headline_stats(preaggregated, event_year()).drop("period")
    columns = []
    for name in stats.columns:
        columns += [name, "peak_region"] if name == "peak_time" else [name]
    peak_event = events.orderBy(desc("mag"), *EVENT_ORDER).limit(1)
    return (
        stats.selectExpr(*(f"first({name}) AS {name}" for name in stats.columns))
        .withColumns(
            {
                "event_count": zeroifnull("event_count"),
                "mean_mag": round_half_even(col("mean_mag"), 2),
                "peak_region": peak_event.select("region").scalar(),
            }
        )
        .select(*columns)
    )


def _month_of_second_event(preaggregated: DataFrame) -> Column:
    """Return the month label of the second-earliest event, or of the first if there is only one."""
    second_time_expr = (
        "if(min_by(weight, date_time) > 1, min(date_time), max(date_time))"
    )
    earliest_rows = preaggregated.orderBy("date_time").limit(2)
    return earliest_rows.select(
        format_month_label(expr(f"date({second_time_expr})"))
    ).scalar()


def format_headlines(headlines: DataFrame) -> str:
    """Format a report's headline row as multi-line text for a terminal or a message."""
    day_labels = {
        name: format_day_label(col(name)) for name in ("busiest_day", "quietest_day")
    }
    stats = headlines.withColumns(day_labels).first().asDict()
    return _HEADLINE_TEMPLATE.format(**stats) if stats["event_count"] else "No events."


def monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report month's tables and maps, and return its headline statistics."""
    events = read_report_events(
        spark, data_dir, Period.month(REPORT_YEAR, REPORT_MONTH)
    )
    regions = read_regions(spark, data_dir)
    return write_report(
        Warehouse.fresh(spark), events, regions, MONTHLY, REPORT_YEAR, REPORT_MONTH
    )


def yearly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report year's tables and maps, and return its headline statistics."""
    events = read_report_events(spark, data_dir, Period.year(REPORT_YEAR))
    regions = read_regions(spark, data_dir)
    return write_report(Warehouse.fresh(spark), events, regions, YEARLY, REPORT_YEAR)


def period_map_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both maps for every month and year, and publish the report month's maps as GeoJSON."""
    events = read_report_events(spark, data_dir)
    regions = read_regions(spark, data_dir)
    period_args = (MONTHLY, REPORT_YEAR, REPORT_MONTH)
    return publish_period_maps(Warehouse.fresh(spark), events, regions, *period_args)

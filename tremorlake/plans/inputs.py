"""Input readers and filters shared by most jobs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tremorlake.extents import Period
from tremorlake.functions.numbers import is_finite_at_least, is_finite, is_positive
from tremorlake.functions.sphere import position
from tremorlake.operators.cleaning import (
    CATALOG_REQUIRED_RULES,
    first_violation,
    parse_catalog_cells,
)
from tremorlake.operators.containment import PolygonGrid
from tremorlake.operators.execution import filter_without_pushdown
from tremorlake.operators.polygons import parse_polygon_layer
from tremorlake.settings import REPORT_MIN_MAG
from tremorlake.sources.tables import read_table
from tremorlake.storage.warehouse import EVENT_TABLES, FEED, LOCAL, Warehouse

# Tie-break order for events: earliest first, then the feed catalog, then the smallest id.
EVENT_ORDER = ("date_time", "catalog_name", "id")


def union_catalogs(
    feed: DataFrame, local: DataFrame, periods: Mapping[str, Period] | None = None
) -> DataFrame:
    """Union the two stored catalogs, adding ``catalog_name`` to identify each row's source.

    Events are not deduplicated, so an earthquake in both catalogs appears twice. ``periods``
    restricts a catalog to the time range in which it is considered reliable.
    """
    periods = periods or {}
    feed, local = (
        (events.filter(periods[name].contains()) if name in periods else events).select(
            lit(name).alias("catalog_name"), "*"
        )
        for name, events in ((FEED, feed), (LOCAL, local))
    )
    return feed.unionByName(local, allowMissingColumns=True)


def filter_reportable(events: DataFrame, min_mag: float = REPORT_MIN_MAG) -> DataFrame:
    """Keep events with a finite magnitude of at least ``min_mag`` and add a ``weight`` of 1."""
    return events.filter(is_finite_at_least("mag", min_mag)).selectExpr(
        "*", "1L AS weight"
    )


def filter_valid_coordinates(events: DataFrame) -> DataFrame:
    """Keep events with a finite ``lon`` and ``lat``."""
    return events.filter(is_finite("lon") & is_finite("lat"))


def with_spherical_position(events: DataFrame) -> DataFrame:
    """Keep events with valid coordinates and add the :mod:`tremorlake.functions.sphere` position."""
    return filter_valid_coordinates(events).withColumns(position())


def filter_region_tagged(events: DataFrame) -> DataFrame:
    """Keep events with a non-null ``region``."""
    return events.filter("region IS NOT NULL")


def parse_catalog_events(raw_cells: DataFrame) -> DataFrame:
    """Parse raw catalog cells into typed events, dropping rows that every load would reject."""
    is_valid = first_violation(CATALOG_REQUIRED_RULES).isNull() & is_positive("mag")
    return filter_without_pushdown(parse_catalog_cells(raw_cells), is_valid)


def read_catalogs(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read the stored feed and local catalogs, optionally filtered to ``period``."""
    feed, local = (
        read_table(spark, data_dir, name, period) for name in EVENT_TABLES.values()
    )
    return feed, local


def read_all_events(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    return union_catalogs(*read_catalogs(spark, data_dir, period))


def read_report_events(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    return filter_reportable(read_all_events(spark, data_dir, period))


def read_warehouse_report_events(
    warehouse: Warehouse, period: Period | None = None
) -> DataFrame:
    feed, local = (
        warehouse.events(catalog).read(period=period) for catalog in EVENT_TABLES
    )
    return filter_reportable(union_catalogs(feed, local))


def read_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_polygon_layer(read_table(spark, data_dir, "region_polygons"))


def read_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_polygon_layer(
        read_table(spark, data_dir, "district_polygons"), "district"
    )


def read_region_grid(spark: SparkSession, data_dir: str) -> PolygonGrid:
    return PolygonGrid.build(read_regions(spark, data_dir))


def create_seeded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse seeded from the event tables in ``data_dir``, leaving them unmodified."""
    seed_tables = {
        name: read_table(spark, data_dir, name) for name in EVENT_TABLES.values()
    }
    return Warehouse.fresh(spark, **seed_tables)

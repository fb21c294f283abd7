"""Map datasets: region choropleths, heatmap grids and point samples."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    explode,
    expr,
    format_string,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from tremorlake.extents import Period
from tremorlake.operators.polygons import aggregate_region_geometry
from tremorlake.operators.ranking import top_n_per_group
from tremorlake.plans.inputs import (
    filter_valid_coordinates,
    read_regions,
    read_report_events,
    filter_reportable,
    filter_region_tagged,
)
from tremorlake.plans.reports.measures import (
    PERIOD_KEY,
    explode_periods,
    magnitude_figures,
)
from tremorlake.plans.reports.regions import rank_regions
from tremorlake.settings import REPORT_YEAR
from tremorlake.sources.tables import read_table
from tremorlake.storage.geojson import write_polygons
from tremorlake.storage.scratch import materialize
from tremorlake.storage.warehouse import Warehouse

# Marker tooltip, formatted with the region name, event count and maximum magnitude.
TOOLTIP_TEMPLATE = (
    "<b>Region: </b>%s<br> <b>Count: </b>%s<br> <b>Maximum Magnitude: </b>%s<br>"
)


class ChoroplethStyle(NamedTuple):
    """Color and marker settings for a choropleth map.

    Attributes:
        classes: number of equal-interval color classes between the minimum and maximum count.
        leave_out: number of busiest regions to leave blank, so the rest remain distinguishable.
        markers: number of busiest remaining regions that get a tooltip; all by default.
    """

    classes: int
    leave_out: int = 0
    markers: int | None = None


MAP_STYLES = {
    "activity": ChoroplethStyle(classes=9, markers=2),
    "quieter": ChoroplethStyle(classes=6, leave_out=3),
}


def _assign_color_classes(
    ranked_regions: DataFrame, style: ChoroplethStyle, *period_cols: str
) -> DataFrame:
    """Filter to the regions that ``style`` displays and add ``color_class`` and ``tooltip``."""
    num_classes, num_excluded, num_markers = style
    period_window = Window.partitionBy(*period_cols)
    rank = col("activity_rank")
    has_marker = (
        lit(True) if num_markers is None else rank <= num_excluded + num_markers
    )
    tooltip = format_string(TOOLTIP_TEMPLATE, "region", "event_count", "max_mag")
    bin_expr = f"({num_classes} * (event_count - least)) div greatest(most - least, 1)"
    return (
        ranked_regions.filter(rank > num_excluded)
        .withColumns(
            {
                "least": F.min("event_count").over(period_window),
                "most": F.max("event_count").over(period_window),
            }
        )
        .withColumn("color_class", expr(f"int(least({num_classes}, 1 + {bin_expr}))"))
        .withColumn("tooltip", when(has_marker, tooltip))
        .drop("least", "most")
    )


def build_choropleth(
    events: DataFrame, regions: DataFrame, style: ChoroplethStyle
) -> DataFrame:
    """Return every region with its centroid and ``rings``, plus its statistics and color, if any."""
    region_stats = _assign_color_classes(rank_regions(events), style)
    return (
        aggregate_region_geometry(regions)
        .drop("area")
        .join(region_stats, "region", "left")
    )


def build_period_choropleths(events: DataFrame, regions: DataFrame) -> DataFrame:
    """Build both :data:`MAP_STYLES` maps for every month and year with region-tagged events."""
    ranked_regions = materialize(rank_regions(explode_periods(events), *PERIOD_KEY))
    choropleths = (
        _assign_color_classes(ranked_regions, style, *PERIOD_KEY).withColumn(
            "map_name", lit(name)
        )
        for name, style in MAP_STYLES.items()
    )
    # Safe to collect into one array: there is at most one entry per calendar month and year.
    periods = ranked_regions.select(collect_set(struct(*PERIOD_KEY))).scalar()
    join_keys = [*PERIOD_KEY, "map_name", "region"]
    return (
        aggregate_region_geometry(regions)
        .select("region", "lat", "lon", inline(periods))
        .withColumn("map_name", explode(lit(list(MAP_STYLES))))
        .join(reduce(DataFrame.union, choropleths), join_keys, "left")
    )


def write_map(choropleth: DataFrame, path: str) -> None:
    """Write a choropleth as a single GeoJSON collection, with one feature per polygon ring."""
    write_polygons(choropleth.withColumn("ring", explode("rings")).drop("rings"), path)


def publish_map(choropleth: DataFrame, path: str) -> DataFrame:
    """Write a choropleth with :func:`write_map` and return its rows without the polygons."""
    layer = materialize(choropleth)
    write_map(layer, path)
    return layer.drop("rings")


def build_heatmap_grid(
    events: DataFrame, cells_per_degree: Sequence[int] = (4, 16, 64)
) -> DataFrame:
    """Aggregate events per grid cell at several zoom levels in a single scan."""
    return (
        filter_valid_coordinates(events)
        .withColumn("cells_per_degree", explode(lit(list(cells_per_degree))))
        .groupBy(
            "cells_per_degree",
            expr("int(floor(lon * cells_per_degree)) AS cell_x"),
            expr("int(floor(lat * cells_per_degree)) AS cell_y"),
        )
        .agg(*magnitude_figures(), avg("depth").alias("mean_depth"))
        .drop("min_mag")
    )


def sample_points(
    events: DataFrame, sample_size: int = 200, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` events per region, with weights that sum to its event count.

    Selects the events with the lowest id hashes, so the sample is uniform and deterministic
    regardless of row order or task retries.
    """
    points = filter_region_tagged(filter_valid_coordinates(events)).select(
        "id", "region", "date_time", "lat", "lon", "mag"
    )
    weights = points.groupBy("region").agg(
        expr(f"count(*) / least(count(*), {sample_size}) AS sample_weight")
    )
    sampled = top_n_per_group(
        points, "region", [xxhash64(lit(seed), "id"), "id"], sample_size, "draw"
    )
    return sampled.join(weights, "region").select(*points.columns, "sample_weight")


def _publish_report_year_map(
    spark: SparkSession, data_dir: str, map_name: str
) -> DataFrame:
    events = read_report_events(spark, data_dir, Period.year(REPORT_YEAR))
    choropleth = build_choropleth(
        events, read_regions(spark, data_dir), MAP_STYLES[map_name]
    )
    return publish_map(choropleth, Warehouse.fresh(spark).path(f"{map_name}_map"))


def activity_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report year's map of all regions, with markers on the two busiest."""
    return _publish_report_year_map(spark, data_dir, "activity")


def quieter_regions_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report year's map with the three busiest regions left blank."""
    return _publish_report_year_map(spark, data_dir, "quieter")


def epicenter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heatmap layers for the full history at three zoom levels."""
    return build_heatmap_grid(read_report_events(spark, data_dir))


def map_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample of feed events per region, for maps that cannot render them all."""
    return sample_points(filter_reportable(read_table(spark, data_dir, "feed_events")))

"""Load the region dimension from KML maps and tag stored events with their regions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, lit

from tremorlake.functions.planar import rings_to_wkt
from tremorlake.operators.containment import PolygonGrid
from tremorlake.operators.execution import run_concurrently, filter_without_pushdown
from tremorlake.operators.polygons import parse_polygon_layer
from tremorlake.operators.ranking import latest_per_key
from tremorlake.plans.inputs import read_region_grid, create_seeded_warehouse
from tremorlake.plans.loads.steps import Load
from tremorlake.sources.kml import MALFORMED, parse_placemarks
from tremorlake.sources.tables import read_table
from tremorlake.storage.scratch import materialize
from tremorlake.storage.versions import new_run_id
from tremorlake.storage.warehouse import FEED, LOCAL, Warehouse


class InvalidRegionMapError(RuntimeError):
    """Raised when a region map is empty or malformed and must not replace the stored regions."""


def read_kml_regions(
    warehouse: Warehouse, kml_files: DataFrame, always_multi: bool = False
) -> DataFrame:
    """Parse regions from KML files, writing invalid placemarks and why to ``skipped_placemarks``.

    Regions are deduplicated by name, keeping the last placemark in the latest file.
    ``wkt`` holds all of a region's parts, and ``ring`` holds the first.
    """
    placemarks = materialize(parse_placemarks(kml_files))
    warehouse.table("skipped_placemarks").replace(
        placemarks.filter("problem IS NOT NULL").drop("rings")
    )
    return latest_per_key(
        placemarks.filter("problem IS NULL"), ["name"], ["map_id", "position"]
    ).select(
        col("name").alias("region"),
        "map_id",
        get("rings", 0).alias("ring"),
        rings_to_wkt("rings", always_multi).alias("wkt"),
    )


def load_regions(
    warehouse: Warehouse,
    kml_files: DataFrame,
    run_id: str | None = None,
    always_multi: bool = False,
) -> DataFrame:
    """Overwrite the region table with the result of :func:`read_kml_regions` and return it.

    Raises :class:`InvalidRegionMapError` if the map has no valid regions.
    """
    return _write_regions(
        warehouse, read_kml_regions(warehouse, kml_files, always_multi), run_id
    )


def replace_regions_and_retag(warehouse: Warehouse, kml_files: DataFrame) -> DataFrame:
    """Overwrite the regions, retag all stored events, and return those whose region changed.

    A malformed file would remove its regions from every event, so it raises
    :class:`InvalidRegionMapError` before any region or event is modified.
    """
    regions = read_kml_regions(warehouse, kml_files)
    skipped_placemarks = warehouse.table("skipped_placemarks").read()
    if malformed_row := skipped_placemarks.filter(col("problem") == MALFORMED).first():
        raise InvalidRegionMapError(f"{malformed_row.file_path} is not well-formed")
    _write_regions(warehouse, regions)
    return retag_events(warehouse, load_region_grid(warehouse))


def _write_regions(
    warehouse: Warehouse, regions: DataFrame, run_id: str | None = None
) -> DataFrame:
    if regions.isEmpty():
        raise InvalidRegionMapError(
            "the map holds no usable region; see the table skipped_placemarks"
        )
    return warehouse.regions.replace(regions, run_id)


def load_region_grid(warehouse: Warehouse) -> PolygonGrid:
    return PolygonGrid.build(parse_polygon_layer(warehouse.regions.read()))


def backfill_missing_regions(
    warehouse: Warehouse, catalog: str, grid: PolygonGrid, run_id: str | None = None
) -> DataFrame:
    """Tag the stored events that have no region, and return the log entry.

    Existing region tags are preserved. Events that match no polygon are written to the table
    ``<catalog>_untagged``.
    """
    load = Load(warehouse, catalog, run_id)
    if (log_entry := load.log_entry()) is not None:
        return log_entry
    tagged_events = grid.tag(load.stored().filter("region IS NULL"))
    matched_events = filter_without_pushdown(tagged_events, col("match_count") > 0)
    staged_events = warehouse.staging(catalog).replace(matched_events, load.run_id)
    changes = load.apply(staged_events.withColumn("load_action", lit("replaced")))
    unmatched_events = (
        load.table.read().filter("region IS NULL").select("id", "lat", "lon")
    )
    return load.log(
        staged_events,
        changes,
        warehouse.table(f"{catalog}_untagged").replace(unmatched_events),
    )


def retag_events(
    warehouse: Warehouse, grid: PolygonGrid, run_id: str | None = None
) -> DataFrame:
    """Retag both stored catalogs after a map update and return the events whose region changed."""
    run_id = run_id or new_run_id()

    def retag_catalog(catalog: str) -> DataFrame:
        table = warehouse.events(catalog)
        tagged_events = grid.tag(
            table.read(before=run_id).withColumn("old_region", col("region"))
        )
        changes = filter_without_pushdown(
            tagged_events.drop("match_count"), expr("NOT region <=> old_region")
        )
        changes = warehouse.changes(catalog).replace(changes, run_id)
        table.upsert(changes, run_id)
        return changes.selectExpr(
            f"'{catalog}' AS catalog_name", "id", "old_region", "region AS new_region"
        )

    feed_changes, local_changes = run_concurrently(
        warehouse.spark, partial(retag_catalog, FEED), partial(retag_catalog, LOCAL)
    )
    return feed_changes.unionByName(local_changes)


def region_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the region table from the KML maps and return it."""
    return load_regions(
        Warehouse.fresh(spark), read_table(spark, data_dir, "region_files")
    )


def region_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored feed table after backfilling missing regions."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    backfill_missing_regions(warehouse, FEED, read_region_grid(spark, data_dir))
    return warehouse.events(FEED).read()


def region_retag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored events whose region changes when retagged with the current polygons."""
    return retag_events(
        create_seeded_warehouse(spark, data_dir), read_region_grid(spark, data_dir)
    )

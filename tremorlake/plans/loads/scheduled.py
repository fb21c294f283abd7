"""Scheduled job that incrementally loads both event tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from tremorlake.extents import BoundingBox
from tremorlake.operators.containment import PolygonGrid
from tremorlake.operators.execution import run_concurrently
from tremorlake.plans.inputs import read_region_grid, create_seeded_warehouse
from tremorlake.plans.loads.catalog import load_catalog_delta
from tremorlake.plans.loads.feed import load_feed_delta
from tremorlake.settings import AS_OF, STUDY_BOX
from tremorlake.sources.tables import read_table
from tremorlake.storage.warehouse import Warehouse


def run_delta_loads(
    warehouse: Warehouse,
    documents: DataFrame,
    pages: DataFrame,
    grid: PolygonGrid,
    as_of: date,
    bbox: BoundingBox = STUDY_BOX,
    run_id: str = "delta",
) -> DataFrame:
    """Run the incremental loads of both sources and return their two log entries.

    The loads share no tables, so one still completes if the other fails. Each load's run id
    includes the as-of date and a checksum of its input, so a retry resumes the same load and
    different input starts a new one. To reload identical input, pass a different ``run_id``.
    """

    def build_run_id(raw_input: DataFrame) -> str:
        checksum = raw_input.agg(
            F.sum(xxhash64(*raw_input.columns).cast("decimal(38)"))
        ).first()[0]
        return f"{run_id}-{as_of}.{int(checksum or 0) % 2**64:016x}"

    feed_log, local_log = run_concurrently(
        warehouse.spark,
        lambda: load_feed_delta(
            warehouse, documents, grid, bbox, run_id=build_run_id(documents)
        ),
        lambda: load_catalog_delta(
            warehouse, pages, grid, as_of, bbox, run_id=build_run_id(pages)
        ),
    )
    return feed_log.unionByName(local_log)


def delta_load_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled job once and summarize the changes to each event table."""
    load_log = run_delta_loads(
        create_seeded_warehouse(spark, data_dir),
        read_table(spark, data_dir, "feed_documents"),
        read_table(spark, data_dir, "catalog_pages"),
        read_region_grid(spark, data_dir),
        AS_OF,
    )
    return load_log.drop("run_id", "overlap_ids", "unassigned_ids")

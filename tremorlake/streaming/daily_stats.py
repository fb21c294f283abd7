"""Streaming statistics per day and region, recomputed when events are revised.

A streaming aggregation cannot retract an event from a group. The state therefore holds each event's
latest revision and every day its revisions have fallen on, and each change is logged under all of
those days. The days affected by a batch are recomputed from their time slices of this change log.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    max_by,
    struct,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from tremorlake.functions.time import SECONDS_PER_DAY, from_epoch_millis
from tremorlake.operators.containment import PolygonGrid
from tremorlake.operators.ranking import latest_per_key
from tremorlake.plans.inputs import (
    read_region_grid,
    filter_reportable,
    filter_region_tagged,
)
from tremorlake.plans.reports.measures import magnitude_figures
from tremorlake.schemas import LONG, NUMBER, TEXT, build_schema
from tremorlake.sources.tables import stream_table
from tremorlake.storage.logs import time_slice_column, collect_distinct_slices
from tremorlake.storage.table import Table
from tremorlake.storage.warehouse import Warehouse
from tremorlake.streaming.runner import start_stateful_stream

REGION_DAILY_STATS_SCHEMA = build_schema(
    event_day=DateType(),
    region=TEXT,
    event_count=LONG,
    min_mag=NUMBER,
    max_mag=NUMBER,
    mean_mag=NUMBER,
)


def _get_stats_table(warehouse: Warehouse) -> Table:
    return warehouse.table("region_daily_stats", schema=REGION_DAILY_STATS_SCHEMA)


def read_region_daily_stats(warehouse: Warehouse) -> DataFrame:
    """Return the daily statistics per region as of the last batch."""
    return _get_stats_table(warehouse).read()


def _aggregate_revisions(records: DataFrame) -> DataFrame:
    """Aggregate revisions into one row per id.

    ``newest`` is the latest revision, ``origin`` is its ordering key, and ``days`` holds the
    distinct event dates across all revisions.
    """
    day = from_epoch_millis(col("time_ms")).cast("date").alias("day")
    revision_order = struct("updated_ms", "record_id")
    return (
        records.dropna(subset=["id", "time_ms", "updated_ms"])
        .groupBy("id")
        .agg(
            F.max(revision_order).alias("origin"),
            max_by(struct(day, "mag", "lon", "lat"), revision_order).alias("newest"),
            collect_set(day).alias("days"),
        )
    )


def update_daily_stats(
    warehouse: Warehouse, revised_events: DataFrame, grid: PolygonGrid, run_id: str
) -> None:
    """Apply a batch of revised events to the daily statistics. The update is idempotent."""
    changes = (
        grid.tag(revised_events.select("id", "origin", "days", "newest.*"))
        .withColumn("event_day", explode("days"))
        .select(
            "event_day",
            "id",
            "origin",
            "region",
            expr("if(event_day = day, mag, NULL) AS mag"),
            time_slice_column(unix_date("event_day").cast("long") * SECONDS_PER_DAY),
        )
    )
    change_log = warehouse.sliced_log("event_placements", changes.schema)
    change_log.append(changes)
    affected_days = revised_events.select(explode("days").alias("event_day")).distinct()
    change_history = change_log.read(collect_distinct_slices(changes)).join(
        affected_days, "event_day", "left_semi"
    )
    current_events = filter_region_tagged(
        filter_reportable(
            latest_per_key(change_history, ["event_day", "id"], ["origin"])
        )
    )
    recomputed_stats = current_events.groupBy("event_day", "region").agg(
        *magnitude_figures()
    )
    unchanged_stats = read_region_daily_stats(warehouse).join(
        affected_days, "event_day", "left_anti"
    )
    _get_stats_table(warehouse).replace_once(
        unchanged_stats.unionByName(recomputed_stats), run_id
    )


def start_daily_stats_stream(
    warehouse: Warehouse,
    records: DataFrame,
    grid: PolygonGrid,
    every: str | None = None,
) -> StreamingQuery:
    """Keep :func:`read_region_daily_stats` in sync with the latest revision of each event."""
    grid = grid.materialized()

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        update_daily_stats(warehouse, batch_df, grid, run_id)

    revised_events = _aggregate_revisions(records)
    return start_stateful_stream(
        warehouse, "region_daily_stats", revised_events, process_batch, every
    )


def streaming_region_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available feed records and return the daily statistics per region."""
    warehouse = Warehouse.fresh(spark)
    records = stream_table(spark, data_dir, "feed_records")
    start_daily_stats_stream(
        warehouse, records, read_region_grid(spark, data_dir)
    ).awaitTermination()
    return read_region_daily_stats(warehouse)

"""Activity bursts: sessions of catalog events in one grid cell, split by an inactivity gap.

Spark's session windows cannot handle arbitrarily late rows without re-emitting all results in
every batch. Instead, the stream stores partial sessions, each aggregating a cell's new events in
one time bucket. Buckets are as wide as the session gap, so those events always belong to the same
session. Partial sessions are merged into bursts at read time.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, floor, lag, lit
from pyspark.sql.streaming import StreamingQuery

from tremorlake.functions.time import epoch_seconds
from tremorlake.operators.cleaning import parse_catalog_cells
from tremorlake.operators.execution import filter_without_pushdown
from tremorlake.schemas import INT, LONG, TIME, build_schema
from tremorlake.sources.tables import stream_table
from tremorlake.storage.logs import AppendLog
from tremorlake.storage.warehouse import Warehouse
from tremorlake.streaming.runner import deduplicate_stream, start_stateful_stream

CELLS_PER_DEGREE = 4
SESSION_GAP = timedelta(hours=6)

_SESSION_SCHEMA = build_schema(
    cell_x=INT, cell_y=INT, first_time=TIME, last_time=TIME, event_count=LONG
)
_CELL_COLUMNS = ("cell_x", "cell_y")


def _get_session_log(warehouse: Warehouse) -> AppendLog:
    return warehouse.log("burst_stretches", _SESSION_SCHEMA)


def _merge_sessions(sessions: DataFrame, group_col: str) -> DataFrame:
    merged = sessions.groupBy(*_CELL_COLUMNS, group_col).agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("event_count").alias("event_count"),
    )
    return merged.drop(group_col)


def _merge_sessions_within_slots(sessions: DataFrame) -> DataFrame:
    time_bucket = floor(epoch_seconds(col("first_time")) / SESSION_GAP.total_seconds())
    return _merge_sessions(sessions.withColumn("slot", time_bucket), "slot")


def stream_bursts(
    warehouse: Warehouse, cells: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Sessionize scraped rows for :func:`read_bursts`, counting each id once per grid cell."""
    gridded_events = parse_catalog_cells(cells).selectExpr(
        f"try_cast(floor(lon * {CELLS_PER_DEGREE}) AS int) AS cell_x",
        f"try_cast(floor(lat * {CELLS_PER_DEGREE}) AS int) AS cell_y",
        "id",
        "date_time",
    )
    is_valid = expr(
        "cell_x IS NOT NULL AND cell_y IS NOT NULL AND date_time IS NOT NULL"
    )
    events = deduplicate_stream(
        filter_without_pushdown(gridded_events, is_valid), gridded_events.columns
    ).selectExpr(
        *_CELL_COLUMNS,
        "date_time AS first_time",
        "date_time AS last_time",
        "1L AS event_count",
    )

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        _get_session_log(warehouse).append(
            _merge_sessions_within_slots(batch_df), run_id
        )

    return start_stateful_stream(warehouse, "bursts", events, process_batch, every)


def read_bursts(warehouse: Warehouse, min_events: int = 3) -> DataFrame:
    """Return the bursts as of the last batch.

    Partial sessions are pre-aggregated, so the window sorts at most one row per cell and bucket.
    """
    cell_window = Window.partitionBy(*_CELL_COLUMNS).orderBy("first_time")
    gap = col("first_time") - lag("last_time").over(cell_window)
    sessionized = (
        _merge_sessions_within_slots(_get_session_log(warehouse).read())
        .withColumn("after_pause", gap > lit(SESSION_GAP))
        .withColumn("run", count_if("after_pause").over(cell_window))
    )
    return _merge_sessions(sessionized, "run").filter(col("event_count") >= min_events)


def streaming_activity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available scraped rows and return the bursts."""
    warehouse = Warehouse.fresh(spark)
    stream_bursts(
        warehouse, stream_table(spark, data_dir, "catalog_rows")
    ).awaitTermination()
    return read_bursts(warehouse)

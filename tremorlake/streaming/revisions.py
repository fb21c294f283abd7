"""Streaming views of feed revisions: a change log and alerts for strong events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from tremorlake.functions.numbers import nan_to_null
from tremorlake.schemas import LONG, NUMBER, TEXT, TIME, build_schema
from tremorlake.settings import STRONG_MAG
from tremorlake.sources.tables import stream_table
from tremorlake.storage.logs import AppendLog
from tremorlake.storage.table import Table
from tremorlake.storage.warehouse import Warehouse
from tremorlake.streaming.runner import deduplicate_stream, start_stateful_stream

REVISION_LOG_SCHEMA = build_schema(
    id=TEXT, updated_ms=LONG, record_id=LONG, time_ms=LONG, mag=NUMBER
)
ALERT_SCHEMA = build_schema(
    id=TEXT,
    alerted_at=TIME,
    highest_mag=NUMBER,
    current_mag=NUMBER,
    current_title=TEXT,
    alert_state=TEXT,
)

_REVISION_KEY = ["id", "updated_ms"]


def revision_log(warehouse: Warehouse) -> AppendLog:
    return warehouse.log("revision_log", REVISION_LOG_SCHEMA)


def alerts(warehouse: Warehouse) -> Table:
    return warehouse.table("strong_event_alerts", schema=ALERT_SCHEMA, key=("id",))


def stream_revision_log(
    warehouse: Warehouse, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each revision to :func:`revision_log` exactly once, deduplicating across polls."""
    valid_records = records.dropna(subset=_REVISION_KEY).select(
        REVISION_LOG_SCHEMA.names
    )
    revisions = deduplicate_stream(valid_records, _REVISION_KEY)
    log = revision_log(warehouse)
    return start_stateful_stream(
        warehouse, "revision_log", revisions, log.append, every
    )


def stream_alerts(
    warehouse: Warehouse,
    records: DataFrame,
    strong_mag: float = STRONG_MAG,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert one row into :func:`alerts` for each event that was ever reported as strong.

    Weak events are also kept in state because revisions can arrive out of order: the latest
    revision may arrive before an older, strong one.
    """
    is_strong = col("mag") >= strong_mag
    latest_revision = max_by(struct("mag", "title"), struct("updated_ms", "record_id"))
    updates = (
        records.dropna(subset=_REVISION_KEY)
        .withColumn("mag", nan_to_null("mag"))
        .groupBy("id")
        .agg(
            F.min(when(is_strong, col("fetched_at"))).alias("alerted_at"),
            F.max("mag").alias("highest_mag"),
            latest_revision.alias("newest"),
        )
        .filter("alerted_at IS NOT NULL")
        .selectExpr(
            "id",
            "alerted_at",
            "highest_mag",
            "newest.mag AS current_mag",
            "newest.title AS current_title",
            f"if(newest.mag >= {strong_mag}D, 'active', 'withdrawn') AS alert_state",
        )
    )
    return start_stateful_stream(
        warehouse, "alerts", updates, alerts(warehouse).upsert, every
    )


def streaming_revision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available feed records and return the change log."""
    warehouse = Warehouse.fresh(spark)
    stream_revision_log(
        warehouse, stream_table(spark, data_dir, "feed_records")
    ).awaitTermination()
    return revision_log(warehouse).read()


def streaming_strong_event_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available feed records and return the alerts."""
    warehouse = Warehouse.fresh(spark)
    stream_alerts(
        warehouse, stream_table(spark, data_dir, "feed_records")
    ).awaitTermination()
    return alerts(warehouse).read()

"""Helpers for starting streaming queries with exactly-once writes to warehouse tables.

None of the streams uses a watermark: the sources revise events that are decades old, so late data
must never be dropped.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, expr, struct
from pyspark.sql.streaming import StreamingQuery

from tremorlake.session import is_local
from tremorlake.storage.scratch import materialized
from tremorlake.storage.warehouse import Warehouse

BatchFunction = Callable[[DataFrame, str], object]

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_STORE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics costs an extra lookup per write.
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: BatchFunction,
    every: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch(batch_df, run_id)`` for each micro-batch of new or updated rows.

    A batch retried after a failure keeps its run id, which the tables use as an idempotency key.
    The checkpoint is stored in the warehouse, so a restarted query resumes from it. With a trigger
    interval in ``every`` (such as '1 minute') the query runs until stopped; otherwise it ends after
    processing all available data. Only the last few table versions that it writes are retained.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch ids reset with a new checkpoint, but the query id changes too, so run ids stay unique.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, f"{query_id}.{batch_id}")
        warehouse.remove_own_superseded()

    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .option("checkpointLocation", warehouse.path(f"checkpoints/{name}"))
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )


def start_stateful_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: BatchFunction,
    every: str | None = None,
) -> StreamingQuery:
    """Wrap :func:`start_stream` for the output of a streaming aggregation.

    Spark commits state as the batch is computed, so each batch is fully materialized exactly once,
    even if it is a retry that the tables will skip.
    """

    def materialize_and_process(batch_df: DataFrame, run_id: str) -> None:
        with materialized(batch_df) as materialized_df:
            process_batch(materialized_df, run_id)

    with _use_rocksdb_state_store(stream_df.sparkSession):
        return start_stream(warehouse, name, stream_df, materialize_and_process, every)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily default to the RocksDB state store, since unbounded state outgrows the heap.

    Explicit settings take precedence. A query copies the session config when it starts, so the
    original config can be restored on exit.
    """
    default_conf = dict(_STATE_STORE_CONF)
    if is_local(spark):
        # Each partition has its own state store, and a single machine gains nothing from 200 of them.
        default_conf["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in default_conf if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, default_conf[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def deduplicate_stream(stream_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the micro-batch where the key first appears.

    ``dropDuplicates`` would shuffle every duplicate of a hot key to one task, whereas an aggregation
    combines them map-side. A key is new if all of its rows have the same batch timestamp.
    """
    value_cols = [name for name in stream_df.columns if name not in key_cols]
    value_aggs = [F.min(struct(*value_cols)).alias("row")] if value_cols else []
    return (
        stream_df.withColumn("batch_time", current_timestamp())
        .groupBy(*key_cols)
        .agg(expr("min(batch_time) = max(batch_time) AS is_new"), *value_aggs)
        .filter("is_new")
        .select(
            *(name if name in key_cols else f"row.{name}" for name in stream_df.columns)
        )
    )

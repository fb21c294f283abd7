"""Working space in the folder that the cluster shares, named by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tremorlake.session import is_local
from tremorlake.storage.filesystem import remove_folder, resolve_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to local disk."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tremorlake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def _materialize_step(rows: DataFrame) -> tuple[str, DataFrame]:
    spark = rows.sparkSession
    scratch_dir = new_scratch_path(spark, "step")
    rows.write.parquet(scratch_dir)
    return scratch_dir, spark.read.schema(rows.schema).parquet(scratch_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch directory, deleted on application exit, and read them back.

    This truncates the lineage in a way that survives executor loss. Unlike ``checkpoint()``, it
    also gives downstream joins accurate size statistics: Spark broadcasts the result if it is
    small, and can otherwise split a skewed key on the other side, which it cannot do when joining
    against an unmaterialized aggregate.
    """
    scratch_dir, materialized_df = _materialize_step(rows)
    filesystem, hadoop_path = resolve_path(rows.sparkSession, scratch_dir)
    filesystem.deleteOnExit(hadoop_path)
    return materialized_df


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up when the block exits, for long-running streams."""
    scratch_dir, materialized_df = _materialize_step(rows)
    try:
        yield materialized_df
    finally:
        remove_folder(rows.sparkSession, scratch_dir)

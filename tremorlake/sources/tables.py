"""Batch and streaming readers for the tables in a data directory.

Each table is stored as ``<name>.parquet``, either a file or a directory. A warehouse can also be
used as a data directory, in which case its committed tables take precedence.
"""

from pyspark.sql import DataFrame, SparkSession

from tremorlake.extents import Period
from tremorlake.schemas import TABLE_SCHEMAS
from tremorlake.storage.warehouse import Warehouse


def read_table(
    spark: SparkSession, data_dir: str, name: str, period: Period | None = None
) -> DataFrame:
    """Read a table, optionally filtered to ``period``. Warehouse reads use partition pruning."""
    table = Warehouse(spark, data_dir).declared(name)
    if table.current():
        return table.read(period=period)
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return df.filter(period.contains()) if period else df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Read a table as a file stream. Each file is processed once, regardless of its age."""
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")
        # The file stream source accepts a single file only if the path is a glob pattern.
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )

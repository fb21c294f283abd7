"""Append-only logs, each stored as a partitioned Parquet directory."""

import uuid
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import floor, xxhash64
from pyspark.sql.types import StructType

from tremorlake.functions.time import SECONDS_PER_DAY
from tremorlake.storage.filesystem import exists, glob, rename
from tremorlake.storage.table import create_empty_df
from tremorlake.storage.versions import validate_run_id

SLICE_DAYS = 30


@dataclass(frozen=True)
class AppendLog:
    """An append-only log in which each run writes the partition ``run=<id>`` exactly once.

    The partition path is derived from the run id, so appending never lists earlier partitions.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None

    def read(self) -> DataFrame:
        if self.schema and not exists(self.spark, self.path):
            return create_empty_df(self.spark, self.schema)
        return self._scan(self.path, self.schema).drop("run")

    def written_by(self, run_id: str) -> DataFrame | None:
        """Return the rows appended by a run, or None if its partition does not exist."""
        partition_dir = self._folder(run_id)
        return (
            self._scan(partition_dir, self.schema)
            if exists(self.spark, partition_dir)
            else None
        )

    def append(self, df: DataFrame, run_id: str) -> DataFrame:
        """Write the run's partition unless it already exists, and return its stored rows."""
        partition_dir = self._folder(run_id)
        if not exists(self.spark, partition_dir):
            # Readers ignore paths that start with an underscore, which hides partial writes.
            temp_dir = f"{self.path}/_{uuid.uuid4().hex}"
            df.write.parquet(temp_dir)
            rename(self.spark, temp_dir, partition_dir)
        return self._scan(partition_dir, df.schema)

    def _folder(self, run_id: str) -> str:
        return f"{self.path}/run={validate_run_id(run_id)}"

    def _scan(self, path: str, schema: StructType | None) -> DataFrame:
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            path
        )


@dataclass(frozen=True)
class TimePartitionedLog:
    """Streaming state, partitioned by time ``slice`` to limit what each micro-batch reads.

    Writes are at-least-once: a replayed batch appends its rows again, so readers must tolerate
    duplicates.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def append(self, df: DataFrame) -> None:
        df = df.select(*self.schema.names)
        repartitioned = df.repartitionByRange("slice", xxhash64(*df.columns))
        repartitioned.write.partitionBy("slice").parquet(self.path, mode="append")

    def read(self, slices: Collection[int] | None = None) -> DataFrame:
        """Read the given slices, or all by default. Files in other partitions are never listed."""
        partition_dirs = glob(self.spark, f"{self.path}/slice=*")
        if slices is not None:
            partition_dirs = [
                path
                for path in partition_dirs
                if int(path.rpartition("=")[2]) in slices
            ]
        if not partition_dirs:
            return create_empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*partition_dirs)
        )


def time_slice_column(epoch_seconds: Column) -> Column:
    return floor(epoch_seconds / (SLICE_DAYS * SECONDS_PER_DAY)).alias("slice")


def collect_distinct_slices(df: DataFrame) -> set[int]:
    """Collect the distinct ``slice`` values. Their count is bounded by the data's time span."""
    return {row.slice for row in df.select("slice").distinct().collect()}

"""A versioned Parquet table that stays consistent if a job fails mid-write.

The table's contents are the latest committed version under its path, a plain Parquet directory.
Every change writes a full new version (copy-on-write), so reads never need to merge.
"""

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from tremorlake.extents import Period
from tremorlake.storage.versions import (
    Version,
    list_versions,
    find_latest_committed,
    write_version,
)

DECADE = "decade"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return _conform_to_schema(spark.range(0).select().limit(0), schema)


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    missing_columns = {
        column.name: lit(None).cast(column.dataType)
        for column in schema
        if column.name not in df.columns
    }
    return df.withColumns(missing_columns).select(*schema.names)


@dataclass(frozen=True)
class Table:
    """A table backed by the latest committed version under ``path``.

    Attributes:
        schema: the read schema; inferred from the files if omitted.
        key: the primary key columns used for upserts.
        seed: the initial rows, stored externally and never modified.
        by_time: a timestamp column to partition and sort by. The table is partitioned by decade,
            and similarly sized files cover contiguous time ranges regardless of skew. Reading a
            period therefore prunes partitions and skips most files using Parquet statistics.
        own_folders: the version directories written through this instance, oldest first.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None
    key: tuple[str, ...] = ()
    seed: DataFrame | None = None
    by_time: str | None = None
    own_folders: list[str] = field(default_factory=list)

    def current(self) -> Version | None:
        return find_latest_committed(self.spark, list_versions(self.spark, self.path))

    def read(
        self, before: str | None = None, period: Period | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered to ``period``.

        A restarted run passes its run id as ``before`` to read the version it replaced.
        """
        versions = list_versions(self.spark, self.path)
        if run_version := self._finished_by(before, versions):
            versions = versions[: versions.index(run_version)]
        version = find_latest_committed(self.spark, versions)
        df = (
            self._scan(version.path, self.schema, period)
            if version
            else self._first_rows()
        )
        return df.filter(period.contains(self.by_time)) if period else df

    def written_by(self, run_id: str) -> DataFrame | None:
        """Return the rows written by a run, or None if it has not committed a version."""
        run_version = self._finished_by(run_id, list_versions(self.spark, self.path))
        return self._scan(run_version.path, self.schema) if run_version else None

    def replace(
        self,
        df: DataFrame,
        run_id: str | None = None,
        pre_write: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows.

        ``pre_write`` runs in the write tasks, so it processes each row once. Upstream
        transformations are also evaluated when Spark samples the data for range partitioning.
        """
        df = pre_write(
            df.repartitionByRange(self.by_time, *self.key) if self.by_time else df
        )
        writer = df.write
        if self.by_time:
            writer = (
                df.withColumn(DECADE, expr(f"int(year({self.by_time}) div 10 * 10)"))
                .sortWithinPartitions(DECADE, self.by_time)
                .write.partitionBy(DECADE)
            )
        version_dir = write_version(
            self.spark, writer.format("parquet"), self.path, run_id
        )
        self.own_folders.append(version_dir)
        return self._scan(version_dir, df.schema)

    def replace_once(self, df: DataFrame, run_id: str) -> DataFrame:
        """Idempotent :meth:`replace`: skip the write if the run has already committed a version."""
        committed = self.written_by(run_id)
        return self.replace(df, run_id) if committed is None else committed

    def upsert(self, updates: DataFrame, run_id: str) -> DataFrame:
        """Insert or replace rows by key, once per run. ``updates`` must have unique keys."""
        if not self.key:
            raise ValueError(f"an upsert needs a key, and {self.path} has none")
        existing = self.read()
        unchanged = existing.join(
            updates.select(*self.key), list(self.key), "left_anti"
        )
        return self.replace_once(
            updates.select(*existing.columns).unionByName(unchanged), run_id
        )

    def superseded(self) -> list[str]:
        """Return the paths of versions older than the current one, for retention cleanup."""
        versions = list_versions(self.spark, self.path)
        current = find_latest_committed(self.spark, versions)
        return [version.path for version in versions if current and version < current]

    def _finished_by(
        self, run_id: str | None, versions: list[Version]
    ) -> Version | None:
        return find_latest_committed(
            self.spark, [v for v in versions if v.run_id == run_id]
        )

    def _scan(
        self, version_dir: str, schema: StructType | None, period: Period | None = None
    ) -> DataFrame:
        df = (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            version_dir
        )
        # An empty version has no partitions, so the partition column may be missing.
        if period and DECADE in df.columns:
            last_year = (period.end - timedelta.resolution).year
            df = df.filter(col(DECADE).between(period.start.year // 10 * 10, last_year))
        return df.drop(DECADE) if self.by_time else df

    def _first_rows(self) -> DataFrame:
        """Return the seed conformed to the table schema, or an empty DataFrame if there is none."""
        if self.seed is not None:
            return (
                _conform_to_schema(self.seed, self.schema) if self.schema else self.seed
            )
        if self.schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return create_empty_df(self.spark, self.schema)

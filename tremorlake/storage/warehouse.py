"""The warehouse directory that holds a study's tables and logs."""

from __future__ import annotations

from collections import defaultdict
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tremorlake.schemas import TABLE_SCHEMAS
from tremorlake.storage.filesystem import remove_folder
from tremorlake.storage.logs import AppendLog, TimePartitionedLog
from tremorlake.storage.scratch import new_scratch_path
from tremorlake.storage.table import Table

FEED = "feed"
LOCAL = "local"
EVENT_TABLES = {FEED: "feed_events", LOCAL: "catalog_events"}
# Number of its own versions a stream retains per table, so that in-flight reads can finish.
RETAINED_VERSIONS = 10


class Warehouse:
    """Provides access by name to the tables under ``root``.

    A keyword argument such as ``feed_events=df`` seeds that table from an external source, for
    example plain Parquet files or ``spark.read.jdbc``. The first load copies the seed rows in.
    """

    def __init__(self, spark: SparkSession, root: str, **seeds: DataFrame) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._seeds = seeds
        self._own_folders: dict[str, list[str]] = defaultdict(list)
        self._tidying = Lock()

    @classmethod
    def fresh(cls, spark: SparkSession, **seeds: DataFrame) -> Warehouse:
        """Create a new warehouse in the shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"), **seeds)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str, **table_kwargs) -> Table:
        """Return the named table, passing ``table_kwargs`` through to :class:`Table`."""
        base_kwargs = {
            "seed": self._seeds.get(name),
            "own_folders": self._own_folders[name],
        }
        return Table(self.spark, self.path(name), **base_kwargs, **table_kwargs)

    def log(self, name: str, schema: StructType | None = None) -> AppendLog:
        return AppendLog(self.spark, self.path(name), schema)

    def sliced_log(self, name: str, schema: StructType) -> TimePartitionedLog:
        return TimePartitionedLog(self.spark, self.path(name), schema)

    def remove_own_superseded(self, kept: int = RETAINED_VERSIONS) -> None:
        """Delete versions written through this instance, except the latest ``kept`` per table."""
        with self._tidying:
            for version_dirs in list(self._own_folders.values()):
                while len(version_dirs) > kept:
                    remove_folder(self.spark, version_dirs.pop(0))

    def declared(self, name: str) -> Table:
        """Return a table whose schema is declared in :mod:`tremorlake.schemas`."""
        if name in EVENT_TABLES.values():
            return self.table(
                name, schema=TABLE_SCHEMAS[name], key=("id",), by_time="date_time"
            )
        return self.table(name, schema=TABLE_SCHEMAS[name])

    def events(self, catalog: str) -> Table:
        """Return the event table for ``FEED`` or ``LOCAL``, keyed by id."""
        return self.declared(EVENT_TABLES[catalog])

    def staging(self, catalog: str) -> Table:
        """Return the staging table that holds a catalog's latest batch, one row per id."""
        return self.table(f"{catalog}_staging")

    def changes(self, catalog: str) -> Table:
        """Return the table that records the outcome of each row staged by the latest load."""
        return self.table(f"{catalog}_changes")

    def rejects(self, catalog: str) -> AppendLog:
        """Return the log of a catalog's rejected input, with rejection reasons."""
        return self.log(f"{catalog}_rejects")

    def load_log(self, catalog: str) -> AppendLog:
        """Return a catalog's audit log, with one row of counts per completed load."""
        return self.log(f"{catalog}_load_log")

    @property
    def regions(self) -> Table:
        return self.declared("region_polygons")

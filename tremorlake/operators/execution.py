"""Execution helpers for increasing parallelism and avoiding recomputation."""

import sys
from collections import defaultdict
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct, when

Result = TypeVar("Result")
CountSpec = DataFrame | tuple[DataFrame, str]


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive per-row work, if there are too few partitions.

    An input with enough partitions to keep the cluster busy is not shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or 2 * rows.rdd.getNumPartitions() > cores:
        return rows
    return rows.repartition(cores)


def target_partition_count(rows: DataFrame) -> int:
    """Return the partition count for stages that are compute-heavy relative to their data size.

    Without an explicit count, Spark would coalesce such partitions into a few long-running tasks.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, 4 * spark.sparkContext.defaultParallelism)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, wait for all, and return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def count_rows(**tables: CountSpec) -> DataFrame:
    """Return one row with the row count of each table, computed in a single job.

    For a table paired with a SQL condition, only matching rows are counted. Each table is scanned
    once, even if it is passed several times.
    """
    flags_by_df = defaultdict(list)
    for name, spec in tables.items():
        df, condition = spec if isinstance(spec, tuple) else (spec, "true")
        flags_by_df[df].append(f"{condition} AS {name}")
    flagged_dfs = (df.selectExpr(*flags) for df, flags in flags_by_df.items())
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), flagged_dfs
    )
    return combined.selectExpr(*(f"count_if({name}) AS {name}" for name in tables))


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter on columns that are expensive to compute, preventing predicate pushdown.

    Spark pushes an ordinary filter below the projection, recomputing a column for every reference
    to it. Using a generator that emits each row zero times or once avoids this.
    """
    return rows.select(inline(when(condition, array(struct(*rows.columns)))))


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

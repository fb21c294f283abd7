"""Ranking and row numbering that avoid processing a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    lag,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
)

from tremorlake.storage.scratch import materialize

SortOrder = Sequence[str | Column]

_NUM_SALTS = 256


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = df.groupBy(*key_cols).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("latest")
    )
    return latest.select(
        *(name if name in key_cols else f"latest.{name}" for name in df.columns)
    )


def top_n_per_group(
    df: DataFrame, group: str, order_by: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Each group is first ranked in partitions salted by ``id``, which bounds the number of rows in
    the final per-group ranking.
    """
    salt = pmod(F.hash("id"), lit(_NUM_SALTS))
    for partition_cols in ([group, salt], [group]):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        df = df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)
    return df


def top_n_with_row_number(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the top ``n`` rows overall, with ``row_no`` as the first column."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_number.alias("row_no"), "*")


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str, group: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive row numbers from 1 in ``output_col``, per group if ``group`` is given.

    Rows are range-partitioned, sorted and numbered within each partition; only the partition sizes
    are combined in one task. The sorted rows are materialized first because a retry could sample
    different range boundaries.
    """
    sorted_df = materialize(
        df.repartitionByRange(*group, *order_by)
        .sortWithinPartitions(*group, *order_by)
        .withColumns(
            {"_part": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    rows_before = F.sum("size").over(Window.partitionBy(*group).orderBy("_part")) - col(
        "size"
    )
    partition_offsets = (
        sorted_df.groupBy(*group, "_part")
        .agg(count("*").alias("size"), F.min("_serial").alias("first"))
        .select(*group, "_part", (rows_before + 1 - col("first")).alias("_shift"))
    )
    # Without groups there is one offset per partition regardless of input size, so broadcast them.
    # With groups, materialize them, or Spark would shuffle all rows before finding they are small.
    offsets = materialize(partition_offsets) if group else broadcast(partition_offsets)
    row_number = col("_serial") + col("_shift")
    return sorted_df.join(offsets, [*group, "_part"]).select(
        row_number.alias(output_col), *df.columns
    )


def with_adjacent_rows(
    df: DataFrame,
    group: str,
    order_col: str,
    bucket_width: int,
    payload_cols: Sequence[str] = (),
) -> DataFrame:
    """Add lag and lead values within groups whose ``order_col`` values are distinct integers.

    Adds ``position`` (from 1), ``previous`` (a struct of ``order_col`` and the ``payload_cols``)
    and ``next_<order_col>``. Each group is split into buckets of ``bucket_width`` values that are
    sorted in parallel; only the bucket boundaries are compared across the group.
    """
    bucketed = df.withColumn("_band", floor(col(order_col) / bucket_width))
    last_row = struct(
        *(max_by(name, order_col).alias(name) for name in (order_col, *payload_cols))
    )
    group_window = Window.partitionBy(group).orderBy("_band")
    bucket_boundaries = (
        bucketed.groupBy(group, "_band")
        .agg(
            count("*").alias("size"),
            F.min(order_col).alias("first"),
            last_row.alias("last"),
        )
        .select(
            group,
            "_band",
            (F.sum("size").over(group_window) - col("size")).alias("_rows_before"),
            lag("last").over(group_window).alias("_before"),
            lead("first").over(group_window).alias("_after"),
        )
    )
    bucket_window = Window.partitionBy(group, "_band").orderBy(order_col)
    return bucketed.join(bucket_boundaries, [group, "_band"]).select(
        *df.columns,
        (col("_rows_before") + F.row_number().over(bucket_window)).alias("position"),
        coalesce(
            lag(struct(order_col, *payload_cols)).over(bucket_window), "_before"
        ).alias("previous"),
        coalesce(lead(order_col).over(bucket_window), "_after").alias(
            f"next_{order_col}"
        ),
    )

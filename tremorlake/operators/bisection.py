"""Recursively bisect an integer range until each subrange is within a row limit.

Split points do not depend on the data, so the subranges form a fixed binary tree. The root is node
1, and the children of node ``n`` are ``2n`` and ``2n + 1``. Every ancestor of a row's leaf can be
computed with a bit shift, so one aggregation counts many levels instead of one scan per level.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, pandas_udf, shiftright

from tremorlake.operators.execution import filter_without_pushdown
from tremorlake.storage.scratch import materialize

_LEVELS_PER_PASS = 17


def bisect_by_row_limit(
    values: DataFrame, start: int, end: int, row_limits: Sequence[int]
) -> DataFrame:
    """Return the final subranges (``start``, ``end``, ``depth``, ``rows``) for each ``row_limit``.

    ``values`` must have a ``value`` column in ``[start, end)``. A subrange is split at its
    midpoint, rounded down, while it exceeds the row limit and spans more than one integer.
    """
    height = (end - start - 1).bit_length()
    pending = values.select(_find_leaf(start, end, height).alias("leaf"))
    root_exprs = (
        f"{start}L AS start",
        f"{end}L AS end",
        "0 AS depth",
        "count(*) AS rows",
    )
    node_dfs = [values.selectExpr("1L AS node", *root_exprs, "NULL AS parent_rows")]
    for min_depth in range(0, height, _LEVELS_PER_PASS):
        max_depth = min(min_depth + _LEVELS_PER_PASS, height)
        deepest_node = shiftright("leaf", height - max_depth).alias("node")
        oversized = _rollup_level_counts(
            pending.groupBy(deepest_node).count(), min_depth, max_depth
        ).where(col("rows") > min(row_limits))
        node_dfs.append(materialize(_split_nodes(oversized, start, end)))
        still_oversized = node_dfs[-1].where(
            f"depth = {max_depth} AND rows > {min(row_limits)}"
        )
        if max_depth == height or still_oversized.isEmpty():
            break
        pending = pending.select("leaf", deepest_node).join(
            still_oversized, "node", "left_semi"
        )
    return (
        reduce(DataFrame.unionByName, node_dfs)
        .withColumn("row_limit", explode(lit(list(row_limits))))
        .where("parent_rows IS NULL OR parent_rows > row_limit")
        .where("rows <= row_limit OR end - start = 1")
        .drop("node", "parent_rows")
    )


def _find_leaf(start: int, end: int, height: int) -> Column:
    @pandas_udf("long")
    def compute_leaf_ids(values: pd.Series) -> pd.Series:
        offset = values.to_numpy() - start
        length = np.full_like(offset, end - start)
        node = np.ones_like(offset)
        for _ in range(height):
            half = length >> 1
            is_right = offset >= half
            offset -= half * is_right
            length = half + (length & is_right)
            node = 2 * node + is_right
        return pd.Series(node)

    return compute_leaf_ids("value")


def _rollup_level_counts(
    node_counts: DataFrame, min_depth: int, max_depth: int
) -> DataFrame:
    """Roll up row counts at ``max_depth`` to every ancestor up to ``min_depth``.

    ``late_rows`` is the row count of the ancestor's right child.
    """
    return (
        node_counts.selectExpr(
            "*", f"explode(sequence({min_depth}, {max_depth - 1})) AS depth"
        )
        .groupBy(expr(f"shiftright(node, {max_depth} - depth) AS ancestor"), "depth")
        .agg(
            F.sum("count").alias("rows"),
            expr(f"sum(count * getbit(node, {max_depth - 1} - depth)) AS late_rows"),
        )
    )


def _split_nodes(oversized: DataFrame, start: int, end: int) -> DataFrame:
    """Return both children, including empty ones, of each oversized node that can be split."""
    midpoint_sql = "p.start + shiftright(p.end - p.start, 1)"
    bounds_sql = f"""
        aggregate(
            slice(sequence(depth, 0), 2, depth),
            struct({start}L AS start, {end}L AS end),
            (p, bit) -> if(
                getbit(ancestor, bit) = 1,
                struct({midpoint_sql} AS start, p.end AS end),
                struct(p.start AS start, {midpoint_sql} AS end)))"""
    children_sql = f"""
        stack(2, 2 * ancestor, p.start, {midpoint_sql}, rows - late_rows,
                 2 * ancestor + 1, {midpoint_sql}, p.end, late_rows) AS (node, start, end, half_rows)"""
    return (
        filter_without_pushdown(
            oversized.selectExpr("*", f"{bounds_sql} AS p"), expr("p.end - p.start > 1")
        )
        .selectExpr(children_sql, "depth + 1 AS depth", "rows AS parent_rows")
        .withColumnRenamed("half_rows", "rows")
    )

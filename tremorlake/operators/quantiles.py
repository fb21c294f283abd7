"""Exact quantiles of weighted values.

Spark's ``percentile`` collects all distinct values of a group in one task's memory. This module
instead computes the cumulative weight before each value, making a quantile an ordinary aggregate.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor


def with_cumulative_weights(
    value_counts: DataFrame, group_col: str, value_col: str, bucket_width: float
) -> DataFrame:
    """Add ``weight_before`` and ``weight_total`` to the distinct values of each group.

    ``value_counts`` must have a ``weight`` column. Weights are summed in parallel within value
    buckets of ``bucket_width``, and only the bucket totals are summed across the group.
    """
    bucketed = value_counts.withColumn("_band", floor(col(value_col) / bucket_width))
    group_window = Window.partitionBy(group_col)
    bucket_offsets = (
        bucketed.groupBy(group_col, "_band")
        .agg(F.sum("weight").alias("weight"))
        .select(
            group_col,
            "_band",
            (F.sum("weight").over(group_window.orderBy("_band")) - col("weight")).alias(
                "_below"
            ),
            F.sum("weight").over(group_window).alias("weight_total"),
        )
    )
    running_weight = F.sum("weight").over(
        Window.partitionBy(group_col, "_band").orderBy(value_col)
    )
    return (
        bucketed.join(bucket_offsets, [group_col, "_band"])
        .withColumn("weight_before", col("_below") + running_weight - col("weight"))
        .drop("_band", "_below")
    )


def quantile(value_col: str, probability: float) -> Column:
    """Return an aggregate that interpolates the quantile at position ``probability * (n - 1)``.

    Apply it to the output of :func:`with_cumulative_weights`.
    """
    position = f"{probability}D * (weight_total - 1)"
    lower = f"max(if(weight_before <= floor({position}), {value_col}, NULL))"
    upper = f"max(if(weight_before <= ceil({position}), {value_col}, NULL))"
    return expr(f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))")

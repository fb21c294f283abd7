"""Spatiotemporal proximity join for events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, pmod, xxhash64

from tremorlake.functions.sphere import AXES, ProximityThreshold
from tremorlake.operators.execution import target_partition_count

ROWS_PER_BUCKET = 2_000
_MAX_SKEWED_BUCKETS = 10_000
_BUCKET_COLUMNS = tuple(f"_bucket_{axis}" for axis in AXES)


def proximity_join(
    a: DataFrame,
    b: DataFrame,
    threshold: ProximityThreshold,
    how: str = "inner",
    same: tuple[str, ...] = (),
    bucket_reaches: int = 6,
    rows_per_bucket: int | None = ROWS_PER_BUCKET,
) -> DataFrame:
    """Join rows whose positions are within ``threshold``. The sides are aliased ``a`` and ``b``.

    Each row of ``a`` is assigned to one bucket of a space-time grid, and each row of ``b`` is
    replicated to all buckets in range. An equi-join then yields every matching pair exactly once.

    Args:
        how: 'inner', or a join type that preserves or filters ``a``, such as 'left' or 'left_anti'.
        same: additional equi-join keys.
        bucket_reaches: bucket width as a multiple of ``threshold``. Narrower buckets mean more
            replication of ``b`` but fewer pairs to test, which suits a small ``b``.
        rows_per_bucket: buckets with more rows of ``a`` than this are salted across several tasks.
            Pass None to skip the skew check when ``a`` is known to be sparse everywhere.
    """
    for axis, bucket_col in zip(AXES, _BUCKET_COLUMNS):
        max_delta = threshold.along(axis)
        bucket_width = bucket_reaches * max_delta or 1
        first_bucket, last_bucket = (
            f"floor(({axis} {sign} {max_delta}D) / {bucket_width}D)" for sign in "-+"
        )
        a = a.selectExpr("*", f"floor({axis} / {bucket_width}D) AS {bucket_col}")
        b = b.selectExpr(
            "*", f"explode(sequence({first_bucket}, {last_bucket})) AS {bucket_col}"
        )
    join_keys = [*_BUCKET_COLUMNS, *same]
    if (
        rows_per_bucket
        and (skewed_buckets := _find_skewed_buckets(a, rows_per_bucket)) is not None
    ):
        a, b = _salt_join_inputs(a, b, skewed_buckets, join_keys)
        join_keys.append("_salt")
    keys_match = expr(" AND ".join(f"a.{key} = b.{key}" for key in join_keys))
    # Force a sort-merge join: Spark's size estimate ignores the replication of b, so it could
    # wrongly choose a broadcast.
    return a.alias("a").join(
        b.hint("merge").alias("b"), keys_match & threshold.links(), how
    )


def _find_skewed_buckets(df: DataFrame, rows_per_bucket: int) -> DataFrame | None:
    """Return the most skewed buckets with their salt count in ``_parts``, or None if there are none.

    The result is capped so that it can be broadcast. A bucket excluded by the cap is joined
    unsalted, but holds less than a ten-thousandth of the rows.
    """
    skewed_buckets = (
        df.groupBy(*_BUCKET_COLUMNS)
        .count()
        .filter(col("count") > rows_per_bucket)
        .orderBy(desc("count"))
        .limit(_MAX_SKEWED_BUCKETS)
        .selectExpr(
            *_BUCKET_COLUMNS,
            f"least(ceil(count / {rows_per_bucket}), {target_partition_count(df)}) _parts",
        )
        .toArrow()
    )
    return (
        broadcast(df.sparkSession.createDataFrame(skewed_buckets))
        if skewed_buckets.num_rows
        else None
    )


def _salt_join_inputs(
    a: DataFrame, b: DataFrame, skewed_buckets: DataFrame, join_keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    a, b = (
        side.join(skewed_buckets, list(_BUCKET_COLUMNS), "left").fillna({"_parts": 1})
        for side in (a, b)
    )
    a = a.withColumn("_salt", pmod(xxhash64(*a.columns), "_parts"))
    b = b.withColumn("_salt", expr("explode(sequence(0, _parts - 1))"))
    num_partitions = target_partition_count(a)
    return a.repartition(num_partitions, *join_keys, "_salt"), b.repartition(
        num_partitions, *join_keys, "_salt"
    )

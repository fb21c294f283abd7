"""Find pairs of cells linked by nearby events, without enumerating all event pairs.

Events have a position and a ``cell``: any label whose events share a
:meth:`ProximityThreshold.cell`. Most cell pairs are resolved from their bounding boxes alone. Only
the rest are checked at event level, with a semi-join that stops at the first match.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, pmod, xxhash64

from tremorlake.functions.sphere import AXES, SPACE_AXES, ProximityThreshold
from tremorlake.operators.proximity import proximity_join
from tremorlake.storage.scratch import materialize

EVENTS_PER_SPLIT = 50_000


def find_linked_cells(
    events: DataFrame,
    threshold: ProximityThreshold,
    events_per_part: int = EVENTS_PER_SPLIT,
) -> DataFrame:
    """Return the cell pairs (``source``, ``target``) linked by two events within ``threshold``."""
    bounds = compute_cell_bounds(events)
    # A grid cell has a bounded number of neighbours, regardless of how many events they contain.
    pairs = proximity_join(
        bounds, bounds, threshold.doubled(), bucket_reaches=3, rows_per_bucket=None
    )
    ordered_pairs = pairs.filter("(a.size, a.cell) < (b.size, b.cell)")
    candidates = materialize(
        find_candidate_links(ordered_pairs, threshold, events_per_part)
    )
    return verify_candidate_links(candidates, events, threshold)


def compute_cell_bounds(events: DataFrame) -> DataFrame:
    """Compute the bounding box of each cell's events.

    The box centres of linked cells are within twice the proximity threshold.
    """
    bounds = events.groupBy("cell").agg(
        count("*").alias("size"),
        expr(f"struct({', '.join(f'min({axis}) AS {axis}' for axis in AXES)}) AS low"),
        expr(f"struct({', '.join(f'max({axis}) AS {axis}' for axis in AXES)}) AS high"),
    )
    return bounds.selectExpr(
        "*", *(f"(low.{axis} + high.{axis}) / 2 AS {axis}" for axis in AXES)
    )


def find_candidate_links(
    pairs: DataFrame,
    threshold: ProximityThreshold,
    events_per_part: int = EVENTS_PER_SPLIT,
) -> DataFrame:
    """Keep the pairs of bounding boxes ``a`` and ``b`` that are within ``threshold``.

    ``is_certain`` marks links that the boxes alone confirm.
    """
    max_dist_sq_sql = " + ".join(
        f"pow(greatest(a.high.{axis} - b.low.{axis}, b.high.{axis} - a.low.{axis}), 2)"
        for axis in SPACE_AXES
    )
    return pairs.filter(
        _boxes_in_reach_sql(threshold, "a.low.", "a.high.", "b.low.", "b.high.")
    ).selectExpr(
        "a.cell AS source",
        "b.cell AS target",
        "b.low",
        "b.high",
        f"ceil(b.size / {events_per_part}) AS parts",
        f"{max_dist_sq_sql} <= {threshold.chord**2}D AS is_certain",
    )


def verify_candidate_links(
    candidates: DataFrame, events: DataFrame, threshold: ProximityThreshold
) -> DataFrame:
    """Return the confirmed links among the output of :func:`find_candidate_links`.

    ``candidates`` is read several times, so materialize it first.
    """
    certain_links = candidates.filter("is_certain").select("source", "target")
    return certain_links.union(
        _verify_uncertain_links(candidates.filter("NOT is_certain"), events, threshold)
    )


def _boxes_in_reach_sql(
    threshold: ProximityThreshold, low: str, high: str, other_low: str, other_high: str
) -> str:
    gaps = {
        axis: f"greatest(0, {low}{axis} - {other_high}{axis}, {other_low}{axis} - {high}{axis})"
        for axis in AXES
    }
    min_dist_sq_sql = " + ".join(f"pow({gaps[axis]}, 2)" for axis in SPACE_AXES)
    return f"{gaps['t']} <= {threshold.seconds} AND {min_dist_sq_sql} <= {threshold.chord**2}D"


def _verify_uncertain_links(
    uncertain_links: DataFrame, events: DataFrame, threshold: ProximityThreshold
) -> DataFrame:
    """Semi-join the smaller cell's events to the larger cell's, salting large cells for skew."""
    points = events.select("cell", *AXES).distinct()
    source_points = (
        uncertain_links.join(points.withColumnRenamed("cell", "source"), "source")
        .filter(_boxes_in_reach_sql(threshold, "", "", "low.", "high."))
        .selectExpr(
            "source", "target", *AXES, "explode(sequence(0, parts - 1)) AS part"
        )
    )
    target_points = (
        points.withColumnRenamed("cell", "target")
        .join(uncertain_links.select("target", "parts").distinct(), "target")
        .withColumn("part", pmod(xxhash64(*AXES), "parts"))
    )
    join_condition = expr("a.target = b.target AND a.part = b.part") & threshold.links()
    confirmed = source_points.alias("a").join(
        target_points.alias("b"), join_condition, "left_semi"
    )
    return confirmed.select("source", "target").distinct()

"""Mutual best matching of events between two catalogs."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    floor,
    inline,
    lit,
    rank,
    struct,
)

from tremorlake.functions.sphere import AXES, ProximityThreshold, great_circle_km
from tremorlake.operators.proximity import proximity_join
from tremorlake.storage.scratch import materialize

# A second is considered dense when one catalog has more than this many events in it.
DENSE_EVENTS_PER_SECOND = 32

_RADIUS_GROWTH_FACTOR = 6
_MIN_RADIUS_KM = 0.002
_EVENT_KEY = ["is_left", "id"]
_SECOND_KEY = ["is_left", "t"]


def find_mutual_best_matches(
    left: DataFrame,
    right: DataFrame,
    threshold: ProximityThreshold,
    payload_cols: Sequence[str] = (),
    events_per_second: int = DENSE_EVENTS_PER_SECOND,
) -> DataFrame:
    """Return the event pairs within ``threshold`` in which each is the other's best match.

    Both inputs need an ``id``, a position and the ``payload_cols``. Candidates are ranked by
    absolute time difference, then distance in whole metres, then id. The result has the structs
    ``left`` and ``right`` (the id and payload columns), ``time_gap_s`` (right minus left),
    ``distance_m``, and ``is_exclusive``, which is true if neither event had another candidate.

    All candidate pairs are enumerated only if a density check shows that no event can have many.
    """
    columns = ("id", struct("id", *payload_cols).alias("event"), *AXES)
    left = left.select(lit(True).alias("is_left"), *columns)
    right = right.select(lit(False).alias("is_left"), *columns)
    events = left.union(right)
    slot_seconds = 2 * threshold.seconds + 1
    slot_counts = events.groupBy(floor(col("t") / slot_seconds)).count()
    if slot_counts.filter(col("count") > events_per_second * slot_seconds).isEmpty():
        candidates = _all_pair_candidates(left, right, threshold)
    else:
        candidates = _dense_candidates(events, threshold, events_per_second)
    return (
        _select_best_candidates(candidates)
        .groupBy(
            expr("if(is_left, id, choice.event.id) AS left_id"),
            expr("if(is_left, choice.event.id, id) AS right_id"),
            expr("if(is_left, choice.gap, -choice.gap) AS time_gap_s"),
            col("choice.metres").alias("distance_m"),
        )
        .agg(
            expr("any_value(if(is_left, NULL, choice.event), true) AS left"),
            expr("any_value(if(is_left, choice.event, NULL), true) AS right"),
            expr("max(candidates) = 1 AS is_exclusive"),
        )
        .dropna(subset=["left", "right"])
        .drop("left_id", "right_id")
    )


def _candidate_struct(
    source_alias: str, target_alias: str, gap_sql: str, count_sql: str
) -> Column:
    """Build a candidate row for the source event, whose ``choice`` struct sorts best first."""
    choice = struct(
        expr(f"abs({gap_sql}) AS seconds"),
        floor(1000 * great_circle_km() + 0.5).alias("metres"),
        f"{target_alias}.event",
        expr(f"{gap_sql} AS gap"),
    )
    candidate_count = expr(f"{count_sql} AS candidates")
    return struct(
        f"{source_alias}.is_left",
        f"{source_alias}.id",
        choice.alias("choice"),
        candidate_count,
    )


def _select_best_candidates(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy(_EVENT_KEY).agg(
        F.min("choice").alias("choice"), F.sum("candidates").alias("candidates")
    )


def _all_pair_candidates(
    left: DataFrame, right: DataFrame, threshold: ProximityThreshold
) -> DataFrame:
    both_directions = array(
        _candidate_struct("a", "b", "b.t - a.t", "1L"),
        _candidate_struct("b", "a", "a.t - b.t", "1L"),
    )
    return proximity_join(left, right, threshold, rows_per_bucket=None).select(
        inline(both_directions)
    )


def _directed_candidates(
    sources: DataFrame,
    targets: DataFrame,
    threshold: ProximityThreshold,
    **join_options,
) -> DataFrame:
    pairs = proximity_join(
        sources.selectExpr("*", "NOT is_left AS side"),
        targets.selectExpr("*", "is_left AS side"),
        threshold,
        same=("side",),
        **join_options,
    )
    return pairs.select(
        inline(array(_candidate_struct("a", "b", "b.t - a.own_t", "b.copies")))
    )


def _dense_candidates(
    events: DataFrame, threshold: ProximityThreshold, events_per_second: int
) -> DataFrame:
    """Return pruned candidates that keep each event's best match and show whether it has others.

    Events are deduplicated by position, since only the smallest id there can be matched. In dense
    seconds the search radius starts small and expands only for events with fewer than two
    candidates so far, as more distant events cannot change the result for the rest.
    """
    deduplicated = events.groupBy("is_left", *AXES).agg(
        F.min("event").alias("event"), count("*").alias("copies")
    )
    points = materialize(deduplicated).selectExpr("*", "event.id", "t AS own_t")
    dense_seconds = materialize(
        points.groupBy(_SECOND_KEY).count().filter(col("count") > events_per_second)
    )
    sparse_points = points.join(dense_seconds, _SECOND_KEY, "left_anti")
    sparse_candidates = _directed_candidates(
        points, sparse_points, threshold, rows_per_bucket=None
    )
    if (max_count := dense_seconds.agg(F.max("count")).first()[0]) is None:
        return sparse_candidates
    dense_points = materialize(points.join(dense_seconds, _SECOND_KEY, "left_semi"))
    probes = materialize(
        points.join(_nearest_dense_seconds(dense_seconds, threshold), _SECOND_KEY)
    )
    candidate_dfs = [sparse_candidates]
    for radius_km in _search_radii(threshold, max_count / events_per_second):
        best_candidates = _select_best_candidates(
            _directed_candidates(
                probes.withColumn("t", col("busy_t")),
                dense_points,
                ProximityThreshold(0, radius_km),
            )
        )
        # After rounding to whole metres, a match near the radius could tie with one just outside.
        resolved = materialize(
            best_candidates.filter(
                f"candidates > 1 AND choice.metres + 1 <= {1000 * radius_km}"
            )
        )
        probes = materialize(probes.join(resolved, _EVENT_KEY, "left_anti"))
        candidate_dfs.append(resolved)
    unresolved = probes.drop("busy_t").distinct()
    candidate_dfs.append(
        _directed_candidates(unresolved, dense_points, threshold, bucket_reaches=2)
    )
    return reduce(DataFrame.unionByName, candidate_dfs)


def _nearest_dense_seconds(
    dense_seconds: DataFrame, threshold: ProximityThreshold
) -> DataFrame:
    """Map each second to the other side's one or two nearest ``busy_t`` within ``threshold``."""
    nearby_seconds = (
        f"explode(sequence(t - {threshold.seconds}, t + {threshold.seconds}))"
    )
    time_gap_rank = rank().over(
        Window.partitionBy(_SECOND_KEY).orderBy(expr("abs(busy_t - t)"))
    )
    return (
        dense_seconds.selectExpr(
            "NOT is_left AS is_left", "t AS busy_t", f"{nearby_seconds} AS t"
        )
        .withColumn("closeness", time_gap_rank)
        .filter("closeness = 1")
        .drop("closeness")
    )


def _search_radii(threshold: ProximityThreshold, density_ratio: float) -> list[float]:
    """Return increasing radii in km; the first covers few events even in the densest second."""
    num_steps = math.ceil(math.log(density_ratio, _RADIUS_GROWTH_FACTOR**2))
    radii = (
        threshold.km / _RADIUS_GROWTH_FACTOR**step
        for step in range(max(num_steps, 2), 0, -1)
    )
    return sorted({min(max(km, _MIN_RADIUS_KM), threshold.km) for km in radii})

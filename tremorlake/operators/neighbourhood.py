"""Counts of the neighbouring events before and after given centres.

Centres are grouped into *blocks*: a small spatial cube over one time slot as long as the time
threshold. An event within the distance threshold of an entire dense block is joined to that block
once rather than to each centre, and the centres' counts come from prefix sums. Events are joined to
a dense block's individual centres only when the block straddles the distance boundary.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, greatest, lit, pmod

from tremorlake.functions.sphere import AXES, SPACE_AXES, ProximityThreshold
from tremorlake.operators.linking import compute_cell_bounds
from tremorlake.operators.proximity import proximity_join
from tremorlake.storage.scratch import materialize

# A block is considered dense when it has more than this many distinct centres.
CENTRES_PER_BLOCK = 32

_CUBES_PER_REACH = 24


def count_around(
    events: DataFrame,
    centres: DataFrame,
    threshold: ProximityThreshold,
    centres_per_block: int = CENTRES_PER_BLOCK,
) -> DataFrame:
    """Count the events within ``threshold`` of each distinct position in ``centres``.

    Returns the ``earlier`` and ``later`` event counts and ``later_mag``, the maximum magnitude of
    the later events. Events in the same second as the centre count as neither. Centres with no
    event in range are omitted.
    """
    cube_size = threshold.chord / _CUBES_PER_REACH
    cube_sql = ", ".join(
        f"floor({axis} / {cube_size}D) AS {axis}" for axis in SPACE_AXES
    )
    block_sql = f"struct(floor(t / {threshold.seconds}) AS slot, {cube_sql}) AS cell"
    centres = centres.select(*AXES).distinct().selectExpr("*", block_sql)
    sites = events.groupBy(*AXES).agg(
        count("*").alias("events"), F.max("mag").alias("mag")
    )
    dense_blocks = compute_cell_bounds(centres).filter(col("size") > centres_per_block)
    if dense_blocks.isEmpty():
        return _count_pairwise(
            proximity_join(sites, centres, threshold, bucket_reaches=1)
        )
    sites, centres, dense_blocks = map(materialize, (sites, centres, dense_blocks))
    sparse_centres, dense_centres = (
        centres.join(dense_blocks, "cell", how) for how in ("left_anti", "left_semi")
    )
    site_block_pairs = _join_sites_to_blocks(sites, dense_blocks, threshold)
    boundary_pairs = materialize(site_block_pairs.filter("NOT is_inside"))
    return (
        _count_with_prefix_sums(
            site_block_pairs.filter("is_inside"), dense_centres, threshold
        )
        .unionByName(
            _count_pairwise(
                proximity_join(boundary_pairs, dense_centres, threshold, same=("cell",))
            )
        )
        .unionByName(
            _count_pairwise(
                proximity_join(sites, sparse_centres, threshold, bucket_reaches=1)
            )
        )
        .groupBy(*AXES)
        .agg(
            F.sum("earlier").alias("earlier"),
            F.sum("later").alias("later"),
            F.max("later_mag").alias("later_mag"),
        )
    )


def _count_pairwise(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*(f"b.{axis}" for axis in AXES)).agg(
        expr("sum(if(a.t < b.t, a.events, 0)) AS earlier"),
        expr("sum(if(a.t > b.t, a.events, 0)) AS later"),
        expr("max(if(a.t > b.t, a.mag, NULL)) AS later_mag"),
    )


def _join_sites_to_blocks(
    sites: DataFrame, blocks: DataFrame, threshold: ProximityThreshold
) -> DataFrame:
    """Join each site (a distinct event position) to the blocks that may be within ``threshold``.

    ``is_inside`` is true if the block's whole bounding box is within the distance threshold.
    """
    min_squared_distance, max_squared_distance = (
        " + ".join(f"pow({gap_template.format(axis)}, 2)" for axis in SPACE_AXES)
        for gap_template in (
            "greatest(0, b.low.{0} - a.{0}, a.{0} - b.high.{0})",
            "greatest(a.{0} - b.low.{0}, b.high.{0} - a.{0})",
        )
    )
    return (
        proximity_join(sites, blocks, threshold.doubled(), bucket_reaches=1)
        .filter(f"{min_squared_distance} <= {threshold.chord**2}D")
        .selectExpr(
            *(f"a.{name}" for name in sites.columns),
            "b.cell",
            f"floor(a.t / {threshold.seconds}) - b.cell.slot AS slots_ahead",
            f"{max_squared_distance} <= {threshold.chord**2}D AS is_inside",
        )
        .filter("abs(slots_ahead) <= 1")
    )


def _count_with_prefix_sums(
    site_block_pairs: DataFrame, centres: DataFrame, threshold: ProximityThreshold
) -> DataFrame:
    """Count each centre's earlier and later events from prefix sums over its block.

    The start, midpoint and end of a centre's time window fall at the same offset in three
    consecutive slots. Each block is aggregated to at most one row per second, regardless of the
    number of events and centres.
    """
    slot_offset = pmod("t", lit(threshold.seconds))
    centres = centres.withColumn("second", slot_offset)
    slot_aggs = [
        expr(
            f"{agg_func}(if(slots_ahead = {slots_ahead}, {column}, {default})) AS {slot}_{column}"
        )
        for slot, slots_ahead in (("last", -1), ("own", 0), ("next", 1))
        for agg_func, column, default in (("sum", "events", 0), ("max", "mag", "NULL"))
    ]
    prefix_window = Window.partitionBy("cell").orderBy("second")
    suffix_window = Window.partitionBy("cell").orderBy(desc("second"))
    exclusive_suffix_window = suffix_window.rowsBetween(Window.unboundedPreceding, -1)
    own_events = col("own_events")
    metrics = {
        "earlier": F.sum("last_events").over(suffix_window)
        + F.sum(own_events).over(prefix_window)
        - own_events,
        "later": F.sum(own_events).over(suffix_window)
        - own_events
        + F.sum("next_events").over(prefix_window),
        "later_mag": greatest(
            F.max("own_mag").over(exclusive_suffix_window),
            F.max("next_mag").over(prefix_window),
        ),
    }
    totals = (
        site_block_pairs.withColumn("second", slot_offset)
        .unionByName(centres, allowMissingColumns=True)
        .groupBy("cell", "second")
        .agg(*slot_aggs)
        .withColumns(metrics)
    )
    return centres.join(totals, ["cell", "second"]).select(*AXES, *metrics)

"""Declustering: separate main shocks from their foreshocks and aftershocks.

In descending magnitude order, an event is a main shock unless it is within the proximity threshold
(``reach``) of a main shock already selected. This greedy rule is sequential, but two strategies
parallelize it without changing the result:

* Gaps longer than the time threshold split the history into independent *episodes*. Each small
  episode is processed by a single task.
* An oversized episode is partitioned into space-time blocks. Each task processes the largest few
  events per grid cell of its block and resolves those that do not depend on events outside its
  input. The main shocks and their neighbors are then removed, and this repeats until the episode is
  small enough or splits. A chain of decreasing magnitudes needs one iteration per block it crosses.
"""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, floor, lag, sequence, when

from tremorlake.functions.sphere import AXES, SPACE_AXES, ProximityThreshold
from tremorlake.functions.time import SECONDS_PER_DAY
from tremorlake.operators.execution import register_pickle_by_value
from tremorlake.operators.proximity import proximity_join
from tremorlake.operators.ranking import top_n_per_group
from tremorlake.plans.inputs import with_spherical_position, filter_reportable
from tremorlake.sources.tables import read_table
from tremorlake.storage.scratch import materialize

SEQUENCE_ZONE = ProximityThreshold(seconds=SECONDS_PER_DAY, km=10)
DECLUSTER_MIN_MAG = 3.0
EVENTS_PER_EPISODE = 50_000

_EVENT_COLUMNS = ("id", "mag", *AXES)
# Block width along each axis, as a multiple of the proximity radius on that axis.
_BLOCK_SIZE_IN_RADII = {"t": 64, "x": 8, "y": 8, "z": 8}
_MAX_CANDIDATES_PER_CELL = 4

register_pickle_by_value(__name__)


def decluster(
    events: DataFrame,
    reach: ProximityThreshold = SEQUENCE_ZONE,
    events_per_episode: int = EVENTS_PER_EPISODE,
) -> DataFrame:
    """Label each event with whether it is a main shock and the id of the main shock it belongs to."""
    events = with_spherical_position(events).select(*_EVENT_COLUMNS)
    seconds, chord = reach.seconds, reach.chord

    def find_main_shocks(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("task")
        return grouped.applyInPandas(
            lambda pdf: _find_definite_main_shocks(pdf, seconds, chord), events.schema
        )

    unresolved, main_shock_dfs = events, []
    while True:
        slotted_events = unresolved.withColumn(
            "slot", floor(col("t") / max(seconds, 1))
        )
        episodes = materialize(
            _assign_slots_to_episodes(slotted_events, events_per_episode)
        )
        small_episode_events = slotted_events.join(
            episodes.where("task IS NOT NULL"), "slot"
        )
        main_shock_dfs.append(
            find_main_shocks(
                small_episode_events.selectExpr(
                    "*", "true AS is_inner", "false AS hides_more"
                )
            )
        )
        large_episode_slots = episodes.where("task IS NULL")
        if large_episode_slots.isEmpty():
            break
        large_episode_events = slotted_events.join(
            large_episode_slots, "slot", "left_semi"
        ).drop("slot")
        main_shock_dfs.append(
            materialize(find_main_shocks(_in_blocks(large_episode_events, reach)))
        )
        unresolved = materialize(
            proximity_join(
                large_episode_events, main_shock_dfs[-1], reach, "left_anti"
            ).select(*_EVENT_COLUMNS)
        )
    # Main shocks are never within the threshold of each other, so each event joins to a few at most.
    return (
        proximity_join(
            events,
            reduce(DataFrame.unionByName, main_shock_dfs),
            reach,
            bucket_reaches=3,
        )
        .groupBy("a.id")
        .agg(expr(f"min({_priority_expr('b.')}).id AS main_shock_id"))
        .selectExpr("id", "id = main_shock_id AS is_main_shock", "main_shock_id")
    )


def _priority_expr(row: str = "") -> str:
    return f"struct(-{row}mag, {row}t, {row}id)"


def _assign_slots_to_episodes(events: DataFrame, max_events: int) -> DataFrame:
    """Map each non-empty time slot to its episode's ``task``, or null if it exceeds ``max_events``.

    The windows run over slots rather than events, so their size is bounded by the time range.
    """
    slot_window = Window.orderBy("slot")
    is_episode_start = ~lag("slot").over(slot_window).eqNullSafe(col("slot") - 1)
    preceding_count = F.sum("count").over(slot_window) - col("count")
    is_within_limit = F.sum("count").over(Window.partitionBy("episode")) <= max_events
    return (
        events.groupBy("slot")
        .count()
        .withColumn("episode", when(is_episode_start, preceding_count))
        .withColumn("episode", F.max("episode").over(slot_window))
        .select(
            "slot",
            when(is_within_limit, floor(col("episode") * 16 / max_events)).alias(
                "task"
            ),
        )
    )


def _in_blocks(events: DataFrame, reach: ProximityThreshold) -> DataFrame:
    """Replicate each grid cell's highest-priority events to every block they lie in or could affect.

    A block has a fixed number of cells, so task size is bounded regardless of event density.
    """
    order_by = [expr(_priority_expr())]
    events_with_cell = events.withColumn("cell", reach.cell())
    candidates = top_n_per_group(
        events_with_cell, "cell", order_by, _MAX_CANDIDATES_PER_CELL, "place"
    )
    home_block = []
    for axis, num_radii in _BLOCK_SIZE_IN_RADII.items():
        width, margin = num_radii * reach.along(axis) or 1, 2 * reach.along(axis)
        first_block, last_block = (
            floor((col(axis) + offset) / width) for offset in (-margin, margin)
        )
        candidates = candidates.withColumn(
            f"block_{axis}", explode(sequence(first_block, last_block))
        )
        home_block.append(floor(col(axis) / width))
    block_key = array(*(f"block_{axis}" for axis in _BLOCK_SIZE_IN_RADII))
    return candidates.select(
        *_EVENT_COLUMNS,
        block_key.alias("task"),
        (block_key == array(*home_block)).alias("is_inner"),
        (col("place") == _MAX_CANDIDATES_PER_CELL).alias("hides_more"),
    )


def _find_definite_main_shocks(
    events: pd.DataFrame, seconds: int, chord: float
) -> pd.DataFrame:
    """Return the events that can be confirmed as main shocks from one task's input alone.

    Only ``is_inner`` events have all their neighboring cells in the input. ``hides_more`` marks the
    last candidate of a possibly truncated cell, whose omitted smaller events could be main shocks.
    """
    events = events.sort_values(["t", "id"], ignore_index=True)
    times = events["t"].to_numpy()
    positions = events[list(SPACE_AXES)].to_numpy()
    is_uncertain = ~events["is_inner"].to_numpy()
    is_truncated = events["hides_more"].to_numpy()
    is_assigned = np.zeros(len(events), dtype=bool)

    def mark_neighbors(mask: np.ndarray, index: int, num_radii: int = 1) -> None:
        time_bounds = (
            times[index] - num_radii * seconds,
            times[index] + num_radii * seconds + 1,
        )
        time_window = slice(*np.searchsorted(times, time_bounds))
        squared_distances = ((positions[time_window] - positions[index]) ** 2).sum(
            axis=1
        )
        mask[time_window] |= squared_distances <= (num_radii * chord) ** 2

    main_shock_indices = []
    for index in np.argsort(-events["mag"].to_numpy(), kind="stable"):
        if not is_assigned[index]:
            if not is_uncertain[index]:
                main_shock_indices.append(index)
            mark_neighbors(is_uncertain if is_uncertain[index] else is_assigned, index)
        if is_truncated[index]:
            mark_neighbors(is_uncertain, index, num_radii=2)
    return events.loc[main_shock_indices, list(_EVENT_COLUMNS)]


def main_shock_declustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decluster the stored feed events of magnitude 3 or more."""
    return decluster(
        filter_reportable(read_table(spark, data_dir, "feed_events"), DECLUSTER_MIN_MAG)
    )

"""Find each event's precedent: the latest earlier nearby event of equal or greater magnitude.

Events are partitioned into spatial tiles and replicated to every tile within the search radius.
Each tile is ranked newest first and split into fixed-size chunks, regardless of skew. An event's
precedent is then the first match after it in rank order. Nearly all events match in their own
chunk; only those that set a local magnitude record search later chunks, four times as many in
each iteration.
"""

from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    floor,
    min_by,
    sequence,
    struct,
)

from tremorlake.functions.sphere import AXES, SPACE_AXES, ProximityThreshold
from tremorlake.functions.time import from_epoch_seconds
from tremorlake.operators.execution import register_pickle_by_value
from tremorlake.operators.ranking import with_row_number
from tremorlake.plans.inputs import with_spherical_position, filter_reportable
from tremorlake.sources.tables import read_table
from tremorlake.storage.scratch import materialize

SEARCH_RADIUS_KM = 25
EVENTS_PER_CHUNK = 4096

_TILE_SIZE_IN_RADII = 4
_UNBOUNDED_SECONDS = 2**62
_MAX_PAIRS_PER_BATCH = 100_000
_EVENT_COLUMNS = ("id", "mag", *AXES)
_PRECEDENT_COLUMNS = ("id", "t", "mag")
_CHUNK_RESULT_SCHEMA = """id string, mag double, t long, x double, y double, z double, tile string, chunk long,
    asks boolean, is_extreme boolean, previous_id string, previous_t long, previous_mag double"""

register_pickle_by_value(__name__)


def find_precedents(
    events: DataFrame,
    km: float = SEARCH_RADIUS_KM,
    events_per_chunk: int = EVENTS_PER_CHUNK,
) -> DataFrame:
    """Match each event to the latest strictly earlier one within ``km`` that is at least as strong.

    Ties are broken by highest magnitude, then lowest id. An event with no precedent set a local
    magnitude record, and its ``previous_*`` and ``gap_s`` columns are null.
    """
    threshold = ProximityThreshold(_UNBOUNDED_SECONDS, km)
    tiled = _replicate_to_tiles(
        with_spherical_position(events).select(*_EVENT_COLUMNS), threshold.chord
    )
    with_sort_keys = tiled.selectExpr("*", "-t AS age", "-mag AS weakness").drop(
        "t", "mag"
    )
    ranked = materialize(
        with_row_number(with_sort_keys, ["age", "weakness", "id"], "serial", ["tile"])
        .selectExpr(
            "*",
            "-age AS t",
            "-weakness AS mag",
            f"serial div {events_per_chunk} AS chunk",
        )
        .drop("age", "weakness")
    )
    search = partial(_search_chunk, threshold.chord)
    chunk_results = ranked.groupBy("tile", "chunk").applyInPandas(
        lambda pdf: search(pdf), _CHUNK_RESULT_SCHEMA
    )
    precedents = _search_across_chunks(materialize(chunk_results), ranked, threshold)
    return precedents.select(
        "id",
        from_epoch_seconds(col("t")).alias("date_time"),
        "mag",
        "previous_id",
        from_epoch_seconds(col("previous_t")).alias("previous_time"),
        "previous_mag",
        expr("t - previous_t AS gap_s"),
    )


def _replicate_to_tiles(events: DataFrame, chord: float) -> DataFrame:
    """Replicate each event to every ``tile`` within ``chord``; ``asks`` flags its home tile."""
    tile_size = _TILE_SIZE_IN_RADII * chord or 1
    for axis in SPACE_AXES:
        min_index, max_index = (
            floor((col(axis) + offset) / tile_size) for offset in (-chord, chord)
        )
        events = events.withColumn(
            f"tile_{axis}", explode(sequence(min_index, max_index))
        )
    tile = concat_ws(" ", *(f"tile_{axis}" for axis in SPACE_AXES))
    home_tile = concat_ws(" ", *(floor(col(axis) / tile_size) for axis in SPACE_AXES))
    return events.select(
        *_EVENT_COLUMNS, tile.alias("tile"), (tile == home_tile).alias("asks")
    )


def _search_chunk(chord: float, events: pd.DataFrame) -> pd.DataFrame:
    """Find in-chunk precedents for the ``asks`` rows with a vectorized scan in growing windows.

    The chunk's strongest and oldest events are flagged ``is_extreme`` and returned even if ``asks``
    is false.
    """
    events = events.sort_values("serial", ignore_index=True)
    times = events["t"].to_numpy()
    mags = events["mag"].to_numpy()
    coords = events[list(SPACE_AXES)].to_numpy().T
    next_idx = np.searchsorted(-times, -times, side="right")
    match_idx, pending = np.full(len(events), -1), np.flatnonzero(events["asks"])
    while (
        pending := pending[(match_idx[pending] < 0) & (next_idx[pending] < len(events))]
    ).size:
        window_size = min(_MAX_PAIRS_PER_BATCH // len(pending) + 1, len(events))
        candidates = np.minimum(
            next_idx[pending, None] + np.arange(window_size), len(events) - 1
        )
        squared_dist = sum(
            (axis[candidates] - axis[pending, None]) ** 2 for axis in coords
        )
        is_match = (mags[candidates] >= mags[pending, None]) & (
            squared_dist <= chord**2
        )
        match_idx[pending] = np.where(
            is_match.any(axis=1), next_idx[pending] + is_match.argmax(axis=1), -1
        )
        next_idx[pending] += window_size
    previous = (
        events[list(_PRECEDENT_COLUMNS)]
        .reindex(match_idx)
        .reset_index(drop=True)
        .add_prefix("previous_")
    )
    # Spark sorts NaN above every number, but pandas cannot distinguish NaN from a null magnitude,
    # so flag all such rows as extreme.
    mag_is_na = events["mag"].isna()
    strongest_idx = np.where(mag_is_na, -np.inf, mags).argmax()
    oldest_idx = len(events) - 1
    events["is_extreme"] = mag_is_na | events.index.isin([strongest_idx, oldest_idx])
    result = events[[*_EVENT_COLUMNS, "tile", "chunk", "asks", "is_extreme"]].join(
        previous
    )
    return result[result["asks"] | result["is_extreme"]]


def _search_across_chunks(
    chunk_results: DataFrame, ranked: DataFrame, threshold: ProximityThreshold
) -> DataFrame:
    """Search later chunks for events unmatched in their own, and return the combined results."""
    extreme_or_unmatched = materialize(
        chunk_results.where("is_extreme OR previous_id IS NULL")
    )
    chunk_stats = materialize(
        extreme_or_unmatched.groupBy("tile", "chunk").agg(
            F.max("mag").alias("peak"), F.min("t").alias("oldest")
        )
    )
    last_chunk = chunk_stats.agg(F.max("chunk")).first()[0] or 0
    # Skip chunks that contain nothing strictly older than the event's timestamp.
    same_second_chunks = chunk_stats.groupBy("tile", col("oldest").alias("t")).agg(
        F.max("chunk").alias("to")
    )
    pending = materialize(
        extreme_or_unmatched.where("asks AND previous_id IS NULL")
        .join(materialize(same_second_chunks), ["tile", "t"], "left")
        .select(*_EVENT_COLUMNS, "tile", coalesce("to", "chunk").alias("from_chunk"))
    )
    matched_dfs = [chunk_results.where("previous_id IS NOT NULL")]
    max_offset = 0
    # The oldest event has no precedent, so pending never empties; stop at the last chunk instead.
    while max_offset < last_chunk:
        min_offset = max_offset + 1
        max_offset = 4 * max_offset + 3
        target_chunk = explode(
            sequence(col("from_chunk") + min_offset, col("from_chunk") + max_offset)
        )
        probes = materialize(
            pending.withColumn("chunk", target_chunk)
            .join(chunk_stats, ["tile", "chunk"])
            .where("peak >= mag")
        )
        join_condition = expr(
            "a.tile = b.tile AND a.chunk = b.chunk AND b.t < a.t AND b.mag >= a.mag"
        )
        previous = struct(
            *(col(f"b.{name}").alias(f"previous_{name}") for name in _PRECEDENT_COLUMNS)
        )
        matched = materialize(
            probes.alias("a")
            .join(ranked.alias("b"), join_condition & threshold.links())
            .groupBy("a.id", "a.t", "a.mag")
            .agg(min_by(previous, "b.serial").alias("previous"))
            .select("id", "t", "mag", "previous.*")
        )
        matched_dfs.append(matched)
        pending = materialize(pending.join(matched, "id", "left_anti"))
    return reduce(lambda acc, df: acc.unionByName(df, True), [*matched_dfs, pending])


def strongest_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each reportable feed event to the last one at least as strong within 25 km."""
    return find_precedents(
        filter_reportable(read_table(spark, data_dir, "feed_events"))
    )

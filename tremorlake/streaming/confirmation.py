"""Confirm feed events against the local catalog as both sources stream in.

Either side can arrive arbitrarily late, so all observations (the distinct times and locations
reported for an id) are retained. They are partitioned into time slices, and a batch reads only the
slices within the time tolerance of its new observations. An id's observations are joined as
bounding boxes, so two heavily revised ids do not produce a row for every pair of revisions.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, isnotnull, lit, sequence, struct
from pyspark.sql.streaming import StreamingQuery

from tremorlake.functions.numbers import is_finite
from tremorlake.functions.sphere import AXES, ProximityThreshold
from tremorlake.operators.cleaning import parse_catalog_cells, normalize_feed_records
from tremorlake.operators.execution import filter_without_pushdown
from tremorlake.operators.linking import (
    verify_candidate_links,
    compute_cell_bounds,
    find_candidate_links,
)
from tremorlake.operators.proximity import proximity_join
from tremorlake.plans.inputs import union_catalogs, with_spherical_position
from tremorlake.plans.seismicity.duplicates import DUPLICATE_TOLERANCE
from tremorlake.schemas import LONG, TEXT, build_schema
from tremorlake.sources.tables import stream_table
from tremorlake.storage.logs import (
    AppendLog,
    time_slice_column,
    collect_distinct_slices,
)
from tremorlake.storage.scratch import materialized
from tremorlake.storage.warehouse import FEED, Warehouse
from tremorlake.streaming.runner import deduplicate_stream, start_stateful_stream

CONFIRMATION_SCHEMA = build_schema(feed_id=TEXT, local_id=TEXT)
_CONFIRMATION_LOG_SCHEMA = build_schema(
    feed_id=TEXT, local_id=TEXT, run_id=TEXT, slice=LONG
)


def confirmations(warehouse: Warehouse) -> AppendLog:
    return warehouse.log("confirmations", CONFIRMATION_SCHEMA)


def confirm_batch(
    warehouse: Warehouse, reach: ProximityThreshold, arrivals: DataFrame, run_id: str
) -> None:
    """Store new observations and append the id pairs they confirm for the first time.

    A local id has a single event time, so each pair is stored in the slice for that time.
    """
    is_feed = (col("catalog_name") == FEED).alias("is_feed")
    time_slice = time_slice_column(col("t"))
    cell = struct(is_feed, "id", time_slice, reach.cell().alias("place")).alias("cell")
    new_observations = with_spherical_position(arrivals).select(cell, *AXES, time_slice)
    slice_bounds = (
        time_slice_column(col("t") + offset)
        for offset in (-reach.seconds, reach.seconds)
    )
    nearby_slices = collect_distinct_slices(
        new_observations.select(explode(sequence(*slice_bounds)).alias("slice"))
    )
    observation_log = warehouse.sliced_log("sightings", new_observations.schema)
    observation_log.append(new_observations)
    with materialized(
        _filter_to_nearby_times(
            new_observations, observation_log.read(nearby_slices), reach
        )
    ) as nearby_observations:
        candidates = proximity_join(
            compute_cell_bounds(nearby_observations).selectExpr(
                "*", "cell.is_feed AS side"
            ),
            compute_cell_bounds(new_observations).selectExpr(
                "*", "NOT cell.is_feed AS side"
            ),
            reach.doubled(),
            same=("side",),
        )
        with (
            materialized(find_candidate_links(candidates, reach)) as candidate_links,
            materialized(
                _links_to_pairs(
                    verify_candidate_links(candidate_links, nearby_observations, reach)
                )
            ) as pairs,
        ):
            _append_new_pairs(warehouse, pairs, run_id)


def _links_to_pairs(links: DataFrame) -> DataFrame:
    return links.selectExpr(
        "if(source.is_feed, source.id, target.id) AS feed_id",
        "if(source.is_feed, target.id, source.id) AS local_id",
        "if(source.is_feed, target.slice, source.slice) AS slice",
    ).distinct()


def _append_new_pairs(warehouse: Warehouse, pairs: DataFrame, run_id: str) -> None:
    pair_log = warehouse.sliced_log("confirmed_pairs", _CONFIRMATION_LOG_SCHEMA)
    existing_pairs = pair_log.read(collect_distinct_slices(pairs)).filter(
        col("run_id") != run_id
    )
    new_pairs = pairs.join(existing_pairs, CONFIRMATION_SCHEMA.names, "left_anti")
    confirmations(warehouse).append(new_pairs.drop("slice"), run_id)
    pair_log.append(new_pairs.withColumn("run_id", lit(run_id)))


def _filter_to_nearby_times(
    new_observations: DataFrame, observations: DataFrame, reach: ProximityThreshold
) -> DataFrame:
    """Keep observations that may be within the time tolerance of a new one, to reduce shuffling."""
    bucket_expr = f"floor(t / {reach.seconds + 1})"
    nearby_buckets = new_observations.selectExpr(
        f"explode(sequence({bucket_expr} - 1, {bucket_expr} + 1)) AS slot"
    ).distinct()
    return observations.join(nearby_buckets, expr(f"{bucket_expr} = slot"), "left_semi")


def stream_confirmations(
    warehouse: Warehouse,
    records: DataFrame,
    cells: DataFrame,
    reach: ProximityThreshold = DUPLICATE_TOLERANCE,
    every: str | None = None,
) -> StreamingQuery:
    """Append a feed/local id pair to :func:`confirmations` when any of their observations match."""
    columns = ["id", "date_time", "lat", "lon"]
    observations = union_catalogs(
        normalize_feed_records(records).select(columns),
        parse_catalog_cells(cells).select(columns),
    )
    is_valid = (
        isnotnull("id") & isnotnull("date_time") & is_finite("lat") & is_finite("lon")
    )
    arrivals = deduplicate_stream(
        filter_without_pushdown(observations, is_valid), observations.columns
    )
    process_batch = partial(confirm_batch, warehouse, reach)
    return start_stateful_stream(
        warehouse, "confirmations", arrivals, process_batch, every
    )


def streaming_catalog_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available data from both sources and return the confirmed pairs."""
    warehouse = Warehouse.fresh(spark)
    records = stream_table(spark, data_dir, "feed_records")
    cells = stream_table(spark, data_dir, "catalog_rows")
    stream_confirmations(warehouse, records, cells).awaitTermination()
    return confirmations(warehouse).read()

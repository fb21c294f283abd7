"""Earthquake sequence analysis: inter-event times, aftershock counts and clusters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, max_by

from tremorlake.functions.numbers import weighted_mean
from tremorlake.functions.sphere import AXES, ProximityThreshold
from tremorlake.functions.time import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    epoch_seconds,
    from_epoch_seconds,
)
from tremorlake.operators.components import connected_components
from tremorlake.operators.linking import find_linked_cells
from tremorlake.operators.neighbourhood import count_around
from tremorlake.operators.quantiles import quantile, with_cumulative_weights
from tremorlake.operators.ranking import with_adjacent_rows
from tremorlake.plans.inputs import (
    with_spherical_position,
    filter_reportable,
    filter_region_tagged,
)
from tremorlake.sources.tables import read_table
from tremorlake.storage.scratch import materialize

AFTERSHOCK_ZONE = ProximityThreshold(seconds=SECONDS_PER_DAY, km=20)
MAIN_SHOCK_MAG = 5.0
CLUSTER_LINK_THRESHOLD = ProximityThreshold(seconds=SECONDS_PER_HOUR, km=5)
CLUSTER_MIN_MAG = 2.5


def compute_inter_event_times(events: DataFrame) -> DataFrame:
    """Compute per-region statistics of the gaps between consecutive events, in seconds."""
    counts_per_second = (
        filter_region_tagged(events)
        .groupBy("region", epoch_seconds(col("date_time")).alias("t"))
        .agg(count("*").alias("events"))
    )
    # A timestamp with n events yields one gap from the previous timestamp and n - 1 gaps of 0.
    gaps_expr = """
        stack(2, t - previous.t, previous.t, 1L,
                 0L, t, events - 1) AS (gap, start, weight)"""
    gaps = materialize(
        with_adjacent_rows(counts_per_second, "region", "t", 100 * SECONDS_PER_DAY)
        .selectExpr("region", gaps_expr)
        .filter("gap IS NOT NULL AND weight > 0")
        .groupBy("region", "gap")
        .agg(F.sum("weight").alias("weight"), F.min("start").alias("start"))
    )
    return (
        with_cumulative_weights(gaps, "region", "gap", SECONDS_PER_DAY)
        .groupBy("region")
        .agg(
            F.sum("weight").alias("gap_count"),
            weighted_mean("gap", "weight").alias("mean_gap_s"),
            quantile("gap", 0.5).alias("median_gap_s"),
            quantile("gap", 0.9).alias("p90_gap_s"),
            F.max("gap").alias("longest_gap_s"),
            from_epoch_seconds(max_by("start", "gap")).alias("longest_gap_start"),
        )
    )


def count_neighbours(
    events: DataFrame,
    main_shock_mag: float = MAIN_SHOCK_MAG,
    threshold: ProximityThreshold = AFTERSHOCK_ZONE,
) -> DataFrame:
    """Count the foreshocks and aftershocks within ``threshold`` of each main shock."""
    events = with_spherical_position(events)
    main_shocks = events.filter(col("mag") >= main_shock_mag)
    # Every main shock is within the threshold of itself, so the inner join drops none of them.
    counts = materialize(count_around(events, main_shocks, threshold))
    return main_shocks.join(counts, list(AXES)).selectExpr(
        "id",
        "date_time",
        "mag",
        "earlier AS foreshock_count",
        "later AS aftershock_count",
        "later_mag AS max_aftershock_mag",
    )


def find_clusters(
    events: DataFrame, threshold: ProximityThreshold = CLUSTER_LINK_THRESHOLD
) -> DataFrame:
    """Cluster events by single linkage, using the id of the strongest event as ``cluster_id``.

    All events in a grid cell are within ``threshold`` of each other, so connected components are
    computed over cells rather than events.
    """
    gridded = with_spherical_position(events).select(
        "id", "date_time", "mag", *AXES, threshold.cell().alias("cell")
    )
    components = connected_components(find_linked_cells(gridded, threshold))
    members = gridded.join(
        components.withColumnRenamed("node", "cell"), "cell", "left"
    ).withColumn("component", coalesce("component", "cell"))
    clusters = members.groupBy("component").agg(
        expr("min(struct(-mag, date_time, id)).id AS cluster_id"),
        count("*").alias("cluster_size"),
        F.min("date_time").alias("cluster_start"),
        F.max("date_time").alias("cluster_end"),
    )
    assignments = members.select("id", "component").join(
        materialize(clusters), "component"
    )
    return assignments.drop("component")


def inter_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-region inter-event time statistics for the reportable feed events."""
    return compute_inter_event_times(
        filter_reportable(read_table(spark, data_dir, "feed_events"))
    )


def aftershock_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count foreshocks and aftershocks within 20 km and one day of each magnitude 5+ event."""
    return count_neighbours(
        filter_reportable(read_table(spark, data_dir, "feed_events"))
    )


def event_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stored feed events of magnitude 2.5 or more into sequences and swarms."""
    return find_clusters(
        filter_reportable(read_table(spark, data_dir, "feed_events"), CLUSTER_MIN_MAG)
    )

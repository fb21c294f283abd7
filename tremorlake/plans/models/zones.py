"""K-means clustering of epicenters into zones, as an alternative to hand-drawn regions.

Spark's k-means initialises and fits the centres on all events. Additional iterations then ensure
that no zone is empty and that each centre is at the mean of its events.
"""

from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr

from tremorlake.operators.execution import cached, run_concurrently
from tremorlake.plans.inputs import filter_valid_coordinates, filter_reportable
from tremorlake.sources.tables import read_table

ZONE_COUNT = 28

_NUM_INITS = 4
_MAX_ITERATIONS = 200


def fit_kmeans_zones(
    events: DataFrame, zones: int = ZONE_COUNT, tolerance: float = 0.01
) -> DataFrame:
    """Cluster the events and return each one with the number and centre of its zone.

    No zone is empty, and every centre is within ``tolerance`` degrees of its events' mean. Fewer
    than ``zones`` zones are returned only if there are fewer distinct points.
    """
    points = filter_valid_coordinates(events).select("id", "lon", "lat")
    centres = _init_centres(points, zones, tolerance)
    for _ in range(_MAX_ITERATIONS):
        assigned = assign_to_centres(points, centres)
        means, new_seeds = _update_centres(assigned, zones)
        if not means or (
            not new_seeds and _has_converged(centres, np.array(means), tolerance)
        ):
            return assigned.select("id", "zone_no", "zone_lon", "zone_lat")
        centres = np.array(means + new_seeds)
    raise RuntimeError(f"the zones did not settle within {_MAX_ITERATIONS} steps")


def assign_to_centres(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the nearest centre's ``zone_no``, ``zone_lon``, ``zone_lat`` and squared ``distance``."""
    lons, lats = ([f"{value}D" for value in axis] for axis in centres.T.tolist())
    squared_distances = ", ".join(
        f"(lon - {x}) * (lon - {x}) + (lat - {y}) * (lat - {y})"
        for x, y in zip(lons, lats)
    )
    return points.selectExpr("*", f"array({squared_distances}) AS squares").selectExpr(
        *points.columns,
        "array_min(squares) AS distance",
        "int(array_position(squares, distance)) AS zone_no",
        f"element_at(array({', '.join(lons)}), zone_no) AS zone_lon",
        f"element_at(array({', '.join(lats)}), zone_no) AS zone_lat",
    )


def _update_centres(assigned: DataFrame, zones: int) -> tuple[list, list]:
    """Return the means of the non-empty zones, and outliers to use as seeds for missing zones."""
    zone_stats = (
        assigned.groupBy("zone_no")
        .agg(
            expr("array(avg(lon), avg(lat)) AS mean"),
            expr("array(max_by(lon, distance), max_by(lat, distance)) AS outlier"),
            expr(
                "if(min(lon) < max(lon) OR min(lat) < max(lat), sum(distance), 0) AS scatter"
            ),
        )
        .collect()
    )
    splittable = sorted(
        (zone for zone in zone_stats if zone.scatter), key=lambda zone: -zone.scatter
    )
    new_seeds = [zone.outlier for zone in splittable[: zones - len(zone_stats)]]
    return [zone.mean for zone in sorted(zone_stats)], new_seeds


def _has_converged(centres: np.ndarray, means: np.ndarray, tolerance: float) -> bool:
    return (
        centres.shape == means.shape
        and np.hypot(*(centres - means).T).max() <= tolerance
    )


def _init_centres(points: DataFrame, zones: int, tolerance: float) -> np.ndarray:
    """Return the lowest-cost centres of several fits seeded by k-means|| (Bahmani et al., 2012)."""
    if zones == 1 or points.isEmpty():
        return np.zeros((1, 2))
    kmeans = KMeans(k=zones, maxIter=_MAX_ITERATIONS, tol=2 * tolerance)
    features = array_to_vector(array("lon", "lat")).alias("features")
    with cached(points.select(features)) as training_df:
        fit_tasks = (
            partial(kmeans.fit, training_df, {kmeans.seed: seed})
            for seed in range(_NUM_INITS)
        )
        models = run_concurrently(points.sparkSession, *fit_tasks)
    return np.array(
        min(models, key=lambda model: model.summary.trainingCost).clusterCenters()
    )


def epicenter_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stored feed events into as many zones as there are regions."""
    return fit_kmeans_zones(
        filter_reportable(read_table(spark, data_dir, "feed_events"))
    )

"""Impute missing depths from event locations.

Depth follows plate geometry, so nearby events are the best predictor. The model uses hierarchical
shrinkage: each grid cell's mean is shrunk towards its parent cell's estimate, less so the more
events it has. Depths are averaged on a log-like (asinh) scale so a few deep events do not dominate.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, second

from tremorlake.functions.numbers import is_finite
from tremorlake.plans.inputs import filter_valid_coordinates
from tremorlake.sources.tables import read_table
from tremorlake.storage.scratch import materialize

# Grid resolutions in cells per degree; 0 is one global cell. Each level subdivides the previous one.
_GRID_LEVELS = (0, 1, 2, 4, 8, 16)
# Number of events at which a cell's own mean has the same weight as its parent's estimate.
_PRIOR_WEIGHT = 4
_LINEAR_THRESHOLD_KM = 5
_CELL_KEY = ["cell_x", "cell_y"]


def estimate_depths(training_events: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``predicted_depth`` to events with coordinates; null only if there is no training data."""
    finest_level = _GRID_LEVELS[-1]
    cell_exprs = [
        f"floor(lon * {finest_level}) AS cell_x",
        f"floor(lat * {finest_level}) AS cell_y",
    ]
    cell_stats = (
        training_events.selectExpr(
            *cell_exprs, f"asinh(depth / {_LINEAR_THRESHOLD_KM}) AS scaled"
        )
        .groupBy(_CELL_KEY)
        .agg(count("*").alias("events"), F.sum("scaled").alias("total"))
        .transform(_explode_grid_levels)
        .groupBy("level", "x", "y")
        .agg(F.sum("events").alias("events"), F.sum("total").alias("total"))
    )
    smoothed_mean_expr = f"""
        aggregate(
            sort_array(collect_list(struct(level, events, total))),
            double(NULL),
            (around, cell) -> coalesce(
                (cell.total + {_PRIOR_WEIGHT} * around) / (cell.events + {_PRIOR_WEIGHT}),
                cell.total / cell.events))"""
    gridded_events = events.selectExpr("*", *cell_exprs)
    estimates = (
        _explode_grid_levels(gridded_events.select(_CELL_KEY).distinct())
        .join(cell_stats, ["level", "x", "y"])
        .groupBy(_CELL_KEY)
        .agg(
            expr(
                f"{_LINEAR_THRESHOLD_KM} * sinh({smoothed_mean_expr}) AS predicted_depth"
            )
        )
    )
    return gridded_events.join(materialize(estimates), _CELL_KEY, "left").drop(
        *_CELL_KEY
    )


def _explode_grid_levels(cells: DataFrame) -> DataFrame:
    return cells.withColumn("level", explode(lit(list(_GRID_LEVELS)))).selectExpr(
        "*",
        f"floor(cell_x * level / {_GRID_LEVELS[-1]}) AS x",
        f"floor(cell_y * level / {_GRID_LEVELS[-1]}) AS y",
    )


def impute_depths(events: DataFrame, is_holdout: Column) -> DataFrame:
    """Predict depths for events that have none, and for holdout events to measure the error."""
    events = filter_valid_coordinates(events)
    target_events = events.filter(col("depth").isNull() | is_holdout)
    return estimate_depths(
        events.filter(is_finite("depth") & ~is_holdout), target_events
    ).selectExpr(
        "id",
        "if(depth IS NULL, 'missing', 'held_out') AS row_kind",
        "depth",
        "predicted_depth",
    )


def compute_holdout_error(predictions: DataFrame, bin_width_km: int = 25) -> DataFrame:
    """Compute the mean absolute error and bias on holdout events, binned by predicted depth."""
    return (
        predictions.filter(is_finite("depth") & is_finite("predicted_depth"))
        .groupBy(
            expr(
                f"int({bin_width_km} * floor(predicted_depth / {bin_width_km})) AS from_km"
            )
        )
        .agg(
            count("*").alias("event_count"),
            expr("avg(abs(predicted_depth - depth)) AS mean_absolute_error"),
            expr("avg(predicted_depth - depth) AS mean_error"),
        )
    )


def depth_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute depths for stored feed events, holding out those whose second is a multiple of 5."""
    return impute_depths(
        read_table(spark, data_dir, "feed_events"), second("date_time") % 5 == 0
    )


def depth_imputation_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout error of the depth imputation."""
    return compute_holdout_error(depth_imputation(spark, data_dir))

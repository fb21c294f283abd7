"""Fit the Gutenberg-Richter magnitude-frequency law and the Omori aftershock decay law."""

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, expr, floor, lit, ln, struct

from tremorlake.functions.numbers import weighted_mean
from tremorlake.functions.sphere import AXES, ProximityThreshold
from tremorlake.functions.time import SECONDS_PER_DAY
from tremorlake.plans.inputs import (
    with_spherical_position,
    filter_reportable,
    filter_region_tagged,
)
from tremorlake.sources.tables import read_table

AFTERSHOCK_WINDOW = ProximityThreshold(seconds=180 * SECONDS_PER_DAY, km=30)

# Search grid for the Omori parameters. Discretization loses less than 0.0001 of mean log-likelihood.
_C_GRID_DAYS = np.geomspace(0.01, 10, 500)
_P_GRID = np.linspace(0.5, 2.5, 1000)
_BINS_PER_E_FOLD = 256


def fit_magnitude_frequency(events: DataFrame, min_events: int = 10) -> DataFrame:
    """Estimate each region's b-value by maximum likelihood (Aki, 1965), using 0.1 magnitude bins.

    Small events are under-recorded, so the magnitude of completeness is set 0.2 above the mode.
    """
    mode = expr("min(struct(-count, tenths))").over(Window.partitionBy("region"))[
        "tenths"
    ]
    return (
        filter_region_tagged(events)
        .groupBy("region", expr("floor(10 * mag + 0.500001D) AS tenths"))
        .count()
        .withColumn("threshold", mode + 2)
        .filter("tenths >= threshold")
        .groupBy("region", "threshold")
        .agg(
            F.sum("count").alias("fit_count"),
            weighted_mean("tenths", "count").alias("mean"),
        )
        .filter(col("fit_count") >= min_events)
        .selectExpr(
            "region",
            "threshold / 10 AS completeness_mag",
            "fit_count",
            "log10(e()) / ((mean - threshold + 0.5D) / 10) AS b_value",
            "b_value / sqrt(fit_count) AS b_error",
            "log10(fit_count) + b_value * completeness_mag AS a_value",
        )
    )


def fit_omori_decay(
    events: DataFrame,
    window: ProximityThreshold = AFTERSHOCK_WINDOW,
    min_events: int = 10,
) -> DataFrame:
    """Fit a rate proportional to ``(t + c) ** -p`` to the aftershocks of the largest event.

    The grid search runs on a histogram of the delays, which has a few thousand log-spaced bins
    regardless of event count. The returned log-likelihood is computed from the unbinned events.
    """
    events = with_spherical_position(events).select("id", "mag", *AXES)
    largest_event = events.orderBy(desc("mag"), "t", "id").limit(1)
    main_shock = largest_event.first()
    if main_shock is None:
        return largest_event.selectExpr(
            "id AS main_shock_id", "0L AS aftershock_count", *_decay_fit_exprs(None)
        )
    main_shock_position = struct(*(lit(main_shock[axis]).alias(axis) for axis in AXES))
    delays = (
        events.select(struct(*AXES).alias("a"), main_shock_position.alias("b"))
        .filter(window.links() & expr("a.t > b.t"))
        .selectExpr(f"(a.t - b.t) / {SECONDS_PER_DAY} AS days")
    )
    bins = (
        delays.groupBy(floor(_BINS_PER_E_FOLD * ln("days")))
        .agg(avg("days").alias("days"), count("*").alias("events"))
        .collect()
    )
    delay_days, counts = (
        np.array([row[name] for row in bins]) for name in ("days", "events")
    )
    has_enough_events = counts.sum() >= min_events
    best_params = (
        _grid_search_decay(delay_days, counts, window.seconds / SECONDS_PER_DAY)
        if has_enough_events
        else None
    )
    fit = delays.selectExpr(
        "count(*) AS aftershock_count", *_decay_fit_exprs(best_params)
    )
    return fit.select(lit(main_shock.id).alias("main_shock_id"), "*")


def _grid_search_decay(
    delay_days: np.ndarray, counts: np.ndarray, window_days: float
) -> tuple[float, float, float]:
    """Return the maximum-likelihood ``c`` and ``p``, and the log of the rate's window integral."""
    c, p = _C_GRID_DAYS[:, None], _P_GRID[None, :]
    mean_log = np.average(np.log(delay_days + c), axis=1, weights=counts)[:, None]
    integral = ((window_days + c) ** (1 - p) - c ** (1 - p)) / (1 - p)
    log_likelihood = -p * mean_log - np.log(integral)
    i, j = np.unravel_index(log_likelihood.argmax(), log_likelihood.shape)
    return float(_C_GRID_DAYS[i]), float(_P_GRID[j]), math.log(integral[i, j])


def _decay_fit_exprs(best_params: tuple[float, float, float] | None) -> list[str]:
    values = ["double(NULL)"] * 3
    if best_params:
        c, p, log_integral = (f"({value}D)" for value in best_params)
        values = [c, p, f"-{p} * avg(ln(days + {c})) - {log_integral}"]
    names = ("c_days", "p_exponent", "mean_log_likelihood")
    return [f"{value} AS {name}" for value, name in zip(values, names)]


def magnitude_frequency_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the Gutenberg-Richter law to the stored feed events in each region."""
    return fit_magnitude_frequency(
        filter_reportable(read_table(spark, data_dir, "feed_events"))
    )


def aftershock_decay_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the Omori law to the aftershocks of the largest stored feed event."""
    return fit_omori_decay(
        filter_reportable(read_table(spark, data_dir, "feed_events"))
    )

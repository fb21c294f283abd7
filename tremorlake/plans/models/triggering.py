"""A self-exciting model of seismicity, in which every earthquake can trigger others (Ogata, 1988).

The rate at an event is a background rate plus the contributions of all earlier events. Each
contribution is a mixture of *terms*, each with a spatial range, a decay time and a magnitude
exponent. The largest range spans the whole catalog and the weights are fitted, so the decay in time
and distance comes from the data. The background is a density by year and location, re-estimated
from the events that the fit classifies as background (Zhuang, Ogata and Vere-Jones, 2002). Summing
over earlier events needs no pairwise join, so the cost is linear however dense a swarm is.
"""

import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, floor, least, lit, year

from tremorlake.functions.time import SECONDS_PER_DAY, epoch_seconds
from tremorlake.operators.execution import register_pickle_by_value
from tremorlake.operators.fading import DecayKernel, Excitation, Traces, build_traces
from tremorlake.plans.inputs import filter_valid_coordinates, filter_reportable
from tremorlake.sources.tables import read_table
from tremorlake.storage.scratch import materialize, materialized

# Decay times from five minutes to four months, whose mixture can approximate Omori's power law,
# each paired with a low and a high magnitude exponent.
KERNEL_MODES = tuple(product((0.8, 2.0), (300.0 * 8**step for step in range(6))))
# The finest cells are about 8 km wide. With this coarsening factor between successive grids, an
# event that is in range of another on one grid is also in range on all coarser grids.
MIN_CELL_DEGREES = 0.07
COARSENING_FACTOR = 4
REFERENCE_MAG = 3

# No earthquake exceeds this magnitude; the cap prevents a corrupt value from causing an overflow.
_MAX_MAG = 10
_BACKGROUND_CELL_DEGREES = 0.25
_BACKGROUND_KEY = ["year", "x", "y"]

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class Background:
    """Background density per second and square degree. Varies by year because the network grew."""

    per_year: DataFrame
    per_area: DataFrame

    @classmethod
    def estimate(cls, events: DataFrame, end_time: int) -> "Background":
        """Estimate the density from events whose ``share`` is their background probability."""
        shares = materialize(
            events.groupBy(*_BACKGROUND_KEY).agg(F.sum("share").alias("share"))
        )
        fraction = F.sum("share") / (shares.agg(F.sum("share")).first()[0] or 1)
        year_start = epoch_seconds(expr("make_timestamp_ntz(year, 1, 1, 0, 0, 0)"))
        observed_seconds = least(lit(365.25 * SECONDS_PER_DAY), end_time - year_start)
        per_year = shares.groupBy("year").agg(
            (fraction / observed_seconds).alias("per_second")
        )
        per_area = shares.groupBy("x", "y").agg(
            (fraction / _BACKGROUND_CELL_DEGREES**2).alias("per_area")
        )
        return cls(materialize(per_year), materialize(per_area))

    def added_to(self, events: DataFrame) -> DataFrame:
        """Add the ``background`` density column to the events.

        Both lookup tables are bounded in size (one row per year or grid cell), so they are
        broadcast to avoid shuffling the events.
        """
        per_year = broadcast(self.per_year)
        per_area = broadcast(self.per_area)
        joined = events.join(per_year, "year").join(per_area, ["x", "y"])
        return joined.selectExpr(*events.columns, "per_second * per_area AS background")


@dataclass(frozen=True)
class TriggeringFit:
    """The fitted term weights, the background density and the resulting mean log-likelihood.

    The first weight is the expected number of background events. Each remaining weight is the
    expected number of events that a magnitude 3 earthquake triggers through one grid and mode.
    """

    weights: np.ndarray
    background: Background
    mean_log_likelihood: float
    converged: bool


def build_event_traces(events: DataFrame) -> Traces:
    """Prepare the events for :func:`fit_weights` and :func:`attribute_events`."""
    events = filter_valid_coordinates(events).select(
        "id",
        "date_time",
        "mag",
        "lon",
        "lat",
        epoch_seconds(col("date_time")).alias("t"),
        (least("mag", lit(_MAX_MAG)) - REFERENCE_MAG).alias("size"),
        year("date_time").alias("year"),
        floor(col("lon") / _BACKGROUND_CELL_DEGREES).alias("x"),
        floor(col("lat") / _BACKGROUND_CELL_DEGREES).alias("y"),
    )
    extent = events.selectExpr(
        "greatest(max(lon) - min(lon), max(lat) - min(lat), 0)"
    ).first()[0]
    cell_degrees = [MIN_CELL_DEGREES]
    # The guaranteed range of a trace is half a cell width.
    while cell_degrees[-1] / 2 < extent:
        cell_degrees.append(cell_degrees[-1] * COARSENING_FACTOR)
    return build_traces(events, DecayKernel(tuple(cell_degrees), KERNEL_MODES))


def fit_weights(
    traces: Traces, tolerance: float = 1e-3, most_steps: int = 100
) -> TriggeringFit:
    """Maximise the likelihood by alternating Newton steps on the weights with background updates.

    The fit converges once re-estimating the background no longer changes the weights. Each step is
    one scan. If ``most_steps`` is not enough, a warning is issued and ``converged`` is false.
    """
    count, end_time = traces.events.selectExpr(
        "count(*)", "coalesce(max(t), 0) + 1"
    ).first()
    background = Background.estimate(
        traces.events.withColumn("share", lit(1.0)), end_time
    )
    integrals = _term_integrals(traces, end_time)
    if not count:
        return TriggeringFit(np.zeros(len(integrals)), background, np.nan, True)
    volumes = _kernel_volumes(traces.kernel).ravel()
    terms = traces.for_totals(*_BACKGROUND_KEY).map_chunks(
        lambda events, received: events[_BACKGROUND_KEY].assign(
            terms=list(received.total / volumes)
        ),
        "year int, x long, y long, terms array<double>",
    )
    weights = count * np.array([0.6, *[0.4 / len(volumes)] * len(volumes)]) / integrals
    remaining_steps = most_steps
    # The terms are many times larger than the events, so all background estimates share one copy.
    with materialized(terms) as materialized_terms:
        while True:
            rates = background.added_to(materialized_terms)
            for step in range(remaining_steps):
                log_rate, curvature = _likelihood_statistics(rates, weights)
                delta, gain = _newton_step(curvature, weights * integrals)
                if gain < tolerance * count or step == remaining_steps - 1:
                    break
                weights = weights * (1 + delta)
            converged = (
                step == 0 and remaining_steps < most_steps and gain < tolerance * count
            )
            remaining_steps -= step + 1
            if converged or not remaining_steps:
                break
            schema = "year int, x long, y long, share double"
            probabilities = rates.mapInArrow(
                partial(_background_probabilities, weights), schema
            )
            background = Background.estimate(probabilities, end_time)
    if not converged:
        warnings.warn(
            f"the triggering model has not converged in {most_steps} steps",
            stacklevel=2,
        )
    return TriggeringFit(
        weights, background, (log_rate - weights @ integrals) / count, converged
    )


def attribute_events(traces: Traces, fit: TriggeringFit) -> DataFrame:
    """Return each event's background probability and the event most likely to have triggered it.

    The parent is the earlier event that contributes most to the rate, summed over all terms, and
    ``parent_probability`` is its share of the rate. Both are null if no earlier event contributes.
    """
    schema = """
        id string, date_time timestamp_ntz, mag double, year int, x long, y long,
        triggered double, parent long, by_parent double"""
    attributed = traces.map_chunks(
        partial(_attribute_chunk, traces.kernel, fit.weights), schema
    )
    parent_ids = traces.events.selectExpr("serial AS parent", "id AS parent_id")
    return (
        fit.background.added_to(attributed)
        .withColumn("spontaneous", col("background") * float(fit.weights[0]))
        .selectExpr(
            "*",
            "spontaneous / (spontaneous + triggered) AS background_probability",
            "nullif(by_parent, 0) / (spontaneous + triggered) AS parent_probability",
        )
        .join(parent_ids, "parent")
        .selectExpr(
            "id",
            "date_time",
            "mag",
            "background_probability",
            "if(parent_probability IS NULL, NULL, parent_id) AS parent_id",
            "parent_probability",
        )
    )


def _kernel_volumes(kernel: DecayKernel) -> np.ndarray:
    """Return a trace's space-time volume (square degrees times seconds) for each grid and mode."""
    return np.outer(
        4 * np.square(kernel.cell_degrees), [mode[1] for mode in kernel.modes]
    )


def _term_integrals(traces: Traces, end_time: int) -> np.ndarray:
    """Return each term's expected event count up to ``end_time``, given a weight of 1."""
    integral_exprs = [
        f"coalesce(sum(-exp({exponent}D * size) * expm1((t - {end_time}L) / {decay_time}D)), 0)"
        for exponent, decay_time in traces.kernel.modes
    ]
    per_mode = list(traces.events.selectExpr(*integral_exprs).first())
    return np.array([1.0, *per_mode * len(traces.kernel.cell_degrees)])


def _weighted_terms(batch: pa.RecordBatch, weights: np.ndarray) -> np.ndarray:
    terms = batch["terms"].flatten().to_numpy().reshape(len(batch), -1)
    return np.column_stack([batch["background"], terms]) * weights


def _likelihood_statistics(
    rates: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the sum of log rates and the summed outer products of the terms' rate shares."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 + len(weights) ** 2)
        for terms in (_weighted_terms(batch, weights) for batch in batches):
            rate = terms.sum(axis=1, keepdims=True)
            sums += np.append(np.log(rate).sum(), (terms / rate).T @ (terms / rate))
        yield pa.record_batch({"slot": np.arange(len(sums)), "value": sums})

    totals = (
        rates.mapInArrow(sum_partition, "slot long, value double")
        .groupBy("slot")
        .sum("value")
    )
    sums = totals.toArrow().sort_by("slot")[1].to_numpy()
    return sums[0], sums[1:].reshape(len(weights), -1)


def _background_probabilities(
    weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = _weighted_terms(batch, weights)
        yield batch.select(_BACKGROUND_KEY).append_column(
            "share", pa.array(terms[:, 0] / terms.sum(axis=1))
        )


def _newton_step(
    curvature: np.ndarray, expected_counts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return each weight's relative update, clipped to keep it positive, and the predicted gain."""
    gradient = curvature.sum(axis=1) - expected_counts
    delta = np.zeros(len(gradient))
    for _, term in product(range(100), range(len(gradient))):
        step = (gradient[term] - curvature[term] @ delta) / (
            curvature[term, term] + 1e-12
        )
        delta[term] = max(delta[term] + step, -0.75)
    return delta, gradient @ delta - delta @ curvature @ delta / 2


def _attribute_chunk(
    kernel: DecayKernel, weights: np.ndarray, events: pd.DataFrame, received: Excitation
) -> pd.DataFrame:
    densities = weights[1:].reshape(-1, len(kernel.modes)) / _kernel_volumes(kernel)
    cumulative_densities = densities[::-1].cumsum(axis=0)[::-1]
    exponents, decay_times = np.array(kernel.modes).T
    candidates = received.contenders
    decayed = np.exp(
        np.outer(candidates["size"], exponents)
        - np.outer(candidates["waited"], 1 / decay_times)
    )
    candidates = candidates.assign(
        adds=(decayed * cumulative_densities[candidates["grid"]]).sum(axis=1)
    )
    best = candidates.sort_values(["adds", "serial"]).drop_duplicates(
        "row", keep="last"
    )
    # An event without a parent uses its own serial as the join key, to avoid skew on a single key.
    parent = events["serial"].to_numpy(copy=True)
    parent_rate = np.zeros(len(events))
    parent[best["row"]], parent_rate[best["row"]] = best["serial"], best["adds"]
    return events[["id", "date_time", "mag", *_BACKGROUND_KEY]].assign(
        triggered=received.total @ densities.ravel(),
        parent=parent,
        by_parent=parent_rate,
    )


def aftershock_triggering_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored feed events with their background probability and most likely parent."""
    traces = build_event_traces(
        filter_reportable(read_table(spark, data_dir, "feed_events"))
    )
    return attribute_events(traces, fit_weights(traces))

"""Exponentially decayed sums over all earlier nearby events, without a pairwise join.

Each event adds a *trace* (a decaying contribution) to its four nearest cells on each of several
grids. Because the decay is exponential, the traces in a cell sum to a single trace of the same
form. Events are therefore split into equal-sized chunks in time order, regardless of spatial skew.
Each chunk is aggregated per cell, the aggregates are accumulated across chunks, and each chunk is
then processed from the initial state left by the earlier ones.

Besides its sum, a cell's state holds its *candidates*: the events strictly larger than every later
event in the cell. Any other event contributes less to every future event than some candidate does,
so the largest single contribution always comes from a candidate. There are few candidates, at most
one per distinct size.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from tremorlake.operators.execution import (
    register_pickle_by_value,
    target_partition_count,
)
from tremorlake.operators.ranking import with_row_number
from tremorlake.storage.scratch import materialize

EVENTS_PER_CHUNK = 10_000

_TRACE_SCHEMA = """
    chunk int, cell long, total array<double>,
    serial array<long>, t array<long>, size array<double>"""
_CANDIDATE_COLUMNS = ("serial", "t", "size")
_EVENT_COLUMNS = ("chunk", "lon", "lat", *_CANDIDATE_COLUMNS)
# After this many lifetimes a trace is below double precision, regardless of its initial value.
_DECAY_CUTOFF = 100.0

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class DecayKernel:
    """Grid cell sizes and decay *modes*, each a pair of an exponent and a lifetime in seconds.

    In each mode a trace starts at ``exp(exponent * size)`` and decays by a factor of ``e`` per
    lifetime.
    """

    cell_degrees: tuple[float, ...]
    modes: tuple[tuple[float, float], ...]


class Excitation(NamedTuple):
    """Contributions of earlier events to the cells that contain each event.

    ``total`` has one row per event and one column per grid and mode. ``contenders`` has one row per
    event (``row``), ``grid`` and candidate, with the candidate's ``serial``, ``size`` and elapsed
    seconds (``waited``).
    """

    total: np.ndarray
    contenders: pd.DataFrame


@dataclass(frozen=True)
class Traces:
    """Events numbered by ``serial`` in time order, with the initial state of each ``chunk``."""

    events: DataFrame
    inherited: DataFrame
    kernel: DecayKernel
    tasks: int

    def for_totals(self, *extra_cols: str) -> "Traces":
        """Reduce shuffle size for functions that read only ``total`` and ``extra_cols``."""
        latest = self.inherited.withColumns(
            {name: F.slice(name, 1, 1) for name in _CANDIDATE_COLUMNS}
        )
        return replace(
            self,
            events=self.events.select(*_EVENT_COLUMNS, *extra_cols),
            inherited=latest,
        )

    def map_chunks(
        self, func: Callable[[pd.DataFrame, Excitation], pd.DataFrame], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each chunk's events and their :class:`Excitation`."""
        kernel = self.kernel
        grouped_events, grouped_states = (
            df.repartitionById(self.tasks, "chunk").groupBy("chunk")
            for df in (self.events, self.inherited)
        )
        return grouped_events.cogroup(grouped_states).applyInPandas(
            lambda events, states: func(
                events, _compute_excitation(events, states, kernel)
            ),
            schema,
        )


def build_traces(
    events: DataFrame, kernel: DecayKernel, events_per_chunk: int = EVENTS_PER_CHUNK
) -> Traces:
    """Split events into time-ordered chunks and compute the initial state of each chunk.

    ``events`` must have ``id``, ``t``, ``lon``, ``lat`` and ``size``. ``id`` breaks ties in ``t``.
    """
    numbered = with_row_number(events, ["t", "id"], "serial")
    events = numbered.withColumn("chunk", expr(f"int(serial div {events_per_chunk})"))
    num_chunks = events.count() // events_per_chunk + 1
    initial_states = (
        events.select(*_EVENT_COLUMNS)
        .mapInPandas(
            lambda batches: _aggregate_chunks(batches, kernel),
            f"{_TRACE_SCHEMA}, asked boolean",
        )
        .groupBy(pmod(xxhash64("cell"), lit(num_chunks)))
        .applyInPandas(
            lambda states: _propagate_chunk_states(states, kernel), _TRACE_SCHEMA
        )
    )
    return Traces(
        events,
        materialize(initial_states),
        kernel,
        min(num_chunks, target_partition_count(events)),
    )


def _aggregate_chunks(
    batches: Iterator[pd.DataFrame], kernel: DecayKernel
) -> Iterator[pd.DataFrame]:
    """Aggregate each chunk's traces per cell. ``asked`` marks cells containing one of its events.

    Row numbering has already sorted the events, so no shuffle is needed. A chunk split across
    tasks yields several partial aggregates, which combine like any other traces.
    """
    groups = (group for batch in batches for group in batch.groupby("chunk"))
    for chunk, chunk_groups in groupby(groups, lambda group: group[0]):
        events = pd.concat(pdf for _, pdf in chunk_groups)
        traces = _accumulate_traces(_events_to_traces(events, kernel), kernel)
        last_rows = np.flatnonzero(np.append(np.diff(traces["cell"]) != 0, True))
        states = _snapshot_cell_states(
            traces, last_rows, np.full(len(last_rows), chunk)
        )
        yield states.assign(
            asked=states["cell"].isin(traces["cell"][traces["asker"] >= 0])
        )


def _propagate_chunk_states(
    partial_states: pd.DataFrame, kernel: DecayKernel
) -> pd.DataFrame:
    """Return the state accumulated from earlier chunks, for each cell a chunk has events in."""
    traces = _accumulate_traces(_states_to_traces(partial_states), kernel)
    has_previous = _previous_row_indices(traces) >= 0
    group_starts = np.flatnonzero(
        ~has_previous | (np.diff(traces["chunk"], prepend=0) != 0)
    )
    queried_starts = group_starts[
        has_previous[group_starts]
        & np.logical_or.reduceat(traces["asked"], group_starts)
    ]
    return _snapshot_cell_states(
        traces, queried_starts - 1, traces["chunk"][queried_starts]
    )


def _compute_excitation(
    events: pd.DataFrame, initial_states: pd.DataFrame, kernel: DecayKernel
) -> Excitation:
    traces = _events_to_traces(events, kernel)
    if len(initial_states):
        prior_traces = _states_to_traces(initial_states.assign(asker=-1))
        traces = {
            name: np.concatenate([prior_traces[name], values])
            for name, values in traces.items()
        }
    traces = _accumulate_traces(traces, kernel)
    query_rows = np.flatnonzero(traces["asker"] >= 0)
    query_rows = query_rows[np.argsort(traces["asker"][query_rows])]
    total = np.exp(
        traces["total"][query_rows - 1] - _elapsed_lifetimes(traces, kernel)[query_rows]
    )
    query_ids, candidate_rows = _find_candidates(
        traces, _previous_row_indices(traces)[query_rows]
    )
    row, grid = np.divmod(query_ids, len(kernel.cell_degrees))
    candidates = pd.DataFrame(
        {name: traces[name][candidate_rows] for name in ("serial", "size")}
    ).assign(
        row=row,
        grid=grid,
        waited=traces["t"][query_rows[query_ids]] - traces["t"][candidate_rows],
    )
    return Excitation(total.reshape(len(events), -1), candidates)


def _events_to_traces(
    events: pd.DataFrame, kernel: DecayKernel
) -> dict[str, np.ndarray]:
    """Expand events into traces, with ``total`` in log space.

    ``asker`` is a query ID for traces in a cell that contains the event, and -1 otherwise.
    """
    num_grids = len(kernel.cell_degrees)
    row, grid, dx, dy = np.indices((len(events), num_grids, 2, 2)).reshape(4, -1)
    degrees = np.array(kernel.cell_degrees)[grid]
    x, y = (events[axis].to_numpy()[row] / degrees for axis in ("lon", "lat"))
    cell_x = np.floor(x - 0.5) + dx
    cell_y = np.floor(y - 0.5) + dy
    event_cols = {name: events[name].to_numpy()[row] for name in _CANDIDATE_COLUMNS}
    return event_cols | {
        "cell": (cell_x.astype("int64") * 2**24 + cell_y.astype("int64")) * num_grids
        + grid,
        "total": np.outer(event_cols["size"], [mode[0] for mode in kernel.modes]),
        "asker": np.where(
            (cell_x == np.floor(x)) & (cell_y == np.floor(y)),
            row * num_grids + grid,
            -1,
        ),
    }


def _previous_row_indices(traces: dict[str, np.ndarray]) -> np.ndarray:
    """Return the index of the previous row in the same cell, or -1 if there is none."""
    has_previous = np.append(False, np.diff(traces["cell"]) == 0)
    return np.where(has_previous, np.arange(len(has_previous)) - 1, -1)


def _elapsed_lifetimes(
    traces: dict[str, np.ndarray], kernel: DecayKernel
) -> np.ndarray:
    """Return the lifetimes elapsed since the previous row, or infinity for a cell's first row."""
    elapsed_seconds = np.where(
        _previous_row_indices(traces) >= 0, np.diff(traces["t"], prepend=0), np.inf
    )
    return np.outer(elapsed_seconds, [1 / mode[1] for mode in kernel.modes])


def _accumulate_traces(
    traces: dict[str, np.ndarray], kernel: DecayKernel
) -> dict[str, np.ndarray]:
    """Sort by cell and time, and replace ``total`` with the cell's inclusive decayed running sum."""
    order = np.lexsort((traces["serial"], traces["cell"]))
    traces = {name: values[order] for name, values in traces.items()}
    cumulative_decay = np.minimum(
        _elapsed_lifetimes(traces, kernel), _DECAY_CUTOFF
    ).cumsum(axis=0)
    return traces | {
        "total": np.logaddexp.accumulate(traces["total"] + cumulative_decay, axis=0)
        - cumulative_decay
    }


def _find_candidates(
    traces: dict[str, np.ndarray], rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the cell's candidates just after each of ``rows``. A row index of -1 has none.

    Returns parallel arrays of positions in ``rows`` and candidate row indices.
    """
    size = traces["size"]
    prev_greater = _previous_row_indices(traces)
    pending = np.flatnonzero(prev_greater >= 0)
    while (pending := pending[size[prev_greater[pending]] <= size[pending]]).size:
        prev_greater[pending] = prev_greater[prev_greater[pending]]
        pending = pending[prev_greater[pending] >= 0]
    levels = [np.stack([np.arange(len(rows)), rows])[:, rows >= 0]]
    while levels[-1].size:
        next_level = np.stack([levels[-1][0], prev_greater[levels[-1][1]]])
        levels.append(next_level[:, next_level[1] >= 0])
    return tuple(np.hstack(levels))


def _snapshot_cell_states(
    traces: dict[str, np.ndarray], rows: np.ndarray, chunks: np.ndarray
) -> pd.DataFrame:
    """Return the cell state just after each of ``rows``: its total and candidates, latest first."""
    state_ids, candidate_rows = _find_candidates(traces, rows)
    candidate_rows, end_offsets = (
        candidate_rows[np.argsort(state_ids, kind="stable")],
        np.bincount(state_ids).cumsum(),
    )
    array_cols = {
        name: np.split(traces[name][candidate_rows], end_offsets)[:-1]
        for name in _CANDIDATE_COLUMNS
    }
    array_cols["total"] = list(traces["total"][rows])
    columns = {
        name: pd.Series(values, dtype=object) for name, values in array_cols.items()
    }
    return pd.DataFrame(columns | {"chunk": chunks, "cell": traces["cell"][rows]})


def _states_to_traces(states: pd.DataFrame) -> dict[str, np.ndarray]:
    """Explode the output of :func:`_snapshot_cell_states` into one trace per candidate.

    The latest candidate of each state carries the entire total.
    """
    state_ids = np.repeat(np.arange(len(states)), states["serial"].map(len))
    traces = {
        name: (
            np.concatenate(values)
            if name in _CANDIDATE_COLUMNS
            else np.array(values)[state_ids]
        )
        for name, values in states.to_dict("list").items()
    }
    traces["total"][np.diff(state_ids, prepend=-1) == 0] = -np.inf
    return traces

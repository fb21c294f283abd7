"""Segment each region's history into quiet and active phases using change point detection."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_date

from tremorlake.operators.execution import (
    register_pickle_by_value,
    target_partition_count,
)
from tremorlake.plans.inputs import read_report_events, filter_region_tagged
from tremorlake.plans.reports.measures import event_count, event_day
from tremorlake.storage.scratch import materialize

_PHASE_SCHEMA = (
    "region string, phase_no int, first int, days int, event_count long, max_mag double"
)

register_pickle_by_value(__name__)


def detect_activity_phases(events: DataFrame) -> DataFrame:
    """Find each region's minimum-cost segmentation of the full D-day history.

    A phase of L days with n events costs 2 ln D - n ln(n / L): a Poisson negative log-likelihood
    plus a penalty that prevents overfitting to noise. Tasks receive daily counts, so a region's
    input size is bounded by the number of days regardless of event volume.
    """
    daily_counts = materialize(
        filter_region_tagged(events)
        .groupBy("region", unix_date(event_day()).alias("day"))
        .agg(event_count(), F.max("mag").alias("max_mag"))
    )
    first_day, last_day = daily_counts.agg(F.min("day"), F.max("day")).first()
    return (
        daily_counts.repartition(target_partition_count(daily_counts), "region")
        .groupBy("region")
        .applyInPandas(
            lambda pdf: _segment_region(pdf, first_day, last_day + 1), _PHASE_SCHEMA
        )
        .selectExpr(
            "region",
            "phase_no",
            "date_from_unix_date(first) AS first_day",
            "date_from_unix_date(first + days - 1) AS last_day",
            "event_count",
            "event_count / days AS events_per_day",
            "max_mag",
        )
    )


def _segment_region(pdf: pd.DataFrame, start_day: int, end_day: int) -> pd.DataFrame:
    pdf = pdf.sort_values("day")
    # Within a run of days with no events the cost is concave in the change point's position, so
    # only the run's endpoints need to be candidates.
    candidate_days = np.unique([start_day, end_day, *pdf["day"], *(pdf["day"] + 1)])
    cumulative_counts = np.append(0, pdf["event_count"].cumsum())[
        np.searchsorted(pdf["day"], candidate_days)
    ]
    boundaries = candidate_days[
        _pelt_change_points(
            candidate_days, cumulative_counts, 2 * np.log(end_day - start_day)
        )
    ]
    return (
        pdf.groupby(np.searchsorted(boundaries, pdf["day"], side="right"))
        .agg({"event_count": "sum", "max_mag": "max"})
        .reindex(pd.RangeIndex(1, len(boundaries), name="phase_no"))
        .fillna({"event_count": 0})
        .assign(
            region=pdf["region"].iloc[0],
            first=boundaries[:-1],
            days=np.diff(boundaries),
        )
        .reset_index()
    )


def _pelt_change_points(
    candidate_days: np.ndarray, cumulative_counts: np.ndarray, penalty: float
) -> list[int]:
    """Return the exact optimal boundary indices using PELT (Killick, Fearnhead and Eckley, 2012)."""
    min_cost = np.zeros(len(candidate_days))
    previous = np.zeros(len(candidate_days), int)
    starts = np.array([0])
    for end in range(1, len(candidate_days)):
        counts = cumulative_counts[end] - cumulative_counts[starts]
        durations = candidate_days[end] - candidate_days[starts]
        costs = min_cost[starts] - counts * np.log(np.maximum(counts, 1) / durations)
        min_cost[end], previous[end] = costs.min() + penalty, starts[costs.argmin()]
        starts = np.append(starts[costs <= min_cost[end]], end)
    boundary_indices = [len(candidate_days) - 1]
    while boundary_indices[-1]:
        boundary_indices.append(previous[boundary_indices[-1]])
    return boundary_indices[::-1]


def activity_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity phases of every stored region, using events from both catalogs."""
    return detect_activity_phases(read_report_events(spark, data_dir))

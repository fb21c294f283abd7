import random
from bisect import bisect_left
from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import desc

from tests.support.builders import frame, read_table_rows
from tests.support.comparison import assert_same_rows
from tremorlake.functions.time import seconds_since_epoch
from tremorlake.operators.bisection import bisect_by_row_limit
from tremorlake.operators.quantiles import quantile, with_cumulative_weights
from tremorlake.operators.ranking import (
    with_adjacent_rows,
    latest_per_key,
    with_row_number,
    top_n_per_group,
)
from tremorlake.plans.loads.slices import adaptive_backfill_slices


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    rows = [(1.0, "a", 1, 9), (None, "a", 2, 1), (3.0, "a", 2, 0), (4.0, "b", 0, 0)]
    df = frame(spark, "mag double, id string, version int, arrival int", rows)
    assert_same_rows(
        latest_per_key(df, ["id"], ["version", "arrival"]), [rows[1], rows[3]]
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(5000).selectExpr("id % 3 = 0 AS kind", "-id AS value")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        numbered = (
            with_row_number(df, ["value"], "number", group=["kind"])
            .orderBy("value")
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for kind in (True, False):
        numbers = [row.number for row in numbered if row.kind == kind]
        assert numbers == list(range(1, len(numbers) + 1))


def test_top_n_per_group_handles_skewed_groups(spark):
    df = spark.range(3000).selectExpr("id", "if(id < 2, 'small', 'hot') AS region")
    assert_same_rows(
        top_n_per_group(df, "region", [desc("id")], 3, "rank").drop("region"),
        [(2999, 1), (2998, 2), (2997, 3), (1, 1), (0, 2)],
    )


def test_adjacent_rows_span_bucket_boundaries(spark):
    rng = random.Random(3)
    times = sorted(rng.sample(range(-200, 200), 60))
    mags = [rng.choice([None, 1.0, 2.0]) for _ in times]
    rows = [("hot", *pair) for pair in zip(times, mags)] + [("lone", 0, 1.0)]
    adjacent = zip(rows, [None, *zip(times, mags)], [*times[1:], None])
    expected = [
        (*row, n, lag, lead) for n, (row, lag, lead) in enumerate(adjacent, start=1)
    ]
    revisions = frame(spark, "id string, t long, mag double", rows)
    actual = with_adjacent_rows(revisions, "id", "t", 10, ["mag"])
    assert_same_rows(actual, [*expected, ("lone", 0, 1.0, 1, None, None)])


def test_quantiles_match_numpy(spark):
    rng = random.Random(4)
    groups = {
        size: [rng.randint(-9, 30) / 4 for _ in range(size)] for size in (1, 2, 5, 400)
    }
    counts = [
        (size, *pair)
        for size, values in groups.items()
        for pair in Counter(values).items()
    ]
    probabilities = (0, 0.25, 0.5, 0.9, 1)
    weighted = frame(spark, "size int, mag double, weight long", counts)
    cumulative = with_cumulative_weights(weighted, "size", "mag", 2)
    assert_same_rows(
        cumulative.groupBy("size").agg(*(quantile("mag", p) for p in probabilities)),
        [
            (size, *np.quantile(values, probabilities).tolist())
            for size, values in groups.items()
        ],
    )


def bisect_range(
    values: list[int], start: int, end: int, limit: int, depth: int = 0
) -> list[tuple]:
    row_count = bisect_left(values, end) - bisect_left(values, start)
    if row_count <= limit or end - start == 1:
        return [(start, end, depth, row_count)]
    midpoint = start + (end - start) // 2
    bounds = ((start, midpoint), (midpoint, end))
    return [
        part
        for half in bounds
        for part in bisect_range(values, *half, limit, depth + 1)
    ]


@pytest.mark.parametrize("end", [-6, -4, 2**17 - 7, 10**7])
def test_bisection_stops_at_single_value_exceeding_row_limit(spark, end):
    rng = random.Random(end)
    values = sorted([rng.randrange(-7, end) for _ in range(50)] + [-7, end - 1] * 20)
    actual = bisect_by_row_limit(
        frame(spark, "value long", zip(values)), -7, end, (3, 1000)
    )
    expected = [
        (*part, limit)
        for limit in (3, 1000)
        for part in bisect_range(values, -7, end, limit)
    ]
    assert_same_rows(actual, expected)


def test_adaptive_slices_match_reference_on_stored_feed(spark, data_dir):
    events = read_table_rows(data_dir, "feed_events")
    seconds = sorted(seconds_since_epoch(event["date_time"]) for event in events)
    time_range = [
        seconds_since_epoch(bound)
        for bound in (datetime(1600, 1, 1), datetime(2020, 9, 11))
    ]
    expected = [
        (limit, slice_no, *part)
        for limit in (20_000, 500)
        for slice_no, part in enumerate(
            bisect_range(seconds, *time_range, limit), start=1
        )
    ]
    assert_same_rows(adaptive_backfill_slices(spark, data_dir), expected)

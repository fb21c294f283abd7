"""Model tests on held-out data and on simulations with known ground truth."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import product, starmap

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit

from tests.support.brute_force import (
    haversine_km,
    largest_first,
    seconds_between,
    filter_valid_events,
)
from tests.support.builders import (
    NOON,
    event,
    frame,
    to_epoch_millis,
    record,
    read_table_rows,
    generate_event_swarm,
)
from tests.support.comparison import assert_same_rows
from tremorlake.operators.fading import DecayKernel, build_traces
from tremorlake.plans.inputs import read_report_events, filter_reportable
from tremorlake.plans.models.depth import (
    depth_imputation,
    depth_imputation_error,
    impute_depths,
)
from tremorlake.plans.models.forecast import (
    FORECAST_START,
    forecast_week,
    region_activity_forecast,
)
from tremorlake.plans.models.laws import aftershock_decay_fit, fit_omori_decay
from tremorlake.plans.models.phases import (
    activity_change_points,
    detect_activity_phases,
)
from tremorlake.plans.models.revision_risk import (
    magnitude_revision_risk,
    predict_revision_risk,
)
from tremorlake.plans.models.triggering import (
    attribute_events,
    fit_weights,
    build_event_traces,
)
from tremorlake.plans.models.zones import epicenter_zones, fit_kmeans_zones
from tremorlake.sources.tables import read_table


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_omori_fit_maximizes_log_likelihood(spark, data_dir):
    events = filter_valid_events(read_table_rows(data_dir, "feed_events"))
    main_shock = min(events, key=largest_first)
    nearby = [e for e in events if haversine_km(main_shock, e) <= 30]
    days = np.array([seconds_between(main_shock, e) / 86_400 for e in nearby])
    days = days[(days > 0) & (days <= 180)]

    def log_likelihood(c: float, p: float) -> float:
        shifted = np.geomspace(c, 180 + c, 20_000)
        return np.log((days + c) ** -p / np.trapezoid(shifted**-p, shifted)).mean()

    fit = aftershock_decay_fit(spark, data_dir).first()
    assert (fit.main_shock_id, fit.aftershock_count) == (main_shock["id"], len(days))
    assert fit.mean_log_likelihood == pytest.approx(
        log_likelihood(fit.c_days, fit.p_exponent)
    )
    scores = starmap(
        log_likelihood, product(np.geomspace(0.01, 10, 40), np.linspace(0.5, 2.5, 41))
    )
    assert fit.mean_log_likelihood >= max(scores) - 1e-4


def test_omori_fit_is_null_with_too_few_aftershocks(spark):
    events = frame(
        spark, "feed_events", [event("a"), event("b", date_time=NOON + timedelta(1))]
    )
    assert_same_rows(fit_omori_decay(events), [("a", 1, None, None, None)])
    assert fit_omori_decay(events.limit(0)).collect() == []


def test_kmeans_zones_converge_and_beat_grid_baseline(spark, data_dir):
    events = pd.DataFrame(filter_valid_events(read_table_rows(data_dir, "feed_events")))
    zoned = events.merge(
        epicenter_zones(spark, data_dir).toPandas(), on="id", validate="1:1"
    )
    zones = zoned.groupby("zone_no")[["zone_lon", "zone_lat", "lon", "lat"]].mean()
    assert len(zoned) == len(events) and list(zones.index) == list(range(1, 29))
    assert (
        np.hypot(zones.zone_lon - zones.lon, zones.zone_lat - zones.lat).max() <= 0.01
    )

    def min_sq_dist(centroids) -> np.ndarray:
        return np.min(
            [(zoned.lon - x) ** 2 + (zoned.lat - y) ** 2 for x, y in centroids], axis=0
        )

    sq_dist = (zoned.lon - zoned.zone_lon) ** 2 + (zoned.lat - zoned.zone_lat) ** 2
    assert np.allclose(
        sq_dist, min_sq_dist(zip(zones.zone_lon, zones.zone_lat)), atol=1e-12
    )
    grid = [
        (-69 + (i + 0.5) * 5.5 / 7, 17 + (j + 0.5) * 3 / 4)
        for i in range(7)
        for j in range(4)
    ]
    assert sq_dist.sum() <= min_sq_dist(grid).sum()


@pytest.mark.parametrize(("points", "expected"), [(1, 1), (3, 3), (9, 4)])
def test_zone_count_is_capped_by_distinct_points(spark, points, expected):
    events = [event(str(n), lon=-66.01 + n % points / 1e5) for n in range(27)]
    zoned = fit_kmeans_zones(
        frame(spark, "feed_events", [*events, event("odd", lon=None)]), zones=4
    )
    assert {row.zone_no for row in zoned.collect()} == set(range(1, expected + 1))


def test_depth_imputation_beats_median_on_held_out_events(spark, data_dir):
    labeled = [
        e
        for e in read_table_rows(data_dir, "feed_events")
        if None not in (e["lon"], e["depth"])
    ]
    median = np.median([e["depth"] for e in labeled if e["date_time"].second % 5])
    predictions = depth_imputation(spark, data_dir).toPandas()
    held_out = predictions[predictions.row_kind == "held_out"]
    assert set(held_out.id) == {
        e["id"] for e in labeled if e["date_time"].second % 5 == 0
    }
    assert np.isfinite(predictions.predicted_depth).all()
    mae = (held_out.depth - held_out.predicted_depth).abs().mean()
    assert mae <= 0.6 * (held_out.depth - median).abs().mean()
    bands = depth_imputation_error(spark, data_dir).toPandas()
    assert np.average(
        bands.mean_absolute_error, weights=bands.event_count
    ) == pytest.approx(mae)


def test_held_out_depths_do_not_leak_into_training(spark):
    rows = [
        event("known", depth=30.0),
        event("held", depth=300.0),
        event("far", lon=100.0),
    ]
    events = frame(spark, "feed_events", rows)
    assert_same_rows(
        impute_depths(events, col("id") == "held"),
        [("held", "held_out", 300.0, 30.0), ("far", "missing", None, 30.0)],
    )
    assert_same_rows(
        impute_depths(events, lit(True)).select("predicted_depth"), [(None,)] * 3
    )


def test_revision_risk_meets_auc_threshold_on_later_events(spark, large_data_dir):
    scored = magnitude_revision_risk(spark, large_data_dir).toPandas()
    assert scored.id.is_unique and scored.risk.between(0, 1).all()
    assert roc_auc(scored.risk, scored.was_revised) >= 0.7


def test_revision_risk_uses_only_first_report_features(spark):
    after_cutoff_ms = to_epoch_millis(datetime(2020, 10, 5))
    records = [
        record(1, "trained", mag=2.0),
        record(2, "steady", updated_ms=after_cutoff_ms),
        record(3, "revised", updated_ms=after_cutoff_ms),
        record(4, "revised", updated_ms=after_cutoff_ms, mag=2.26, depth=10.0),
        record(5, "revised", updated_ms=after_cutoff_ms + 1, mag=math.nan),
    ]
    revised, unrevised = sorted(
        predict_revision_risk(frame(spark, "feed_records", records)).collect()
    )
    assert (revised.was_revised, unrevised.was_revised) == (True, False)
    assert revised.risk == pytest.approx(unrevised.risk)


def test_forecast_beats_naive_baseline_without_lookahead(spark, data_dir):
    forecast = region_activity_forecast(spark, data_dir)
    rows = forecast.collect()
    events = read_table_rows(data_dir, "feed_events") + read_table_rows(
        data_dir, "catalog_events"
    )
    counts = Counter(
        (e["region"], e["date_time"].date()) for e in events if (e["mag"] or 0) >= 1
    )
    assert len(rows) == 28 * 7
    for region, day, _, actual, naive in rows:
        assert (actual, naive) == (
            counts[region, day],
            counts[region, day - timedelta(7)],
        )
    predicted, actual, naive = np.array([row[2:] for row in rows]).T
    assert np.mean((predicted - actual) ** 2) < np.mean((naive - actual) ** 2)
    history = read_report_events(spark, data_dir).where(
        f"date(date_time) < '{FORECAST_START}'"
    )
    history_only_forecast = forecast_week(history, FORECAST_START)
    assert_same_rows(
        history_only_forecast.drop("actual_count"), forecast.drop("actual_count")
    )


def test_forecast_tracks_downward_trend_that_exceeds_noise(spark):
    start = datetime.combine(FORECAST_START, datetime.min.time())
    daily_counts = [(start + timedelta(day), 20 - day) for day in range(-120, 7)]
    events = frame(
        spark, "date_time timestamp_ntz, events int", daily_counts
    ).selectExpr("date_time", "'West' AS region", "explode(sequence(1, events))")
    rows = forecast_week(events, FORECAST_START).collect()
    predicted, actual, naive = np.array([row[2:] for row in rows]).T
    assert np.mean((predicted - actual) ** 2) < np.mean((naive - actual) ** 2)


@pytest.mark.parametrize("events_per_chunk", [1000, 17])
def test_decayed_sums_match_brute_force(spark, events_per_chunk):
    kernel = DecayKernel(cell_degrees=(0.05, 0.3), modes=((0.5, 60.0), (2.0, 5000.0)))
    events = sorted(
        (
            to_epoch_millis(e["date_time"]) // 1000,
            e["id"],
            e["lon"],
            e["lat"],
            e["mag"] + n / 1e4,
        )
        for n, e in enumerate(
            filter_valid_events(
                generate_event_swarm(150, 20_000, 0.2, 12, centre=(0, 0))
            )
        )
    )
    expected = []
    for serial, (t, _, *coords, _) in enumerate(events):
        totals, candidates = [], []
        for cell_size in kernel.cell_degrees:
            cell_centre = [
                (math.floor(value / cell_size) + 0.5) * cell_size for value in coords
            ]
            nearby = [
                (source, size, t - source_t)
                for source, (source_t, _, lon, lat, size) in enumerate(
                    events[:serial], start=1
                )
                if max(abs(lon - cell_centre[0]), abs(lat - cell_centre[1])) < cell_size
            ]
            totals += [
                math.fsum(
                    math.exp(exponent * size - age / lifetime)
                    for _, size, age in nearby
                )
                for exponent, lifetime in kernel.modes
            ]
            candidates += [
                source
                for i, (source, size, _) in enumerate(nearby)
                if all(later_size < size for _, later_size, _ in nearby[i + 1 :])
            ]
        expected.append((serial + 1, sorted(candidates), *totals))

    def summarize_chunk(chunk, contributions):
        pairs = contributions.contenders
        sources = [sorted(pairs.serial[pairs.row == row]) for row in range(len(chunk))]
        return pd.DataFrame(zip(chunk["serial"], sources, *contributions.total.T))

    events_df = frame(
        spark, "t long, id string, lon double, lat double, size double", events
    )
    schema = "serial long, sources array<long>, a double, b double, c double, d double"
    traces = build_traces(events_df, kernel, events_per_chunk)
    assert_same_rows(traces.map_chunks(summarize_chunk, schema), expected)


def test_decayed_sums_are_independent_of_file_and_chunk_size(spark):
    kernel = DecayKernel(cell_degrees=(0.05, 0.3), modes=((0.5, 60.0), (2.0, 5000.0)))
    events = spark.range(150).selectExpr(
        "id",
        "id * 40 AS t",
        "sin(id) / 5 AS lon",
        "cos(id * 3) / 5 AS lat",
        "id % 7 / 2 AS size",
    )

    def summarize_chunk(chunk, contributions):
        serial_sums = contributions.contenders.groupby("row").serial.sum()
        checksums = serial_sums.reindex(range(len(chunk)), fill_value=0)
        return pd.DataFrame(zip(chunk["serial"], checksums, *contributions.total.T))

    schema = "serial long, sources long, a double, b double, c double, d double"
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 7)
    try:
        split = build_traces(events, kernel, events_per_chunk=17)
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    unsplit = build_traces(events, kernel)
    assert_same_rows(
        split.map_chunks(summarize_chunk, schema),
        unsplit.map_chunks(summarize_chunk, schema),
    )


def test_chunk_inherits_state_only_for_cells_containing_its_events(spark):
    events = spark.range(3).selectExpr(
        "id", "id AS t", "0.1D AS lon", "0.1D AS lat", "1D AS size"
    )
    traces = build_traces(
        events, DecayKernel((1.0,), ((1.0, 60.0),)), events_per_chunk=2
    )
    assert_same_rows(traces.inherited.select("chunk", "serial"), [(1, [1])])


def simulate_catalog() -> list[dict]:
    """Generate random background events, with an aftershock sequence for each strong one.

    Aftershock IDs are prefixed with the parent ID. Every second sequence overlaps the previous
    one, and each sequence includes a strong aftershock that triggers secondary aftershocks.
    """
    rng, events = random.Random(6), []

    def add_event(event_id, time, lon, lat, mag, num_children):
        events.append(event(event_id, date_time=time, lon=lon, lat=lat, mag=mag))
        for child in range(num_children):
            is_strong = mag > 5 and child == 0
            delay = 3e6 if is_strong else 10 ** rng.uniform(2, 6 if mag > 5 else 5)
            child_time = time + timedelta(seconds=round(delay))
            coords = rng.gauss(lon, 0.02), rng.gauss(lat, 0.02)
            add_event(
                f"{event_id}/{child}",
                child_time,
                *coords,
                2 + 2.8 * is_strong,
                8 * is_strong,
            )

    for i in range(600):
        time = datetime(2018, 1, 1) + timedelta(seconds=rng.randrange(60_000_000))
        origin = time, rng.uniform(-69, -64), rng.uniform(17, 20)
        if i % 100 == 0:
            overlapping_origin = time + timedelta(days=2), origin[1] + 0.2, origin[2]
        is_strong = i % 50 == 0
        origin = overlapping_origin if i % 100 == 50 else origin
        add_event(f"{i}", *origin, 2 + 3.5 * is_strong, 20 * is_strong)
    return events


def test_triggering_model_recovers_simulated_parents(spark):
    events = simulate_catalog()
    traces = build_event_traces(
        frame(spark, "feed_events", [*events, event("odd", lon=None)])
    )
    fit = fit_weights(traces)
    actual = attribute_events(traces, fit).toPandas()
    is_child = actual.id.str.contains("/")
    assert sorted(actual.id) == sorted(e["id"] for e in events)
    assert fit.converged and fit.weights[0] == pytest.approx(600, rel=0.1)
    assert roc_auc(actual.background_probability, ~is_child) > 0.98
    assert (actual.parent_id == actual.id.str.rpartition("/")[0])[
        is_child
    ].mean() > 0.95
    assert (
        actual.background_probability + actual.parent_probability.fillna(0)
    ).max() <= 1 + 1e-9
    # If aftershocks were included, the densest quarter-degree cell would have over 20 events.
    assert fit.background.per_area.agg(F.max("per_area")).first()[0] / 16 * 600 < 12
    with pytest.warns(UserWarning, match="not converged"):
        assert not fit_weights(traces, most_steps=1).converged


def test_triggering_fit_writes_terms_once_across_background_updates(spark, monkeypatch):
    traces = build_event_traces(frame(spark, "feed_events", simulate_catalog()))
    original_write = DataFrameWriter.parquet
    column_write_counts = Counter()

    def write_and_count(writer, path):
        original_write(writer, path)
        column_write_counts.update(spark.read.parquet(path).columns)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    assert fit_weights(traces).converged
    assert column_write_counts["per_area"] > 1 and column_write_counts["terms"] == 1


def test_parent_attribution_matches_brute_force(spark, data_dir):
    minute_later = NOON + timedelta(seconds=60)
    injected = [
        event("great", mag=7.5),
        event("distant", date_time=minute_later, lat=18.45),
    ]
    events = read_table(spark, data_dir, "feed_events").union(
        frame(spark, "feed_events", injected)
    )
    traces = build_event_traces(filter_reportable(events))
    fit = fit_weights(traces)
    events_pdf = fit.background.added_to(traces.events).toPandas().sort_values("serial")
    attributions = attribute_events(traces, fit).toPandas().set_index("id")
    assert attributions.parent_id["distant"] == "great"

    cell_sizes = np.array(traces.kernel.cell_degrees)
    exponents, lifetimes = np.array(traces.kernel.modes).T
    densities = fit.weights[1:].reshape(len(cell_sizes), -1) / np.outer(
        4 * cell_sizes**2, lifetimes
    )
    coords = events_pdf[["lon", "lat"]].to_numpy()[:, None] / cell_sizes[:, None]
    ids = list(events_pdf.id)
    times = events_pdf.t.to_numpy()
    sizes = events_pdf["size"].to_numpy()
    for i in range(1, len(events_pdf), 7):
        in_range = np.isin(
            np.floor(coords[i]) - np.floor(coords[:i] - 0.5), (0, 1)
        ).all(axis=2)
        decayed = np.exp(
            sizes[:i, None] * exponents - (times[i] - times[:i, None]) / lifetimes
        )
        contributions = (in_range @ densities * decayed).sum(axis=1)
        rate = contributions.sum() + fit.weights[0] * events_pdf.background.iloc[i]
        actual = attributions.loc[ids[i]]
        assert actual.background_probability == pytest.approx(
            1 - contributions.sum() / rate, abs=1e-6
        )
        assert actual.parent_probability == pytest.approx(
            contributions.max() / rate, abs=1e-6
        )
        assert contributions[ids.index(actual.parent_id)] == pytest.approx(
            contributions.max(), rel=1e-9, abs=0
        )


def test_kmeans_zones_cover_distant_sparse_clusters(spark):
    dense = spark.range(24_000).selectExpr(
        "id % 120 / 16 AS lon", "id div 120 % 100 / 16 AS lat"
    )
    sparse = spark.range(300).selectExpr("60D + id % 3 * 55 AS lon", "id / 1000 AS lat")
    zoned = fit_kmeans_zones(
        dense.union(sparse).selectExpr("'any' AS id", "*"), zones=4
    )
    assert {round(row.zone_lon) for row in zoned.distinct().collect()} == {
        4,
        60,
        115,
        170,
    }


def test_phases_match_optimal_segmentation_cost(spark):
    rng = np.random.default_rng(3)
    rates = {
        "steps": np.repeat([0.1, 6, 0, 1], 30),
        "steady": np.ones(120),
        "once": np.zeros(120),
    }
    counts = {region: rng.poisson(rate) for region, rate in rates.items()}
    counts["once"][[0, 119]] = 1, 40
    rows = [
        event("any", region=region, date_time=NOON + timedelta(day))
        for region, daily_counts in counts.items()
        for day in np.repeat(range(120), daily_counts).tolist()
    ]
    rows.append(event("no region", date_time=NOON - timedelta(50)))
    phases = detect_activity_phases(
        filter_reportable(frame(spark, "feed_events", rows))
    ).collect()

    def cost(event_count: int, days: int) -> float:
        return 2 * math.log(120) - (
            event_count * math.log(event_count / days) if event_count else 0
        )

    for region, daily_counts in counts.items():
        min_costs = [0.0]
        for end in range(1, 121):
            min_costs.append(
                min(
                    min_costs[i] + cost(daily_counts[i:end].sum(), end - i)
                    for i in range(end)
                )
            )
        total_cost, day = 0.0, 0
        for phase in sorted(phase for phase in phases if phase.region == region):
            days = (phase.last_day - phase.first_day).days + 1
            assert phase.first_day == NOON.date() + timedelta(day)
            assert phase.event_count == daily_counts[day : day + days].sum()
            assert phase.max_mag == (2.0 if phase.event_count else None)
            total_cost, day = total_cost + cost(phase.event_count, days), day + days
        assert (day, total_cost) == (120, pytest.approx(min_costs[-1]))


def test_phases_cover_full_stored_history(spark, data_dir):
    events = read_table_rows(data_dir, "feed_events") + read_table_rows(
        data_dir, "catalog_events"
    )
    reportable = pd.DataFrame(
        e for e in events if e["region"] is not None and (e["mag"] or 0) >= 1
    )
    days = (
        reportable.date_time.max().date() - reportable.date_time.min().date()
    ).days + 1
    by_region = activity_change_points(spark, data_dir).groupBy("region")
    actual = by_region.agg(
        F.sum("event_count"), F.sum(datediff("last_day", "first_day") + 1)
    )
    assert_same_rows(
        actual, [(*count, days) for count in Counter(reportable.region).items()]
    )

"""Compare proximity jobs with brute-force results on both the default and skew-handling paths."""

import math
import random
from collections import defaultdict
from datetime import timedelta
from functools import partial
from itertools import pairwise, product
from statistics import fmean
from unittest.mock import patch

import pytest

from tests.support.brute_force import (
    are_near,
    connected_groups,
    haversine_km,
    largest_first,
    seconds_between,
    filter_valid_events,
)
from tests.support.builders import (
    NOON,
    event,
    frame,
    read_table_rows,
    generate_event_swarm,
)
from tests.support.comparison import assert_same_rows
from tests.support.reads import count_rows_read
from tremorlake.functions.sphere import AXES, ProximityThreshold
from tremorlake.operators.components import connected_components
from tremorlake.operators.linking import find_linked_cells
from tremorlake.operators.matching import find_mutual_best_matches
from tremorlake.operators.neighbourhood import count_around
from tremorlake.operators.proximity import proximity_join
from tremorlake.plans.inputs import with_spherical_position
from tremorlake.plans.seismicity import declustering
from tremorlake.plans.seismicity.declustering import decluster, main_shock_declustering
from tremorlake.plans.seismicity.duplicates import DUPLICATE_TOLERANCE, unify_catalogs
from tremorlake.plans.seismicity.hotspots import find_hotspots, hotspot_areas
from tremorlake.plans.seismicity.precedents import find_precedents
from tremorlake.plans.seismicity.sequences import (
    CLUSTER_LINK_THRESHOLD,
    count_neighbours,
    event_clusters,
    find_clusters,
)


def stored(spark, events: list[dict]):
    return frame(spark, "feed_events", events)


@pytest.mark.parametrize(
    ("centre", "rows_per_bucket"), [((-66, 18), 5), ((180, 0), None), ((30, 89.6), 5)]
)
def test_proximity_join_emits_each_pair_once_at_any_location(
    spark, centre, rows_per_bucket
):
    left, right = (generate_event_swarm(90, 200, 0.3, seed, centre) for seed in (1, 2))
    left_df, right_df = (
        with_spherical_position(stored(spark, events)) for events in (left, right)
    )
    pairs = proximity_join(
        left_df,
        right_df,
        ProximityThreshold(20, 15),
        bucket_reaches=2,
        rows_per_bucket=rows_per_bucket,
    )
    candidates = product(filter_valid_events(left), filter_valid_events(right))
    expected = [(x["id"], y["id"]) for x, y in candidates if are_near(x, y, 20, 15)]
    assert_same_rows(pairs.select("a.id", "b.id"), expected)


def reference_matches(left: list[dict], right: list[dict]) -> list[tuple]:
    def distance_m(a, b):
        return math.floor(1000 * haversine_km(a, b) + 0.5)

    def rank_candidates(a, others):
        nearby = [b for b in others if are_near(a, b, 10, 25)]
        return sorted(
            nearby,
            key=lambda b: (abs(seconds_between(a, b)), distance_m(a, b), b["id"]),
        )

    rows = []
    for a in left:
        if (forward := rank_candidates(a, right)) and (
            reverse := rank_candidates(b := forward[0], left)
        )[0] is a:
            is_exclusive = len(forward) == len(reverse) == 1
            rows.append(
                (
                    a["id"],
                    b["id"],
                    seconds_between(a, b),
                    distance_m(a, b),
                    is_exclusive,
                )
            )
    return rows


@pytest.mark.parametrize("events_per_second", [1000, 2])
def test_mutual_best_matches_with_and_without_skew_handling(spark, events_per_second):
    left = (
        generate_event_swarm(150, 3000, 0.3, 1)
        + generate_event_swarm(60, 2, 0.02, 2)
        + generate_event_swarm(40, 8, 0.6, 3)
    )
    late_burst = [
        e | {"date_time": NOON + timedelta(seconds=4)}
        for e in generate_event_swarm(60, 1, 0.02, 5)
    ]
    right = (
        generate_event_swarm(150, 3000, 0.3, 4)
        + late_burst
        + generate_event_swarm(40, 8, 0.6, 6)
    )
    left_df, right_df = (
        with_spherical_position(stored(spark, events)) for events in (left, right)
    )
    actual = find_mutual_best_matches(
        left_df, right_df, DUPLICATE_TOLERANCE, events_per_second=events_per_second
    )
    expected = reference_matches(filter_valid_events(left), filter_valid_events(right))
    assert {row[-1] for row in expected} == {True, False}
    assert_same_rows(
        actual.select(
            "left.id", "right.id", "time_gap_s", "distance_m", "is_exclusive"
        ),
        expected,
    )


def test_unify_catalogs_drops_feed_duplicates_of_local_events_with_magnitude(spark):
    times = {seconds: NOON + timedelta(seconds=seconds) for seconds in (10, 11, 500)}
    feed = [event(f"f{seconds}", date_time=time) for seconds, time in times.items()]
    feed += [event("f0"), event("nowhere", lon=None), event("unmeasured", mag=None)]
    local = [event("l1"), event("l2"), event("l3", date_time=times[500], mag=None)]
    unified = unify_catalogs(stored(spark, feed), frame(spark, "catalog_events", local))
    assert sorted(row.id for row in unified.collect()) == [
        "f11",
        "f500",
        "l1",
        "l2",
        "nowhere",
    ]


@pytest.mark.parametrize("links_per_task", [1000, 40])
def test_connected_components_on_shuffled_chain_star_and_pairs(spark, links_per_task):
    nodes = random.Random(5).sample(range(1000), 200)
    groups = [nodes[:120], nodes[120:196], nodes[196:198], nodes[198:]]
    edges = [
        *pairwise(groups[0]),
        *((max(groups[1]), node) for node in groups[1]),
        *groups[2:],
    ]
    actual = connected_components(
        frame(spark, "source long, target long", edges), links_per_task
    )
    assert_same_rows(actual, [(node, min(group)) for group in groups for node in group])


def test_linked_cells_match_brute_force_when_dense_cells_are_split(spark):
    events = with_spherical_position(
        stored(spark, generate_event_swarm(300, 20_000, 0.06, 7))
    )
    events = events.withColumn("cell", CLUSTER_LINK_THRESHOLD.cell())
    rows = [row.asDict() for row in events.collect()]
    expected = {
        (a["cell"], b["cell"])
        for a, b in product(rows, rows)
        if a["cell"] < b["cell"] and are_near(a, b, 3600, 5)
    }
    actual = find_linked_cells(
        events, CLUSTER_LINK_THRESHOLD, events_per_part=2
    ).collect()
    assert_same_rows(map(sorted, actual), expected)


def reference_clusters(events: list[dict]) -> list[tuple]:
    rows = []
    for group in connected_groups(
        filter_valid_events(events, 2.5), partial(are_near, seconds=3600, km=5)
    ):
        times = [member["date_time"] for member in group]
        stats = (
            min(group, key=largest_first)["id"],
            len(group),
            min(times),
            max(times),
        )
        rows += [(member["id"], *stats) for member in group]
    return rows


def test_clusters_match_reference_on_swarm(spark):
    events = generate_event_swarm(500, 200_000, 0.12, 8)
    assert_same_rows(find_clusters(stored(spark, events)), reference_clusters(events))


def test_clusters_match_reference_on_stored_feed(spark, data_dir):
    expected = reference_clusters(read_table_rows(data_dir, "feed_events"))
    assert_same_rows(event_clusters(spark, data_dir), expected)


def reference_main_shocks(events: list[dict]) -> list[tuple]:
    main_shocks, rows = [], []
    for current in sorted(filter_valid_events(events, 3), key=largest_first):
        parent = next(
            (main for main in main_shocks if are_near(main, current, 86_400, 10)),
            current,
        )
        main_shocks += [current] if parent is current else []
        rows.append((current["id"], parent is current, parent["id"]))
    return rows


@pytest.mark.parametrize("events_per_episode", [10_000, 25])
def test_declustering_matches_reference_on_swarm_and_equal_magnitude_chain(
    spark, events_per_episode
):
    chain = [
        event(f"c{n}", mag=3.0, date_time=NOON - timedelta(days=n))
        for n in range(5, 25)
    ]
    events = generate_event_swarm(300, 800_000, 0.2, 9) + chain
    actual = decluster(stored(spark, events), events_per_episode=events_per_episode)
    assert_same_rows(actual, reference_main_shocks(events))


def test_declustering_long_decreasing_magnitude_chain_takes_few_passes(spark):
    chain = [
        event(str(n), mag=6 - n / 100, date_time=NOON + timedelta(hours=14 * n))
        for n in range(200)
    ]
    with patch.object(
        declustering, "_in_blocks", wraps=declustering._in_blocks
    ) as in_blocks_spy:
        actual = decluster(stored(spark, chain), events_per_episode=4)
    assert_same_rows(actual, reference_main_shocks(chain))
    assert in_blocks_spy.call_count <= 3


@pytest.mark.parametrize("events_per_chunk", [4096, 9])
def test_precedents_match_brute_force_on_swarm_and_same_second_burst(
    spark, events_per_chunk
):
    burst = [
        e | {"date_time": NOON + timedelta(seconds=900)}
        for e in generate_event_swarm(60, 1, 0.3, 15)
    ]
    events = generate_event_swarm(250, 2_000, 0.6, 14) + burst
    expected = []
    for current in filter_valid_events(events):
        earlier = [
            other
            for other in filter_valid_events(events, current["mag"])
            if other["date_time"] < current["date_time"]
            and haversine_km(current, other) <= 25
        ]
        sort_keys = [
            (seconds_between(other, current), -other["mag"], other["id"])
            for other in earlier
        ]
        gap, _, previous_id = min(sort_keys, default=(None,) * 3)
        expected.append((current["id"], previous_id, gap))
    actual = find_precedents(stored(spark, events), events_per_chunk=events_per_chunk)
    assert_same_rows(actual.select("id", "previous_id", "gap_s"), expected)


def test_precedents_handle_duplicate_ids_nulls_and_empty_input(spark):
    def make_event(offset_s, event_id, mag, **overrides):
        return (
            event(event_id, date_time=NOON + timedelta(seconds=offset_s), mag=mag)
            | overrides
        )

    events = [
        make_event(0, "first", 4.0),
        make_event(1, "no magnitude", None),
        make_event(2, "weak", 1.0),
        make_event(3, "nowhere", 9.0, lon=None),
        make_event(4, "timeless", 9.0, date_time=None),
        make_event(5, "weaker", 0.5),
        make_event(6, "last", 3.0),
        *[make_event(7, "twice", 5.0)] * 2,
    ]
    matched = [("weak", "first", 2), ("weaker", "weak", 3), ("last", "first", 6)]
    unmatched = [
        (name, None, None)
        for name in ("first", "no magnitude", "timeless", "twice", "twice")
    ]
    for events_per_chunk in (4096, 3):
        actual = find_precedents(
            stored(spark, events), events_per_chunk=events_per_chunk
        )
        assert_same_rows(
            actual.select("id", "previous_id", "gap_s"), matched + unmatched
        )
    assert find_precedents(stored(spark, [])).isEmpty()


def test_precedent_search_needs_no_extra_scan_for_chunk_summaries(spark):
    # No neighbouring tile is within range of this location, so each event is ranked once.
    events = [
        event(str(n), date_time=NOON + timedelta(seconds=n), lat=17.7, lon=-66.4)
        for n in range(500)
    ]
    rows_read = count_rows_read(
        spark, lambda: find_precedents(stored(spark, events)).collect()
    )
    # Expect five scans: two to assign row numbers, one to search, and two to resolve the results.
    assert len(events) <= rows_read < 5.5 * len(events)


def test_declustering_matches_reference_on_stored_feed(spark, data_dir):
    expected = reference_main_shocks(read_table_rows(data_dir, "feed_events"))
    assert_same_rows(main_shock_declustering(spark, data_dir), expected)


def test_strong_event_neighbour_counts_match_brute_force(spark):
    boundary_events = [
        event(f"limit{seconds}", mag=5.0, date_time=NOON + timedelta(seconds=seconds))
        for seconds in (0, 86_400, 86_401)
    ]
    events = (
        generate_event_swarm(400, 300_000, 0.25, 10)
        + generate_event_swarm(200, 900, 0.003, 11)
        + boundary_events
    )
    expected = []
    for strong in filter_valid_events(events, 5):
        nearby = [
            other
            for other in filter_valid_events(events)
            if are_near(strong, other, 86_400, 20)
        ]
        later_mags = [
            other["mag"] for other in nearby if seconds_between(strong, other) > 0
        ]
        earlier_count = sum(seconds_between(strong, other) < 0 for other in nearby)
        expected.append(
            (
                strong["id"],
                earlier_count,
                len(later_mags),
                max(later_mags, default=None),
            )
        )
    assert_same_rows(
        count_neighbours(stored(spark, events)).drop("date_time", "mag"), expected
    )


def test_dense_block_counts_match_per_centre_brute_force(spark):
    events = with_spherical_position(
        stored(
            spark,
            generate_event_swarm(1500, 30, 0.2, 12)
            + generate_event_swarm(900, 20, 0.006, 13),
        )
    )
    rows = [row.asDict() for row in events.collect()]
    threshold = ProximityThreshold(5, 20)
    expected = set()
    for centre in filter_valid_events(rows, 5):
        nearby = [other for other in rows if are_near(centre, other, 5, 20)]
        later_mags = [other["mag"] for other in nearby if other["t"] > centre["t"]]
        earlier_count = sum(other["t"] < centre["t"] for other in nearby)
        expected.add(
            (
                *(centre[axis] for axis in AXES),
                earlier_count,
                len(later_mags),
                max(later_mags, default=None),
            )
        )
    actual = count_around(
        events, events.filter("mag >= 5"), threshold, centres_per_block=3
    )
    assert_same_rows(actual, expected)


def reference_hotspots(events: list[dict]) -> list[tuple]:
    cells = defaultdict(list)
    for e in filter_valid_events(events):
        cells[math.floor(32 * e["lon"]), math.floor(32 * e["lat"])].append(e)
    threshold = 2 * fmean(map(len, cells.values()))
    dense_cells = [cell for cell, members in cells.items() if len(members) >= threshold]
    rows = []
    for hotspot in connected_groups(dense_cells, lambda a, b: math.dist(a, b) < 2):
        members = [e for cell in hotspot for e in cells[cell]]
        peak_cell = min(hotspot, key=lambda cell: (-len(cells[cell]), cell))
        centroid = (fmean(e[axis] for e in members) for axis in ("lon", "lat"))
        rows.append(
            (
                *peak_cell,
                len(hotspot),
                len(members),
                max(e["mag"] for e in members),
                *centroid,
            )
        )
    return rows


def test_hotspots_merge_cells_diagonally_and_across_axes(spark):
    dense_cells = [(-1, 1), (0, 0), (1, -1), (1, -2), (5, 5)] * 9
    cells = dense_cells + [(x, 20) for x in range(30)]
    events = [event(str(n), lon=x / 32, lat=y / 32) for n, (x, y) in enumerate(cells)]
    expected = reference_hotspots(events)
    assert sorted(row[2] for row in expected) == [1, 4]
    assert_same_rows(
        find_hotspots(stored(spark, [*events, event("odd", lon=None)])), expected
    )


def test_hotspots_match_reference_on_stored_catalogs(spark, data_dir):
    events = read_table_rows(data_dir, "feed_events") + read_table_rows(
        data_dir, "catalog_events"
    )
    assert_same_rows(hotspot_areas(spark, data_dir), reference_hotspots(events))

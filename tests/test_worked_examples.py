"""Test quality checks, rankings and model fits against small hand-computed examples."""

import math
from datetime import date, datetime, timedelta

from tests.support.builders import (
    IN_GAP,
    NOON,
    SQUARE_REGIONS,
    event,
    frame,
    make_polygon_layer,
    to_epoch_millis,
    record,
    make_catalog_row,
)
from tests.support.comparison import assert_same_rows
from tremorlake.plans.inputs import filter_reportable
from tremorlake.plans.models.laws import fit_magnitude_frequency
from tremorlake.plans.quality.listings import (
    find_id_collisions,
    find_missed_corrections,
)
from tremorlake.plans.quality.revisions import (
    find_stale_events,
    count_late_revisions,
    replay_daily_loads,
)
from tremorlake.plans.reports.maps import MAP_STYLES, build_choropleth
from tremorlake.plans.reports.regions import (
    detect_activity_spikes,
    compare_before_after,
    rank_regions_by_month,
)
from tremorlake.plans.seismicity.duplicates import (
    fit_magnitude_conversions,
    match_catalogs,
)

DAY = timedelta(days=1)


def make_revision(number: int, name: str, fetched: int, updated: int, **values) -> dict:
    """Build a feed record, with ``fetched`` and ``updated`` given as day offsets from ``NOON``."""
    timestamps = {
        "fetched_at": NOON + fetched * DAY,
        "updated_ms": to_epoch_millis(NOON + updated * DAY),
    }
    return record(number, name, **timestamps, **values)


def make_report_events(spark, *groups: tuple):
    """Build reportable events from ``(region, day, magnitude, count)`` tuples."""
    rows = [
        event("any", region=region, date_time=datetime.fromisoformat(day), mag=mag)
        for region, day, mag, count in groups
        for _ in range(count)
    ]
    return filter_reportable(frame(spark, "feed_events", rows))


def test_daily_load_replay_counts_inserts_updates_and_regressions(spark):
    records = [
        make_revision(1, "old", 0, 0),
        make_revision(2, "new", 0, 0),
        make_revision(3, "new", 0, 2),
    ]
    records += [make_revision(4, "old", 1, 1), make_revision(5, "new", 1, 1)]
    records.append(make_revision(6, "nowhere", 1, 1, lat=None))
    stored_df = frame(spark, "feed_events", [event("old"), event("untouched")])
    assert_same_rows(
        replay_daily_loads(frame(spark, "feed_records", records), stored_df),
        [
            (date(2020, 3, 8), 2, 2, 1, 0, 0, 2, 3),
            (date(2020, 3, 9), 3, 2, 0, 2, 1, 1, 3),
        ],
    )


def test_revisions_older_than_watermark_minus_overlap_are_missed(spark):
    records = [
        make_revision(1, "a", 0, 0),
        make_revision(2, "a", 1, -7),
        make_revision(3, "b", 1, -2),
    ]
    records += [
        make_revision(4, "first day", 0, -50),
        make_revision(5, "first day", 1, -50),
    ]
    assert_same_rows(
        count_late_revisions(frame(spark, "feed_records", records), (1, 2, 7)),
        [(1, 4, 2, 1), (2, 4, 1, 0), (7, 4, 0, 0)],
    )


def test_stale_event_gets_first_matching_reason(spark, grid):
    changes = {
        "a": {"lon": None, "mag": 0.0},
        "b": {"mag": math.nan},
        "c": {"lon": IN_GAP},
    }
    records = [
        make_revision(1, name, 1, 1, **values) for name, values in changes.items()
    ]
    records.append(make_revision(1, "d", 1, 1))
    records += [
        make_revision(2, "e", 1, 0, mag=None),
        make_revision(3, "not stored", 1, 1, mag=None),
    ]
    stored_df = frame(spark, "feed_events", map(event, "abcde"))
    stale_df = find_stale_events(frame(spark, "feed_records", records), stored_df, grid)
    assert_same_rows(
        stale_df.select("id", "reason"),
        [("a", "outside_box"), ("b", "no_magnitude"), ("c", "no_region")],
    )


def test_missed_corrections_are_older_than_the_last_stored_minute(spark):
    common_fields = {"depth": 5.0, "mag_type": "Md", "sources": "QK"}
    times = [NOON - days * DAY for days in range(4)]
    stored_events = [
        event(f"{time:%Y%m%d%H%M%S}", date_time=time, **common_fields)
        for time in times[:3]
    ]
    rows = [
        make_catalog_row(1, times[0], "9"),
        make_catalog_row(2, times[1], "9"),
        make_catalog_row(3, times[1]),
    ]
    rows += [make_catalog_row(4, times[2], "3 MD"), make_catalog_row(5, times[3])]
    missed_df = find_missed_corrections(
        frame(spark, "catalog_rows", rows),
        frame(spark, "catalog_events", stored_events),
    )
    assert_same_rows(
        missed_df.drop("id"),
        [(times[2], "changed", ["mag", "mag_type"], 2.0, 3.0)]
        + [(times[3], "missing", [], None, 2.0)],
    )


def test_id_collision_requires_differing_rows_with_same_timestamp(spark):
    rows = [
        make_catalog_row(1, NOON, "2 Md"),
        make_catalog_row(3, NOON, "2.00 Md"),
        make_catalog_row(2, NOON, "3.5 Md"),
    ]
    rows += [
        make_catalog_row(4, NOON, "0 Md"),
        make_catalog_row(5, NOON + DAY),
        make_catalog_row(6, NOON + DAY),
    ]
    collisions_df = find_id_collisions(frame(spark, "catalog_rows", rows))
    assert_same_rows(collisions_df, [("20200308120000", NOON, 3, 2, 2.0, 3.5, 3)])


def test_before_after_rates_use_same_day_count_for_all_groups(spark):
    groups = [("A", "2019-12-24", 2.0, 2), (None, "2019-12-27", 5.0, 1)]
    groups.append(("A", "2019-12-29", 4.0, 3))
    assert_same_rows(
        compare_before_after(make_report_events(spark, *groups), date(2019, 12, 28)),
        [
            ("region", "A", "before", 2, 0, 2.0, 2.0, 0.5),
            ("untagged", "", "before", 1, 1, 5.0, 5.0, 0.25),
            ("all", "", "before", 3, 1, 3.0, 5.0, 0.75),
            ("region", "A", "since", 3, 3, 4.0, 4.0, 1.5),
            ("all", "", "since", 3, 3, 4.0, 4.0, 1.5),
        ],
    )


def test_monthly_ranking_compares_with_previous_calendar_month(spark):
    monthly_counts = [
        ("A", "2019-12", 1),
        ("B", "2019-12", 3),
        ("A", "2020-01", 2),
        ("C", "2020-01", 2),
    ]
    monthly_counts.append(("B", "2020-02", 1))
    events_df = make_report_events(
        spark, *((region, f"{month}-15", 2.0, n) for region, month, n in monthly_counts)
    )
    assert_same_rows(
        rank_regions_by_month(events_df),
        [
            ("2019-12", "B", 3, 0.75, 1, 0, None),
            ("2019-12", "A", 1, 0.25, 2, 0, None),
            ("2020-01", "A", 2, 0.5, 1, 1, 2),
            ("2020-01", "C", 2, 0.5, 2, 0, None),
            ("2020-02", "B", 1, 1.0, 1, 0, None),
        ],
    )


def test_spike_threshold_is_five_times_trailing_30_day_average(spark):
    daily_counts = {"2020-01-01": 30, "2020-01-31": 5, "2020-02-01": 4, "2020-02-07": 5}
    spikes_df = detect_activity_spikes(
        make_report_events(
            spark, *(("A", day, 2.0, n) for day, n in daily_counts.items())
        )
    )
    assert_same_rows(
        spikes_df.drop("region", "event_day"),
        [(30, 30, 0, True), (5, 5, 30, True), (4, 9, 5, False), (5, 9, 9, True)],
    )


def test_quieter_style_excludes_top_regions_from_color_scale(spark):
    counts = dict(zip("ABCDEFG", (90, 80, 13, 13, 7, 2, 1)))
    events_df = make_report_events(
        spark, *((name, "2020-01-01", 2.0, n) for name, n in counts.items())
    )
    layer_df = make_polygon_layer(spark, dict.fromkeys(counts, SQUARE_REGIONS["West"]))
    choropleth_df = build_choropleth(events_df, layer_df, MAP_STYLES["quieter"]).select(
        "region", "color_class"
    )
    assert_same_rows(choropleth_df, zip(counts, (None, None, None, 6, 4, 1, 1)))


def test_magnitude_frequency_fit_starts_two_tenths_above_mode(spark):
    magnitudes = [
        ("A", 2.0, 20),
        ("A", 2.1, 9),
        ("A", 2.15, 5),
        ("A", 3.1, 5),
        ("B", 2.0, 30),
    ]
    events_df = make_report_events(
        spark, *((name, "2020-01-01", mag, n) for name, mag, n in magnitudes)
    )
    b_value = math.log10(math.e) / 0.5
    expected = ("A", 2.2, 10, b_value, b_value / math.sqrt(10), 1 + 2.2 * b_value)
    assert_same_rows(fit_magnitude_frequency(events_df), [expected])


def test_magnitude_conversion_is_least_squares_fit_of_unambiguous_matches(spark):
    pairs = [(1.0, 3.0), (2.0, 4.0), (3.0, 9.0), (4.0, 8.0), (5.0, 11.0), (1.0, 9.0)]
    feed, local = (
        [
            event(str(n), date_time=NOON + n * DAY, mag=magnitudes[n], mag_type="ML")
            for n in range(6)
        ]
        for magnitudes in zip(*pairs)
    )
    local.append(local[-1] | {"id": "rival"})
    feed = frame(spark, "feed_events", feed)
    local = frame(spark, "catalog_events", local)
    matches_df = match_catalogs(feed, local)
    assert_same_rows(
        fit_magnitude_conversions(matches_df), [("ml", 5, 2.0, 1.0, math.sqrt(6 / 5))]
    )

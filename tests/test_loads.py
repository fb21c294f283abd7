import math
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.builders import (
    IN_GAP,
    NOON,
    SQUARE_REGIONS,
    make_feed_document,
    event,
    make_feature,
    frame,
    make_kml,
    make_listing,
    to_epoch_millis,
    make_catalog_page,
    make_placemark,
    record,
    make_catalog_row,
)
from tests.support.comparison import assert_same_rows
from tests.support.failures import SimulatedCrash, stop_before_writing
from tests.support.reads import count_rows_read
from tremorlake.operators.upsert import (
    ALWAYS_REPLACE,
    VERSION_DIFFERS,
    VERSION_IS_NEWER,
)
from tremorlake.plans.loads.constraints import (
    ConstraintError,
    check_constraints,
    write_validated_feed,
    write_validated_catalog,
)
from tremorlake.plans.loads.marks import build_delta_requests
from tremorlake.plans.loads.records import clean_catalog_cells, upsert_feed_records
from tremorlake.plans.loads.regions import (
    InvalidRegionMapError,
    backfill_missing_regions,
    load_regions,
    replace_regions_and_retag,
    retag_events,
)
from tremorlake.plans.loads.scheduled import run_delta_loads
from tremorlake.plans.reports.reissue import run_loads_and_refresh_reports
from tremorlake.storage.warehouse import FEED, LOCAL

DAY = timedelta(days=1)
SECOND = timedelta(seconds=1)
COUNT_COLUMNS = (
    "rows_before",
    "staged",
    "replaced",
    "inserted",
    "rows_after_delete",
    "rows_after",
)


def store_events(warehouse, catalog, *events):
    table = "feed_events" if catalog == FEED else "catalog_events"
    warehouse.events(catalog).replace(frame(warehouse.spark, table, events))


def stored(warehouse, catalog, column="mag") -> dict:
    return dict(warehouse.events(catalog).read().select("id", column).collect())


@pytest.mark.parametrize(
    ("rule", "same", "newer", "older"),
    [
        (VERSION_DIFFERS, 1, 9, 9),
        (VERSION_IS_NEWER, 1, 9, 1),
        (ALWAYS_REPLACE, 9, 9, 9),
    ],
)
def test_upsert_resolves_version_conflicts_by_rule(
    spark, warehouse, rule, same, newer, older
):
    store_events(
        warehouse,
        FEED,
        *(event(event_id, mag=1.0) for event_id in ("left", "same", "newer", "older")),
    )
    offsets_ms = {"same": 999, "newer": 1000, "older": -1, "new": 0}
    records = [
        record(n, event_id, mag=9.0, updated_ms=to_epoch_millis(NOON) + offset_ms)
        for n, (event_id, offset_ms) in enumerate(offsets_ms.items())
    ]
    upsert_feed_records(warehouse, frame(spark, "feed_records", records), rule)
    expected = {"left": 1, "same": same, "newer": newer, "older": older, "new": 9}
    assert stored(warehouse, FEED) == expected


@pytest.mark.parametrize("step", ["local_staging", "catalog_events", "local_load_log"])
def test_crashed_run_resumes_idempotently(spark, warehouse, grid, step):
    store_events(warehouse, LOCAL, event("20200308120000"))
    documents_df = frame(
        spark, "feed_documents", [make_feed_document(1, make_feature("a"))]
    )
    pages_df = frame(
        spark,
        "catalog_pages",
        [make_catalog_page(1, make_listing(NOON, "3"), make_listing(NOON + DAY))],
    )
    load_args = (warehouse, documents_df, pages_df, grid, date(2020, 3, 9))
    with stop_before_writing(step), pytest.raises(SimulatedCrash):
        run_delta_loads(*load_args)
    before_load = {"20200308120000": 2}
    after_load = {"20200308120000": 3, "20200309120000": 2}
    assert stored(warehouse, LOCAL) == (
        after_load if step == "local_load_log" else before_load
    )
    feed_versions = warehouse.events(FEED).current()
    assert_same_rows(
        run_delta_loads(*load_args).select(
            "catalog_name", "resume_from", *COUNT_COLUMNS
        ),
        [(FEED, None, 0, 1, 0, 1, 0, 1), (LOCAL, NOON, 1, 2, 1, 1, 0, 2)],
    )
    assert stored(warehouse, LOCAL) == after_load
    assert warehouse.events(FEED).current() == feed_versions
    assert warehouse.load_log(FEED).read().count() == 1


def test_same_day_rerun_loads_only_new_input(spark, warehouse, grid):
    pages_df = frame(spark, "catalog_pages", [make_catalog_page(1, make_listing(NOON))])
    for event_id in ("a", "b", "b"):
        documents_df = frame(
            spark, "feed_documents", [make_feed_document(1, make_feature(event_id))]
        )
        run_delta_loads(warehouse, documents_df, pages_df, grid, NOON.date())
    assert sorted(stored(warehouse, FEED)) == ["a", "b"]
    assert [
        warehouse.load_log(catalog).read().count() for catalog in (FEED, LOCAL)
    ] == [2, 1]


def test_changed_reports_are_refreshed_after_a_crash(spark, warehouse, grid):
    old_time = datetime(1999, 5, 5)
    older_time = datetime(1980, 1, 1)
    events = [
        event("moves", date_time=old_time),
        event("stays", date_time=older_time),
        event("retitled"),
    ]
    store_events(warehouse, FEED, *(row | {"region": "West"} for row in events))
    updated_features = [make_feature("moves", NOON + DAY, NOON + 2 * DAY, mag=4.0)]
    updated_features.append(make_feature("retitled", NOON + DAY))
    documents_df = frame(
        spark, "feed_documents", [make_feed_document(1, *updated_features)]
    )
    load_args = (
        warehouse,
        documents_df,
        frame(spark, "catalog_pages", []),
        grid,
        NOON.date(),
    )
    with stop_before_writing("changed"), pytest.raises(SimulatedCrash):
        run_loads_and_refresh_reports(*load_args)
    source_stats = (1, 0, 1, 0, None, None)
    target_stats = (1, 1, 0, 2, 3.0, (NOON + DAY).date())
    expected = [
        ("1999-05", *source_stats),
        ("1999", *source_stats),
        ("2020-03", *target_stats),
        ("2020", *target_stats),
    ]
    for _ in range(2):
        result_df = run_loads_and_refresh_reports(*load_args)
        assert_same_rows(
            result_df.select(*result_df.columns[1:7], "quietest_day"), expected
        )
    headlines_df = warehouse.table("reports/all/headlines").read()
    assert_same_rows(
        headlines_df.select("period_name", "peak_mag"),
        [("1980-01", 2.0), ("1980", 2.0), ("2020-03", 4.0), ("2020", 4.0)],
    )
    assert warehouse.table("reports/all/daily").read().count() == 2 * (1 + 3)


def report_without_new_input(warehouse, grid):
    empty_inputs = (
        frame(warehouse.spark, table, [])
        for table in ("feed_documents", "catalog_pages")
    )
    return run_loads_and_refresh_reports(warehouse, *empty_inputs, grid, NOON.date())


def test_report_tables_use_aggregates_instead_of_rescanning_events(warehouse, grid):
    events = [
        event(
            f"{day} {region} {mag}",
            date_time=NOON + day * DAY,
            region=region,
            mag=float(mag),
        )
        for day in range(20)
        for region in "ABCDEFGHIJ"
        for mag in range(1, 9)
    ]
    store_events(warehouse, FEED, *events)

    def write_report_tables():
        with stop_before_writing("input"), pytest.raises(SimulatedCrash):
            report_without_new_input(warehouse, grid)

    assert (
        len(events)
        <= count_rows_read(warehouse.spark, write_report_tables)
        < 3 * len(events)
    )
    headlines_df = warehouse.table("reports/all/headlines").read()
    assert_same_rows(
        headlines_df.select("event_count", "median_mag"), [(len(events), 4.5)] * 2
    )


def test_report_tables_handle_ties_duplicates_and_nulls(warehouse, grid):
    duplicate_event = event("b", mag=5.0, region="West")
    later_event = event("d", date_time=NOON + 2 * DAY)
    april_event = event("e", date_time=datetime(2020, 4, 1), region="West")
    null_time_event = event("f", date_time=None, region="East")
    store_events(
        warehouse,
        FEED,
        duplicate_event,
        duplicate_event,
        later_event,
        april_event,
        null_time_event,
        event("g", mag=None),
    )
    store_events(warehouse, LOCAL, event("a", mag=5.0, region="East"))
    assert report_without_new_input(warehouse, grid).isEmpty()
    headlines_df, daily_df, regions_df = (
        warehouse.table(f"reports/all/{name}").read()
        for name in ("headlines", "daily", "regions")
    )
    assert_same_rows(
        headlines_df[
            "period_name",
            "event_count",
            "peak_region",
            "quietest_day",
            "quietest_region",
        ],
        [
            ("2020-03", 4, "West", date(2020, 3, 9), "East"),
            ("2020-04", 1, "West", date(2020, 4, 1), "West"),
            ("2020", 5, "West", date(2020, 3, 9), "East"),
        ],
    )
    assert_same_rows(
        daily_df.filter("period_name = '2020-03' OR period_name IS NULL"),
        [
            ("m", "2020-03", date(2020, 3, 8), 3, 5.0, 5.0, 5.0),
            ("m", "2020-03", date(2020, 3, 9), 0, None, None, None),
            ("m", "2020-03", date(2020, 3, 10), 1, 2.0, 2.0, 2.0),
        ],
    )
    assert_same_rows(
        regions_df.filter("report_type = 'y'"),
        [
            ("y", "2020", "West", 3, 2.0, 5.0, 4.0, 1),
            ("y", "2020", "East", 1, 5.0, 5.0, 5.0, 2),
            ("y", None, "East", 1, 2.0, 2.0, 2.0, 1),
        ],
    )


def test_malformed_or_empty_map_leaves_regions_and_tags_unchanged(spark, warehouse):
    def make_region_files_df(*contents):
        return frame(
            spark,
            "region_files",
            [(n, f"{n}.kml", kml) for n, kml in enumerate(contents)],
        )

    west_kml, east_kml = (
        make_kml(make_placemark(*region)) for region in SQUARE_REGIONS.items()
    )
    load_regions(warehouse, make_region_files_df(west_kml))
    store_events(warehouse, FEED, event("a", region="West"))
    # The first KML file is deliberately truncated.
    for contents in ([west_kml[:-20], east_kml], [make_kml()], []):
        with pytest.raises(InvalidRegionMapError):
            replace_regions_and_retag(warehouse, make_region_files_df(*contents))
    assert warehouse.regions.read().first().region == "West"
    assert stored(warehouse, FEED, "region") == {"a": "West"}


def test_backfill_keeps_existing_regions_and_retagging_corrects_them(warehouse, grid):
    store_events(
        warehouse,
        FEED,
        event("bare"),
        event("outdated", region="Old"),
        event("gap", lon=IN_GAP),
    )
    store_events(warehouse, LOCAL, event("lost", lon=None, region="Old"))
    backfill_missing_regions(warehouse, FEED, grid)
    assert stored(warehouse, FEED, "region") == {
        "bare": "West",
        "outdated": "Old",
        "gap": None,
    }
    assert_same_rows(warehouse.table("feed_untagged").read().select("id"), [("gap",)])
    expected_changes = [(FEED, "outdated", "Old", "West"), (LOCAL, "lost", "Old", None)]
    assert_same_rows(retag_events(warehouse, grid), expected_changes)
    assert retag_events(warehouse, grid).isEmpty()


def test_constraint_violations_are_quarantined_not_truncated(spark, warehouse):
    records = [
        record(1, "a"),
        record(2, "a", title="\U0001f30b" * 100, mag=math.nan),
        *[record(3, "a", title="x" * 101, lat=math.nan)] * 2,
    ]
    assert_same_rows(
        write_validated_feed(warehouse, frame(spark, "feed_records", records)).drop(
            "id"
        ),
        [
            (1, [], "superseded"),
            (2, [], "written"),
            (3, ["lat_null", "title_long"], "rejected"),
        ],
    )
    assert stored(warehouse, FEED) == {"a": None}
    assert_same_rows(
        warehouse.table("feed_quarantine").read().select("record_id"), [(3,)]
    )


def test_local_catalog_write_reports_an_outcome_for_every_scraped_row(spark, warehouse):
    rows = [
        make_catalog_row(1, NOON),
        make_catalog_row(2, NOON, "3 Md"),
        make_catalog_row(3, NOON, "0"),
    ]
    rows += [
        make_catalog_row(4, NOON, "4 " + "x" * 11),
        make_catalog_row(5, "2020-02-30 00:00:00"),
    ]
    outcomes_df = write_validated_catalog(warehouse, frame(spark, "catalog_rows", rows))
    assert_same_rows(
        outcomes_df.select("row_id", "violations", "outcome"),
        [(1, [], "superseded"), (2, [], "written"), (3, [], "filtered")]
        + [(4, ["mag_type_long"], "rejected"), (5, ["time_null"], "rejected")],
    )
    assert stored(warehouse, LOCAL) == {"20200308120000": 3}
    assert_same_rows(
        warehouse.table("local_quarantine").read().drop("violations"), rows[3:]
    )


@pytest.mark.parametrize("events", [[event("a"), event("a")], [event("a", lat=None)]])
def test_check_constraints_raises_on_violation(spark, events):
    with pytest.raises(ConstraintError, match="'a'"):
        check_constraints(frame(spark, "feed_events", events))


def test_clean_catalog_cells_deduplicates_and_rejects_invalid_rows(spark, warehouse):
    rows = [
        make_catalog_row(1, NOON, "2.5"),
        make_catalog_row(2, NOON, " 2.50 "),
        make_catalog_row(3, "2020-02-30 00:00:00"),
    ]
    cleaned_df = clean_catalog_cells(warehouse, frame(spark, "catalog_rows", rows))
    assert_same_rows(
        cleaned_df.select("id", "mag", "mag_type"), [("20200308120000", 2.5, None)]
    )
    assert "2020-02-30" in warehouse.rejects(LOCAL).read().first().record


def test_empty_tables_request_a_full_load(warehouse):
    event_dfs = (warehouse.events(catalog).read() for catalog in (FEED, LOCAL))
    expected = [(catalog, None, None, None, None) for catalog in (FEED, LOCAL)]
    assert_same_rows(build_delta_requests(*event_dfs, NOON.date()), expected)

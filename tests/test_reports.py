import math
from bisect import bisect_right
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import rand

from tests.support.builders import (
    NOON,
    SQUARE_REGIONS,
    event,
    frame,
    make_polygon_layer,
    to_epoch_millis,
    record,
    read_table_rows,
)
from tests.support.comparison import assert_same_rows
from tremorlake.extents import Period
from tremorlake.plans.inputs import union_catalogs, filter_reportable
from tremorlake.plans.quality.revisions import approx_distinct_events
from tremorlake.plans.reports.daily import (
    build_daily_table,
    refresh_daily_table,
    write_daily_table,
)
from tremorlake.plans.reports.distribution import (
    approx_region_quantiles,
    estimate_kernel_density,
    histogram,
)
from tremorlake.plans.reports.extracts import register_temp_view
from tremorlake.plans.reports.maps import (
    MAP_STYLES,
    map_point_sample,
    publish_map,
    sample_points,
    build_choropleth,
)
from tremorlake.plans.reports.period import (
    MONTHLY,
    YEARLY,
    format_headlines,
    get_report_period,
    write_report,
)
from tremorlake.sources.tables import read_table
from tremorlake.storage.geojson import read_polygons


@pytest.fixture(scope="module")
def catalogs(spark):
    def make_event(day, hour, mag, region):
        time = datetime(2020, 1, day, hour)
        return event(f"{day}-{hour}", date_time=time, mag=mag, region=region)

    feed = [
        make_event(5, 1, 1.0, "West"),
        make_event(7, 8, 3.0, "West"),
        make_event(8, 10, 2.5, None),
    ]
    feed += [
        make_event(9, hour, mag, "West")
        for hour, mag in enumerate([0.9, None, math.nan, math.inf])
    ]
    local = [make_event(5, 12, 3.0, "Unmapped"), make_event(7, 9, 1.0, "West")]
    return frame(spark, "feed_events", feed), frame(spark, "catalog_events", local)


@pytest.fixture(scope="module")
def events(catalogs):
    return filter_reportable(union_catalogs(*catalogs))


def test_monthly_report_returns_headlines_and_writes_tables(spark, warehouse, events):
    headlines = write_report(
        warehouse, events, make_polygon_layer(spark, SQUARE_REGIONS), MONTHLY, 2020, 1
    )
    mag_stats = (2.1, 2.5, 1.0, 3.0, datetime(2020, 1, 5, 12), "Unmapped")
    extremes = (date(2020, 1, 5), 2, date(2020, 1, 6), 0, "West", 3, "Unmapped", 1)
    assert_same_rows(headlines, [("January-2020", 5, *mag_stats, *extremes)])
    assert "Quietest day:    01/06/2020 (0)" in format_headlines(headlines)

    def read_output(name):
        return warehouse.table(f"reports/2020-01/{name}").read()

    assert [day.event_count for day in sorted(read_output("daily").collect())] == [
        2,
        0,
        2,
        1,
    ]
    assert_same_rows(
        read_output("regions").select("region", "activity_rank", "lat"),
        [("West", 1, 18.25), ("Unmapped", 2, None)],
    )
    area = read_output("histogram").selectExpr("sum(density * (bin_high - bin_low))")
    assert_same_rows(area, [(1.0,)])
    assert read_output("density").count() == 200
    polygons = read_polygons(
        spark, warehouse.path("reports/2020-01/polygons"), "Name string"
    )
    assert polygons.count() == 2
    for name, count in (("activity_map", 3), ("quieter_map", None)):
        path = warehouse.path(f"reports/2020-01/{name}")
        layer = read_polygons(spark, path, "region string, event_count long")
        assert_same_rows(
            layer.select("region", "event_count"), [("West", count), ("East", None)]
        )


def test_report_without_events_returns_single_row(spark, warehouse, events):
    headlines = write_report(
        warehouse, events, make_polygon_layer(spark, SQUARE_REGIONS), MONTHLY, 2019, 12
    )
    assert_same_rows(headlines, [(None, 0, *[None] * 14)])
    assert format_headlines(headlines) == "No events."


def test_report_time_zone_shifts_day_boundaries(spark, warehouse, events):
    regions = make_polygon_layer(spark, SQUARE_REGIONS)
    headlines = write_report(
        warehouse, events, regions, YEARLY, 2020, zone="-04:00"
    ).first()
    assert headlines.busiest_day == date(2020, 1, 7)
    assert headlines.peak_time == datetime(2020, 1, 5, 8)


@pytest.mark.parametrize(
    "arguments",
    [("weekly", 2020), (MONTHLY, 2020), (MONTHLY, 2020, 13), (YEARLY, 2020, 1)],
)
def test_report_period_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        get_report_period(*arguments)


def test_temp_view_restricts_catalog_to_trusted_period(spark, catalogs):
    trusted_periods = {"feed": Period(datetime(2020, 1, 7), datetime(2020, 1, 8))}
    register_temp_view(union_catalogs(*catalogs, trusted_periods), "trusted_events")
    counts = spark.sql("SELECT catalog_name, count(*) FROM trusted_events GROUP BY ALL")
    assert_same_rows(counts, [("feed", 1), ("local", 2)])


def test_published_map_keeps_empty_polygons_and_includes_stats(spark, events, tmp_path):
    choropleth = build_choropleth(
        events, make_polygon_layer(spark, SQUARE_REGIONS), MAP_STYLES["activity"]
    )
    table = publish_map(choropleth, str(tmp_path))
    tooltip = (
        "<b>Region: </b>West<br> <b>Count: </b>3<br> <b>Maximum Magnitude: </b>3.0<br>"
    )
    expected = [("West", 9, tooltip), ("East", None, None)]
    layer = read_polygons(
        spark, str(tmp_path), "region string, color_class int, tooltip string"
    )
    for df in (table, layer):
        assert_same_rows(df.select("region", "color_class", "tooltip"), expected)


def test_histogram_and_kde_handle_zero_variance_and_zero_iqr(spark):
    rows = [(2001, 2.0, 4), (2002, 1.1, 1), (2002, 1.2, 7), (2002, 1.4, 1)]
    counts = frame(spark, "event_year int, mag double, weight long", rows)
    assert_same_rows(
        histogram(counts).select("event_year", "bin_no", "bin_low", "event_count"),
        [(2001, 1, 1.5, 0), (2001, 2, 2.0, 4)]
        + [(2002, 1, 1.1, 1), (2002, 2, 1.2, 7), (2002, 3, 1.3, 1)],
    )
    assert_same_rows(
        estimate_kernel_density(counts).groupBy("event_year").count(), [(2002, 200)]
    )


def test_incremental_refresh_restates_affected_days_and_matches_full_rebuild(
    spark, warehouse
):
    days = [NOON + timedelta(days=offset) for offset in range(4)]
    unchanged = [event("stays", date_time=days[0]), event("far", date_time=days[3])]
    before = frame(
        spark, "feed_events", [*unchanged, event("moves", date_time=days[0], mag=5.0)]
    )
    after = frame(
        spark, "feed_events", [*unchanged, event("moves", date_time=days[1], mag=4.0)]
    )
    records = [
        record(
            1,
            "moves",
            time_ms=to_epoch_millis(days[1]),
            updated_ms=to_epoch_millis(days[2]),
            mag=4.0,
        ),
        record(2, "far", updated_ms=0),
    ]
    table = write_daily_table(warehouse, before)
    restated = refresh_daily_table(table, before, frame(spark, "feed_records", records))
    assert_same_rows(
        restated.select("event_day", "max_before", "max_after"),
        [(days[0].date(), 5.0, 2.0), (days[1].date(), None, 4.0)],
    )
    assert_same_rows(table.read(), build_daily_table(filter_reportable(after)))


def group_by_region(data_dir: str, *tables: str) -> dict[str, list[dict]]:
    groups = defaultdict(list)
    for row in (row for table in tables for row in read_table_rows(data_dir, table)):
        if row["region"] is not None and (row["mag"] or 0) >= 1:
            groups[row["region"]].append(row)
    return groups


def test_approx_quantiles_are_within_rank_error(spark, large_data_dir):
    groups = group_by_region(large_data_dir, "feed_events", "catalog_events")
    actual = approx_region_quantiles(spark, large_data_dir).collect()
    assert len(actual) == 2 * len(groups)
    for region, measure, count, *estimates in actual:
        values = sorted(
            row[measure] for row in groups[region] if row[measure] is not None
        )
        assert count == len(values)
        for probability, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = (
                math.ceil((probability + error) * count) for error in (-0.002, 0.002)
            )
            low, high = (values[rank - 1] for rank in ranks)
            assert low <= estimate <= high


def test_approx_distinct_counts_are_within_five_percent(spark, large_data_dir):
    ids_by_day = defaultdict(list)
    for row in read_table_rows(large_data_dir, "feed_records"):
        if row["id"] is not None:
            ids_by_day[row["fetched_at"].date()].append(row["id"])
    actual = approx_distinct_events(spark, large_data_dir).collect()
    assert {row.fetch_day: row.record_count for row in actual} == {
        d: len(v) for d, v in ids_by_day.items()
    }
    for day, _, *estimates in actual:
        for window_days, estimate in zip((1, 7, math.inf), estimates):
            exact = set().union(
                *(
                    ids_by_day[d]
                    for d in ids_by_day
                    if 0 <= (day - d).days < window_days
                )
            )
            assert estimate == pytest.approx(len(exact), rel=0.05, abs=2)


def test_point_sample_is_representative_and_deterministic(spark, data_dir):
    sample = map_point_sample(spark, data_dir).collect()
    for region, rows in group_by_region(data_dir, "feed_events").items():
        rows = [row for row in rows if row["lon"] is not None]
        region_sample = [row for row in sample if row.region == region]
        assert len({row.id for row in region_sample}) == min(len(rows), 200)
        assert sum(row.sample_weight for row in region_sample) == pytest.approx(
            len(rows)
        )
        for column in ("mag", "date_time"):
            population, sampled = (
                sorted(row[column] for row in group) for group in (rows, region_sample)
            )
            for value in population:
                cdfs = [
                    bisect_right(values, value) / len(values)
                    for values in (population, sampled)
                ]
                assert cdfs[0] == pytest.approx(cdfs[1], abs=0.2)
    shuffled = read_table(spark, data_dir, "feed_events").repartition(5, rand(1))
    assert_same_rows(sample_points(filter_reportable(shuffled)), sample)

"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from tremorlake.operators.execution import count_rows
from tremorlake.operators.ranking import with_row_number
from tremorlake.operators.upsert import VERSION_DIFFERS, get_changed_rows
from tremorlake.plans.inputs import read_region_grid
from tremorlake.queries import discover_queries
from tremorlake.sources.tables import read_table
from tremorlake.storage.scratch import materialize

QUERIES = discover_queries()


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    yield explain
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_filters_are_pushed_down_and_unused_columns_are_pruned(
    spark, data_dir, plan_of
):
    plan = plan_of(QUERIES["local_daily_stats"](spark, data_dir))
    assert plan.count("GreaterThanOrEqual(date_time,2020-01-01T04:00)") == 2
    assert plan.count("GreaterThanOrEqual(mag,1.0)") == 2
    assert "region" not in plan


def test_region_tagging_does_not_shuffle_events(spark, data_dir, plan_of):
    grid = read_region_grid(spark, data_dir).materialized()
    plan = plan_of(grid.tag(read_table(spark, data_dir, "feed_events")))
    assert "BroadcastHashJoin" in plan and not re.search(r"\bExchange", plan)


def test_change_detection_uses_broadcast_semi_join_for_small_batch(
    spark, data_dir, plan_of
):
    target = read_table(spark, data_dir, "feed_events")
    plan = plan_of(
        get_changed_rows(target, materialize(target.limit(5)), VERSION_DIFFERS)
    )
    assert re.search("BroadcastHashJoin .* LeftSemi", plan)
    assert "struct<id:string,updated_datetime:timestamp_ntz>" in plan


def test_grouped_row_numbers_are_read_back_without_shuffle(spark, data_dir, plan_of):
    events = read_table(spark, data_dir, "feed_events")
    plan = plan_of(with_row_number(events, ["date_time", "id"], "serial", ["region"]))
    assert "BroadcastHashJoin" in plan and not re.search(r"\bExchange", plan)


def test_multiple_counts_share_one_table_scan(spark, data_dir, plan_of):
    events = read_table(spark, data_dir, "feed_events")
    counts = count_rows(events=events, strong=(events, "mag >= 4"))
    assert plan_of(counts).count("FileScan") == 1
    assert counts.first() == (events.count(), events.where("mag >= 4").count())


def test_top_n_applies_window_group_limit_before_shuffle(spark, data_dir, plan_of):
    plan = plan_of(QUERIES["strongest_events_per_region"](spark, data_dir))
    assert len(re.findall("WindowGroupLimit .* Partial", plan)) == 2


@pytest.mark.parametrize(
    "name",
    [
        "aftershock_counts",
        "cross_catalog_match",
        "district_stats",
        "html_table_scan",
        "magnitude_kde",
    ],
)
def test_plan_has_no_nested_loop_joins_or_python_udfs(spark, data_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, data_dir))
    assert not re.search("NestedLoop|Cartesian|Python|InPandas", plan)

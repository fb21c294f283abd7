"""Test that streaming results match batch results, regardless of input order and restarts."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.brute_force import are_near, filter_valid_events
from tests.support.builders import (
    IN_EAST,
    NOON,
    append_parquet,
    to_epoch_millis,
    record,
    read_table_rows,
    generate_event_swarm,
)
from tests.support.comparison import assert_matches_sql, assert_same_rows
from tests.support.failures import stop_before_writing
from tremorlake.expected import expected_sql
from tremorlake.plans.inputs import read_region_grid, create_seeded_warehouse
from tremorlake.sources.tables import read_table, stream_table
from tremorlake.storage.warehouse import FEED
from tremorlake.streaming.bursts import read_bursts, stream_bursts
from tremorlake.streaming.confirmation import confirmations, stream_confirmations
from tremorlake.streaming.daily_stats import (
    read_region_daily_stats,
    start_daily_stats_stream,
)
from tremorlake.streaming.revisions import (
    alerts,
    revision_log,
    stream_alerts,
    stream_revision_log,
)


def delete_last_commit(warehouse) -> None:
    """Simulate a crash after a micro-batch is written but before its checkpoint commit."""
    commits = sorted(Path(warehouse.root).glob("checkpoints/*/commits/[0-9]*"))
    commits[-1].unlink()
    commits[-1].with_name(f".{commits[-1].name}.crc").unlink(missing_ok=True)


@pytest.fixture
def replay(spark, data_dir, tmp_path):
    """Stream shuffled rows in two halves, with a restart in between that replays the first batch."""

    def run(start_stream, *tables, needs_grid=False):
        warehouse = create_seeded_warehouse(spark, data_dir)
        grid_args = [read_region_grid(spark, data_dir)] if needs_grid else []
        for half in (0, 1):
            for table in tables:
                rows = read_table_rows(data_dir, table)
                random.Random(1).shuffle(rows)
                append_parquet(tmp_path, table, rows[half::2])
            if half:
                delete_last_commit(warehouse)
            streams = (stream_table(spark, str(tmp_path), table) for table in tables)
            start_stream(warehouse, *streams, *grid_args).awaitTermination()
        return warehouse

    return run


def test_alerts_match_batch_result(replay, data_dir):
    table = alerts(replay(stream_alerts, "feed_records"))
    assert_matches_sql(
        table.read(), expected_sql("streaming_strong_event_alerts"), data_dir
    )


def test_confirmations_match_batch_result(replay, data_dir):
    table = confirmations(replay(stream_confirmations, "feed_records", "catalog_rows"))
    assert_matches_sql(
        table.read(), expected_sql("streaming_catalog_confirmation"), data_dir
    )


def test_confirmations_match_any_revision_of_frequently_revised_ids(
    spark, warehouse, tmp_path
):
    feed_events, local_events = (
        filter_valid_events(generate_event_swarm(200, 60, 0.7, seed)) for seed in (1, 2)
    )
    records = [
        record(
            n,
            f"f{n % 5}",
            time_ms=to_epoch_millis(e["date_time"]),
            lon=e["lon"],
            lat=e["lat"],
        )
        for n, e in enumerate(feed_events)
    ]
    catalog_rows = [
        {"utc_time": str(e["date_time"]), "lat": str(e["lat"]), "lon": str(e["lon"])}
        for e in local_events
    ]
    for half in (0, 1):
        append_parquet(tmp_path, "feed_records", records[half::2])
        append_parquet(tmp_path, "catalog_rows", catalog_rows[half::2])
    streams = (
        stream_table(spark, str(tmp_path), t, 1)
        for t in ("feed_records", "catalog_rows")
    )
    stream_confirmations(warehouse, *streams).awaitTermination()
    expected = {
        (f"f{n % 5}", f"{local_event['date_time']:%Y%m%d%H%M%S}")
        for n, feed_event in enumerate(feed_events)
        for local_event in local_events
        if are_near(feed_event, local_event, 10, 25)
    }
    assert_same_rows(confirmations(warehouse).read(), expected)


def test_bursts_match_batch_result(replay, data_dir):
    bursts_df = read_bursts(replay(stream_bursts, "catalog_rows"))
    assert_matches_sql(bursts_df, expected_sql("streaming_activity_bursts"), data_dir)


def test_revision_log_keeps_one_source_record_per_revision(spark, replay, data_dir):
    log_df = revision_log(replay(stream_revision_log, "feed_records")).read()
    records_df = read_table(spark, data_dir, "feed_records")
    revisions_df = records_df.select("id", "updated_ms").dropna().distinct()
    assert_same_rows(log_df.select("id", "updated_ms"), revisions_df)
    assert log_df.subtract(records_df.select(log_df.columns)).isEmpty()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def read_logged_counts(warehouse):
    count_columns = ("rows_before", "staged", "replaced", "inserted", "rows_after")
    return (
        warehouse.load_log(FEED)
        .read()
        .select(*count_columns, "overlap_ids", "unassigned_ids")
    )


def test_daily_stats_drop_empty_group_after_mid_batch_failure(
    spark, warehouse, grid, tmp_path
):
    def run_stream():
        records_df = stream_table(spark, str(tmp_path), "feed_records")
        start_daily_stats_stream(warehouse, records_df, grid).awaitTermination()

    append_parquet(
        tmp_path, "feed_records", [record(1, "moved", mag=5.0), record(2, "withdrawn")]
    )
    run_stream()
    later_update = {"updated_ms": to_epoch_millis(NOON) + 1}
    revisions = [record(3, "moved", lon=IN_EAST), record(4, "withdrawn", mag=0)]
    append_parquet(
        tmp_path, "feed_records", [revision | later_update for revision in revisions]
    )
    with stop_before_writing("region_daily_stats"), pytest.raises(
        StreamingQueryException
    ):
        run_stream()
    run_stream()
    assert_same_rows(
        read_region_daily_stats(warehouse), [(NOON.date(), "East", 1, 2.0, 2.0, 2.0)]
    )

import json
from datetime import datetime, timedelta
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error, xxhash64

from tests.support.builders import SQUARE_REGIONS, event, frame, make_polygon_layer
from tests.support.comparison import assert_same_rows
from tremorlake.extents import Period
from tremorlake.schemas import FEED_EVENTS
from tremorlake.storage.geojson import read_polygons, write_polygons
from tremorlake.storage.scratch import materialize, get_scratch_root
from tremorlake.storage.table import Table
from tremorlake.storage.warehouse import FEED


@pytest.fixture
def rows(spark):
    return lambda **values: frame(spark, "id string, value int", values.items())


def test_failed_write_leaves_table_unchanged(warehouse, rows):
    table = warehouse.table("t")
    table.replace(rows(a=1))
    failing_df = (
        rows(a=2).repartition(2).withColumn("value", raise_error("stop").cast("int"))
    )
    with pytest.raises(PySparkException, match="stop"):
        table.replace(failing_df)
    assert_same_rows(table.read(), [("a", 1)])
    table.replace(rows(b=3))
    assert_same_rows(table.read(), [("b", 3)])
    assert [Path(folder).name[:8] for folder in table.superseded()] == [
        "00000001",
        "00000002",
    ]


def test_upsert_writes_full_snapshot_and_is_idempotent_per_run(spark, warehouse, rows):
    table = warehouse.table("t", key=("id",))
    table.replace(rows(a=1, b=1, c=1))
    table.upsert(rows(a=2, b=2).withColumn("load_action", lit("replaced")), "zulu")
    assert_same_rows(spark.read.parquet(table.current().path), rows(a=2, b=2, c=1))
    table.upsert(rows(b=None, d=3), "alpha")
    table.upsert(rows(b=9), "zulu")
    assert_same_rows(
        spark.read.parquet(table.current().path), rows(a=2, b=None, c=1, d=3)
    )
    assert_same_rows(table.read(before="alpha"), rows(a=2, b=2, c=1))


def test_period_read_prunes_partitions_after_two_upserts(spark, warehouse, capsys):
    start = datetime(1990, 1, 1)
    table = warehouse.events(FEED)
    events = [
        event(str(n), date_time=start + timedelta(days=7 * n)) for n in range(1_600)
    ]
    for run_id, batch in (("first", events[::2]), ("second", events[1::2])):
        table.upsert(frame(spark, "feed_events", batch).repartition(4), run_id)
    files = list(Path(table.own_folders[-1]).rglob("*.parquet"))
    assert all(pq.read_schema(file).names == FEED_EVENTS.names for file in files)
    times_per_file = sorted(
        pq.ParquetFile(file).read()["date_time"].to_pylist() for file in files
    )
    assert all(earlier[-1] < later[0] for earlier, later in pairwise(times_per_file))
    for file in files:
        if file.parent.name != "decade=2000":
            file.write_bytes(b"damaged on purpose, so that opening the file would fail")
    year_df = table.read(period=Period.year(2009))
    assert year_df.count() == sum(e["date_time"].year == 2009 for e in events)
    year_df.explain()
    assert "Join" not in capsys.readouterr().out


def test_cleanup_only_removes_snapshots_from_current_run(spark, warehouse, rows):
    earlier_table = Table(spark, warehouse.path("t"))
    earlier_table.replace(rows(a=0))
    for value in (1, 2, 3):
        warehouse.table("t").replace(rows(a=value))
    warehouse.remove_own_superseded(kept=1)
    assert [Path(folder).name for folder in earlier_table.superseded()] == [
        Path(folder).name for folder in earlier_table.own_folders
    ]
    assert_same_rows(earlier_table.read(), rows(a=3))


def test_first_upsert_persists_seed_rows(spark, tmp_path, rows):
    Table(spark, str(tmp_path), key=("id",), seed=rows(a=1, b=1)).upsert(
        rows(b=2), "first"
    )
    assert_same_rows(Table(spark, str(tmp_path)).read(), rows(a=1, b=2))


def test_append_is_idempotent_per_run(warehouse, rows):
    log = warehouse.log("t")
    for run_id in ("one", "2.0", "one"):
        log.append(rows(a=1), run_id)
    assert_same_rows(log.read(), [("a", 1)] * 2)


def test_missing_table_missing_key_and_invalid_run_id_raise(warehouse, rows):
    with pytest.raises(FileNotFoundError):
        warehouse.table("t").read()
    with pytest.raises(ValueError, match="needs a key"):
        warehouse.table("t").upsert(rows(a=1), "run")
    with pytest.raises(ValueError, match="run id"):
        warehouse.log("t").append(rows(a=1), "../elsewhere")


def test_materialize_writes_to_configured_checkpoint_dir(spark, rows):
    files = materialize(rows(a=1)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def read_json_collections(folder: str) -> list[dict]:
    return [json.loads(file.read_text()) for file in Path(folder).glob("*.json")]


def test_write_polygons_overwrites_with_single_feature_collection(spark, tmp_path):
    layer_df = make_polygon_layer(spark, SQUARE_REGIONS)
    empty_output = read_json_collections(
        write_polygons(layer_df.limit(0), str(tmp_path))
    )
    assert empty_output == [{"type": "FeatureCollection", "features": []}]
    [collection] = read_json_collections(write_polygons(layer_df, str(tmp_path)))
    ring = [
        list(point) for point in SQUARE_REGIONS["East"] + SQUARE_REGIONS["East"][:1]
    ]
    assert collection["features"][0] == {
        "type": "Feature",
        "properties": {"name": "East"},
        "geometry": {"type": "Polygon", "coordinates": [ring]},
    }
    round_trip_df = read_polygons(spark, str(tmp_path), "name string")
    assert_same_rows(round_trip_df.drop("geometry_type"), layer_df)


def test_layer_with_over_a_million_points_is_written_as_single_collection(
    spark, tmp_path
):
    ring_sql = "transform(sequence(1, 400), n -> struct(double(n) AS x, double(id) AS y)) AS ring"
    layer_df = spark.range(3_000, numPartitions=5).selectExpr(
        "string(id) AS name", ring_sql
    )
    [collection] = read_json_collections(write_polygons(layer_df, str(tmp_path)))
    assert len(collection["features"]) == 3_000
    round_trip_df = read_polygons(spark, str(tmp_path), "name string")
    assert_same_rows(
        *(df.select("name", xxhash64("ring")) for df in (round_trip_df, layer_df))
    )

import os

import pytest

from tests.support.builders import SQUARE_REGIONS, make_polygon_layer
from tremorlake.operators.containment import PolygonGrid
from tremorlake.session import build_session
from tremorlake.storage.warehouse import Warehouse

# Speed up the many small test jobs: disable the optimizing JIT compiler, and use vfork to cheaply
# spawn the chmod process that Hadoop runs for every local file.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC"
    " -Djdk.lang.Process.launchMechanism=VFORK"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a zone with daylight saving time to expose any session time zone dependence.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.buffer.pageSize": "2m",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


def _test_data_dir(scale: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data_dir() -> str:
    return _test_data_dir("sf0.1")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def grid(spark) -> PolygonGrid:
    return PolygonGrid.build(make_polygon_layer(spark, SQUARE_REGIONS)).materialized()

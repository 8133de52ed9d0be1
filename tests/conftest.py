import os
from pathlib import Path

import pytest

from orderloom.session import build_session
from tests.support.odd_rows import generate_edge_case_tables
from tests.support.tables import Landing

HAND_MADE = "hand-made"
EMPTY = "empty"


def pytest_addoption(parser):
    help_text = f"tables to compare on: a folder under TEST_DATA_DIR, '{HAND_MADE}[:seed]' or '{EMPTY}'; repeatable"
    parser.addoption("--tables", action="append", help=help_text)


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        datasets = metafunc.config.getoption("--tables", None) or ["sf0.01", HAND_MADE]
        metafunc.parametrize("data_dir", datasets, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.driver.memory": "6g",
        # The suite runs thousands of tiny queries, so the optimising JIT and checksum files only add overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.checkpoint.dir": str(temp_dir / "shared"),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the root directory of the sample tables at all three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return (
        Landing(tmp_path_factory.mktemp("odd")).add(**generate_edge_case_tables()).path
    )


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory) -> str:
    """Return the input directory for the selected dataset: sample, edge-case or empty tables."""
    name, _, seed = request.param.partition(":")
    if name not in (HAND_MADE, EMPTY):
        return str(request.getfixturevalue("sample_root") / name)
    tables = generate_edge_case_tables(int(seed or 0)) if name == HAND_MADE else {}
    return Landing(tmp_path_factory.mktemp("tables")).add(**tables).path


@pytest.fixture
def landing(tmp_path) -> Landing:
    """Return a landing directory of empty tables for the test to populate."""
    return Landing(tmp_path / "landed")


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so that small shuffles keep all their partitions, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

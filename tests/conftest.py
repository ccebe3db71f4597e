"""Shared Spark session and test data fixtures."""

import os

import pytest

from fraudlake.operators.crowding import SKEWED_GROUP_ROWS_KEY
from fraudlake.session import build_session, session_settings
from fraudlake.streaming.runtime import StreamConfig
from tests import hostile_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session with a half-hour UTC offset and DST to expose results that depend on the time zone."""
    session = build_session(
        "fraudlake-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "FATAL",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of sample tables, which have a few thousand rows."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory):
    """Write small tables with hot keys, ties, boundary values and malformed records."""
    return hostile_tables.write(
        tmp_path_factory.mktemp("hostile"), hostile_tables.build()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write tables that are all empty except for ``model_versions``."""
    return hostile_tables.write(
        tmp_path_factory.mktemp("empty"),
        {"model_versions": hostile_tables.MODEL_VERSIONS},
    )


@pytest.fixture(params=["sample", "hostile"])
def data_dir(request):
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def crowded(spark):
    """Lower the skew threshold so that small tables exercise the hot-key plans."""
    with session_settings(spark, {SKEWED_GROUP_ROWS_KEY: "4"}):
        yield


@pytest.fixture(params=["whole", "cut"])
def either_plan(request):
    """Run a test with and without splitting skewed groups."""
    if request.param == "cut":
        request.getfixturevalue("crowded")


@pytest.fixture
def progress(tmp_path):
    """Return a stream config with a fresh checkpoint location."""
    return StreamConfig(str(tmp_path / "checkpoint"))

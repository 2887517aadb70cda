import os
from functools import partial
from pathlib import Path

import pytest

from playledger.operators.skew import ROWS_PER_TASK_SETTING
from playledger.session import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.sessions import (
    LARGE_SCALE_SETTINGS,
    SMALL_DATA_SETTINGS,
    changed_settings,
    make_isolated_session,
)
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a large UTC offset to expose dependencies on the session time zone."""
    session = build_session(
        "local[*]",
        {
            **SMALL_DATA_SETTINGS,
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Small tables full of ties, nulls, dangling references, hot keys and broken pages."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def other_awkward(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=2)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def at_scale(spark):
    """Run the test with the query plans used for large datasets."""
    with changed_settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture
def store_dir(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def given(tmp_path):
    """Provide a function that writes input tables and returns their directory; later calls append."""
    return partial(write_tables, tmp_path / "tables")


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame with a third of its rows on one key, in a session with AQE disabled."""
    settings = {
        **LARGE_SCALE_SETTINGS,
        ROWS_PER_TASK_SETTING: "500",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    df = make_isolated_session(spark, settings).range(30_000)
    return df.selectExpr("id", "IF(id % 3 = 0, -1, id % 1000) AS key")

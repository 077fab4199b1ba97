from __future__ import annotations

import os
from pathlib import Path

import pytest

from ledgerline.session import get_session
from tests.awkward import write_edge_case_extract
from tests.support import SMALL_GROUP_CONFIG, create_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Query planning dominates runtime on tiny tables. These settings share generated code
        # across sessions and skip unused plan descriptions and call-site capture.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = get_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def splitting(spark):
    """Return a session with thresholds low enough to trigger large-group handling on small tables."""
    return create_session(spark, SMALL_GROUP_CONFIG)


@pytest.fixture(params=["spark", "splitting"])
def either(request):
    """Run a test against both the default and the large-group code paths."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_extract(tmp_path_factory.mktemp("awkward"))

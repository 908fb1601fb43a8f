import os
from pathlib import Path

import pytest

from shelfweld.session import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.support import lower_skew_thresholds, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Fail any test that plans an implicit cross join.
            "spark.sql.crossJoin.enabled": "false",
            "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data():
    """Return the directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tiny_limits(monkeypatch):
    lower_skew_thresholds(monkeypatch)


@pytest.fixture(params=["default limits", "tiny limits"])
def either_limits(request):
    if request.param == "tiny limits":
        request.getfixturevalue("tiny_limits")

from __future__ import annotations

import os
from pathlib import Path

import pytest

from ringtrace.runtime.session import build_session
from tests import made_up
from tests.support import tiny_limits


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "20",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[8]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture
def as_if_large(spark):
    """Lower the size thresholds so small inputs exercise the code paths for large, skewed data."""
    with tiny_limits(spark):
        yield

"""Shared fixtures: a local session with a scratch work folder, and the test table folders."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from skysieve.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work = tmp_path_factory.mktemp("work")
    session = build_session("local[4]", "skysieve-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(work),
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return str(data_root / "odd")

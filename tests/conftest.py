from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests import samples
from wearcast.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Plant timestamps are timezone-naive, so results must also hold in a time zone with DST.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), **samples.edge_case_tables()
    )


@pytest.fixture(scope="session")
def bare_data(tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("bare"), **samples.minimal_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("empty"), **samples.empty_tables()
    )


@pytest.fixture(scope="session")
def wearing_data(tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("wearing"), **samples.learnable_tables()
    )


@pytest.fixture(scope="session")
def rearranged_data(tmp_path_factory) -> str:
    """The ``wearing_data`` tables with rows reversed and split round-robin across three files."""
    data_dir = tmp_path_factory.mktemp("rearranged")
    for name, rows in samples.learnable_tables().items():
        for part in range(3):
            samples.append_table_file(data_dir, name, rows[::-1][part::3])
    return str(data_dir)

"""Shared fixtures. TEST_DATA_DIR must point to the directory containing the sample datasets."""

import os
from pathlib import Path

import pytest

from playmart.session import build_session
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local SparkSession in a non-UTC time zone, to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "3g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "20",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples():
    """The directory containing the sample datasets sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    """A small dataset with many nulls, ties, duplicates and edge-case values."""
    return awkward.write_dataset(
        tmp_path_factory.mktemp("awkward"), awkward.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    """A dataset whose tables have no rows."""
    return awkward.write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def sample_data(samples):
    """The medium-sized sample dataset."""
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large_data(samples):
    """The largest sample dataset, with enough rows to evaluate estimates and models."""
    return str(samples / "sf0.1")


@pytest.fixture(params=["sample", "awkward", "empty"])
def data(request):
    """A dataset path, parametrized over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_data")

"""Shared test fixtures: one Spark session and three input directories."""

import os
from functools import cache
from pathlib import Path

import pytest

from shelfcast.models.matrix import TrainingData
from shelfcast.session import build_session
from shelfcast.sources.inputs import Inputs
from tests.odd_chain import write_edge_case_inputs


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_inputs(tmp_path_factory.mktemp("odd-chain"))


@pytest.fixture(params=["odd_dir", "small_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def odd(spark, odd_dir):
    return Inputs(spark, odd_dir)


@pytest.fixture(scope="session")
def feature_dir(tmp_path_factory):
    """Return a function that maps an input directory to its feature directory, shared across tests."""
    return cache(lambda data_dir: str(tmp_path_factory.mktemp("features")))


@pytest.fixture(scope="session")
def odd_training_data(odd, feature_dir):
    return TrainingData.prepare(odd, feature_dir(odd.folder))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_settings = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        spark.conf.set(name, value)

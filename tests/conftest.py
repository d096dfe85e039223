import logging
import os

import pytest
from hypothesis import HealthCheck, Phase, settings

from tallymill.operators import slicing
from tallymill.session import build_session
from tallymill.workspace import scratch_scope
from tests import awkward_data

settings.register_profile(
    "spark",
    deadline=None,
    max_examples=8,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "3g"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(autouse=True)
def scratch_is_released():
    with scratch_scope():
        yield


@pytest.fixture(autouse=True)
def log_level_is_restored():
    """Restore the log level so the CLI's progress logging does not leak into later tests."""
    logger = logging.getLogger("tallymill")
    original_level = logger.level
    yield
    logger.setLevel(original_level)


@pytest.fixture(autouse=True)
def small_slices(monkeypatch):
    """Lower the slicing thresholds so a few dozen rows take the same code path as large tables."""
    monkeypatch.setattr(slicing, "MIN_SLICE_ROWS", 10)
    monkeypatch.setattr(slicing, "SAMPLES_PER_SLICE", 4)


def get_test_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_data.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward_data.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward_data.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["small", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def configure(spark):
    """Override Spark session configuration for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)

import os
import uuid
from pathlib import Path

import pytest

from reelmill.operators.skew import BROADCAST_ROWS_SETTING, HOT_KEY_ROWS_SETTING
from reelmill.runtime import session_settings
from reelmill.session import build_session
from reelmill.sinks.warehouse import Warehouse
from tests.support import write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(scratch_dir / "shared"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={scratch_dir / 'derby.log'}",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_source():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def source(request):
    """Parametrize over the sample and edge-case datasets, forcing the large-input code paths for the latter."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_source")


@pytest.fixture
def is_sample(source, sample_source):
    return source == sample_source


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark):
    """Force large-input code paths: disable broadcasts and partition coalescing, and lower the hot-key threshold."""
    settings = {
        HOT_KEY_ROWS_SETTING: "10",
        BROADCAST_ROWS_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield

import os
from pathlib import Path

import pytest

from hopweave.session import build_session

pytest.register_assert_rewrite("tests.support.checks")


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        help="run every job test on these: folders under TEST_DATA_DIR, or the built-in awkward, barren and empty",
    )


def pytest_generate_tests(metafunc):
    """Parametrize job tests by dataset, defaulting to ``awkward`` (edge cases) plus any named in ``also_on``."""
    if "dataset_name" in metafunc.fixturenames:
        cli_datasets = metafunc.config.getoption("--datasets", None)
        marker_datasets = [
            name
            for marker in metafunc.definition.iter_markers("also_on")
            for name in marker.args
        ]
        metafunc.parametrize(
            "dataset_name",
            cli_datasets.split(",") if cli_datasets else ["awkward", *marker_datasets],
        )


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Test tables are tiny, so fast startup and small allocations matter more than peak throughput.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g",
        "spark.buffer.pageSize": "1m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        # A large UTC offset and daylight saving time expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()

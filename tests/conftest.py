import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from firmbell.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
            "spark.default.parallelism": "3",
            "spark.ui.showConsoleProgress": "false",
            # Use an unusual UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture(scope="module")
def played(request, spark, tmp_path_factory):
    """Run the module's selected scenarios and return their futures, keyed by scenario.

    Each scenario is a function taking a session, a data directory and an output directory. They run concurrently,
    since tables this small leave most cores idle.
    """
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and "played" in item.fixturenames
    ]
    data_dirs = {
        test.callspec.params["scenario"]: tmp_path_factory.mktemp("scenario")
        for test in tests
    }
    with ThreadPoolExecutor(5) as pool:
        return {
            scenario: pool.submit(
                scenario, spark.newSession(), data_dir, str(data_dir / "output")
            )
            for scenario, data_dir in data_dirs.items()
        }

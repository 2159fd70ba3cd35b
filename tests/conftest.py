"""Shared fixtures for the Spark session and the test datasets.

Set ``TEST_TABLES`` to comma-separated subdirectories of ``TEST_DATA_DIR`` to test on other samples.
"""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyfit.session import LOCAL_SETTINGS, build_session
from tests.support import awkward_tables

SAMPLES = os.environ.get("TEST_TABLES", "sf0.001").split(",")
JVM_OPTIONS = "spark.driver.extraJavaOptions"


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        **LOCAL_SETTINGS,
        # Two attempts per task, so that tests can make the first one fail.
        "spark.master": "local[*,2]",
        # On tables this small, the optimizing JIT compiler costs more time than it saves.
        JVM_OPTIONS: f"{LOCAL_SETTINGS[JVM_OPTIONS]} -XX:TieredStopAtLevel=1",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # A half-hour offset and daylight saving expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Australia/Adelaide",
    }
    session = build_session("tallyfit-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=SAMPLES)
def sample_dir(request, samples_root) -> str:
    """Directory of sample tables with enough rows to fit models on."""
    return str(samples_root / request.param)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Directory of tables with a few handwritten rows each, nearly all of them edge cases."""
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory of tables that are all empty except for the static lookup tables."""
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(scope="session", params=[*SAMPLES, "awkward", "empty"])
def any_dir(request, samples_root, awkward_dir, empty_dir) -> str:
    """Data directory parametrized over the sample, edge-case and empty datasets."""
    generated_dirs = {"awkward": awkward_dir, "empty": empty_dir}
    return generated_dirs.get(request.param) or str(samples_root / request.param)

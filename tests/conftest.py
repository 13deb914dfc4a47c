"""Spark session and data directory fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from evenstep.session import configured
from evenstep.sources.files import SHARED_FOLDER_SETTING
from tests.support import TINY_LIMITS
from tests.tables import (
    BEFORE_1970_US,
    RECENT_US,
    generate_edge_case_tables,
    write_folder,
)

# The tests run many tiny jobs, for which the optimising JIT compiler costs more than it saves.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session whose time zone has a half-hour offset and DST; results must not depend on it."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(SHARED_FOLDER_SETTING, str(tmp_path_factory.mktemp("shared")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The root directory of the generated tables at each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(RECENT_US)
    )


@pytest.fixture(scope="session")
def epoch_dir(tmp_path_factory) -> str:
    """Edge-case tables with timestamps on both sides of the Unix epoch."""
    return write_folder(
        tmp_path_factory.mktemp("epoch"),
        **generate_edge_case_tables(BEFORE_1970_US, seed=2)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tiny_limits(spark):
    """Lower the limits so that even small series are split like very large ones."""
    with configured(spark, TINY_LIMITS):
        yield


@pytest.fixture(params=["whole", "divided"])
def any_limits(request, spark):
    """Run a test with the default limits, and with limits low enough to split every series."""
    with configured(spark, TINY_LIMITS if request.param == "divided" else {}):
        yield

"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from matchform.operators.history import LONG_HISTORY_CONFIG_KEY
from tests.tables import make_edge_case_tables, write_tables

# Every Hypothesis example runs Spark jobs, so use a few large examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(base_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        # Results must not depend on the time zone, so test in one with a UTC offset and daylight saving time.
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        # The remaining settings are tuned for many short jobs on tiny tables.
        .config("spark.driver.memory", "2g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.buffer.pageSize", "1m")
        .config("spark.broadcast.blockSize", "128k")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """A small, realistic set of input tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    """A realistic set of input tables with enough matches to evaluate a model."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    """Input tables with nulls, duplicates, ties, extreme values and heavy skew towards one name."""
    return write_tables(tmp_path_factory.mktemp("messy"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Empty input tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def sliced_histories(spark):
    """Lower the long-history threshold so that skewed histories are sliced even in tiny datasets."""
    spark.conf.set(LONG_HISTORY_CONFIG_KEY, "3")
    yield
    spark.conf.unset(LONG_HISTORY_CONFIG_KEY)

"""Shared pytest fixtures."""

import logging
import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from spend_ledger.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import JobLog, LandingZone

# Settings that make Spark plan queries over a few thousand rows as it would over terabytes.
LARGE_DATA_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # The tests run many small jobs that finish before the optimizing JIT compiler would pay off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Neither UTC nor the business time zone, to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large(spark: SparkSession) -> SparkSession:
    """Return a session that plans small tables as if they were large."""
    session = spark.newSession()
    for name, value in LARGE_DATA_SPARK_CONF.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic input tables for a small reseller."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of input tables with many ties, nulls, duplicates and boundary values."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir, seed=1)
    return str(data_dir)


@pytest.fixture
def landing(spark: SparkSession, tmp_path: Path) -> LandingZone:
    """Return a landing zone with an empty input directory and a sibling output directory."""
    return LandingZone(spark, tmp_path)


@pytest.fixture
def job_log(caplog: pytest.LogCaptureFixture) -> JobLog:
    """Capture job logs emitted during the test."""
    caplog.set_level(logging.INFO, logger="spend_ledger")
    return JobLog(caplog)

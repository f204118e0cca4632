"""Shared fixtures: a single Spark session, working directories and stream sources."""

import os
from pathlib import Path

import pytest

from fraudlens import schemas
from fraudlens.jobs import ingest
from fraudlens.jobs.monitoring import MonitoringJob
from fraudlens.operators.notifications import make_dry_run_sender
from fraudlens.operators.sequences import SPLIT_THRESHOLD_KEY
from fraudlens.session import CHECKPOINT_DIR_KEY, build_session, session_settings
from fraudlens.storage.warehouse import Warehouse
from fraudlens.streaming.runs import await_queries
from tests.samples import FileStreamSource, customer

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # The Python workers have to import the library too.
    repo_root = str(Path(__file__).resolve().parents[1])
    os.environ["PYTHONPATH"] = os.pathsep.join(
        filter(None, [repo_root, os.environ.get("PYTHONPATH")])
    )
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # The optimizing JIT compiler is not worth its overhead for thousands of tiny queries.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms3g "
                "-Djdk.lang.Process.launchMechanism=VFORK"
            ),
            # Hadoop spawns a process for every local file it writes, including checksum files.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the exported tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def tiny_slices(spark):
    """Lower the split threshold so that a key with a few dozen rows counts as a hot key."""
    with session_settings(spark, {SPLIT_THRESHOLD_KEY: "40"}):
        yield


@pytest.fixture
def messages(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path / "messages", schemas.MESSAGE_SCHEMA)


@pytest.fixture
def files(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path / "files", schemas.WATCHLIST_FILE_SCHEMA)


@pytest.fixture
def changes(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path / "changes", schemas.CUSTOMER_CHANGE_SCHEMA)


@pytest.fixture
def log(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path / "log", schemas.LOGGED_TRANSACTION_SCHEMA)


@pytest.fixture
def job(warehouse, changes) -> MonitoringJob:
    """Return a monitoring job whose warehouse is seeded with customers C1 and C2."""
    await_queries(
        ingest.publish_customers(warehouse, changes.add(customer("C1"), customer("C2")))
    )
    return MonitoringJob(warehouse, make_dry_run_sender("@"))

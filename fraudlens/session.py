"""Spark session setup, shared scratch storage and concurrent execution of independent steps."""

import re
import tempfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fraudlens.storage.folders import ScratchFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Folders created by `materialize` inside the innermost `intermediate_results` block.
_materialized: ContextVar[list[ScratchFolder]] = ContextVar("materialized")


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a Spark session for the CLI. Cluster settings come from ``spark-submit``."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Each micro-batch rebuilds its queries, so keep plan construction cheap and cache generated code.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    builder = SparkSession.builder.appName("fraudlens")
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return bool(re.fullmatch(r"local(\[.*])?", spark.sparkContext.master))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``defaults`` that are not set in the session config."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply runtime settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate data that is shared by all executors.

    A checkpoint directory (``spark.checkpoint.dir``) is required except in local mode.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="fraudlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_folder(spark: SparkSession, prefix: str) -> ScratchFolder:
    """Return a uniquely named scratch folder under the shared folder."""
    return ScratchFolder(spark, get_shared_folder(spark), prefix)


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write the rows to the shared folder as Parquet and return a DataFrame that reads them back.

    This computes the rows once, truncates lineage and gives the planner accurate size statistics.
    The result survives executor loss.
    """
    spark = rows.sparkSession
    folder = new_scratch_folder(spark, "rows")
    rows.write.parquet(folder.path, partitionBy=partition_by)
    _materialized.get([]).append(folder)
    return spark.read.schema(rows.schema).parquet(folder.path)


def union_materialized(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union materialized DataFrames with the same schema using a single Parquet scan."""
    folders = {file.rpartition("/")[0] for df in dfs for file in df.inputFiles()}
    return (
        dfs[0].sparkSession.read.schema(dfs[0].schema).parquet(*map(unquote, folders))
    )


@contextmanager
def intermediate_results() -> Iterator[None]:
    """Delete the block's ``materialize`` output on exit, so streams do not accumulate scratch data."""
    token = _materialized.set(scratch_folders := [])
    try:
        yield
    finally:
        _materialized.reset(token)
        for folder in scratch_folders:
            folder.remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder; cheaper than ``materialize`` for small results."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across several writes, and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in submission order.

    Every step runs to completion even if another fails; the first failure in that order is then raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]

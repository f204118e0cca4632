"""Helpers for running vectorized code in Spark tasks on size-bounded batches and groups."""

import io
import math
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fraudlens.llm.arrays import bounded_slices
from fraudlens.session import (
    intermediate_results,
    materialize,
    new_scratch_folder,
    session_settings,
    get_shuffle_partitions,
)

Columns = Mapping[str, object]

# Small enough for one slice's working arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 20

# Without this, shuffle files stay on executor disks until garbage collection triggers cleanup.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# With only a row limit, a batch of texts takes tens of megabytes in both the JVM and the Python worker.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * SLICE_BYTES)}

_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable in the Python workers, once per application."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    # If the library was loaded from an archive, it has already been distributed via --py-files.
    if package_dir.is_dir():
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        scratch_dir = new_scratch_folder(spark, "library")
        zip_name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
        scratch_dir.write_bytes(zip_name, zip_buffer.getvalue())
        sc.addPyFile(scratch_dir / zip_name)
    _shipped_app_ids.add(sc.applicationId)


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so it survives executor loss, and clean up its shuffle files."""
    with session_settings(df.sparkSession, SHUFFLE_CLEANUP_CONF | _SMALL_BATCH_CONF):
        return materialize(df)


def run_checkpointed_steps(
    df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the steps in order, checkpointing after each. Only the final checkpoint stays on disk.

    Once a step's output is written, its intermediate results and the previous checkpoint are deleted.
    """
    spark, previous_dir = df.sparkSession, None
    for step in steps:
        checkpoint_dir = new_scratch_folder(spark, "stage")
        with intermediate_results():
            df = step(df)
            with session_settings(spark, SHUFFLE_CLEANUP_CONF | _SMALL_BATCH_CONF):
                df.write.parquet(checkpoint_dir.path)
        if previous_dir is not None:
            previous_dir.remove()
        df = spark.read.schema(df.schema).parquet(checkpoint_dir.path)
        previous_dir = checkpoint_dir
    return df


def choose_num_groups(
    spark: SparkSession, total: int, max_per_group: int, least_per_group: int = 1
) -> int:
    """Return a group count that caps groups at roughly ``max_per_group``, increased if tasks would be idle."""
    return max(
        1,
        math.ceil(total / max_per_group),
        min(get_shuffle_partitions(spark), total // least_per_group),
    )


def _resolve_arrow_schema(df: DataFrame, schema: str) -> pa.Schema:
    ship_library(df.sparkSession)
    return to_arrow_schema(StructType.fromDDL(schema))


def map_batches(
    df: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_col: str | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``work`` to each Arrow batch, optionally slicing it first by the byte size of ``slice_col``."""
    arrow_schema = _resolve_arrow_schema(df, schema)

    def split_batch(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        if slice_col is None:
            return [batch]
        sizes = pc.binary_length(batch[slice_col]).to_numpy()
        return [batch[row_slice] for row_slice in bounded_slices(sizes, slice_bytes)]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(batch):
                yield pa.RecordBatch.from_pydict(work(chunk), arrow_schema)

    return df.mapInArrow(process_batches, schema)


def map_partitions(
    df: DataFrame, work: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``work`` to each partition as a single Arrow table. The caller must bound partition size."""
    arrow_schema = _resolve_arrow_schema(df, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if buffered_batches := list(batches):
            yield pa.RecordBatch.from_pydict(
                work(pa.Table.from_batches(buffered_batches)), arrow_schema
            )

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, keys: list[str], work: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``keys`` and apply ``work`` to each group. The caller must choose keys that bound group size."""
    arrow_schema = _resolve_arrow_schema(df, schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.Table.from_pydict(work(group), arrow_schema), schema
    )


def join_groups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    work: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``key`` and apply ``work`` to each pair of groups. Group size must be bounded."""
    arrow_schema = _resolve_arrow_schema(left, schema)
    cogrouped = left.groupBy(key).cogroup(right.groupBy(key))
    return cogrouped.applyInArrow(
        lambda lhs, rhs: pa.Table.from_pydict(work(lhs, rhs), arrow_schema), schema
    )

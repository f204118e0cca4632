"""Helpers to start streaming queries against a warehouse, await them and record state metrics."""

import math
import queue
import threading
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack
from contextvars import ContextVar
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import (
    DataStreamWriter,
    StreamingQuery,
    StreamingQueryListener,
)
from pyspark.sql.streaming.listener import StreamingQueryProgress

from fraudlens.schemas import quoted
from fraudlens.session import (
    intermediate_results,
    is_local,
    session_settings,
    get_shuffle_partitions,
    get_unset_defaults,
)
from fraudlens.storage.kinds import LogTable, SinkTable
from fraudlens.storage.tables import STREAM_STATE
from fraudlens.storage.warehouse import Warehouse

Trigger = Mapping[str, object]
Settings = Mapping[str, str]
BatchHandler = Callable[[DataFrame, int], None]

# Process all available input, then stop.
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}
# Keep running, and start each micro-batch as soon as there is input.
PROCESSING_TIME_TRIGGER: Trigger = {"processingTime": "0 seconds"}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STREAMING_CONF_PREFIX = "spark.sql.streaming"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_TRACK_ROW_COUNT_KEY = (
    f"{_STREAMING_CONF_PREFIX}.stateStore.rocksdb.trackTotalNumberOfRows"
)
_CHANGELOG_CHECKPOINTING_KEY = (
    f"{_STREAMING_CONF_PREFIX}.stateStore.rocksdb.changelogCheckpointing.enabled"
)
_JOIN_STATE_FORMAT_KEY = f"{_STREAMING_CONF_PREFIX}.join.stateFormatVersion"
_STATE_STORE_PROVIDER_KEY = f"{_STREAMING_CONF_PREFIX}.stateStore.providerClass"
_ROCKSDB_PROVIDER = f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider"

# Settings for joins with the availableNow trigger, where every run reloads a large state.
AVAILABLE_NOW_JOIN_SETTINGS: Settings = {
    # With changelogs instead of snapshots, each run would start by replaying rows from earlier runs.
    _CHANGELOG_CHECKPOINTING_KEY: "false",
    # Keep only running tasks' state stores loaded, so memory scales with cores rather than state size.
    f"{_STREAMING_CONF_PREFIX}.stateStore.unloadOnCommit": "true",
    # One state store per partition to load and commit, not four. Existing checkpoints keep their format.
    _JOIN_STATE_FORMAT_KEY: "3",
    # Tracking the state row count costs a lookup per write, so only runs that record metrics enable it.
    _TRACK_ROW_COUNT_KEY: "false",
}

# Whether the query is being started by `run_with_state_metrics`.
_state_metrics_enabled: ContextVar[bool] = ContextVar("recorded", default=False)

# A query copies the session's settings on startup, so only one may be starting at a time.
_start_lock = threading.Lock()


def _resolve_stream_settings(
    warehouse: Warehouse, settings: Settings | None = None
) -> dict[str, str]:
    """Merge ``settings`` with defaults for large state and short runs, omitting keys set on the session."""
    defaults = {
        _STATE_STORE_PROVIDER_KEY: _ROCKSDB_PROVIDER,
        _CHANGELOG_CHECKPOINTING_KEY: "true",
        # Otherwise each state store preallocates megabytes of disk, regardless of its size.
        f"{_STREAMING_CONF_PREFIX}.stateStore.rocksdb.allowFAllocate": "false",
        # With artifact isolation, every run recompiles all its code and restarts its Python workers.
        "spark.sql.artifact.isolation.enabled": "false",
        # Parquet has no statistics for the default timestamp type, so time filters could not skip data.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        **(settings or {}),
    }
    if is_local(warehouse.spark):
        defaults[_SHUFFLE_PARTITIONS_KEY] = str(
            warehouse.spark.sparkContext.defaultParallelism
        )
    if warehouse.root.is_mounted:
        # Renames are already atomic on a mounted file system; the default manager spawns processes for them.
        manager_class = (
            f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
        )
        defaults[f"{_STREAMING_CONF_PREFIX}.checkpointFileManagerClass"] = manager_class
        # Listing a thousand directories there is also faster than launching a parallel listing job.
        defaults["spark.sql.sources.parallelPartitionDiscovery.threshold"] = "1024"
    if (
        warehouse.spark.conf.get(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
        != _ROCKSDB_PROVIDER
    ):
        # Other providers cannot keep all of a join's state in one store.
        defaults.pop(_JOIN_STATE_FORMAT_KEY, None)
    local_fs_impl = warehouse.spark._jsc.hadoopConfiguration().get("fs.file.impl", "")
    if defaults[_CHANGELOG_CHECKPOINTING_KEY] == "false" and local_fs_impl.endswith(
        ".RawLocalFileSystem"
    ):
        # Hadoop can only upload state store files from the standard LocalFileSystem.
        defaults |= {
            "fs.file.impl": "org.apache.hadoop.fs.LocalFileSystem",
            "fs.file.impl.disable.cache": "true",
        }
    if _state_metrics_enabled.get():
        defaults[_TRACK_ROW_COUNT_KEY] = "true"
    return get_unset_defaults(warehouse.spark, defaults)


def get_state_partition_count(warehouse: Warehouse) -> int:
    """Return the number of state partitions a new streaming query would use."""
    with _start_lock:
        return int(
            _resolve_stream_settings(warehouse).get(_SHUFFLE_PARTITIONS_KEY)
            or get_shuffle_partitions(warehouse.spark)
        )


def _start_query(
    warehouse: Warehouse,
    stream_name: str,
    stream_df: DataFrame,
    trigger: Trigger,
    start_sink: Callable[[DataStreamWriter], StreamingQuery],
    settings: Settings | None,
) -> StreamingQuery:
    writer = stream_df.writeStream.queryName(
        f"{warehouse.database}.{stream_name}"
    ).trigger(**trigger)
    with _start_lock, session_settings(
        stream_df.sparkSession, _resolve_stream_settings(warehouse, settings)
    ):
        return start_sink(
            writer.option("checkpointLocation", warehouse.checkpoint_of(stream_name))
        )


def start_file_sink(
    warehouse: Warehouse,
    table: SinkTable,
    stream_df: DataFrame,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    settings: Settings | None = None,
) -> StreamingQuery:
    """Start appending a stream to a table exactly once, through Spark's file sink."""
    table_name = warehouse.name_of(table)
    output_df = stream_df.selectExpr(*map(quoted, table.columns))
    return _start_query(
        warehouse,
        table.name,
        output_df,
        trigger,
        lambda writer: writer.toTable(table_name, format="parquet"),
        settings,
    )


def start_foreach_batch(
    warehouse: Warehouse,
    stream_name: str,
    stream_df: DataFrame,
    handler: BatchHandler,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    settings: Settings | None = None,
) -> StreamingQuery:
    """Start calling ``handler`` for each micro-batch, resuming from the checkpoint of ``stream_name``.

    After a failure, the last micro-batch is replayed with the same ID and rows.
    """

    def process_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        # Streaming disables adaptive query execution (AQE), but the handler's batch queries need it.
        aqe_context = session_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        )
        with aqe_context, intermediate_results():
            handler(batch_df, batch_id)

    return _start_query(
        warehouse,
        stream_name,
        stream_df,
        trigger,
        lambda writer: writer.foreachBatch(process_with_aqe).start(),
        settings,
    )


def start_append_stream(
    warehouse: Warehouse,
    table: LogTable,
    stream_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    settings: Settings | None = None,
) -> StreamingQuery:
    """Start appending a stream to a table exactly once, passing each batch through ``transform``."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if warehouse.has_batch(table, batch_id):
            # The batch may be fully written already, but a stateful query must execute it to rebuild state.
            batch_df.write.format("noop").mode("overwrite").save()
        warehouse.append(table, transform(batch_df), batch_id)

    return start_foreach_batch(
        warehouse, table.name, stream_df, append_batch, trigger, settings
    )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate, then raise if any of them failed."""
    if queries:
        try:
            queries[0].awaitTermination()
        finally:
            await_queries(*queries[1:])


def run_for(duration: timedelta | None, *queries: StreamingQuery) -> None:
    """Wait on long-running queries until ``duration`` elapses or one fails or ends, then stop them all."""
    deadline = time.monotonic() + (
        math.inf if duration is None else duration.total_seconds()
    )
    try:
        while time.monotonic() < deadline and not any(
            query.awaitTermination(0.5) for query in queries
        ):
            pass
    finally:
        for query in queries:
            query.stop()


class _ProgressListener(StreamingQueryListener):
    """Forwards query progress events from Spark's listener thread to a consumer thread."""

    # Spark drops events when listeners fall far behind, so the termination event may never arrive.
    _PATIENCE_SECONDS = 30

    def __init__(self) -> None:
        self._events: queue.SimpleQueue = queue.SimpleQueue()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self._events.put((str(event.progress.runId), event.progress))

    def onQueryTerminated(self, event) -> None:
        self._events.put((str(event.runId), None))

    def batches_of(self, query: StreamingQuery) -> Iterator[StreamingQueryProgress]:
        """Yield the progress of each completed micro-batch until the query ends or fails."""
        run_id = query.runId
        while True:
            was_active = query.isActive
            try:
                event_run_id, progress = self._events.get(
                    timeout=self._PATIENCE_SECONDS
                )
            except queue.Empty:
                event_run_id, progress = None if was_active else run_id, None
            if event_run_id == run_id and progress is None:
                return
            if event_run_id == run_id and "addBatch" in progress.durationMs:
                yield progress


def run_with_state_metrics(
    warehouse: Warehouse, start_query: Callable[[], StreamingQuery]
) -> None:
    """Run a stateful query to completion, recording state size and dropped late rows per micro-batch."""
    query_manager = warehouse.spark.streams
    listener = _ProgressListener()
    query_manager.addListener(listener)
    with ExitStack() as cleanup:
        cleanup.callback(query_manager.removeListener, listener)
        cleanup.callback(_state_metrics_enabled.reset, _state_metrics_enabled.set(True))
        query = start_query()
        cleanup.callback(query.stop)
        stream_name = query.name.removeprefix(f"{warehouse.database}.")
        for progress in listener.batches_of(query):
            state_row_count = sum(
                operator.numRowsTotal for operator in progress.stateOperators
            )
            dropped_row_count = sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
            metrics = (
                stream_name,
                progress.eventTime.get("watermark"),
                progress.batchId,
                state_row_count,
                dropped_row_count,
            )
            warehouse.append(
                STREAM_STATE,
                warehouse.rows_for(STREAM_STATE, [metrics]),
                progress.batchId,
                stream_name,
            )
        await_queries(query)

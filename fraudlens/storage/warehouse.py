"""Manage Parquet tables, streaming checkpoints and models under one root directory.

Each table is a plain, partitioned Parquet directory that any reader can open. Its files are never
modified or deleted. To overwrite or expire rows, Spark writes the next *version* to a new directory,
and the table is pointed at it once its ``_SUCCESS`` marker exists.
"""

import re
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fraudlens.operators.joins import Keys
from fraudlens.schemas import to_ddl, quoted
from fraudlens.session import new_scratch_folder, run_concurrently
from fraudlens.storage.catalog import Database
from fraudlens.storage.folders import Folder, generate_hidden_name
from fraudlens.storage.kinds import (
    BATCH_ID,
    DATA_DATE,
    KeyedTable,
    LogTable,
    SinkTable,
    StateTable,
    Table,
)

_FIRST_VERSION = "v00000000"
# Marks a version that contains only some partitions; the rest remain in earlier versions.
_PARTIAL_SUFFIX = "-partial"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class _CatalogEntry(NamedTuple):
    """The versions, columns and batches of a table that are registered in the catalog."""

    versions: list[str]
    columns: set[str]
    batches: set[str]


class Warehouse:
    """The tables of one deployment, registered in the catalog as ``database.table``.

    Tables are created on first use, and a session without a metastore rediscovers them under
    the same ``root``. Each stream and each overwrite must run in only one process at a time.
    """

    def __init__(
        self, spark: SparkSession, root: str, database: str = "fraudlens"
    ) -> None:
        if re.search(r"[*?\[\]{}\\]", root):
            raise ValueError(f"Spark would take this root for a pattern: {root}")
        self.spark = spark
        self.root = Folder(spark, root)
        self.database = database
        self._catalog = Database(spark, database, self.root.path)
        self._registered: dict[str, _CatalogEntry] = {}
        self._catalog_lock = threading.Lock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared directory for a one-off run."""
        return cls(
            spark,
            new_scratch_folder(spark, "warehouse").path,
            f"fraudlens_{uuid.uuid4().hex}",
        )

    def checkpoint_of(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, which must be kept with the stream's output tables."""
        return self.root / f"checkpoints/{stream_name}"

    def has_stream(self, stream_name: str) -> bool:
        """Return whether the named stream has ever been started in this warehouse."""
        return self.root.exists(f"checkpoints/{stream_name}")

    def add_model(self, name: str, save_fn: Callable[[str], None]) -> None:
        """Write a model to a staging directory with ``save_fn``, then publish it as the latest version."""
        staging_path = f"models/{name}/{generate_hidden_name()}"
        save_fn(self.root / staging_path)
        self.root.rename(
            staging_path, f"models/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        )

    def newest_model(self, name: str) -> str:
        """Return the path of the model's latest version."""
        if versions := self.root.find(f"models/{name}/[0-9]*"):
            return self.root / max(versions)
        raise LookupError(f"no {name} model has been stored in this warehouse")

    def location(self, table: Table) -> str:
        """Return the path of the table's current version, relative to the root."""
        return self._versions(table.folder)[-1]

    def is_written(self, table: Table) -> bool:
        """Return whether the table has been written to, even if the result was empty."""
        return bool(self.root.find(f"{self.location(table)}/*"))

    def batch_ids(self, table: LogTable) -> list[int]:
        """Return the table's batch IDs in ascending order."""
        return sorted(
            set(map(_parse_batch_id, self._batches(table, self.location(table))))
        )

    def retired_folders(self) -> list[str]:
        """List obsolete version and state directories, which are safe to delete while no job is running."""
        obsolete_paths = []
        for table_path in self.root.find("tables/*"):
            base_version = self._versions(table_path)[0]
            obsolete_paths += [
                version
                for version in self.root.find(f"{table_path}/v*")
                if version < base_version
            ]
        for state_path in self.root.find("state/*/v*"):
            obsolete_paths += sorted(
                self.root.find(f"{state_path}/*=*"), key=_parse_batch_id
            )[: -StateTable.KEPT]
        return sorted(self.root / path for path in obsolete_paths)

    def name_of(self, table: Table) -> str:
        """Register any new files in the catalog and return the qualified name of the stored table."""
        versions = self._versions(table.folder)
        name = self._register(
            table,
            versions,
            self._batches(table, versions[-1]) if isinstance(table, LogTable) else [],
        )
        if isinstance(table, SinkTable):
            self.spark.catalog.refreshTable(name)
        return name

    def scan(self, table: Table) -> DataFrame:
        """Read all currently stored rows, including the partition columns."""
        df = self.spark.table(self.name_of(table))
        # Any partition filter, even this no-op, makes Spark estimate the table size so it can broadcast it.
        return (
            df.where(f"{BATCH_ID} IS NOT NULL") if isinstance(table, LogTable) else df
        )

    def read(self, table: Table, predicate: Column | None = None) -> DataFrame:
        """Read a snapshot of the declared columns. ``predicate`` may use a log table's partition columns."""
        df = self.scan(table)
        if isinstance(table, KeyedTable) and len(self.batch_ids(table)) > 1:
            df = self.spark.sql(table.newest("{stored}"), stored=df)
        return (df if predicate is None else df.where(predicate)).selectExpr(
            *map(quoted, table.columns)
        )

    def read_keys(self, table: KeyedTable, keys: Keys, before: int) -> DataFrame:
        """Read the latest rows for ``keys`` prior to batch ``before``, without shuffling other keys' rows."""
        prior_df = self.scan(table).where(col(BATCH_ID) < before)
        return self.spark.sql(table.newest("{stored}"), stored=keys.select(prior_df))

    def read_batches(self, table: LogTable, batch_ids: Iterable[int]) -> DataFrame:
        """Read the requested batches that exist, including partition columns, without listing other batches."""
        location = self.location(table)
        id_pattern = ",".join(map(str, batch_ids))
        paths = [
            self.root / batch_path
            for batch_path in self.root.find(f"{location}/{BATCH_ID}={{{id_pattern}}}")
        ]
        reader = self.spark.read.schema(to_ddl(table.stored_columns))
        return (
            reader.option("basePath", self.root / location) if paths else reader
        ).parquet(*paths)

    def read_new(
        self, table: LogTable | SinkTable, *partition_columns: str
    ) -> DataFrame:
        """Return a streaming DataFrame of the rows that streams append to the table."""
        df = self.spark.readStream.table(self.name_of(table))
        appended_df = (
            df.where(f"{BATCH_ID} >= 0") if isinstance(table, LogTable) else df
        )
        return appended_df.selectExpr(*map(quoted, table.columns), *partition_columns)

    def rows_for(self, table: Table, values: Sequence[Sequence[object]]) -> DataFrame:
        """Create a DataFrame with the table's schema from a few local rows, such as model parameters."""
        schema = StructType.fromDDL(to_ddl(table.columns))
        records = [dict(zip(table.columns, row, strict=True)) for row in values]
        arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        return self.spark.createDataFrame(arrow_table, schema).coalesce(1)

    def has_batch(
        self, table: LogTable, batch_id: int, writer: str | None = None
    ) -> bool:
        """Return whether a micro-batch was already written, e.g. by a run that stopped before committing."""
        return bool(
            self.root.find(
                f"{table.folder}/v*/{_batch_partition_path(table, batch_id, writer)}"
            )
        )

    def append(
        self, table: LogTable, df: DataFrame, batch_id: int, writer: str | None = None
    ) -> None:
        """Append a micro-batch idempotently. If it was already written, ``df`` is not evaluated.

        ``writer`` is the value of the table's ``written_by`` column, if it has one.
        """
        if not self.has_batch(table, batch_id, writer):
            self._add_batch(table, df, _batch_partition_path(table, batch_id, writer))

    def append_all(
        self,
        outputs: Mapping[LogTable, DataFrame],
        batch_id: int,
        writer: str | None = None,
    ) -> None:
        """Append a micro-batch to several tables concurrently."""
        writes = [
            partial(self.append, table, df, batch_id, writer)
            for table, df in outputs.items()
        ]
        run_concurrently(self.spark, *writes)

    def insert(self, table: LogTable, df: DataFrame) -> None:
        """Insert rows from outside a stream under a negative batch ID, leaving existing rows unchanged."""
        self._add_batch(
            table,
            df,
            _batch_partition_path(table, min([0, *self.batch_ids(table)]) - 1),
        )

    def replace(
        self, table: Table, df: DataFrame, preserved_df: DataFrame | None = None
    ) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself.

        Streams reading a log table do not receive these rows, so they should catch up first.
        ``preserved_df`` holds whole batches from ``scan`` to copy unchanged in the same commit.
        """
        output_df = table.arrange(df).withColumn(BATCH_ID, lit(-1))
        self._add_version(
            table,
            output_df if preserved_df is None else output_df.unionByName(preserved_df),
            "",
        )

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        self._add_version(table, table.arrange(df), _PARTIAL_SUFFIX)

    def expire(
        self, table: LogTable, cutoff: datetime, followed_to: int | None = None
    ) -> None:
        """Compact a date-partitioned log table into a new version, dropping rows older than ``cutoff``.

        Batches after ``followed_to``, by default those appended during this call, have yet to be
        consumed downstream. They are copied unchanged and left for the next retention run.
        """
        latest_batch_id = max(self.batch_ids(table), default=-1)
        if followed_to is None:
            followed_to = latest_batch_id
        location = self.location(table)
        stored_df = self.scan(table)
        consumed_df = stored_df.where(col(BATCH_ID) <= followed_to)
        is_expired = (col(DATA_DATE) <= cutoff.astimezone(UTC).date()) & (
            col(table.dated_by) < lit(cutoff)
        )
        if consumed_df.where(is_expired).isEmpty():
            return
        pending_df = stored_df.where(
            col(BATCH_ID).between(followed_to + 1, latest_batch_id)
        )
        self.replace(table, consumed_df.where(~is_expired.eqNullSafe(True)), pending_df)
        for batch_path in sorted(self._batches(table, location), key=_parse_batch_id):
            if _parse_batch_id(batch_path) > followed_to:
                batch_df = self.spark.read.schema(to_ddl(table.columns)).parquet(
                    self.root / batch_path
                )
                self._add_batch(
                    table, batch_df, batch_path.removeprefix(f"{location}/")
                )

    def _write(
        self,
        table: Table,
        arranged_df: DataFrame,
        folder: str,
        in_path: Iterable[str] = (),
    ) -> None:
        columns = {
            name: data_type
            for name, data_type in table.stored_columns.items()
            if name not in in_path
        }
        casts = [
            f"CAST({quoted(name)} AS {data_type}) AS {quoted(name)}"
            for name, data_type in columns.items()
        ]
        partitions = [name for name in table.partitions if name in columns]
        arranged_df.selectExpr(casts).write.options(
            **_SUCCESS_MARKER_OPTIONS
        ).partitionBy(*partitions).parquet(self.root / folder)

    def _add_batch(self, table: LogTable, df: DataFrame, batch_path: str) -> None:
        # Retries only if retention concurrently moved the table to a new version.
        while not self.root.exists(
            target_path := f"{self.location(table)}/{batch_path}"
        ):
            # Stage in a hidden directory, since an overwrite would have to delete a failed attempt's files.
            staging_path = f"{table.folder}/{generate_hidden_name()}"
            self._write(
                table, table.arrange(df), staging_path, in_path=table.batch_columns
            )
            if not self.root.exists(target_path):
                self.root.rename(staging_path, target_path)
        if not isinstance(table, StateTable):
            self._register(
                table, [target_path.removesuffix(f"/{batch_path}")], [target_path]
            )

    def _add_version(self, table: Table, arranged_df: DataFrame, suffix: str) -> None:
        latest_version = max(
            self.root.find(f"{table.folder}/v*"), default=_FIRST_VERSION
        )
        version_number = (
            int(latest_version.removesuffix(_PARTIAL_SUFFIX).rpartition("v")[2]) + 1
        )
        self._write(table, arranged_df, f"{table.folder}/v{version_number:08}{suffix}")
        self.name_of(table)

    def _versions(self, folder: str) -> list[str]:
        """Return the latest committed full version, followed by any later partial versions."""
        versions = [f"{folder}/{_FIRST_VERSION}"]
        for marker in sorted(self.root.find(f"{folder}/v*/_SUCCESS")):
            version = marker.removesuffix("/_SUCCESS")
            versions = (
                [*versions, version] if version.endswith(_PARTIAL_SUFFIX) else [version]
            )
        return versions

    def _batches(self, table: LogTable, version: str) -> list[str]:
        return self.root.find(version + "/*=*" * len(table.batch_columns))

    def _register(
        self, table: Table, versions: list[str], batch_paths: list[str]
    ) -> str:
        """Register any new versions and batches in the catalog and return the qualified table name."""
        with self._catalog_lock:
            entry = self._registered.get(table.name)
            if (
                entry is None
                or entry.versions != versions
                or not entry.columns.issuperset(table.columns)
            ):
                self.root.create(versions[-1])
                self._catalog.define(table, self.root / versions[-1])
                entry, new_paths = _CatalogEntry(
                    versions, set(table.columns), set()
                ), self._partitions(table, versions)
            else:
                new_paths = set(batch_paths) - entry.batches
                if DATA_DATE in table.partitions:
                    new_paths = [
                        path
                        for batch_path in new_paths
                        for path in self.root.find(f"{batch_path}/*=*")
                    ]
            self._catalog.add_partitions(
                table, [self.root / path for path in new_paths]
            )
            entry.batches.update(batch_paths)
            self._registered[table.name] = entry
        return self._catalog.qualified(table.stored_name)

    def _partitions(self, table: Table, versions: list[str]) -> list[str]:
        """Return the path of each partition in the latest version that contains it."""
        if not table.partitions:
            return []
        version_pattern = ",".join(version.rpartition("/")[2] for version in versions)
        paths = sorted(
            self.root.find(
                f"{table.folder}/{{{version_pattern}}}" + "/*=*" * len(table.partitions)
            )
        )
        return list(
            {
                tuple(path.split("/")[-len(table.partitions) :]): path for path in paths
            }.values()
        )


def _parse_batch_id(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _batch_partition_path(
    table: LogTable, batch_id: int, writer: str | None = None
) -> str:
    if not table.written_by:
        return f"{BATCH_ID}={batch_id}"
    if not re.fullmatch(r"[\w-]+", writer or "", re.ASCII):
        raise ValueError(
            f"{table.name} needs a plain name for {table.written_by}, not {writer!r}"
        )
    return f"{table.written_by}={writer}/{BATCH_ID}={batch_id}"

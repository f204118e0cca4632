"""Warehouse table types and their storage layouts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from fraudlens.functions.times import utc_day
from fraudlens.schemas import Columns, select_columns

BATCH_ID = "batch_id"
DATA_DATE = "data_date"


@dataclass(frozen=True, eq=False)
class Table:
    """A table that is overwritten in full or by partition, such as a report."""

    name: str
    comment: str
    columns: Columns
    partition_by: str | None = None
    cluster_by: str | None = None

    @property
    def stored_name(self) -> str:
        """The name of the physical table in the catalog."""
        return self.name

    @property
    def folder(self) -> str:
        """The table's path relative to the warehouse root."""
        return f"tables/{self.name}"

    @property
    def partitions(self) -> Columns:
        """The partition columns, outermost first."""
        return (
            select_columns(self.columns, self.partition_by) if self.partition_by else {}
        )

    @property
    def stored_columns(self) -> Columns:
        """The data columns, followed by the partition columns."""
        partitions = self.partitions
        return {
            **{
                name: data_type
                for name, data_type in self.columns.items()
                if name not in partitions
            },
            **partitions,
        }

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition and sort the rows to reduce the output file count and enable data skipping."""
        if self.partition_by:
            # Reports have many small partitions, so file creation dominates the write cost.
            parallelism = df.sparkSession.sparkContext.defaultParallelism
            df = df.repartition(parallelism, xxhash64(self.partition_by))
        if self.cluster_by:
            df = df.sortWithinPartitions(
                *[c for c in self.partitions if c in df.columns], self.cluster_by
            )
        return df


@dataclass(frozen=True, eq=False)
class SinkTable(Table):
    """A table written exclusively by one streaming query through Spark's file sink."""


@dataclass(frozen=True, eq=False)
class LogTable(Table):
    """An append-only table that is partitioned by micro-batch and can be read as a stream.

    Maintenance writes use a negative ``batch_id``: snapshots include these rows, but streams skip
    them because they are not new data. When several streams append, the ``written_by`` column
    identifies each batch's writer. Setting ``dated_by`` also partitions by that column's UTC date.
    """

    written_by: str | None = None
    dated_by: str | None = None

    @property
    def batch_columns(self) -> Columns:
        """The partition columns that identify a micro-batch."""
        return {
            **(
                select_columns(self.columns, self.written_by) if self.written_by else {}
            ),
            BATCH_ID: "bigint",
        }

    @property
    def partitions(self) -> Columns:
        return {**self.batch_columns, **({DATA_DATE: "date"} if self.dated_by else {})}

    def arrange(self, df: DataFrame) -> DataFrame:
        if self.dated_by:
            df = df.withColumn(DATA_DATE, utc_day(self.dated_by)).hint(
                "rebalance", DATA_DATE
            )
        return super().arrange(df)


@dataclass(frozen=True, eq=False)
class StateTable(LogTable):
    """A table of streaming state. It is not in the catalog, and only its last ``KEPT`` batches are read."""

    KEPT = 32

    @property
    def folder(self) -> str:
        return f"state/{self.name}"


@dataclass(frozen=True, eq=False)
class KeyedTable(LogTable):
    """A merge-on-read table whose upsert cost scales with the number of changed keys.

    An upsert appends all rows for the changed keys. A view exposes the rows from each key's latest batch.
    """

    key: str = ""

    @property
    def stored_name(self) -> str:
        return f"{self.name}_changes"

    def newest(self, relation: str) -> str:
        """Build a SQL query that selects the rows from each key's latest batch in ``relation``."""
        latest_batch_sql = f"SELECT {self.key}, max({BATCH_ID}) AS {BATCH_ID} FROM {relation} GROUP BY {self.key}"
        return f"SELECT {', '.join(self.columns)} FROM {relation} SEMI JOIN ({latest_batch_sql}) USING ({self.key}, {BATCH_ID})"

    def arrange(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", self.key).sortWithinPartitions(self.key)

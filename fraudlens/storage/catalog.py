"""Register a warehouse's tables in the Spark catalog as external Parquet tables."""

import re
from collections.abc import Iterable

from pyspark.sql import SparkSession

from fraudlens.schemas import to_ddl
from fraudlens.storage.kinds import KeyedTable, Table

# Spark's placeholder for a null value in a partition path.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _build_partition_spec(table: Table, path: str) -> str:
    segments = (
        segment.split("=") for segment in path.split("/")[-len(table.partitions) :]
    )
    assignments = [
        f"{name} = {'null' if value == _NULL_PARTITION else _quote_sql_string(value)}"
        for name, value in segments
    ]
    return f"PARTITION ({', '.join(assignments)})"


class Database:
    """The catalog database for the warehouse under ``root``. All operations are metadata-only."""

    def __init__(self, spark: SparkSession, name: str, root: str) -> None:
        if not re.fullmatch(r"\w+", name, re.ASCII):
            raise ValueError(f"not a database name: {name!r}")
        self._spark, self._name = spark, name
        comment = f"Card monitoring tables under {root}"
        location = f"{root}/catalog"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{name}` COMMENT {_quote_sql_string(comment)} LOCATION {_quote_sql_string(location)}"
        )
        if spark.catalog.getDatabase(name).description != comment:
            raise ValueError(
                f"database {name} exists already and does not belong to {root}"
            )

    def qualified(self, name: str) -> str:
        return f"`{self._name}`.`{name}`"

    def define(self, table: Table, location: str) -> None:
        """Create or replace the external table at ``location``, without registering its partitions.

        Does nothing if the table already exists at that location with all expected columns.
        """
        name = self.qualified(table.stored_name)
        comment_clause = f"COMMENT {_quote_sql_string(table.comment)}"
        if self._spark.catalog.tableExists(name):
            current_location = (
                self._spark.sql(f"SHOW TBLPROPERTIES {name} ('folder')").first().value
            )
            if current_location == location and table.columns.keys() <= set(
                self._spark.table(name).columns
            ):
                return
            self._spark.sql(f"DROP TABLE {name}")
        partition_clause = (
            f"PARTITIONED BY ({', '.join(table.partitions)})"
            if table.partitions
            else ""
        )
        self._spark.sql(
            f"CREATE TABLE {name} ({to_ddl(table.stored_columns)}) USING parquet {partition_clause} "
            f"LOCATION {_quote_sql_string(location)} {comment_clause} TBLPROPERTIES (folder = {_quote_sql_string(location)})"
        )
        if isinstance(table, KeyedTable):
            self._spark.sql(
                f"CREATE OR REPLACE VIEW {self.qualified(table.name)} {comment_clause} AS {table.newest(name)}"
            )

    def add_partitions(self, table: Table, paths: Iterable[str]) -> None:
        """Register partitions, parsing their values from the Hive-style paths."""
        if partition_specs := [
            f"{_build_partition_spec(table, path)} LOCATION {_quote_sql_string(path)}"
            for path in paths
        ]:
            self._spark.sql(
                f"ALTER TABLE {self.qualified(table.stored_name)} ADD IF NOT EXISTS {' '.join(partition_specs)}"
            )

"""Versioned transaction message schemas and their corresponding silver table definitions."""

import re
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType

from fraudlens.operators import conform
from fraudlens.schemas import TRANSACTION_SCHEMA, Columns
from fraudlens.storage import tables
from fraudlens.storage.kinds import LogTable
from fraudlens.storage.warehouse import Warehouse

FIRST_VERSION = "first_schema_version"

# Columns attached to parsed messages. New fields must not reuse these names.
_RESERVED_COLUMNS = {
    *tables.SILVER_TRANSACTIONS.stored_columns,
    *tables.REJECTED_MESSAGES.columns,
    FIRST_VERSION,
    "bronze_batch",
    "repaired_batch",
    "repairs",
    "original_value",
}


@dataclass(frozen=True)
class TransactionSchema:
    """A version of the transaction message schema. Version 1 is the built-in schema."""

    version: int = 1
    fields: Columns = field(default_factory=lambda: TRANSACTION_SCHEMA)

    @classmethod
    def newest(cls, warehouse: Warehouse) -> "TransactionSchema":
        """Load the latest schema version, which the warehouse uses for ingestion."""
        if not warehouse.is_written(tables.TRANSACTION_SCHEMAS):
            return cls()
        field_rows = sorted(warehouse.read(tables.TRANSACTION_SCHEMAS).collect())
        version = field_rows[-1].version
        schema = cls(
            version,
            {
                row.field_name: row.field_type
                for row in field_rows
                if row.version == version
            },
        )
        # This call registers the added columns in sessions without a metastore.
        warehouse.name_of(schema.silver)
        return schema

    @property
    def added(self) -> Columns:
        """The fields added since version 1."""
        return {
            name: data_type
            for name, data_type in self.fields.items()
            if name not in TRANSACTION_SCHEMA
        }

    @property
    def silver(self) -> LogTable:
        """The silver table definition. Once fields are added, each row also records its schema version at ingestion."""
        table = tables.SILVER_TRANSACTIONS
        return (
            replace(
                table, columns={**table.columns, FIRST_VERSION: "int", **self.added}
            )
            if self.added
            else table
        )

    def parse(self, bronze: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Parse bronze messages with ``conform.parse_transactions`` using this schema version."""
        return conform.parse_transactions(
            bronze, self.added, passthrough_cols
        ).withColumn(FIRST_VERSION, lit(self.version))

    def followed_by(self, fields: Columns) -> "TransactionSchema":
        """Return the next version, or this one if no fields are added. Fields cannot be dropped or change type."""
        field_types = {
            name: DataType.fromDDL(data_type).simpleString()
            for name, data_type in fields.items()
        }
        if incompatible_fields := [
            name
            for name, data_type in self.fields.items()
            if field_types.get(name) != data_type
        ]:
            raise ValueError(
                f"a new version may not drop or retype {', '.join(incompatible_fields)}"
            )
        used_names = {name.lower() for name in (*_RESERVED_COLUMNS, *self.fields)}
        for name in field_types.keys() - self.fields.keys():
            if name.lower() in used_names or not re.fullmatch(r"\w+", name, re.ASCII):
                raise ValueError(f"{name!r} cannot be the name of a new field")
            used_names.add(name.lower())
        return (
            self
            if len(field_types) == len(self.fields)
            else TransactionSchema(self.version + 1, {**self.fields, **field_types})
        )

    def store(self, warehouse: Warehouse) -> None:
        """Save this schema as the latest version."""
        table = tables.TRANSACTION_SCHEMAS
        schemas = [self] if warehouse.is_written(table) else [TransactionSchema(), self]
        rows = [
            (schema.version, position, *field_def)
            for schema in schemas
            for position, field_def in enumerate(schema.fields.items())
        ]
        warehouse.replace(
            table,
            warehouse.read(table).union(warehouse.rows_for(table, rows)).coalesce(1),
        )

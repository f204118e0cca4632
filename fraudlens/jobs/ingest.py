"""Streams that ingest the three feeds into bronze and silver.

Each stream function returns the query it starts; pass it to ``await_queries`` to wait for a triggered run.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fraudlens.jobs.schema_versions import TransactionSchema
from fraudlens.operators import conform, quality
from fraudlens.operators.feed_audits import infer_entry_fields
from fraudlens.operators.inferred_fields import InferredFields
from fraudlens.operators.quality import Rule
from fraudlens.schemas import WATCHLIST_FIELDS, to_ddl
from fraudlens.session import cached
from fraudlens.storage import tables
from fraudlens.storage.kinds import BATCH_ID, LogTable, SinkTable, StateTable
from fraudlens.storage.warehouse import Warehouse
from fraudlens.streaming.runs import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_append_stream,
    start_foreach_batch,
    start_file_sink,
)

# Dataset names used for the feeds in quality reports.
TRANSACTIONS = "transactions"
WATCHLIST = "fraud_watchlist"
CUSTOMERS = "customers"

# The two source tables of silver transactions, each mapped to the column that tracks its batch ID.
_MESSAGE_SOURCES = {
    tables.BRONZE_TRANSACTIONS: "bronze_batch",
    tables.REPAIRED_MESSAGES: "repaired_batch",
}
_SILVER_BATCH_PROGRESS = StateTable(
    "refined_batches",
    "The last batch of each source of messages that has reached silver",
    dict.fromkeys(_MESSAGE_SOURCES.values(), "bigint"),
)


def ingest_messages(
    warehouse: Warehouse, messages: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Append every message of a stream to bronze. The source controls the micro-batch size."""
    bronze_df = conform.to_bronze_messages(messages)
    return start_append_stream(
        warehouse, tables.BRONZE_TRANSACTIONS, bronze_df, trigger=trigger
    )


def get_or_create_watchlist_fields(
    warehouse: Warehouse, declared_fields: Sequence[str]
) -> list[str]:
    """Return the stored watchlist fields, initialising them from ``declared_fields`` on the first run."""
    table = tables.FROZEN_WATCHLIST_SCHEMA
    if warehouse.is_written(table):
        return [row.field_name for row in warehouse.read(table).collect()]
    warehouse.replace(
        table, warehouse.rows_for(table, [(name,) for name in declared_fields])
    )
    return list(declared_fields)


def ingest_watchlist(
    warehouse: Warehouse, files: DataFrame, fields: Sequence[str] = WATCHLIST_FIELDS
) -> StreamingQuery:
    """Append every new watchlist file to bronze.

    ``fields`` are the columns to populate. They are fixed by the first run; any other field in a
    file is kept as rescued data.
    """
    if unknown_fields := set(fields) - set(WATCHLIST_FIELDS):
        raise ValueError(f"not watchlist fields: {', '.join(sorted(unknown_fields))}")
    frozen_fields = get_or_create_watchlist_fields(warehouse, fields)
    null_columns = {
        name: lit(None).cast("string")
        for name in WATCHLIST_FIELDS
        if name not in frozen_fields
    }
    bronze_df = conform.to_bronze_watchlist(files, frozen_fields).withColumns(
        null_columns
    )
    return start_file_sink(warehouse, tables.BRONZE_WATCHLIST, bronze_df)


def get_or_infer_fields(
    warehouse: Warehouse, existing_files: DataFrame
) -> InferredFields:
    """Return the stored fields and types. The first call infers them from a snapshot of the files."""
    table = tables.INFERRED_WATCHLIST_FIELDS
    if not warehouse.is_written(table):
        warehouse.replace(
            table,
            warehouse.rows_for(
                table, list(InferredFields.of(existing_files).types.items())
            ),
        )
    return InferredFields(dict(sorted(warehouse.read(table).collect())))


def build_inferred_watchlist_table(fields: InferredFields) -> SinkTable:
    """The bronze table of ``ingest_inferred_watchlist``."""
    comment = (
        "Every watchlist file under the inferred schema, with whatever did not fit it"
    )
    return SinkTable("bronze_inferred_watchlist", comment, fields.columns)


def ingest_inferred_watchlist(
    warehouse: Warehouse, files: DataFrame, fields: InferredFields
) -> StreamingQuery:
    """Append every new watchlist file to a bronze table with an inferred schema."""
    return start_file_sink(
        warehouse, build_inferred_watchlist_table(fields), fields.capture(files)
    )


def infer_watchlist_schema(warehouse: Warehouse, files: DataFrame) -> None:
    """Store the fields and types inferred from a snapshot of the watchlist files."""
    warehouse.replace(tables.INFERRED_WATCHLIST_SCHEMA, infer_entry_fields(files))


def load_inferred_schema(warehouse: Warehouse) -> StructType:
    """Load the inferred schema for use with ``from_json``. Nested values are read as variants."""
    fields_df = warehouse.read(tables.INFERRED_WATCHLIST_SCHEMA).orderBy(
        "first_seen", "field_name"
    )
    field_types = {
        row.field_name: (
            "variant" if row.inferred_type in ("array", "struct") else row.inferred_type
        )
        for row in fields_df.collect()
    }
    return StructType.fromDDL(to_ddl(field_types)) if field_types else StructType()


def _validate_and_append(
    warehouse: Warehouse,
    cleaned_df: DataFrame,
    table: LogTable,
    dataset: str,
    rules: Sequence[Rule],
    build_extra_outputs: Callable[
        [DataFrame, int], Mapping[LogTable, DataFrame]
    ] = lambda batch_df, batch_id: {},
) -> StreamingQuery:
    """Append each micro-batch's valid rows, per-rule result counts and any extra outputs."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Write the counts first to populate the cache. Concurrent writes would each parse the uncached rows.
            warehouse.append(
                tables.RULE_OUTCOMES,
                quality.count_rule_results(batch_df, dataset, rules),
                batch_id,
                dataset,
            )
            outputs = {
                table: quality.filter_valid(batch_df, rules),
                **build_extra_outputs(batch_df, batch_id),
            }
            warehouse.append_all(outputs, batch_id, dataset)

    return start_foreach_batch(warehouse, table.name, cleaned_df, process_batch)


def clear_valid_raw_text(parsed_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Null out the raw text of valid messages, which halves their size. Rejected messages keep it."""
    is_rejected = ~coalesce(quality.is_valid(rules), lit(False))
    return parsed_df.withColumn("raw_value", when(is_rejected, col("raw_value")))


def load_silver_transactions(
    warehouse: Warehouse,
    extra_rules: Sequence[Rule] = (),
    bronze: DataFrame | None = None,
) -> StreamingQuery:
    """Parse new and repaired messages into silver with the latest schema, and quarantine invalid ones.

    Pass a stream of bronze-format messages as ``bronze`` to bypass the bronze table.
    """
    schema = TransactionSchema.newest(warehouse)
    rules = (*quality.TRANSACTION_RULES, *extra_rules)
    batch_id_columns = list(_MESSAGE_SOURCES.values()) if bronze is None else []
    if bronze is None:
        new_df, repaired_df = (
            warehouse.read_new(table, BATCH_ID).withColumnRenamed(BATCH_ID, column)
            for table, column in _MESSAGE_SOURCES.items()
        )
        bronze = new_df.unionByName(repaired_df, allowMissingColumns=True)

    def build_extra_outputs(
        batch_df: DataFrame, batch_id: int
    ) -> Mapping[LogTable, DataFrame]:
        outputs = {tables.REJECTED_MESSAGES: quality.filter_rejected(batch_df, rules)}
        if batch_id_columns:
            progress_df = batch_df.select(batch_id_columns).union(
                warehouse.read_batches(_SILVER_BATCH_PROGRESS, [batch_id - 1]).select(
                    batch_id_columns
                )
            )
            outputs[_SILVER_BATCH_PROGRESS] = progress_df.agg(
                *[F.max(column).alias(column) for column in batch_id_columns]
            )
        return outputs

    parsed_df = clear_valid_raw_text(schema.parse(bronze, *batch_id_columns), rules)
    return _validate_and_append(
        warehouse, parsed_df, schema.silver, TRANSACTIONS, rules, build_extra_outputs
    )


def get_last_processed_batches(warehouse: Warehouse) -> dict[LogTable, int]:
    """Return the last batch ID loaded into silver from bronze and from the repaired messages; -1 if none."""
    progress_row = (
        warehouse.read_batches(
            _SILVER_BATCH_PROGRESS, warehouse.batch_ids(_SILVER_BATCH_PROGRESS)[-1:]
        )
        .fillna(-1)
        .first()
    )
    return {
        table: progress_row[column] if progress_row else -1
        for table, column in _MESSAGE_SOURCES.items()
    }


def read_processed_messages(warehouse: Warehouse) -> DataFrame:
    """Read the messages processed by the silver stream, with repaired messages replacing their originals."""
    bronze_df, repaired_df = (
        warehouse.read(table, col(BATCH_ID) <= last_batch_id)
        for table, last_batch_id in get_last_processed_batches(warehouse).items()
    )
    if not warehouse.is_written(tables.REPAIRED_MESSAGES):
        return bronze_df
    return bronze_df.join(
        repaired_df, ["partition", "offset"], "left_anti"
    ).unionByName(repaired_df, allowMissingColumns=True)


def load_silver_watchlist(
    warehouse: Warehouse,
    extra_rules: Sequence[Rule] = (),
    bronze: DataFrame | None = None,
) -> StreamingQuery:
    """Clean new rows from the bronze watchlist, or the ``bronze`` stream, and append valid ones to silver."""
    bronze = warehouse.read_new(tables.BRONZE_WATCHLIST) if bronze is None else bronze
    rules = (*quality.WATCHLIST_RULES, *extra_rules)
    cleaned_df = conform.clean_watchlist(bronze)
    return _validate_and_append(
        warehouse, cleaned_df, tables.SILVER_WATCHLIST, WATCHLIST, rules
    )


def publish_customers(
    warehouse: Warehouse, changes: DataFrame, extra_rules: Sequence[Rule] = ()
) -> StreamingQuery:
    """Start the customer job, which appends valid change records to the dimension that all jobs read."""
    rules = (*quality.CUSTOMER_RULES, *extra_rules)
    cleaned_df = conform.clean_customers(changes)
    return _validate_and_append(
        warehouse, cleaned_df, tables.SILVER_CUSTOMERS, CUSTOMERS, rules
    )

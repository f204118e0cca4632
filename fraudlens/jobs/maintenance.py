"""Batch loads, repairs and schema upgrades of the stored tables, run outside their streams.

Streams do not read a table's replaced rows, so no duplicate alerts or notifications are produced.
For the same reason, the streams that read a table must have caught up before it is rewritten;
``MonitoringJob`` ensures this. Ingestion into bronze can keep running throughout.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from fraudlens.jobs import ingest
from fraudlens.jobs.retention import History
from fraudlens.jobs.schema_versions import FIRST_VERSION, TransactionSchema
from fraudlens.operators import alerts, conform, quality
from fraudlens.operators.quality import Rule
from fraudlens.operators.repairs import Repair, repair_messages
from fraudlens.schemas import Columns
from fraudlens.session import intermediate_results, materialize, run_concurrently
from fraudlens.storage import tables
from fraudlens.storage.warehouse import Warehouse
from fraudlens.streaming.runs import await_queries

_MESSAGE_POSITION_COLUMNS = ["msg_partition", "msg_offset"]


def _compute_high_value_alerts(warehouse: Warehouse) -> DataFrame:
    return alerts.high_value_alerts(
        warehouse.read(tables.SILVER_TRANSACTIONS),
        warehouse.read(tables.SILVER_CUSTOMERS),
    )


def _compute_card_alerts(warehouse: Warehouse) -> DataFrame:
    silver_tables = (
        tables.SILVER_TRANSACTIONS,
        tables.SILVER_WATCHLIST,
        tables.SILVER_CUSTOMERS,
    )
    return alerts.card_alerts(*map(warehouse.read, silver_tables))


def load_silver(
    warehouse: Warehouse,
    messages: DataFrame,
    files: DataFrame,
    customer_changes: DataFrame,
) -> None:
    """Overwrite the three silver tables in batch mode from snapshots of the raw feeds."""
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(
            tables.SILVER_TRANSACTIONS, conform.get_valid_transactions(messages)
        ),
        lambda: warehouse.replace(
            tables.SILVER_WATCHLIST, conform.get_valid_entries(files)
        ),
        lambda: warehouse.replace(
            tables.SILVER_CUSTOMERS, conform.get_valid_customers(customer_changes)
        ),
    )


def recompute_alerts(warehouse: Warehouse) -> None:
    """Overwrite both alert tables in batch mode from the silver tables."""
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(
            tables.HIGH_VALUE_ALERTS, _compute_high_value_alerts(warehouse)
        ),
        lambda: warehouse.replace(tables.CARD_ALERTS, _compute_card_alerts(warehouse)),
    )


def backfill_card_alerts(warehouse: Warehouse) -> DataFrame:
    """Insert and return the card alerts that the stream missed, leaving existing alerts unchanged."""
    existing_alerts = warehouse.read(tables.CARD_ALERTS)
    missing_alerts = materialize(
        alerts.find_missing_alerts(_compute_card_alerts(warehouse), existing_alerts)
    )
    warehouse.insert(tables.CARD_ALERTS, missing_alerts)
    return missing_alerts


def rebuild_from_bronze(warehouse: Warehouse, extra_rules: Sequence[Rule] = ()) -> None:
    """Rebuild silver transactions, the quarantine and high-value alerts from bronze, which is unchanged.

    Only messages that the silver stream has processed are read; later ones are left to its next
    run. Rows older than a previous retention cutoff cannot be rebuilt and are preserved.
    Rebuilt rows are treated as first stored under the latest schema version.
    """
    schema = TransactionSchema.newest(warehouse)
    history = History.of(warehouse)
    rules = (*quality.TRANSACTION_RULES, *extra_rules)
    cutoff = history.cutoff
    occurred_before_cutoff, arrived_before_cutoff = (
        lit(False) if cutoff is None else col(timestamp_column) < cutoff
        for timestamp_column in ("transaction_timestamp", "msg_timestamp")
    )
    with intermediate_results():
        parsed_df = schema.parse(ingest.read_processed_messages(warehouse)).filter(
            ~arrived_before_cutoff
        )
        parsed_df = materialize(ingest.clear_valid_raw_text(parsed_df, rules))
        rebuilt_df = (
            quality.filter_valid(parsed_df, rules)
            .filter(~occurred_before_cutoff)
            .select(*schema.silver.columns)
        )
        rejected_df = quality.filter_rejected(parsed_df, rules).select(
            *tables.REJECTED_MESSAGES.columns
        )
        reprocessed_keys = rebuilt_df.select(_MESSAGE_POSITION_COLUMNS).union(
            rejected_df.select(_MESSAGE_POSITION_COLUMNS)
        )
        preserved_rejects = warehouse.read(tables.REJECTED_MESSAGES).join(
            reprocessed_keys, _MESSAGE_POSITION_COLUMNS, "left_anti"
        )
        pre_cutoff_df = warehouse.read(
            schema.silver,
            (occurred_before_cutoff | arrived_before_cutoff) & history.is_row,
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace(
                schema.silver, rebuilt_df.unionByName(pre_cutoff_df)
            ),
            lambda: warehouse.replace(
                tables.REJECTED_MESSAGES,
                rejected_df.unionByName(preserved_rejects) if cutoff else rejected_df,
            ),
        )
    rebuilt_alerts = _compute_high_value_alerts(warehouse).filter(
        ~occurred_before_cutoff
    )
    warehouse.replace(
        tables.HIGH_VALUE_ALERTS,
        rebuilt_alerts.unionByName(
            warehouse.read(tables.HIGH_VALUE_ALERTS, occurred_before_cutoff)
        ),
    )


def replay_quarantine(
    warehouse: Warehouse,
    repairs: Mapping[str, Repair],
    extra_rules: Sequence[Rule] = (),
) -> DataFrame:
    """Repair quarantined messages, load the valid ones into silver, and return all with validation results.

    Valid messages go through the silver stream, so the next run raises their alerts and reports them.
    The others stay quarantined with their original text and the ``failed_rules`` of their repaired
    form. Repeating or resuming a replay does not duplicate messages.
    """
    rules = (*quality.TRANSACTION_RULES, *extra_rules)
    table = tables.REPAIRED_MESSAGES
    replayed_keys = (
        warehouse.read(table)
        .select("partition", "offset")
        .toDF(*_MESSAGE_POSITION_COLUMNS)
    )
    pending_df = warehouse.read(tables.REJECTED_MESSAGES).join(
        replayed_keys, _MESSAGE_POSITION_COLUMNS, "left_anti"
    )
    parsed_df = TransactionSchema.newest(warehouse).parse(
        repair_messages(pending_df, repairs), "repairs", "original_value"
    )
    validation_results = materialize(
        parsed_df.withColumn("failed_rules", quality.failed_rules(rules))
    )

    is_valid = size("failed_rules") == 0
    message_columns = (
        "kafka_key",
        "raw_value",
        *_MESSAGE_POSITION_COLUMNS,
        "msg_timestamp",
        "ingestion_timestamp",
        "repairs",
    )
    valid_df = (
        validation_results.filter(is_valid)
        .select(*message_columns)
        .toDF(*table.columns)
    )
    warehouse.append(table, valid_df, max(warehouse.batch_ids(table), default=-1) + 1)
    warehouse.replace(
        tables.REJECTED_MESSAGES,
        validation_results.filter(~is_valid).withColumn(
            "raw_value", col("original_value")
        ),
    )
    await_queries(ingest.load_silver_transactions(warehouse, extra_rules))
    return validation_results


def upgrade_schema(warehouse: Warehouse, fields: Columns) -> TransactionSchema:
    """Upgrade the transaction schema to ``fields`` and backfill the added columns from bronze.

    Dropping a field or changing its type is rejected before anything is written. Rows whose message
    has expired from bronze get nulls. The version is stored last, so a failed upgrade can be retried.
    """
    current_schema = TransactionSchema.newest(warehouse)
    new_schema = current_schema.followed_by(fields)
    if added_fields := {
        name: data_type
        for name, data_type in new_schema.fields.items()
        if name not in current_schema.fields
    }:
        added_values = conform.parse_added_fields(col("value"), added_fields)
        messages = (
            ingest.read_processed_messages(warehouse)
            .select("partition", "offset", added_values)
            .toDF(*_MESSAGE_POSITION_COLUMNS, "added")
        )
        backfill_df = (
            messages.groupBy(_MESSAGE_POSITION_COLUMNS)
            .agg(F.min("added").alias("added"))
            .select(*_MESSAGE_POSITION_COLUMNS, "added.*")
        )
        existing_df = warehouse.read(
            current_schema.silver, History.of(warehouse).is_row
        )
        existing_df = (
            existing_df
            if current_schema.added
            else existing_df.withColumn(FIRST_VERSION, lit(current_schema.version))
        )
        warehouse.replace(
            new_schema.silver,
            existing_df.join(backfill_df, _MESSAGE_POSITION_COLUMNS, "left"),
        )
        new_schema.store(warehouse)
    return new_schema

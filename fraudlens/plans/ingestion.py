"""Plans for ingesting the source feeds into bronze and silver, and for publishing to those feeds."""

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline, size, when

from fraudlens.functions.text import decode_utf8
from fraudlens.jobs import ingest, maintenance, publish
from fraudlens.operators import conform, publishing, quality
from fraudlens.operators.quality import Rule
from fraudlens.operators.repairs import STANDARD_REPAIRS, Repair
from fraudlens.plans.inputs import (
    FIRST_WATCHLIST_RUN,
    MID_PERIOD,
    REPLAY_RUNS,
    Inputs,
    stream_to_silver,
)
from fraudlens.schemas import TRANSACTION_SCHEMA, WATCHLIST_FIELDS
from fraudlens.session import new_scratch_folder
from fraudlens.sources.broker import Broker, TopicFolder
from fraudlens.sources.landing import LandingFolder
from fraudlens.sources.replay import Replay
from fraudlens.storage import tables
from fraudlens.storage.warehouse import Warehouse
from fraudlens.streaming.runs import PROCESSING_TIME_TRIGGER, await_queries, run_for

# Version 2 of the transaction message schema.
_UPGRADED_TRANSACTION_SCHEMA = {
    **TRANSACTION_SCHEMA,
    "app_build": "bigint",
    "terminal": "struct<kind: string, tags: array<string>>",
}


def bronze_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw broker messages into bronze, from which downstream tables can be rebuilt."""
    warehouse = Warehouse.scratch(spark)
    await_queries(
        ingest.ingest_messages(
            warehouse, Inputs(spark, data_dir).stream("transaction_messages")
        )
    )
    return warehouse.read(tables.BRONZE_TRANSACTIONS)


def live_ingest(
    spark: SparkSession,
    data_dir: str,
    broker: Broker | None = None,
    duration: timedelta = timedelta(minutes=1),
) -> DataFrame:
    """Stream messages from ``broker`` for ``duration`` and return the bronze table.

    Without a broker, the exported topic is replayed to completion, so neither the broker
    connection nor its per-batch message limit is exercised.
    """
    warehouse = Warehouse.scratch(spark)
    if broker is None:
        messages = Inputs(spark, data_dir).read("transaction_messages")
        replay = Replay.evenly(messages, "msg_timestamp", REPLAY_RUNS)
        replay.feed(
            ingest.ingest_messages(warehouse, replay.stream, PROCESSING_TIME_TRIGGER)
        )
    else:
        run_for(
            duration,
            ingest.ingest_messages(
                warehouse, broker.read(spark), PROCESSING_TIME_TRIGGER
            ),
        )
    return warehouse.read(tables.BRONZE_TRANSACTIONS)


def bronze_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest watchlist files into bronze using the fixed schema, with rescued data and lineage."""
    warehouse = Warehouse.scratch(spark)
    await_queries(
        ingest.ingest_watchlist(
            warehouse, Inputs(spark, data_dir).stream("watchlist_files")
        )
    )
    return warehouse.read(tables.BRONZE_WATCHLIST)


def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load messages through bronze into silver and return the typed, validated transactions."""
    warehouse = Warehouse.scratch(spark)
    await_queries(
        ingest.ingest_messages(
            warehouse, Inputs(spark, data_dir).stream("transaction_messages")
        )
    )
    await_queries(ingest.load_silver_transactions(warehouse))
    silver = warehouse.read(tables.SILVER_TRANSACTIONS)
    return silver.select("kafka_key", *TRANSACTION_SCHEMA, "ingestion_timestamp")


def silver_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load watchlist files through bronze into silver and return the cleaned, validated entries."""
    warehouse = Warehouse.scratch(spark)
    await_queries(
        ingest.ingest_watchlist(
            warehouse, Inputs(spark, data_dir).stream("watchlist_files")
        )
    )
    await_queries(ingest.load_silver_watchlist(warehouse))
    return warehouse.read(tables.SILVER_WATCHLIST)


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined messages with the validation rules they failed."""
    warehouse = Warehouse.scratch(spark)
    stream_to_silver(warehouse, messages=Inputs(spark, data_dir).message_stream)
    return warehouse.read(tables.REJECTED_MESSAGES).drop(
        "kafka_key", "ingestion_timestamp"
    )


def quarantine_replay(
    spark: SparkSession, data_dir: str, repairs: Mapping[str, Repair] = STANDARD_REPAIRS
) -> DataFrame:
    """Replay quarantined messages and report the repairs applied to each and whether it reached silver."""
    warehouse = Warehouse.scratch(spark)
    await_queries(
        ingest.ingest_messages(
            warehouse, Inputs(spark, data_dir).stream("transaction_messages")
        )
    )
    await_queries(ingest.load_silver_transactions(warehouse))
    outcome = (
        when(size("failed_rules") == 0, "replayed")
        .otherwise("rejected")
        .alias("outcome")
    )
    transaction_columns = (
        "transaction_id",
        "customer_id",
        "transaction_timestamp",
        "amount",
    )
    replay_results = maintenance.replay_quarantine(warehouse, repairs)
    return replay_results.select(
        "msg_partition", "msg_offset", "repairs", outcome, *transaction_columns
    )


def transaction_schema_upgrade(
    spark: SparkSession, data_dir: str, cut: datetime = MID_PERIOD
) -> DataFrame:
    """Add ``app_build`` and ``terminal`` to the schema at ``cut`` and return the backfilled silver table."""
    warehouse = Warehouse.scratch(spark)
    for messages in Replay(
        Inputs(spark, data_dir).read("transaction_messages"), "msg_timestamp", [cut]
    ):
        await_queries(ingest.ingest_messages(warehouse, messages))
        await_queries(ingest.load_silver_transactions(warehouse))
        schema = maintenance.upgrade_schema(warehouse, _UPGRADED_TRANSACTION_SCHEMA)
    return warehouse.read(schema.silver).selectExpr(
        "msg_partition",
        "msg_offset",
        "transaction_id",
        "customer_id",
        "amount",
        "transaction_timestamp",
        "first_schema_version",
        "app_build",
        "terminal.kind AS terminal_kind",
        "terminal.tags AS terminal_tags",
    )


def watchlist_inferred_ingest(
    spark: SparkSession, data_dir: str, cut: datetime = FIRST_WATCHLIST_RUN
) -> DataFrame:
    """Return all stored and rescued watchlist values, using the schema inferred from files before ``cut``."""
    warehouse = Warehouse.scratch(spark)
    replay = Replay(Inputs(spark, data_dir).files, "modified_at", [cut])
    for files in replay:
        fields = ingest.get_or_infer_fields(warehouse, replay.snapshot())
        await_queries(ingest.ingest_inferred_watchlist(warehouse, files, fields))
    return fields.listed(warehouse.read(ingest.build_inferred_watchlist_table(fields)))


def watchlist_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the watchlist files' fields and types to identify what the fixed schema omits."""
    warehouse = Warehouse.scratch(spark)
    ingest.infer_watchlist_schema(warehouse, Inputs(spark, data_dir).files)
    return warehouse.read(tables.INFERRED_WATCHLIST_SCHEMA)


def _get_feeds_with_rules(
    inputs: Inputs,
) -> dict[str, tuple[DataFrame, tuple[Rule, ...]]]:
    """Map each feed name to its cleaned, unvalidated DataFrame and its data quality rules."""
    return {
        ingest.TRANSACTIONS: (
            conform.parse_transactions(conform.to_bronze_messages(inputs.messages)),
            quality.TRANSACTION_RULES,
        ),
        ingest.WATCHLIST: (
            conform.clean_watchlist(conform.to_bronze_watchlist(inputs.files)),
            quality.WATCHLIST_RULES,
        ),
        ingest.CUSTOMERS: (
            conform.clean_customers(inputs.changes),
            quality.CUSTOMER_RULES,
        ),
    }


def quality_report(
    spark: SparkSession, data_dir: str, extra_rules: dict[str, list[Rule]] | None = None
) -> DataFrame:
    """Count passes and failures for each data quality rule. ``extra_rules`` adds rules by feed name."""
    feeds = _get_feeds_with_rules(Inputs(spark, data_dir))
    extra_rules_by_feed = extra_rules or {}
    if unknown_feeds := set(extra_rules_by_feed) - set(feeds):
        raise ValueError(f"no such feeds: {', '.join(sorted(unknown_feeds))}")
    rule_counts = [
        quality.count_rule_results(
            df, dataset, (*rules, *extra_rules_by_feed.get(dataset, ()))
        )
        for dataset, (df, rules) in feeds.items()
    ]
    return reduce(DataFrame.union, rule_counts)


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze, silver and dropped row counts for each feed."""
    feeds = _get_feeds_with_rules(Inputs(spark, data_dir))
    counts = [
        quality.reconcile_layers(df, dataset, rules)
        for dataset, (df, rules) in feeds.items()
    ]
    return reduce(DataFrame.union, counts)


def transaction_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the authorisation log as keyed JSON messages to a file-backed topic and read them back."""
    topic = TopicFolder(new_scratch_folder(spark, "topic").path)
    publish.publish_transactions(Inputs(spark, data_dir).log, topic)
    payload = decode_utf8(col("msg_value"))
    parsed_payload = from_json(payload, "amount double, transaction_timestamp string")
    return topic.snapshot(spark).select(
        col("msg_offset").alias("record_id"),
        decode_utf8(col("msg_key")).alias("message_key"),
        payload.alias("message_value"),
        inline(array(parsed_payload)).alias("published_amount", "published_timestamp"),
    )


def watchlist_incremental_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish sheet entries above the highest existing ID to a landing folder and return them."""
    inputs = Inputs(spark, data_dir)
    records = publishing.parse_sheet_lines(inputs.read("watchlist_sheet"))
    landing = LandingFolder(new_scratch_folder(spark, "landing").path)
    return publish.publish_new_entries(records, landing, archive=inputs.files)


def watchlist_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial full load of the watchlist sheet into silver through a landing folder."""
    warehouse = Warehouse.scratch(spark)
    landing = LandingFolder(new_scratch_folder(spark, "landing").path)
    sheet = Inputs(spark, data_dir).read("watchlist_sheet")
    publish.publish_new_entries(publishing.parse_sheet_lines(sheet), landing)
    await_queries(ingest.ingest_watchlist(warehouse, landing.read(spark)))
    await_queries(ingest.load_silver_watchlist(warehouse))
    return warehouse.read(tables.SILVER_WATCHLIST).select(*WATCHLIST_FIELDS)

"""Plans for high-value alerts, card alerts, notifications and the end-to-end monitoring job."""

from collections.abc import Callable, Iterator
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when, zeroifnull

from fraudlens.jobs import alerting, ingest, notify
from fraudlens.jobs.monitoring import MonitoringJob, get_output_totals
from fraudlens.operators import alerts, notifications
from fraudlens.operators.notifications import (
    FRAUD_CARD,
    HIGH_VALUE,
    Sender,
    make_dry_run_sender,
)
from fraudlens.plans.inputs import (
    CUSTOMER_RELEASE,
    MID_PERIOD_RETENTION,
    REPLAY_RUNS,
    REPORT_DATE,
    Feeds,
    Inputs,
    stream_to_silver,
)
from fraudlens.session import run_concurrently
from fraudlens.sources.replay import Replay
from fraudlens.storage import tables
from fraudlens.storage.kinds import BATCH_ID, DATA_DATE, Table
from fraudlens.storage.warehouse import Warehouse
from fraudlens.streaming.runs import await_queries, run_with_state_metrics

_DRY_RUN_SENDER = make_dry_run_sender("@")
_GREYLISTING_SENDER = make_dry_run_sender("@", greylisted=("@slow.example",))
_EMAIL_COLUMNS = ("recipient", "greeting_name", "subject", "body", "delivery_status")


def _build_warehouse_with_alerts(inputs: Inputs, *alert_kinds: str) -> Warehouse:
    """Create a scratch warehouse with all alerts of the given kinds pending notification."""
    warehouse = Warehouse.scratch(inputs.spark)
    alerts_by_kind = inputs.alerts(*alert_kinds)
    warehouse.append_all(
        {notify.ALERT_TABLES[kind]: alerts_by_kind[kind] for kind in alert_kinds},
        batch_id=0,
    )
    return warehouse


def _prepare_replay_with_customers(
    inputs: Inputs, warehouse: Warehouse, build_replay: Callable[[], Iterator[Feeds]]
) -> Iterator[Feeds]:
    """Build and return a replay while running the customer job concurrently."""
    changes = inputs.stream("customer_versions")
    return run_concurrently(
        inputs.spark,
        build_replay,
        lambda: await_queries(ingest.publish_customers(warehouse, changes)),
    )[0]


def card_monitoring_job(
    spark: SparkSession,
    data_dir: str,
    sender: Sender = _DRY_RUN_SENDER,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Execute the monitoring job in two triggered runs and return totals for its output tables."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    job = MonitoringJob(warehouse, sender, matching=None, as_of=as_of)
    for messages, files in _prepare_replay_with_customers(
        inputs, warehouse, lambda: inputs.replay_by_arrival(2)
    ):
        job.run(messages, files)
    return get_output_totals(warehouse)


def monitoring_with_retention(
    spark: SparkSession,
    data_dir: str,
    cut: datetime = MID_PERIOD_RETENTION,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Return daily and per-customer metrics with silver row counts after applying retention at ``cut``."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    job = MonitoringJob(warehouse, _DRY_RUN_SENDER, as_of=as_of)
    runs = _prepare_replay_with_customers(
        inputs, warehouse, lambda: inputs.replay_around(cut)
    )
    job.run(*next(runs))
    job.apply_retention(now=cut)
    job.run(*next(runs))

    def read_report_metrics(
        report_name: str, table: Table, key_column: str, amount_column: str
    ) -> DataFrame:
        common_columns = (
            "max_transaction_amount",
            "unique_merchants",
            "fraud_alert_count",
            "high_value_alert_count",
        )
        return warehouse.read(table).select(
            lit(report_name).alias("report"),
            col(key_column).cast("string").alias("report_key"),
            "total_transactions",
            col(amount_column).alias("total_amount"),
            *common_columns,
        )

    daily_metrics = read_report_metrics(
        "daily", tables.DAILY_SUMMARY, "transaction_date", "total_volume"
    )
    customer_metrics = read_report_metrics(
        "customer", tables.RISK_PROFILE, "customer_id", "total_transaction_amount"
    )
    join_keys = ["report", "report_key"]
    silver = warehouse.scan(tables.SILVER_TRANSACTIONS)
    silver_keys = silver.select(
        col(DATA_DATE).cast("string").alias("daily"),
        col("customer_id").alias("customer"),
    )
    retained_counts = (
        silver_keys.unpivot([], silver_keys.columns, *join_keys)
        .groupBy(join_keys)
        .count()
    )
    return (
        daily_metrics.union(customer_metrics)
        .dropDuplicates(join_keys)
        .join(retained_counts, join_keys, "left")
        .select(
            *daily_metrics.columns, zeroifnull("count").alias("retained_transactions")
        )
    )


def high_value_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert for each streamed transaction at or above the customer's limit."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    stream_to_silver(
        warehouse,
        messages=inputs.message_stream,
        changes=inputs.stream("customer_versions"),
    )
    await_queries(alerting.stream_high_value_alerts(warehouse))
    return warehouse.read(tables.HIGH_VALUE_ALERTS)


def fraud_card_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert for each transaction on a watchlisted card, using a stream-stream join."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    files = inputs.stream("watchlist_files")
    changes = inputs.stream("customer_versions")
    stream_to_silver(warehouse, inputs.message_stream, files, changes)
    await_queries(alerting.raise_card_alerts(warehouse))
    return warehouse.read(tables.CARD_ALERTS)


def _run_card_match_in_arrival_order(spark: SparkSession, data_dir: str) -> Warehouse:
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    for messages, files in _prepare_replay_with_customers(
        inputs, warehouse, lambda: inputs.replay_by_arrival(REPLAY_RUNS)
    ):
        stream_to_silver(warehouse, messages, files)
        run_with_state_metrics(
            warehouse, partial(alerting.raise_card_alerts, warehouse)
        )
    return warehouse


def card_match_state_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report state rows and dropped late rows for each micro-batch of the streaming card join."""
    return _run_card_match_in_arrival_order(spark, data_dir).read(tables.STREAM_STATE)


def card_alerts_under_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card alerts raised when both feeds are replayed in their actual arrival order.

    Counts of dropped late rows are written to the ``ops_stream_state`` table.
    """
    return (
        _run_card_match_in_arrival_order(spark, data_dir)
        .read(tables.CARD_ALERTS)
        .select(
            "transaction_id",
            "customer_id",
            "card_number",
            "amount",
            "transaction_timestamp",
            "watchlist_id",
            "watchlist_effective_from",
            "transaction_limit",
        )
    )


def alerts_with_changing_customers(
    spark: SparkSession, data_dir: str, cut: datetime = CUSTOMER_RELEASE
) -> DataFrame:
    """Raise high-value alerts in two runs split at ``cut``, using the customer data available to each run."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    message_replay = Replay(inputs.messages, "msg_timestamp", [cut])
    customer_replay = Replay(inputs.changes, "update_timestamp", [cut])
    batch_ids_after_run = []
    for _ in zip(message_replay, customer_replay, strict=True):
        stream_to_silver(
            warehouse, messages=message_replay.stream, changes=customer_replay.stream
        )
        await_queries(alerting.stream_high_value_alerts(warehouse))
        batch_ids_after_run.append(warehouse.batch_ids(tables.HIGH_VALUE_ALERTS))
    return warehouse.scan(tables.HIGH_VALUE_ALERTS).select(
        when(col(BATCH_ID).isin(batch_ids_after_run[0]), 1)
        .otherwise(2)
        .alias("run_number"),
        "alert_id",
        "transaction_id",
        "customer_id",
        "transaction_timestamp",
        "amount",
        "transaction_limit",
    )


def continuous_low_latency_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise high-value alerts from a single long-running streaming query as messages arrive."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    await_queries(
        ingest.publish_customers(warehouse, inputs.stream("customer_versions"))
    )
    replay = Replay.evenly(inputs.messages, "msg_timestamp", REPLAY_RUNS)
    replay.feed(alerting.stream_live_alerts(warehouse, replay.stream))
    return warehouse.read(tables.LIVE_HIGH_VALUE_ALERTS)


def unified_alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one case per alerted transaction, deduplicated across record versions and watchlist entries."""
    alerts_by_kind = Inputs(spark, data_dir).alerts(HIGH_VALUE, FRAUD_CARD)
    return alerts.build_alert_cases(
        alerts_by_kind[HIGH_VALUE], alerts_by_kind[FRAUD_CARD]
    )


def high_value_notifications(
    spark: SparkSession, data_dir: str, sender: Sender = _DRY_RUN_SENDER
) -> DataFrame:
    """Send an email for each high-value alert and return the outbox."""
    warehouse = _build_warehouse_with_alerts(Inputs(spark, data_dir), HIGH_VALUE)
    await_queries(notify.send_emails(warehouse, HIGH_VALUE, sender))
    return warehouse.read(tables.OUTBOX).select(
        "alert_id", "transaction_id", "customer_id", *_EMAIL_COLUMNS
    )


def fraud_card_notifications(
    spark: SparkSession, data_dir: str, sender: Sender = _DRY_RUN_SENDER
) -> DataFrame:
    """Send an email for each watchlisted card alert and return the outbox."""
    warehouse = _build_warehouse_with_alerts(Inputs(spark, data_dir), FRAUD_CARD)
    await_queries(notify.send_emails(warehouse, FRAUD_CARD, sender))
    return warehouse.read(tables.OUTBOX).select(
        "transaction_id", "customer_id", "watchlist_id", *_EMAIL_COLUMNS
    )


def notification_delivery_tally(
    spark: SparkSession, data_dir: str, sender: Sender = _DRY_RUN_SENDER
) -> DataFrame:
    """Count the emails of each alert kind that were sent, failed or could not be rendered."""
    warehouse = _build_warehouse_with_alerts(
        Inputs(spark, data_dir), HIGH_VALUE, FRAUD_CARD
    )
    notify.send_all_emails(warehouse, sender)
    return notify.get_delivery_totals(warehouse)


def notification_retries(
    spark: SparkSession,
    data_dir: str,
    sender: Sender = _GREYLISTING_SENDER,
    most_attempts: int = 3,
) -> DataFrame:
    """Retry failed emails until sent or out of attempts, and return each email's final status."""
    warehouse = _build_warehouse_with_alerts(
        Inputs(spark, data_dir), HIGH_VALUE, FRAUD_CARD
    )
    notify.send_all_emails(warehouse, sender)
    for _ in range(most_attempts):
        await_queries(notify.retry_failed_emails(warehouse, sender, most_attempts))
    return notify.get_finalized_emails(warehouse)


def multi_channel_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send a notification for each alert by email, by push and to the fraud team's chat room."""
    inputs = Inputs(spark, data_dir)
    warehouse = _build_warehouse_with_alerts(inputs, HIGH_VALUE, FRAUD_CARD)
    address_by_device = partial(
        notifications.address_by_device, customers=inputs.current_customers
    )
    channels = [
        notify.NotificationChannel(
            "email", notifications.address_by_email, _DRY_RUN_SENDER
        ),
        notify.NotificationChannel("push", address_by_device, make_dry_run_sender()),
        notify.NotificationChannel(
            "chat",
            partial(notifications.address_to_room, room="fraud-desk"),
            make_dry_run_sender(),
        ),
    ]
    await_queries(
        *[notify.send_notifications(warehouse, channel) for channel in channels]
    )
    return warehouse.read(tables.CHANNEL_OUTBOX).select(
        "alert_kind",
        "transaction_id",
        "customer_id",
        "channel",
        col("recipient").alias("address"),
        col("body").alias("message"),
        "delivery_status",
    )

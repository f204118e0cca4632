"""Streams that notify customers and the fraud team of new alerts and record the delivery status."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, uuid, when
from pyspark.sql.streaming import StreamingQuery

from fraudlens.operators import notifications
from fraudlens.operators.joins import Keys
from fraudlens.operators.notifications import (
    FAILED,
    FRAUD_CARD,
    HIGH_VALUE,
    SENT,
    UNRENDERABLE,
    Sender,
)
from fraudlens.storage import tables
from fraudlens.storage.kinds import BATCH_ID
from fraudlens.storage.warehouse import Warehouse
from fraudlens.streaming.runs import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    await_queries,
    start_foreach_batch,
)

ALERT_TABLES = {HIGH_VALUE: tables.HIGH_VALUE_ALERTS, FRAUD_CARD: tables.CARD_ALERTS}

# The outbox's alert kind for high-value alerts raised directly from the topic.
LIVE_HIGH_VALUE = "live_high_value"
# These two kinds produce the same alerts. Whichever is processed first sends the email.
_CONFLICTING_ALERT_KINDS = {HIGH_VALUE: LIVE_HIGH_VALUE, LIVE_HIGH_VALUE: HIGH_VALUE}


@dataclass(frozen=True)
class NotificationChannel:
    """A delivery channel: ``address`` adds the ``recipient`` column and ``sender`` sends the notifications."""

    name: str
    address: Callable[[DataFrame], DataFrame]
    sender: Sender


def send_emails(
    warehouse: Warehouse,
    alert_kind: str,
    sender: Sender,
    connections: int | None = None,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Send one email per new ``alert_kind`` alert, store it with its status and record per-batch counts.

    ``connections`` is the number of tasks sending in parallel; by default it depends on the alerts' input files.
    """
    is_live = alert_kind == LIVE_HIGH_VALUE
    conflicting_kind = _CONFLICTING_ALERT_KINDS.get(alert_kind)

    def send_batch(alerts: DataFrame, batch_id: int) -> None:
        if conflicting_kind and warehouse.has_stream(f"letters_{conflicting_kind}"):
            existing_emails = warehouse.read(
                tables.OUTBOX, col("alert_kind") == conflicting_kind
            )
            alerts = alerts.join(
                Keys.of(alerts, "alert_id").select(existing_emails),
                ["alert_id", "customer_id"],
                "left_anti",
            )
        if connections:
            alerts = alerts.repartition(connections, "transaction_id")
        emails = notifications.render_emails(
            alerts, HIGH_VALUE if is_live else alert_kind
        ).withColumns({"message_id": uuid(), "attempt": lit(1)})
        warehouse.append(
            tables.OUTBOX, notifications.deliver(emails, sender), batch_id, alert_kind
        )
        is_current_batch = (col("alert_kind") == alert_kind) & (
            col(BATCH_ID) == batch_id
        )
        delivery_counts = notifications.count_deliveries_by_status(
            warehouse.read(tables.OUTBOX, is_current_batch)
        )
        warehouse.append(tables.DELIVERY_COUNTS, delivery_counts, batch_id, alert_kind)

    new_alerts = warehouse.read_new(
        tables.LIVE_HIGH_VALUE_ALERTS if is_live else ALERT_TABLES[alert_kind]
    )
    return start_foreach_batch(
        warehouse, f"letters_{alert_kind}", new_alerts, send_batch, trigger
    )


def send_all_emails(
    warehouse: Warehouse, sender: Sender, connections: int | None = None
) -> None:
    """Run ``send_emails`` once for both alert kinds and wait for completion."""
    await_queries(
        *[
            send_emails(warehouse, alert_kind, sender, connections)
            for alert_kind in ALERT_TABLES
        ]
    )


def get_delivery_totals(warehouse: Warehouse) -> DataFrame:
    """Count first attempts by alert kind and delivery status across all micro-batches, including zeros."""
    delivery_counts = warehouse.read(tables.DELIVERY_COUNTS).replace(
        LIVE_HIGH_VALUE, HIGH_VALUE, "alert_kind"
    )
    totals = [
        notifications.count_deliveries_by_status(
            delivery_counts.filter(col("alert_kind") == alert_kind),
            col("message_count"),
        ).select(lit(alert_kind).alias("alert_kind"), "*")
        for alert_kind in ALERT_TABLES
    ]
    return reduce(DataFrame.unionByName, totals)


def retry_failed_emails(
    warehouse: Warehouse, sender: Sender, max_attempts: int = 3
) -> StreamingQuery:
    """Run one retry pass: resend each newly failed email or write it to the dead-letter table.

    The pending retries are the stored failures that this stream has not read yet, so they
    survive a restart. A failure in this pass is handled by the next, and the interval between
    passes acts as the backoff.
    """
    status = col("delivery_status")

    def retry_batch(unsent_df: DataFrame, batch_id: int) -> None:
        is_retryable = (status == FAILED) & (col("attempt") < max_attempts)
        retry_df = unsent_df.filter(is_retryable).withColumn(
            "attempt", col("attempt") + 1
        )
        outputs = {
            tables.RETRIES: notifications.deliver(retry_df, sender),
            tables.NOTIFICATION_DEAD_LETTERS: unsent_df.filter(~is_retryable),
        }
        warehouse.append_all(outputs, batch_id)

    delivery_results = warehouse.read_new(tables.OUTBOX).unionByName(
        warehouse.read_new(tables.RETRIES)
    )
    return start_foreach_batch(
        warehouse,
        tables.RETRIES.name,
        delivery_results.filter(status != SENT),
        retry_batch,
    )


def get_finalized_emails(warehouse: Warehouse) -> DataFrame:
    """Return each sent or dead-lettered email with its number of delivery attempts."""
    status = col("delivery_status")
    sent_df = (
        warehouse.read(tables.OUTBOX)
        .unionByName(warehouse.read(tables.RETRIES))
        .filter(status == SENT)
    )
    return sent_df.unionByName(warehouse.read(tables.NOTIFICATION_DEAD_LETTERS)).select(
        "alert_kind",
        "transaction_id",
        "customer_id",
        "recipient",
        when(status == UNRENDERABLE, 0).otherwise(col("attempt")).alias("attempts"),
        when(status == SENT, SENT).otherwise("dead_letter").alias("final_status"),
        when(status == UNRENDERABLE, UNRENDERABLE)
        .when(status == FAILED, "refused")
        .alias("dead_reason"),
    )


def send_notifications(
    warehouse: Warehouse, channel: NotificationChannel
) -> StreamingQuery:
    """Send a notification for every new alert over one channel.

    Each channel runs as a separate stream, so a slow or failing one does not block the others.
    """

    def send_batch(batch_df: DataFrame, batch_id: int) -> None:
        addressed_df = channel.address(batch_df).withColumn("attempt", lit(1))
        delivery_results = notifications.deliver(addressed_df, channel.sender)
        warehouse.append(
            tables.CHANNEL_OUTBOX, delivery_results, batch_id, channel.name
        )

    notification_streams = [
        notifications.render_notices(warehouse.read_new(table), alert_kind)
        for alert_kind, table in ALERT_TABLES.items()
    ]
    return start_foreach_batch(
        warehouse,
        f"notices_{channel.name}",
        reduce(DataFrame.unionByName, notification_streams),
        send_batch,
    )

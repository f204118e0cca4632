"""Render alerts as messages and deliver them through a sender on the executors."""

from collections.abc import Callable, Mapping
from functools import cache
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    md5,
    nullif,
    struct,
    to_json,
    when,
    zeroifnull,
)

from fraudlens.functions.text import escape_html, money_text, percent_text
from fraudlens.functions.times import utc_text
from fraudlens.operators.joins import lookup_join

# Receives message_key, attempt, recipient, subject and body. Raises to signal a failed delivery.
Sender = Callable[[Mapping[str, Any]], None]

SENT = "sent"
FAILED = "failed"
UNRENDERABLE = "unrenderable"
STATUSES = (SENT, FAILED, UNRENDERABLE)

HIGH_VALUE = "high_value"
FRAUD_CARD = "fraud_card"

# Subject lines and the greeting for a customer without a name.
SUBJECT_PREFIXES = {
    HIGH_VALUE: "\U0001f6a8 High-Value Transaction Alert - ",
    FRAUD_CARD: "\U0001f6a8 Fraud Card Alert - ",
}
DEFAULT_GREETING_NAME = "Valued Customer"

_EMAIL_OPENINGS = {
    HIGH_VALUE: "A payment has reached the alert limit on your account.",
    FRAUD_CARD: "A payment was made with a card that is under a fraud warning.",
}
_EMAIL_CLOSING = "If this payment was yours, there is nothing to do. If not, call the number on your card."
_LISTING_DETAILS = {
    "Risk level": "watchlist_risk_level",
    "Reason for the warning": "watchlist_reason_description",
    "Action": "watchlist_action",
}
_NOTICE_OPENINGS = {HIGH_VALUE: "Limit reached", FRAUD_CARD: "Listed card used"}


def make_dry_run_sender(
    required_substring: str = "", greylisted: tuple[str, ...] = ()
) -> Sender:
    """Create a no-op sender that rejects addresses that are null or lack ``required_substring``.

    Addresses with one of the ``greylisted`` suffixes are rejected on the first attempt only.
    """

    def send(message: Mapping[str, Any]) -> None:
        recipient = message["recipient"]
        if recipient is None or required_substring not in recipient:
            raise ValueError("no usable address")
        if recipient.endswith(greylisted) and message["attempt"] == 1:
            raise TimeoutError("try again later")

    return send


def _format_with_currency(amount_col: str) -> Column:
    return concat_ws(" ", "currency", money_text(amount_col))


@cache
def _build_email_columns(alert_kind: str) -> tuple[Column, ...]:
    """Build the greeting, subject and body columns.

    Cached because the expressions are slow to build and every micro-batch needs them.
    """
    greeting = coalesce(
        nullif("customer_full_name", lit("")), lit(DEFAULT_GREETING_NAME)
    )
    details = {
        "Transaction": col("transaction_id"),
        "Amount": _format_with_currency("amount"),
        "Merchant": col("merchant_name"),
        "City": col("transaction_city"),
        "Country": col("transaction_country"),
        "Time (UTC)": utc_text("transaction_timestamp"),
        "Amount over limit": _format_with_currency("amount_over_limit"),
        "Relative to limit": percent_text("percent_over_limit"),
    }
    if alert_kind == FRAUD_CARD:
        details.update({label: col(name) for label, name in _LISTING_DETAILS.items()})
    body = concat(
        lit("<html><body><p>Dear "),
        escape_html(greeting),
        lit(f",</p><p>{_EMAIL_OPENINGS[alert_kind]}</p><dl>"),
        *[
            concat(lit(f"<dt>{label}</dt><dd>"), escape_html(value), lit("</dd>"))
            for label, value in details.items()
        ],
        lit(f"</dl><p>{_EMAIL_CLOSING}</p></body></html>"),
    )
    is_renderable = (
        col("amount").isNotNull()
        & col("amount_over_limit").isNotNull()
        & col("percent_over_limit").isNotNull()
    )
    return (
        greeting.alias("greeting_name"),
        when(
            is_renderable,
            concat(lit(SUBJECT_PREFIXES[alert_kind]), _format_with_currency("amount")),
        ).alias("subject"),
        when(is_renderable, body).alias("body"),
    )


def render_emails(alerts: DataFrame, alert_kind: str) -> DataFrame:
    """Render an HTML email to the customer for each alert of the given kind.

    An alert that is missing its amount or either over-limit value cannot be rendered and gets a
    null subject and body.
    """
    id_cols = [
        (col(name) if name in alerts.columns else lit(None)).cast("string").alias(name)
        for name in ("alert_id", "transaction_id", "customer_id", "watchlist_id")
    ]
    return alerts.select(
        lit(alert_kind).alias("alert_kind"),
        *id_cols,
        col("customer_email").alias("recipient"),
        *_build_email_columns(alert_kind),
    )


def render_notices(alerts: DataFrame, alert_kind: str) -> DataFrame:
    """Render a one-line plain-text notice for each alert of the given kind. Never includes the card number."""
    opening = _NOTICE_OPENINGS[alert_kind]
    amount_text = when(
        col("amount").isNotNull(), concat(lit("for "), _format_with_currency("amount"))
    )
    return alerts.select(
        lit(alert_kind).alias("alert_kind"),
        "transaction_id",
        "customer_id",
        "customer_email",
        lit(opening).alias("subject"),
        concat_ws(
            " ", lit(f"{opening}: transaction"), "transaction_id", amount_text
        ).alias("body"),
    )


def address_by_email(notices: DataFrame) -> DataFrame:
    """Set each notice's recipient to the email address on its alert."""
    return notices.withColumn("recipient", col("customer_email"))


def address_by_device(notices: DataFrame, customers: DataFrame) -> DataFrame:
    """Set each notice's recipient to the trusted device on the customer's current record."""
    devices = customers.select(
        "customer_id", col("trusted_device_id").alias("recipient")
    )
    return lookup_join(notices, devices, "customer_id", "left")


def address_to_room(notices: DataFrame, room: str) -> DataFrame:
    """Set every notice's recipient to the given chat room."""
    return notices.withColumn("recipient", lit(room))


def deliver(messages: DataFrame, sender: Sender) -> DataFrame:
    """Send each rendered message with ``sender`` and add ``delivery_status`` and ``error``.

    ``messages`` needs ``recipient``, ``subject``, ``body`` and ``attempt``. One failure does not
    affect the other messages. A retried task resends its messages, so delivery is at-least-once;
    ``message_key`` is an idempotency key that lets a provider deduplicate them.
    """

    def try_send(message: Mapping[str, Any]) -> str | None:
        try:
            if message["body"] is not None:
                sender(message)
        except Exception as exc:
            return f"{type(exc).__name__}: {exc}"
        return None

    @arrow_udf("string")
    def send_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [try_send(message) for message in batch.to_pylist()], pa.string()
        )

    message_key = md5(to_json(struct("recipient", "subject", "body"))).alias(
        "message_key"
    )
    message = struct(message_key, "attempt", "recipient", "subject", "body")
    status = (
        when(col("body").isNull(), UNRENDERABLE)
        .when(col("error").isNull(), SENT)
        .otherwise(FAILED)
    )
    # Mark the UDF as non-deterministic so that the optimizer never evaluates it twice.
    results = messages.withColumn("error", send_batch.asNondeterministic()(message))
    return results.withColumn("delivery_status", status)


def count_deliveries_by_status(
    deliveries: DataFrame, count_col: Column | None = None
) -> DataFrame:
    """Count messages per delivery status, reporting zero for statuses that do not occur."""
    count_col = lit(1) if count_col is None else count_col
    totals = [
        zeroifnull(F.sum(when(col("delivery_status") == status, count_col))).alias(
            status
        )
        for status in STATUSES
    ]
    return deliveries.agg(*totals).unpivot(
        [], list(STATUSES), "delivery_status", "message_count"
    )

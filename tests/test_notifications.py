"""Tests for notification rendering and delivery. Addresses, credentials and markup are fake; nothing is actually sent."""

import json
import smtplib
import uuid
from collections import Counter
from unittest.mock import MagicMock

import pytest
from pyspark.errors import StreamingQueryException

from fraudlens import schemas
from fraudlens.jobs import notify
from fraudlens.operators import alerts, conform, notifications
from fraudlens.operators.notifications import (
    FRAUD_CARD,
    HIGH_VALUE,
    make_dry_run_sender,
)
from fraudlens.sources.mail import MailSender
from fraudlens.storage import tables
from fraudlens.streaming.runs import await_queries
from tests.samples import (
    customer,
    make_watchlist_file,
    make_dataframe,
    drop_last_commit,
    make_auth_record,
    values,
)

CARD = "4000123412341234"


def make_recording_sender(sender, folder):
    """Wrap a sender to record each call in a file, since it runs in another process."""

    def send(message):
        (folder / f"{uuid.uuid4().hex}.json").write_text(json.dumps(message))
        sender(message)

    return send


def read_recorded_calls(folder):
    return [json.loads(file.read_text()) for file in folder.glob("*.json")]


@pytest.fixture
def alerted(spark, warehouse):
    """Return a warehouse with alerts for a valid, a greylisted and an invalid address, plus one unrenderable alert."""
    customers = [
        customer("good"),
        customer("slow", email="a@slow.example"),
        customer("bad", email="nowhere"),
        customer("zero", transaction_limit=0.0),
    ]
    auth_records = [
        make_auth_record(customer_id=row["customer_id"], amount=150.0, card_number=CARD)
        for row in customers
    ]
    alerts_df = alerts.high_value_alerts(
        make_dataframe(spark, schemas.LOGGED_TRANSACTION_SCHEMA, auth_records),
        make_dataframe(spark, schemas.CUSTOMER_CHANGE_SCHEMA, customers),
    )
    warehouse.append(tables.HIGH_VALUE_ALERTS, alerts_df, batch_id=0)
    return warehouse


def test_emails_render_alert_details_with_html_escaping(spark):
    transaction = make_auth_record(
        amount=1234.125, currency=None, merchant_name="Tom & <b>Co</b>", city=None
    )
    alerts_df = alerts.card_alerts(
        make_dataframe(spark, schemas.LOGGED_TRANSACTION_SCHEMA, [transaction]),
        conform.get_valid_entries(
            make_dataframe(
                spark,
                schemas.WATCHLIST_FILE_SCHEMA,
                [make_watchlist_file(reason_description='"x"')],
            )
        ),
        make_dataframe(
            spark,
            schemas.CUSTOMER_CHANGE_SCHEMA,
            [customer(first_name=None, last_name=None)],
        ),
    )
    (email,) = notifications.render_emails(alerts_df, FRAUD_CARD).collect()
    assert email.subject == "\U0001f6a8 Fraud Card Alert - 1,234.12"
    expected_fragments = [
        "Valued Customer",
        "Tom &amp; &lt;b&gt;Co&lt;/b&gt;",
        "<dd></dd>",
        "2025-01-10 12:00:00",
    ]
    expected_fragments += [
        transaction["transaction_id"],
        "1,134.12",
        "1134.1%",
        "HIGH",
        "&quot;x&quot;",
        "BLOCK",
    ]
    assert [text for text in expected_fragments if text not in email.body] == []


def test_replayed_batch_is_not_resent_or_double_counted(alerted, tmp_path):
    sender = make_recording_sender(make_dry_run_sender("@"), tmp_path)
    notify.send_all_emails(alerted, sender)
    drop_last_commit(alerted, f"letters_{HIGH_VALUE}")
    notify.send_all_emails(alerted, sender)
    assert len(read_recorded_calls(tmp_path)) == 3
    totals_df = notify.get_delivery_totals(alerted).filter("message_count > 0")
    assert dict(values(totals_df, "delivery_status", "message_count")) == dict(
        sent=2, failed=1, unrenderable=1
    )


def test_emails_are_retried_until_sent_or_dead_lettered(alerted, tmp_path):
    sender = make_recording_sender(
        make_dry_run_sender("@", greylisted=("@slow.example",)), tmp_path
    )
    notify.send_all_emails(alerted, sender)
    for _ in range(4):
        await_queries(notify.retry_failed_emails(alerted, sender))
    calls = read_recorded_calls(tmp_path)
    attempts = Counter(call["recipient"] for call in calls)
    assert attempts == {"ada@mail.example": 1, "a@slow.example": 2, "nowhere": 3}
    assert len({call["message_key"] for call in calls}) == 3
    assert values(alerted.read(tables.NOTIFICATION_DEAD_LETTERS), "customer_id") == [
        "bad",
        "zero",
    ]


def test_failing_channel_does_not_block_other_channels(alerted):
    def fail_recipient_lookup(_):
        raise LookupError("the directory is down")

    channels = [
        notify.NotificationChannel(
            "push", fail_recipient_lookup, make_dry_run_sender()
        ),
        notify.NotificationChannel(
            "email", notifications.address_by_email, make_dry_run_sender("@")
        ),
    ]
    with pytest.raises(StreamingQueryException, match="the directory is down"):
        await_queries(
            *[notify.send_notifications(alerted, channel) for channel in channels]
        )
    outbox_rows = alerted.read(tables.CHANNEL_OUTBOX).collect()
    assert Counter(row.delivery_status for row in outbox_rows) == {
        "sent": 3,
        "failed": 1,
    }
    assert all(
        row.transaction_id in row.body and "150.00" in row.body and CARD not in row.body
        for row in outbox_rows
    )


def test_mail_sender_reuses_connection_and_reconnects_after_disconnect(monkeypatch):
    monkeypatch.setattr(smtplib, "SMTP", mock_smtp := MagicMock())
    server = mock_smtp.return_value
    server.send_message.side_effect = [
        None,
        None,
        smtplib.SMTPServerDisconnected(),
        None,
    ]
    sender = MailSender("smtp.example", "alerts@bank.example", "user", "made-up-secret")
    email = {
        "message_key": "k",
        "recipient": "ada@mail.example",
        "subject": "Hello",
        "body": "<p>Hi</p>",
    }
    for _ in range(3):
        sender(email)
    assert (server.starttls.call_count, server.login.call_count) == (2, 2)
    (sent_message,) = server.send_message.call_args.args
    assert (sent_message["To"], sent_message.get_content_type()) == (
        "ada@mail.example",
        "text/html",
    )
    assert "made-up-secret" not in repr(sender)
    with pytest.raises(ValueError, match="no usable address"):
        sender(email | {"recipient": None})

"""Tests for rebuilds, retention, replays and schema upgrades while ingestion keeps running."""

from dataclasses import replace
from datetime import timedelta

import pytest

from fraudlens.jobs import ingest, maintenance, reporting, retention
from fraudlens.jobs.schema_versions import TransactionSchema
from fraudlens.operators.quality import DROP, Rule
from fraudlens.operators.repairs import STANDARD_REPAIRS
from fraudlens.plans.monitoring import monitoring_with_retention
from fraudlens.schemas import TRANSACTION_SCHEMA
from fraudlens.sources.exports import EXPORT_SCHEMAS
from fraudlens.storage import tables
from fraudlens.storage.warehouse import Warehouse
from fraudlens.streaming.runs import await_queries
from tests.comparing import assert_same_rows
from tests.samples import (
    FileStreamSource,
    at,
    customer,
    make_watchlist_file,
    list_files,
    make_message,
    make_payload,
    get_executed_plan,
    raw_message,
    reopen_warehouse,
    values,
)

SECONDS_PER_DAY = 86_400


def die(*_, **__):
    raise OSError("lost the connection")


def ingest_to_silver(warehouse, stream) -> None:
    await_queries(ingest.ingest_messages(warehouse, stream))
    await_queries(ingest.load_silver_transactions(warehouse))


def test_message_ingested_during_rebuild_is_processed_once(
    job, warehouse, messages, files
):
    faulty_job = replace(job, transaction_rules=[Rule("bug", "currency = 'INR'", DROP)])
    faulty_job.run(messages.add(make_message(amount=101, currency="EUR")), files.stream)
    await_queries(
        ingest.ingest_messages(warehouse, messages.add(make_message(amount=102)))
    )
    maintenance.rebuild_from_bronze(warehouse)
    job.run(None, files.stream)
    assert values(warehouse.read(tables.SILVER_TRANSACTIONS), "amount") == [101, 102]
    assert values(warehouse.read(tables.HIGH_VALUE_ALERTS), "amount") == [101, 102]
    assert warehouse.read(tables.OUTBOX).count() == 1
    assert warehouse.read(tables.REJECTED_MESSAGES).isEmpty()


def test_reports_include_expired_transactions(job, warehouse, messages, files):
    old_messages = [
        make_message(n, amount=amount, merchant_name=f"M{n % 2}")
        for n, amount in enumerate([None, 100, 200, 600])
    ]
    late_message = make_message(5, customer_id="C2", amount=None) | {
        "msg_timestamp": at(40 * SECONDS_PER_DAY)
    }
    job.run(messages.add(*old_messages, late_message), files.stream)
    job.apply_retention(now=at(40 * SECONDS_PER_DAY))
    assert warehouse.read(tables.SILVER_TRANSACTIONS).isEmpty()
    post_retention_message = make_message(
        6, amount=20, merchant_name="M1", is_international=True
    ) | {"msg_timestamp": at(41 * SECONDS_PER_DAY)}
    job.run(
        messages.add(post_retention_message),
        files.add(make_watchlist_file(41 * SECONDS_PER_DAY)),
    )

    shared_columns = (
        "total_transactions",
        "avg_transaction_amount",
        "max_transaction_amount",
        "unique_merchants",
    )
    count_columns = (
        "international_transaction_count",
        "high_value_alert_count",
        "fraud_alert_count",
    )
    for action in (lambda: None, job.rebuild):
        action()
        daily_summary = values(
            warehouse.read(tables.DAILY_SUMMARY),
            *shared_columns,
            *count_columns,
            "unique_customers",
        )
        assert daily_summary == [(6, 230, 600, 3, 1, 3, 1, 2)]
        profile = values(
            warehouse.read(tables.RISK_PROFILE), *shared_columns, *count_columns
        )
        assert profile == [(1, None, None, 1, 0, None, None), (5, 230, 600, 2, 1, 3, 1)]


def test_retained_rows_are_counted_by_day_and_customer_in_one_scan(spark, tmp_path):
    before_cutoff = [
        make_message(0),
        *[make_message(20 * SECONDS_PER_DAY)] * 2,
        make_message(20 * SECONDS_PER_DAY, customer_id=None),
        raw_message(None),
    ]
    exports = {
        "transaction_messages": [
            *before_cutoff,
            make_message(41 * SECONDS_PER_DAY, customer_id="unknown", amount=None),
        ],
        "watchlist_files": [],
        # The last customer ID deliberately collides with a date key of the daily report.
        "customer_versions": [
            customer("C1"),
            customer("C1"),
            customer(None),
            customer("2025-01-30"),
        ],
    }
    for name, rows in exports.items():
        FileStreamSource(spark, tmp_path / f"{name}.parquet", EXPORT_SCHEMAS[name]).add(
            *rows
        )
    report_df = monitoring_with_retention(
        spark, str(tmp_path), cut=at(40 * SECONDS_PER_DAY)
    )
    assert (
        get_executed_plan(report_df).count(f".{tables.SILVER_TRANSACTIONS.name}[") == 1
    )
    assert values(
        report_df, "report", "report_key", "total_transactions", "retained_transactions"
    ) == [
        ("customer", "2025-01-30", None, 0),
        ("customer", "C1", 3, 2),
        ("daily", "2025-01-10", 1, 0),
        ("daily", "2025-01-30", 2, 2),
        ("daily", "2025-02-20", 1, 1),
    ]


def test_interrupted_retention_does_not_double_count(warehouse, messages, monkeypatch):
    ingest_to_silver(
        warehouse, messages.add(make_message(0), make_message(40 * SECONDS_PER_DAY))
    )
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Warehouse, "expire", die)
        retention.apply_retention(warehouse, now=at(40 * SECONDS_PER_DAY))
    ingest_to_silver(warehouse, messages.add(make_message(1)))
    reporting.refresh_daily_summary(warehouse)
    summary_before = warehouse.read(tables.DAILY_SUMMARY).toArrow()
    assert sorted(summary_before["total_transactions"].to_pylist()) == [1, 2]

    retention.apply_retention(
        warehouse, keep=timedelta(days=300), now=at(40 * SECONDS_PER_DAY)
    )
    files_before = list_files(warehouse)
    retention.apply_retention(warehouse, now=at(40 * SECONDS_PER_DAY))
    assert list_files(warehouse) == files_before
    assert warehouse.read(tables.SILVER_TRANSACTIONS).count() == 1
    reporting.refresh_daily_summary(warehouse)
    assert_same_rows(warehouse.read(tables.DAILY_SUMMARY).toArrow(), summary_before)


def test_quarantine_replay_alerts_once_across_retries_and_rebuilds(
    job, warehouse, messages, files, monkeypatch
):
    repairable = make_payload(
        amount=101, transaction_timestamp="10/01/2025 12:00"
    ).replace("customer_id", "Customer_ID")
    unrepairable = make_payload(
        transaction_id=None, transaction_timestamp="10/01/2025 12:00"
    )
    job.run(
        messages.add(
            make_message(amount=5), raw_message(repairable), raw_message(unrepairable)
        ),
        files.stream,
    )
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Warehouse, "replace", die)
        maintenance.replay_quarantine(warehouse, STANDARD_REPAIRS)

    job.replay_quarantine()
    quarantine = values(
        warehouse.read(tables.REJECTED_MESSAGES), "raw_value", "failed_rules"
    )
    assert quarantine == [(unrepairable, ["valid_transaction_id"])]
    assert values(
        warehouse.read(tables.DAILY_SUMMARY),
        "total_transactions",
        "high_value_alert_count",
    ) == [(2, 1)]
    for action in (
        lambda: maintenance.replay_quarantine(warehouse, STANDARD_REPAIRS),
        job.rebuild,
    ):
        action()
        silver_rows = values(
            warehouse.read(tables.SILVER_TRANSACTIONS),
            "amount",
            "kafka_key",
            "transaction_timestamp",
        )
        assert silver_rows == [(5, "key", at(0)), (101, "key", at(0))]
    assert (
        warehouse.read(tables.OUTBOX).count()
        == warehouse.read(tables.REJECTED_MESSAGES).count()
        == 1
    )
    assert repairable in values(warehouse.read(tables.BRONZE_TRANSACTIONS), "value")


def test_schema_upgrades_backfill_rows_and_survive_retention_and_new_sessions(
    spark, warehouse, messages
):
    fields = dict(TRANSACTION_SCHEMA)
    for amount, new_fields in enumerate(
        [{"app_build": "long"}, {"seen": "struct<at timestamp, ok boolean>"}, {}]
    ):
        message = make_message(
            amount=amount,
            app_build=7,
            seen={"at": "2025-01-10T12:00:00Z", "ok": "true"},
        )
        ingest_to_silver(
            warehouse, messages.add(message, make_message(-40 * SECONDS_PER_DAY))
        )
        fields |= new_fields
        schema = maintenance.upgrade_schema(warehouse, fields)
    retention.apply_retention(reopened := reopen_warehouse(warehouse), now=at(0))
    assert schema == TransactionSchema.newest(reopened) and schema.version == 3
    silver_df = spark.table(f"{reopened.database}.silver_transactions").select(
        "*", "seen.*"
    )
    actual = values(
        silver_df, "amount", "first_schema_version", "app_build", "at", "ok"
    )
    assert actual == [(amount, amount + 1, 7, at(0), None) for amount in range(3)]


def test_incompatible_schema_is_rejected_without_side_effects(warehouse, messages):
    ingest_to_silver(warehouse, messages.add(make_message()))
    files_before = list_files(warehouse)
    without_city = {
        name: dtype for name, dtype in TRANSACTION_SCHEMA.items() if name != "city"
    }
    changes = [
        {"amount": "string"},
        {"Amount": "double"},
        {"msg_offset": "bigint"},
        {"map": "map<string,int>"},
    ]
    for fields in [
        without_city,
        *({**TRANSACTION_SCHEMA, **change} for change in changes),
    ]:
        with pytest.raises(ValueError):
            maintenance.upgrade_schema(warehouse, fields)
    assert (
        list_files(warehouse) == files_before
        and TransactionSchema.newest(warehouse).version == 1
    )

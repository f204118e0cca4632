"""Tests for the ingestion streams and the monitoring job across runs, crashes and repairs."""

from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from fraudlens import schemas
from fraudlens.jobs import alerting, dimensions, ingest, notify, reporting
from fraudlens.jobs.monitoring import MonitoringJob, get_output_totals
from fraudlens.operators.notifications import make_dry_run_sender
from fraudlens.operators.quality import DROP, Rule
from fraudlens.sources.broker import TopicFolder
from fraudlens.storage import tables
from fraudlens.streaming.runs import AVAILABLE_NOW_TRIGGER, await_queries
from tests.comparing import assert_same_rows
from tests.samples import (
    FileStreamSource,
    at,
    customer,
    make_watchlist_file,
    list_files,
    drop_last_commit,
    make_message,
    raw_message,
    values,
)

SECONDS_PER_DAY = 86_400


def test_job_requires_published_customers(warehouse, messages, files):
    with pytest.raises(RuntimeError, match="publish the customers"):
        MonitoringJob(warehouse, make_dry_run_sender()).run(
            messages.stream, files.stream
        )


def test_runs_are_incremental_and_crash_recovery_is_idempotent(
    job, warehouse, messages, files, changes
):
    initial_messages = [
        make_message(0, amount=100),
        make_message(SECONDS_PER_DAY, card_number="0002"),
        make_message(2 * SECONDS_PER_DAY, card_number="0003"),
    ]
    job.run(
        messages.add(*initial_messages, raw_message(None)),
        files.add(make_watchlist_file()),
    )
    unchanged_files = set(warehouse.read(tables.DAILY_SUMMARY).inputFiles())

    # Add a new customer and a watchlist entry that matches only the second day's transaction.
    await_queries(
        ingest.publish_customers(
            warehouse, changes.add(customer("C3", transaction_limit=1.0))
        )
    )
    new_customer_message = make_message(
        3 * SECONDS_PER_DAY, customer_id="C3", card_number="0009"
    )
    job.run(
        messages.add(new_customer_message),
        files.add(
            make_watchlist_file(
                -9 * SECONDS_PER_DAY, watchlist_id="WL2", entity_id="0002"
            )
        ),
    )
    unchanged_files &= set(warehouse.read(tables.DAILY_SUMMARY).inputFiles())
    assert {
        file.partition("transaction_date=")[2][:10] for file in unchanged_files
    } == {"2025-01-10", "2025-01-12"}
    assert values(warehouse.read(tables.HIGH_VALUE_ALERTS), "customer_id") == [
        "C1",
        "C3",
    ]
    assert values(warehouse.read(tables.CARD_ALERTS), "watchlist_id") == ["WL1", "WL2"]
    assert values(warehouse.read(tables.DAILY_SUMMARY), "fraud_alert_count") == [
        None,
        None,
        1,
        1,
    ]

    totals = get_output_totals(warehouse).toArrow()
    for checkpoint_path in warehouse.root.find("checkpoints/*"):
        drop_last_commit(warehouse, checkpoint_path.removeprefix("checkpoints/"))
    job.run(messages.stream, files.stream)
    assert_same_rows(get_output_totals(warehouse).toArrow(), totals)
    outcomes_df = warehouse.read(tables.RULE_OUTCOMES).filter(
        "rule_name = 'valid_timestamp'"
    )
    assert values(outcomes_df, "passed_rows", "failed_rows") == [(1, 0), (3, 1)]
    assert warehouse.read(tables.REJECTED_MESSAGES).count() == 1


def test_micro_batch_is_parsed_by_only_one_write(warehouse, messages, monkeypatch):
    started_after_outcomes = {}
    original_write = warehouse._write

    def spy_write(table, *args, **kwargs):
        started_after_outcomes[table] = warehouse.has_batch(
            tables.RULE_OUTCOMES, 0, ingest.TRANSACTIONS
        )
        original_write(table, *args, **kwargs)

    input_messages = [
        *[make_message(amount=1)] * 2,
        make_message(customer_id=None),
        raw_message(None),
        raw_message(""),
    ]
    await_queries(ingest.ingest_messages(warehouse, messages.add(*input_messages)))
    monkeypatch.setattr(warehouse, "_write", spy_write)
    await_queries(ingest.load_silver_transactions(warehouse))
    assert [
        table
        for table, started_after in started_after_outcomes.items()
        if not started_after
    ] == [tables.RULE_OUTCOMES]
    assert values(warehouse.read(tables.SILVER_TRANSACTIONS), "amount") == [1, 1]
    assert warehouse.read(tables.REJECTED_MESSAGES).count() == 3
    assert values(warehouse.read(tables.RULE_OUTCOMES), "failed_rows") == [
        2,
        2,
        2,
        2,
        3,
    ]


def test_run_after_rebuild_and_retention_processes_only_new_data(
    job, warehouse, messages, files
):
    faulty_job = MonitoringJob(
        warehouse, job.sender, transaction_rules=[Rule("bug", "currency = 'INR'", DROP)]
    )
    faulty_job.run(
        messages.add(
            make_message(0, amount=101),
            make_message(SECONDS_PER_DAY, amount=102, currency="EUR"),
        ),
        files.stream,
    )
    assert values(warehouse.read(tables.HIGH_VALUE_ALERTS), "amount") == [101]
    bronze_files = set(warehouse.read(tables.BRONZE_TRANSACTIONS).inputFiles())
    job.rebuild()
    assert set(warehouse.read(tables.BRONZE_TRANSACTIONS).inputFiles()) == bronze_files

    job.apply_retention(keep=timedelta(days=1), now=at(2 * SECONDS_PER_DAY))
    job.run(
        messages.add(make_message(2 * SECONDS_PER_DAY, amount=103)),
        files.add(make_watchlist_file()),
    )
    assert warehouse.read(tables.BRONZE_TRANSACTIONS).count() == 2
    assert values(warehouse.read(tables.SILVER_TRANSACTIONS), "amount") == [102, 103]
    assert values(warehouse.read(tables.HIGH_VALUE_ALERTS), "amount") == [101, 102, 103]
    assert values(warehouse.read(tables.CARD_ALERTS), "amount") == [102, 103]


def test_incremental_risk_profile_matches_full_refresh(warehouse, messages, changes):
    def run(new_messages, new_customers):
        await_queries(ingest.ingest_messages(warehouse, messages.add(*new_messages)))
        await_queries(
            ingest.load_silver_transactions(warehouse),
            ingest.publish_customers(warehouse, changes.add(*new_customers)),
        )
        reporting.update_risk_profile(warehouse)

    run(
        [make_message(customer_id=customer_id) for customer_id in ("C1", "C2", "C3")],
        [customer("C1"), customer("C2")],
    )
    run(
        [make_message(customer_id="C1")],
        [customer("C3"), customer("C1", risk_score=50.0)],
    )
    incremental_profile = warehouse.read(tables.RISK_PROFILE).toArrow()
    reporting.refresh_risk_profile(warehouse)
    assert_same_rows(incremental_profile, warehouse.read(tables.RISK_PROFILE).toArrow())
    assert values(warehouse.read(tables.TIER_CHANGES), "customer_id", "new_tier") == [
        ("C1", "MEDIUM")
    ]


def test_live_alerts_use_latest_published_customers(warehouse, messages, changes):
    for new_customer_id in ("C1", "C2"):
        await_queries(
            ingest.publish_customers(warehouse, changes.add(customer(new_customer_id)))
        )
        messages.add(
            *[
                make_message(customer_id=customer_id, amount=100)
                for customer_id in ("C1", "C2")
            ]
        )
        await_queries(
            alerting.stream_live_alerts(
                warehouse, messages.stream, AVAILABLE_NOW_TRIGGER
            )
        )
    assert values(warehouse.read(tables.LIVE_HIGH_VALUE_ALERTS), "customer_id") == [
        "C1",
        "C1",
        "C2",
    ]


def test_live_alerts_record_latency_and_emails_are_deduplicated_across_paths(
    job, warehouse, messages, files
):
    def run_live_path():
        await_queries(
            alerting.stream_live_alerts(
                warehouse, messages.stream, AVAILABLE_NOW_TRIGGER
            )
        )
        await_queries(
            notify.send_emails(
                warehouse, notify.LIVE_HIGH_VALUE, job.sender, connections=1
            )
        )

    sent_at = datetime.now(UTC)
    messages.add(
        make_message(amount=101, transaction_id="first") | {"msg_timestamp": sent_at}
    )
    run_live_path()
    (alert,) = warehouse.read(tables.LIVE_HIGH_VALUE_ALERTS).collect()
    assert (
        0
        < alert.seconds_in_stream
        < alert.seconds_since_arrival
        < (datetime.now(UTC) - sent_at).total_seconds()
    )
    job.run(
        messages.add(make_message(amount=102, transaction_id="second")), files.stream
    )
    run_live_path()
    emails = values(warehouse.read(tables.OUTBOX), "transaction_id", "alert_kind")
    assert emails == [("first", "live_high_value"), ("second", "high_value")]


def test_rows_written_are_proportional_to_changed_customers(warehouse, changes):
    for count in (3000, 100):
        files_before = list_files(warehouse)
        changes.add(
            *[customer(f"C{n}", transaction_limit=float(count)) for n in range(count)]
        )
        await_queries(
            dimensions.upsert_customers(warehouse, changes.stream),
            dimensions.track_customer_history(warehouse, changes.stream),
        )
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in list_files(warehouse) - files_before
        )
        == 100 + 2 * 100
    )
    assert (
        values(warehouse.read(tables.CURRENT_CUSTOMERS), "transaction_limit")
        == [100] * 100 + [3000] * 2900
    )


def test_batch_limit_splits_triggered_run_into_micro_batches(
    spark, warehouse, tmp_path
):
    topic = FileStreamSource(spark, tmp_path / "topic", schemas.MESSAGE_SCHEMA)
    for second in range(3):
        topic.add(make_message(second))
    await_queries(
        ingest.ingest_messages(
            warehouse, TopicFolder(str(topic.folder)).read(spark, batch_limit=2)
        )
    )
    assert values(warehouse.scan(tables.BRONZE_TRANSACTIONS), "batch_id") == [0, 0, 1]


def test_first_run_freezes_watchlist_schema(warehouse, files):
    fields = [name for name in schemas.WATCHLIST_FIELDS if name != "city"]
    await_queries(
        ingest.ingest_watchlist(warehouse, files.add(make_watchlist_file()), fields)
    )
    await_queries(
        ingest.ingest_watchlist(warehouse, files.add(make_watchlist_file(city="Pune")))
    )
    bronze_df = warehouse.read(tables.BRONZE_WATCHLIST)
    assert values(bronze_df, "city", "rescued_keys") == [(None, []), (None, ["city"])]


def test_inferred_schema_can_be_reloaded(warehouse, files):
    files.add(
        make_watchlist_file(score=1, count=2, tags=["a"]),
        make_watchlist_file(score=1.5, count=None),
    )
    ingest.infer_watchlist_schema(warehouse, files.snapshot())
    dtypes = {
        field.name: field.dataType.simpleString()
        for field in ingest.load_inferred_schema(warehouse)
    }
    assert (
        dtypes.items()
        >= {"score": "double", "count": "bigint", "tags": "variant"}.items()
    )


def test_late_customer_change_splits_validity_period_without_becoming_current(
    warehouse, changes
):
    first, late, last = [
        customer(transaction_limit=float(n), update_timestamp=at(n)) for n in (1, 2, 3)
    ]
    for batch in ([first, last], [late, last, customer(age=0, update_timestamp=at(9))]):
        changes.add(*batch)
        await_queries(
            dimensions.upsert_customers(warehouse, changes.stream),
            dimensions.track_customer_history(warehouse, changes.stream),
        )
    drop_last_commit(warehouse, tables.CUSTOMER_HISTORY.name)
    await_queries(dimensions.track_customer_history(warehouse, changes.stream))
    assert values(warehouse.read(tables.CURRENT_CUSTOMERS), "transaction_limit") == [
        3.0
    ]
    history = values(
        warehouse.read(tables.CUSTOMER_HISTORY),
        "version_number",
        "valid_from",
        "valid_to",
    )
    assert history == [(1, at(1), at(2)), (2, at(2), at(3)), (3, at(3), None)]


def test_late_watchlist_file_turns_duplicate_into_new_version(warehouse, files):
    for batch in (
        [make_watchlist_file(), make_watchlist_file() | {"modified_at": at(9)}],
        [make_watchlist_file(5, status="INACTIVE")],
    ):
        await_queries(ingest.ingest_watchlist(warehouse, files.add(*batch)))
        await_queries(ingest.load_silver_watchlist(warehouse))
        await_queries(
            dimensions.track_entry_history(warehouse),
            dimensions.upsert_entries(warehouse),
        )
    history = values(warehouse.read(tables.WATCHLIST_HISTORY), "known_from", "status")
    assert history == [(at(0), "ACTIVE"), (at(5), "INACTIVE"), (at(9), "ACTIVE")]
    assert values(warehouse.read(tables.CURRENT_WATCHLIST), "status") == ["ACTIVE"]

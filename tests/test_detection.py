"""Tests that streams with per-customer state are unaffected by batch boundaries, restarts or crashes."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, session_window

from fraudlens import schemas
from fraudlens.jobs import alerting, detection
from fraudlens.operators.conform import get_valid_log_records
from fraudlens.operators.scoring import EVENT_ORDER, score_transactions
from fraudlens.storage import tables
from fraudlens.streaming import bursts, history
from fraudlens.streaming.runs import await_queries
from tests.comparing import assert_dataframes_equal
from tests.samples import (
    at,
    generate_skewed_log,
    customer,
    make_dataframe,
    drop_last_commit,
    make_message,
    make_auth_record,
    values,
)


@pytest.fixture
def customers(spark):
    return make_dataframe(
        spark, schemas.CUSTOMER_CHANGE_SCHEMA, [customer("C0"), customer("C1")]
    )


def run_batches_with_replay(warehouse, table, source, batches, start_query):
    """Process each batch, drop its commit and restart to force a replay, then return the output table."""
    for rows in batches:
        await_queries(start_query(source.add(*rows)))
        drop_last_commit(warehouse, table.name)
        await_queries(start_query(source.stream))
    return warehouse.read(table)


def test_streaming_scores_match_batch_when_tied_timestamps_span_micro_batches(
    spark, warehouse, log, customers, tiny_slices
):
    merchants_df = make_dataframe(
        spark, schemas.MERCHANT_SCHEMA, [{"merchant_id": "M1", "merchant_risk": "HIGH"}]
    )
    tied_records = [make_auth_record(-1, customer_id="C0") for _ in range(8)]
    rows = [
        row
        for row in generate_skewed_log(400, seed=7)
        if row["transaction_id"] is not None
    ]
    rows = sorted(
        tied_records + rows, key=lambda row: [row[name] for name in EVENT_ORDER]
    )
    stream_scores_df = run_batches_with_replay(
        warehouse,
        tables.STREAM_SCORES,
        log,
        [rows[:4], rows[4:200][::-1], rows[200:]],
        lambda stream: detection.score_stream(
            warehouse, stream, customers, merchants_df
        ),
    )
    assert_dataframes_equal(
        stream_scores_df,
        score_transactions(
            get_valid_log_records(log.snapshot()), customers, merchants_df
        ),
    )


def test_arrival_order_flags_use_arrival_time(warehouse, log):
    first_batch = [
        make_auth_record(offset_seconds, city="Delhi") for offset_seconds in range(5)
    ]
    late_record = make_auth_record(-900, city="London", received_at=at(30))
    next_record = make_auth_record(5, received_at=at(31))
    flags_df = run_batches_with_replay(
        warehouse,
        tables.ARRIVAL_FLAGS,
        log,
        [first_batch, [late_record, next_record]],
        lambda stream: detection.flag_in_arrival_order(warehouse, stream),
    )
    flags = [
        row[1:]
        for row in values(flags_df, "record_id", "impossible_travel", "velocity")
    ]
    assert flags == [(False, False)] * 5 + [(True, True), (False, False)]


def test_suppressed_alerts_do_not_extend_cooldown(spark, warehouse, log):
    watchlist_df = make_dataframe(
        spark, {"entity_id": "string"}, [{"entity_id": "0001"}] * 2
    )
    decisions_df = run_batches_with_replay(
        warehouse,
        tables.COOLDOWN_DECISIONS,
        log,
        [
            [
                make_auth_record(0),
                make_auth_record(0),
                make_auth_record(9, card_number="other"),
            ],
            [make_auth_record(3599), make_auth_record(3600), make_auth_record(3601)],
        ],
        lambda stream: detection.throttle_alerts(warehouse, stream, watchlist_df),
    )
    assert [
        held_count for _, held_count in values(decisions_df, "record_id", "held_count")
    ] == [0, 1, 2, 0, 1]


def test_chunking_hot_key_preserves_cooldown_decisions(spark, tiny_slices):
    alerts_df = make_dataframe(
        spark,
        schemas.LOGGED_TRANSACTION_SCHEMA,
        [make_auth_record(7 * n) for n in range(120)],
    )
    empty_state_df = make_dataframe(
        spark, {"customer_id": "string", **history.COOLDOWN_STATE_SCHEMA}, []
    )
    decisions_df = history.cooldown_decisions(
        alerts_df, empty_state_df, timedelta(seconds=60), chunk_size=50
    )
    assert [
        held_count for _, held_count in values(decisions_df, "record_id", "held_count")
    ] == [n % 9 for n in range(120)]


def test_devices_are_numbered_in_arrival_order(warehouse, log, customers):
    late_records = [
        make_auth_record(-50, device_id=device, received_at=at(9))
        for device in ("D2", "D1", None)
    ]
    devices_df = run_batches_with_replay(
        warehouse,
        tables.FIRST_SEEN_DEVICES,
        log,
        [[make_auth_record(0, device_id="D2")], late_records],
        lambda stream: detection.report_new_devices(warehouse, stream, customers),
    )
    assert values(
        devices_df, "device_number", "device_id", "transaction_timestamp", "is_trusted"
    ) == [
        (1, "D2", at(0), False),
        (2, "D1", at(-50), True),
    ]


def test_deduplication_evaluates_only_first_occurrence_of_transaction(
    warehouse, messages, customers
):
    originals = [
        make_message(transaction_id="A", amount=200),
        make_message(transaction_id="B", amount=1),
    ]
    duplicates = [
        make_message(transaction_id=transaction_id, amount=300)
        | {"msg_timestamp": at(10**7)}
        for transaction_id in "AB"
    ]
    alerts_df = run_batches_with_replay(
        warehouse,
        tables.DEDUPLICATED_ALERTS,
        messages,
        [originals, [*duplicates, make_message(1, transaction_id="A", amount=400)]],
        lambda stream: alerting.raise_deduplicated_alerts(warehouse, stream, customers),
    )
    assert values(alerts_df, "transaction_id", "amount") == [("A", 200), ("A", 400)]


def test_bursts_match_session_windows(spark):
    transactions_df = get_valid_log_records(
        make_dataframe(
            spark, schemas.LOGGED_TRANSACTION_SCHEMA, generate_skewed_log(1500, seed=4)
        )
    )
    sessions_df = transactions_df.groupBy(
        "customer_id", session_window("transaction_timestamp", "1 minute")
    ).agg(
        F.min("transaction_timestamp").alias("burst_start"),
        F.max("transaction_timestamp").alias("burst_end"),
        count("*").alias("transaction_count"),
        count_if(col("amount").between(5, 20)).alias("small_count"),
        count_distinct("merchant_id").alias("merchant_count"),
        F.sum("amount").alias("total_amount"),
    )
    bursts_df = bursts.get_closed_bursts(
        bursts.BurstDetector().merge(bursts.to_partial_bursts(transactions_df))
    )
    assert not bursts_df.isEmpty()
    assert_dataframes_equal(bursts_df, sessions_df.filter("transaction_count >= 4"))


def test_burst_stays_open_until_watermark_passes(warehouse, log):
    batch_with_gap = [
        make_auth_record(0),
        make_auth_record(60),
        make_auth_record(180),
        make_auth_record(700, customer_id="C2"),
    ]
    gap_fill_and_late_records = [
        make_auth_record(120, merchant_id="M2"),
        make_auth_record(99),
        make_auth_record(9000, customer_id="C2"),
    ]
    bursts_df = run_batches_with_replay(
        warehouse,
        tables.BURSTS,
        log,
        [batch_with_gap, gap_fill_and_late_records],
        lambda stream: detection.report_bursts(warehouse, stream),
    )
    burst_rows = values(
        bursts_df, "burst_start", "burst_end", "transaction_count", "merchant_count"
    )
    assert burst_rows == [(at(0), at(180), 4, 2)]
    state_metrics = values(
        warehouse.read(tables.STREAM_STATE),
        "micro_batch",
        "rows_held",
        "rows_dropped_late",
    )
    assert state_metrics == [(0, 3, 0), (1, 1, 1)]


def test_card_testing_windows_are_written_once_when_closed(warehouse, log):
    def make_charge(offset_seconds, card_number, **changes):
        return make_auth_record(
            offset_seconds, **{"card_number": card_number, "amount": 5.0} | changes
        )

    first_batch = [
        make_charge(0, "A"),
        make_charge(1, "A"),
        make_charge(2, "B", status="failed"),
        make_charge(3, "X", amount=21.0),
    ]
    windows_df = run_batches_with_replay(
        warehouse,
        tables.CARD_TESTING_WINDOWS,
        log,
        [first_batch, [make_charge(300, "C"), make_charge(9000, "D")]],
        lambda stream: detection.report_card_testing(warehouse, stream),
    )
    counts = values(
        windows_df, "window_start", "card_count", "transaction_count", "declined_count"
    )
    assert counts == [(at(0), 3, 4, 1)]


def test_cooldown_reads_state_only_for_customers_in_batch(
    spark, warehouse, log, monkeypatch
):
    def spy_cooldown_decisions(alerts_df, state_df, cooldown):
        state_reads.append(values(state_df, "customer_id"))
        return original_cooldown_decisions(alerts_df, state_df, cooldown)

    state_reads = []
    original_cooldown_decisions = history.cooldown_decisions
    monkeypatch.setattr(history, "cooldown_decisions", spy_cooldown_decisions)
    watchlist_df = make_dataframe(
        spark, {"entity_id": "string"}, [{"entity_id": "0001"}]
    )
    for customer_ids in ("ABC", "BD"):
        await_queries(
            detection.throttle_alerts(
                warehouse,
                log.add(
                    *[
                        make_auth_record(customer_id=customer_id)
                        for customer_id in customer_ids
                    ]
                ),
                watchlist_df,
            )
        )
    assert state_reads == [[], ["B"]]

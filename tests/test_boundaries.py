"""Boundary tests that run plans on small inputs and check hand-calculated results."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from fraudlens.plans import audits, investigations, reports, scores
from fraudlens.sources.exports import EXPORT_SCHEMAS
from tests.samples import (
    make_arrow_table,
    at,
    customer,
    make_watchlist_file,
    make_message,
    make_payload,
    raw_message,
    make_auth_record,
    values,
)

SECONDS_PER_DAY = 86_400


@pytest.fixture
def run(spark, tmp_path):
    def run_plan(plan, **rows_by_table):
        for table, schema in EXPORT_SCHEMAS.items():
            pq.write_table(
                make_arrow_table(schema, rows_by_table.get(table, [])),
                tmp_path / f"{table}.parquet",
            )
        return plan(spark, str(tmp_path))

    return run_plan


def test_outlier_requires_ten_varying_amounts_and_z_score_above_three(run):
    # Mean is 10 and the squared deviations sum to 36, so the sample standard deviation (n=10) is 2.
    baseline = [7, 7, 13, 13, 10, 10, 10, 10, 10, 10]
    amounts_by_customer = {
        "above": [*baseline, -5, 0, 17],
        "exactly": [*baseline, 16],
        "too_new": [*baseline[:9], 1000],
        "constant": [0.1] * 10 + [1000],
        "forgotten": [5] + [10] * 50 + [1000],
    }
    log = [
        make_auth_record(i, customer_id=customer_id, amount=float(amount))
        for customer_id, amounts in amounts_by_customer.items()
        for i, amount in enumerate(amounts)
    ]
    result_df = run(investigations.amount_outliers, card_transactions=log)
    assert values(result_df, *result_df.columns[1:]) == [
        pytest.approx(("above", 17, 10, 10, 2, 3.5))
    ]


def test_rolling_limit_breach_includes_exact_limit_and_24_hour_boundary(run):
    payments_by_customer = {
        "in_time": [
            (0, 0.1),
            (1, 0.7),
            (SECONDS_PER_DAY, 99.2),
            (SECONDS_PER_DAY, 1.0),
        ],
        "too_late": [(0, 60.0), (SECONDS_PER_DAY + 1, 60.0)],
        "too_little": [(0, 50.0), (1, 49.9999)],
        "not_split": [(0, 10.0), (1, 100.0)],
    }
    log = [
        make_auth_record(t, customer_id=customer_id, amount=amount)
        for customer_id, payments in payments_by_customer.items()
        for t, amount in payments
    ]
    result_df = run(
        investigations.rolling_limit_breaches,
        card_transactions=log,
        customer_versions=map(customer, payments_by_customer),
    )
    assert values(
        result_df, "customer_id", "amount", "window_count", "window_amount"
    ) == [("in_time", 99.2, 3, 100)]


def test_as_of_limit_applies_from_update_time_without_fallback_on_null(run):
    limits = {0: 100.0, 10: 200.0, 20: None, 30: 0.0}
    versions = [
        customer(transaction_limit=limit, update_timestamp=at(t))
        for t, limit in limits.items()
    ]
    log = [
        make_auth_record(t, amount=float(amount))
        for t, amount in [(-1, 999), (0, 100), (9, 150), (10, 150), (20, 999), (30, 5)]
    ]
    result_df = run(
        investigations.high_value_alerts_as_of,
        card_transactions=log,
        customer_versions=versions,
    )
    alerts = values(
        result_df, "transaction_timestamp", "amount_over_limit", "percent_over_limit"
    )
    assert alerts == [(at(0), 0, 100), (at(9), 50, 150), (at(30), 5, None)]


def test_transaction_at_watchlist_effective_time_counts_as_after_listing(run):
    log = [
        make_auth_record(-1, amount=10.0),
        make_auth_record(0, amount=20.0),
        make_auth_record(5, amount=None),
        make_auth_record(9, amount=-3.0),
    ]
    files = [
        make_watchlist_file(0),
        make_watchlist_file(10, watchlist_id="WL2"),
        make_watchlist_file(watchlist_id="WL3", watch_type="DEVICE"),
    ]
    result_df = run(
        investigations.watchlist_entry_exposure,
        card_transactions=log,
        watchlist_files=files,
    )
    exposure = values(result_df, "watchlist_id", *result_df.columns[3:])
    assert exposure == [
        ("WL1", 1, 10, 3, 17, at(0), at(9)),
        ("WL2", 4, 27, 0, 0, None, None),
    ]


def test_schema_drift_distinguishes_missing_from_null_and_groups_by_arrival_date(run):
    payloads = [
        make_payload(city=None),
        make_payload().replace('"city"', '"City"'),
        make_payload(card_number=1, amount="1"),
        "[]",
    ]
    messages = [
        raw_message(payload, SECONDS_PER_DAY / 2 - 1) for payload in payloads
    ] + [raw_message(None, SECONDS_PER_DAY / 2)]
    result_df = run(audits.payload_schema_drift, transaction_messages=messages)
    issues = [
        ("", "unreadable"),
        ("City", "unknown"),
        ("amount", "mistyped"),
        ("card_number", "mistyped"),
    ]
    expected_first_day = [
        (date(2025, 1, 10), *issue, 1, 0.25) for issue in [*issues, ("city", "missing")]
    ]
    assert values(result_df, *result_df.columns) == [
        *expected_first_day,
        (date(2025, 1, 11), "", "unreadable", 1, 1),
    ]


def test_spike_requires_five_alerts_and_more_than_twice_prior_week_average(run):
    alert_counts = {"doubled": (21, 6), "more": (17, 5), "too_few": (0, 4)}
    messages = [
        make_message(day * SECONDS_PER_DAY, merchant_category=category)
        for category, counts in alert_counts.items()
        for day, count in zip((0, 7), counts)
        for _ in range(count)
    ]
    result_df = run(
        reports.category_alert_spikes,
        transaction_messages=messages,
        watchlist_files=[make_watchlist_file()],
    )
    rows = values(result_df, "alert_date", "merchant_category", "baseline", "is_spike")
    assert {row[2:] for row in rows[:21]} == {(None, False)}
    assert [row[1:] for row in rows[21:]] == [
        ("doubled", 3, False),
        ("more", 17 / 7, True),
        ("too_few", 0, False),
    ]


def test_review_queue_keeps_top_100_by_score_amount_and_record_id(run):
    tied_records = [
        make_auth_record(customer_id=f"C{n:03}", is_international=True)
        for n in range(100)
    ]
    log = [
        make_auth_record(customer_id="no_amount", is_international=True, amount=None),
        *tied_records,
    ]
    log += [
        make_auth_record(customer_id="larger", is_international=True, amount=51.0),
        make_auth_record(SECONDS_PER_DAY, customer_id="C000"),
    ]
    log += [
        make_auth_record(0, customer_id="worst", is_international=True, amount=999.0),
        make_auth_record(600, customer_id="worst"),
    ]
    log += [
        make_auth_record(
            1200,
            customer_id="worst",
            is_international=True,
            device_id="new",
            amount=30.0,
        )
    ]
    customers = [
        customer(customer_id) for customer_id in {row["customer_id"] for row in log}
    ]
    result_df = run(
        scores.daily_review_queue, card_transactions=log, customer_versions=customers
    )
    queue = values(
        result_df, "queue_rank", "customer_id", "fraud_score", "amount", "flagged_count"
    )
    expected_ties = [(n + 3, f"C{n:03}", 25, 50, 1) for n in range(98)]
    assert queue == [(1, "worst", 45, 30, 2), (2, "larger", 25, 51, 1), *expected_ties]


def test_dominant_reason_has_highest_weight_with_ties_broken_by_rule_order(run):
    merchants = [
        {"merchant_id": "risky", "merchant_risk": "HIGH"},
        {"merchant_id": "banned", "is_blacklisted": True},
    ]
    log = [
        make_auth_record(0),
        make_auth_record(SECONDS_PER_DAY, merchant_id="risky", is_international=True),
    ]
    log += [
        make_auth_record(
            2 * SECONDS_PER_DAY,
            merchant_id="banned",
            amount=100_000.01,
            device_id="new",
        )
    ]
    customers = [customer()]
    result_df = run(
        scores.fraud_dominant_reasons,
        card_transactions=log,
        merchants=merchants,
        customer_versions=customers,
    )
    assert values(result_df, *result_df.columns[1:]) == [
        (50, "HIGH_RISK_MERCHANT", "HIGH_RISK_MERCHANT", 25, 2),
        (100, "HIGH_VALUE_TRANSACTION", "BLACKLISTED_MERCHANT", 60, 3),
    ]

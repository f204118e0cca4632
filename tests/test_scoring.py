"""Tests for fraud scoring, checked against a sequential reference implementation."""

from collections import defaultdict
from datetime import timedelta

import pytest

from fraudlens import schemas
from fraudlens.operators import conform
from fraudlens.operators.scoring import (
    EVENT_ORDER,
    WEIGHTS,
    VelocityThreshold,
    ScoringRules,
    score_transactions,
)
from fraudlens.session import session_settings
from tests.samples import (
    generate_skewed_log,
    customer,
    make_dataframe,
    make_auth_record,
    values,
)

CUSTOMERS = [
    customer(f"C{n}", trusted_device_id=f"D{n}" if n % 7 < 6 else None)
    for n in range(30)
]
MERCHANTS = [
    {"merchant_id": "M0", "merchant_risk": "HIGH"},
    {"merchant_id": "M1", "merchant_risk": "high", "is_blacklisted": False},
    {"merchant_id": "M2", "is_blacklisted": True},
]


def score(spark, log, rules=ScoringRules()):
    return score_transactions(
        conform.get_valid_log_records(
            make_dataframe(spark, schemas.LOGGED_TRANSACTION_SCHEMA, log)
        ),
        make_dataframe(spark, schemas.CUSTOMER_CHANGE_SCHEMA, CUSTOMERS),
        make_dataframe(spark, schemas.MERCHANT_SCHEMA, MERCHANTS),
        rules,
    )


def compute_reference_scores(log):
    trusted_devices = {
        row["customer_id"]: row["trusted_device_id"] for row in CUSTOMERS
    }
    valid_rows = [
        row
        for row in log
        if row["customer_id"] is not None and row["transaction_id"] is not None
    ]
    history_by_customer = defaultdict(list)
    for row in sorted(valid_rows, key=lambda row: [row[name] for name in EVENT_ORDER]):
        history, amount = history_by_customer[row["customer_id"]], row["amount"] or 0
        ages = [
            (
                row["transaction_timestamp"] - prior["transaction_timestamp"]
            ).total_seconds()
            for prior in history
        ]
        rule_matches = [
            amount > 100_000,
            history
            and (history[-1]["city"], row["city"]) == ("Delhi", "London")
            and ages[-1] <= 1200,
            row["device_id"]
            != trusted_devices.get(row["customer_id"], row["device_id"]),
            row["merchant_id"] == "M0",
            row["merchant_id"] == "M2",
            row["is_international"],
            sum(age <= 30 for age in ages) >= 5,
            5 <= amount <= 20 and sum(age <= 60 for age in ages) >= 3,
        ]
        reasons = [
            name for name, matched in zip(WEIGHTS, rule_matches, strict=True) if matched
        ]
        yield row["record_id"], min(100, sum(map(WEIGHTS.get, reasons))), [
            *reasons,
            "NORMAL",
        ][0], reasons
        history.append(row)


def test_scores_match_reference_implementation(spark, tiny_slices):
    log = generate_skewed_log(1200, seed=5) + [
        make_auth_record(-5000, customer_id="C0") for _ in range(90)
    ]
    expected = sorted(compute_reference_scores(log))
    assert {reason for *_, reasons in expected for reason in reasons} == set(WEIGHTS)
    assert (
        values(
            score(spark, log),
            "record_id",
            "fraud_score",
            "fraud_reason",
            "fraud_reasons",
        )
        == expected
    )


def test_transactions_are_shuffled_once_even_if_customers_cannot_be_broadcast(
    spark, tiny_slices
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        scored_df = score_transactions(
            conform.get_valid_log_records(
                make_dataframe(
                    spark,
                    schemas.LOGGED_TRANSACTION_SCHEMA,
                    generate_skewed_log(300, seed=5),
                )
            ),
            make_dataframe(spark, schemas.CUSTOMER_CHANGE_SCHEMA, CUSTOMERS),
            make_dataframe(spark, schemas.MERCHANT_SCHEMA, MERCHANTS).hint("broadcast"),
        )
        plan = scored_df._jdf.queryExecution().executedPlan().toString()
    # Expect one shuffle and sort for transactions, and one for customers.
    assert (plan.count("Exchange hashpartitioning"), plan.count("Sort [")) == (2, 2)
    assert "Python" not in plan


def test_velocity_rule_flags_only_last_of_six_simultaneous_transactions(spark):
    scored_df = score(spark, [make_auth_record() for _ in range(6)])
    assert [
        fraud_score for _, fraud_score in values(scored_df, "record_id", "fraud_score")
    ] == [0, 0, 0, 0, 0, 45]


def test_impossible_travel_is_directional_with_inclusive_time_limit(spark):
    locations = [(0, "Delhi"), (1200, "London"), (1300, "Delhi"), (2501, "London")]
    scored_df = score(
        spark, [make_auth_record(second, city=city) for second, city in locations]
    )
    assert [
        fraud_score for _, fraud_score in values(scored_df, "record_id", "fraud_score")
    ] == [0, 50, 0, 0]


def test_rules_can_be_configured_from_settings(spark):
    settings = {
        "weights": {"VELOCITY_FRAUD": 7},
        "velocity": [1, 5],
        "impossible_routes": [],
    }
    rules = ScoringRules.from_settings(settings)
    assert rules.velocity == VelocityThreshold(1, timedelta(seconds=5))
    assert values(
        score(
            spark,
            [make_auth_record(0), make_auth_record(5), make_auth_record(11)],
            rules,
        ),
        "fraud_score",
    ) == [0, 0, 7]
    with pytest.raises(ValueError, match="no such rules"):
        ScoringRules(weights={"FULL_MOON": 1})

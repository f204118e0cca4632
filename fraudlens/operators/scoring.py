"""Scoring transactions from 0 to 100 with eight weighted fraud rules.

Three rules look at the customer's earlier transactions, the other five at the transaction and
its customer and merchant. The batch and the streaming scorer share all of the expressions here
and differ only in where the earlier transactions come from.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_distinct,
    lag,
    least,
    lit,
    size,
    when,
)

from fraudlens.functions.times import duration_micros, micros_between, seconds_between
from fraudlens.operators.sequences import Sequences, with_rolling_sums

# The rules in the order in which reasons are listed, with their default weights.
WEIGHTS = {
    "HIGH_VALUE_TRANSACTION": 40,
    "IMPOSSIBLE_TRAVEL": 50,
    "NEW_DEVICE": 20,
    "HIGH_RISK_MERCHANT": 25,
    "BLACKLISTED_MERCHANT": 60,
    "INTERNATIONAL_TRANSACTION": 25,
    "VELOCITY_FRAUD": 45,
    "CARD_TESTING": 30,
}
RULE_NAMES = tuple(WEIGHTS)
NO_REASON = "NORMAL"

CUSTOMER_KEY = ("customer_id",)
EVENT_ORDER = ("transaction_timestamp", "transaction_id", "record_id")
ARRIVAL_ORDER = ("received_at", "record_id")


@dataclass(frozen=True)
class VelocityThreshold:
    """A threshold of at least ``count`` earlier transactions in the inclusive lookback period ``within``."""

    count: int
    within: timedelta

    def __post_init__(self) -> None:
        if self.count < 1:
            raise ValueError("a pace needs at least one earlier transaction")

    def reached(self, window: WindowSpec) -> Column:
        """Check whether the threshold is met. Rows are in event order, so a single lag of ``count`` is enough."""
        oldest_timestamp = lag("transaction_timestamp", self.count).over(window)
        return micros_between(
            oldest_timestamp, "transaction_timestamp"
        ) <= duration_micros(self.within)


@dataclass(frozen=True)
class ScoringRules:
    """Weights and thresholds of the rules. ``weights`` only needs to list overrides of the defaults."""

    weights: Mapping[str, int] = field(default_factory=dict)
    high_value_above: float = 100_000.0
    impossible_routes: tuple[tuple[str, str], ...] = (("Delhi", "London"),)
    travel_within: timedelta = timedelta(minutes=20)
    velocity: VelocityThreshold = VelocityThreshold(5, timedelta(seconds=30))
    card_testing: VelocityThreshold = VelocityThreshold(3, timedelta(seconds=60))
    testing_amounts: tuple[float, float] = (5.0, 20.0)
    risky_merchant_grade: str = "HIGH"
    top_score: int = 100

    def __post_init__(self) -> None:
        if unknown := set(self.weights) - set(WEIGHTS):
            raise ValueError(f"no such rules: {', '.join(sorted(unknown))}")
        object.__setattr__(self, "weights", {**WEIGHTS, **self.weights})

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> "ScoringRules":
        """Build rules from JSON-style settings. Durations are seconds; velocity thresholds are [count, seconds]."""

        def parse_duration(seconds: float) -> timedelta:
            return timedelta(seconds=seconds)

        def parse_velocity(values: Sequence[int]) -> VelocityThreshold:
            return VelocityThreshold(values[0], parse_duration(values[1]))

        parsers = {
            "travel_within": parse_duration,
            "velocity": parse_velocity,
            "card_testing": parse_velocity,
        }
        parsed = {
            name: parse(settings[name])
            for name, parse in parsers.items()
            if name in settings
        }
        return cls(**{**settings, **parsed})

    @property
    def reach(self) -> int:
        """The maximum number of earlier transactions that the rules depend on."""
        return max(self.velocity.count, self.card_testing.count)

    def is_test_amount(self) -> Column:
        return col("amount").between(*self.testing_amounts)

    def travelled_impossibly(self, window: WindowSpec) -> Column:
        previous_city = lag("city").over(window)
        route_matches = [
            (previous_city == start) & (col("city") == end)
            for start, end in self.impossible_routes
        ]
        previous_timestamp = lag("transaction_timestamp").over(window)
        gap_micros = F.abs(micros_between(previous_timestamp, "transaction_timestamp"))
        return reduce(Column.__or__, route_matches, lit(False)) & (
            gap_micros <= duration_micros(self.travel_within)
        )

    def history_flags(self, window: WindowSpec) -> Mapping[str, Column]:
        """Return flags for the rules that need the customer's transactions in event order."""
        return _fill_null_flags(
            IMPOSSIBLE_TRAVEL=self.travelled_impossibly(window),
            VELOCITY_FRAUD=self.velocity.reached(window),
            CARD_TESTING=self.is_test_amount() & self.card_testing.reached(window),
        )

    def context_flags(self) -> Mapping[str, Column]:
        """Return flags for the rules that need only the transaction and its customer and merchant attributes."""
        is_trusted_device = col("device_id").eqNullSafe(col("trusted_device_id"))
        return _fill_null_flags(
            HIGH_VALUE_TRANSACTION=col("amount") > self.high_value_above,
            NEW_DEVICE=col("customer_known") & ~is_trusted_device,
            HIGH_RISK_MERCHANT=col("merchant_risk") == self.risky_merchant_grade,
            BLACKLISTED_MERCHANT=col("is_blacklisted"),
            INTERNATIONAL_TRANSACTION=col("is_international"),
        )

    def score(self, flags: Mapping[str, Column]) -> Column:
        points = [
            when(flags[name], self.weights[name]).otherwise(0) for name in RULE_NAMES
        ]
        return least(reduce(Column.__add__, points), lit(self.top_score))


STANDARD_RULES = ScoringRules()


def _fill_null_flags(**flags: Column) -> Mapping[str, Column]:
    return {name: coalesce(flag, lit(False)) for name, flag in flags.items()}


def get_rule_flags() -> Mapping[str, Column]:
    """Map each rule name to its boolean column on scored rows."""
    return {name: col(name) for name in RULE_NAMES}


def build_customer_sequences(transactions: DataFrame, reach: int) -> Sequences:
    """Plan per-customer transaction sequences in event order, with a lookback of ``reach`` rows."""
    return Sequences.plan(transactions, CUSTOMER_KEY, EVENT_ORDER, reach)


def select_customer_context(customers: DataFrame) -> DataFrame:
    """Select the customer columns that the rules and models need. ``customers`` must have one row per id."""
    return customers.select(
        "customer_id",
        lit(True).alias("customer_known"),
        "trusted_device_id",
        "transaction_limit",
        "preferred_spending_max",
    )


def _with_merchant(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    merchant_attributes = merchants.select(
        "merchant_id", "merchant_risk", "is_blacklisted"
    )
    return transactions.join(merchant_attributes, "merchant_id", "left")


def apply_rules(
    flagged: DataFrame, merchants: DataFrame, rules: ScoringRules
) -> DataFrame:
    """Finish scoring rows that already have the ``rules.history_flags`` and ``select_customer_context`` columns."""
    reasons = array_compact(
        array(*[when(flag, name) for name, flag in get_rule_flags().items()])
    )
    first_reason = coalesce(
        *[when(flag, name) for name, flag in get_rule_flags().items()], lit(NO_REASON)
    )
    return (
        _with_merchant(flagged, merchants)
        .withColumns(rules.context_flags())
        .withColumns(
            {
                "fraud_score": rules.score(get_rule_flags()),
                "fraud_reason": first_reason,
                "fraud_reasons": reasons,
            }
        )
    )


def score_transactions(
    transactions: DataFrame,
    customers: DataFrame,
    merchants: DataFrame,
    rules: ScoringRules = STANDARD_RULES,
) -> DataFrame:
    """Add ``fraud_score``, the reasons and one boolean per rule to valid transactions.

    ``seconds_since_previous`` is also added as a model feature. Rules that depend on a customer or
    merchant missing from the reference data do not fire.
    """

    def build_history_columns(window: WindowSpec) -> Mapping[str, Column]:
        previous_timestamp = lag("transaction_timestamp").over(window)
        gap_seconds = seconds_between(previous_timestamp, "transaction_timestamp")
        return {**rules.history_flags(window), "seconds_since_previous": gap_seconds}

    sequences = build_customer_sequences(transactions, rules.reach)
    flagged = sequences.nearby(
        transactions, build_history_columns, select_customer_context(customers)
    )
    return apply_rules(flagged, merchants, rules)


def compare_rules(
    transactions: DataFrame,
    customers: DataFrame,
    merchants: DataFrame,
    old_rules: ScoringRules,
    new_rules: ScoringRules,
) -> DataFrame:
    """Count transactions and customers for each pair of old and new scores.

    Both configurations are evaluated in a single pass over the history.
    """
    rules_by_version = {"old": old_rules, "new": new_rules}

    def build_history_columns(window: WindowSpec) -> Mapping[str, Column]:
        return {
            f"{version}_{name}": flag
            for version, rules in rules_by_version.items()
            for name, flag in rules.history_flags(window).items()
        }

    def compute_score(version: str) -> Column:
        flags = {name: col(f"{version}_{name}") for name in RULE_NAMES}
        rules = rules_by_version[version]
        return rules.score({**flags, **rules.context_flags()}).alias(f"{version}_score")

    sequences = build_customer_sequences(
        transactions, max(old_rules.reach, new_rules.reach)
    )
    return (
        _with_merchant(
            sequences.nearby(
                transactions, build_history_columns, select_customer_context(customers)
            ),
            merchants,
        )
        .groupBy(compute_score("old"), compute_score("new"))
        .agg(
            F.count("*").alias("transaction_count"),
            count_distinct("customer_id").alias("customer_count"),
        )
    )


def get_dominant_reasons(
    scored: DataFrame, rules: ScoringRules = STANDARD_RULES
) -> DataFrame:
    """Return the highest-weighted fired rule for each flagged row, breaking ties by ``RULE_NAMES`` order."""
    ranked_rule_names = sorted(RULE_NAMES, key=lambda name: -rules.weights[name])
    reason = coalesce(*[when(col(name), name) for name in ranked_rule_names])
    weight = coalesce(
        *[when(col(name), rules.weights[name]) for name in ranked_rule_names]
    )
    return scored.filter(col("fraud_reason") != NO_REASON).select(
        "record_id",
        "fraud_score",
        "fraud_reason",
        reason.alias("dominant_reason"),
        weight.alias("dominant_weight"),
        size("fraud_reasons").alias("rules_fired"),
    )


def build_history_features(transactions: DataFrame) -> DataFrame:
    """Build per-customer lag features and rolling counts of prior transactions over 30 and 60 seconds."""
    df = transactions.select(*CUSTOMER_KEY, *EVENT_ORDER, "city")
    rolling_counts = {
        f"in_{seconds}s": (lit(1), timedelta(seconds=seconds)) for seconds in (30, 60)
    }
    with_previous = build_customer_sequences(df, reach=1).nearby(
        with_rolling_sums(df, CUSTOMER_KEY, EVENT_ORDER, rolling_counts),
        lambda window: {
            "previous_city": lag("city").over(window),
            "previous_timestamp": lag("transaction_timestamp").over(window),
        },
    )
    prior_30s = col("in_30s") - 1
    prior_60s = col("in_60s") - 1
    gap_seconds = seconds_between("previous_timestamp", "transaction_timestamp")
    return with_previous.select(
        "record_id",
        "customer_id",
        "previous_city",
        "previous_timestamp",
        (gap_seconds / 60).alias("minutes_since_previous"),
        prior_30s.alias("prior_30s"),
        prior_60s.alias("prior_60s"),
        (prior_30s >= 5).alias("five_in_30s"),
        (prior_60s >= 3).alias("three_in_60s"),
    )

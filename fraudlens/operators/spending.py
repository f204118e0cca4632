"""Spending checks that compare transactions with customer limits, preferences and recent history."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lag,
    lit,
    stddev_samp,
    struct,
    try_divide,
)

from fraudlens.functions.text import normalize_text
from fraudlens.functions.times import seconds_between
from fraudlens.operators.alerts import (
    amount_over_limit,
    percent_of_limit,
    reaches_limit,
)
from fraudlens.operators.joins import lookup_join
from fraudlens.operators.scoring import (
    CUSTOMER_KEY,
    EVENT_ORDER,
    build_customer_sequences,
)
from fraudlens.operators.sequences import Sequences, with_rolling_sums


def _select_limits(customers: DataFrame, *extra_cols: str) -> DataFrame:
    return customers.select("customer_id", "transaction_limit", *extra_cols).dropna(
        subset="transaction_limit"
    )


def _select_payments(transactions: DataFrame) -> DataFrame:
    return transactions.filter(col("amount") > 0).select(
        *CUSTOMER_KEY, *EVENT_ORDER, "amount"
    )


def find_limit_breaches_as_of(transactions: DataFrame, changes: DataFrame) -> DataFrame:
    """Return transactions that reached the customer's limit in effect at transaction time.

    ``changes`` must have ``valid_from``, like a history table. The as-of join unions changes with
    transactions and forward-fills the latest change, avoiding the fan-out of a range join.
    """
    version = struct("valid_from", "change_id", "transaction_limit")
    versions_df = changes.select(
        "customer_id",
        col("valid_from").alias("transaction_timestamp"),
        version.alias("version"),
    )
    timeline_df = versions_df.distinct().unionByName(
        transactions.select(
            "customer_id", "transaction_timestamp", "record_id", "amount"
        ),
        allowMissingColumns=True,
    )
    # Changes have a null record_id, so they sort before transactions with the same timestamp.
    order_cols = ["transaction_timestamp", "record_id", "change_id"]
    timeline_df = timeline_df.withColumn("change_id", col("version.change_id"))
    return (
        Sequences.plan(timeline_df, CUSTOMER_KEY, order_cols)
        .running(timeline_df, maxima={"in_force": col("version")})
        .select(
            "record_id",
            "customer_id",
            "transaction_timestamp",
            "amount",
            "in_force.change_id",
            "in_force.transaction_limit",
        )
        .filter(reaches_limit())
        .withColumn("amount_over_limit", amount_over_limit())
        .withColumn("percent_over_limit", percent_of_limit(col("amount")))
    )


def detect_split_payments(
    transactions: DataFrame,
    customers: DataFrame,
    window_duration: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Return payments below the limit that bring the customer's rolling total to or above it."""
    decimal_amount = col("exact")
    limit = col("transaction_limit")
    payments_df = _select_payments(transactions).withColumn(
        "exact", col("amount").try_cast("decimal(34,4)")
    )
    sums = {
        "window_count": (lit(1), window_duration),
        "total": (decimal_amount, window_duration),
    }
    window_total = col("total").cast("double")
    prior_total = (col("total").cast("decimal(36,4)") - decimal_amount).cast("double")
    return (
        with_rolling_sums(
            payments_df,
            CUSTOMER_KEY,
            EVENT_ORDER,
            sums,
            context=_select_limits(customers),
        )
        .filter(
            (decimal_amount.cast("double") < limit)
            & (window_total >= limit)
            & (prior_total < limit)
        )
        .select(
            "record_id",
            "customer_id",
            "transaction_timestamp",
            decimal_amount.cast("double").alias("amount"),
            "window_count",
            window_total.alias("window_amount"),
            "transaction_limit",
        )
    )


def simulate_limits(
    transactions: DataFrame,
    customers: DataFrame,
    limit_percents: Sequence[int] = (50, 75, 100, 150, 200),
) -> DataFrame:
    """Count the alerts per customer segment with all limits scaled to each percentage."""
    amount = col("amount")
    limit = col("transaction_limit")
    scenarios = [
        struct(
            lit(percent).alias("limit_percent"),
            count_if(amount >= limit * (percent / 100)).alias("alerts"),
        )
        for percent in limit_percents
    ]
    customer_counts_df = (
        lookup_join(
            transactions,
            _select_limits(customers, "customer_segment"),
            "customer_id",
            "inner",
        )
        .groupBy("customer_segment", "customer_id")
        .agg(count("*").alias("rows"), array(*scenarios).alias("scenarios"))
    )
    return (
        customer_counts_df.select("customer_segment", "rows", inline("scenarios"))
        .groupBy("customer_segment", "limit_percent")
        .agg(
            F.sum("rows").alias("transaction_count"),
            F.sum("alerts").alias("alert_count"),
            count_if(col("alerts") > 0).alias("alerted_customers"),
            (F.sum("alerts") / F.sum("rows")).alias("alert_rate"),
        )
    )


def compute_preference_deviation(
    transactions: DataFrame, customers: DataFrame
) -> DataFrame:
    """Count each customer's deviations from their preferred spending range, location and device."""
    preferences_df = customers.select(
        "customer_id",
        "preferred_spending_min",
        "preferred_spending_max",
        "preferred_city",
        "preferred_country",
        "trusted_device_id",
    )
    counts_df = (
        lookup_join(transactions, preferences_df, "customer_id", "inner")
        .groupBy("customer_id")
        .agg(
            count("*").alias("transaction_count"),
            count_if(col("amount") < col("preferred_spending_min")).alias(
                "below_range"
            ),
            count_if(col("amount") > col("preferred_spending_max")).alias(
                "above_range"
            ),
            count_if(normalize_text("city") != normalize_text("preferred_city")).alias(
                "other_city"
            ),
            count_if(
                normalize_text("country") != normalize_text("preferred_country")
            ).alias("other_country"),
            count_if(col("device_id") != col("trusted_device_id")).alias(
                "other_device"
            ),
        )
    )
    return (
        customers.select("customer_id").join(counts_df, "customer_id", "left").fillna(0)
    )


def detect_amount_outliers(
    transactions: DataFrame,
    lookback_rows: int = 50,
    min_history: int = 10,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Return payments with a high z-score against the customer's previous ``lookback_rows`` payments."""

    def build_history_stats(window: WindowSpec) -> Mapping[str, Column]:
        history_window = window.rowsBetween(-lookback_rows, -1)
        return {
            "history_count": count("amount").over(history_window).cast("int"),
            "history_mean": avg("amount").over(history_window),
            "history_stddev": stddev_samp("amount").over(history_window),
        }

    payments_df = _select_payments(transactions)
    # Identical amounts have a standard deviation of exactly zero, so the z-score is null.
    z_score = try_divide(col("amount") - col("history_mean"), col("history_stddev"))
    return (
        build_customer_sequences(payments_df, lookback_rows)
        .nearby(payments_df, build_history_stats)
        .select(
            "record_id",
            "customer_id",
            "amount",
            "history_count",
            "history_mean",
            "history_stddev",
            z_score.alias("z_score"),
        )
        .filter((col("history_count") >= min_history) & (col("z_score") > z_threshold))
    )


def detect_country_hops(
    transactions: DataFrame, max_gap: timedelta = timedelta(minutes=20)
) -> DataFrame:
    """Return a customer's consecutive transactions in different countries at most ``max_gap`` apart."""
    with_country_df = transactions.filter(col("country").isNotNull()).select(
        *CUSTOMER_KEY, *EVENT_ORDER, normalize_text("country").alias("to_country")
    )
    with_previous_df = build_customer_sequences(with_country_df, reach=1).nearby(
        with_country_df,
        lambda window: {
            "previous_record_id": lag("record_id").over(window),
            "from_country": lag("to_country").over(window),
            "seconds_apart": seconds_between(
                lag("transaction_timestamp").over(window), "transaction_timestamp"
            ),
        },
    )
    country_changed = col("from_country") != col("to_country")
    return with_previous_df.filter(
        country_changed & (col("seconds_apart") <= max_gap.total_seconds())
    ).select(
        "record_id",
        "previous_record_id",
        "customer_id",
        "from_country",
        "to_country",
        "transaction_timestamp",
        "seconds_apart",
    )

"""High-value alerts (amount at or over the customer's limit) and watchlisted-card alerts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    current_timestamp,
    lit,
    sort_array,
    try_divide,
    when,
)

from fraudlens.functions.text import alert_id, full_name
from fraudlens.operators.joins import flag_members, lookup_join
from fraudlens.session import get_shuffle_partitions

# Columns that a card alert selects from each side of the join.
_TRANSACTION_MATCH_COLUMNS = (
    "transaction_id",
    "customer_id",
    "card_number",
    "amount",
    "currency",
    "merchant_name",
    "merchant_category",
    "transaction_timestamp",
    "transaction_city",
    "transaction_country",
    "payment_channel",
    "device_id",
    "is_international",
)
_ENTRY_COLUMN_ALIASES = {
    "watchlist_id": "watchlist_id",
    "risk_level": "watchlist_risk_level",
    "reason_code": "watchlist_reason_code",
    "reason_description": "watchlist_reason_description",
    "action": "watchlist_action",
    "effective_from": "watchlist_effective_from",
    "status": "watchlist_status",
}
_LOCATION_COLUMN_ALIASES = {
    "city": "transaction_city",
    "country": "transaction_country",
}

_COPIES_PER_CHUNK = 10_000


def reaches_limit() -> Column:
    """Check whether the amount is at or over the limit. A null on either side never triggers an alert."""
    return col("amount") >= col("transaction_limit")


def amount_over_limit() -> Column:
    return col("amount") - col("transaction_limit")


def percent_of_limit(value: Column) -> Column:
    """Return ``value`` as a percentage of the limit, or null if the limit is zero."""
    return try_divide(value, col("transaction_limit")) * 100


def _select_customer_context(customers: DataFrame) -> DataFrame:
    cols_to_prefix = (
        "first_name",
        "last_name",
        "email",
        "city",
        "country",
        "card_number",
        "risk_score",
    )
    return customers.selectExpr(
        "customer_id",
        *[f"{name} AS customer_{name}" for name in cols_to_prefix],
        "transaction_limit",
        "annual_income",
    )


def _build_alert_details(numerator: Column) -> dict[str, Column]:
    """Build the columns shared by both alert types. Only the ``numerator`` of the percentage differs."""
    return {
        "customer_full_name": full_name("customer_first_name", "customer_last_name"),
        "amount_over_limit": amount_over_limit(),
        "percent_over_limit": percent_of_limit(numerator),
        "alert_timestamp": current_timestamp(),
    }


def high_value_alerts(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one alert per (transaction, customer row) pair where the amount reaches the limit.

    ``percent_over_limit`` is the full amount as a percentage of the limit, so an amount of 150 with
    a limit of 100 gives 150. Currencies are not converted.

    Transactions are pre-filtered against each customer's minimum limit, a narrow table with one row
    per join key. Only the few that pass are joined to every version of the customer.
    """
    min_limits = customers.groupBy("customer_id").agg(
        F.min("transaction_limit").alias("transaction_limit")
    )
    candidates = lookup_join(transactions, min_limits, "customer_id", "inner").filter(
        reaches_limit()
    )
    return high_value_alerts_single_join(
        candidates.drop("transaction_limit"), customers
    )


def high_value_alerts_single_join(
    transactions: DataFrame, customers: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Compute ``high_value_alerts`` with a single join, which is faster when there are few transactions."""
    details = _build_alert_details(col("amount"))
    details["alert_id"] = alert_id("transaction_id", "transaction_timestamp")
    joined = lookup_join(
        transactions, _select_customer_context(customers), "customer_id", "inner"
    ).filter(reaches_limit())
    return joined.withColumns(details).selectExpr(
        "alert_id",
        "transaction_id",
        "customer_id",
        "card_number AS transaction_card_number",
        "amount",
        "currency",
        "transaction_timestamp",
        "transaction_type",
        "status AS transaction_status",
        "merchant_id",
        "merchant_name",
        "merchant_category",
        "city AS transaction_city",
        "country AS transaction_country",
        "is_international",
        "payment_channel",
        "device_id",
        "customer_full_name",
        "customer_first_name",
        "customer_last_name",
        "customer_email",
        "customer_city",
        "customer_country",
        "customer_card_number",
        "customer_risk_score",
        "transaction_limit",
        "annual_income",
        "amount_over_limit",
        "percent_over_limit",
        "alert_timestamp",
        *passthrough_cols,
    )


def prepare_transactions_for_join(transactions: DataFrame, *extra: str) -> DataFrame:
    """Project the transaction side of the card join."""
    return transactions.withColumnsRenamed(_LOCATION_COLUMN_ALIASES).selectExpr(
        *_TRANSACTION_MATCH_COLUMNS, *extra
    )


def prepare_entries_for_join(entries: DataFrame) -> DataFrame:
    """Project the watchlist side of the card join, with ``card_number`` as the join key."""
    alias_exprs = [
        f"{name} AS {alias}" for name, alias in _ENTRY_COLUMN_ALIASES.items()
    ]
    return entries.selectExpr("entity_id AS card_number", *alias_exprs)


def describe_card_matches(matches: DataFrame, customers: DataFrame) -> DataFrame:
    """Build alerts from (transaction, entry) pairs, including those with no matching customer.

    ``percent_over_limit`` is the excess as a percentage of the limit, so an amount of 150 with a
    limit of 100 gives 50. Both over-limit columns are negative for a transaction below the limit.
    """
    enriched = lookup_join(
        matches, _select_customer_context(customers), "customer_id", "left"
    )
    return enriched.withColumns(_build_alert_details(amount_over_limit())).selectExpr(
        *_TRANSACTION_MATCH_COLUMNS,
        "customer_full_name",
        "customer_email",
        "customer_city",
        "customer_country",
        "transaction_limit",
        "customer_risk_score",
        *_ENTRY_COLUMN_ALIASES.values(),
        "amount_over_limit",
        "percent_over_limit",
        "alert_timestamp",
    )


def match_cards(transactions: DataFrame, entries: DataFrame) -> DataFrame:
    """Join transactions to watchlist entries on card number, in batch mode.

    Entries are not filtered by status, type or date: missing a watchlisted card costs more than
    a false positive.
    """
    return prepare_transactions_for_join(transactions).join(
        prepare_entries_for_join(entries), "card_number"
    )


def card_alerts(
    transactions: DataFrame, entries: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return one alert per matching (transaction, watchlist entry, customer row), in batch mode."""
    return describe_card_matches(match_cards(transactions, entries), customers)


def flag_watchlisted_cards(transactions: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``card_listed``: whether the transaction's card is on the watchlist."""
    cards = entries.select(col("entity_id").alias("card_number"))
    return flag_members(transactions, cards, "card_number", "card_listed")


def find_missing_alerts(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the ``expected`` alerts missing from ``stored``, counting duplicates and ignoring alert times."""
    compare_cols = [name for name in expected.columns if name != "alert_timestamp"]
    missing_counts = (
        expected.selectExpr(*compare_cols, "1 AS copies")
        .union(stored.selectExpr(*compare_cols, "-1"))
        .groupBy(compare_cols)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 0")
    )
    # Expand in chunks: exceptAll would materialise all duplicates of an alert in one task's memory.
    chunks = missing_counts.selectExpr(
        "*", f"explode(sequence(copies, 1, -{_COPIES_PER_CHUNK})) AS remaining"
    )
    return (
        chunks.repartition(
            get_shuffle_partitions(expected.sparkSession), "transaction_id", "remaining"
        )
        .selectExpr(
            *compare_cols,
            f"explode(sequence(1, least(remaining, {_COPIES_PER_CHUNK})))",
        )
        .selectExpr(*compare_cols, "current_timestamp() AS alert_timestamp")
    )


def build_alert_cases(high_value: DataFrame, card: DataFrame) -> DataFrame:
    """Aggregate both alert types into one case per transaction."""
    key_cols = ["transaction_id", "customer_id", "transaction_timestamp"]
    alerts = high_value.select(
        *key_cols, "amount", lit(False).alias("listed")
    ).unionByName(
        card.select(
            *key_cols,
            "amount",
            lit(True).alias("listed"),
            "watchlist_id",
            "watchlist_risk_level",
        ),
        allowMissingColumns=True,
    )
    high_value_count = count_if(~col("listed"))
    card_alert_count = count_if("listed")
    risk_levels = [
        when(bool_or(col("watchlist_risk_level") == level), level)
        for level in ("HIGH", "MEDIUM", "LOW")
    ]
    return alerts.groupBy(key_cols).agg(
        when(card_alert_count == 0, "high_value")
        .when(high_value_count == 0, "fraud_card")
        .otherwise("both")
        .alias("alert_kind"),
        high_value_count.alias("high_value_rows"),
        card_alert_count.alias("fraud_card_rows"),
        F.max("amount").alias("amount"),
        sort_array(collect_set("watchlist_id")).alias("watchlist_ids"),
        coalesce(*risk_levels).alias("top_risk_level"),
    )

"""The risk profile, daily summary and category trend reports, and the views derived from them.

Each source is aggregated before it is joined, so alerts never fan out transactions and a high-volume
customer or day reaches the join as one row. Metrics of a source without rows stay null.

The reports are computed from *totals*: partial aggregates of any number of transactions or alerts
that share the same values for a report's dimensions. Totals can be stored and merged incrementally
with newer ones, while every distinct count stays exact.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    bit_count,
    coalesce,
    col,
    count_distinct,
    count_if,
    current_timestamp,
    datediff,
    element_at,
    explode,
    grouping_id,
    lit,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from fraudlens.functions.text import full_name
from fraudlens.functions.times import utc_day
from fraudlens.operators.joins import lookup_join
from fraudlens.schemas import TRANSACTION_SCHEMA, select_columns
from fraudlens.session import checkpoint

# The daily summary's fixed counters and the case-sensitive values that each one matches.
STATUS_COUNTERS = {"completed": ("completed",), "failed": ("failed",)}
CHANNEL_COUNTERS = {
    "online": ("online",),
    "pos": ("pos",),
    "mobile": ("mobile",),
    "atm": ("ATM",),
}

# Risk tiers from lowest to highest, and the thresholds for MEDIUM and HIGH.
TIERS = ("LOW", "MEDIUM", "HIGH")
HIGH_RISK_SCORE = 80
MEDIUM_RISK_SCORE = 50
TOLERATED_HIGH_VALUE_ALERTS = 2

CUSTOMER_METRICS = {
    "total_transactions": "bigint",
    "total_transaction_amount": "double",
    "avg_transaction_amount": "double",
    "max_transaction_amount": "double",
    "unique_merchants": "bigint",
    "unique_countries": "bigint",
    "international_transaction_count": "bigint",
    "high_value_alert_count": "bigint",
    "high_value_total_amount": "double",
    "high_value_max_amount": "double",
    "fraud_alert_count": "bigint",
    "total_fraud_amount": "double",
    "unique_watchlist_hits": "bigint",
}

Counters = Mapping[str, Sequence[str]]

# The measures shared by all totals, and the dimensions of the daily summary and the risk profile.
MEASURES = {
    "row_count": "bigint",
    "amount_count": "bigint",
    "amount_sum": "double",
    "amount_max": "double",
}
DAILY_DIMENSIONS = {
    "transaction_date": "date",
    **select_columns(
        TRANSACTION_SCHEMA,
        "customer_id",
        "merchant_name",
        "is_international",
        "status",
        "payment_channel",
    ),
}
CUSTOMER_DIMENSIONS = {
    "origin": "string",
    **select_columns(
        TRANSACTION_SCHEMA,
        "customer_id",
        "merchant_name",
        "country",
        "is_international",
    ),
    "watchlist_id": "string",
}
_SPENDING = "transaction"
_OVER_LIMIT = "high_value"
_LISTED = "fraud_card"


def _aggregate_by_day(df: DataFrame, *metrics: Column) -> DataFrame:
    return df.groupBy(utc_day("transaction_timestamp").alias("transaction_date")).agg(
        *metrics
    )


def _to_totals(df: DataFrame, *dimensions: Column | str) -> DataFrame:
    amount = col("amount")
    measures = {
        "row_count": lit(1),
        "amount_count": amount.isNotNull(),
        "amount_sum": amount,
        "amount_max": amount,
    }
    return df.select(
        *dimensions,
        *[measures[name].cast(dtype).alias(name) for name, dtype in MEASURES.items()],
    )


def _aggregate_measures(grouped: GroupedData, *extra_aggs: Column) -> DataFrame:
    return grouped.agg(
        *[
            (F.max if name == "amount_max" else F.sum)(name).alias(name)
            for name in MEASURES
        ],
        *extra_aggs,
    )


def _count_where(condition: Column) -> Column:
    return zeroifnull(F.sum(when(condition, col("row_count"))))


def to_daily_totals(transactions: DataFrame) -> DataFrame:
    """Convert each transaction to a totals row for the daily summary."""
    return _to_totals(
        transactions.withColumn("transaction_date", utc_day("transaction_timestamp")),
        *DAILY_DIMENSIONS,
    )


def compact_daily_totals(totals: DataFrame) -> DataFrame:
    """Aggregate totals across customers, keeping one null-measure row per customer and day for distinct counts."""
    aggregated = _aggregate_measures(
        totals.groupBy([name for name in DAILY_DIMENSIONS if name != "customer_id"])
    )
    return aggregated.unionByName(
        totals.select("transaction_date", "customer_id").distinct(), True
    )


def to_spending_totals(transactions: DataFrame) -> DataFrame:
    """Convert each transaction to a totals row for the risk profile."""
    origin_columns = {
        "origin": lit(_SPENDING),
        "watchlist_id": lit(None).cast("string"),
    }
    return _to_totals(transactions.withColumns(origin_columns), *CUSTOMER_DIMENSIONS)


def to_customer_totals(
    transactions: DataFrame, high_value_alerts: DataFrame, card_alerts: DataFrame
) -> DataFrame:
    """Convert each transaction and alert to a totals row for the risk profile."""
    high_value_totals = _to_totals(
        high_value_alerts, lit(_OVER_LIMIT).alias("origin"), "customer_id"
    )
    card_totals = _to_totals(
        card_alerts, lit(_LISTED).alias("origin"), "customer_id", "watchlist_id"
    )
    return (
        to_spending_totals(transactions)
        .unionByName(high_value_totals, True)
        .unionByName(card_totals, True)
    )


def compact_customer_totals(totals: DataFrame) -> DataFrame:
    """Aggregate totals to one row per combination of risk profile dimensions."""
    return _aggregate_measures(totals.groupBy(*CUSTOMER_DIMENSIONS))


def _compute_customer_metrics(totals: DataFrame) -> DataFrame:
    """Compute each customer's spending and alert metrics in one pass over the output of ``to_customer_totals``.

    Totals are pre-aggregated by the distinct-count keys: card alerts by watchlist entry, and two null-measure
    copies of the spending rows by merchant and by country. ``count_distinct`` would replicate alert rows too.
    """
    spending, merchants, countries, high_value, fraud_card = range(5)
    origin = col("origin")
    metric_group = col("part")

    def when_group(group_id: int, column: str) -> Column:
        return when(metric_group == group_id, col(column))

    metric_groups = (
        when(origin == _SPENDING, lit([spending, merchants, countries]))
        .when(origin == _OVER_LIMIT, lit([high_value]))
        .when(origin == _LISTED, lit([fraud_card]))
    )
    measures = {
        measure: when(~metric_group.isin(merchants, countries), col(measure))
        for measure in MEASURES
    }
    distinct_key = coalesce(
        when_group(merchants, "merchant_name"),
        when_group(countries, "country"),
        when_group(fraud_card, "watchlist_id"),
    )
    exploded = totals.withColumn("part", explode(metric_groups)).withColumns(
        {**measures, "name": distinct_key}
    )
    international_count = _count_where(col("is_international")).alias("abroad")
    totals_by_key = _aggregate_measures(
        exploded.groupBy("customer_id", "part", "name"), international_count
    )
    totals_by_key = totals_by_key.withColumn(
        "named", col("name").isNotNull().cast("bigint")
    )

    total_spend = F.sum(when_group(spending, "amount_sum"))
    return totals_by_key.groupBy("customer_id").agg(
        F.sum(when_group(spending, "row_count")).alias("total_transactions"),
        total_spend.alias("total_transaction_amount"),
        try_divide(total_spend, F.sum(when_group(spending, "amount_count"))).alias(
            "avg_transaction_amount"
        ),
        F.max(when_group(spending, "amount_max")).alias("max_transaction_amount"),
        F.sum(when_group(merchants, "named")).alias("unique_merchants"),
        F.sum(when_group(countries, "named")).alias("unique_countries"),
        F.sum(when_group(spending, "abroad")).alias("international_transaction_count"),
        F.sum(when_group(high_value, "row_count")).alias("high_value_alert_count"),
        F.sum(when_group(high_value, "amount_sum")).alias("high_value_total_amount"),
        F.max(when_group(high_value, "amount_max")).alias("high_value_max_amount"),
        F.sum(when_group(fraud_card, "row_count")).alias("fraud_alert_count"),
        F.sum(when_group(fraud_card, "amount_sum")).alias("total_fraud_amount"),
        F.sum(when_group(fraud_card, "named")).alias("unique_watchlist_hits"),
    )


def build_risk_profile(
    customers: DataFrame, totals: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Add metrics from the customer totals and a risk tier to each customer row, even those with no activity."""
    as_of_date = utc_day(current_timestamp()) if as_of is None else lit(as_of)
    score = col("risk_score")
    is_high_risk = (score >= HIGH_RISK_SCORE) | (col("fraud_alert_count") > 0)
    is_medium_risk = (score >= MEDIUM_RISK_SCORE) | (
        col("high_value_alert_count") > TOLERATED_HIGH_VALUE_ALERTS
    )
    return lookup_join(
        customers, _compute_customer_metrics(totals), "customer_id", "left"
    ).select(
        "customer_id",
        full_name("first_name", "last_name").alias("customer_full_name"),
        col("email").alias("customer_email"),
        "customer_segment",
        "age",
        "gender",
        "city",
        "country",
        "card_type",
        datediff(as_of_date, "account_open_date").alias("account_age_days"),
        "annual_income",
        "transaction_limit",
        "risk_score",
        *CUSTOMER_METRICS,
        when(is_high_risk, "HIGH")
        .when(is_medium_risk, "MEDIUM")
        .otherwise("LOW")
        .alias("risk_tier"),
    )


def find_tier_changes(old_profile: DataFrame, new_profile: DataFrame) -> DataFrame:
    """Return customers whose highest tier differs between two profiles, with the change in their alert counts."""
    tiers = lit(list(TIERS))

    def summarize_profile(profile: DataFrame, prefix: str) -> DataFrame:
        max_tier_rank = F.max(array_position(tiers, col("risk_tier"))).cast("int")
        return profile.groupBy("customer_id").agg(
            element_at(tiers, max_tier_rank).alias(f"{prefix}_tier"),
            zeroifnull(F.max("fraud_alert_count")).alias(f"{prefix}_card"),
            zeroifnull(F.max("high_value_alert_count")).alias(f"{prefix}_high_value"),
        )

    joined = summarize_profile(old_profile, "old").join(
        summarize_profile(new_profile, "new"), "customer_id"
    )
    return joined.filter(col("old_tier") != col("new_tier")).select(
        "customer_id",
        "old_tier",
        "new_tier",
        (col("new_card") - col("old_card")).alias("new_fraud_alerts"),
        (col("new_high_value") - col("old_high_value")).alias("new_high_value_alerts"),
    )


def build_daily_summary(
    totals: DataFrame,
    high_value_alerts: DataFrame,
    card_alerts: DataFrame,
    statuses: Counters = STATUS_COUNTERS,
    channels: Counters = CHANNEL_COUNTERS,
) -> DataFrame:
    """Summarize volume, its breakdowns and alert counts for each UTC day in the daily totals."""
    is_international = col("is_international")
    amount = col("amount_sum")
    geography_metrics = [
        metric
        for name, condition in (
            ("international", is_international),
            ("domestic", ~is_international),
        )
        for metric in (
            _count_where(condition).alias(f"{name}_transaction_count"),
            zeroifnull(F.sum(when(condition, amount))).alias(
                f"{name}_transaction_volume"
            ),
        )
    ]
    counters = [
        _count_where(col(column).isin(*values)).alias(f"{name}_transaction_count")
        for column, group in (("status", statuses), ("payment_channel", channels))
        for name, values in group.items()
    ]
    transaction_metrics = totals.groupBy("transaction_date").agg(
        F.sum("row_count").alias("total_transactions"),
        F.sum(amount).alias("total_volume"),
        try_divide(F.sum(amount), F.sum("amount_count")).alias(
            "avg_transaction_amount"
        ),
        F.max("amount_max").alias("max_transaction_amount"),
        count_distinct("customer_id").alias("unique_customers"),
        count_distinct("merchant_name").alias("unique_merchants"),
        *geography_metrics,
        *counters,
    )
    card_metrics = _aggregate_by_day(
        card_alerts,
        F.count("*").alias("fraud_alert_count"),
        F.sum("amount").alias("fraud_transaction_volume"),
        count_distinct("customer_id").alias("fraud_affected_customers"),
    )
    high_value_metrics = _aggregate_by_day(
        high_value_alerts,
        F.count("*").alias("high_value_alert_count"),
        F.sum("amount").alias("high_value_transaction_volume"),
    )
    return transaction_metrics.join(card_metrics, "transaction_date", "left").join(
        high_value_metrics, "transaction_date", "left"
    )


def build_category_trends(card_alerts: DataFrame) -> DataFrame:
    """Aggregate card alerts by merchant category and UTC transaction date."""
    risk_counts = [
        count_if(col("watchlist_risk_level") == level).alias(
            f"{level.lower()}_risk_count"
        )
        for level in reversed(TIERS)
    ]
    alert_date = utc_day("transaction_timestamp").alias("alert_date")
    return card_alerts.groupBy(alert_date, "merchant_category").agg(
        F.count("*").alias("fraud_alert_count"),
        F.sum("amount").alias("total_fraud_amount"),
        avg("amount").alias("avg_fraud_amount"),
        F.max("amount").alias("max_fraud_amount"),
        count_distinct("customer_id").alias("unique_customers_affected"),
        count_distinct("card_number").alias("unique_cards_flagged"),
        count_distinct("transaction_country").alias("unique_countries"),
        *risk_counts,
        F.sum("amount_over_limit").alias("total_amount_over_limit"),
        avg("percent_over_limit").alias("avg_percent_over_limit"),
    )


def detect_alert_spikes(
    trends: DataFrame,
    baseline_days: int = 7,
    min_alerts: int = 5,
    spike_factor: float = 2.0,
) -> DataFrame:
    """Flag spikes in each category's daily alerts against a trailing average, counting missing days as zero."""
    counts = checkpoint(
        trends.select("merchant_category", "alert_date", "fraud_alert_count").dropna()
    )
    date_range = counts.agg(sequence(F.min("alert_date"), F.max("alert_date"))).scalar()
    date_spine = (
        counts.select("merchant_category")
        .distinct()
        .withColumn("days", date_range)
        .select("merchant_category", explode("days").alias("alert_date"))
    )
    # There is one row per category and day, so the date range bounds the size of each window partition.
    baseline_window = Window.partitionBy("merchant_category").orderBy("alert_date")
    baseline_window = baseline_window.rowsBetween(-baseline_days, -1)
    count = col("alert_count")
    baseline = col("baseline")
    return (
        date_spine.join(counts, ["merchant_category", "alert_date"], "left")
        .select(
            *date_spine.columns, zeroifnull("fraud_alert_count").alias("alert_count")
        )
        .withColumn(
            "baseline",
            when(
                F.count("*").over(baseline_window) == baseline_days,
                avg(count).over(baseline_window),
            ),
        )
        .withColumn(
            "is_spike",
            coalesce(
                (count >= min_alerts) & (count > spike_factor * baseline), lit(False)
            ),
        )
    )


def build_channel_status_rollup(transactions: DataFrame) -> DataFrame:
    """Roll up volume by day and by raw channel and status values, with subtotals and a grand total."""
    dimensions = ["transaction_date", "payment_channel", "status"]
    return (
        transactions.withColumn("transaction_date", utc_day("transaction_timestamp"))
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id()))
            .cast("int")
            .alias("detail_level"),
            F.count("*").alias("transaction_count"),
            F.sum("amount").alias("total_volume"),
            count_distinct("customer_id").alias("unique_customers"),
        )
        .select(
            "detail_level",
            *dimensions,
            "transaction_count",
            "total_volume",
            "unique_customers",
        )
    )

"""Monitoring and backtesting reports for the rule-based score. All take scored transactions as input."""

from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    map_from_entries,
    row_number,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from fraudlens.functions.times import utc_day
from fraudlens.operators.alerts import flag_watchlisted_cards, reaches_limit
from fraudlens.operators.joins import flag_members
from fraudlens.operators.scoring import RULE_NAMES

# Minimum score for each band, in descending order.
SCORE_BANDS = {"HIGH": 80, "MEDIUM": 50, "LOW": 1}


def with_fraud_label(transactions: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``is_fraud``: whether any label confirms the record as fraud."""
    return flag_members(
        transactions, labels.filter("is_fraud"), "record_id", "is_fraud"
    )


def count_rule_patterns(scored: DataFrame, *extra_keys: str) -> DataFrame:
    """Count the ``rows`` for each combination of fired rules (at most 256 combinations)."""
    return scored.groupBy(*RULE_NAMES, *extra_keys).agg(F.count("*").alias("rows"))


def _count_where(condition: Column) -> Column:
    return zeroifnull(F.sum(when(condition, col("rows"))))


def _expand_report_lines(summary: DataFrame, line_exprs: Iterable[str]) -> DataFrame:
    """Replicate a small summary (a few hundred ``rows`` counts) once per report line.

    Each item in ``line_exprs`` is the SQL for the columns that its line adds. A zero-count row is
    appended so that every line appears even when the input is empty.
    """
    zero_row = summary.sparkSession.sql("SELECT 0L AS rows")
    inline_expr = (
        "inline(array(" + ", ".join(f"struct({expr})" for expr in line_exprs) + "))"
    )
    return summary.unionByName(zero_row, allowMissingColumns=True).selectExpr(
        "*", inline_expr
    )


def count_daily_rule_hits(scored: DataFrame) -> DataFrame:
    """Compute hits, single-rule hits, distinct customers, amount and hit rate for each day and rule."""
    total_key = "*"
    totals = (
        scored.select(
            utc_day("transaction_timestamp").alias("transaction_date"),
            explode(array_append("fraud_reasons", total_key)).alias("rule_name"),
            (size("fraud_reasons") == 1).alias("alone"),
            "customer_id",
            "amount",
        )
        .groupBy("transaction_date", "rule_name")
        .agg(
            F.count("*").alias("hit_count"),
            count_if("alone").alias("sole_hit_count"),
            count_distinct(
                when(col("rule_name") != total_key, col("customer_id"))
            ).alias("hit_customers"),
            F.sum("amount").alias("hit_amount"),
        )
    )
    metrics = totals.columns[2:]
    metrics_by_rule = map_from_entries(
        collect_list(struct("rule_name", struct(*metrics)))
    )
    rule_metrics = try_element_at("by_rule", col("rule_name"))
    return (
        totals.groupBy("transaction_date")
        .agg(metrics_by_rule.alias("by_rule"))
        .withColumn("rule_name", explode(lit(list(RULE_NAMES))))
        .select(
            "transaction_date",
            "rule_name",
            *[zeroifnull(rule_metrics[name]).alias(name) for name in metrics],
            (
                zeroifnull(rule_metrics.hit_count) / col("by_rule")[total_key].hit_count
            ).alias("hit_rate"),
        )
    )


def compute_rule_cooccurrence(scored: DataFrame) -> DataFrame:
    """Compute co-occurrence counts, Jaccard similarity and lift for each pair of rules."""
    pair_exprs = [
        f"'{a}' AS rule_a, '{b}' AS rule_b, {a} AS a, {b} AS b"
        for a, b in combinations(RULE_NAMES, 2)
    ]
    count_a, count_b, count_both = (
        col(f"count_{name}").cast("double") for name in ("a", "b", "both")
    )
    return (
        _expand_report_lines(count_rule_patterns(scored), pair_exprs)
        .groupBy("rule_a", "rule_b")
        .agg(
            _count_where(col("a")).alias("count_a"),
            _count_where(col("b")).alias("count_b"),
            _count_where(col("a") & col("b")).alias("count_both"),
            F.sum("rows").alias("total"),
        )
        .withColumn("jaccard", try_divide(count_both, count_a + count_b - count_both))
        .withColumn("lift", try_divide(count_both * col("total"), count_a * count_b))
        .drop("total")
    )


def compute_rule_precision(labelled: DataFrame) -> DataFrame:
    """Compute each rule's precision, recall and lift, and count the confirmed fraud that no other rule detects."""
    is_hit, is_fraud = col("hit"), col("is_fraud")
    is_sole_hit = sum(col(name).cast("int") for name in RULE_NAMES) == 1
    rule_exprs = [f"'{name}' AS rule_name, {name} AS hit" for name in RULE_NAMES]
    return (
        _expand_report_lines(count_rule_patterns(labelled, "is_fraud"), rule_exprs)
        .groupBy("rule_name")
        .agg(
            _count_where(is_hit).alias("hit_count"),
            _count_where(is_hit & is_fraud).alias("fraud_hits"),
            _count_where(is_hit & is_fraud & is_sole_hit).alias("sole_fraud_hits"),
            _count_where(is_fraud).alias("all_fraud"),
            F.sum("rows").alias("total"),
        )
        .withColumn("precision_rate", try_divide("fraud_hits", "hit_count"))
        .withColumn("recall_rate", try_divide("fraud_hits", "all_fraud"))
        .withColumn(
            "lift", try_divide("precision_rate", try_divide("all_fraud", "total"))
        )
        .drop("all_fraud", "total")
    )


def backtest_thresholds(
    labelled: DataFrame, thresholds: range = range(0, 101, 5)
) -> DataFrame:
    """Compute the confusion matrix, precision, recall and detected fraud amount at each alert threshold."""
    totals_by_score = labelled.groupBy("fraud_score", "is_fraud").agg(
        F.count("*").alias("rows"), F.sum("amount").alias("amount")
    )
    is_fraud = col("is_fraud")
    is_flagged = col("fraud_score") >= col("threshold")
    true_positives = _count_where(is_flagged & is_fraud)
    return (
        _expand_report_lines(
            totals_by_score, [f"{threshold} AS threshold" for threshold in thresholds]
        )
        .groupBy("threshold")
        .agg(
            true_positives.alias("true_positives"),
            _count_where(is_flagged & ~is_fraud).alias("false_positives"),
            _count_where(~is_flagged & is_fraud).alias("false_negatives"),
            _count_where(~is_flagged & ~is_fraud).alias("true_negatives"),
            try_divide(true_positives, _count_where(is_flagged)).alias(
                "precision_rate"
            ),
            try_divide(true_positives, _count_where(is_fraud)).alias("recall_rate"),
            zeroifnull(F.sum(when(is_flagged & is_fraud, col("amount")))).alias(
                "caught_amount"
            ),
        )
    )


def compute_alert_overlap(scored: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Aggregate transactions by score band and by the limit and watchlist checks to show their overlap."""
    bands = [
        when(col("fraud_score") >= min_score, band)
        for band, min_score in SCORE_BANDS.items()
    ]
    return (
        flag_watchlisted_cards(scored, watchlist)
        .groupBy(
            coalesce(*bands, lit("NONE")).alias("score_band"),
            coalesce(reaches_limit(), lit(False)).alias("over_limit"),
            "card_listed",
        )
        .agg(
            F.count("*").alias("transaction_count"),
            count_distinct("customer_id").alias("customer_count"),
            F.sum("amount").alias("total_amount"),
        )
    )


def build_merchant_profile(
    scored: DataFrame, merchants: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Summarize volume, scores and watchlisted card usage for every merchant in ``merchants``."""
    counts = {
        "transaction_count": F.count("*"),
        "unique_customers": count_distinct("customer_id"),
        "high_score_count": count_if(col("fraud_score") >= SCORE_BANDS["HIGH"]),
        "listed_card_count": count_if("card_listed"),
    }
    merchant_metrics = (
        flag_watchlisted_cards(scored, watchlist)
        .groupBy("merchant_id")
        .agg(
            *[count.alias(name) for name, count in counts.items()],
            F.sum("amount").alias("total_amount"),
            avg("fraud_score").alias("avg_fraud_score"),
        )
    )
    merchant_attributes = merchants.select(
        "merchant_id",
        "merchant_name",
        "merchant_category",
        "merchant_risk",
        "is_blacklisted",
    )
    return merchant_attributes.join(merchant_metrics, "merchant_id", "left").fillna(
        0, list(counts)
    )


def build_review_queue(scored: DataFrame, top_n: int = 100) -> DataFrame:
    """Return each day's ``top_n`` most suspicious customers, each with their highest-scoring transaction."""
    severity = struct(
        "fraud_score", "amount", bitwise_not("record_id").alias("earliness")
    )
    most_severe = (
        scored.filter(col("fraud_score") > 0)
        .groupBy(utc_day("transaction_timestamp").alias("review_date"), "customer_id")
        .agg(
            F.max(
                struct(severity.alias("severity"), "record_id", "fraud_reason")
            ).alias("worst"),
            F.count("*").alias("flagged_count"),
        )
    )
    # Spark limits each partition to `top_n` rows per day before it shuffles by day.
    rank = row_number().over(
        Window.partitionBy("review_date").orderBy(desc("worst.severity"))
    )
    return most_severe.select(
        "review_date",
        rank.alias("queue_rank"),
        "customer_id",
        "worst.record_id",
        "worst.severity.fraud_score",
        "worst.fraud_reason",
        "worst.severity.amount",
        "flagged_count",
    ).filter(col("queue_rank") <= top_n)

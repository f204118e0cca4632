"""Sliding event-time windows over valid transactions, for streaming and batch DataFrames.

In streaming mode, each window is emitted once, after the watermark passes its end.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window

from fraudlens.functions.times import format_interval
from fraudlens.operators.feed_audits import ALLOWED_LATENESS
from fraudlens.operators.scoring import STANDARD_RULES

# Status values for declined transactions, from current and legacy producers.
DECLINED_STATUSES = ("DECLINED", "failed")


def detect_card_testing_windows(
    transactions: DataFrame,
    window_duration: timedelta = timedelta(minutes=10),
    slide_duration: timedelta = timedelta(minutes=5),
    min_cards: int = 3,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Find sliding windows where a merchant has small test charges on at least ``min_cards`` distinct cards.

    Distinct cards are counted by aggregating per card first, so the state for an attack on one
    merchant is distributed across all partitions instead of accumulating in a single set.
    """
    card_counts = (
        transactions.filter(STANDARD_RULES.is_test_amount())
        .dropna(subset=["merchant_id", "card_number"])
        .withWatermark("transaction_timestamp", format_interval(lateness))
        .groupBy(
            window(
                "transaction_timestamp",
                format_interval(window_duration),
                format_interval(slide_duration),
            ),
            "merchant_id",
            "card_number",
        )
        .agg(
            count("*").alias("charges"),
            count_if(col("status").isin(*DECLINED_STATUSES)).alias("declined"),
        )
    )
    return (
        card_counts.groupBy("window", "merchant_id")
        .agg(
            count("*").alias("card_count"),
            F.sum("charges").alias("transaction_count"),
            F.sum("declined").alias("declined_count"),
        )
        .filter(col("card_count") >= min_cards)
        .select(
            "merchant_id",
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "card_count",
            "transaction_count",
            "declined_count",
        )
    )

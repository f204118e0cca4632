"""Detect bursts: sessions of closely spaced transactions by one customer.

A ``session_window`` would shuffle all of a customer's rows to one task and collect each burst's
merchants in one set. Instead, rows are pre-aggregated into time buckets as wide as the session gap.
All rows in a bucket belong to the same session, so only the buckets need sorting, and their number
is bounded by the time range even for a heavily skewed customer.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from fraudlens.functions.times import duration_micros
from fraudlens.operators.joins import lookup_join
from fraudlens.operators.scoring import STANDARD_RULES
from fraudlens.schemas import Columns

# A partial burst aggregates some of a burst's transactions at one merchant. Times are in epoch microseconds.
_TOTALS_SCHEMA: Columns = {
    "transaction_count": "bigint",
    "small_count": "bigint",
    "total_amount": "double",
}
PARTIAL_BURST_SCHEMA: Columns = {
    "customer_id": "string",
    "merchant_id": "string",
    "first_at": "bigint",
    "last_at": "bigint",
    **_TOTALS_SCHEMA,
}


def to_partial_bursts(transactions: DataFrame) -> DataFrame:
    """Convert each transaction to a single-transaction partial burst."""
    return transactions.select(
        "customer_id",
        "merchant_id",
        unix_micros("transaction_timestamp").alias("first_at"),
        unix_micros("transaction_timestamp").alias("last_at"),
        lit(1).alias("transaction_count"),
        when(STANDARD_RULES.is_test_amount(), 1).otherwise(0).alias("small_count"),
        col("amount").alias("total_amount"),
    )


@dataclass(frozen=True)
class BurstDetector:
    """Detect sessions of at least ``least_rows`` transactions, each within ``gap`` of the previous one."""

    gap: timedelta = timedelta(seconds=60)
    least_rows: int = 4

    def merge(
        self, partial_bursts: DataFrame, watermark: int | None = None
    ) -> DataFrame:
        """Merge partial bursts into one row per session and merchant, with the session's bounds and ``is_open``.

        A session is open while a transaction at ``watermark`` could still extend it; without a
        watermark all are closed. Closed sessions with fewer than ``least_rows`` transactions are dropped.
        """
        gap_micros = duration_micros(self.gap)
        bucket_keys = ["customer_id", "cell"]
        bucketed_df = partial_bursts.withColumn(
            "cell", expr(f"first_at - pmod(first_at, {gap_micros})")
        )
        buckets = bucketed_df.groupBy(bucket_keys).agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("transaction_count").alias("rows"),
        )

        customer_window = Window.partitionBy("customer_id").orderBy("cell")
        prev_end = F.max("last_at").over(
            customer_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        new_session_start = when(
            prev_end.isNull() | (col("first_at") > prev_end + gap_micros),
            col("first_at"),
        )
        session_start = F.max("own_start").over(
            customer_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        session_window = Window.partitionBy("customer_id", "first_at")
        is_open = (
            lit(False)
            if watermark is None
            else col("last_at") + gap_micros >= watermark
        )
        sessions = (
            buckets.withColumn("own_start", new_session_start)
            .withColumn("first_at", session_start)
            .withColumns(
                {
                    "last_at": F.max("last_at").over(session_window),
                    "rows": F.sum("rows").over(session_window),
                }
            )
            .filter(is_open | (col("rows") >= self.least_rows))
            .select(*bucket_keys, "first_at", "last_at")
        )
        return (
            lookup_join(
                bucketed_df.drop("first_at", "last_at"), sessions, bucket_keys, "inner"
            )
            .groupBy("customer_id", "merchant_id", "first_at", "last_at")
            .agg(*[F.sum(name).alias(name) for name in _TOTALS_SCHEMA])
            .withColumn("is_open", is_open)
        )


def get_closed_bursts(merged_df: DataFrame) -> DataFrame:
    """Aggregate the output of ``BurstDetector.merge`` into one row per closed burst."""
    return (
        merged_df.filter(~col("is_open"))
        .groupBy(
            "customer_id",
            timestamp_micros("first_at").alias("burst_start"),
            timestamp_micros("last_at").alias("burst_end"),
        )
        .agg(
            *[F.sum(name).alias(name) for name in _TOTALS_SCHEMA],
            count("merchant_id").alias("merchant_count"),
        )
    )

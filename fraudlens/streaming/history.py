"""Evaluate a micro-batch against per-customer state.

Each function takes the new rows and the previous state; none reads or writes a table.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    lead,
    lit,
    sort_array,
    struct,
    try_element_at,
    unix_micros,
    when,
    zeroifnull,
)

from fraudlens.functions.text import alert_id
from fraudlens.functions.times import duration_micros
from fraudlens.operators.alerts import amount_over_limit, reaches_limit
from fraudlens.operators.joins import Keys, lookup_join
from fraudlens.operators.scoring import (
    ARRIVAL_ORDER,
    CUSTOMER_KEY,
    EVENT_ORDER,
    VelocityThreshold,
    ScoringRules,
)
from fraudlens.operators.sequences import Sequences
from fraudlens.schemas import LOGGED_TRANSACTION_SCHEMA, Columns, to_ddl, select_columns
from fraudlens.session import union_materialized, materialize

ARRIVAL_HISTORY_DEPTH = 50

COOLDOWN_STATE_SCHEMA: Columns = {
    "notified_at": "bigint",
    "notified_record_id": "bigint",
    "held_count": "bigint",
}


@dataclass(frozen=True)
class RecentHistory:
    """Track each customer's last ``depth`` transactions by ``order`` and derive window columns from them."""

    order: Sequence[str]
    depth: int
    columns: Callable[[WindowSpec], Mapping[str, Column]]

    @property
    def state_columns(self) -> Columns:
        return {"recent": f"array<struct<{to_ddl(self._remembered)}>>"}

    @property
    def _remembered(self) -> Columns:
        return select_columns(
            LOGGED_TRANSACTION_SCHEMA, *self.order, "transaction_timestamp", "city"
        )

    def judge(
        self, transactions: DataFrame, state: DataFrame, context: DataFrame | None
    ) -> DataFrame:
        """Union new transactions with those in ``state``, adding window columns and each customer's ``context``."""
        history_df = state.select(*CUSTOMER_KEY, inline("recent")).withColumn(
            "is_new", lit(False)
        )
        combined_df = transactions.withColumn("is_new", lit(True)).unionByName(
            history_df, True
        )

        def build_window_columns(window: WindowSpec) -> Mapping[str, Column]:
            is_recent = lead("is_new", self.depth).over(window).isNull()
            return {**self.columns(window), "is_recent": is_recent}

        sequences = Sequences.plan(transactions, CUSTOMER_KEY, self.order, self.depth)
        return sequences.nearby(combined_df, build_window_columns, context)

    def next_state(self, evaluated_df: DataFrame) -> DataFrame:
        """Build the next state from the output of ``judge``, keeping at most ``depth`` rows per customer."""
        recent = collect_list(struct(*self._remembered)).alias("recent")
        return evaluated_df.filter("is_recent").groupBy(*CUSTOMER_KEY).agg(recent)


def build_event_time_history(rules: ScoringRules) -> RecentHistory:
    """Build the event-time history rules. Results match the batch scorer when input is in event-time order."""
    return RecentHistory(EVENT_ORDER, rules.reach, rules.history_flags)


def build_arrival_time_history(
    rules: ScoringRules, depth: int = ARRIVAL_HISTORY_DEPTH
) -> RecentHistory:
    """Build the history rules as a real-time scorer evaluates them, using arrival time as the current time."""

    def build_flags(window: WindowSpec) -> Mapping[str, Column]:
        prior_times = collect_list(unix_micros("transaction_timestamp")).over(
            window.rowsBetween(-depth, -1)
        )

        def meets_threshold(threshold: VelocityThreshold) -> Column:
            lookback_start = unix_micros("received_at") - duration_micros(
                threshold.within
            )
            return (
                get(sort_array(prior_times, asc=False), threshold.count - 1)
                >= lookback_start
            )

        flags = {
            "impossible_travel": rules.travelled_impossibly(window),
            "velocity": meets_threshold(rules.velocity),
            "card_testing": rules.is_test_amount()
            & meets_threshold(rules.card_testing),
        }
        return {name: coalesce(flag, lit(False)) for name, flag in flags.items()}

    return RecentHistory(ARRIVAL_ORDER, depth, build_flags)


def _find_cooldown_starts(alerts: DataFrame, length: int, chunk_size: int) -> DataFrame:
    """Return each customer's cooldown start times as ``notified_at``, including any active cooldown.

    Each cooldown determines the next, so they must be computed sequentially. Only a customer's
    distinct timestamps are needed, and these are processed ``chunk_size`` at a time.
    """
    timestamps = alerts.select(
        *CUSTOMER_KEY, "moment", "carried.notified_at"
    ).distinct()
    max_per_customer = (
        timestamps.groupBy(*CUSTOMER_KEY).count().agg(F.max("count")).first()[0] or 0
    )

    def accumulate_starts(starts: Column, timestamp: Column) -> Column:
        in_cooldown = timestamp < try_element_at(starts, lit(-1)) + length
        return when(in_cooldown, starts).otherwise(array_append(starts, timestamp))

    def compute_starts(chunk: DataFrame) -> DataFrame:
        initial_starts = array_compact(array(F.max("notified_at")))
        starts_expr = aggregate(
            sort_array(collect_list("moment")), initial_starts, accumulate_starts
        )
        starts = chunk.groupBy(*CUSTOMER_KEY).agg(starts_expr.alias("starts"))
        return starts.select(*CUSTOMER_KEY, explode("starts").alias("notified_at"))

    if max_per_customer <= chunk_size:
        return compute_starts(timestamps)
    sequences = Sequences.plan(timestamps, CUSTOMER_KEY, ["moment"])
    numbered_df = sequences.running(timestamps, sums={"nth": lit(1)})
    chunks = materialize(
        numbered_df.withColumn("chunk", expr(f"(nth - 1) DIV {chunk_size}")),
        partition_by="chunk",
    )
    chunk_results: list[DataFrame] = []
    for chunk_index in range(math.ceil(max_per_customer / chunk_size)):
        chunk = chunks.filter(col("chunk") == chunk_index)
        if chunk_results:
            chunk = chunk.unionByName(
                chunk_results[-1].join(chunk, list(CUSTOMER_KEY), "left_semi"), True
            )
        chunk_results.append(materialize(compute_starts(chunk)))
    return union_materialized(chunk_results).distinct()


def cooldown_decisions(
    alerts: DataFrame, state: DataFrame, wait: timedelta, chunk_size: int = 500_000
) -> DataFrame:
    """Mark an alert for notification if it is at least ``wait`` after the last notified one; otherwise suppress it.

    No task holds more than ``chunk_size`` timestamps per customer, and row-level work is
    distributed as usual.
    """
    cooldown_micros = duration_micros(wait)
    prior_state = col("carried")
    start = col("notified_at")
    # A late alert that predates the last notified alert falls into that alert's cooldown.
    effective_time = greatest(
        unix_micros("transaction_timestamp"), prior_state.notified_at
    )
    prior_state_df = state.select(
        *CUSTOMER_KEY, struct(*COOLDOWN_STATE_SCHEMA).alias("carried")
    )
    df = lookup_join(
        alerts.select(*CUSTOMER_KEY, *EVENT_ORDER), prior_state_df, CUSTOMER_KEY, "left"
    )
    df = materialize(df.withColumn("moment", effective_time))

    def to_bucket(timestamp: Column) -> Column:
        return floor(timestamp / cooldown_micros).alias("slot")

    # Bucketed range join: buckets are one cooldown wide, so each alert joins to at most two cooldowns.
    cooldowns = _find_cooldown_starts(df, cooldown_micros, chunk_size).withColumn(
        "slot", explode(array(to_bucket(start), to_bucket(start) + 1))
    )
    matched_df = lookup_join(
        df.select("*", to_bucket(col("moment"))),
        cooldowns,
        [*CUSTOMER_KEY, "slot"],
        "inner",
    )
    matched_df = materialize(
        matched_df.filter(col("moment").between(start, start + cooldown_micros - 1))
    )

    numbered_df = Sequences.plan(
        matched_df, [*CUSTOMER_KEY, "notified_at"], EVENT_ORDER
    ).running(matched_df, sums={"nth": lit(1)}, minima={"opener": struct(*EVENT_ORDER)})
    in_prior_cooldown = start.eqNullSafe(prior_state.notified_at)
    suppressed_count = when(
        in_prior_cooldown, prior_state.held_count + col("nth")
    ).otherwise(col("nth") - 1)
    return numbered_df.select(
        "record_id",
        "customer_id",
        "transaction_timestamp",
        (suppressed_count == 0).alias("notified"),
        when(in_prior_cooldown, prior_state.notified_record_id)
        .otherwise(col("opener.record_id"))
        .alias("notified_record_id"),
        suppressed_count.alias("held_count"),
        "notified_at",
    )


def compute_next_cooldown_state(decisions: DataFrame) -> DataFrame:
    """Return each customer's latest cooldown state from the output of ``cooldown_decisions``."""
    latest = F.max(struct(*COOLDOWN_STATE_SCHEMA)).alias("latest")
    return (
        decisions.groupBy(*CUSTOMER_KEY).agg(latest).select(*CUSTOMER_KEY, "latest.*")
    )


def new_devices(
    transactions: DataFrame, known_devices: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return the first arrival of each new customer-device pair, continuing the numbering in ``known_devices``."""
    device_keys = ["customer_id", "device_id"]
    known_devices = materialize(
        Keys.of(transactions, "customer_id").select(
            known_devices.select(*device_keys, "device_number")
        )
    )
    first_arrivals = materialize(
        transactions.dropna(subset="device_id")
        .groupBy(device_keys)
        .agg(F.min(struct(*ARRIVAL_ORDER, "transaction_timestamp")).alias("first"))
        .select(*device_keys, "first.*")
        .join(known_devices, device_keys, "left_anti")
    )
    numbered_df = Sequences.plan(first_arrivals, CUSTOMER_KEY, ARRIVAL_ORDER).running(
        first_arrivals, sums={"nth": lit(1)}
    )
    device_counts = known_devices.groupBy(*CUSTOMER_KEY).agg(
        F.max("device_number").alias("so_far")
    )
    trusted_df = customers.select(*CUSTOMER_KEY, "trusted_device_id")
    enriched_df = lookup_join(
        lookup_join(numbered_df, device_counts, CUSTOMER_KEY, "left"),
        trusted_df,
        CUSTOMER_KEY,
        "left",
    )
    return enriched_df.select(
        *device_keys,
        "record_id",
        "transaction_timestamp",
        (zeroifnull("so_far") + col("nth")).cast("int").alias("device_number"),
        col("device_id").eqNullSafe(col("trusted_device_id")).alias("is_trusted"),
    )


def deduplicate_transactions(transactions: DataFrame, seen: DataFrame) -> DataFrame:
    """Deduplicate by transaction ID and event time, keeping the first delivery and excluding those in ``seen``."""
    dedup_keys = ["transaction_id", "transaction_timestamp"]
    delivery = struct(
        "msg_timestamp", "msg_partition", "msg_offset", "customer_id", "amount"
    )
    first_deliveries = transactions.groupBy(dedup_keys).agg(
        F.min(delivery).alias("first")
    )
    return first_deliveries.select(*dedup_keys, "first.*").join(
        seen, dedup_keys, "left_anti"
    )


def detect_limit_alerts(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Return alerts for transactions that reach the customer's current transaction limit."""
    limits = customers.select(*CUSTOMER_KEY, "transaction_limit")
    return (
        lookup_join(transactions, limits, CUSTOMER_KEY, "inner")
        .filter(reaches_limit())
        .withColumn("alert_id", alert_id("transaction_id", "transaction_timestamp"))
        .withColumn("amount_over_limit", amount_over_limit())
    )

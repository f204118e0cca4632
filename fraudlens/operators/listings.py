"""Match the authorisation log against watchlisted cards, devices and customers."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    unix_micros,
    zeroifnull,
)

from fraudlens.functions.times import duration_micros, micros_between
from fraudlens.operators.joins import range_join, lookup_join
from fraudlens.operators.sequences import Sequences
from fraudlens.session import materialize

# Transaction column to match against for each watch type.
WATCH_TYPE_COLUMNS = {
    "CARD": "card_number",
    "DEVICE": "device_id",
    "CUSTOMER": "customer_id",
}
# Statuses of an approved transaction, from current and legacy producers.
APPROVED_STATUSES = ("APPROVED", "completed")


def match_active_listings(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """Return transactions made while a listing of their card was known, active and in effect."""
    active_listings = history.filter(
        (col("status") == "ACTIVE") & col("effective_from").isNotNull()
    )
    intervals = materialize(
        active_listings.select(
            col("entity_id").alias("card_number"),
            "watchlist_id",
            "version_number",
            col("action").alias("watchlist_action"),
            col("risk_level").alias("watchlist_risk_level"),
            greatest("known_from", "effective_from").alias("listed_from"),
            "known_to",
        )
    )
    approved_despite_block = (col("watchlist_action") == "BLOCK") & col("status").isin(
        *APPROVED_STATUSES
    )
    return range_join(
        transactions,
        intervals,
        "card_number",
        at=col("transaction_timestamp"),
        start=col("listed_from"),
        end=col("known_to"),
    ).select(
        "record_id",
        "watchlist_id",
        "version_number",
        "customer_id",
        "card_number",
        "transaction_timestamp",
        "amount",
        "watchlist_action",
        "watchlist_risk_level",
        coalesce(approved_despite_block, lit(False)).alias("approved_despite_block"),
    )


def match_listed_entities(transactions: DataFrame, entries: DataFrame) -> DataFrame:
    """Match transactions to watchlisted cards, devices and customers by watch type and entity id."""
    entity_structs = [
        struct(lit(watch_type).alias("watch_type"), col(column).alias("entity_id"))
        for watch_type, column in WATCH_TYPE_COLUMNS.items()
    ]
    detail_cols = ["customer_id", "transaction_timestamp", "amount"]
    transaction_entities = transactions.select(
        "record_id", *detail_cols, inline(array(*entity_structs))
    )
    watchlist = entries.select("watchlist_id", "watch_type", "entity_id", "risk_level")
    return lookup_join(
        transaction_entities, watchlist, ["watch_type", "entity_id"], "inner"
    ).select("record_id", *watchlist.columns, *detail_cols)


def compute_entry_exposure(transactions: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute the spend on each watchlisted card before and after its listing took effect.

    A card's listings and transactions are unioned into one timeline with running totals in both
    directions, so cost scales with the sum of their counts rather than the product. Transactions
    before the first listing and after the last (all of them, for most cards) are pre-aggregated
    into two rows.
    """
    listings = materialize(
        entries.filter(
            (col("watch_type") == "CARD") & col("effective_from").isNotNull()
        ).select(
            "watchlist_id",
            "entity_id",
            "effective_from",
            unix_micros("effective_from").alias("at"),
        )
    )
    listing_bounds = listings.groupBy(col("entity_id").alias("card_number")).agg(
        (F.min("at") - 1).alias("before_all"), F.max("at").alias("after_all")
    )
    clamped_time = least(
        greatest(unix_micros("transaction_timestamp"), "before_all"), "after_all"
    )
    transaction_totals = (
        lookup_join(transactions, listing_bounds, "card_number", "inner")
        .groupBy(col("card_number").alias("entity_id"), clamped_time.alias("at"))
        .agg(
            F.count("*").alias("uses"),
            F.sum("amount").alias("spent"),
            F.min("transaction_timestamp").alias("first_use"),
            F.max("transaction_timestamp").alias("last_use"),
        )
    )
    is_transaction = col("uses").isNotNull()
    count = zeroifnull("uses")
    amount = col("spent")
    timeline = materialize(
        listings.unionByName(transaction_totals, allowMissingColumns=True).withColumns(
            {
                "is_use": is_transaction,
                "is_listing": ~is_transaction,
                "at_reversed": -col("at"),
            }
        )
    )
    # Both orderings break ties so that transactions at a listing's exact timestamp count as after it.
    forward = Sequences.plan(timeline, ["entity_id"], ["at", "is_use", "watchlist_id"])
    backward = Sequences.plan(
        timeline, ["entity_id"], ["at_reversed", "is_listing", "watchlist_id"]
    )
    running_totals = backward.running(
        forward.running(
            timeline, sums={"count_before": count, "amount_before": amount}
        ),
        sums={"count_after": count, "amount_after": amount},
        minima={"first_use_after": col("first_use")},
        maxima={"last_use_after": col("last_use")},
    )
    return running_totals.filter("is_listing").select(
        "watchlist_id",
        "entity_id",
        "effective_from",
        "count_before",
        zeroifnull("amount_before").alias("amount_before"),
        "count_after",
        zeroifnull("amount_after").alias("amount_after"),
        "first_use_after",
        "last_use_after",
    )


def find_points_of_compromise(
    transactions: DataFrame,
    entries: DataFrame,
    lookback: timedelta = timedelta(days=30),
) -> DataFrame:
    """Score merchants by the share of their cards watchlisted within ``lookback`` after being used there."""
    watchlisted_cards = entries.groupBy(col("entity_id").alias("card_number")).agg(
        F.min("effective_from").alias("listed_at")
    )
    lead_time = micros_between("transaction_timestamp", "listed_at")
    merchant_stats = materialize(
        lookup_join(
            transactions.dropna(subset=["merchant_id", "card_number"]),
            watchlisted_cards,
            "card_number",
            "left",
        )
        .groupBy("merchant_id", "card_number")
        .agg(bool_or(lead_time.between(1, duration_micros(lookback))).alias("exposed"))
        .groupBy("merchant_id")
        .agg(
            F.count("*").alias("card_count"), count_if("exposed").alias("exposed_cards")
        )
    )
    baseline_share = merchant_stats.agg(
        F.sum("exposed_cards") / F.sum("card_count")
    ).scalar()
    return (
        merchant_stats.filter(col("exposed_cards") > 0)
        .withColumn("exposed_share", col("exposed_cards") / col("card_count"))
        .withColumn("lift", col("exposed_share") / baseline_share)
    )

"""Approximate aggregations using mergeable sketches, built map-side and so unaffected by skew."""

import math
from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    base64,
    bit_or,
    call_function,
    col,
    concat,
    conv,
    count,
    count_if,
    date_add,
    explode,
    floor,
    inline,
    lit,
    lpad,
    percentile_approx,
    pmod,
    sequence,
    struct,
    substring,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    translate,
    unbase64,
    unhex,
    when,
    xxhash64,
)

from fraudlens.functions.times import duration_micros, micros_between, utc_day
from fraudlens.operators.feed_audits import ALLOWED_LATENESS
from fraudlens.session import get_shuffle_partitions

# Theta sketches of 2^14 hashes: exact up to that many values, then 0.8% standard error.
_SKETCH_SIZE_LOG2 = 14
_SKETCH_COLUMNS = {"customers": "customer_id", "cards": "card_number"}

# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 20_000

ENTITY_COLUMNS = {
    "customer": "customer_id",
    "card": "card_number",
    "device": "device_id",
    "merchant": "merchant_id",
}
# This many counters bound the frequent-items error at about 0.02% of the row count.
_MAX_TRACKED_ITEMS = 10_000

# A blocked Bloom filter with 512-bit blocks and 16 bits per id gives about 0.1% false positives.
_WORDS_PER_BLOCK = 8
_IDS_PER_BLOCK = 32


def _limit_partitions(transactions: DataFrame) -> DataFrame:
    """Cap partitions regardless of file count, since one task merges a group's partial sketches."""
    return transactions.coalesce(get_shuffle_partitions(transactions.sparkSession))


def build_daily_sketches(transactions: DataFrame) -> DataFrame:
    """Build bounded-size theta sketches of distinct customers and cards for each UTC day."""

    def build_sketch(column: str) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise ignore them.
        hashed = when(col(column).isNotNull(), xxhash64(column))
        return theta_sketch_agg(hashed, _SKETCH_SIZE_LOG2)

    transaction_date = utc_day("transaction_timestamp").alias("transaction_date")
    return (
        _limit_partitions(transactions)
        .groupBy(transaction_date)
        .agg(
            count("*").alias("transaction_count"),
            *[
                build_sketch(column).alias(name)
                for name, column in _SKETCH_COLUMNS.items()
            ],
        )
    )


def estimate_rolling_distinct_counts(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct customers and cards over each day's trailing windows from daily sketches."""
    age_days = col("age")

    def estimate_distinct(name: str, days: int) -> Column:
        merged_sketch = theta_union_agg(
            when(age_days < days, col(name)), _SKETCH_SIZE_LOG2
        )
        return theta_sketch_estimate(merged_sketch).alias(f"{name}_{days}d")

    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(max(window_days) - 1))))
        .groupBy(date_add("transaction_date", age_days).alias("transaction_date"))
        .agg(
            F.sum(when(age_days == 0, col("transaction_count"))).alias(
                "transaction_count"
            ),
            *[
                estimate_distinct(name, days)
                for name in _SKETCH_COLUMNS
                for days in window_days
            ],
        )
        .dropna(subset="transaction_count")
    )


def _approx_quantiles(column: Column, quantiles: Mapping[str, float]) -> list[Column]:
    estimates = percentile_approx(column, list(quantiles.values()), _QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 payment amounts per merchant category and currency."""
    return (
        _limit_partitions(transactions)
        .filter(col("amount") > 0)
        .groupBy("merchant_category", "currency")
        .agg(
            count("*").alias("amount_count"),
            *_approx_quantiles(col("amount"), {"p50": 0.5, "p90": 0.9, "p99": 0.99}),
        )
    )


def estimate_arrival_delays(
    transactions: DataFrame, allowed_lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Summarize the delay from event time to arrival per payment channel, in milliseconds."""
    delay_micros = micros_between("transaction_timestamp", "received_at")
    delay_ms = floor(delay_micros / 1000)
    return (
        _limit_partitions(transactions)
        .groupBy("payment_channel")
        .agg(
            count("*").alias("transaction_count"),
            count_if(delay_ms > duration_micros(allowed_lateness) // 1000).alias(
                "late_count"
            ),
            F.max(delay_ms).alias("max_delay_ms"),
            *_approx_quantiles(
                delay_ms, {"p50_ms": 0.5, "p99_ms": 0.99, "p999_ms": 0.999}
            ),
        )
    )


def estimate_frequent_entities(
    transactions: DataFrame, min_support: float = 0.0045
) -> DataFrame:
    """Estimate which customers, cards, devices and merchants occur in at least ``min_support`` of rows."""
    entities = [
        struct(lit(kind).alias("entity_kind"), col(column).alias("entity_id"))
        for kind, column in ENTITY_COLUMNS.items()
    ]
    # At most 1 / min_support values can reach the threshold; double that to allow for overestimates.
    k = lit(2 * math.ceil(1 / min_support))
    top_k = call_function("approx_top_k", col("entity_id"), k, lit(_MAX_TRACKED_ITEMS))
    return (
        _limit_partitions(transactions)
        .select(inline(array(*entities)))
        .dropna(subset="entity_id")
        .groupBy("entity_kind")
        .agg(count("*").alias("kind_total"), top_k.alias("top"))
        .select(
            "entity_kind",
            inline("top").alias("entity_id", "estimated_count"),
            "kind_total",
        )
        .filter(col("estimated_count") >= min_support * col("kind_total"))
    )


def _block_index(card_col: str, block_count: int) -> Column:
    return pmod(xxhash64(card_col), lit(block_count))


def _bit_mask(card_col: str, word_index: int) -> Column:
    bit_position = pmod(xxhash64(card_col, lit(word_index)), lit(64)).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_position)


def build_card_bloom_filter(entries: DataFrame) -> DataFrame:
    """Build a Bloom filter of watchlist ids, with one base64 row per block and about 3 bytes per id.

    The filter is a table rather than a single object, so it can be built and probed without
    fitting in one machine's memory.
    """
    ids_df = entries.select("entity_id")
    block_count = max(1, math.ceil(ids_df.distinct().count() / _IDS_PER_BLOCK))
    hex_words = [
        lpad(F.hex(bit_or(_bit_mask("entity_id", word_index))), 16, "0")
        for word_index in range(_WORDS_PER_BLOCK)
    ]
    encoded_bits = translate(base64(unhex(concat(*hex_words))), "\r\n", "")
    return ids_df.groupBy(_block_index("entity_id", block_count).alias("block")).agg(
        lit(block_count).cast("bigint").alias("block_count"), encoded_bits.alias("bits")
    )


def screen_cards(transactions: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return possibly watchlisted cards with their transaction counts (see ``build_card_bloom_filter``)."""
    block_count = bloom_filter.agg(F.max("block_count")).first()[0] or 1
    card_counts_df = (
        transactions.dropna(subset="card_number")
        .groupBy("card_number")
        .agg(count("*").alias("transaction_count"))
    )

    def is_bit_set(word_index: int) -> Column:
        hex_word = substring(F.hex(unbase64("bits")), 16 * word_index + 1, 16)
        word = conv(hex_word, 16, -10).cast("bigint")
        return word.bitwiseAND(_bit_mask("card_number", word_index)) != 0

    return (
        card_counts_df.withColumn("block", _block_index("card_number", block_count))
        .join(bloom_filter, "block")
        .filter(
            reduce(
                Column.__and__,
                [is_bit_set(word_index) for word_index in range(_WORDS_PER_BLOCK)],
            )
        )
        .select(*card_counts_df.columns)
    )

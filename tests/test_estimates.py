"""Compare sketch estimates with exact results at cardinalities high enough to force approximation."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from fraudlens.jobs import publish
from fraudlens.operators import sketches
from fraudlens.session import materialize
from tests.samples import values


@pytest.fixture(scope="module")
def transactions(spark):
    """Generate transactions where a third of the rows have an empty customer ID and every fifth day has none."""
    seconds_expr = "(id % 32 * 5 DIV 4) * 86400 + id % 1000"
    return materialize(
        spark.range(0, 150_000, 1, 6).selectExpr(
            "if(id % 3 = 0, '', string(pmod(hash(id), 70000))) AS customer_id",
            "if(id % 50 = 0, null, string(pmod(hash(id, 1), 90000))) AS card_number",
            "string(CASE WHEN id % 199 = 0 THEN -1 WHEN id % 251 = 0 THEN -2 ELSE id END) AS device_id",
            "string(int(pow(pmod(hash(id, 2), 1000) / 100, 4))) AS merchant_id",
            "if(id % 7 = 0, null, 'Grocery') AS merchant_category",
            "if(id < 3, 'EUR', 'INR') AS currency",
            "if(id % 11 = 0, null, 'POS') AS payment_channel",
            "pmod(hash(id, 3), 1000000) / 100 - 50 AS amount",
            f"timestamp_seconds({seconds_expr}) AS transaction_timestamp",
            f"timestamp_micros(({seconds_expr}) * 1000000 + hash(id, 4) DIV 3) AS received_at",
        )
    )


@pytest.fixture(scope="module")
def exact(transactions) -> pd.DataFrame:
    return transactions.toArrow().to_pandas()


def assert_rank_within_tolerance(estimate, population, quantile, tolerance):
    sorted_values = np.sort(population)
    size = len(population)
    min_rank = np.searchsorted(sorted_values, estimate) + 1
    max_rank = np.searchsorted(sorted_values, estimate, "right")
    max_rank_error = tolerance * size + 1
    assert (
        min_rank <= max_rank
        and min_rank - max_rank_error <= quantile * size <= max_rank + max_rank_error
    )


def null_safe_equals(column: pd.Series, value) -> pd.Series:
    return column.isna() if value is None else column == value


def test_rolling_distinct_counts_are_within_five_percent(transactions, exact):
    estimates = sketches.estimate_rolling_distinct_counts(
        sketches.build_daily_sketches(transactions)
    ).collect()
    days = exact.transaction_timestamp.dt.floor("D")
    assert len(estimates) == days.nunique()
    for row in estimates:
        age_days = (pd.Timestamp(row.transaction_date, tz="UTC") - days).dt.days
        assert row.transaction_count == (age_days == 0).sum()
        for window_days in (1, 7, 30):
            window_pdf = exact.loc[
                age_days.between(0, window_days - 1), ["customer_id", "card_number"]
            ]
            assert row[f"customers_{window_days}d"] == pytest.approx(
                window_pdf.customer_id.nunique(), rel=0.05
            )
            assert row[f"cards_{window_days}d"] == pytest.approx(
                window_pdf.card_number.nunique(), rel=0.05
            )


def test_amount_quantiles_are_within_rank_tolerance(transactions, exact):
    estimates = sketches.estimate_amount_quantiles(transactions).collect()
    assert sum(row.amount_count for row in estimates) == (exact.amount > 0).sum()
    for row in estimates:
        group_mask = null_safe_equals(
            exact.merchant_category, row.merchant_category
        ) & (exact.currency == row.currency)
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            assert_rank_within_tolerance(
                row[name],
                exact.amount[group_mask & (exact.amount > 0)],
                quantile,
                0.002,
            )


def test_delay_quantiles_are_within_rank_tolerance(transactions, exact):
    all_delays_ms = (exact.received_at - exact.transaction_timestamp) // pd.Timedelta(
        milliseconds=1
    )
    estimates = sketches.estimate_arrival_delays(transactions).collect()
    assert len(estimates) == 2
    for row in estimates:
        delays_ms = all_delays_ms[
            null_safe_equals(exact.payment_channel, row.payment_channel)
        ]
        assert (row.late_count, row.max_delay_ms) == (
            (delays_ms > 600_000).sum(),
            delays_ms.max(),
        )
        for name, quantile in {"p50_ms": 0.5, "p99_ms": 0.99, "p999_ms": 0.999}.items():
            assert_rank_within_tolerance(row[name], delays_ms, quantile, 0.0005)


def test_finds_all_frequent_entities_and_excludes_rare_ones(transactions, exact):
    estimates = sketches.estimate_frequent_entities(transactions).collect()
    for kind, column in sketches.ENTITY_COLUMNS.items():
        counts, total = exact[column].value_counts(), exact[column].count()
        estimates_by_id = {
            row.entity_id: row for row in estimates if row.entity_kind == kind
        }
        required_ids, allowed_ids = (
            set(counts.index[counts >= share * total]) for share in (0.005, 0.004)
        )
        assert required_ids <= set(estimates_by_id) <= allowed_ids
        for entity_id, row in estimates_by_id.items():
            assert (
                row.kind_total == total
                and abs(row.estimated_count - counts[entity_id]) <= 0.001 * total
            )


def test_card_filter_is_compact_with_no_false_negatives_and_few_false_positives(
    spark, transactions, exact, tmp_path
):
    watchlist_df = spark.range(0, 90_000, 9).select(
        col("id").cast("string").alias("entity_id")
    )
    watchlist_cards = set(values(watchlist_df, "entity_id"))
    transaction_cards = set(exact.card_number.dropna())
    publish.publish_card_filter(
        watchlist_df.union(watchlist_df), path := str(tmp_path / "filter")
    )
    screened_df = sketches.screen_cards(
        transactions, publish.load_card_filter(spark, path)
    )
    matched_cards = set(values(screened_df, "card_number"))
    assert transaction_cards & watchlist_cards <= matched_cards
    assert len(matched_cards - watchlist_cards) <= 0.01 * len(
        transaction_cards - watchlist_cards
    )
    assert (
        sum(file.stat().st_size for file in (tmp_path / "filter").iterdir())
        <= 4 * len(watchlist_cards) + 1024
    )

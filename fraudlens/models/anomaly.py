"""Unsupervised anomaly scoring for transactions.

Implements the histogram-based outlier score (Goldstein and Dengel, 2012): each feature is split
into fixed bins, and a transaction's score is the total surprisal (negative log relative frequency)
of its bins. Fitting is a single counting pass, so it is deterministic.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    map_from_arrays,
    struct,
    try_divide,
    try_element_at,
    when,
)

from fraudlens.storage.tables import ANOMALY_MODEL
from fraudlens.storage.warehouse import Warehouse

_UNKNOWN_BIN = -99
_MAX_ABS_BIN = 30
_MERCHANT_RISK_LEVELS = ["LOW", "MEDIUM", "HIGH"]


def _log_bin(value: Column, base: float) -> Column:
    return greatest(
        least(floor(log(base, value)), lit(_MAX_ABS_BIN)), lit(-_MAX_ABS_BIN)
    )


def _build_feature_bins() -> Mapping[str, Column]:
    """Build each feature's bin expression for scored rows. Any input yields at most a few dozen bins."""
    amount = col("amount")
    gap_seconds = col("seconds_since_previous")
    spend_ratio = try_divide(amount, col("preferred_spending_max"))
    risk_ordinal = array_position(lit(_MERCHANT_RISK_LEVELS), col("merchant_risk"))
    bins = {
        "amount": when(amount > 0, _log_bin(amount, 8.0)),
        "amount_to_usual": when(
            spend_ratio > 0, greatest(_log_bin(spend_ratio, 3.0), lit(-1))
        ),
        "time_since_previous": when(
            gap_seconds.isNotNull(), least(_log_bin(gap_seconds + 1, 60.0), lit(2))
        ),
        "trusted_device": col("device_id") == col("trusted_device_id"),
        "merchant_grade": risk_ordinal,
        "merchant_blacklisted": col("is_blacklisted"),
        "international": col("is_international"),
    }
    return {name: value.cast("int") for name, value in bins.items()}


@dataclass(frozen=True)
class AnomalyModel:
    """The surprisal of each (feature, bin) pair seen in training."""

    surprises: Mapping[tuple[str, int], float]

    @classmethod
    def fit(cls, transactions: DataFrame) -> "AnomalyModel":
        """Fit the histograms. Nulls carry no behavioural signal, so they get the feature's mean surprisal."""
        bins = [
            struct(lit(n).alias("feature"), bin_.alias("bin"))
            for n, bin_ in _build_feature_bins().items()
        ]
        counts = (
            transactions.select(inline(array(*bins)))
            .dropna()
            .groupBy("feature", "bin")
            .count()
        )
        frequency = col("count") / F.sum("count").over(Window.partitionBy("feature"))
        histograms = counts.select(
            "feature",
            "bin",
            frequency.alias("share"),
            (-log(frequency)).alias("surprise"),
        )
        surprisals: dict[tuple[str, int], float] = {}
        for row in sorted(histograms.collect()):
            surprisals[row.feature, row.bin] = row.surprise
            unknown_key = (row.feature, _UNKNOWN_BIN)
            surprisals[unknown_key] = (
                surprisals.get(unknown_key, 0.0) + row.share * row.surprise
            )
        return cls(surprisals)

    @classmethod
    def load(cls, warehouse: Warehouse) -> "AnomalyModel":
        rows = warehouse.read(ANOMALY_MODEL).collect()
        return cls({(row.feature, row.bin): row.surprise for row in rows})

    def save(self, warehouse: Warehouse) -> None:
        rows = [(*key, surprisal) for key, surprisal in self.surprises.items()]
        warehouse.replace(ANOMALY_MODEL, warehouse.rows_for(ANOMALY_MODEL, rows))

    def score(self) -> Column:
        """Return a finite anomaly score for a scored row. Unseen bins score as the feature's rarest bin."""
        total = lit(0.0)
        for feature, bin_ in _build_feature_bins().items():
            bin_surprisals = {
                bin_id: value
                for (name, bin_id), value in self.surprises.items()
                if name == feature
            }
            if bin_surprisals:
                lookup_map = map_from_arrays(
                    lit(list(bin_surprisals)), lit(list(bin_surprisals.values()))
                )
                surprisal = try_element_at(
                    lookup_map, coalesce(bin_, lit(_UNKNOWN_BIN))
                )
                total += coalesce(surprisal, lit(max(bin_surprisals.values())))
        return total

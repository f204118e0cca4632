"""Sample a corpus to target mixture weights by iterative proportional fitting (IPF), using only DataFrame operations.

Documents are first aggregated into cells, one per combination of source, language and topic, so a
source with a third of the corpus causes no skew in later steps. The cells' sampling rates are then
raked: scaled to meet each margin's token targets in turn, until all targets are met. Finally, each
document is sampled by comparing a hash of its id with the rate of its cell.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fraudlens.llm.corpus import WHITESPACE_CHARS, text_or_empty
from fraudlens.llm.execution import checkpoint_rows
from fraudlens.llm.skew import join_back
from fraudlens.session import checkpoint, intermediate_results

# Substrings used to infer a topic for corpora without topic labels. The first matching topic is used.
TOPIC_MARKERS = {
    "legal": ("License", "Copyright", "rights reserved"),
    "technical": (" = ", "://"),
    "tabular": (" | ",),
    "correspondence": ("@",),
}
GENERAL_TOPIC = "general"

CELLS_PER_TASK = 200_000
_SWEEPS_PER_CHECK = 5
# Keeps a cell's sampling rate finite when an unreachable target raises it on every sweep.
_MAX_SAMPLING_RATE = 1e9


@dataclass(frozen=True)
class Margin:
    """A dimension to stratify the corpus by, and the target token share of each stratum.

    If ``weights`` is given, shares are proportional to it: a value with no weight gets no tokens, and
    the weight of a value with no tokens is redistributed to the rest. Otherwise, shares are proportional
    to each stratum's token count raised to ``exponent``: 1 preserves the distribution and 0 makes it uniform.
    Null is treated as a regular value.
    """

    value: Column
    weights: Mapping[str | None, float] | None = None
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if not all(0 <= weight < math.inf for weight in (self.weights or {}).values()):
            raise ValueError("weights must be finite and not negative")

    def weight(self, value: Column, tokens: Column) -> Column:
        """Return the unnormalised weight of a stratum with the given value and token count."""
        if self.weights is None:
            target_weight = F.pow(tokens, self.exponent)
        else:
            weight_cases = [
                when(value.eqNullSafe(key), float(weight))
                for key, weight in self.weights.items()
            ]
            target_weight = coalesce(*weight_cases, lit(0.0))
        return when(tokens > 0, target_weight).otherwise(0.0)


def word_count(text_col: str = "text") -> Column:
    """Count whitespace-separated words as a proxy for the token count; null counts as 0."""
    return regexp_count(text_or_empty(text_col), lit(f"[^{WHITESPACE_CHARS}]+")).cast(
        "long"
    )


def infer_topic(
    text_col: str = "text", markers: Mapping[str, Sequence[str]] = TOPIC_MARKERS
) -> Column:
    """Return the first topic with a marker in the text, defaulting to ``general``."""
    topic_cases = [
        when(reduce(or_, map(col(text_col).contains, terms)), topic)
        for topic, terms in markers.items()
    ]
    return coalesce(*topic_cases, lit(GENERAL_TOPIC))


def _cell_key(margins: Mapping[str, Margin]) -> Column:
    return array(*(margin.value.cast("string") for margin in margins.values())).alias(
        "cell"
    )


@dataclass(frozen=True)
class Mixture:
    """A calibrated mixture. ``cells`` has ``cell`` (the margin values), ``tokens``, ``probability`` and ``rows``."""

    margins: Mapping[str, Margin]
    tokens: Column
    cells: DataFrame

    def decisions(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return ``doc_id``, one column per margin, ``n_tokens``, ``probability`` and ``kept`` for every row."""
        margin_cols = [
            col("cell")[i].alias(name) for i, name in enumerate(self.margins)
        ]
        decisions_df = self._drawn(docs, self.tokens.alias("n_tokens"), seed)
        return decisions_df.select(
            "doc_id", *margin_cols, "n_tokens", "probability", "kept"
        )

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return the input rows that ``decisions`` marks as kept, unchanged."""
        return (
            self._drawn(docs, struct("*").alias("row"), seed)
            .filter("kept")
            .select("row.*")
        )

    def _drawn(self, docs: DataFrame, payload_col: Column, seed: int) -> DataFrame:
        uniform_draw = shiftrightunsigned(
            xxhash64(lit(f"mixture {seed}"), "doc_id"), 11
        ) / float(1 << 53)
        keyed_df = docs.select("doc_id", _cell_key(self.margins), payload_col)
        probability = coalesce("probability", lit(0.0))
        joined_df = join_back(
            keyed_df,
            self.cells.drop("tokens"),
            ["cell"],
            "left",
            size="rows",
            salt_by=["doc_id"],
        )
        return joined_df.withColumns(
            {"probability": probability, "kept": uniform_draw < probability}
        )


def calibrate(
    docs: DataFrame,
    margins: Mapping[str, Margin],
    token_share: float,
    tokens: Column | None = None,
    tolerance: float = 1e-4,
    max_sweeps: int = 100,
    cells_per_task: int = CELLS_PER_TASK,
) -> Mixture:
    """Fit sampling probabilities that keep ``token_share`` of all ``tokens`` and meet each margin's targets.

    Sampling is without replacement, so probabilities are capped at 1 and other cells compensate. A
    stratum smaller than its target is kept in full. If targets conflict, the last margin takes precedence.
    Raking stops when a sweep changes no probability by more than ``tolerance``, or after ``max_sweeps``.

    ``tokens`` defaults to the word count of the full ``text``. Null and empty texts have zero tokens and
    are sampled at their cell's rate. Null is treated as a separate source, language or topic. Every row
    is counted, and rows with the same id (including null) share one draw, so no tie-breaking is needed.
    Other columns are ignored, and empty input produces an empty mixture.
    """
    if not margins or not 0 < token_share <= 1:
        raise ValueError(
            "mixing needs a margin, and a token share above 0 and at most 1"
        )
    tokens = word_count() if tokens is None else greatest(tokens.cast("long"), lit(0))
    cells = checkpoint_rows(
        docs.groupBy(_cell_key(margins)).agg(
            F.sum(tokens).alias("tokens"), count("*").alias("rows")
        )
    )
    num_cells, total_tokens = cells.agg(count("*"), F.sum("tokens")).first()
    aggregator = _MarginAggregator(in_one_task=num_cells <= cells_per_task)
    cells = _with_targets(
        cells, aggregator, list(margins.values()), token_share * (total_tokens or 0)
    )
    cells = cells.withColumn("rate", lit(float(token_share)))
    for completed_sweeps in range(0, max_sweeps, _SWEEPS_PER_CHECK):
        with intermediate_results():
            for _ in range(min(_SWEEPS_PER_CHECK, max_sweeps - completed_sweeps)):
                cells = cells.withColumn("earlier", _sampling_probability())
                for margin_index in range(len(margins)):
                    cells = _rake(cells, aggregator, margin_index)
            cells = checkpoint(cells)
        if cells.filter(
            F.abs(_sampling_probability() - col("earlier")) > tolerance
        ).isEmpty():
            break
    return Mixture(
        margins,
        tokens,
        checkpoint_rows(
            cells.select(
                "cell", "tokens", _sampling_probability().alias("probability"), "rows"
            )
        ),
    )


def _sampling_probability() -> Column:
    return least("rate", lit(1.0))


@dataclass(frozen=True)
class _MarginAggregator:
    """Adds a ``total`` column that sums an expression over all cells with the same margin value.

    Small inputs use a window over a single partition to avoid shuffles at every step. Large inputs are
    aggregated and joined back, so a skewed value (such as a dominant language) does not overload one task.
    """

    in_one_task: bool

    def with_total(
        self, cells: DataFrame, margin_index: int, amount: Column
    ) -> DataFrame:
        # A single-element array makes the join key null-safe.
        cells = cells.drop("total").withColumn(
            "part", F.slice("cell", margin_index + 1, 1)
        )
        if self.in_one_task:
            return cells.coalesce(1).withColumn(
                "total", F.sum(amount).over(Window.partitionBy("part"))
            )
        cells = checkpoint_rows(cells)
        return cells.join(
            checkpoint_rows(cells.groupBy("part").agg(F.sum(amount).alias("total"))),
            "part",
        )


def _with_targets(
    cells: DataFrame,
    aggregator: _MarginAggregator,
    margins: Sequence[Margin],
    token_budget: float,
) -> DataFrame:
    """Add a ``target_<n>`` column per margin with the token target for the cell's value on that margin."""
    for i, margin in enumerate(margins):
        weight = margin.weight(col("cell")[i], col("total"))
        weight_cols = {
            f"target_{i}": weight,
            f"portion_{i}": weight * try_divide("tokens", "total"),
        }
        cells = aggregator.with_total(cells, i, col("tokens")).withColumns(weight_cols)
    weight_sums = cells.agg(
        *(F.sum(f"portion_{i}") for i in range(len(margins)))
    ).first()
    scales = {
        f"target_{i}": token_budget / weight_sum if weight_sum else 0.0
        for i, weight_sum in enumerate(weight_sums)
    }
    target_cols = [(col(name) * scale).alias(name) for name, scale in scales.items()]
    return cells.select("cell", "tokens", "rows", *target_cols)


def _rake(
    cells: DataFrame, aggregator: _MarginAggregator, margin_index: int
) -> DataFrame:
    """Scale each cell's sampling rate by the ratio of target to expected tokens for its margin value."""
    expected_df = aggregator.with_total(
        cells, margin_index, col("tokens") * _sampling_probability()
    )
    factor = coalesce(try_divide(f"target_{margin_index}", "total"), lit(1.0))
    return expected_df.withColumn(
        "rate", least(col("rate") * factor, lit(_MAX_SAMPLING_RATE))
    )

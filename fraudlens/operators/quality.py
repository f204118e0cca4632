"""Named data-quality rules that either drop a failing row or only count it."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    count,
    count_if,
    expr,
    lit,
    size,
    when,
)

DROP = "drop"
WARN = "warn"


@dataclass(frozen=True)
class Rule:
    """A SQL condition that valid rows satisfy. A null result counts as a failure."""

    name: str
    condition: str
    action: str

    def __post_init__(self) -> None:
        if self.action not in (DROP, WARN):
            raise ValueError(f"rule {self.name}: action must be {DROP!r} or {WARN!r}")

    @property
    def failed(self) -> Column:
        return expr(f"({self.condition}) IS NOT TRUE")


# Validation rules for each feed, applied after parsing and cleaning.
TRANSACTION_RULES = (
    Rule("valid_transaction_id", "transaction_id IS NOT NULL", DROP),
    Rule("valid_customer_id", "customer_id IS NOT NULL", DROP),
    Rule("valid_timestamp", "transaction_timestamp IS NOT NULL", DROP),
    Rule("valid_amount", "amount > 0", WARN),
    Rule("valid_currency", "currency IS NOT NULL", WARN),
)
WATCHLIST_RULES = (
    Rule("valid_watchlist_id", "watchlist_id IS NOT NULL", DROP),
    Rule("valid_entity_id", "entity_id IS NOT NULL", DROP),
    Rule("valid_effective_from", "effective_from IS NOT NULL", WARN),
)
CUSTOMER_RULES = (
    Rule("valid_customer_id", "customer_id IS NOT NULL", DROP),
    Rule("valid_age", "age > 0", DROP),
    Rule("valid_email", "email IS NOT NULL", WARN),
    Rule("valid_card_number", "card_number IS NOT NULL", WARN),
)


def is_valid(rules: Sequence[Rule]) -> Column:
    """Return a predicate that is true for rows that pass every drop rule."""
    conditions = [expr(rule.condition) for rule in rules if rule.action == DROP]
    return reduce(Column.__and__, conditions, lit(True))


def filter_valid(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass every drop rule."""
    return df.filter(is_valid(rules))


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Return an array of the names of the drop rules a row fails, in the order of ``rules``."""
    names = [when(rule.failed, rule.name) for rule in rules if rule.action == DROP]
    return array_compact(array(*names)).cast("array<string>")


def filter_rejected(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that ``filter_valid`` drops, with a ``failed_rules`` column."""
    return df.withColumn("failed_rules", failed_rules(rules)).filter(
        size("failed_rules") > 0
    )


def count_rule_results(df: DataFrame, dataset: str, rules: Sequence[Rule]) -> DataFrame:
    """Count passed and failed rows per rule in a single scan, before any row is dropped."""
    if len({rule.name for rule in rules}) < len(rules):
        raise ValueError(f"the rules of {dataset} need distinct names")
    counts = df.agg(
        count("*").alias("row_count"),
        lit([rule.name for rule in rules]).alias("rule_name"),
        lit([rule.action for rule in rules]).alias("rule_action"),
        array(*[count_if(rule.failed) for rule in rules]).alias("failed_rows"),
    )
    return counts.selectExpr(
        "row_count", "inline(arrays_zip(rule_name, rule_action, failed_rows))"
    ).select(
        lit(dataset).alias("dataset"),
        "rule_name",
        "rule_action",
        expr("row_count - failed_rows AS passed_rows"),
        "failed_rows",
    )


def reconcile_layers(df: DataFrame, dataset: str, rules: Sequence[Rule]) -> DataFrame:
    """Return a single row with the dataset's bronze, silver and dropped row counts."""
    valid_count = count_if(is_valid(rules))
    return df.agg(
        lit(dataset).alias("dataset"),
        count("*").alias("bronze_rows"),
        valid_count.alias("silver_rows"),
        (count("*") - valid_count).alias("dropped_rows"),
    )

"""Plans for computing and monitoring rule-based scores and backtesting them against confirmed fraud."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from fraudlens.operators import score_reports, scoring
from fraudlens.operators.scoring import STANDARD_RULES, VelocityThreshold, ScoringRules
from fraudlens.plans.inputs import Inputs
from fraudlens.storage.tables import STREAM_SCORES

# The stricter configuration that ``rule_change_impact`` evaluates by default.
STRICTER_RULES = ScoringRules(
    weights={"NEW_DEVICE": 30},
    high_value_above=50_000.0,
    impossible_routes=(("Delhi", "London"), ("London", "Delhi")),
    velocity=VelocityThreshold(3, timedelta(seconds=120)),
)


def fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each logged transaction from 0 to 100 and list the rules that fired."""
    return Inputs(spark, data_dir).scored().select(*STREAM_SCORES.columns)


def fraud_dominant_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-weighted rule that fired for each flagged transaction."""
    return scoring.get_dominant_reasons(Inputs(spark, data_dir).scored())


def transaction_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-customer lag and velocity features used by the history rules."""
    return scoring.build_history_features(Inputs(spark, data_dir).logged)


def rule_change_impact(
    spark: SparkSession, data_dir: str, rules: ScoringRules = STRICTER_RULES
) -> DataFrame:
    """Compare scores under ``rules`` with scores under the standard configuration."""
    inputs = Inputs(spark, data_dir)
    return scoring.compare_rules(
        inputs.logged, inputs.current_customers, inputs.merchants, STANDARD_RULES, rules
    )


def daily_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hit counts and transaction amounts by day and rule."""
    return score_reports.count_daily_rule_hits(Inputs(spark, data_dir).scored())


def rule_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rule co-occurrence to identify double-counted signals."""
    return score_reports.compute_rule_cooccurrence(Inputs(spark, data_dir).scored())


def score_alert_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap between the score and the two alert checks to show what only one detects."""
    inputs = Inputs(spark, data_dir)
    return score_reports.compute_alert_overlap(inputs.scored(), inputs.entries)


def merchant_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each merchant's volume, scores and watchlisted card usage to review its risk rating."""
    inputs = Inputs(spark, data_dir)
    return score_reports.build_merchant_profile(
        inputs.scored(), inputs.merchants, inputs.entries
    )


def daily_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's 100 highest-risk customers with their top-scoring transaction."""
    return score_reports.build_review_queue(Inputs(spark, data_dir).scored())


def score_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall for alerting at or above each score threshold."""
    return score_reports.backtest_thresholds(Inputs(spark, data_dir).labelled())


def rule_precision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each rule's precision and the fraud that no other rule detects."""
    return score_reports.compute_rule_precision(Inputs(spark, data_dir).labelled())

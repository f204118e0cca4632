"""A fraud classifier trained on confirmed outcomes, as a successor to the hand-tuned rule score."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    hour,
    inline,
    lit,
    log1p,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from fraudlens.functions.times import to_utc_ntz
from fraudlens.operators.scoring import RULE_NAMES, STANDARD_RULES
from fraudlens.operators.sequences import Sequences
from fraudlens.session import materialize


@cache
def _build_feature_columns() -> Mapping[str, Column]:
    """Build feature expressions for scored rows, using only the current row and earlier data."""
    amount = greatest("amount", lit(0.0))
    gap_seconds = col("seconds_since_previous")
    spend_baseline = greatest("preferred_spending_max", lit(1.0))
    is_new_device = col("NEW_DEVICE")
    is_online = col("transaction_type") == "ONLINE"
    log_spend_ratio = when(
        col("preferred_spending_max").isNotNull(), log1p(amount / spend_baseline)
    )
    return {
        **{name: col(name) for name in RULE_NAMES},
        "log_amount": log1p(amount),
        "above_usual": log_spend_ratio,
        "over_limit": amount >= col("transaction_limit"),
        "test_amount": STANDARD_RULES.is_test_amount(),
        "first_transaction": gap_seconds.isNull(),
        "log_gap": log1p(gap_seconds),
        "within_minute": gap_seconds <= 60,
        "within_hour": gap_seconds <= 3600,
        "online": is_online,
        "online_on_new_device": is_online & is_new_device,
        "abroad_on_new_device": col("is_international") & is_new_device,
        "large_on_new_device": when(is_new_device, log_spend_ratio),
        "declined": col("status").isin("DECLINED", "failed"),
        "night": hour(to_utc_ntz("transaction_timestamp")) < 6,
        "unknown_customer": col("customer_known").isNull(),
        "medium_risk_merchant": col("merchant_risk") == "MEDIUM",
    }


def with_features(scored: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols`` and the model features from scored rows, filling null features with zero."""
    features = [
        zeroifnull(value.cast("double")).alias(name)
        for name, value in _build_feature_columns().items()
    ]
    return scored.select(*passthrough_cols, *features)


@dataclass(frozen=True)
class FraudClassifier:
    """A logistic regression on the output of ``with_features``."""

    model: PipelineModel

    @classmethod
    def fit(cls, training: DataFrame) -> "FraudClassifier":
        """Train on the ``is_fraud`` label. If ``training`` is empty, the model always predicts probability 0."""
        labelled = training.select(
            col("is_fraud").cast("double").alias("label"), *_build_feature_columns()
        )
        if labelled.isEmpty():
            zero_cols = [lit(0.0).alias(name) for name in labelled.columns]
            labelled = labelled.sparkSession.range(1).select(zero_cols)
        regression = LogisticRegression(
            family="binomial", regParam=1e-4, maxIter=40, tol=1e-5
        )
        assembler = VectorAssembler(
            inputCols=list(_build_feature_columns()), outputCol="features"
        )
        return cls(Pipeline(stages=[assembler, regression]).fit(labelled))

    @classmethod
    def load(cls, path: str) -> "FraudClassifier":
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to ``path``, which must not already exist."""
        self.model.save(path)

    def predict(self, features: DataFrame) -> DataFrame:
        """Replace the feature columns added by ``with_features`` with ``fraud_probability``."""
        passthrough_cols = [
            name for name in features.columns if name not in _build_feature_columns()
        ]
        probability = vector_to_array(col("probability"))[1]
        return self.model.transform(features).select(
            *passthrough_cols, probability.alias("fraud_probability")
        )


def compare_scorers(labelled: DataFrame, scorers: Mapping[str, Column]) -> DataFrame:
    """Compute the ROC AUC and Brier score of each scorer. Scores must be between 0 and 1."""
    score_structs = [
        struct(lit(name).alias("scorer"), v.alias("value"))
        for name, v in scorers.items()
    ]
    score = col("value")
    fraud_count = col("fraud")
    genuine_count = col("genuine")
    score_counts = materialize(
        labelled.select("is_fraud", inline(array(*score_structs)))
        .groupBy("scorer", "value")
        .agg(
            count_if("is_fraud").alias("fraud"),
            count_if(~col("is_fraud")).alias("genuine"),
            F.sum((score - col("is_fraud").cast("double")) ** 2).alias("squared_error"),
        )
    )
    ranked = Sequences.plan(score_counts, ["scorer"], ["value"]).running(
        score_counts, sums={"genuine_so_far": genuine_count}
    )
    return (
        ranked.withColumn("outranked", col("genuine_so_far") - genuine_count / 2)
        .groupBy("scorer")
        .agg(
            F.sum(fraud_count + genuine_count).alias("rows"),
            F.sum(fraud_count).alias("fraud_rows"),
            try_divide(
                F.sum(fraud_count * col("outranked")),
                F.sum(fraud_count).cast("double") * F.sum(genuine_count),
            ).alias("auc"),
            (F.sum("squared_error") / F.sum(fraud_count + genuine_count)).alias(
                "brier"
            ),
        )
    )

"""Plans that fit a model, persist it and apply the saved model."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fraudlens.jobs import training
from fraudlens.models.anomaly import AnomalyModel
from fraudlens.models.rule_weights import RuleWeights
from fraudlens.plans.inputs import MID_PERIOD, Inputs
from fraudlens.storage import tables
from fraudlens.storage.warehouse import Warehouse


def rule_weight_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit rule weights on confirmed fraud labels and return them alongside the configured weights."""
    warehouse = Warehouse.scratch(spark)
    RuleWeights.fit(Inputs(spark, data_dir).labelled()).save(warehouse)
    return warehouse.read(tables.RULE_WEIGHTS)


def fraud_classifier(
    spark: SparkSession, data_dir: str, cut: datetime = MID_PERIOD
) -> DataFrame:
    """Train a classifier on transactions before ``cut`` and predict fraud probabilities for the rest.

    Metrics comparing it with the rule score are written to the ``model_classifier_quality`` table.
    """
    predictions = training.train_classifier(
        Warehouse.scratch(spark), Inputs(spark, data_dir).labelled(), cut
    )
    return predictions.select("record_id", "customer_id", "fraud_probability")


def customer_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers with transactions into six peer groups and return their features and cluster."""
    return training.train_peer_groups(
        Warehouse.scratch(spark), Inputs(spark, data_dir).logged
    )


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each logged transaction, without using labels or rule weights."""
    warehouse = Warehouse.scratch(spark)
    transactions = Inputs(spark, data_dir).scored()
    AnomalyModel.fit(transactions).save(warehouse)
    score = AnomalyModel.load(warehouse).score()
    return transactions.select("record_id", "customer_id", score.alias("anomaly_score"))

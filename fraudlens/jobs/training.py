"""Train models and save them to the warehouse, where later runs load the latest version.

Throughout this module, ``labelled`` is the scorer's output with each transaction's ground-truth label.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fraudlens.models.anomaly import AnomalyModel
from fraudlens.models.classifier import FraudClassifier, compare_scorers, with_features
from fraudlens.models.peer_groups import PeerGroups, compute_payment_features
from fraudlens.models.rule_weights import RuleWeights
from fraudlens.operators.scoring import STANDARD_RULES
from fraudlens.session import materialize, run_concurrently
from fraudlens.storage import tables
from fraudlens.storage.warehouse import Warehouse

_CLASSIFIER_MODEL_NAME = "classifier"
_PEER_GROUPS_MODEL_NAME = "peer_groups"


def train_classifier(
    warehouse: Warehouse, labelled: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train and save a classifier on transactions before ``cutoff``, and return predictions for the rest.

    Holdout metrics comparing it with the rule score are written to ``model_classifier_quality``.
    """
    passthrough_cols = (
        "record_id",
        "customer_id",
        "transaction_timestamp",
        "fraud_score",
        "is_fraud",
    )
    features = materialize(with_features(labelled, *passthrough_cols))
    is_train = col("transaction_timestamp") < cutoff
    warehouse.add_model(
        _CLASSIFIER_MODEL_NAME, FraudClassifier.fit(features.filter(is_train)).save
    )
    predictions = load_classifier(warehouse).predict(features.filter(~is_train))
    scorers = {
        "classifier": col("fraud_probability"),
        "rule_score": col("fraud_score") / STANDARD_RULES.top_score,
    }
    warehouse.replace(tables.CLASSIFIER_QUALITY, compare_scorers(predictions, scorers))
    return predictions


def load_classifier(warehouse: Warehouse) -> FraudClassifier:
    return FraudClassifier.load(warehouse.newest_model(_CLASSIFIER_MODEL_NAME))


def train_peer_groups(warehouse: Warehouse, transactions: DataFrame) -> DataFrame:
    """Cluster customers with payments, save the model, and return each customer's features and cluster."""
    features = materialize(compute_payment_features(transactions))
    if features.isEmpty():
        return features.withColumn("cluster_id", lit(0))
    model = PeerGroups.fit(features)
    warehouse.add_model(_PEER_GROUPS_MODEL_NAME, model.save)
    return model.assign(features)


def load_peer_groups(warehouse: Warehouse) -> PeerGroups:
    return PeerGroups.load(warehouse.newest_model(_PEER_GROUPS_MODEL_NAME))


def train_models(warehouse: Warehouse, labelled: DataFrame, cutoff: datetime) -> None:
    """Train and save all four models. Supervised models use only transactions before ``cutoff``."""
    transactions = materialize(labelled)
    run_concurrently(
        warehouse.spark,
        lambda: train_classifier(warehouse, transactions, cutoff),
        lambda: RuleWeights.fit(
            transactions.filter(col("transaction_timestamp") < cutoff)
        ).save(warehouse),
        lambda: train_peer_groups(warehouse, transactions),
        lambda: AnomalyModel.fit(transactions).save(warehouse),
    )

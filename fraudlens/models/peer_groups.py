"""Cluster customers by payment behaviour, as a baseline for anomaly detection."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, log

FEATURES = ("log_count", "log_mean_amount", "international_share", "online_share")


def compute_payment_features(transactions: DataFrame) -> DataFrame:
    """Compute the four ``FEATURES`` for each customer who has made a payment."""
    payment_count = count("*")
    return (
        transactions.filter(col("amount") > 0)
        .groupBy("customer_id")
        .agg(
            log(payment_count).alias("log_count"),
            log(avg("amount")).alias("log_mean_amount"),
            (count_if("is_international") / payment_count).alias("international_share"),
            (count_if(col("transaction_type") == "ONLINE") / payment_count).alias(
                "online_share"
            ),
        )
    )


@dataclass(frozen=True)
class PeerGroups:
    """A k-means model on standardised payment features."""

    model: PipelineModel

    @classmethod
    def fit(
        cls, features: DataFrame, num_clusters: int = 6, seed: int = 0
    ) -> "PeerGroups":
        """Fit the scaler and the k-means model. ``features`` must not be empty."""
        stages = [
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True),
            KMeans(
                k=num_clusters,
                seed=seed,
                predictionCol="cluster_id",
                maxIter=50,
                tol=0.01,
            ),
        ]
        return cls(Pipeline(stages=stages).fit(features))

    @classmethod
    def load(cls, path: str) -> "PeerGroups":
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to ``path``, which must not already exist."""
        self.model.save(path)

    def assign(self, features: DataFrame) -> DataFrame:
        """Add the ``cluster_id`` of the nearest centroid."""
        return self.model.transform(features).select(*features.columns, "cluster_id")

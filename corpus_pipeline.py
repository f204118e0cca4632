"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last return a subset of their input rows unchanged, including extra columns. Empty input gives empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fraudlens.llm.corpus import read_table, spread
from fraudlens.llm.exact_dedup import drop_exact_duplicates
from fraudlens.llm.execution import run_checkpointed_steps
from fraudlens.llm.language import fit_language_model, filter_by_language_score
from fraudlens.llm.plans import build_balanced_mixture, build_packing_report
from fraudlens.llm.simhash import drop_near_duplicates


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled rows and drop rows with a low confidence score.

    Texts that are null, empty or contain no letters are dropped. Rows need no label or id, and duplicates
    are kept or dropped together. If no rows are labelled, every text containing a letter is kept.
    """
    return filter_by_language_score(
        spread(docs, "doc_id"), fit_language_model(docs), min_score=0.5
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by lowest id.

    Null text is treated as empty. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each cluster of SimHash near-duplicates; texts with no words form one cluster.

    Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, balanced by source, language and topic; null is its own category in each.

    Null and empty texts have zero weight. Rows with the same id, including null, are sampled together.
    """
    return build_balanced_mixture(docs).sample(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence, breaking length ties by id.

    A null or empty text yields only the end token, and long texts are split into full sequences first.
    Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    return build_packing_report(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to the shared folder for the next stage."""
    steps = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    return run_checkpointed_steps(read_table(spark, sf_dir, "documents"), steps)

"""Hierarchical language identification: predict the family, then the language within it.

Both levels use one-vs-one linear support vector machines (SVMs). The French/Spanish classifier,
for example, trains only on those two languages, so it learns the features that distinguish them.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    lit,
    map_from_arrays,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from fraudlens.llm.corpus import spread, utf8_bytes_or_empty
from fraudlens.llm.execution import map_groups, ship_library
from fraudlens.llm.svm import NUM_WEIGHTS, SparseFeatures, features_of, fit_svm

UNDETERMINED = "und"
EXAMPLES_PER_LANGUAGE = 500
# Each classifier takes 64 KB, so this limit keeps the broadcast model under 256 MB.
MAX_CLASSIFIERS = 4000

# ISO 639-1 codes of closely related languages. Any other label is treated as its own family.
FAMILIES = {
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
}

_LETTER_PATTERN = r"\p{L}"
# Sigmoid slope mapping margin to confidence: 0.5 at the decision boundary, 0.98 at the support vectors.
_CONFIDENCE_SLOPE = 4.0
# Each training text is augmented with excerpts of these word counts to represent short documents.
_EXCERPT_WORDS = (3, 12)


@dataclass(frozen=True)
class OneVsOneClassifier:
    """A classifier over ``size`` classes, with one column of ``weights`` per pair of classes."""

    size: int
    weights: np.ndarray

    def decide(self, features: SparseFeatures) -> tuple[int, float]:
        """Return the class with the largest minimum pairwise margin (first on ties) and that margin's confidence."""
        if self.size == 1:
            return 0, 1.0
        margins = features.values @ self.weights.take(features.indices, axis=0)
        margin_matrix = np.full((self.size, self.size), np.inf)
        margin_matrix[self._pairs], margin_matrix[self._pairs[::-1]] = margins, -margins
        min_margins = margin_matrix.min(axis=1)
        best_class = int(min_margins.argmax())
        return (
            best_class,
            (1 + math.tanh(_CONFIDENCE_SLOPE * min_margins[best_class] / 2)) / 2,
        )

    @cached_property
    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        return np.triu_indices(self.size, 1)


@dataclass(frozen=True)
class LanguageModel:
    """The trained languages grouped by family, a family classifier, and one language classifier per family."""

    families: Sequence[Sequence[str]]
    between: OneVsOneClassifier
    within: Sequence[OneVsOneClassifier]

    def predict(self, text: str) -> tuple[str, float]:
        """Return the language and a score in [0, 1], or ``und`` and 0 if the text has no letters or the model is empty."""
        if not self.families or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        features = features_of(text)
        family_index, family_confidence = self.between.decide(features)
        language_index, language_confidence = self.within[family_index].decide(features)
        return (
            self.families[family_index][language_index],
            family_confidence * language_confidence,
        )

    def prediction(self, spark: SparkSession, text_col: str = "text") -> Column:
        """Return a struct column of ``lang_pred`` and ``score`` predicted from ``text_col``."""
        ship_library(spark)
        broadcast_model = spark.sparkContext.broadcast(self)
        result_type = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

        @arrow_udf("lang_pred string, score double")
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield pa.array(
                    [
                        broadcast_model.value.predict(
                            text.as_py().decode(errors="replace")
                        )
                        for text in texts
                    ],
                    result_type,
                )

        return predict(utf8_bytes_or_empty(text_col))


def _fit_pairwise_classifier(rows: pa.Table) -> dict:
    rows = rows.sort_by([("sign", "ascending"), ("draw", "ascending")])
    examples = []
    labels = []
    for raw_text, label in zip(rows["text"], rows["sign"].to_pylist()):
        text = raw_text.as_py().decode(errors="replace")
        words = text.split()
        excerpts = [
            " ".join(words[len(words) // 2 :][:size])
            for size in _EXCERPT_WORDS
            if size < len(words)
        ]
        examples += map(features_of, [text, *excerpts])
        labels += [label] * (1 + len(excerpts))
    return {
        "machine": rows["machine"][:1],
        "weights": [fit_svm(examples, labels).tobytes()],
    }


def _sample_per_language(
    examples: DataFrame, language_counts: Mapping[str, int], sample_size: int
) -> DataFrame:
    """Sample about twice ``sample_size`` distinct texts per language, adding their rank by ``draw`` as ``place``."""
    fractions = [
        (2.0 * sample_size + 20) / max(count, 1) for count in language_counts.values()
    ]
    fraction = map_from_arrays(lit(list(language_counts)), lit(fractions))[col("lang")]
    sample_rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return (
        examples.filter(col("draw") < fraction)
        .distinct()
        .withColumn("place", sample_rank)
    )


def fit_language_model(
    labelled_docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, using at most ``examples_per_language`` distinct texts per language.

    Sampling is based on a hash of the text, so duplicates count once and row order does not matter.
    Rows with no label or no letters are ignored. Each pairwise classifier is fitted in its own task.
    At the family level, a family's languages split the quota, so task size does not grow with family size.
    """
    sample_key = shiftrightunsigned(xxhash64("text"), 11) / float(1 << 53)
    examples = labelled_docs.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    ).select(
        col("lang").cast("string"),
        utf8_bytes_or_empty("text").alias("text"),
        sample_key.alias("draw"),
    )
    counts_df = examples.groupBy("lang").agg(approx_count_distinct("draw"))
    language_counts = dict(
        counts_df.orderBy("lang").limit(MAX_CLASSIFIERS + 2).collect()
    )
    family_by_language = {
        language: family for family, members in families.items() for language in members
    }
    languages_by_family: dict[object, list[str]] = {}
    for language in language_counts:
        languages_by_family.setdefault(
            family_by_language.get(language, (language,)), []
        ).append(language)
    model_families = list(languages_by_family.values())

    class_sets = [
        model_families,
        *([[language] for language in family] for family in model_families),
    ]
    pair_counts = [math.comb(len(classes), 2) for classes in class_sets]
    if sum(pair_counts) > MAX_CLASSIFIERS:
        raise ValueError(
            f"these languages need more than {MAX_CLASSIFIERS} machines; group them into families"
        )
    weights = np.zeros((NUM_WEIGHTS, sum(pair_counts)), np.float32)
    if weights.size:
        class_pairs = [
            pair for classes in class_sets for pair in combinations(classes, 2)
        ]
        assignments = [
            {
                "lang": language,
                "machine": classifier_id,
                "sign": label,
                "quota": math.ceil(examples_per_language / len(languages)),
            }
            for classifier_id, pair in enumerate(class_pairs)
            for label, languages in zip((1, -1), pair)
            for language in languages
        ]
        assignments_df = broadcast(
            labelled_docs.sparkSession.createDataFrame(
                pa.Table.from_pylist(assignments)
            )
        )
        training_df = (
            _sample_per_language(examples, language_counts, examples_per_language)
            .join(assignments_df, "lang")
            .filter("place <= quota")
        )
        for classifier_id, weight_bytes in map_groups(
            training_df,
            ["machine"],
            _fit_pairwise_classifier,
            "machine long, weights binary",
        ).collect():
            weights[:, classifier_id] = np.frombuffer(weight_bytes, np.float32)
    weight_blocks = np.split(weights, np.cumsum(pair_counts)[:-1], axis=1)
    family_classifier, *language_classifiers = (
        OneVsOneClassifier(len(classes), block.copy())
        for classes, block in zip(class_sets, weight_blocks)
    )
    return LanguageModel(model_families, family_classifier, language_classifiers)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, based only on its full ``text``.

    The result is ``und`` and 0 if the text is null, empty or has no letters, or if the model is
    empty. Ties are broken alphabetically by language. Duplicate rows and rows with a null id are
    each scored independently. Other columns are ignored, and empty input yields an empty
    result.
    """
    texts = spread(docs.select("doc_id", "text"), "doc_id")
    return texts.select(
        "doc_id", model.prediction(docs.sparkSession).alias("found")
    ).select("doc_id", "found.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, that ``identify_languages`` assigns a language scoring at least ``min_score``.

    An empty model cannot score texts, so in that case only texts with no letters are dropped.
    """
    if not model.families or min_score <= 0:
        return docs.filter(col("text").rlike(_LETTER_PATTERN))
    return docs.filter(model.prediction(docs.sparkSession)["score"] >= min_score)

"""A linear support vector machine (SVM) on hashed character n-gram features."""

import unicodedata
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

FEATURE_BITS = 14
# The last weight is the intercept.
NUM_WEIGHTS = (1 << FEATURE_BITS) + 1
MAX_NGRAM_LENGTH = 4

_SEPARATOR_CODE_POINT = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_INTERCEPT_SCALE = 0.1


class SparseFeatures(NamedTuple):
    """A sparse feature vector."""

    indices: np.ndarray
    values: np.ndarray


@cache
def _build_case_folding_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and marks and maps everything else to a space."""
    characters = map(chr, range(0x40000))
    folded = (
        (
            ord(c.lower()[0])
            if unicodedata.category(c)[0] in "LM"
            else _SEPARATOR_CODE_POINT
        )
        for c in characters
    )
    return np.fromiter(folded, np.uint32)


def features_of(text: str) -> SparseFeatures:
    """Return the square roots of the full text's relative n-gram frequencies (a unit vector), plus an intercept."""
    code_points = _build_case_folding_table().take(
        np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4"), mode="clip"
    )
    is_word_char = code_points != _SEPARATOR_CODE_POINT
    code_points = code_points[np.append(True, is_word_char[1:] | is_word_char[:-1])]
    ngram_hashes = [code_points * _HASH_MULTIPLIER]
    for offset in range(1, MAX_NGRAM_LENGTH):
        ngram_hashes.append(
            (ngram_hashes[-1][:-1] ^ code_points[offset:]) * _HASH_MULTIPLIER
        )
    feature_ids = np.concatenate(ngram_hashes) >> (32 - FEATURE_BITS)
    counts = np.bincount(feature_ids, minlength=NUM_WEIGHTS)
    counts[-1] = 1
    indices = np.flatnonzero(counts > 0)
    values = np.sqrt(counts[indices].astype(np.float32) / len(feature_ids))
    values[-1] = _INTERCEPT_SCALE
    return SparseFeatures(indices, values)


def fit_svm(
    examples: Sequence[SparseFeatures],
    labels: Sequence[int],
    cost: float = 10.0,
    tolerance: float = 0.05,
    epochs: int = 50,
) -> np.ndarray:
    """Minimise the hinge loss by dual coordinate descent (Hsieh et al., 2008).

    ``labels`` must be 1 or -1. Class weights are balanced so that both classes contribute equally.
    """
    weights = np.zeros(NUM_WEIGHTS, np.float32)
    duals = [0.0] * len(examples)
    upper_bounds = {
        label: cost * len(labels) / (2 * labels.count(label)) for label in set(labels)
    }
    squared_norm = 1 + _INTERCEPT_SCALE**2
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        max_step = 0.0
        for i in rng.permutation(len(examples)).tolist():
            (indices, values), label = examples[i], labels[i]
            margin_violation = 1 - label * float(weights.take(indices) @ values)
            step = (
                min(
                    max(duals[i] + margin_violation / squared_norm, 0.0),
                    upper_bounds[label],
                )
                - duals[i]
            )
            if step:
                duals[i] += step
                weights[indices] += step * label * values
                max_step = max(max_step, abs(step))
        if max_step < tolerance:
            break
    return weights

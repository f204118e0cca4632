"""Test substring deduplication against a brute-force count of all word n-grams."""

import random
from collections import Counter
from itertools import groupby

import pytest

from fraudlens.llm.substring_dedup import remove_repeated_passages
from tests.llm.samples import (
    collect_by_id,
    documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)


def brute_force_dedup(texts: dict, window: int) -> dict:
    words_by_doc = {doc_id: split_words(text) for doc_id, text in texts.items()}
    expected = {}
    ngrams_by_doc = {
        key: [tuple(w[i : i + window]) for i in range(len(w) - window + 1)]
        for key, w in words_by_doc.items()
    }
    counts = Counter(ngram for ngrams in ngrams_by_doc.values() for ngram in ngrams)
    for doc_id, words in words_by_doc.items():
        starts = [
            i for i, ngram in enumerate(ngrams_by_doc[doc_id]) if counts[ngram] > 1
        ]
        removed_positions = {i + offset for i in starts for offset in range(window)}
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(words)), removed_positions.__contains__
            )
            if is_removed
        ]
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        expected[doc_id] = (
            len(words),
            len(removed_positions),
            [(run[0], run[-1] + 1) for run in runs],
            deduplicated_text,
        )
    return expected


def test_edge_case_rows_and_window_size_boundary(spark):
    at_threshold = generate_text(3, 35)
    below_threshold = generate_text(4, 34)
    repeated_passage = generate_text(5, 60)
    extra_texts = [
        f"a {at_threshold} b",
        at_threshold.replace(" ", "\n\t"),
        f"a {below_threshold} b",
        f"c {below_threshold} d",
    ]
    docs, texts = make_edge_case_documents(
        spark,
        [
            *extra_texts,
            f"{repeated_passage} between {repeated_passage}",
            "la " * 35,
            "lo " * 36,
            at_threshold.upper(),
        ],
    )
    actual = collect_by_id(remove_repeated_passages(docs))
    assert actual == brute_force_dedup(texts, 35)
    assert sorted(row[1] for row in actual.values() if row[1]) == [35, 35, 36, 120]


@pytest.mark.parametrize(
    ("window", "vocabulary"), [(1, 3000), (2, 60), (6, 4), (12, 2)]
)
def test_densely_branching_graphs(spark, window, vocabulary):
    texts = [generate_text(seed, seed % 50, vocabulary) for seed in range(150)]
    result_df = remove_repeated_passages(
        documents(spark, texts), window, block_bytes=700
    )
    assert collect_by_id(result_df) == brute_force_dedup(dict(enumerate(texts)), window)


def test_near_duplicates_and_high_frequency_passage(spark):
    rng = random.Random(0)
    original_words = generate_text(6, 400).split()
    texts = []
    for seed in range(120):
        edited_words = original_words[rng.randrange(200) : rng.randrange(200, 400)]
        edited_words.insert(
            rng.randrange(len(edited_words)),
            generate_text(seed + 100, rng.randrange(50)),
        )
        texts += [
            " ".join(edited_words),
            f"{generate_text(seed + 300, seed)} {generate_text(7, 55)}",
            generate_text(seed + 500, 80),
        ]
    result_df = remove_repeated_passages(documents(spark, texts), block_bytes=20_000)
    assert collect_by_id(result_df) == brute_force_dedup(dict(enumerate(texts)), 35)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_tables_without_words(spark, texts):
    assert collect_by_id(
        remove_repeated_passages(documents(spark, texts))
    ) == brute_force_dedup(dict(enumerate(texts)), 35)

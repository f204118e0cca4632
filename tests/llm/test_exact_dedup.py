"""Test exact deduplication against a dict-based reference implementation."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from fraudlens.llm.exact_dedup import (
    ENTRY_DTYPE,
    drop_exact_duplicates,
    find_exact_copies,
    merge_runs,
)
from tests.llm.samples import (
    collect_by_id,
    documents,
    make_edge_case_documents,
    split_words,
)


def brute_force_dedup(texts: dict) -> dict:
    ids_by_text, expected = defaultdict(list), {}
    for doc_id, text in texts.items():
        ids_by_text["".join(split_words(text))].append(doc_id)
    for normalized_text, ids in ids_by_text.items():
        canonical_id = min(ids, key=lambda doc_id: (-len(texts[doc_id] or ""), doc_id))
        digest = hashlib.sha256(normalized_text.encode()).hexdigest()
        expected |= {
            doc_id: (canonical_id, len(ids), doc_id == canonical_id, digest)
            for doc_id in ids
        }
    return expected


def test_handles_edge_case_rows(spark):
    docs, texts = make_edge_case_documents(
        spark, ["twowords", "t wo words", "two words ", "😀 😀", "😀😀  ", "a b", "ab"]
    )
    assert collect_by_id(find_exact_copies(docs)) == brute_force_dedup(texts)


@pytest.mark.parametrize(("partitions", "ranks"), [(1, 16), (11, 16), (11, 3)])
def test_finds_duplicates_across_partitions(spark, partitions, ranks):
    rng = random.Random(partitions)
    texts = [
        f"text{' ' * rng.randrange(3)}{0 if i % 3 == 0 else rng.randrange(200)}"
        for i in range(900)
    ]
    docs = documents(spark, texts).repartition(partitions)
    assert collect_by_id(
        find_exact_copies(docs, ranks, digests_per_range=70)
    ) == brute_force_dedup(dict(enumerate(texts)))


def test_hash_collisions_are_not_merged():
    digest = bytes(32)
    entries = np.array(
        [(digest, 5, 1, 5, 9, 1), (digest, 5, 2, 5, 1, 1), (digest, 5, 1, 5, 4, 2)],
        ENTRY_DTYPE,
    )
    assert merge_runs(entries)[["checksum", "doc_id", "copies"]].tolist() == [
        (1, 4, 3),
        (2, 1, 1),
    ]


def test_drop_exact_duplicates_preserves_all_columns(spark):
    docs, texts = make_edge_case_documents(spark)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = {
        doc_id: texts[doc_id]
        for doc_id, result in brute_force_dedup(texts).items()
        if result[2]
    }
    assert {
        doc_id: row[0] for doc_id, row in collect_by_id(deduplicated_df).items()
    } == expected


def test_empty_table(spark):
    assert find_exact_copies(documents(spark, [])).collect() == []

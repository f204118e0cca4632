"""Test SimHash fingerprints, bit-plane search and connected components against brute-force implementations."""

import random
import string
from itertools import combinations

import numpy as np
import pytest
import xxhash

from fraudlens.llm import plans
from fraudlens.llm.bit_planes import find_pairs_within_radius, to_bit_planes
from fraudlens.llm.components import find_connected_components
from fraudlens.llm.simhash import (
    drop_near_duplicates,
    find_near_copies,
    build_fingerprint_edges,
)
from tests.llm.samples import (
    collect_by_id,
    documents,
    least_reachable,
    make_edge_case_documents,
    generate_text,
    split_words,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_simhash(text: str | None) -> int:
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_dedup(texts: dict) -> dict:
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    return {
        doc_id: (f"{fingerprints[doc_id]:016x}", component)
        for doc_id, component in least_reachable(fingerprints, edges).items()
    }


def generate_clustered_values(seed: int, count: int) -> list[int]:
    rng, values = random.Random(seed), [0, 2**64 - 1]
    while len(values) < count:
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(64), rng.choice([1, 2, 3, 3, 4, 5, 30]))
        )
        values.append(rng.choice(values) ^ flip_mask)
    return list(dict.fromkeys(values))


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 12])
def test_bit_plane_hamming_search_matches_brute_force(radius):
    values = generate_clustered_values(radius, 300)
    rng = np.random.default_rng(radius)
    starts = rng.integers(0, len(values), len(values))
    ends = rng.integers(starts + 1, len(values) + 1)
    fingerprints = np.array(values, np.uint64)
    actual = find_pairs_within_radius(
        to_bit_planes(fingerprints), fingerprints, starts, ends, radius
    )
    assert list(zip(*actual)) == [
        (i, j)
        for i, value in enumerate(values)
        for j in range(starts[i], ends[i])
        if (value ^ values[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize(("radius", "tile_size"), [(3, 8192), (3, 7), (5, 20), (0, 7)])
def test_bucketing_and_tiling_preserve_connectivity(spark, radius, tile_size):
    values = (
        np.array(generate_clustered_values(tile_size, 700), np.uint64)
        .view(np.int64)
        .tolist()
    )
    reference_edges = [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]
    edges = build_fingerprint_edges(
        spark.createDataFrame(zip(values), "node long"), radius, tile_size
    ).collect()
    assert least_reachable(values, edges) == least_reachable(values, reference_edges)


def test_merges_chain_and_star_components_across_tasks(spark):
    edges = [(n, n + 1) for n in range(600)] + [(-1, -n) for n in range(2, 400)]
    edges += [(n, n + 5000) for n in range(1000, 1200)] + [(7000, 7000)]
    component_by_node = dict(
        find_connected_components(
            spark.createDataFrame(edges, "a long, b long"), links_per_task=200
        ).collect()
    )
    assert least_reachable(
        component_by_node, component_by_node.items()
    ) == least_reachable(component_by_node, edges[:-1])
    assert len(set(component_by_node.values())) == 202


def test_edge_case_rows(spark):
    long_text = generate_text(2, 3000)
    docs, texts = make_edge_case_documents(
        spark,
        [
            long_text,
            f"{long_text} more",
            long_text.upper(),
            "ÉCOLE",
            "école",
            "a b c d",
        ],
    )
    expected = brute_force_dedup(texts)
    assert collect_by_id(find_near_copies(docs)) == expected
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_by_id(deduplicated_df).keys() == {
        component for _, component in expected.values()
    }


def test_empty_table(spark):
    assert find_near_copies(documents(spark, [])).collect() == []


def test_report_matches_reference(spark, corpus_dir, corpus_texts):
    assert collect_by_id(
        plans.report_near_duplicates(spark, corpus_dir)
    ) == brute_force_dedup(corpus_texts)

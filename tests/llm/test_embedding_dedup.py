"""Test cover tree invariants and check similar pairs against a brute-force cosine similarity matrix."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from fraudlens.llm import embedding_dedup, plans
from fraudlens.llm.cover_tree import CoverTree, find_similar_node_pairs
from fraudlens.llm.embedding_dedup import find_similar_vectors
from tests.llm.samples import collect_by_id, least_reachable, with_conflicting_columns


def generate_clusters(seed: int, num_vectors: int, dimensions: int) -> np.ndarray:
    """Generate clusters whose internal similarity is well above, near or well below the threshold."""
    rng = np.random.default_rng(seed)
    cluster_ids = rng.integers(0, 8, num_vectors)
    centroids = np.random.default_rng(0).normal(size=(8, dimensions))
    noise = np.array([1e-4, 0.02, 0.1, 0.14, 0.18, 0.3, 1, 5])[
        cluster_ids, None
    ] * rng.normal(size=(num_vectors, dimensions))
    return (centroids[cluster_ids] + noise).astype(np.float32).astype(float)


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def brute_force_dedup(rows: list[tuple]) -> dict:
    ids, vectors, labels = map(np.array, zip(*rows))
    adjacency = (
        (cosine_similarities(vectors, vectors) >= 0.98)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    component_ids = least_reachable(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    return {
        vec_id: (degree, component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, degree in zip(ids.tolist(), adjacency.sum(1).tolist())
    }


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    )


def test_levels_satisfy_nesting_covering_and_separation_invariants():
    tree = CoverTree.from_bytes(
        CoverTree.build(generate_clusters(1, 300, 5)).to_bytes()
    )
    distances = np.sqrt(
        np.maximum(2 - 2 * cosine_similarities(tree.vectors, tree.vectors), 0)
    )
    for level in range(1, len(tree.owners) - 1):
        owners = tree.owners[level]
        parents = tree.owners[level - 1]
        radius = 2.0 ** (1 - level)
        assert (parents[owners] == parents).all() and set(parents) <= set(owners)
        assert tree.radii[level].max() <= radius
        centres = np.unique(owners)
        sibling_mask = (parents[centres, None] == parents[centres]) & (
            centres[:, None] != centres
        )
        assert (distances[np.ix_(centres, centres)][sibling_mask] > radius).all()


@pytest.mark.parametrize(
    ("dimensions", "threshold"),
    [(2, 0.98), (5, 0.98), (64, 0.98), (5, 0.0), (5, 0.99999)],
)
def test_tree_traversal_reports_each_similar_pair_once(dimensions, threshold):
    left, right = (
        CoverTree.build(generate_clusters(seed, 150, dimensions)) for seed in (1, 2)
    )
    match_counts = np.zeros((150, 150), int)
    num_node_pairs = 0
    for level, left_nodes, right_nodes in find_similar_node_pairs(
        left, right, threshold
    ):
        num_node_pairs += len(left_nodes)
        for left_node, right_node in zip(left_nodes, right_nodes):
            match_counts[
                np.ix_(
                    left.owners[level] == left_node, right.owners[level] == right_node
                )
            ] += 1
    assert (
        match_counts == (cosine_similarities(left.vectors, right.vectors) >= threshold)
    ).all()
    assert num_node_pairs < match_counts.sum()


@pytest.mark.parametrize(("dimensions", "leaf_size"), [(3, 25), (64, 60), (16, 2048)])
def test_finds_pairs_across_leaves_with_duplicates_and_skewed_labels(
    spark, dimensions, leaf_size
):
    vectors = generate_clusters(3, 450, dimensions)
    vectors[:60] = vectors[60]
    vectors[61:130] = vectors[130] * 2.0 ** np.arange(-30, 39)[:, None]
    rows = [
        (i * 7919 % 1000 - 500, vector.tolist(), max(i % 7 - 4, 0))
        for i, vector in enumerate(vectors)
    ]
    assert collect_by_id(
        find_similar_vectors(table(spark, rows), leaf_size=leaf_size)
    ) == brute_force_dedup(rows)


def test_bundling_reduces_tree_replication_without_losing_pairs(spark, monkeypatch):
    def spy_join_groups(pairs, replicated_trees, *args):
        replica_counts.append(replicated_trees.count())
        return original_join_groups(pairs, replicated_trees, *args)

    replica_counts = []
    original_join_groups = embedding_dedup.join_groups
    monkeypatch.setattr(embedding_dedup, "join_groups", spy_join_groups)
    rng = np.random.default_rng(4)
    vectors = np.tile(rng.normal(size=(200, 32)), (2, 1)) + 0.13 * rng.normal(
        size=(400, 32)
    )
    rows = [
        (i, vector.tolist(), 1) for i, vector in enumerate(vectors.astype(np.float32))
    ]
    for bundle_bytes in (1, embedding_dedup.BUNDLE_BYTES):
        result_df = find_similar_vectors(
            table(spark, rows), leaf_size=60, bundle_bytes=bundle_bytes
        )
        assert collect_by_id(result_df) == brute_force_dedup(rows)
    assert replica_counts[1] < replica_counts[0] / 3


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (200, [1.0, 0.0], None),
        (201, [1.0, 0.0], None),
        (202, [1.0, 0.0], 2),
        (203, [1.0, 0.0, 0.0], 1),
    ]
    singletons = {vec_id: (0, vec_id, True) for vec_id, _, _ in rows}
    rows += [
        (None, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [3e38, -0.0], 1),
        (3, [1e-40, 0.0], 1),
    ]
    # The second vector has norm 50, so the cosine similarity is 49 / 50, exactly the threshold.
    rows += [(4, [1.0, 0.0, 0.0, 0.0], 1), (5, [49.0, 9.0, 3.0, 3.0], 1)]
    rows += [(6, [1.0] * 20_000, 1), (7, [2.0] * 20_000, 1)]
    matches = {
        1: (2, 1, True),
        2: (2, 1, False),
        3: (2, 1, False),
        4: (1, 4, True),
        5: (1, 4, False),
    }
    assert collect_by_id(
        find_similar_vectors(table(spark, rows))
    ) == singletons | matches | {6: (1, 6, True), 7: (1, 6, False)}


def test_empty_table(spark):
    assert find_similar_vectors(table(spark, [])).collect() == []


def test_plan_matches_brute_force(spark, corpus_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{corpus_dir}/embeddings.parquet").to_pylist()
    ]
    assert collect_by_id(
        plans.report_similar_embeddings(spark, corpus_dir)
    ) == brute_force_dedup(rows)

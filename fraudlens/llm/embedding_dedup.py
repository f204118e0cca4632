"""Near-duplicate detection for embeddings: exact all-pairs cosine similarity search by dual-tree traversal.

The upper levels of each label's tree are DataFrames. Nodes are split around pivots until they fit in a task,
while joins expand node pairs and prune those whose covering radii rule out a match. Each leaf is then
indexed as a ``cover_tree.CoverTree``, and tasks finish the traversal for the remaining candidate pairs.
Leaves are hashed into bundles, so a tree is shuffled once per nearby bundle rather than once per leaf pair.
Identical vectors collapse into one weighted point, and tight clusters are counted in aggregate, so neither is
ever expanded into individual pairs.

Pruning efficiency depends on how clustered the vectors are. No exact index helps with uniformly distributed
high-dimensional vectors: the cost is then quadratic within a label, though balanced across tasks.
"""

import math
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    inline,
    least,
    lit,
    min_by,
    pmod,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fraudlens.llm.components import assign_component_ids, find_spanning_edges
from fraudlens.llm.corpus import deduplicate_by_id
from fraudlens.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    cosine_to_distance,
    find_similar_node_pairs,
)
from fraudlens.llm.execution import join_groups, map_groups, checkpoint_rows
from fraudlens.llm.skew import join_back
from fraudlens.session import session_settings, get_shuffle_partitions

LEAF_SIZE = 2048
BUNDLE_BYTES = 16 << 20
_MAX_CHILDREN = 16
# Per-point storage overhead in a leaf, excluding the vector itself.
_POINT_BYTES = 132
# Use small batches, since a row containing a serialized tree is a megabyte or more.
_WIDE_ROW_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "8",
    "spark.sql.parquet.columnarReaderBatchSize": "8",
}


def _l2_norm(vector: Column) -> Column:
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))


def _euclidean_distance(left: Column, right: Column) -> Column:
    return _l2_norm(zip_with(left, right, lambda x, y: x - y))


def _split_nodes(
    points: DataFrame, nodes: DataFrame, leaf_size: int, depth: int
) -> tuple[DataFrame, DataFrame]:
    """Sample pivots from each node's points and assign each point to its nearest pivot."""
    size = col("size")
    num_children = when(
        size > leaf_size, least(ceil(2 * size / leaf_size), lit(_MAX_CHILDREN))
    ).otherwise(1)
    points = points.withColumn("unit", transform("vector", lambda x: x / col("norm")))
    sample_hash = xxhash64("id", lit(depth))
    sampled_pivot = min_by(
        struct(col("id").cast("string").alias("name"), "unit"), sample_hash
    )
    pivots = checkpoint_rows(
        join_back(
            points, nodes.select("node", "size"), ["node"], size="size", salt_by=["id"]
        )
        .groupBy("node", pmod(sample_hash, num_children))
        .agg(sampled_pivot.alias("pivot"), F.count("*").alias("size"))
        .groupBy("node")
        .agg(collect_list("pivot").alias("pivots"), F.sum("size").alias("size"))
    )

    def pivot_sort_key(pivot: Column) -> Column:
        # Points with the same direction are equidistant from all their pivots, so break ties by hash.
        distance = F.round(_euclidean_distance(col("unit"), pivot["unit"]), 9)
        return struct(
            distance.alias("gap"),
            xxhash64("id", pivot["name"]),
            pivot["name"].alias("name"),
        )

    with_pivots = join_back(points, pivots, ["node"], size="size", salt_by=["id"])
    with_nearest = with_pivots.withColumn(
        "nearest", array_min(transform("pivots", pivot_sort_key))
    )
    assigned = checkpoint_rows(
        with_nearest.select(
            "id",
            "copies",
            "vector",
            "norm",
            col("nearest.name").alias("node"),
            "nearest.gap",
        )
    )
    centres = pivots.select(col("node").alias("parent"), inline("pivots")).toDF(
        "parent", "node", "centre"
    )
    node_stats = assigned.groupBy("node").agg(
        F.count("*").alias("size"), F.max("gap").alias("radius")
    )
    return assigned, checkpoint_rows(node_stats.join(centres, "node"))


def _expand_node_pairs(
    pairs: DataFrame, children: DataFrame, reach: float
) -> DataFrame:
    """Expand each node pair into the child pairs that may contain points within distance ``reach``."""
    left, right = (
        children.select(col("parent").alias(side), struct("*").alias(f"{side}_child"))
        for side in "ab"
    )
    a_child = col("a_child")
    b_child = col("b_child")
    is_canonical = (col("a") != col("b")) | (a_child["node"] <= b_child["node"])
    may_match = (
        _euclidean_distance(a_child["centre"], b_child["centre"])
        - a_child["radius"]
        - b_child["radius"]
        <= reach + DISTANCE_TOLERANCE
    )
    candidates = pairs.join(left, "a").join(right, "b").filter(is_canonical & may_match)
    return candidates.select(
        "root", "bundles", a_child["node"].alias("a"), b_child["node"].alias("b")
    )


def _build_leaf_tree(leaf: pa.Table) -> dict:
    leaf = leaf.sort_by("id")
    vectors = (
        leaf["vector"].combine_chunks().flatten().to_numpy().reshape(len(leaf), -1)
    )
    return {
        "node": leaf["node"][:1],
        "ids": [leaf["id"].to_numpy()],
        "copies": [leaf["copies"].to_numpy()],
        "tree": [CoverTree.build(vectors).to_bytes()],
    }


class _Leaf:
    """A leaf's cover tree and points, with a running count of matching vectors for each point."""

    def __init__(self, row: pa.StructScalar) -> None:
        self.tree = CoverTree.from_bytes(row["tree"].as_py())
        self.ids = row["ids"].values.to_numpy()
        self.copies = row["copies"].values.to_numpy()
        self.reached = np.zeros(len(self.ids), np.int64)

    def link(
        self, level: int, nodes: np.ndarray, other: "_Leaf", other_nodes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Add the paired nodes' vector counts to each point in ``nodes``, and return point-to-centre edges."""
        weights = np.bincount(other.tree.owners[level], other.copies)
        owners = self.tree.owners[level]
        match_counts = np.bincount(nodes, weights[other_nodes], len(owners)).astype(
            np.int64
        )[owners]
        self.reached += match_counts
        return self.ids[match_counts > 0], self.ids[owners[match_counts > 0]]


def _compare_leaf_pairs(threshold: float, pairs: pa.Table, guests: pa.Table) -> dict:
    """Compare the leaf pairs of one bundle pair, returning per-point match counts and spanning edges."""
    leaves = {row["node"].as_py(): _Leaf(row) for row in guests["leaf"]}
    src_ids = dst_ids = np.zeros(0, np.int64)
    for left_id, right_id in zip(pairs["a"].to_pylist(), pairs["b"].to_pylist()):
        left = leaves[left_id]
        right = leaves[right_id]
        edges = [(src_ids, dst_ids)]
        for level, a, b in find_similar_node_pairs(left.tree, right.tree, threshold):
            edges += [(left.ids[a], right.ids[b]), left.link(level, a, right, b)]
            if right is not left:
                edges.append(right.link(level, b, left, a))
        src_ids, dst_ids = find_spanning_edges(*map(np.concatenate, zip(*edges)))
    chunks = [(src_ids, dst_ids, np.zeros_like(src_ids))]
    for leaf in leaves.values():
        has_matches = leaf.reached > 0
        chunks.append(
            (leaf.ids[has_matches], leaf.ids[has_matches], leaf.reached[has_matches])
        )
    return dict(zip(("a", "b", "reached"), map(np.concatenate, zip(*chunks))))


def _build_root_nodes(points: DataFrame, bundle_bytes: int) -> DataFrame:
    """Return each tree's root ``node``, its ``size``, and the number of ``bundles`` to hash its leaves into."""
    estimated_bytes = F.sum(8.0 * F.size("vector") + _POINT_BYTES).alias("bytes")
    roots = checkpoint_rows(
        points.groupBy("node").agg(F.count("*").alias("size"), estimated_bytes)
    )
    pairwise_cost = roots.agg(F.sum(col("bytes") ** 2 / 2)).first()[0] or 1
    # Reduce the bundle size if there would be fewer bundle pairs than shuffle partitions.
    bundle_bytes = min(
        bundle_bytes,
        math.sqrt(pairwise_cost / get_shuffle_partitions(points.sparkSession)),
    )
    return roots.withColumn("bundles", ceil(col("bytes") / bundle_bytes))


def _group_by_bundle_pair(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the leaf pairs keyed by bundle pair (``meeting``), and the distinct ``node`` values per key."""
    bundle_ids = (pmod(xxhash64(side), "bundles") for side in "ab")
    pairs = pairs.select(
        xxhash64("root", sort_array(array(*bundle_ids))).alias("meeting"), "a", "b"
    )
    return pairs, checkpoint_rows(
        pairs.select("meeting", explode(array("a", "b")).alias("node")).distinct()
    )


def _build_similarity_edges(
    points: DataFrame, threshold: float, leaf_size: int, bundle_bytes: int
) -> DataFrame:
    """Return edges (``a``, ``b``), each with a partial match count for ``a`` in ``reached``."""
    nodes = _build_root_nodes(points, bundle_bytes)
    pairs = nodes.select(
        "bundles", *(col("node").alias(name) for name in ("root", "a", "b"))
    )
    for depth in count():
        if nodes.filter(col("size") > leaf_size).isEmpty():
            break
        points, nodes = _split_nodes(points, nodes, leaf_size, depth)
        pairs = checkpoint_rows(
            _expand_node_pairs(pairs, nodes, cosine_to_distance(threshold))
        )
    schema = "node string, ids array<long>, copies array<long>, tree binary"
    leaves = checkpoint_rows(
        map_groups(
            points.select("node", "id", "copies", "vector"),
            ["node"],
            _build_leaf_tree,
            schema,
        )
    )
    pairs, required_nodes = _group_by_bundle_pair(pairs)
    replicated_leaves = required_nodes.join(
        leaves.select("node", struct("*").alias("leaf")), "node"
    ).select("meeting", "leaf")
    edges = join_groups(
        pairs,
        replicated_leaves,
        "meeting",
        partial(_compare_leaf_pairs, threshold),
        "a long, b long, reached long",
    )
    with session_settings(points.sparkSession, _WIDE_ROW_CONF):
        return checkpoint_rows(edges)


def find_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    leaf_size: int = LEAF_SIZE,
    bundle_bytes: int = BUNDLE_BYTES,
) -> DataFrame:
    """Match rows with the same ``label`` whose ``embedding`` cosine similarity is at least ``threshold``.

    Returns ``vec_id``, ``n_links`` (number of other vectors matched directly), ``component_id`` (minimum id
    in the connected component) and ``kept`` for every vector. Similarity is computed in double precision,
    the threshold is inclusive, and identical vectors match. A row has no matches if its label is
    null, or its vector is null, empty or zero or has a null or non-finite element or norm.
    Vectors of different dimensions never match. Rows with a null id are dropped and the rest are
    deduplicated by id (see ``corpus.deduplicate_by_id``). Other columns are ignored, and empty input
    produces empty output. Each task holds two bundles of leaves, of about ``bundle_bytes`` each.
    """
    if not -1 <= threshold <= 1 or leaf_size < 1 or bundle_bytes < 1:
        raise ValueError(
            "the threshold must be a cosine, and leaves and bundles must hold something"
        )
    vector = col("embedding").cast("array<double>").alias("vector")
    deduplicated = deduplicate_by_id(
        embeddings.select(col("vec_id").cast("long"), "label", vector),
        "vec_id",
        "vector",
    )
    with_norm = deduplicated.withColumn("norm", _l2_norm(col("vector")))
    valid_vectors = with_norm.filter(
        col("label").isNotNull() & (col("norm") > 0) & (col("norm") < float("inf"))
    )
    points = checkpoint_rows(
        valid_vectors.groupBy("label", "vector", "norm").agg(
            F.min("vec_id").alias("id"), F.count("*").alias("copies")
        )
    )
    root_id = concat_ws(":", F.size("vector"), col("label").cast("string"))
    edges = _build_similarity_edges(
        points.withColumn("node", root_id), threshold, leaf_size, bundle_bytes
    )

    match_counts = edges.groupBy(col("a").alias("id")).agg(
        (F.sum("reached") - 1).alias("n_links")
    )
    components = assign_component_ids(
        points.select(col("id").alias("node"), "id"), edges
    ).withColumnRenamed("node", "id")
    results = checkpoint_rows(
        points.join(checkpoint_rows(match_counts.filter("n_links > 0")), "id").join(
            components, "id", "left"
        )
    )
    component_id = coalesce("component_id", "id", "vec_id")
    return join_back(
        deduplicated,
        results,
        ["label", "vector"],
        "left",
        size="copies",
        salt_by=["vec_id"],
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )

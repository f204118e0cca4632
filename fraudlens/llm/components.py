"""Connected components over graphs with 64-bit node ids, used to cluster near-duplicates."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, min_by, xxhash64

from fraudlens.llm.arrays import mix64
from fraudlens.llm.execution import map_partitions, checkpoint_rows
from fraudlens.llm.skew import join_back

EDGES_PER_TASK = 250_000


def find_spanning_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the graph to one edge per non-root node, preserving its connected components."""
    nodes, endpoint_indices = np.unique(np.concatenate([a, b]), return_inverse=True)
    roots = nodes[_label_components(len(nodes), *endpoint_indices.reshape(2, -1))]
    return nodes[nodes != roots], roots[nodes != roots]


def _label_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each node in ``0 .. size - 1`` with the smallest node in its component."""
    root = np.arange(size)
    while (unmerged := root[a] != root[b]).any():
        a, b = root[a[unmerged]], root[b[unmerged]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
    return root


def _propose_representatives(step: int, links: pa.Table) -> dict:
    """For each node, propose the lowest-ranked node in its partition-local component as representative."""
    endpoints = np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()])
    ranks, first_indices, endpoint_indices = np.unique(
        mix64(mix64(endpoints) + step), True, True
    )
    roots = _label_components(len(ranks), *endpoint_indices.reshape(2, -1))
    nodes = endpoints[first_indices]
    return {
        "node": nodes,
        "leader": nodes[roots],
        "rank": (ranks[roots] >> 1).view(np.int64),
    }


def _relabel_nodes(
    rows: DataFrame, columns: list[str], representatives: DataFrame
) -> DataFrame:
    """Replace nodes in ``columns`` of checkpointed ``rows`` with their representatives, salting high-degree nodes."""
    node_counts = (
        rows.select(explode(array(*columns)).alias("node")).groupBy("node").count()
    )
    mapping = checkpoint_rows(
        node_counts.join(representatives, "node", "left").withColumn(
            "leader", coalesce("leader", "node")
        )
    )
    relabelled = rows.withColumn("row_hash", xxhash64(*rows.columns))
    for column in columns:
        joined = join_back(
            relabelled,
            mapping.toDF(column, "uses", "new"),
            [column],
            size="uses",
            salt_by=["row_hash"],
        )
        relabelled = joined.withColumn(column, col("new")).drop("uses", "new")
    return relabelled.select(rows.columns)


def find_connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in the edge list (``a``, ``b``) to its component's representative, ``leader``.

    Each iteration range-partitions the edges and contracts each partition, which spreads high-degree
    nodes across tasks. Every node then merges into the lowest-ranked representative proposed for it.
    Ranks are rehashed each iteration, so even a path graph shrinks by a constant factor per iteration.
    """
    mappings = []
    links = checkpoint_rows(links.select("a", "b").filter("a != b").distinct())
    while num_edges := links.count():
        num_partitions = math.ceil(2 * num_edges / links_per_task)
        symmetric_edges = links.select("a", "b").union(links.select("b", "a"))
        partitioned = (
            symmetric_edges.repartitionByRange(num_partitions, "a", "b")
            if num_partitions > 1
            else symmetric_edges.coalesce(1)
        )
        candidates = map_partitions(
            partitioned,
            partial(_propose_representatives, len(mappings)),
            "node long, leader long, rank long",
        )
        mappings.append(
            checkpoint_rows(
                candidates.groupBy("node").agg(min_by("leader", "rank").alias("leader"))
            )
        )
        if num_partitions == 1:
            break
        links = checkpoint_rows(
            _relabel_nodes(links, ["a", "b"], mappings[-1]).filter("a != b").distinct()
        )
    representatives = mappings.pop() if mappings else links.toDF("node", "leader")
    while mappings:
        representatives = checkpoint_rows(
            _relabel_nodes(mappings.pop(), ["leader"], representatives)
        )
    return representatives


def assign_component_ids(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Assign each connected ``node`` the minimum ``id`` in its component as ``component_id``."""
    members = checkpoint_rows(
        find_connected_components(links).join(nodes.select("node", "id"), "node")
    )
    components = checkpoint_rows(
        members.groupBy("leader").agg(
            F.min("id").alias("component_id"), count("*").alias("size")
        )
    )
    return join_back(
        members, components, ["leader"], size="size", salt_by=["node"]
    ).select("node", "component_id")

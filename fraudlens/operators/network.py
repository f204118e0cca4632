"""Graph algorithms over customers linked by shared devices.

The customer-device graph is bipartite, so a kiosk with a million users adds a million edges, not
one per pair of users. Intermediate results are materialized to shared storage, which truncates
lineage and lets a job recover from executor loss.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from fraudlens.operators.alerts import flag_watchlisted_cards
from fraudlens.operators.joins import lookup_join
from fraudlens.session import union_materialized, materialize

_CHECKPOINT_INTERVAL = 4


def build_device_edges(transactions: DataFrame, entries: DataFrame) -> DataFrame:
    """Build one edge per customer-device pair, flagged if a watchlisted card was used.

    Transactions without a device keep a row with a null ``device_id``.
    """
    card_usage = transactions.select(
        "customer_id", "device_id", "card_number"
    ).distinct()
    return materialize(
        flag_watchlisted_cards(card_usage, entries)
        .groupBy("customer_id", "device_id")
        .agg(bool_or("card_listed").alias("card_listed"))
    )


def _get_shared_device_edges(edges: DataFrame) -> DataFrame:
    """Return the edges of shared devices, with each device's customer count and minimum customer id."""
    shared_devices = (
        edges.dropna(subset="device_id")
        .groupBy("device_id")
        .agg(count("*").alias("users"), F.min("customer_id").alias("first_user"))
        .filter(col("users") > 1)
    )
    return materialize(
        lookup_join(
            edges.select("customer_id", "device_id"),
            shared_devices,
            "device_id",
            "inner",
        )
    )


def _get_listed_card_customers(edges: DataFrame) -> DataFrame:
    return edges.filter("card_listed").select("customer_id").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to every ``node`` in the edge list (``a``, ``b``).

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): every node merges into the
    member of its neighbourhood that ranks first in a new pseudo-random order. The graph shrinks
    by a constant factor per iteration, regardless of its diameter.
    """
    mappings = []
    while True:
        both_directions = [
            struct(col(src).alias("node"), col(dst).alias("other"))
            for src, dst in ("ab", "ba")
        ]
        ranked_endpoints = [
            struct(
                xxhash64(name, lit(len(mappings))).alias("rank"), col(name).alias("id")
            )
            for name in ("node", "other")
        ]
        mapping = materialize(
            edges.select(inline(array(*both_directions)))
            .groupBy("node")
            .agg(F.min(least(*ranked_endpoints)).id.alias("component"))
        )
        mappings.append(mapping)
        for endpoint in "ab":
            labels = mapping.select(
                col("node").alias(endpoint), col("component").alias(f"new_{endpoint}")
            )
            edges = edges.join(labels, endpoint)
        edges = materialize(
            edges.filter(col("new_a") != col("new_b"))
            .select(
                least("new_a", "new_b").alias("a"),
                greatest("new_a", "new_b").alias("b"),
            )
            .distinct()
        )
        if edges.isEmpty():
            break

    def compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
        final_labels = later.select(
            col("node").alias("component"), col("component").alias("final")
        )
        return lookup_join(earlier, final_labels, "component", "left").select(
            "node", coalesce("final", "component").alias("component")
        )

    return reduce(compose_mappings, reversed(mappings))


def find_device_sharing_rings(edges: DataFrame) -> DataFrame:
    """Assign each customer who shares a device to a ring (connected component), with ring statistics."""
    shared_edges = _get_shared_device_edges(edges)
    star_edges = shared_edges.filter(col("customer_id") != col("first_user"))
    components = connected_components(
        star_edges.select(col("customer_id").alias("a"), col("first_user").alias("b"))
    )
    # Attribute each device to its minimum customer id so that it is counted once per ring.
    device_counts = shared_edges.groupBy("customer_id").agg(
        count_if(col("customer_id") == col("first_user")).alias("devices")
    )
    members = materialize(
        components.withColumnRenamed("node", "customer_id")
        .join(device_counts, "customer_id")
        .join(
            _get_listed_card_customers(edges).withColumn("listed", lit(True)),
            "customer_id",
            "left",
        )
    )
    rings = members.groupBy("component").agg(
        F.min("customer_id").alias("ring_id"),
        count("*").alias("ring_size"),
        F.sum("devices").alias("shared_devices"),
        count("listed").alias("listed_members"),
    )
    return lookup_join(
        members.select("customer_id", "component"), rings, "component", "inner"
    ).drop("component")


def compute_link_distances(edges: DataFrame) -> DataFrame:
    """Count shared-device hops from each customer to the nearest watchlisted card user (multi-source BFS)."""
    unvisited = _get_shared_device_edges(edges).select("customer_id", "device_id")
    sources = _get_listed_card_customers(edges).selectExpr(
        "customer_id", "0 AS hops", "customer_id AS nearest_source"
    )
    nearest_source = F.min("nearest_source").alias("nearest_source")
    levels = [materialize(sources)]
    while not levels[-1].isEmpty():
        # Each hop drops the edges of visited customers, so later joins get progressively smaller.
        marked = materialize(
            lookup_join(unvisited, levels[-1].drop("hops"), "customer_id", "left")
        )
        is_visited = col("nearest_source").isNotNull()
        unvisited = marked.filter(~is_visited).drop("nearest_source")
        devices = marked.filter(is_visited).groupBy("device_id")
        frontier = lookup_join(
            unvisited, devices.agg(nearest_source), "device_id", "inner"
        ).groupBy("customer_id")
        levels.append(
            materialize(frontier.agg(lit(len(levels)).alias("hops"), nearest_source))
        )
    return union_materialized(levels)


def propagate_risk(
    edges: DataFrame, iterations: int = 20, restart_prob: float = 0.15
) -> DataFrame:
    """Run personalised PageRank on the customer-device graph, seeded with users of watchlisted cards.

    A customer's score depends only on the customer scores from two iterations earlier, so
    ``iterations`` must be even and each step runs two. Any score sent to an unshared device
    returns to the same customer, so only shared devices need to be joined.
    """
    if iterations % 2:
        raise ValueError("iterations must be even")
    edges = edges.dropna(subset="device_id")
    shared_edges = _get_shared_device_edges(edges)
    customers = materialize(
        edges.groupBy("customer_id")
        .agg(count("*").alias("devices"), bool_or("card_listed").alias("is_source"))
        .join(shared_edges.groupBy("customer_id").count(), "customer_id", "left")
        .withColumn("own_share", 1 - zeroifnull("count") / col("devices"))
    )
    source_count = customers.filter("is_source").count()
    base_risk = when(col("is_source"), 1 / max(source_count, 1)).otherwise(0.0)
    two_hop_damping = (1 - restart_prob) ** 2

    # Model a customer's unshared devices as one virtual device with a single user.
    linked_customers = customers.filter(col("count").isNotNull())
    weighted_edges = materialize(
        lookup_join(shared_edges, linked_customers, "customer_id", "inner")
        .select(
            "customer_id",
            struct("device_id", lit(True).alias("shared")).alias("via"),
            (1 / col("devices")).alias("sent"),
            (two_hop_damping / col("users")).alias("returned"),
            lit(0.0).alias("base"),
        )
        .union(
            linked_customers.select(
                "customer_id",
                struct(
                    col("customer_id").alias("device_id"), lit(False).alias("shared")
                ),
                "own_share",
                lit(two_hop_damping),
                base_risk,
            )
        )
    )
    risk = linked_customers.select("customer_id", base_risk.alias("risk"))
    for step in range(1, iterations // 2 + 1):
        device_risk = (
            lookup_join(weighted_edges, risk, "customer_id", "inner")
            .groupBy("via")
            .agg(F.sum(col("risk") * col("sent")).alias("received"))
        )
        contribution = col("received") * col("returned") + restart_prob * col("base")
        risk = (
            lookup_join(weighted_edges, device_risk, "via", "inner")
            .groupBy("customer_id")
            .agg(F.sum(contribution).alias("risk"))
        )
        if step % _CHECKPOINT_INTERVAL == 0:
            risk = materialize(risk)

    # For customers with no shared device, the recurrence reduces to a constant multiple of the base risk.
    isolated_factor = reduce(
        lambda acc, _: restart_prob + two_hop_damping * acc, range(iterations // 2), 1.0
    )
    return customers.join(risk, "customer_id", "left").select(
        "customer_id",
        "is_source",
        coalesce("risk", base_risk * isolated_factor).alias("propagated_risk"),
    )

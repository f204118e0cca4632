"""Tests comparing device network operators with reference graph algorithms on a chain, a hub and random edges."""

import random
from collections import defaultdict

import pytest

from fraudlens import schemas
from fraudlens.operators import network
from tests.samples import make_dataframe, make_auth_record, values

_rng = random.Random(3)
CUSTOMER_DEVICE_PAIRS = [
    *[(f"chain{n + step:02}", f"link{n}") for n in range(9) for step in (0, 1)],
    *[(f"visitor{n}", "kiosk") for n in range(150)],
    *[(f"C{_rng.randrange(60)}", f"C{_rng.randrange(120)}") for _ in range(80)],
    *[
        ("", ""),
        ("blank", ""),
        ("alone", "own"),
        ("deviceless", None),
        ("unlinked", None),
    ],
]
SOURCE_CUSTOMERS = {
    "chain00",
    "visitor7",
    "visitor9",
    "C1",
    "C2",
    "C3",
    "alone",
    "deviceless",
} & {c for c, _ in CUSTOMER_DEVICE_PAIRS}


@pytest.fixture(scope="module")
def uses(spark):
    auth_records = [
        make_auth_record(
            customer_id=customer,
            device_id=device,
            card_number="listed" if customer in SOURCE_CUSTOMERS else None,
        )
        for customer, device in CUSTOMER_DEVICE_PAIRS * 2
    ]
    watchlist_df = make_dataframe(
        spark, {"entity_id": "string"}, [{"entity_id": "listed"}] * 2
    )
    return network.build_device_edges(
        make_dataframe(spark, schemas.LOGGED_TRANSACTION_SCHEMA, auth_records),
        watchlist_df,
    )


def compute_hop_distances(source: str) -> dict[str, int]:
    hops, frontier = {}, {source}
    while frontier:
        hops |= dict.fromkeys(frontier, max(hops.values(), default=-1) + 1)
        devices = {
            device for customer, device in CUSTOMER_DEVICE_PAIRS if customer in frontier
        } - {None}
        frontier = {
            customer for customer, device in CUSTOMER_DEVICE_PAIRS if device in devices
        } - set(hops)
    return hops


def test_rings_match_connected_components(uses):
    rings = {
        customer: set(compute_hop_distances(customer))
        for customer, _ in CUSTOMER_DEVICE_PAIRS
    }
    assert values(
        network.find_device_sharing_rings(uses),
        "customer_id",
        "ring_id",
        "ring_size",
        "listed_members",
    ) == [
        (customer, min(ring), len(ring), len(ring & SOURCE_CUSTOMERS))
        for customer, ring in sorted(rings.items())
        if len(ring) > 1
    ]


def test_link_distances_match_shortest_paths_to_nearest_source(uses):
    source_distances = defaultdict(list)
    for source in SOURCE_CUSTOMERS:
        for customer, hops in compute_hop_distances(source).items():
            source_distances[customer].append((hops, source))
    actual = values(
        network.compute_link_distances(uses), "customer_id", "hops", "nearest_source"
    )
    assert actual == sorted(
        (customer, *min(candidates))
        for customer, candidates in source_distances.items()
    )


def test_risk_propagation_matches_personalized_pagerank(uses):
    adjacency = defaultdict(set)
    for customer, device in CUSTOMER_DEVICE_PAIRS:
        if device is not None:
            adjacency[customer].add(("device", device))
            adjacency["device", device].add(customer)
    sources = SOURCE_CUSTOMERS & set(adjacency)
    risk = initial_risk = {node: (node in sources) / len(sources) for node in adjacency}
    for _ in range(20):
        risk = {
            node: 0.15 * initial_risk[node]
            + 0.85
            * sum(
                risk[neighbour] / len(adjacency[neighbour]) for neighbour in neighbours
            )
            for node, neighbours in adjacency.items()
        }
    actual = dict(
        values(network.propagate_risk(uses), "customer_id", "propagated_risk")
    )
    assert actual == pytest.approx(
        {node: value for node, value in risk.items() if isinstance(node, str)}
    )

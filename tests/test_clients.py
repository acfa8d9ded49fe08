"""Test client groups, reach and plan bundles against brute-force reference implementations."""

import math
import random
from collections import Counter, defaultdict

import pytest

from covermart.clients.bundles import frequent_plan_bundles
from covermart.clients.network import client_groups, digital_buyer_reach
from covermart.definitions import get_definition
from covermart.operators.graph import connected_components, find_nearest_origins
from tests.support import make_link, make_policy, rows_of, run_sql, write_book


@pytest.fixture(scope="module")
def sparse_dir(tmp_path_factory):
    """Write many small components and short chains with duplicate, inactive and null-role links."""
    rng = random.Random(5)
    links = [
        make_link(
            f"P{rng.randrange(260)}",
            f"{rng.randrange(400)}",
            rng.choice(["O", "I", None]),
            rng.choice(["A", "A", "A", "A", "D", None]),
        )
        for _ in range(520)
    ]
    policies = [
        make_policy(f"P{number}", "BIC01", "2023-01-01") for number in range(60)
    ]
    folder = tmp_path_factory.mktemp("sparse")
    return write_book(folder, policies=policies, policy_clients=links + links[:40])


@pytest.fixture(params=["sample_dir", "odd_dir", "sparse_dir"])
def network_dir(request):
    return request.getfixturevalue(request.param)


def build_adjacency_map(folder):
    active_links_sql = (
        "SELECT pol_num, cli_num FROM policy_clients WHERE rec_status = 'A'"
    )
    clients_by_policy = defaultdict(set)
    adjacency = defaultdict(set)
    for policy_number, client in rows_of(run_sql(folder, active_links_sql)):
        clients_by_policy[policy_number].add(client)
    for clients in clients_by_policy.values():
        for client in clients:
            adjacency[client] |= clients
    return adjacency


def search(adjacency, origins):
    """Map each reachable client to (hops, nearest origin) by BFS; ties use the smallest origin."""
    visited = frontier = {origin: (0, origin) for origin in origins}
    while frontier:
        candidates = [
            (o, n, c)
            for node, (n, o) in frontier.items()
            for c in adjacency[node]
            if c not in visited
        ]
        frontier = {
            client: (n + 1, origin)
            for origin, n, client in sorted(candidates, reverse=True)
        }
        visited = visited | frontier
    return visited


def test_client_groups(spark, network_dir):
    adjacency = build_adjacency_map(network_dir)
    ape_by_client = dict(
        rows_of(
            run_sql(network_dir, get_definition("customer_holdings")),
            "po_num",
            "tot_ape",
        )
    )
    expected = {}
    for client in sorted(adjacency):
        if client not in expected:
            group = search(adjacency, [client])
            ape = sum(ape_by_client.get(member) or 0 for member in group)
            expected |= {member: (member, client, len(group), ape) for member in group}
    assert rows_of(client_groups(spark, network_dir)) == sorted(expected.values())


def test_digital_buyer_reach(spark, network_dir):
    buyers = run_sql(network_dir, get_definition("buyer_starts"))["cli_num"].to_pylist()
    reached = search(build_adjacency_map(network_dir), buyers)
    expected = sorted(
        (client, hops, origin) for client, (hops, origin) in reached.items() if hops
    )
    assert rows_of(digital_buyer_reach(spark, network_dir)) == expected


@pytest.mark.parametrize("query", [client_groups, digital_buyer_reach])
def test_graph_results_are_unchanged_without_auto_broadcast(
    spark, odd_dir, configure, query
):
    expected = rows_of(query(spark, odd_dir))
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert rows_of(query(spark, odd_dir)) == expected


def test_long_sorted_chain_is_one_component(spark):
    chain = spark.range(2000).selectExpr(
        "id AS item", "explode(array(id, id + 1)) AS node"
    )
    sizes = connected_components(chain).groupBy("label").count()
    assert rows_of(sizes, "count") == [(2001,)]


def test_chain_nodes_are_assigned_to_nearest_endpoint(spark):
    chain = spark.range(24).selectExpr(
        "id AS item", "explode(array(id, id + 1)) AS node"
    )
    endpoints = spark.range(0, 25, 24).toDF("node")
    expected = [
        (node, min(node, 24 - node), 0 if node <= 12 else 24) for node in range(1, 24)
    ]
    assert rows_of(find_nearest_origins(chain, endpoints)) == expected


def test_frequent_plan_bundles(spark, any_dir):
    buyers = defaultdict(set)
    history = run_sql(any_dir, get_definition("purchase_history"))
    for plan, client in rows_of(history, "plan_code", "cli_num"):
        buyers[plan].add(client)
    n_buyers = len(set().union(*buyers.values()))
    expected = Counter()
    candidates = [((plan,), clients) for plan, clients in buyers.items()]
    while candidates:
        plans, clients = candidates.pop()
        if len(clients) >= max(5, n_buyers / 500):
            expected[plans] = len(clients) * (len(plans) > 1)
            candidates += [
                ((*plans, p), clients & buyers[p]) for p in buyers if p > plans[-1]
            ]

    bundles = frequent_plan_bundles(spark, any_dir).collect()
    assert {tuple(row.plans): row.clients for row in bundles} == +expected
    for plans, clients, support, lift in bundles:
        assert support == pytest.approx(clients / n_buyers)
        assert lift == pytest.approx(
            support / math.prod(len(buyers[p]) / n_buyers for p in plans)
        )

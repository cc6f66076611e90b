"""Compare the graph algorithms with single-machine reference implementations."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from lobbyledger.network import coalitions, graph, names, reach
from lobbyledger.queries import network
from lobbyledger.sources.tables import Tables
from tests.rows import filing, make_df, raw_filing, collect_sorted_tuples, write_tables


def make_chain_graph(length):
    """Build filings for a path graph in which consecutive companies share one firm."""
    return [
        filing(f"C{n}", registrant_name=f"F{m}")
        for n in range(length)
        for m in (n, n + 1)
    ]


@pytest.fixture(scope="module")
def lopsided_dir(spark, tmp_path_factory):
    """Write a skewed graph (hub, dense subgraph, long chain) with spend from cents to billions."""
    rng = random.Random(0)
    fees = [10 ** rng.randint(-2, 9) for _ in range(400)]
    hub = [filing(f"H{n}", usd=usd, registrant_name="F0") for n, usd in enumerate(fees)]
    dense_subgraph = [
        filing(f"H{n}", registrant_name=f"B{m}") for n in range(9) for m in range(n + 1)
    ]
    return write_tables(
        tmp_path_factory.mktemp("lopsided"),
        filings=hub + dense_subgraph + make_chain_graph(12),
    )


@pytest.fixture(params=["data_dir", "awkward_dir", "lopsided_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def neighbours(filings, paid_only=False):
    weights = defaultdict(Counter)
    for row in filings.collect():
        usd = float(row.lobbying_spend or 0)
        if (
            row.company is not None
            and row.registrant_name
            and (usd > 0 or not paid_only)
        ):
            company = ("company", row.company)
            firm = ("registrant", row.registrant_name)
            weights[company][firm] += usd
            weights[firm][company] += usd
    return weights


def index_by_node(result_df, adjacency):
    node_rows = result_df.collect()
    assert sorted(tuple(row[:3]) for row in node_rows) == sorted(
        (*n, len(adjacency[n])) for n in adjacency
    )
    return {tuple(row[:2]): row[3] for row in node_rows}


def test_centrality_matches_reference_pagerank_within_one_percent(spark, folder):
    adjacency = neighbours(Tables(spark, folder).filings, paid_only=True)
    weights = np.array([[adjacency[a][b] for b in adjacency] for a in adjacency])
    transition_matrix = weights / weights.sum(axis=0)
    scores = np.ones(len(adjacency))
    for _ in range(300):
        scores = 0.15 + 0.85 * (transition_matrix @ scores)
    expected = dict(zip(adjacency, scores))
    assert index_by_node(
        network.network_centrality(spark, folder), adjacency
    ) == pytest.approx(expected, 0.01)


def test_core_numbers_match_reference_k_core_decomposition(spark, folder):
    adjacency = neighbours(Tables(spark, folder).filings)
    remaining = {node: set(adjacent) for node, adjacent in adjacency.items()}
    core_numbers = {}
    k = 0
    while remaining:
        min_degree_node = min(remaining, key=lambda node: len(remaining[node]))
        core_numbers[min_degree_node] = k = max(k, len(remaining[min_degree_node]))
        for neighbour in remaining.pop(min_degree_node):
            remaining[neighbour].remove(min_degree_node)
    assert index_by_node(network.network_core(spark, folder), adjacency) == core_numbers


def modularity(adjacency, coalition_by_node):
    total_degree = sum(map(len, adjacency.values()))
    internal_degree = sum(
        coalition_by_node[a] == coalition_by_node[b]
        for a in adjacency
        for b in adjacency[a]
    )
    volumes = Counter(coalition_by_node[a] for a in adjacency for _ in adjacency[a])
    return internal_degree / total_degree - sum(
        (volume / total_degree) ** 2 for volume in volumes.values()
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_coalition_modularity_meets_threshold(spark, data_root, scale):
    adjacency = neighbours(Tables(spark, f"{data_root}/{scale}").filings)
    coalition_by_node = index_by_node(
        network.lobbying_coalitions(spark, f"{data_root}/{scale}"), adjacency
    )
    assert modularity(adjacency, coalition_by_node) >= 0.4


def test_coalitions_are_independent_of_partitioning(spark, tables, request):
    expected = collect_sorted_tuples(
        coalitions.find_coalitions(graph.build_engagement_network(tables.filings))
    )
    request.getfixturevalue("spread_out")
    repartitioned_network = graph.build_engagement_network(
        tables.filings.repartition(5)
    )
    assert (
        collect_sorted_tuples(coalitions.find_coalitions(repartitioned_network))
        == expected
    )


def test_disconnected_components_form_separate_coalitions(spark):
    filings = [
        filing(f"{component}{n}", registrant_name=f"{component}{m}")
        for component in "ABCD"
        for n in range(4)
        for m in range(3)
    ]
    coalitions_df = coalitions.find_coalitions(
        graph.build_engagement_network(make_df(spark, "filings", filings))
    )
    assignments = {(row.name[0], row.coalition) for row in coalitions_df.collect()}
    assert len(assignments) == len({coalition for _, coalition in assignments}) == 4


def test_hop_distances_cover_long_chain_and_exclude_unreachable_nodes(spark):
    filings = make_df(
        spark,
        "filings",
        [*make_chain_graph(9), filing("Apart", registrant_name="Other")],
    )
    origins = spark.createDataFrame([("start", "C2")], "origin string, company string")
    distances = collect_sorted_tuples(
        reach.compute_hop_distances(origins, filings), "company", "hops"
    )
    assert distances == [(f"C{n}", abs(n - 2)) for n in range(9)]


def test_long_chain_of_name_changes_forms_one_cluster(spark):
    name_change_rows = [
        raw_filing(client=name, client_id=n)
        for n in range(1000)
        for name in (f"name {n:04}", f"NAME-{n + 1:04}")
    ]
    non_alphanumeric_rows = [raw_filing(client=name) for name in ("--", "++", "", None)]
    clusters = names.client_name_clusters(
        make_df(spark, "raw_filings", name_change_rows + non_alphanumeric_rows)
    )
    sizes = Counter(collect_sorted_tuples(clusters, "cluster_name", "cluster_size"))
    assert sizes == {("NAME-0001", 2000): 2000, ("--", 1): 1, ("++", 1): 1}

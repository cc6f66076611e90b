"""Community detection on the bipartite graph of companies and lobbying firms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbyledger.functions.numbers import as_double
from lobbyledger.network.graph import REGISTRANT, Network, join_source_values
from lobbyledger.operators.joins import skew_join
from lobbyledger.operators.ranking import running_sums
from lobbyledger.staging import materialize, materialize_table


def _compute_coalition_volumes(members: DataFrame) -> DataFrame:
    return members.groupBy("coalition").agg(as_double(F.sum("degree")).alias("volume"))


def _assign_best_coalitions(
    edges: DataFrame, source_nodes: DataFrame, n_edges: int
) -> DataFrame:
    """Assign each neighbour of ``source_nodes`` to the coalition with the highest modularity gain.

    The graph is bipartite, so all nodes on one side can be reassigned in parallel (Barber, 2007).
    """
    edge_counts = (
        join_source_values(edges, source_nodes)
        .groupBy("target", "target_degree", "coalition")
        .count()
    )
    gain = F.col("count") - F.col("target_degree") * F.col("volume") / n_edges
    return (
        skew_join(edge_counts, _compute_coalition_volumes(source_nodes), "coalition")
        .groupBy(F.col("target").alias("node"), F.col("target_degree").alias("degree"))
        .agg(F.max(F.struct(gain, "coalition"))["coalition"].alias("coalition"))
    )


def _merge(
    edges: DataFrame, companies: DataFrame, firms: DataFrame, n_edges: int, seed: int
) -> DataFrame:
    """Merge coalitions into the neighbour that most increases modularity and relabel the firms.

    A seeded hash splits coalitions into movers and hosts, so none merges into one that also moves.
    """

    def as_endpoint(members: DataFrame, end: str) -> DataFrame:
        return members.select(
            F.col("node").alias(end), F.col("coalition").alias(f"at_{end}")
        )

    src_label = F.col("at_source")
    dst_label = F.col("at_target")
    src_can_move, dst_can_move = (
        F.xxhash64(c, F.lit(seed)) > 0 for c in (src_label, dst_label)
    )
    cross_edge_counts = (
        edges.join(as_endpoint(companies, "source"), "source")
        .join(as_endpoint(firms, "target"), "target")
        .where(src_can_move != dst_can_move)
        .groupBy(
            F.when(src_can_move, src_label).otherwise(dst_label).alias("coalition"),
            F.when(src_can_move, dst_label).otherwise(src_label).alias("host"),
        )
        .count()
    )
    volumes = _compute_coalition_volumes(companies.unionByName(firms))
    gain = F.col("count") - F.col("volume") * F.col("host_volume") / (2 * n_edges)
    best_merges = (
        skew_join(cross_edge_counts, volumes, "coalition")
        .transform(skew_join, volumes.toDF("host", "host_volume"), "host")
        .where(gain > 0)
        .groupBy("coalition")
        .agg(F.max(F.struct(gain, "host"))["host"].alias("host"))
    )
    with_hosts = skew_join(firms, best_merges, "coalition", "left")
    return with_hosts.select(
        "node", "degree", F.coalesce("host", "coalition").alias("coalition")
    )


def find_coalitions(network: Network, merge_rounds: int = 2) -> DataFrame:
    """Assign every node a ``coalition`` by deterministic, greedy modularity optimization.

    Each firm starts in its own coalition. Labels then propagate alternately to companies and firms,
    and adjacent coalitions are merged ``merge_rounds`` times. More rounds give larger coalitions.
    """
    n_edges = max(network.edges.count() // 2, 1)
    firm_nodes = network.nodes.where(F.col("node_kind") == REGISTRANT)
    firms = running_sums(firm_nodes, [], ["name"], {"coalition": F.lit(1)})
    for round_no in range(merge_rounds + 1):
        firms = materialize_table(firms.select("node", "degree", "coalition"))
        companies = materialize(_assign_best_coalitions(network.edges, firms, n_edges))
        firms = materialize(_assign_best_coalitions(network.edges, companies, n_edges))
        if round_no < merge_rounds:
            firms = _merge(network.edges, companies, firms, n_edges, seed=round_no)
    companies = _assign_best_coalitions(network.edges, firms, n_edges)
    return network.describe(companies.unionByName(firms).drop("degree"))

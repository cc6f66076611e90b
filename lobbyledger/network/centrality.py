"""Centrality measures for companies and firms: spend-weighted PageRank and k-core numbers."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lobbyledger.functions.numbers import or_zero, total
from lobbyledger.network.graph import COMPANY, REGISTRANT, Network, join_source_values
from lobbyledger.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcasts_allowed,
    skew_join,
)
from lobbyledger.staging import materialize, materialize_table, release

# Number of updates to each side of the bipartite graph between checkpoints. They form a single
# query plan, so they reuse one shuffle of the edges.
_ITERATIONS_PER_CHECKPOINT = 2


def page_rank(
    network: Network, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute weighted PageRank as ``score``, with mean 1 and relative error below ``tolerance``.

    Company and firm scores are updated alternately using successive over-relaxation (Young, 1954),
    which takes under a third of the steps of power iteration. The error bound holds for every node
    once all residuals are small relative to the base score.
    """
    base_score = 1 - damping
    relaxation_factor = 2 / (1 + math.sqrt(1 - damping**2))
    # Self-loops with a null share carry each node's own score, avoiding a second join per step.
    self_loops = network.nodes.select("node", "node", F.lit(None))
    is_self_loop = F.col("source") == F.col("target")

    def update_scores(state: DataFrame, kind: str) -> DataFrame:
        incoming_edges = network.edges.where(F.col("target_kind") == kind)
        edges = incoming_edges.select("source", "target", "share").union(self_loops)
        score, previous_residual = (
            F.max(F.when(is_self_loop, F.col(c))) for c in ("score", "correction")
        )
        residual = base_score + damping * F.sum(F.col("share") * F.col("score")) - score
        return (
            join_source_values(edges, state)
            .groupBy(F.col("target").alias("node"))
            .agg(
                (score + relaxation_factor * or_zero(residual)).alias("score"),
                F.coalesce(F.abs(residual), previous_residual).alias("correction"),
            )
        )

    state = network.nodes.select(
        "node", F.lit(1.0).alias("score"), F.lit(0.0).alias("correction")
    )
    max_residual = math.inf
    while max_residual * (2 * relaxation_factor - 1) > tolerance * base_score:
        for kind in [COMPANY, REGISTRANT] * _ITERATIONS_PER_CHECKPOINT:
            state = update_scores(state, kind)
        state = materialize(state)
        max_residual = state.agg(or_zero(F.max("correction"))).first()[0]
    return network.describe(state.select("node", "score"))


def core_numbers(network: Network) -> DataFrame:
    """Compute each node's exact ``core_number``, the largest k for which it is in the k-core.

    Values are initialized to the node degrees, then repeatedly updated to the h-index of the
    neighbours' values. They never increase and converge to the core numbers (Lü et al., 2016).

    Each iteration recomputes only the neighbours of nodes that changed in the previous one. Once
    that set is small enough it is broadcast, and only its edges are shuffled.
    """
    descending_window = Window.partitionBy("target").orderBy(F.desc("core_number"))

    def compute_h_indexes(edges: DataFrame, state: DataFrame) -> DataFrame:
        return (
            join_source_values(edges, state.select("node", "core_number"))
            .groupBy(
                "target", F.least("core_number", "target_degree").alias("core_number")
            )
            .count()
            .withColumn("at_least", F.sum("count").over(descending_window))
            .groupBy(F.col("target").alias("node"))
            .agg(F.max(F.least("core_number", "at_least")).alias("h_index"))
        )

    def filter_edges(endpoint_col: str, nodes: DataFrame, max_rows: int) -> DataFrame:
        if max_rows <= MAX_BROADCAST_ROWS and broadcasts_allowed(nodes.sparkSession):
            return network.edges.join(
                F.broadcast(nodes.toDF(endpoint_col)), endpoint_col, "left_semi"
            )
        return skew_join(
            network.edges,
            nodes.toDF(endpoint_col).distinct(),
            endpoint_col,
            "left_semi",
        )

    state = network.nodes.select("node", "degree", F.col("degree").alias("core_number"))
    edges, new_core_number = network.edges, F.least("core_number", "h_index")
    while True:
        updated = state.join(compute_h_indexes(edges, state), "node", "left").select(
            "node",
            "degree",
            new_core_number.alias("core_number"),
            (new_core_number < F.col("core_number")).alias("changed"),
        )
        state, previous_state = materialize_table(updated), state
        release(previous_state)
        changed = state.where("changed")
        n_neighbours = changed.agg(total("degree")).first()[0]
        if not n_neighbours:
            return network.describe(
                state.select("node", F.col("core_number").cast("int"))
            )
        neighbours = filter_edges(
            "source", changed.select("node"), n_neighbours
        ).select("target")
        edges = filter_edges("target", neighbours, n_neighbours)

"""Exact search for edges from high-degree (``is_crowded``) nodes to other components.

A high-degree node stores only a sample of its edges, so the neighbour graph may split a cluster into
several components. Each component's high-degree nodes are partitioned into bounding *balls*, each
with a centre and a radius. By the triangle inequality, a vector can have an edge into a ball only if
its angular distance from the centre is at most the radius plus the threshold angle. Each such
candidate is compared with every node in the ball.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbyledger.llm.arrays import as_numpy, matrix_to_list_array
from lobbyledger.llm.components import merge_labels
from lobbyledger.llm.frames import map_cogroups, map_groups, store
from lobbyledger.llm.nn_descent import unit_vectors
from lobbyledger.operators.joins import skew_join
from lobbyledger.staging import release, repartition_for_parallelism

# Tolerance in radians, well above the floating-point error of arccos near 1.
_MARGIN = 1e-5
_BALL_FIELD = "ball struct<root: long, part: long>"
_BALL_SCHEMA = (
    f"{_BALL_FIELD}, node long, root long, space long, bar double, vector array<double>"
)
_BRIDGE_SCHEMA = "node long, n_nodes long, n_rows long, anchor long"


def _map_tile_pairs(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    tile_rows: int,
) -> DataFrame:
    """Hash-partition both sides into tiles per ``key``, and apply ``func`` to each pair of tiles.

    Tiles may be empty.
    """
    keys_df = left_df.select(key, F.lit(True).alias("is_left")).union(
        right_df.select(key, F.lit(False))
    )
    tile_counts_df = keys_df.groupBy(key).agg(
        F.ceil(F.count_if("is_left") / tile_rows).alias("n_left"),
        F.ceil(F.count_if(~F.col("is_left")) / tile_rows).alias("n_right"),
    )
    matched_keys_df = store(tile_counts_df.where(F.least("n_left", "n_right") > 0))

    def assign_tile_pairs(df: DataFrame, side: str, other_side: str) -> DataFrame:
        replicated_df = skew_join(df, matched_keys_df, key).select(
            *df.columns,
            F.pmod(F.xxhash64(key, "node"), F.col(f"n_{side}")).alias(side),
            F.explode(F.sequence(F.lit(0), F.col(f"n_{other_side}") - 1)).alias(
                other_side
            ),
        )
        pair_key = F.struct(key, "left", "right").alias("pair")
        return repartition_for_parallelism(
            replicated_df.select(*df.columns, pair_key), "pair"
        )

    left_df = assign_tile_pairs(left_df, "left", "right")
    right_df = assign_tile_pairs(right_df, "right", "left")
    return store(map_cogroups(left_df, right_df, "pair", func, schema))


def _cosine_similarities(left: pa.Table, right: pa.Table) -> np.ndarray:
    if not len(left) or not len(right):
        return np.zeros((len(left), len(right)))
    [(_, left_vectors)], [(_, right_vectors)] = unit_vectors(left), unit_vectors(right)
    return left_vectors @ right_vectors.T


def find_bridges(nodes_df: DataFrame, threshold: float, tile_rows: int) -> DataFrame:
    """Count all cross-component edges with a high-degree endpoint, without a row per node pair.

    ``nodes_df`` has ``node``, ``space``, ``vector``, ``copies``, ``root`` and ``is_crowded``.

    Returns:
        Partial counts of the nodes (``n_nodes``) and rows (``n_rows``) that these edges connect to
        each ``node``, to be summed by node. Linking each node to its ``anchor`` gives the same
        connectivity as the edges themselves.
    """
    nodes_df = nodes_df.select(
        "node", "root", "space", "copies", "vector", "is_crowded"
    )
    high_degree_df = nodes_df.where("is_crowded")
    ball_counts_df = high_degree_df.groupBy("root").agg(
        F.ceil(F.count("*") / tile_rows).alias("n_balls")
    )
    ball_key = F.struct(
        "root", F.pmod(F.xxhash64("node"), F.col("n_balls")).alias("part")
    )
    ball_members_df = store(
        skew_join(high_degree_df, ball_counts_df, "root").select(
            *nodes_df.columns, ball_key.alias("ball")
        )
    )

    def build_bounding_ball(members: pa.Table) -> pa.Table:
        [(_, vectors)] = unit_vectors(members)
        mean = vectors.mean(axis=0)
        norm = np.linalg.norm(mean)
        centre = mean / norm if norm > _MARGIN else vectors[0]
        radius = np.arccos(np.clip((vectors @ centre).min(), -1, 1))
        max_angle = radius + math.acos(threshold) + _MARGIN
        min_similarity = math.cos(max_angle) if max_angle < math.pi else -math.inf
        ball_row = members.select(["ball", "node", "root", "space"])[:1].append_column(
            "bar", [[min_similarity]]
        )
        return ball_row.append_column("vector", matrix_to_list_array(centre[None]))

    def find_candidates(nodes: pa.Table, balls: pa.Table) -> pa.Table:
        is_candidate = _cosine_similarities(nodes, balls) >= as_numpy(balls["bar"])
        node_roots = as_numpy(nodes["root"])[:, None]
        ball_roots = as_numpy(balls["root"])
        # Compare two high-degree nodes in one direction only, so their edge is counted once.
        is_candidate &= np.where(
            as_numpy(nodes["is_crowded"])[:, None],
            node_roots < ball_roots,
            node_roots != ball_roots,
        )
        node_indices, ball_indices = np.nonzero(is_candidate)
        return pa.table(
            {
                "node": nodes["node"].take(node_indices),
                "ball": balls["ball"].take(ball_indices),
            }
        )

    def count_edges(left: pa.Table, right: pa.Table) -> pa.Table:
        adjacency = _cosine_similarities(left, right) >= threshold
        nodes = np.hstack([as_numpy(left["node"]), as_numpy(right["node"])])
        n_nodes = np.hstack([adjacency.sum(axis=1), adjacency.sum(axis=0)])
        n_rows = np.hstack(
            [
                adjacency @ as_numpy(right["copies"]),
                as_numpy(left["copies"]) @ adjacency,
            ]
        )
        labels, (left_indices, right_indices) = np.arange(len(nodes)), np.nonzero(
            adjacency
        )
        merge_labels(labels, left_indices, right_indices + len(left))
        columns = {
            "node": nodes,
            "n_nodes": n_nodes,
            "n_rows": n_rows,
            "anchor": nodes[labels],
        }
        return pa.table(columns).filter(n_nodes > 0)

    balls_df = store(
        map_groups(ball_members_df, "ball", build_bounding_ball, _BALL_SCHEMA)
    )
    candidates_df = _map_tile_pairs(
        nodes_df,
        balls_df,
        "space",
        find_candidates,
        f"node long, {_BALL_FIELD}",
        tile_rows,
    )
    candidate_nodes_df = skew_join(candidates_df, nodes_df, "node")
    bridges_df = _map_tile_pairs(
        candidate_nodes_df,
        ball_members_df,
        "ball",
        count_edges,
        _BRIDGE_SCHEMA,
        tile_rows,
    )
    for df in (ball_members_df, balls_df, candidates_df):
        release(df)
    return bridges_df

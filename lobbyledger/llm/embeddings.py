"""Find near-duplicate embeddings using a k-NN graph, connected components and a recall audit."""

import logging
import math
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lobbyledger.functions.numbers import total
from lobbyledger.llm.arrays import as_numpy, slice_by_size
from lobbyledger.llm.bridges import find_bridges
from lobbyledger.llm.components import label_components, assign_component_ids
from lobbyledger.llm.frames import Batches, map_batches, map_groups, store
from lobbyledger.llm.nn_descent import CELLS_PER_STEP, NNDescent, unit_vectors
from lobbyledger.operators.joins import skew_join

logger = logging.getLogger(__name__)

# The audit keeps sampling until it has seen this many nodes with at least one link.
MIN_AUDIT_LINKED = 100

_ROUNDING_TOLERANCE = 1e-9
_DEGREE_SCHEMA = "node long, n_nodes long, n_rows long"


class NearDuplicates(NamedTuple):
    """Per-row results, with a recall audit of the links between non-crowded vectors.

    Attributes:
        recall: The fraction of links found by the search; None if the audit sampled no links.
        n_audited_links: The true links behind the estimate, counted once per audited endpoint.
        is_exact: Whether recall was too low, so ``rows`` came from the brute-force fallback.
    """

    rows: DataFrame
    recall: float | None
    n_audited_links: int
    is_exact: bool


def _prepare_embeddings(embeddings: DataFrame) -> DataFrame:
    """Select ``vec_id``, ``space``, ``vector`` and a 128-bit ``content`` hash (null if invalid)."""
    is_float = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float else "array<double>")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    is_valid = (
        F.col("label").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    content_hash = F.struct(
        *[F.xxhash64(F.lit(salt), "label", vector).alias(salt) for salt in "ab"]
    )
    return embeddings.select(
        F.col("vec_id").cast("long"),
        F.when(is_valid, content_hash).alias("content"),
        F.xxhash64("label", F.size(vector)).alias("space"),
        vector.alias("vector"),
    )


def _with_core_flag(members: DataFrame, threshold: float) -> DataFrame:
    """Return the members of components that contain crowded nodes, with an ``in_core`` flag.

    The core consists of the crowded nodes within half the threshold angle of their centroid. By
    the triangle inequality, they all link to each other.
    """

    def dot(left: Column | str, right: Column | str) -> Column:
        products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

    coordinates = members.where("is_crowded").select("root", F.posexplode("vector"))
    means = coordinates.groupBy("root", "pos").agg(F.avg("col").alias("mean"))
    centroid = F.sort_array(F.collect_list(F.struct("pos", "mean")))["mean"]
    with_centroid = skew_join(
        members, means.groupBy("root").agg(centroid.alias("centre")), "root"
    )
    norm_product = F.sqrt(dot("vector", "vector")) * F.sqrt(dot("centre", "centre"))
    cosine = F.try_divide(dot("vector", "centre"), norm_product)
    is_near = cosine.between(
        math.cos(math.acos(threshold) / 2) + _ROUNDING_TOLERANCE,
        1 + _ROUNDING_TOLERANCE,
    )
    in_core = (F.col("is_crowded") & is_near.eqNullSafe(True)).alias("in_core")
    return store(
        with_centroid.select("root", "node", "copies", "vector", "is_crowded", in_core)
    )


def _count_crowded_links(
    members: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Compute exact counts of the links with a crowded endpoint within each component.

    Links inside a core need no comparison. For the others, the component is hash-partitioned into
    tiles: first the core, then the other crowded nodes, then the rest. Each task multiplies two
    tiles and returns counts, so node pairs are never materialized as rows.
    """

    def count_tiles(condition: Column) -> Column:
        return F.ceil(F.count_if(condition) / tile_rows)

    def assign_tile(start: Column, stop: Column) -> Column:
        return start + F.pmod(F.xxhash64("node"), stop - start)

    members = _with_core_flag(members, threshold)
    in_core = F.col("in_core")
    is_crowded = F.col("is_crowded")
    tile_counts = (
        count_tiles(in_core),
        count_tiles(is_crowded & ~in_core),
        count_tiles(~is_crowded),
    )
    tile_layouts = members.groupBy("root").agg(
        F.array(*accumulate(tile_counts)).alias("ends"),
        F.count_if(in_core).alias("core_nodes"),
        F.sum(F.when(in_core, F.col("copies"))).alias("core_rows"),
    )
    core_end, crowded_end, end = (F.col("ends")[i] for i in range(3))
    tiled = skew_join(members, tile_layouts, "root").withColumn(
        "tile",
        F.when(in_core, assign_tile(F.lit(0), core_end))
        .when(is_crowded, assign_tile(core_end, crowded_end))
        .otherwise(assign_tile(crowded_end, end)),
    )
    start = F.when(in_core, core_end).otherwise(0)
    stop = F.when(is_crowded, end).otherwise(crowded_end)
    partner = F.explode(F.when(start < stop, F.sequence(start, stop - 1))).alias(
        "partner"
    )
    paired = tiled.select("root", "node", "copies", "vector", "tile", partner)
    pair_key = F.struct(
        "root", F.least("tile", "partner"), F.greatest("tile", "partner")
    )

    def count_links(tile_pair: pa.Table) -> pa.Table:
        [(rows, matrix)] = unit_vectors(tile_pair)
        tile_ids = as_numpy(rows["tile"])
        in_lower = tile_ids == tile_ids.min()
        in_upper = tile_ids == tile_ids.max()
        weights = np.column_stack([np.ones(len(rows)), as_numpy(rows["copies"])])
        adjacency = matrix[in_lower] @ matrix[in_upper].T >= threshold
        if tile_ids.min() == tile_ids.max():
            # Either the tile is paired with itself, or its partner tile is empty.
            adjacency &= ~np.eye(len(rows), dtype=bool) & (
                tile_ids == as_numpy(rows["partner"])
            )
        degrees = np.zeros((len(rows), 2), np.int64)
        degrees[in_lower], degrees[in_upper] = (
            adjacency @ weights[in_upper],
            adjacency.T @ weights[in_lower],
        )
        return pa.table(
            {"node": rows["node"], "n_nodes": degrees[:, 0], "n_rows": degrees[:, 1]}
        )

    tile_degrees = map_groups(
        paired.withColumn("pair", pair_key), "pair", count_links, _DEGREE_SCHEMA
    )
    core_degrees = F.col("core_nodes") - 1, F.col("core_rows") - F.col("copies")
    return tile_degrees.union(tiled.where(in_core).select("node", *core_degrees))


def _resolve_components(
    nodes: DataFrame,
    graph: DataFrame,
    descent: NNDescent,
    tile_rows: int,
    all_crowded: bool = False,
) -> DataFrame:
    """Return each node with its ``component_id`` and its degree as ``n_nodes`` and ``n_rows``.

    ``n_listed`` counts the node's links with no crowded endpoint, which only the search can find.
    """
    endpoints = F.least("node", "neighbour"), F.greatest("node", "neighbour")
    links = store(
        graph.where(descent.is_link).select(*endpoints).toDF("left", "right").distinct()
    )
    crowded_flags = graph.where(F.col("place") == 1).select("node", "is_crowded")
    if all_crowded:
        crowded_flags = nodes.select("node", F.lit(True).alias("is_crowded"))
    members = store(
        label_components(nodes, links).join(crowded_flags, "node", "left").fillna(False)
    )
    bridges = find_bridges(members, descent.threshold, tile_rows)

    uncrowded = members.where(~F.col("is_crowded"))
    directed_links = links.toDF("node", "other").union(links.select("right", "left"))
    uncrowded_links = (
        directed_links.join(uncrowded, "node", "left_semi")
        .join(uncrowded.select(F.col("node").alias("other"), "copies"), "other")
        .select("node", F.lit(1), "copies", F.lit(1).alias("n_listed"))
    )
    count_cols = ["n_nodes", "n_rows", "n_listed"]
    # Merge components after counting: two tight clusters each have a core, but their union has none.
    degrees = (
        _count_crowded_links(members, descent.threshold, tile_rows)
        .union(bridges.drop("anchor"))
        .withColumn("n_listed", F.lit(0))
        .union(uncrowded_links)
        .groupBy("node")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
    )
    merged = members.drop("vector")
    if not bridges.isEmpty():
        merge_links = members.select("node", "root").union(
            bridges.select("node", "anchor")
        )
        merged = label_components(
            merged.drop("root"), merge_links.toDF("left", "right")
        )
    components = assign_component_ids(merged)
    return store(components.join(degrees, "node", "left").fillna(0, count_cols))


def _compute_exact_degrees(
    vectors: DataFrame, sample: pa.Table, threshold: float
) -> DataFrame:
    """Compute the exact degree (``true_nodes``) of each sampled node by scanning all vectors."""
    queries_by_dim = {
        matrix.shape[1]: (rows, matrix) for rows, matrix in unit_vectors(sample)
    }
    broadcast_queries = vectors.sparkSession.sparkContext.broadcast(queries_by_dim)

    def count_links(batches: Batches) -> Batches:
        for rows, matrix in (
            group for batch in batches for group in unit_vectors(batch)
        ):
            if matrix.shape[1] not in broadcast_queries.value:
                continue
            queries, query_matrix = broadcast_queries.value[matrix.shape[1]]
            counts = np.zeros(len(queries), np.int64)
            for row_slice in slice_by_size(
                np.full(len(rows), len(queries)), CELLS_PER_STEP
            ):
                adjacency = matrix[row_slice] @ query_matrix.T >= threshold
                adjacency &= as_numpy(rows["space"])[row_slice, None] == as_numpy(
                    queries["space"]
                )
                adjacency &= as_numpy(rows["node"])[row_slice, None] != as_numpy(
                    queries["node"]
                )
                counts += adjacency.sum(axis=0)
            batch_counts = pa.record_batch(
                {"node": as_numpy(queries["node"]), "count": counts}
            )
            yield batch_counts.filter(counts > 0)

    counts = map_batches(vectors, count_links, "node long, count long")
    return store(counts.groupBy("node").agg(F.sum("count").alias("true_nodes")))


def _estimate_recall(
    nodes: DataFrame,
    components: DataFrame,
    threshold: float,
    sample_size: int,
    max_rounds: int,
) -> tuple[float | None, int]:
    """Sample nodes in rounds until enough have links; return their mean recall and link count."""
    uncrowded = nodes.join(components.where("is_crowded"), "node", "left_anti")
    vectors = uncrowded.select(
        "node", "space", "vector", F.xxhash64("content").alias("draw")
    )
    unsampled = vectors
    recall_sum = 0.0
    n_linked = 0
    n_links = 0
    for _ in range(max_rounds):
        sample = unsampled.orderBy("draw").limit(sample_size).toArrow()
        exact_degrees = _compute_exact_degrees(vectors, sample, threshold)
        aggregates = (
            total(F.col("n_listed") / F.col("true_nodes")),
            F.count("*"),
            total("true_nodes"),
        )
        stats = (
            components.join(F.broadcast(exact_degrees), "node").agg(*aggregates).first()
        )
        recall_sum = recall_sum + stats[0]
        n_linked = n_linked + stats[1]
        n_links = n_links + stats[2]
        if n_linked >= MIN_AUDIT_LINKED or len(sample) < sample_size:
            break
        unsampled = vectors.where(F.col("draw") > sample["draw"][-1].as_py())
    return recall_sum / n_linked if n_linked else None, n_links


def link_near_duplicates(
    embeddings: DataFrame,
    descent: NNDescent = NNDescent(),
    min_recall: float = 0.98,
    audit_rows: int = 2000,
    max_audit_turns: int = 25,
    max_searches: int = 4,
    tile_rows: int = 2048,
) -> NearDuplicates:
    """Link near-duplicate ``embeddings`` (``vec_id``, ``embedding``, ``label``).

    Two vectors are linked if they have the same label and their cosine similarity, in double
    precision, is at least the threshold of ``descent``. Exact duplicates are searched as one node.
    A node is *crowded* if it has more links than fit in its neighbour list. Its links are computed
    exactly, and all of them count towards ``n_links`` and components.

    The approximate search may miss links between non-crowded nodes. To estimate recall, these are
    sampled ``audit_rows`` at a time and compared with all non-crowded nodes, until
    `MIN_AUDIT_LINKED` sampled nodes have a link or ``max_audit_turns`` rounds have run. The search
    resumes with new seeds until their mean recall reaches ``min_recall``. Links with a crowded
    endpoint are excluded, because a large cluster would mask any missed links. If recall is still
    too low after ``max_searches``, every node is treated as crowded, which is exact but quadratic
    within a label.

    A vector has no links if its label is null, or if it is null, empty, all zeros or contains a
    null or non-finite element. Vectors of different dimensions are never linked. Each input row is
    a separate vector and produces one output row, so duplicate rows link to each other. A null
    ``vec_id`` is never used as a component id and is not kept. Empty input returns no rows.

    Returns:
        The recall audit, and rows of ``vec_id``, ``n_links`` (other rows linked directly),
        ``component_id`` (the lowest ``vec_id`` in the connected component) and ``kept`` (whether
        ``vec_id`` equals ``component_id``).
    """
    prepared = _prepare_embeddings(embeddings)
    by_content = prepared.dropna(subset="content").groupBy("content")
    deduplicated = by_content.agg(
        F.count("*").alias("copies"),
        F.min("vec_id").alias("first_id"),
        *[F.first(name).alias(name) for name in ("space", "vector")],
    )
    nodes = store(deduplicated.withColumn("node", F.monotonically_increasing_id()))

    graph = None
    for seed in range(max_searches):
        graph = descent.search(nodes, seed, graph)
        components = _resolve_components(nodes, graph, descent, tile_rows)
        recall, n_links = _estimate_recall(
            nodes, components, descent.threshold, audit_rows, max_audit_turns
        )
        if not (is_low_recall := recall is not None and recall < min_recall):
            break
    if is_low_recall:
        logger.warning(
            "Audited recall is only %.3f; comparing all vectors instead", recall
        )
        components = _resolve_components(
            nodes, graph, descent, tile_rows, all_crowded=True
        )

    component_id = F.when(F.col("content").isNull(), F.col("vec_id")).otherwise(
        F.col("component_id")
    )
    result = skew_join(
        prepared.select("vec_id", "content"), components, "content", "left"
    ).select(
        "vec_id",
        F.coalesce(F.col("n_rows") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )
    return NearDuplicates(result, recall, n_links, is_low_recall)

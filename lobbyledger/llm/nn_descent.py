"""NN-descent (Dong, Charikar and Li, 2011) for finding neighbours above a cosine threshold.

Input vectors have the columns ``node``, ``space`` and ``vector``. Only vectors in the same space
are compared, and they share a dimension. The graph is an edge list of ``node``, ``neighbour`` and
their ``cosine`` similarity. An edge at or above the threshold is called a *link*.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lobbyledger.llm.arrays import (
    as_numpy,
    flatten_lists,
    matrix_to_list_array,
    owners,
    slice_by_size,
    run_bounds,
    splitmix64,
    rebatch_by_key,
)
from lobbyledger.llm.frames import Batches, map_batches, store
from lobbyledger.operators.joins import skew_join
from lobbyledger.operators.ranking import top_per_key
from lobbyledger.staging import release, repartition_for_parallelism

CELLS_PER_STEP = 1 << 20
_EDGE_SCHEMA = "node long, neighbour long, cosine double"


def unit_vectors(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Group rows by ``vector`` dimension and yield each group with its L2-normalized matrix."""
    dims = np.diff(flatten_lists(batch["vector"])[1])
    for dim in np.unique(dims):
        rows = batch.filter(dims == dim)
        matrix = flatten_lists(rows["vector"])[0].astype(np.float64).reshape(-1, dim)
        # Scaling by a power of two is exact and avoids overflow or underflow in the norm.
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        yield rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _sample_per_source(
    sources: np.ndarray, is_link: np.ndarray, sample_keys: np.ndarray, limit: int
) -> np.ndarray:
    """Return up to ``limit`` indices per source: links first, then by hashed ``sample_keys``."""
    hashes = (splitmix64(sample_keys) >> np.uint64(32)).view(np.int64)
    order = np.argsort((sources << 1 | ~is_link) << 32 | hashes)
    bounds = run_bounds(sources[order])
    return order[np.arange(len(order)) - bounds[owners(bounds)] < limit]


@dataclass(frozen=True)
class NNDescent:
    """NN-descent search steps and their parameters.

    Attributes:
        neighbours: Initial neighbour list capacity. It doubles whenever a list fills with links.
        max_neighbours: Maximum list capacity. A node with this many links is *crowded*: it keeps a
            random sample of them to stay connected to its cluster, and drops out of the search.
            Only these nodes lose discovered links, so the caller must compare them exactly.
        trees: Number of random projection trees used to initialize the graph.
        leaf_size: Maximum number of vectors compared pairwise in each leaf.
        max_rounds: Iteration limit. The search stops early once a round adds less than the
            fraction ``min_progress`` of the links between uncrowded nodes.
    """

    threshold: float = 0.98
    neighbours: int = 8
    max_neighbours: int = 32
    trees: int = 8
    leaf_size: int = 128
    max_rounds: int = 12
    min_progress: float = 0.001

    @property
    def is_link(self) -> Column:
        return F.col("cosine") >= self.threshold

    def search(
        self, vectors: DataFrame, seed: int, graph: DataFrame | None = None
    ) -> DataFrame:
        """Initialize a graph, or add seed edges to ``graph``, and refine until links converge."""
        graph = self.merge(graph, self.seeds(vectors, seed))
        for _ in range(self.max_rounds):
            graph, previous = (
                self.merge(graph, self.neighbours_of_neighbours(vectors, graph)),
                graph,
            )
            release(previous)
            crowded = (
                graph.where("is_crowded AND place = 1").select("node").toDF("neighbour")
            )
            links = graph.where(self.is_link & ~F.col("is_crowded"))
            uncrowded_links = skew_join(links, crowded, "neighbour", "left_anti")
            n_new, n_links = uncrowded_links.agg(
                F.count_if("is_new"), F.count("*")
            ).first()
            if n_new <= self.min_progress * n_links:
                break
        return graph

    def seeds(self, vectors: DataFrame, seed: int) -> DataFrame:
        """Generate candidate edges within the leaves of random projection trees.

        Sorting by the sign bits of 64 hyperplane projections makes each leaf contiguous. Splitting
        that order by rank gives evenly sized leaves, however tightly the vectors cluster.
        """

        def project(batches: Batches) -> Batches:
            for rows, matrix in (
                group for batch in batches for group in unit_vectors(batch)
            ):
                planes = np.random.default_rng(seed).normal(
                    size=(matrix.shape[1], 64 * self.trees)
                )
                paths = (
                    np.packbits(matrix @ planes > 0, axis=1)
                    .view(">i8")
                    .astype(np.int64)
                )
                yield rows.append_column("paths", matrix_to_list_array(paths))

        def join_within_leaves(batches: Batches) -> Batches:
            for rows, matrix in (
                group for batch in batches for group in unit_vectors(batch)
            ):
                bounds = run_bounds(as_numpy(rows["tree"]), as_numpy(rows["space"]))
                run, sizes = owners(bounds), np.diff(bounds)
                n_leaves = -(-sizes // self.leaf_size)
                leaf = (
                    (np.arange(len(rows)) - bounds[run]) * n_leaves[run] // sizes[run]
                )
                cutoffs = np.full(len(rows), -np.inf)
                all_new = np.ones(len(rows), bool)
                yield from self._local_join(
                    rows, matrix, run_bounds(run, leaf), cutoffs, all_new
                )

        vectors = vectors.select("node", "space", "vector")
        projected = map_batches(
            vectors, project, f"{vectors.schema.toDDL()}, paths array<long>"
        )
        exploded = projected.select(
            *vectors.columns, F.posexplode("paths").alias("tree", "path")
        )
        sort_keys = ["tree", "space", "path", F.xxhash64("node", "tree")]
        sorted_df = exploded.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        return map_batches(sorted_df, join_within_leaves, _EDGE_SCHEMA)

    def neighbours_of_neighbours(
        self, vectors: DataFrame, graph: DataFrame
    ) -> DataFrame:
        """Generate edges between each node's neighbours that would improve a neighbour list.

        Uses all forward neighbours and a sample of reverse neighbours, so groups stay small even
        for hub nodes. A pair is skipped unless at least one of its nodes is new to the group.
        """
        forward = graph.select("node", "neighbour", "is_new").toDF(
            "pivot", "node", "is_new"
        )
        reverse = graph.withColumnRenamed("neighbour", "pivot")
        order = [self.is_link.desc(), F.desc("is_new"), F.xxhash64("pivot", "node")]
        sampled = top_per_key(reverse, ["pivot"], order, self.neighbours, "turn")
        node_cutoffs = graph.where(F.col("place") == 1).select("node", "bar")
        members = skew_join(
            forward.union(sampled.select(forward.columns)),
            vectors.select("node", "vector").join(node_cutoffs, "node"),
            "node",
        )

        def join_neighbours(batches: Batches) -> Batches:
            for batch in rebatch_by_key(batches, "pivot"):
                # Deduplicate mutual neighbours by keeping the last row, which is new if either is.
                last_idx = (
                    run_bounds(as_numpy(batch["pivot"]), as_numpy(batch["node"]))[1:]
                    - 1
                )
                for rows, matrix in unit_vectors(batch.take(last_idx)):
                    group_bounds = run_bounds(as_numpy(rows["pivot"]))
                    cutoffs = as_numpy(rows["bar"])
                    is_new = as_numpy(rows["is_new"])
                    yield from self._local_join(
                        rows, matrix, group_bounds, cutoffs, is_new
                    )

        grouped = repartition_for_parallelism(members, "pivot").sortWithinPartitions(
            "pivot", "node", "is_new"
        )
        return map_batches(grouped, join_neighbours, _EDGE_SCHEMA)

    def merge(self, graph: DataFrame | None, candidates: DataFrame) -> DataFrame:
        """Keep each node's top existing and candidate edges, growing lists that fill with links.

        Each row also has the edge's rank (``place``) and ``is_new`` flag, the node's ``is_crowded``
        flag, and the cutoff (``bar``) that a cosine must exceed to enter its neighbour list.
        """
        edges = candidates.withColumn("is_new", F.lit(True))
        if graph is not None:
            edges = edges.union(graph.select(*candidates.columns, F.lit(False)))
        deduplicated = edges.groupBy("node", "neighbour").agg(
            F.max("cosine").alias("cosine"), F.min("is_new").alias("is_new")
        )
        order = [
            F.least("cosine", F.lit(self.threshold)).desc(),
            F.xxhash64("node", "neighbour"),
        ]
        ranked = top_per_key(
            deduplicated, ["node"], order, self.max_neighbours, "place"
        )

        window = Window.partitionBy("node")
        n_links = F.count_if(self.is_link).over(window)
        doublings = F.greatest(
            F.ceil(F.log2((n_links + 1) / self.neighbours)), F.lit(0)
        )
        capacity = F.least(
            self.neighbours * F.pow(2.0, doublings), F.lit(self.max_neighbours)
        )
        sized = ranked.withColumns(
            {"room": capacity, "is_crowded": n_links >= self.max_neighbours}
        )
        top_edges = sized.where(F.col("place") <= F.col("room"))
        worst = F.max(F.when(F.col("place") == F.col("room"), F.col("cosine"))).over(
            window
        )
        cutoff = F.when(F.col("is_crowded"), np.inf).otherwise(
            F.coalesce(worst, F.lit(-np.inf))
        )
        return store(top_edges.withColumn("bar", cutoff).drop("room"))

    def _local_join(
        self,
        rows: pa.RecordBatch,
        matrix: np.ndarray,
        group_bounds: np.ndarray,
        cutoffs: np.ndarray,
        is_new: np.ndarray,
    ) -> Batches:
        """Compare all pairs in each small group; yield each node's top edges above its cutoff."""
        nodes = as_numpy(rows["node"])
        sizes = np.diff(group_bounds)
        for size in np.unique(sizes[sizes > 1]):
            starts = group_bounds[:-1][sizes == size]
            for chunk in slice_by_size(
                np.full(len(starts), size * size), CELLS_PER_STEP
            ):
                members = starts[chunk, None] + np.arange(size)
                cosines = matrix[members] @ matrix[members].transpose(0, 2, 1)
                cosines[:, np.arange(size), np.arange(size)] = -np.inf
                kth = max(size - self.neighbours, 0)
                kth_cosine = np.partition(cosines, kth, axis=2)[:, :, kth, None]
                mask = cosines >= np.minimum(kth_cosine, self.threshold)
                mask &= cosines > cutoffs[members][:, :, None]
                mask &= is_new[members][:, :, None] | is_new[members][:, None, :]
                group, i, j = np.nonzero(mask)
                source = members[group, i]
                target = members[group, j]
                edges = pa.record_batch(
                    {
                        "node": nodes[source],
                        "neighbour": nodes[target],
                        "cosine": cosines[mask],
                    }
                )
                sample_keys = splitmix64(nodes[source]) + nodes[target].view(np.uint64)
                is_link = cosines[mask] >= self.threshold
                yield edges.take(
                    _sample_per_source(
                        source, is_link, sample_keys, self.max_neighbours
                    )
                )

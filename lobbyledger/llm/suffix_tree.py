"""Score documents with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Contexts are pruned only by the divergence test, so the tree grows with the corpus and is never
materialized on a single machine:

1. The most frequent contexts form the trunk, a size-bounded top of the tree that is broadcast.
2. Each text block is joined with the global counts of its words and (trunk context, word) pairs.
3. The trunk is fitted one depth at a time, using statistics aggregated across blocks.
4. Tokens are sharded by the branch at which their history leaves the trunk. All tokens of a branch
   land in one shard, which counts and tests the branch's contexts and scores the tokens locally.
"""

import math
from collections.abc import Callable
from dataclasses import replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lobbyledger.llm import arrays
from lobbyledger.llm.arrays import (
    as_numpy,
    matrix_to_list_array,
    pack_lists,
    run_bounds,
    unpack_lists,
)
from lobbyledger.llm.context_tree import (
    BOUNDARY,
    ROOT,
    STOP,
    WEIGHTS,
    DivergenceTest,
    TokenHistories,
    SharedContextTree,
    count_weights,
    distinct,
    extend_context_hashes,
    fit_and_score_branches,
    tokenize,
)
from lobbyledger.llm.frames import (
    BLOCK_BYTES,
    Batches,
    broadcast,
    count_blocks,
    repartition_evenly,
    map_batches,
    map_groups,
    shuffle_cleanup,
    store,
    text_or_empty,
)
from lobbyledger.llm.token_blocks import (
    Block,
    count_tokens,
    is_first_block,
    read_blocks,
)
from lobbyledger.staging import release, scratch_folder

# Each node adds 24 bytes to the broadcast.
MAX_SHARED_NODES = 2_000_000
# Process the shards in rounds so that only a fraction of the tokens is shuffled at a time.
_NUM_ROUNDS = 2
_SAMPLES_PER_NODE = 32
_BLOCKS_PER_FILE = 4

_TOKEN_SCHEMA = """block long, shard long,
    texts binary, words binary, plain binary, steps binary, counts binary"""
_SUBTOTAL_SCHEMA = (
    "block long, shard int, texts binary, scores binary, retained array<long>"
)
_SHARD_SCORES_SCHEMA = "block int, scores array<double>, retained array<long>"

# Trunk node indices, and a matrix of additive values with a row per statistic and a column per node.
_NodeStats = tuple[np.ndarray, np.ndarray]


class Scores(NamedTuple):
    """Per-document scores from a model trained on ``n_tokens`` tokens of ``n_types`` distinct types.

    Attributes:
        retained: The number of contexts in the tree, by depth (from 1) and index in `WEIGHTS`.
        trunk: The part of the tree that was broadcast.
    """

    rows: DataFrame
    n_tokens: int
    n_types: int
    retained: np.ndarray
    trunk: SharedContextTree


def _build_trunk_from_sample(
    texts: DataFrame, max_depth: int, block_bytes: int, max_nodes: int
) -> SharedContextTree:
    """Build the trunk from contexts whose count exceeds about a fifth of a prose block's tokens.

    Like range partition bounds, these contexts are estimated from a random sample. They only
    affect where a context is counted.
    """
    sample_rate = min(_SAMPLES_PER_NODE / (block_bytes / 32), 1)

    def sample_contexts(batches: Batches) -> Batches:
        for block in arrays.rebatch_by_bytes(batches, block_bytes):
            tokens = tokenize(block["text"])
            rng = np.random.default_rng(tokens.words[-8:])
            n_tokens = tokens.bounds[-1]
            positions = rng.integers(n_tokens, size=math.ceil(sample_rate * n_tokens))
            contexts = np.repeat(ROOT, len(positions))
            for depth in range(1, max_depth + 1):
                words = tokens.before(positions, depth)
                contexts = extend_context_hashes(contexts, words)
                yield pa.record_batch(
                    {"context": contexts, "depth": np.full(len(positions), depth)}
                )
                positions = positions[words != BOUNDARY]
                contexts = contexts[words != BOUNDARY]

    samples = map_batches(
        texts.select("text"), sample_contexts, "context long, depth long"
    )
    frequent = (
        samples.groupBy("context", "depth")
        .count()
        .where(F.col("count") >= _SAMPLES_PER_NODE)
    )
    top_contexts = (
        frequent.orderBy(F.desc("count"), "depth", "context").limit(max_nodes).toArrow()
    )
    return SharedContextTree(
        np.sort(as_numpy(top_contexts["context"])),
        int(as_numpy(top_contexts["depth"]).max(initial=0)),
    )


def _sum_by_node(
    blocks: DataFrame,
    trunk: SharedContextTree,
    compute_stats: Callable[[SharedContextTree, Block], _NodeStats],
    n_stats: int,
) -> _NodeStats:
    """Apply ``compute_stats`` to every block and sum the results by trunk node."""
    broadcast_trunk = broadcast(blocks.sparkSession, trunk)
    stat_columns = [f"figure_{i}" for i in range(n_stats)]

    def compute_partial_sums(batches: Batches) -> Batches:
        for _, block in read_blocks(batches):
            nodes, stats = compute_stats(broadcast_trunk.value, block)
            yield pa.record_batch(
                [nodes, *stats.astype(float)], ["node", *stat_columns]
            )

    schema = ", ".join(["node long", *[f"{name} double" for name in stat_columns]])
    sums = (
        map_batches(blocks, compute_partial_sums, schema)
        .groupBy("node")
        .sum(*stat_columns)
        .toArrow()
    )
    broadcast_trunk.unpersist()
    return as_numpy(sums["node"]), np.array(
        [as_numpy(column) for column in sums.columns[1:]]
    )


def _compute_node_totals(trunk: SharedContextTree, block: Block) -> _NodeStats:
    positions, nodes, _ = map(np.hstack, zip(*block.levels))
    nodes, local_indices = distinct(nodes)
    return (
        nodes,
        np.bincount(local_indices, block.learns[block.texts()[positions]])[None],
    )


def _compute_node_gains(
    trunk: SharedContextTree, block: Block, depth: int
) -> _NodeStats:
    level = block.levels[depth]
    nodes, local_indices = distinct(level.nodes)
    estimates = trunk.estimates(block.plain[block.stream[1:]], block.levels[:depth])
    is_training = block.learns[block.texts()[level.places]]
    return nodes, estimates.gains(
        level._replace(nodes=local_indices), is_training, trunk.total[nodes]
    )


def _fit_trunk(
    blocks: DataFrame, trunk: SharedContextTree, test: DivergenceTest
) -> tuple[SharedContextTree, np.ndarray]:
    """Return the trunk with fitted totals and weights, and its retained counts by depth and weight."""
    total, weight = np.zeros((2, len(trunk.contexts)))
    trunk = replace(trunk, total=total, weight=weight)
    retained = np.zeros((test.max_depth, len(WEIGHTS)), np.int64)
    if trunk.depth:
        nodes, sums = _sum_by_node(blocks, trunk, _compute_node_totals, 1)
        total[nodes] = sums[0]
    for depth in range(trunk.depth):
        nodes, gains = _sum_by_node(
            blocks, trunk, partial(_compute_node_gains, depth=depth), len(WEIGHTS)
        )
        weight[nodes] = test.weights(gains, total[nodes])
        retained[depth] = count_weights(weight[nodes])
    return trunk, retained


def _route_tokens_to_shards(
    batches: Batches, n_nodes: int, test: DivergenceTest, n_shards: int, turn: int
) -> Batches:
    """Yield one row of packed tokens per (block, shard) pair for the shards in round ``turn``.

    The ``texts`` column encodes ``2 * text_index + is_training`` for each token.
    """
    for block_id, block in read_blocks(batches):
        steps, counts, branches = block.trace(n_nodes, test)
        shards = np.where(
            branches == STOP, block_id, arrays.splitmix64(branches) % n_shards
        )
        shards = shards.astype(np.min_scalar_type(n_shards))
        positions = np.flatnonzero(shards % _NUM_ROUNDS == turn)
        positions = positions[np.argsort(shards[positions], kind="stable")]
        bounds = run_bounds(shards[positions])
        text_indices = block.texts()[positions]
        steps = steps.T[positions].ravel()
        step_bounds = bounds * test.max_depth
        trunk_step_indices = np.flatnonzero((steps != STOP) & (steps <= n_nodes))
        counts = counts[
            trunk_step_indices % test.max_depth,
            positions[trunk_step_indices // test.max_depth],
        ]
        words = block.stream[positions + 1]
        yield pa.record_batch(
            {
                "block": np.full(len(bounds) - 1, block_id),
                "shard": shards[positions[bounds[:-1]]].astype(np.int64) // _NUM_ROUNDS,
                "texts": pack_lists(
                    2 * text_indices + block.learns[text_indices],
                    bounds,
                    ascending=True,
                ),
                "words": pack_lists(block.ids[words], bounds),
                "plain": pack_lists(block.plain[words], bounds),
                "steps": pack_lists(steps, step_bounds),
                "counts": pack_lists(
                    counts, np.searchsorted(trunk_step_indices, step_bounds)
                ),
            }
        )


def _score_shard(
    rows: pa.Table, trunk: SharedContextTree, test: DivergenceTest
) -> pa.Table:
    """Return one row per block with the log10 probability of each text's tokens in this shard."""
    rows = rows.sort_by("block")
    text_keys, bounds = unpack_lists(rows["texts"], ascending=True)
    words, unigram_counts, steps, counts = (
        unpack_lists(rows[name])[0] for name in ("words", "plain", "steps", "counts")
    )
    histories = TokenHistories(
        words, unigram_counts, text_keys % 2 == 1, steps.reshape(len(words), -1), counts
    )
    probabilities, retained = fit_and_score_branches(trunk, test, histories)
    text_bounds = run_bounds(arrays.owners(bounds), text_keys)
    scores = arrays.list_sums(np.log10(probabilities), text_bounds)
    bounds = np.searchsorted(text_bounds, bounds)
    retained_bounds = arrays.sizes_to_bounds(retained.size * is_first_block(rows))
    return pa.table(
        {
            "block": rows["block"],
            "shard": rows["shard"],
            "texts": pack_lists(
                text_keys[text_bounds[:-1]] // 2, bounds, ascending=True
            ),
            "scores": arrays.binary_array(scores, bounds * scores.itemsize),
            "retained": arrays.list_array(retained.ravel(), retained_bounds),
        }
    )


def _score_in_rounds(
    blocks: DataFrame, trunk: SharedContextTree, test: DivergenceTest, n_shards: int
) -> list[DataFrame]:
    """Return one DataFrame per round with the partial ``scores`` of each block's texts."""
    broadcast_trunk = broadcast(blocks.sparkSession, trunk)
    n_nodes = len(trunk.contexts)

    def score_shard(rows: pa.Table) -> pa.Table:
        return _score_shard(rows, broadcast_trunk.value, test)

    def sum_block_scores(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("shard")
        text_indices = unpack_lists(rows["texts"], ascending=True)[0]
        scores = np.bincount(
            text_indices, arrays.flatten_bytes(rows["scores"])[0].view(float)
        )
        retained = arrays.flatten_lists(rows["retained"])[0].reshape(
            -1, test.max_depth * len(WEIGHTS)
        )
        sums = {"scores": scores[None], "retained": retained.sum(axis=0, keepdims=True)}
        return pa.table(
            {"block": rows["block"][:1]}
            | {name: matrix_to_list_array(matrix) for name, matrix in sums.items()}
        )

    round_dfs = []
    for round_index in range(min(_NUM_ROUNDS, n_shards)):
        route_tokens = partial(
            _route_tokens_to_shards,
            n_nodes=n_nodes,
            test=test,
            n_shards=n_shards,
            turn=round_index,
        )
        tokens = repartition_evenly(
            map_batches(blocks, route_tokens, _TOKEN_SCHEMA), "shard"
        )
        subtotals = repartition_evenly(
            map_groups(tokens, "shard", score_shard, _SUBTOTAL_SCHEMA), "block"
        )
        round_dfs.append(
            store(
                map_groups(subtotals, "block", sum_block_scores, _SHARD_SCORES_SCHEMA)
            )
        )
    broadcast_trunk.unpersist()
    return round_dfs


def score_documents(
    documents: DataFrame,
    is_training: Column | bool = True,
    test: DivergenceTest = DivergenceTest(),
    block_bytes: int = BLOCK_BYTES,
    max_trunk_nodes: int = MAX_SHARED_NODES,
) -> Scores:
    """Fit a suffix tree on the rows where ``is_training`` is true, and use it to score all rows.

    Each ``text`` is tokenized into words, with A-Z lower-cased, followed by an end token. Words are
    identified by 62-bit hashes. The root is a unigram model with add-one smoothing, and ``test``
    decides which longer contexts to retain. Each token is scored using its longest retained
    context. To train on one corpus and score another, pass their union.

    A null or empty text contains only the end token. Duplicate rows are each counted and returned,
    even when ``doc_id`` is null. Other columns are ignored, and an empty input returns no rows.
    Without training text every token has probability 1, as only the unknown word can be predicted.

    A task holds the tokens of about ``block_bytes`` of text, or of one document if that is longer.
    Once the trunk reaches its size limit, a branch may hold ``max_depth / max_trunk_nodes`` of all
    tokens. Neither ``block_bytes`` nor ``max_trunk_nodes`` changes the result.

    Returns:
        Rows of ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), and the log10
        probability under the root alone (``base_score``) and under the tree (``score``).
    """
    spark = documents.sparkSession
    training_flag = F.lit(is_training).eqNullSafe(True).alias("learns")
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text"), training_flag
    )
    n_blocks = count_blocks(texts, block_bytes)
    trunk = _build_trunk_from_sample(
        texts, test.max_depth, block_bytes, max_trunk_nodes
    )
    with scratch_folder(spark, "tokens") as staging_dir:
        token_counts = count_tokens(texts, trunk, n_blocks)
        # Cap the rows per file: the Parquet reader loads thousands per batch, and these are large.
        with shuffle_cleanup(spark):
            writer = token_counts.write.option("maxRecordsPerFile", _BLOCKS_PER_FILE)
            writer.parquet(staging_dir, compression="zstd")
        token_counts = spark.read.schema(token_counts.schema).parquet(staging_dir)
        blocks = token_counts.select("block", "packed")
        doc_stats = token_counts.select("block", F.posexplode("documents")).select(
            "block", "pos", "col.*"
        )
        n_tokens = doc_stats.where("learns").agg(F.sum("n_tokens")).first()[0] or 0
        n_types = token_counts.agg(F.sum("n_types")).first()[0] or 0

        trunk, retained = _fit_trunk(
            blocks, replace(trunk, root_size=n_tokens + n_types), test
        )
        round_dfs = _score_in_rounds(blocks, trunk, test, n_blocks)
        round_totals = reduce(DataFrame.union, round_dfs)
        scores_by_doc = round_totals.select("block", F.posexplode("scores")).groupBy(
            "block", "pos"
        )
        base_score = F.col("log_counts") - F.col("n_tokens") * math.log10(
            trunk.root_size + 1
        )
        scored_docs = doc_stats.join(
            scores_by_doc.agg(F.sum("col").alias("score")), ["block", "pos"]
        )
        scored_docs = scored_docs.withColumn("base_score", base_score)
        rows = store(
            scored_docs.select("doc_id", "n_tokens", "n_known", "base_score", "score")
        )
    for index, count in (
        round_totals.select(F.posexplode("retained"))
        .groupBy("pos")
        .sum("col")
        .collect()
    ):
        retained.flat[index] += count
    for round_df in round_dfs:
        release(round_df)
    return Scores(rows, n_tokens, n_types, retained, trunk)

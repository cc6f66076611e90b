"""Token blocks annotated with the global counts of their words and (trunk context, word) pairs.

The counts are too large for one machine, so they are sharded by hash. Each block pre-aggregates its
counts by key and exchanges one packed row with each shard, so frequent words do not become hot keys.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lobbyledger.llm.arrays import (
    as_numpy,
    list_array,
    list_sums,
    pack_lists,
    run_bounds,
    unpack_lists,
)
from lobbyledger.llm.context_tree import (
    BOUNDARY,
    STOP,
    DivergenceTest,
    Level,
    SharedContextTree,
    extend_context_hashes,
    tokenize,
)
from lobbyledger.llm.frames import (
    Batches,
    broadcast,
    repartition_evenly,
    repartition_into_blocks,
    map_cogroups,
    map_groups,
)

_COUNT_REQUEST_SCHEMA = "block int, shard long, keys binary, counts binary"
_COUNT_RESPONSE_SCHEMA = "block int, shard int, counts binary, ids binary, n_types long"
_BLOCK_SCHEMA = """block int, n_types long, packed array<binary>, documents array<struct<
    doc_id: long, learns: boolean, n_tokens: long, n_known: long, log_counts: double>>"""


class Block(NamedTuple):
    """A block of tokenized texts, with the same ``stream`` layout as `Tokens`.

    Attributes:
        learns: For each text, 1 if it is a training text.
        ids, plain: For each word, its global id and its unigram count over all training texts.
        levels: For each depth, the tokens whose contexts are in the trunk.
    """

    stream: np.ndarray
    learns: np.ndarray
    ids: np.ndarray
    plain: np.ndarray
    levels: list[Level]

    def packed(self) -> pa.ListArray:
        *arrays, levels = self
        for positions, nodes, counts in levels:
            arrays += [np.diff(positions, prepend=0), nodes, counts]
        parts = [pack_lists(values, np.array([0, len(values)])) for values in arrays]
        return list_array(pa.concat_arrays(parts), [0, len(parts)])

    def texts(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.cumsum(self.stream[:-1] == BOUNDARY) - 1

    def trace(self, n_nodes: int, test: DivergenceTest) -> tuple[np.ndarray, ...]:
        """Return the `TokenHistories` steps and counts by depth and token, and each token's branch.

        A history is truncated at a word that is too rare to be in any tested context. All tokens
        in a branch share one branch id; tokens that never leave the trunk get `STOP`.
        """
        prev_words = self.stream[:-1]
        steps, counts = np.zeros((2, test.max_depth + 1, len(prev_words)), np.int64)
        steps[0] = np.where(self.plain >= test.min_count, n_nodes + 1 + self.ids, STOP)[
            prev_words
        ]
        can_extend = (steps[0] != STOP) & (prev_words != BOUNDARY)
        for depth in range(1, test.max_depth):
            steps[depth, 1:] = steps[depth - 1, :-1] * can_extend[1:]
        branches = steps[0].copy()
        for depth, (positions, nodes, level_counts) in enumerate(self.levels):
            next_steps = steps[depth + 1, positions]
            branches[positions] = np.where(
                next_steps == STOP, STOP, next_steps * n_nodes + nodes
            )
            steps[depth, positions], counts[depth, positions] = nodes + 1, level_counts
        return steps[:-1], counts[:-1], branches


def read_blocks(batches: Batches) -> Iterator[tuple[int, Block]]:
    """Deserialize each `count_tokens` row into its block id and `Block`."""
    for batch in batches:
        for block_id, packed in zip(batch["block"].to_pylist(), batch["packed"]):
            parts = [
                unpack_lists(packed.values[i : i + 1])[0] for i in range(len(packed))
            ]
            levels = map(Level, map(np.cumsum, parts[4::3]), parts[5::3], parts[6::3])
            yield block_id, Block(*parts[:4], list(levels))


class _CountKeys:
    """A block's aggregation keys: even for words, odd for (trunk context, word) pairs.

    Attributes:
        keys: The sorted distinct keys. Their high bits determine the shard.
        entries: Index arrays into ``keys``: one for the words, then one for the tokens of each
            item in ``paths``.
    """

    def __init__(self, texts: pa.Table, trunk: SharedContextTree):
        self.tokens = tokens = tokenize(texts["text"])
        self.paths = trunk.walk(tokens)
        key_arrays = [2 * tokens.words]
        for positions, nodes in self.paths:
            key_arrays.append(
                2
                * extend_context_hashes(
                    trunk.contexts[nodes], tokens.before(positions, 0)
                )
                + 1
            )
        self.keys, key_indices = np.unique(np.hstack(key_arrays), return_inverse=True)
        self.entries = np.split(key_indices, np.cumsum(list(map(len, key_arrays)))[:-1])


def _build_count_requests(
    texts: pa.Table, trunk: SharedContextTree, n_shards: int
) -> pa.Table:
    count_keys = _CountKeys(texts, trunk)
    is_training = np.repeat(
        as_numpy(texts["learns"]), np.diff(count_keys.tokens.bounds)
    )
    word_indices, *path_indices = count_keys.entries
    training_indices = [
        indices[is_training[positions]]
        for indices, (positions, _) in zip(path_indices, count_keys.paths)
    ]
    training_indices.append(word_indices[count_keys.tokens.stream[1:][is_training]])
    counts = np.bincount(np.hstack(training_indices), minlength=len(count_keys.keys))
    shards = (count_keys.keys >> 32) * n_shards >> 31
    bounds = run_bounds(shards)
    return pa.table(
        {
            "block": pa.repeat(texts["block"][0], len(bounds) - 1),
            "shard": shards[bounds[:-1]],
            "keys": pack_lists(count_keys.keys, bounds, ascending=True),
            "counts": pack_lists(counts, bounds),
        }
    )


def _aggregate_shard_counts(requests: pa.Table, n_shards: int) -> pa.Table:
    """Sum a shard's counts by key and assign word ids, with smaller ids for more frequent words."""
    keys, bounds = unpack_lists(requests["keys"], ascending=True)
    keys, key_indices = np.unique(keys, return_inverse=True)
    counts = np.bincount(key_indices, unpack_lists(requests["counts"])[0]).astype(
        np.int64
    )
    word_indices = np.flatnonzero(keys % 2 == 0)
    ids = np.zeros(len(keys), np.int64)
    frequency_order = word_indices[np.argsort(-counts[word_indices], kind="stable")]
    ids[frequency_order] = (
        np.arange(len(word_indices)) * n_shards + requests["shard"][0].as_py()
    )
    return pa.table(
        {
            "block": requests["block"],
            "shard": requests["shard"],
            "counts": pack_lists(counts[key_indices], bounds),
            "ids": pack_lists(ids[key_indices], bounds),
            "n_types": np.count_nonzero(counts[word_indices])
            * is_first_block(requests),
        }
    )


def is_first_block(rows: pa.Table) -> np.ndarray:
    """Return a 0/1 mask for the lowest block id, so shard-level statistics are emitted only once."""
    block_ids = as_numpy(rows["block"])
    return (block_ids == block_ids.min()).astype(np.int64)


def _build_block(
    texts: pa.Table, responses: pa.Table, trunk: SharedContextTree
) -> pa.Table:
    count_keys, responses = _CountKeys(texts, trunk), responses.sort_by("shard")
    counts, ids = (unpack_lists(responses[name])[0] for name in ("counts", "ids"))
    (_, stream, bounds), (word_indices, *path_indices) = (
        count_keys.tokens,
        count_keys.entries,
    )
    levels = [
        Level(*path, counts[indices])
        for path, indices in zip(count_keys.paths, path_indices)
    ]
    block = Block(
        stream,
        as_numpy(texts["learns"]),
        ids[word_indices],
        counts[word_indices],
        levels,
    )
    documents = pa.record_batch(
        {
            "doc_id": texts["doc_id"].combine_chunks(),
            "learns": block.learns,
            "n_tokens": np.diff(bounds),
            "n_known": list_sums((block.plain > 0)[stream[1:]], bounds, np.int64),
            "log_counts": list_sums(np.log10(block.plain + 1)[stream[1:]], bounds),
        }
    )
    return pa.table(
        {
            "block": texts["block"][:1],
            "n_types": [as_numpy(responses["n_types"]).sum()],
            "packed": block.packed(),
            "documents": list_array(documents.to_struct_array(), [0, len(documents)]),
        }
    )


def count_tokens(
    texts: DataFrame, trunk: SharedContextTree, n_blocks: int
) -> DataFrame:
    """Partition ``texts`` (``doc_id``, ``text``, ``learns``) into blocks and attach global counts.

    Returns:
        One row per ``block``, with a ``packed`` `Block` and its ``documents`` in order. A document's
        ``log_counts`` is the sum of ``log10(count + 1)`` over its tokens. Summing ``n_types`` over
        all rows gives the training vocabulary size.
    """
    broadcast_trunk = broadcast(texts.sparkSession, trunk)

    def build_requests(block: pa.Table) -> pa.Table:
        return _build_count_requests(block, broadcast_trunk.value, n_blocks)

    def aggregate_counts(shard_requests: pa.Table) -> pa.Table:
        return _aggregate_shard_counts(shard_requests, n_blocks)

    def build_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        return _build_block(block, block_responses, broadcast_trunk.value)

    blocks = repartition_into_blocks(texts, n_blocks)
    requests = repartition_evenly(
        map_groups(blocks, "block", build_requests, _COUNT_REQUEST_SCHEMA), "shard"
    )
    responses = repartition_evenly(
        map_groups(requests, "shard", aggregate_counts, _COUNT_RESPONSE_SCHEMA), "block"
    )
    return map_cogroups(blocks, responses, "block", build_block, _BLOCK_SCHEMA)

"""Task-local computations for fitting and scoring a probabilistic suffix tree.

Each node is a context. The root is the empty context, and each child extends its parent by one
preceding word. The few contexts with too many tokens for a single task form the *shared tree*. Every
other child of the root or of a shared node starts a *branch*, which one task fits from all of its
tokens. Shared and branch contexts use the same divergence test.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from lobbyledger.llm.arrays import as_numpy, find, splitmix64, split_words

WHITE_SPACE = b" \t\n\v\f\r"
# End-of-text token, also used as the context before a text's first word.
BOUNDARY = 0
# Hash of the empty context.
ROOT = np.ones(1, np.int64)
# Sentinel step that marks the end of a token's history.
STOP = 0
# Candidate interpolation weights for a context's own frequencies.
WEIGHTS = (0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.65, 0.8, 0.9, 0.97)


class Tokens(NamedTuple):
    """Texts encoded as a single ``stream`` of indices into ``words``, an array of 62-bit hashes.

    The stream has a boundary token at the start and after each text. Text ``i`` consists of the
    tokens ``stream[1:][bounds[i]:bounds[i + 1]]``.
    """

    words: np.ndarray
    stream: np.ndarray
    bounds: np.ndarray

    def before(self, positions: np.ndarray, distance: int) -> np.ndarray:
        """Return the hashes of the words ``distance`` tokens before ``positions``."""
        return self.words[self.stream[positions + 1 - distance]]


def tokenize(texts: pa.Array) -> Tokens:
    words = split_words(texts, WHITE_SPACE)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_numpy(words.vocabulary)), np.uint64
    )
    hashes = (hashes >> np.uint64(2)).view(np.int64)
    stream = np.insert(words.codes + 1, words.bounds, BOUNDARY)
    return Tokens(
        np.append(BOUNDARY, hashes), stream, words.bounds + np.arange(len(words.bounds))
    )


def extend_context_hashes(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the 62-bit hash of each context extended by one word."""
    return (
        splitmix64(splitmix64(contexts) + words.view(np.uint64)) >> np.uint64(2)
    ).view(np.int64)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``keys`` by hashing, returning the distinct keys and the inverse indices."""
    encoded = pa.array(keys).dictionary_encode()
    return as_numpy(encoded.dictionary), as_numpy(encoded.indices).astype(np.int64)


class Level(NamedTuple):
    """Token positions (``places``), their context nodes at one depth, and their n-gram counts."""

    places: np.ndarray
    nodes: np.ndarray
    counts: np.ndarray

    def where(self, mask: np.ndarray) -> "Level":
        indices = np.flatnonzero(mask)
        return Level(self.places[indices], self.nodes[indices], self.counts[indices])


class Estimates(NamedTuple):
    """Each token's smoothed probability, from the full counts and from leave-one-out counts."""

    full: np.ndarray
    left_out: np.ndarray

    def gains(
        self, level: Level, occurrences: np.ndarray, totals: np.ndarray
    ) -> np.ndarray:
        """Return log-likelihood gains by weight and node, counting each token ``occurrences`` times.

        Uses leave-one-out estimates. Raw frequencies would make any sparse context look
        informative, since most words follow it at most once.
        """
        singleton_counts = np.bincount(
            level.nodes, occurrences * (level.counts == 1), len(totals)
        )
        is_repeated = (level.counts > 1) & (occurrences > 0)
        (positions, nodes, counts), occurrences = (
            level.where(is_repeated),
            occurrences[is_repeated],
        )
        relative_change = (counts - 1) / (totals[nodes] - 1) / self.left_out[
            positions
        ] - 1
        repeated_gains = [
            np.bincount(nodes, occurrences * np.log1p(w * relative_change), len(totals))
            for w in WEIGHTS
        ]
        return np.outer(np.log1p(-np.array(WEIGHTS)), singleton_counts) + repeated_gains

    def mix(self, level: Level, totals: np.ndarray, weights: np.ndarray) -> None:
        """Interpolate the estimates in place with the frequencies of the retained contexts."""
        positions, nodes, counts = level.where(weights[level.nodes] > 0)
        totals, weights = totals[nodes], weights[nodes]
        self.full[positions] += weights * (counts / totals - self.full[positions])
        self.left_out[positions] += weights * (
            (counts - 1) / (totals - 1) - self.left_out[positions]
        )


@dataclass(frozen=True)
class DivergenceTest:
    """Criteria for retaining contexts of up to ``max_depth`` words, for any corpus size.

    A context is tested if at least ``min_count`` training tokens follow it. Its frequencies are
    interpolated with its parent's smoothed distribution, using the weight with the best leave-one-out
    likelihood. It is retained if the result diverges from the parent by at least ``min_divergence``
    nats per token and ``min_gain`` in total.
    """

    max_depth: int = 3
    min_count: int = 8
    min_divergence: float = 0.01
    min_gain: float = 3.0

    def __post_init__(self):
        if self.max_depth < 1 or self.min_count < 2:
            raise ValueError(
                "A tested context needs a word, and two tokens to leave one out"
            )

    def weights(self, gains: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Return the interpolation weight of each context, or 0 if it is not retained."""
        diverges = gains.max(axis=0) >= np.maximum(
            self.min_divergence * totals, self.min_gain
        )
        return np.take(WEIGHTS, gains.argmax(axis=0)) * (
            diverges & (totals >= self.min_count)
        )


def count_weights(weights: np.ndarray) -> np.ndarray:
    return np.array([np.count_nonzero(weights == weight) for weight in WEIGHTS])


@dataclass(frozen=True)
class SharedContextTree:
    """The most frequent contexts, shared by all tasks.

    Attributes:
        contexts: Sorted context hashes. A *node* is an index into this array.
        depth: Number of words in the longest context.
        root_size: Number of training tokens plus the number of distinct training tokens.
        total: Number of training tokens that follow each node.
        weight: Interpolation weight of each node's own frequencies. Its parent gets the remainder.
    """

    contexts: np.ndarray
    depth: int
    root_size: int = 0
    total: np.ndarray | None = None
    weight: np.ndarray | None = None

    def walk(self, tokens: Tokens) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return, for each depth, the positions and nodes of tokens whose context is in this tree."""
        positions = np.arange(len(tokens.stream) - 1)
        paths = []
        nodes = find(self.contexts, extend_context_hashes(ROOT, tokens.words))[
            tokens.stream[:-1]
        ]
        for depth in range(1, self.depth + 1):
            positions = positions[nodes >= 0]
            nodes = nodes[nodes >= 0]
            paths.append((positions, nodes))
            can_extend = tokens.before(positions, depth) != BOUNDARY
            positions = positions[can_extend]
            parent_hashes = self.contexts[nodes[can_extend]]
            nodes = find(
                self.contexts,
                extend_context_hashes(
                    parent_hashes, tokens.before(positions, depth + 1)
                ),
            )
        return paths

    def estimates(self, plain: np.ndarray, levels: list[Level]) -> Estimates:
        """Apply add-one smoothing to the unigram counts ``plain``, then interpolate ``levels``."""
        estimates = Estimates(
            (plain + 1) / (self.root_size + 1), plain / max(self.root_size, 1)
        )
        for level in levels:
            estimates.mix(level, self.total, self.weight)
        return estimates


class TokenHistories(NamedTuple):
    """Per-token data needed to fit and score branches without the source texts.

    Attributes:
        words, plain: Each token's word ID and its unigram count across all training texts.
        learns: Whether the token is a training token.
        steps: One row per token, most recent word first. Each step is `STOP`, a shared node index
            plus one, or a word ID offset past those values.
        counts: How often the token follows the context at each shared step, in row-major order.
    """

    words: np.ndarray
    plain: np.ndarray
    learns: np.ndarray
    steps: np.ndarray
    counts: np.ndarray


def fit_and_score_branches(
    shared_tree: SharedContextTree, test: DivergenceTest, histories: TokenHistories
) -> tuple[np.ndarray, np.ndarray]:
    """Count and test the contexts of complete branches, and score their tokens.

    Returns:
        Each token's probability, and the number of retained contexts by depth and weight.
    """
    words, unigram_counts, is_training, steps, counts = histories
    n_nodes = len(shared_tree.contexts)
    in_shared_tree = (steps != STOP) & (steps <= n_nodes)
    positions, depths = np.nonzero(in_shared_tree)
    shared_contexts = Level(positions, steps[positions, depths] - 1, counts)
    estimates = shared_tree.estimates(
        unigram_counts,
        [shared_contexts.where(depths == d) for d in range(shared_tree.depth)],
    )

    parents = np.zeros(len(words), np.int64)
    retained_counts = []
    for step, is_shared in zip(steps.T, in_shared_tree.T):
        positions = np.flatnonzero((step > n_nodes) & (parents >= 0))
        contexts, nodes = distinct(
            step[positions] * (parents.max() + 1) + parents[positions]
        )
        totals = np.bincount(nodes[is_training[positions]], minlength=len(contexts))
        is_tested = totals >= test.min_count
        indices = np.flatnonzero(is_tested[nodes])
        positions = positions[indices]
        nodes = np.cumsum(is_tested)[nodes[indices]] - 1
        totals = totals[is_tested]

        ngrams, ngram_ids = distinct(words[positions] * len(totals) + nodes)
        ngram_counts = np.bincount(
            ngram_ids[is_training[positions]], minlength=len(ngrams)
        )
        representatives = np.empty(len(ngrams), np.int64)
        representatives[ngram_ids] = np.arange(len(ngram_ids))
        gains = estimates.gains(
            Level(positions[representatives], nodes[representatives], ngram_counts),
            ngram_counts,
            totals,
        )
        weights = test.weights(gains, totals)
        estimates.mix(Level(positions, nodes, ngram_counts[ngram_ids]), totals, weights)
        retained_counts.append(count_weights(weights))

        parents = np.where(is_shared, step, -1)
        parents[positions] = n_nodes + 1 + nodes
    return estimates.full, np.array(retained_counts)

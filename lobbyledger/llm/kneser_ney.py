"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998) stored as sorted hash arrays.

Each n-gram is a row in a matrix of code points, in text order.
"""

from dataclasses import dataclass

import numpy as np

from lobbyledger.llm.arrays import find

# Unigrams back off to a uniform distribution over the Basic Multilingual Plane.
ALPHABET_SIZE = 1 << 16
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash each n-gram to a 64-bit key that also distinguishes n-grams of different lengths."""
    keys = np.ones(len(ngrams), np.uint64)
    for characters in ngrams.T:
        keys *= _HASH_FACTOR
        keys += characters
    return keys.view(np.int64)


def _estimate_discount(counts: np.ndarray) -> float:
    n1 = np.count_nonzero(counts == 1)
    n2 = np.count_nonzero(counts == 2)
    return n1 / (n1 + 2 * n2) if n1 and n2 else 0.75


def _sorted_by_key(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, values = map(np.hstack, zip(*parts))
    order = np.argsort(keys)
    return keys[order], values[order]


@dataclass(frozen=True)
class CharacterModel:
    """Character n-gram model with interpolated Kneser-Ney smoothing.

    ``P(c | context) = share(context + c) + backoff(context) * P(c | shorter context)``.

    Attributes:
        grams, shares: Sorted n-gram hashes of all orders and their discounted probabilities.
        contexts, backoffs: Sorted context hashes and their backoff weights.
    """

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray

    @classmethod
    def estimate(cls, ngrams: np.ndarray, counts: np.ndarray) -> "CharacterModel":
        """Estimate a model from the distinct highest-order n-grams and their counts."""
        discounted_probs, backoffs = [], []
        while ngrams.shape[1]:
            discount = _estimate_discount(counts)
            contexts, context_idx = np.unique(
                hash_ngrams(ngrams[:, :-1]), return_inverse=True
            )
            totals = np.bincount(context_idx, counts)
            discounted_probs.append(
                (hash_ngrams(ngrams), (counts - discount) / totals[context_idx])
            )
            backoffs.append((contexts, discount * np.bincount(context_idx) / totals))
            # Lower orders use continuation counts: the number of distinct preceding characters.
            suffixes = ngrams[:, 1:]
            _, idx, counts = np.unique(
                hash_ngrams(suffixes), return_index=True, return_counts=True
            )
            ngrams = suffixes[idx]
        return cls(*_sorted_by_key(discounted_probs), *_sorted_by_key(backoffs))

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last character given its context."""
        probability = np.full(len(ngrams), 1 / ALPHABET_SIZE)
        for order in range(1, ngrams.shape[1] + 1):
            context_idx = find(self.contexts, hash_ngrams(ngrams[:, -order:-1]))
            ngram_idx = find(self.grams, hash_ngrams(ngrams[:, -order:]))
            probability *= np.where(context_idx >= 0, self.backoffs[context_idx], 1)
            probability += np.where(ngram_idx >= 0, self.shares[ngram_idx], 0)
        return probability

"""Prefix-free parsing and suffix array construction for its dictionary (Boucher et al., 2019).

A *trigger* is a window of `WINDOW` bytes whose rolling hash is below a threshold. A *phrase* spans
from one trigger to the end of the next, so adjacent phrases overlap by one window. Text boundaries
also act as triggers. Identical substrings are split the same way regardless of their position.

Triggers occur only at phrase boundaries, so the phrase suffixes longer than a window form a
prefix-free set. Two text suffixes can therefore be ordered by their phrase suffixes, with ties
broken by the phrases that follow.
"""

from typing import NamedTuple

import numpy as np

from lobbyledger.llm.arrays import run_bounds, splitmix64

WINDOW = 8
# On average, one in every TRIGGER_SPACING windows is a trigger.
TRIGGER_SPACING = 12
_BYTES_PER_STEP = 1 << 17
_BASE = 0x01000193
_WORD = 8


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return the 32-bit Karp-Rabin hash of each window of ``width`` bytes (a power of two)."""
    chunks = [np.zeros(0, np.uint32)]
    for start in range(0, len(data) - width + 1, _BYTES_PER_STEP):
        hashes = data[start : start + _BYTES_PER_STEP + width - 1].astype(np.uint32)
        span = 1
        while span < width:
            hashes = (
                hashes[:-span] * np.uint32(pow(_BASE, span, 1 << 32)) + hashes[span:]
            )
            span *= 2
        chunks.append((hashes + np.uint32(1)) * np.uint32(0x9E3779B1))
    return np.hstack(chunks)


class PrefixFreeParse(NamedTuple):
    """Phrase ``starts`` and ``ends`` in text order; ``bounds`` delimits each text's phrases."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def parse(
    data: np.ndarray, bounds: np.ndarray, spacing: int = TRIGGER_SPACING
) -> PrefixFreeParse:
    is_trigger = np.zeros(len(data) + WINDOW, bool)
    hashes = rolling_hashes(data, WINDOW)
    is_trigger[: len(hashes)] = hashes < (1 << 32) // spacing
    is_trigger[bounds[1:, None] - np.arange(1, WINDOW)] = False
    triggers = np.flatnonzero(is_trigger)
    trigger_bounds = np.searchsorted(triggers, bounds)
    return PrefixFreeParse(
        np.insert(triggers, trigger_bounds[:-1], bounds[:-1]),
        np.insert(triggers + WINDOW, trigger_bounds[1:], bounds[1:]),
        trigger_bounds + np.arange(len(trigger_bounds)),
    )


def _to_uint64_words(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset as a big-endian uint64, which preserves sort order."""
    padded = np.append(data, np.zeros(_WORD, np.uint8))
    return np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))


def phrase_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each phrase. Phrases must be at least eight bytes long."""
    words = _to_uint64_words(data)
    hashes = splitmix64(words[ends - _WORD]) + (ends - starts).astype(np.uint64)
    rows, offsets = np.arange(len(starts)), starts
    while len(rows):
        hashes[rows] = splitmix64(hashes[rows] ^ words[offsets])
        remaining = np.flatnonzero(offsets + 2 * _WORD < ends[rows])
        rows = rows[remaining]
        offsets = offsets[remaining] + _WORD
    return hashes


def _refine_ranks(rank: np.ndarray, rows: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Break ties in ``rank`` by ``keys`` of at most 36 bits and return the ``rows`` still tied.

    A rank is the count of smaller entries, so a tied group reserves one rank per member.
    """
    combined = rank[rows] << 36 | keys
    order = np.argsort(combined)
    rows, combined = rows[order], combined[order]
    old_bounds = run_bounds(combined >> 36)
    new_bounds = run_bounds(combined)
    rank[rows] += np.repeat(new_bounds[:-1], np.diff(new_bounds)) - np.repeat(
        old_bounds[:-1], np.diff(old_bounds)
    )
    return rows[np.repeat(np.diff(new_bounds) > 1, np.diff(new_bounds))]


def rank_dictionary_suffixes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the inverse suffix array of the phrase suffixes.

    Uses a radix sort with four bytes per pass. Identical suffixes share a rank.
    """
    words = _to_uint64_words(data)
    rank = np.zeros(len(ends), np.int64)
    rows = np.arange(len(ends))
    depth = 0
    while len(rows):
        n_bytes = np.minimum(ends[rows] - starts[rows] - depth, 4)
        padding_bits = 8 * (4 - n_bytes)
        radix_keys = (words[starts[rows] + depth] >> np.uint64(32)).astype(np.int64)
        rows = _refine_ranks(
            rank, rows, (radix_keys >> padding_bits << padding_bits) * 8 + n_bytes
        )
        depth += 4
        rows = rows[ends[rows] - starts[rows] >= depth]
    return rank

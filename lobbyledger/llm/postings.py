"""Phrase and proximity search in the posting lists of one index segment."""

from typing import NamedTuple

import numpy as np

from lobbyledger.llm.arrays import owners, slice_by_size, concat_ranges

NO_TERM = -1
CANDIDATES_PER_STEP = 1 << 19
# A posting's key is term * _STRIDE + position, which keeps the terms' key ranges far apart.
_STRIDE = 1 << 33


class Matches(NamedTuple):
    phrase: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def merged(self) -> "Matches":
        """Merge each phrase's overlapping spans and return them sorted by phrase and start."""
        order = np.lexsort((self.start, self.phrase))
        phrase = self.phrase[order]
        start = self.start[order]
        # Offset each phrase into its own range so that spans of different phrases never merge.
        offset = phrase.astype(np.int64) * _STRIDE
        max_end = np.maximum.accumulate(self.end[order] + offset)
        is_first = start + offset >= np.append(0, max_end)[:-1]
        return Matches(
            phrase[is_first], start[is_first], (max_end - offset)[np.roll(is_first, -1)]
        )


class Postings:
    """Positional index of each term's sorted ``positions`` in a segment's concatenated documents."""

    def __init__(
        self, positions: np.ndarray, bounds: np.ndarray, doc_bounds: np.ndarray
    ):
        self._positions = positions
        self._bounds = bounds
        self._doc_bounds = doc_bounds
        keys = owners(bounds) * _STRIDE + positions
        self._keys = np.hstack([-2 * _STRIDE, keys, len(bounds) * _STRIDE])

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._doc_bounds, positions, "right") - 1

    def match(self, phrases: np.ndarray, slop: int) -> Matches:
        """Find phrase matches that lie within one document and have at most ``slop`` extra words.

        ``phrases`` has one row of terms per phrase, right-padded with `NO_TERM`.
        Overlapping matches of a phrase are merged per chunk to limit memory use.
        """
        term_counts = np.append(np.diff(self._bounds), _STRIDE)[phrases]
        by_rarity = np.argsort(term_counts, axis=1, kind="stable")
        matches = [Matches(*np.zeros((3, 0), np.int64))]
        for chunk in slice_by_size(term_counts.min(axis=1), CANDIDATES_PER_STEP):
            phrase, anchor = self._intersect(phrases[chunk], by_rarity[chunk], slop)
            phrase += chunk.start
            matches.append(
                self._align(
                    phrases, phrase, by_rarity[phrase, 0], anchor, slop
                ).merged()
            )
        return Matches(*map(np.hstack, zip(*matches)))

    def _next(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return the term's first position at or after ``position``.

        If there is none, the result lies far beyond the end of the segment.
        """
        base_key = term.astype(np.int64) * _STRIDE
        return self._keys[np.searchsorted(self._keys, base_key + position)] - base_key

    def _previous(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return the term's last position before ``position``.

        If there is none, the result is a large negative number.
        """
        base_key = term.astype(np.int64) * _STRIDE
        return (
            self._keys[np.searchsorted(self._keys, base_key + position) - 1] - base_key
        )

    def _intersect(
        self, phrases: np.ndarray, by_rarity: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Intersect each phrase's posting lists, starting from its rarest term.

        Keep that term's postings where every other term is within ``slop`` of its expected offset.
        """
        rarest = phrases[np.arange(len(phrases)), by_rarity[:, 0]]
        term_counts = self._bounds[rarest + 1] - self._bounds[rarest]
        phrase = np.repeat(np.arange(len(phrases)), term_counts)
        anchor = self._positions[concat_ranges(self._bounds[rarest], term_counts)]
        for offsets in by_rarity.T[1:]:
            term = phrases[phrase, offsets[phrase]]
            expected = anchor + offsets[phrase] - by_rarity[phrase, 0]
            in_range = (term == NO_TERM) | (
                self._next(term, expected - slop) <= expected + slop
            )
            phrase = phrase[in_range]
            anchor = anchor[in_range]
        return phrase, anchor

    def _align(
        self,
        phrases: np.ndarray,
        phrase: np.ndarray,
        anchor_offset: np.ndarray,
        anchor: np.ndarray,
        slop: int,
    ) -> Matches:
        """Find the shortest span with the terms in order around each anchor; keep valid matches."""
        lengths = (phrases != NO_TERM).sum(axis=1)[phrase]
        first = anchor.copy()
        last = anchor.copy()
        max_span = phrases.shape[1] + slop
        for step in range(1, phrases.shape[1]):
            rows = np.flatnonzero(anchor_offset >= step)
            term = phrases[phrase[rows], anchor_offset[rows] - step]
            first[rows] = np.maximum(
                self._previous(term, first[rows]), anchor[rows] - max_span
            )
            rows = np.flatnonzero(anchor_offset + step < lengths)
            term = phrases[phrase[rows], anchor_offset[rows] + step]
            last[rows] = np.minimum(
                self._next(term, last[rows] + 1), anchor[rows] + max_span
            )
        is_match = (last - first < lengths + slop) & (
            self.document_at(first) == self.document_at(last)
        )
        return Matches(phrase[is_match], first[is_match], last[is_match] + 1)

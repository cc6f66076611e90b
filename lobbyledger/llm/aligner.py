"""Byte-offset alignment of two tokenizers' output for a batch of texts.

Both tokenizers have a token boundary before every space that follows a visible character. Texts
are split into *words* at those boundaries, and each distinct word is aligned once.
"""

import json
from collections.abc import Iterable
from functools import cached_property
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from lobbyledger.functions.text import WHITE_SPACE
from lobbyledger.llm import arrays
from lobbyledger.llm.arrays import (
    as_numpy,
    binary_array,
    sizes_to_bounds,
    flatten_bytes,
    list_array,
)
from lobbyledger.llm.tokenizing import TextEncoder, is_plain_byte_level, token_bytes

# An id pair is packed into one integer: the A id in this many low bits, and the B id above them.
ID_BITS = 32
COUNT_COLUMNS = ["n_a", "n_b", "n_groups", "n_links"]

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(c.encode()[-2:]) for c in WHITE_SPACE if not c.isascii()
]
# Words are encoded in chunks of this size to amortize the per-call overhead.
_RUN_WORDS = 16
# Size limit for each Python worker's cache of aligned words.
_CACHE_BYTES = 48 << 20


class Tokens(NamedTuple):
    """Flattened token ids and the end byte offset of each token."""

    ids: np.ndarray
    ends: np.ndarray


class Alignment(NamedTuple):
    """Dictionary-encoded token alignments for a batch of texts.

    Text ``i`` consists of the rows ``codes[bounds[i]:bounds[i + 1]]`` of ``words``. Each row holds
    a word's `COUNT_COLUMNS`, the packed id ``pairs`` of its links, and its serialized ``groups``.
    """

    words: pa.RecordBatch
    codes: np.ndarray
    bounds: np.ndarray

    def sum_words(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` per text, given one value for each row of ``words``."""
        return arrays.list_sums(values[self.codes], self.bounds, np.int64)

    def groups(self) -> pa.StringArray:
        data, offsets = flatten_bytes(self.words["groups"].take(self.codes))
        return pc.binary_slice(binary_array(data, offsets[self.bounds]), 0, -1).view(
            pa.string()
        )


def _ends_with_non_whitespace(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Check whether the character before each offset is definitely not whitespace."""
    last_two_bytes = (
        data[np.maximum(ends - 2, 0)].astype(np.uint16) << 8 | data[ends - 1]
    )
    return (data[ends - 1] > ord(" ")) & ~np.isin(
        last_two_bytes, _UNICODE_SPACE_SUFFIXES
    )


def _split_words(texts: pa.Array) -> arrays.Words:
    """Prepend a space to each text and split it into words that each start with a space."""
    data, bounds = flatten_bytes(pc.binary_replace_slice(texts, 0, 0, " "))
    is_word_start = data == ord(" ")
    is_word_start[bounds[1:] - 1] = False
    space_offsets = np.flatnonzero(is_word_start)
    is_word_start[space_offsets] = _ends_with_non_whitespace(data, space_offsets)
    is_word_start[bounds[:-1]] = True
    starts = np.flatnonzero(is_word_start)
    words = binary_array(data, np.append(starts, len(data))).dictionary_encode()
    return arrays.Words(
        words.dictionary, as_numpy(words.indices), np.searchsorted(starts, bounds)
    )


def _flatten(lists: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(lists), np.int64), sizes_to_bounds(
        list(map(len, lists))
    )


class Aligner:
    """Aligns tokenizer A (a byte-level ``tokenizers`` file) with B (a SentencePiece BPE model).

    A receives the text with a leading space; B adds that space itself. Both treat special token
    strings as plain text.

    Raises:
        ValueError: If either tokenizer has tokens that span word boundaries.
    """

    def __init__(self, byte_level_path: str, sentencepiece_path: str):
        self._definition = json.loads(Path(byte_level_path).read_bytes()) | {
            "added_tokens": []
        }
        self._model = SentencePieceProcessor(model_file=sentencepiece_path)
        self._known: pa.RecordBatch | None = None
        pieces = self._model.id_to_piece(list(range(self._model.vocab_size())))
        spans_words = any(
            _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces
        )
        if spans_words or not is_plain_byte_level(self._definition):
            raise ValueError("Both tokenizers must end a token where a word ends")

    @cached_property
    def _encoder(self) -> TextEncoder:
        return TextEncoder(json.dumps(self._definition))

    @cached_property
    def _spellings(self) -> list[pa.BinaryArray]:
        """Lookup tables from token id to bytes, for A and B."""

        def piece_to_bytes(token_id: int) -> bytes:
            piece = self._model.id_to_piece(token_id)
            if self._model.is_byte(token_id):
                return bytes.fromhex(piece[3:5])
            return piece.replace(_SPACE_MARKER, " ").encode()

        id_to_token = {
            token_id: token
            for token, token_id in self._definition["model"]["vocab"].items()
        }
        return [
            pa.array(
                [
                    token_bytes(id_to_token.get(token_id, ""))
                    for token_id in range(max(id_to_token) + 1)
                ]
            ),
            pa.array(map(piece_to_bytes, range(self._model.vocab_size()))),
        ]

    @cached_property
    def _labels(self) -> pa.BinaryArray:
        """Three strings per id, ending in ``,`` (mid-list), ``|`` (end of A) or ``;`` (end of B)."""
        n_ids = max(map(len, self._spellings))
        return pa.array(
            [f"{n}{sep}" for n in range(n_ids) for sep in ",|;"], pa.binary()
        )

    def _tokenize(
        self, words: pa.Array, is_isolated: np.ndarray
    ) -> tuple[Tokens, Tokens, np.ndarray]:
        """Return A and B tokens for the words that round-trip in both, and a mask of those words."""
        data, bounds = flatten_bytes(words)
        word_indices = np.arange(len(words))
        chunk_bounds = arrays.run_bounds(
            word_indices // _RUN_WORDS, np.where(is_isolated, word_indices, -1)
        )
        chunks = binary_array(data, bounds[chunk_bounds])
        unprefixed_chunks = (
            pc.binary_slice(chunks, 1, len(data)).view(pa.string()).to_pylist()
        )
        encodings = [
            self._encoder.encode(chunks.view(pa.string())),
            _flatten(self._model.encode(unprefixed_chunks, num_threads=1)),
        ]
        is_valid, token_sizes = np.ones(len(chunks), bool), []
        for (ids, id_bounds), id_to_bytes in zip(encodings, self._spellings):
            decoded, offsets = flatten_bytes(id_to_bytes.take(ids))
            is_valid &= as_numpy(
                pc.equal(binary_array(decoded, offsets[id_bounds]), chunks)
            )
            token_sizes.append(np.diff(offsets))
        in_valid_chunk = np.repeat(is_valid, np.diff(chunk_bounds))
        if not (in_valid_chunk | is_isolated).all():
            return self._tokenize(words, is_isolated | ~in_valid_chunk)
        token_masks = [
            np.repeat(is_valid, np.diff(id_bounds)) for _, id_bounds in encodings
        ]
        a, b = (
            Tokens(ids[mask].astype(np.int64), np.cumsum(sizes[mask]))
            for (ids, _), sizes, mask in zip(encodings, token_sizes, token_masks)
        )
        return a, b, in_valid_chunk

    def _write_groups(
        self, a: Tokens, b: Tokens, last_a: np.ndarray, last_b: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Serialize the groups ending at ``last_a`` and ``last_b``; return bytes and id offsets."""
        a_bounds = np.append(0, last_a + 1)
        b_bounds = np.append(0, last_b + 1)
        a_positions = np.arange(len(a.ids)) + np.repeat(
            b_bounds[:-1], np.diff(a_bounds)
        )
        b_positions = np.arange(len(b.ids)) + np.repeat(a_bounds[1:], np.diff(b_bounds))
        label_indices = np.empty(len(a.ids) + len(b.ids), np.int64)
        label_indices[a_positions], label_indices[b_positions] = 3 * a.ids, 3 * b.ids
        label_indices[a_positions[last_a]] += 1
        label_indices[b_positions[last_b]] += 2
        return flatten_bytes(self._labels.take(label_indices))

    def _align_words(self, words: pa.Array) -> pa.RecordBatch:
        data, bounds = flatten_bytes(words)
        is_isolated = ~_ends_with_non_whitespace(data, bounds[1:]) | as_numpy(
            pc.match_substring(words, _SPACE_MARKER)
        )
        a, b, is_valid = self._tokenize(words, is_isolated)
        offsets = sizes_to_bounds(np.diff(bounds) * is_valid)

        # A link is the byte span between consecutive token boundaries from either tokenizer.
        boundary_flags = np.zeros(offsets[-1] + 1, np.uint8)
        boundary_flags[a.ends] |= 1
        boundary_flags[b.ends] |= 2
        link_ends = np.flatnonzero(boundary_flags)
        flags = boundary_flags[link_ends]
        a_indices = sizes_to_bounds(flags & 1)
        b_indices = sizes_to_bounds(flags >> 1)
        is_group_end = flags == 3
        pairs = b.ids[b_indices[:-1]] << ID_BITS | a.ids[a_indices[:-1]]
        group_bytes, label_bounds = self._write_groups(
            a, b, a_indices[:-1][is_group_end], b_indices[:-1][is_group_end]
        )

        link_bounds = np.searchsorted(link_ends, offsets, "right")
        cumulative_counts = [
            a_indices[link_bounds],
            b_indices[link_bounds],
            sizes_to_bounds(is_group_end)[link_bounds],
            link_bounds,
        ]
        return pa.record_batch(
            {
                "word": words,
                **{
                    name: np.diff(count).astype(np.int32)
                    for name, count in zip(COUNT_COLUMNS, cumulative_counts)
                },
                "pairs": list_array(pairs, link_bounds),
                "groups": binary_array(
                    group_bytes,
                    label_bounds[a_indices[link_bounds] + b_indices[link_bounds]],
                ),
            }
        )

    def _recall_words(self, words: pa.Array) -> pa.RecordBatch:
        if self._known is None:
            self._known = self._align_words(pa.array([b" a"]))
        cache = self._known
        row_indices = as_numpy(pc.index_in(words, cache["word"]).fill_null(-1)).astype(
            np.int64
        )
        if len(cache_misses := np.flatnonzero(row_indices < 0)):
            row_indices[cache_misses] = len(cache) + np.arange(len(cache_misses))
            cache = pa.concat_batches(
                [cache, self._align_words(words.take(cache_misses))]
            )
        if cache.nbytes <= _CACHE_BYTES:
            self._known = cache
        return cache.take(row_indices)

    def align(self, texts: pa.Array) -> Alignment:
        """Align texts. A text that is empty or fails either tokenizer's round trip has no words."""
        vocabulary, codes, bounds = _split_words(texts)
        words = self._recall_words(vocabulary)
        is_valid = ~arrays.list_sums(
            (as_numpy(words["n_links"]) == 0)[codes], bounds, bool
        )
        word_counts = np.diff(bounds)
        return Alignment(
            words,
            codes[np.repeat(is_valid, word_counts)],
            sizes_to_bounds(word_counts * is_valid),
        )

"""NumPy and Arrow helpers for the work inside a task.

Many short lists are held as one flat array and its *bounds*: list ``i`` is
``flat[bounds[i]:bounds[i + 1]]``. That is Arrow's own layout, and keeps loops out of Python.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Values = pa.Array | pa.ChunkedArray

# What a row weighs beside its text, so that a block of empty texts is bounded too.
ROW_BYTES = 64


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def owners(bounds: np.ndarray) -> np.ndarray:
    """For each element of a flat array, the number of its list."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``start, start + 1, ..., start + size - 1`` for each start and size, end to end."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """The bounds of the runs in which none of ``keys`` changes."""
    opens = np.zeros(len(keys[0]) + 1, bool)
    opens[[0, -1]] = True
    for key in keys:
        opens[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(opens)


def true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the maximal runs of true."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def list_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """The sum of each list; 0 for an empty one."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype)
    filled = np.flatnonzero(np.diff(bounds))
    sums[filled] = np.add.reduceat(values, bounds[filled], dtype=dtype)
    return sums


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices of ``sizes`` that add up to less than ``limit`` plus their last size."""
    cuts = run_bounds(sizes_to_bounds(sizes)[:-1] // limit)
    return map(slice, cuts[:-1], cuts[1:])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values: the finaliser of the SplitMix64 generator."""
    mixed = values.astype(np.uint64)
    for shift, factor in [(30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)]:
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def find(ordered: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The index of each of ``wanted`` in a sorted array; -1 where it is missing."""
    if not len(ordered):
        return np.full(len(wanted), -1)
    places = np.minimum(np.searchsorted(ordered, wanted), len(ordered) - 1)
    return np.where(ordered[places] == wanted, places, -1)


def _combine_chunks(values: Values) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def as_numpy(values: Values) -> np.ndarray:
    return _combine_chunks(values).to_numpy(zero_copy_only=False)


def flatten_lists(lists: Values) -> tuple[np.ndarray, np.ndarray]:
    """The elements and bounds of a list column without nulls."""
    return as_numpy(pc.list_flatten(lists)), sizes_to_bounds(
        as_numpy(pc.list_value_length(lists))
    )


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def flatten_bytes(texts: Values) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and bounds of a string or binary column without nulls."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = _combine_chunks(texts).cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray | bytes, bounds: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.array(bounds, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.BinaryArray:
    """``data[start:end]`` for each start and end; they may overlap."""
    sizes = ends - starts
    parts = [
        data[concat_ranges(starts[part], sizes[part])]
        for part in slice_by_size(sizes, 1 << 18)
    ]
    return binary_array(np.concatenate([data[:0], *parts]), sizes_to_bounds(sizes))


def pack_lists(
    values: np.ndarray, bounds: np.ndarray, ascending: bool = False
) -> pa.BinaryArray:
    """Lists of non-negative integers, seven bits to a byte; ``ascending`` ones by their gaps."""
    values = values.astype(np.int64)
    if ascending:
        firsts = bounds[:-1][np.diff(bounds) > 0]
        gaps = np.diff(values, prepend=0)
        gaps[firsts] = values[firsts]
        values = gaps
    sizes = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << shift
    byte_bounds = sizes_to_bounds(sizes)
    packed = np.empty(byte_bounds[-1], np.uint8)
    places = byte_bounds[:-1]
    while len(values):
        packed[places] = values.astype(np.uint8) | 128
        more = np.flatnonzero(values > 127)
        values = values[more] >> 7
        places = places[more] + 1
    packed[byte_bounds[1:] - 1] &= 127
    return binary_array(packed, byte_bounds[bounds])


def unpack_lists(
    lists: Values, ascending: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """The values and bounds that `pack_lists` was given."""
    packed, byte_bounds = flatten_bytes(lists)
    lasts = np.flatnonzero(packed < 128)
    bounds = np.searchsorted(lasts, byte_bounds)
    sizes = np.diff(lasts, prepend=-1)
    values = packed[lasts].astype(np.int64)
    longer = np.arange(len(lasts))
    for back in range(1, sizes.max(initial=0)):
        longer = longer[sizes[longer] > back]
        values[longer] = values[longer] << 7 | packed[lasts[longer] - back] & 127
    if ascending:
        sums = sizes_to_bounds(values)
        values = sums[1:] - np.repeat(sums[bounds[:-1]], np.diff(bounds))
    return values, bounds


class Words(NamedTuple):
    """The words of some texts: text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.BinaryArray
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: Values, separators: bytes) -> Words:
    """Lower-case A-Z, and take the runs of characters between the ASCII ``separators``."""
    data, bounds = flatten_bytes(texts)
    raw = data.tobytes()
    inside = np.frombuffer(
        raw.translate(bytes(b not in separators for b in range(256))), bool
    )
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    firsts = bounds[bounds < len(data)]
    opens[firsts] = inside[firsts]
    letters = raw.translate(bytes(range(256)).lower(), separators)
    words = binary_array(
        letters, np.append(np.flatnonzero(opens[inside]), len(letters))
    )
    encoded = words.dictionary_encode()
    text_bounds = np.searchsorted(np.flatnonzero(opens), bounds)
    return Words(encoded.dictionary, as_numpy(encoded.indices), text_bounds)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in blocks of about ``block_bytes`` of ``text``; a row is never cut."""
    held, room = [], block_bytes
    for batch in batches:
        used = sizes_to_bounds(as_numpy(pc.binary_length(batch["text"])) + ROW_BYTES)
        start = 0
        while start < len(batch):
            stop = min(int(np.searchsorted(used, used[start] + room)), len(batch))
            held.append(batch[start:stop])
            room -= used[stop] - used[start]
            start = stop
            if room <= 0:
                yield pa.concat_batches(held)
                held, room = [], block_bytes
    if held:
        yield pa.concat_batches(held)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """The same rows, which are sorted by ``key``, in batches that end where a group ends."""
    held = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*held, batch])
        last = run_bounds(as_numpy(rows[key]))[-2]
        held = [rows[last:]]
        if last:
            yield rows[:last]
    yield from held

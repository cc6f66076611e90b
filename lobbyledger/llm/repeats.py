"""Exact substring deduplication using suffix arrays built from a prefix-free parse.

A *window* is ``min_bytes`` consecutive bytes of a document. The job finds the first occurrence of
each window in the corpus and removes the bytes covered by later occurrences:

1. Parse the corpus and use its dictionary to find repeated phrases. A window containing a unique
   phrase is itself unique. The remaining *candidate spans* are highly repetitive.
2. Deduplicate identical candidate spans, keeping the first occurrence of each.
3. Combine the suffix arrays of their parse and dictionary into one sort order (`corpus_order`).
   Identical windows are adjacent in this order, and the earliest is the *original*.

Only originals are reported back: every other window in a candidate span is a duplicate.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbyledger.llm.arrays import (
    as_numpy,
    binary_array,
    sizes_to_bounds,
    flatten_bytes,
    rebatch_by_bytes,
    list_array,
    list_sums,
    owners,
    pack_lists,
    run_bounds,
    substrings,
    true_runs,
    unpack_lists,
)
from lobbyledger.llm.corpus_order import (
    POSITION_SCHEMA,
    CorpusOrder,
    keep_first_occurrences,
    resolve_positions,
)
from lobbyledger.llm.frames import (
    BLOCK_BYTES,
    Batches,
    count_blocks,
    repartition_evenly,
    repartition_into_blocks,
    document_key,
    map_batches,
    map_cogroups,
    map_groups,
    store,
    text_or_empty,
)
from lobbyledger.llm.prefix_free import WINDOW, parse, phrase_hashes
from lobbyledger.staging import release

# A dictionary shard has under a million phrases. At this hash width, collisions flag one in a few
# hundred unique phrases as repeated. These false positives add work but never change the result.
_PHRASE_BITS = 28
# Sorting needs one row per trigger and one per window with no trigger. This minimizes the total.
_TRIGGERS_PER_WINDOW = 5

_SPAN_SCHEMA = f"{POSITION_SCHEMA}, text binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any range."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


class _BlockDictionary:
    """Dictionary of a block's phrases that fit in a window and have a trigger at both ends.

    Attributes:
        keys: The sorted hashes of the distinct phrases. The high bits identify the shard.
        entry: Each phrase's index in ``keys``.
    """

    def __init__(self, block: pa.Table, min_bytes: int, n_shards: int):
        self.data, self.bounds = flatten_bytes(block["text"])
        phrases = parse(self.data, self.bounds)
        is_eligible = phrases.ends - phrases.starts <= min_bytes
        is_eligible[phrases.bounds[:-1]] = is_eligible[phrases.bounds[1:] - 1] = False
        self.starts = phrases.starts[is_eligible]
        self.ends = phrases.ends[is_eligible]
        hashes = phrase_hashes(self.data, self.starts, self.ends)
        keys = (hashes % np.uint64(n_shards << _PHRASE_BITS)).view(np.int64)
        self.keys, self.entry = np.unique(keys, return_inverse=True)


def _find_candidate_spans(
    texts: DataFrame, min_bytes: int, block_bytes: int
) -> DataFrame:
    """Find the maximal spans where every complete phrase in each window occurs more than once."""
    n_blocks = count_blocks(texts, block_bytes)

    def shard_phrase_keys(block: pa.Table) -> pa.Table:
        keys = _BlockDictionary(block, min_bytes, n_blocks).keys
        bounds = run_bounds(keys >> _PHRASE_BITS)
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(bounds) - 1),
                "shard": pa.array(keys[bounds[:-1]] >> _PHRASE_BITS, pa.int32()),
                "packed": pack_lists(
                    keys % (1 << _PHRASE_BITS), bounds, ascending=True
                ),
            }
        )

    def flag_shared_keys(shard: pa.Table) -> pa.Table:
        keys, bounds = unpack_lists(shard["packed"], ascending=True)
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        in_other_block = binary_array((counts[inverse] > 1).view(np.uint8), bounds)
        return shard.select(["block", "shard"]).append_column("packed", in_other_block)

    def extract_spans(block: pa.Table, block_flags: pa.Table) -> pa.Table:
        phrases = _BlockDictionary(block, min_bytes, n_blocks)
        data, bounds = phrases.data, phrases.bounds
        in_other_block = flatten_bytes(block_flags.sort_by("shard")["packed"])[0]
        is_unique = ((np.bincount(phrases.entry) == 1) & (in_other_block == 0))[
            phrases.entry
        ]
        # Exclude windows that contain a unique phrase or extend past the end of a text.
        starts = np.append(phrases.ends[is_unique], bounds[1:] + 1) - min_bytes
        ends = np.append(phrases.starts[is_unique] + 1, bounds[1:])
        run_starts, run_ends = true_runs(
            ~_coverage_mask(np.maximum(starts, 0), ends, len(data))
        )
        span_texts = substrings(data, run_starts, run_ends + min_bytes - 1)
        return pa.table(
            {**resolve_positions(block, bounds, run_starts), "text": span_texts}
        )

    shuffle_schema = "block int, shard int, packed binary"
    blocks = repartition_into_blocks(texts.withColumn("offset", F.lit(0)), n_blocks)
    sharded_keys = repartition_evenly(
        map_groups(blocks, "block", shard_phrase_keys, shuffle_schema), "shard"
    )
    key_flags = repartition_evenly(
        map_groups(sharded_keys, "shard", flag_shared_keys, shuffle_schema), "block"
    )
    return map_cogroups(blocks, key_flags, "block", extract_spans, _SPAN_SCHEMA)


def _remove_duplicate_windows(
    batches: Batches, min_bytes: int, block_bytes: int
) -> Batches:
    """Remove the windows that a document's ``marks`` flag as candidates but not as originals."""
    for block in rebatch_by_bytes(batches, block_bytes):
        data, bounds = flatten_bytes(block["text"])
        offsets, n_windows, is_original = map(
            as_numpy, block["marks"].flatten().flatten()
        )
        starts = offsets + np.repeat(
            bounds[:-1], as_numpy(block["marks"].value_lengths())
        )
        ends = starts + n_windows
        is_candidate = _coverage_mask(
            starts[~is_original], ends[~is_original], len(data)
        )
        run_starts, run_ends = true_runs(
            is_candidate
            & ~_coverage_mask(starts[is_original], ends[is_original], len(data))
        )
        is_removed = _coverage_mask(run_starts, run_ends + min_bytes - 1, len(data))

        # Insert a False separator after each text so spans in adjacent texts are not merged.
        starts, ends = true_runs(np.insert(is_removed, bounds[1:], False))
        padded_bounds = bounds + np.arange(len(bounds))
        span_bounds = np.searchsorted(starts, padded_bounds)
        doc_offsets = padded_bounds[owners(span_bounds)]
        spans = pa.StructArray.from_arrays(
            [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
        )
        n_removed = list_sums(ends - starts, span_bounds, np.int64)
        yield pa.record_batch(
            {
                "doc_id": block["doc"].field("doc_id"),
                "n_bytes": np.diff(bounds),
                "removed": list_array(spans, span_bounds),
                "kept": binary_array(
                    data[~is_removed], bounds - sizes_to_bounds(n_removed)
                ),
            }
        )


def remove_repeats(
    documents: DataFrame, min_bytes: int = 100, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every byte of ``text`` covered by a ``min_bytes`` window that also occurs earlier.

    An earlier occurrence has a lower ``doc_id``, or a lower offset in the same document, and the
    two may overlap. Texts are compared as UTF-8 bytes against the unmodified input, and matches
    never cross documents. Each task holds about ``block_bytes`` of text in memory at a time, or
    one document if that is larger.

    Null text is treated as empty. A null ``doc_id`` sorts first, and different texts with the same
    id are ordered by hash. Duplicate rows count as one document, and each receives its result.
    Empty input returns no rows. Other columns are ignored.

    Returns:
        ``doc_id``, ``n_bytes``, the maximal ``removed`` byte spans (``start``, ``end``), and the
        ``kept`` bytes. A span boundary may split a multi-byte character.
    """
    if min_bytes < 2 * WINDOW:
        raise ValueError(f"min_bytes must be at least {2 * WINDOW}")
    # Suffix sorting uses several times more memory per byte than parsing.
    order = CorpusOrder(
        min_bytes, min_bytes // _TRIGGERS_PER_WINDOW, max(block_bytes // 3, 1)
    )
    text = text_or_empty().cast("binary")
    texts = documents.select(document_key().alias("doc"), text.alias("text"))
    candidate_spans = store(_find_candidate_spans(texts, min_bytes, block_bytes))
    distinct_spans = store(keep_first_occurrences(candidate_spans))

    originals = order.first_occurrences(distinct_spans).withColumn(
        "original", F.lit(True)
    )
    n_windows = F.octet_length("text") - min_bytes + 1
    candidates = candidate_spans.select("doc", "offset", n_windows, F.lit(False))
    marks_agg = F.collect_list(F.struct("offset", "n_windows", "original"))
    marks = store(
        originals.union(candidates).groupBy("doc").agg(marks_agg.alias("marks"))
    )
    release(candidate_spans)
    release(distinct_spans)
    texts_with_marks = texts.join(marks, "doc", "left").withColumn(
        "marks", F.coalesce("marks", F.array())
    )
    remove_duplicates = partial(
        _remove_duplicate_windows, min_bytes=min_bytes, block_bytes=block_bytes
    )
    return map_batches(texts_with_marks, remove_duplicates, _RESULT_SCHEMA)

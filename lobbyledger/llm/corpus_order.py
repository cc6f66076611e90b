"""Build a corpus suffix array from the dictionary and parse produced by `prefix_free`.

Suffixes are ordered by their phrase suffix, and then by the parse suffix that follows it.

1. Spark sorts the suffixes of the whole parse, one row per phrase, into balanced range partitions.
   Each row carries the phrase preceding its suffix. Phrases are prefix-free, so a parse suffix
   sorts the same way as its underlying bytes, and no join to phrase ranks is needed.
2. Each task processes its partition in chunks, ranking the suffixes of a chunk's distinct phrases.
3. Listing the rows under each suffix of their phrase yields *intervals* of the suffix array.

Equal phrase suffixes end in the same trigger, which is also the prefix of the parse suffixes that
follow them. They therefore land in one chunk, or in consecutive chunks if the trigger is frequent,
so no trigger, phrase or passage becomes a hot key.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbyledger.llm.arrays import (
    as_numpy,
    sizes_to_bounds,
    flatten_bytes,
    rebatch_by_bytes,
    list_array,
    owners,
    slice_by_size,
    concat_ranges,
    run_bounds,
    substrings,
    true_runs,
)
from lobbyledger.llm.frames import Batches, count_blocks, map_batches, setting, store
from lobbyledger.llm.prefix_free import WINDOW, parse, rank_dictionary_suffixes

POSITION_SCHEMA = "doc struct<doc_id: long, text_hash: long>, offset long"
_DOC_TYPE = pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()})
_POSITIONS_FIELD = (
    "places array<struct<doc: struct<doc_id: long, text_hash: long>, offset: long>>"
)

_SAMPLES_PER_RANGE = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
# Spark samples three times this many keys to pick range boundaries: about 50 MB at a depth of 100.
_MAX_SAMPLES = 100_000


def resolve_positions(
    rows: pa.Table, bounds: np.ndarray, positions: np.ndarray
) -> dict[str, pa.Array]:
    """Map positions in the concatenated texts of ``rows`` to their ``doc`` and ``offset``."""
    row_idx = np.searchsorted(bounds, positions, "right") - 1
    return _shift_positions(rows, row_idx, positions - bounds[row_idx])


def _shift_positions(
    rows: pa.Table, row_idx: np.ndarray, shifts: np.ndarray
) -> dict[str, pa.Array]:
    offsets = as_numpy(rows["offset"])[row_idx] + shifts
    return {
        "doc": rows["doc"].take(row_idx).cast(_DOC_TYPE),
        "offset": pa.array(offsets),
    }


def _argsort_by_position(rows: pa.RecordBatch) -> np.ndarray:
    positions = pa.table(
        [*rows["doc"].flatten(), rows["offset"]], ["doc_id", "text_hash", "offset"]
    )
    sort_keys = [(name, "ascending") for name in positions.column_names]
    return as_numpy(
        pc.sort_indices(positions, sort_keys, null_placement="at_start")
    ).astype(np.int64)


def keep_first_occurrences(texts: DataFrame) -> DataFrame:
    """Deduplicate on ``text``, keeping the row with the lowest ``doc`` and ``offset``."""
    deduplicated = texts.groupBy("text").agg(
        F.min(F.struct("doc", "offset")).alias("first")
    )
    return deduplicated.select("first.*", "text")


def _common_prefix_lengths(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length, in bytes, of each pair of adjacent texts."""
    sizes = np.diff(bounds)
    width = sizes.max() + 1
    texts = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)[
        bounds[:-1]
    ]
    mismatches = texts[1:] != texts[:-1]
    mismatches[np.arange(len(mismatches)), np.minimum(sizes[1:], sizes[:-1])] = True
    return mismatches.argmax(axis=1).astype(np.int32)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each non-empty range ``values[start:end]``, using a sparse table."""
    table = np.tile(values, (len(values).bit_length(), 1))
    for level in range(1, len(table)):
        half = 1 << level - 1
        table[level, :-half] = np.minimum(
            table[level - 1, :-half], table[level - 1, half:]
        )
    levels = np.frexp(ends - starts)[1] - 1
    return np.minimum(table[levels, starts], table[levels, ends - (1 << levels)])


class _SuffixIntervals:
    """Suffix array intervals derived from a chunk of consecutive parse suffixes.

    Attributes:
        row: For each corpus suffix, in sorted order, the row index of the next parse suffix.
        lead: The distance in bytes from the start of the corpus suffix to that parse suffix.
        rank: The rank of its phrase suffix. An interval is a run of equal ranks.
    """

    def __init__(self, rows: pa.RecordBatch, shortest: int):
        self.rows = rows
        self.leads = as_numpy(pc.binary_length(rows["lead"])).astype(np.int64)
        full_texts = pc.binary_join_element_wise(rows["lead"], rows["text"], b"")
        self.data, bounds = flatten_bytes(full_texts)
        self.cuts = bounds[:-1] + self.leads
        self.phrase_ends = np.where(self.leads > 0, self.cuts + WINDOW, bounds[1:])
        phrases = substrings(
            self.data, bounds[:-1], self.phrase_ends
        ).dictionary_encode()
        entry_data, entry_bounds = flatten_bytes(phrases.dictionary)
        entry_idx = as_numpy(phrases.indices)

        counts = np.minimum(np.maximum(self.leads, 1), np.diff(bounds) - shortest + 1)
        n_suffixes, entry_leads = np.zeros((2, len(phrases.dictionary)), np.int64)
        np.maximum.at(n_suffixes, entry_idx, counts)
        entry_leads[entry_idx] = self.leads
        starts = concat_ranges(entry_bounds[:-1], n_suffixes)
        ends = np.repeat(entry_bounds[1:], n_suffixes)
        ranks = rank_dictionary_suffixes(entry_data, starts, ends)
        lead_by_rank = np.zeros(len(ranks), np.int64)
        lead_by_rank[ranks] = -concat_ranges(-entry_leads, n_suffixes)

        sort_keys = ranks[
            concat_ranges(sizes_to_bounds(n_suffixes)[entry_idx], counts)
        ] << 32 | owners(sizes_to_bounds(counts))
        sort_keys.sort()
        self.rank = sort_keys >> 32
        self.row = sort_keys & 0xFFFFFFFF
        self.lead = lead_by_rank[self.rank]

    def intervals(self) -> pa.RecordBatch:
        bounds = run_bounds(self.rank)
        row_idx = self.row[bounds[:-1]]
        lead = self.lead[bounds[:-1]]
        positions = pa.record_batch(
            _shift_positions(self.rows, self.row, -self.lead)
        ).to_struct_array()
        return pa.record_batch(
            {
                "prefix": substrings(
                    self.data, self.cuts[row_idx] - lead, self.phrase_ends[row_idx]
                ),
                "parse_rank": self.rows["parse_rank"].take(row_idx),
                "places": list_array(positions, bounds),
            }
        )

    def firsts(self, depth: int) -> Batches:
        """Yield the earliest position in each run of adjacent suffixes sharing ``depth`` bytes.

        A run that may continue in another chunk includes the shared prefix as its ``text``.
        """
        lcp = _common_prefix_lengths(*flatten_bytes(self.rows["text"]))
        tie_idx = np.flatnonzero(self.rank[1:] == self.rank[:-1]) + 1
        tie_lcp = self.lead[tie_idx] + _range_minima(
            lcp, self.row[tie_idx - 1], self.row[tie_idx]
        )
        is_run_start = np.ones(len(self.row), bool)
        is_run_start[tie_idx] = tie_lcp < depth
        run_starts = np.flatnonzero(is_run_start)
        position_order = _argsort_by_position(self.rows)
        row_idx = position_order[
            np.minimum.reduceat(np.argsort(position_order)[self.row], run_starts)
        ]
        lead = self.lead[run_starts]

        lcp_with_first = np.minimum.accumulate(np.append(depth, lcp))
        lcp_with_last = np.minimum.accumulate(np.append(depth, lcp[::-1]))[::-1]
        at_boundary = lead + np.maximum(lcp_with_first, lcp_with_last)[row_idx] >= depth
        starts = self.cuts[row_idx[at_boundary]] - lead[at_boundary]
        windows = substrings(self.data, starts, starts + depth)
        columns = {"n_windows": np.ones(len(starts), np.int64), "text": windows}
        yield pa.record_batch(
            _shift_positions(self.rows, row_idx[at_boundary], -lead[at_boundary])
            | columns
        )

        is_first = np.zeros(len(self.data), bool)
        is_first[self.cuts[row_idx[~at_boundary]] - lead[~at_boundary]] = True
        starts, ends = true_runs(is_first)
        row_idx = np.searchsorted(self.cuts, starts)
        columns = {
            "n_windows": ends - starts,
            "text": pa.nulls(len(row_idx), pa.binary()),
        }
        yield pa.record_batch(
            _shift_positions(self.rows, row_idx, starts - self.cuts[row_idx]) | columns
        )


@dataclass(frozen=True)
class CorpusOrder:
    """Sorts the suffixes of a table with ``doc``, ``offset`` and binary ``text`` columns.

    A suffix stops at the end of its text. Its position is the row's ``doc`` and ``offset``, shifted
    by the suffix's start within the text.

    Attributes:
        depth: The number of leading bytes compared. Suffixes that tie come in arbitrary order.
        spacing: The mean distance between triggers. The sort handles about ``depth / spacing``
            times the input size.
        piece_bytes: The bytes of text that a task holds at a time, unless a single row is larger.
    """

    depth: int
    spacing: int
    piece_bytes: int

    def suffix_array(self, texts: DataFrame) -> DataFrame:
        """Return all suffix positions (``places``) as sorted intervals, each sharing a ``prefix``."""

        def process_chunk(rows: pa.RecordBatch) -> Batches:
            yield _SuffixIntervals(rows, shortest=1).intervals()

        suffixes = self._parse_suffixes(texts, shortest=1, with_copies=True)
        intervals = self._sorted(
            texts,
            suffixes,
            process_chunk,
            f"prefix binary, parse_rank long, {_POSITIONS_FIELD}",
        )
        return intervals.orderBy("prefix", "parse_rank").drop("parse_rank")

    def first_occurrences(self, texts: DataFrame) -> DataFrame:
        """Return the first occurrence of each ``depth``-byte window, as runs of ``n_windows``.

        Equal windows are adjacent within an interval, so each interval is processed by the task
        that builds it.
        """

        def process_chunk(rows: pa.RecordBatch) -> Batches:
            return _SuffixIntervals(rows, shortest=self.depth).firsts(self.depth)

        suffixes = self._parse_suffixes(texts, shortest=self.depth, with_copies=False)
        candidates = self._sorted(
            texts,
            suffixes,
            process_chunk,
            f"{POSITION_SCHEMA}, n_windows long, text binary",
        )
        deduplicated = keep_first_occurrences(candidates.dropna(subset="text")).select(
            "doc", "offset", F.lit(1)
        )
        return candidates.where(F.isnull("text")).drop("text").union(deduplicated)

    def _cuts(self, data: np.ndarray, bounds: np.ndarray, shortest: int) -> np.ndarray:
        """Return the ``lead`` start, ``text`` start and end offset of each parse row."""
        phrases = parse(data, bounds, self.spacing)
        text_ends = bounds[1:][owners(phrases.bounds)]
        last_phrase_idx = phrases.bounds[1:] - 1
        splits = phrases.ends - WINDOW
        starts = np.maximum(phrases.starts, phrases.ends - self.depth)
        starts[last_phrase_idx] = splits[last_phrase_idx] = bounds[1:]
        start_limits = np.minimum(splits, text_ends - shortest + 1)
        ends = np.minimum(start_limits - 1 + self.depth, text_ends)
        n_standalone = np.maximum(np.minimum(starts, start_limits) - phrases.starts, 0)
        standalone_starts = concat_ranges(phrases.starts, n_standalone)
        standalone_ends = np.minimum(
            standalone_starts + self.depth, np.repeat(text_ends, n_standalone)
        )
        offsets_with_lead = np.array([starts, splits, ends])[:, starts < start_limits]
        return np.hstack(
            [offsets_with_lead, [standalone_starts, standalone_starts, standalone_ends]]
        )

    def _parse_suffixes(
        self, texts: DataFrame, shortest: int, with_copies: bool
    ) -> DataFrame:
        """Return the parse suffixes needed to sort text suffixes of at least ``shortest`` bytes.

        A row's ``text`` starts with a trigger, and its ``lead`` is the phrase up to that trigger.
        A suffix with no trigger within ``depth`` bytes is ordered by the dictionary alone and
        becomes a standalone row with no lead. Unless ``with_copies`` is set, nearby duplicate rows
        are reduced to their first occurrence before the shuffle, so that periodic text does not
        produce one row per byte.
        """

        def extract_suffixes(batches: Batches) -> Batches:
            for block in rebatch_by_bytes(batches, self.piece_bytes):
                block = block.take(_argsort_by_position(block))
                data, bounds = flatten_bytes(block["text"])
                offsets = self._cuts(data, bounds, shortest)
                for row_slice in slice_by_size(
                    offsets[2] - offsets[0], self.piece_bytes
                ):
                    starts, splits, ends = offsets[:, row_slice]
                    if not with_copies:
                        codes = as_numpy(
                            substrings(data, starts, ends).dictionary_encode().indices
                        )
                        first_idx = np.unique(codes, return_index=True)[1]
                        starts = starts[first_idx]
                        splits = splits[first_idx]
                        ends = ends[first_idx]
                    lead = substrings(data, starts, splits)
                    text = substrings(data, splits, ends)
                    yield pa.record_batch(
                        dict(
                            resolve_positions(block, bounds, splits),
                            lead=lead,
                            text=text,
                        )
                    )

        return map_batches(
            texts, extract_suffixes, f"{POSITION_SCHEMA}, lead binary, text binary"
        )

    def _sorted(
        self,
        texts: DataFrame,
        suffixes: DataFrame,
        process_chunk: Callable[[pa.RecordBatch], Batches],
        schema: str,
    ) -> DataFrame:
        """Sort the parse ``suffixes``, run ``process_chunk`` on each chunk and store the result."""

        def process_partition(batches: Batches) -> Batches:
            for chunk in rebatch_by_bytes(batches, self.piece_bytes):
                yield from process_chunk(chunk)

        spark = texts.sparkSession
        n_partitions = count_blocks(texts, self.piece_bytes)
        n_samples = min(
            int(spark.conf.get(_SAMPLES_PER_RANGE)),
            max(_MAX_SAMPLES // n_partitions, 1),
        )
        ranked = (
            suffixes.repartitionByRange(n_partitions, "text", "doc", "offset")
            .sortWithinPartitions("text")
            .withColumn("parse_rank", F.monotonically_increasing_id())
        )
        with setting(spark, _SAMPLES_PER_RANGE, n_samples):
            return store(map_batches(ranked, process_partition, schema))

"""Build a positional inverted index of a corpus and search it for passages.

The index is partitioned by document: a *segment* holds the posting lists for a few megabytes of
text. Posting list size is therefore independent of corpus size, even for frequent terms, and phrase
matching is local to each segment.
"""

from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbyledger.llm.arrays import (
    as_numpy,
    sizes_to_bounds,
    rebatch_by_bytes,
    pack_lists,
    slice_by_size,
    concat_ranges,
    split_words,
    unpack_lists,
)
from lobbyledger.llm.frames import (
    BLOCK_BYTES,
    Batches,
    broadcast,
    count_blocks,
    select_id_and_text,
    map_batches,
    map_cogroups,
    store,
    text_or_empty,
)
from lobbyledger.llm.postings import CANDIDATES_PER_STEP, NO_TERM, Matches, Postings
from lobbyledger.operators.joins import skew_join
from lobbyledger.staging import release

# Words are runs of ASCII alphanumeric and non-ASCII characters.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Target amount of passage text per broadcast.
PASSAGE_BYTES = 4 << 20

# Each row describes either a term or a document in its segment, so one pass can write both.
_ENTRY_TYPES = {
    "segment": "long",
    "term": "binary",
    "positions": "binary",
    "ordinal": "long",
    "doc_id": "long",
    "text_hash": "long",
    "n_words": "long",
}
_ENTRY_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in _ENTRY_TYPES.items())
_SPAN_SCHEMA = (
    "segment long, ordinal long, doc_id long, item_id string, start long, end long"
)


class _QueryWindows(NamedTuple):
    """Deduplicated query phrases, stored in ``terms`` as rows of indexes into ``vocabulary``.

    Phrases that occur in the same set of items share a group ID in ``family``. ``members`` has one
    (item, group) row for each item in each group, sorted by item.
    """

    vocabulary: pa.BinaryArray
    terms: np.ndarray
    family: np.ndarray
    members: np.ndarray
    item_ids: pa.Array


def _build_entry_batch(segment: int, **columns: pa.Array) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))
    nulls = {
        "long": pa.nulls(n_rows, pa.int64()),
        "binary": pa.nulls(n_rows, pa.binary()),
    }
    columns["segment"] = np.full(n_rows, segment)
    return pa.record_batch(
        {name: columns.get(name, nulls[dtype]) for name, dtype in _ENTRY_TYPES.items()}
    )


def _build_query_windows(items: pa.Table, window: int) -> _QueryWindows:
    words = split_words(items["text"], SEPARATORS)
    lengths = np.diff(words.bounds)
    n_windows = np.maximum(lengths - window + 1, lengths > 0)
    item_indexes = np.repeat(np.arange(len(lengths)), n_windows)
    positions = concat_ranges(words.bounds[:-1], n_windows)[:, None] + np.arange(window)
    in_bounds = positions < words.bounds[item_indexes + 1, None]
    terms = np.append(words.codes, np.int32(NO_TERM))[
        np.where(in_bounds, positions, -1)
    ]
    unique_phrases, phrase_ids = np.unique(terms, axis=0, return_inverse=True)
    items_by_phrase = [set() for _ in unique_phrases]
    groups = {}
    for phrase_id, item_index in zip(phrase_ids.tolist(), item_indexes.tolist()):
        items_by_phrase[phrase_id].add(item_index)
    group_ids = np.array(
        [
            groups.setdefault(frozenset(item_set), len(groups))
            for item_set in items_by_phrase
        ],
        int,
    )
    members = sorted(
        (item_index, group_id)
        for item_set, group_id in groups.items()
        for item_index in item_set
    )
    members = np.array(members, int).reshape(-1, 2)
    return _QueryWindows(
        words.vocabulary,
        unique_phrases,
        group_ids,
        members,
        items["item_id"].combine_chunks(),
    )


def _merge_spans_by_item(group_spans: Matches, members: np.ndarray) -> Matches:
    """Expand each phrase group's merged spans to its items, then merge the spans per item."""
    item_indexes, group_ids = members.T
    offsets = np.searchsorted(group_spans.phrase, group_ids)
    sizes = np.searchsorted(group_spans.phrase, group_ids, "right") - offsets
    results = [Matches(*np.zeros((3, 0), np.int64))]
    for batch in slice_by_size(sizes, CANDIDATES_PER_STEP):
        spans = concat_ranges(offsets[batch], sizes[batch])
        span_items = np.repeat(item_indexes[batch], sizes[batch])
        results.append(
            Matches(
                span_items, group_spans.start[spans], group_spans.end[spans]
            ).merged()
        )
    return Matches(*map(np.hstack, zip(*results))).merged()


def _search_segment(
    posting_lists: pa.Table, documents: pa.Table, windows: _QueryWindows, slop: int
) -> pa.Table:
    documents = documents.sort_by("ordinal")
    doc_bounds = sizes_to_bounds(as_numpy(documents["n_words"]))
    term_rows = pc.index_in(windows.vocabulary, posting_lists["term"].combine_chunks())
    packed_positions = posting_lists["positions"].take(term_rows).fill_null(b"")
    postings = Postings(*unpack_lists(packed_positions, ascending=True), doc_bounds)
    has_term = np.append(as_numpy(term_rows.is_valid()), True)
    candidates = np.flatnonzero(has_term[windows.terms].all(axis=1))
    matches = postings.match(windows.terms[candidates], slop)
    group_spans = matches._replace(
        phrase=windows.family[candidates[matches.phrase]]
    ).merged()
    item_indexes, start, end = _merge_spans_by_item(group_spans, windows.members)
    doc_indexes = postings.document_at(start)
    offsets = {
        "start": start - doc_bounds[doc_indexes],
        "end": end - doc_bounds[doc_indexes],
    }
    keys = {
        name: documents[name].take(doc_indexes)
        for name in ("segment", "ordinal", "doc_id")
    }
    return pa.table({**keys, "item_id": windows.item_ids.take(item_indexes), **offsets})


@dataclass(frozen=True)
class InvertedIndex:
    """A persisted inverted index. Each corpus row is keyed by ``segment`` and ``ordinal``."""

    entries: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        path: str | None = None,
        segment_bytes: int = BLOCK_BYTES,
    ) -> "InvertedIndex":
        """Index every word of ``documents`` (``doc_id``, ``text``) in one pass without a shuffle.

        ASCII letters are lowercased and null text is treated as empty. Each row is indexed as a
        separate document, even if its ``doc_id`` is null or duplicated. ``path`` must not already
        exist, and defaults to a location in the shared directory.
        """

        def build_segments(batches: Batches) -> Batches:
            first_segment = TaskContext.get().partitionId() << 32
            for segment, block in enumerate(
                rebatch_by_bytes(batches, segment_bytes), first_segment
            ):
                words = split_words(block["text"], SEPARATORS)
                keys = np.sort(
                    words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
                )
                bounds = sizes_to_bounds(np.bincount(words.codes))
                positions = pack_lists(keys & 0xFFFFFFFF, bounds, ascending=True)
                yield _build_entry_batch(
                    segment, term=words.vocabulary, positions=positions
                )
                yield _build_entry_batch(
                    segment,
                    ordinal=np.arange(len(block)),
                    doc_id=block["doc_id"],
                    text_hash=block["text_hash"],
                    n_words=np.diff(words.bounds),
                )

        texts = select_id_and_text(documents).withColumn(
            "text_hash", F.xxhash64("text")
        )
        return cls(store(map_batches(texts, build_segments, _ENTRY_SCHEMA), path))

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "InvertedIndex":
        return cls(spark.read.schema(_ENTRY_SCHEMA).parquet(path))

    @property
    def documents(self) -> DataFrame:
        """Document rows: ``segment``, ``ordinal``, ``doc_id``, ``text_hash`` and ``n_words``."""
        return self.entries.where(F.col("ordinal").isNotNull()).drop(
            "term", "positions"
        )

    @property
    def postings(self) -> DataFrame:
        """Posting lists: ``segment``, UTF-8 ``term`` and packed, delta-encoded ``positions``."""
        return self.entries.where(F.col("term").isNotNull()).select(
            "segment", "term", "positions"
        )

    def search(
        self,
        items: DataFrame,
        window: int = 13,
        slop: int = 0,
        block_bytes: int = PASSAGE_BYTES,
    ) -> DataFrame:
        """Find matches for any ``window`` consecutive words of ``items`` (``item_id``, ``text``).

        A shorter item is searched as a single window; items with null text or no words match
        nothing. With ``slop`` 0, a window must match as an exact phrase. Otherwise its words must
        appear in order with at most ``slop`` intervening words, and the shortest span around its
        rarest word is used.

        The index is scanned once to fetch the posting lists for the query terms. Items are
        broadcast in blocks of about ``block_bytes``, and windows are deduplicated within a block.

        Returns:
            A DataFrame with ``segment``, ``ordinal``, ``doc_id``, ``item_id`` as a string, and the
            word offsets ``start`` (inclusive) and ``end`` (exclusive). Overlapping matches for the
            same item are merged into one span.
        """
        texts = items.select(
            F.col("item_id").cast("string"), text_or_empty().alias("text")
        )
        n_blocks = count_blocks(texts, block_bytes)
        block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
        blocks = (
            texts.where(block_id == index).distinct().toArrow()
            for index in range(n_blocks)
        )
        postings = self.postings if n_blocks == 1 else self._lists_for(texts)
        spans = [
            self._search_block(postings, _build_query_windows(block, window), slop)
            for block in blocks
        ]
        release(postings)
        return reduce(DataFrame.union, spans)

    def _lists_for(self, texts: DataFrame) -> DataFrame:
        def extract_terms(batches: Batches) -> Batches:
            for block in rebatch_by_bytes(batches, BLOCK_BYTES):
                yield pa.record_batch(
                    {"term": split_words(block["text"], SEPARATORS).vocabulary}
                )

        terms = store(map_batches(texts, extract_terms, "term binary").distinct())
        return store(skew_join(self.postings, terms, "term", "left_semi"))

    def _search_block(
        self, postings: DataFrame, windows: _QueryWindows, slop: int
    ) -> DataFrame:
        spark = self.entries.sparkSession
        broadcast_windows = broadcast(spark, windows)
        terms = spark.createDataFrame(pa.table({"term": windows.vocabulary}))
        query_postings = postings.join(F.broadcast(terms), "term", "left_semi")

        def search(posting_lists: pa.Table, documents: pa.Table) -> pa.Table:
            return _search_segment(
                posting_lists, documents, broadcast_windows.value, slop
            )

        spans = store(
            map_cogroups(
                query_postings, self.documents, "segment", search, _SPAN_SCHEMA
            )
        )
        broadcast_windows.unpersist()
        return spans

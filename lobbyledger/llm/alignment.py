"""Count token alignments between two tokenizers across a corpus.

The first pass aligns the documents and finds the distinct token ID pairs. Pairs are sharded by
their B token ID, and a minimal perfect hash is built for each shard. Counts are accumulated in dense
vectors indexed by that hash and summed by tree aggregation. The second pass realigns the documents
and looks up their link counts. Every hash lookup verifies the key stored in the slot.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lobbyledger.llm import arrays
from lobbyledger.llm.aligner import COUNT_COLUMNS, ID_BITS, Aligner, Alignment
from lobbyledger.llm.arrays import (
    as_numpy,
    flatten_lists,
    list_array,
    matrix_to_list_array,
)
from lobbyledger.llm.frames import (
    Batches,
    broadcast,
    repartition_evenly,
    select_id_and_text,
    map_batches,
    map_cogroups,
    map_groups,
    store,
)
from lobbyledger.llm.perfect_hash import PerfectHash
from lobbyledger.staging import release

# Target number of pairs per shard, and roughly the rows a task processes against a shard at once.
SHARD_PAIRS = 250_000
# Number of vectors summed at each node of the aggregation tree.
FAN_IN = 8
# Each broadcast pair takes 18 bytes. Above this limit, lookups use a shuffle instead.
MAX_BROADCAST_PAIRS = 4_000_000

_BLOCK_BYTES = 3 << 20
_LOOKUP_COLUMNS = ["n_best", "count_sum"]
_ALIGNMENT_SCHEMA = (
    f"doc_id long, {', '.join(f'{name} long' for name in COUNT_COLUMNS)}, groups string"
)
_HASH_SCHEMA = ", ".join(f"{name} array<long>" for name in PerfectHash._fields)


def _read_hash(row: pa.Table) -> PerfectHash:
    return PerfectHash(*[flatten_lists(row[name])[0] for name in PerfectHash._fields])


class _Shard(NamedTuple):
    """Link counts by hash slot, with a flag for counts that are the maximum for their B token ID."""

    hash: PerfectHash
    counts: np.ndarray
    is_best: np.ndarray

    @classmethod
    def read(cls, row: pa.Table) -> Self:
        pair_hash, (counts, _) = _read_hash(row), flatten_lists(row["counts"])
        b_ids = pair_hash.keys >> ID_BITS
        max_counts = np.zeros(b_ids.max() + 1, np.int64)
        np.maximum.at(max_counts, b_ids, counts)
        return cls(pair_hash, counts, counts == max_counts[b_ids])

    def look_up(self, pairs: np.ndarray) -> np.ndarray:
        """Return each pair's per-link contribution to the `_LOOKUP_COLUMNS` sums, as two rows."""
        slots = self.hash.slots(pairs)
        return np.stack([self.is_best[slots], self.counts[slots]])


def _align(
    batches: Batches, aligner: Broadcast
) -> Iterator[tuple[pa.Array, Alignment]]:
    for block in arrays.rebatch_by_bytes(batches, _BLOCK_BYTES):
        yield block["doc_id"], aligner.value.align(block["text"])


def _build_alignment_batch(
    doc_ids: pa.Array, alignment: Alignment, **extra_columns: pa.Array
) -> pa.RecordBatch:
    counts = {
        name: alignment.sum_words(as_numpy(alignment.words[name]))
        for name in COUNT_COLUMNS
    }
    return pa.record_batch(
        {"doc_id": doc_ids, **counts, "groups": alignment.groups(), **extra_columns}
    )


def _count_partition_links(batches: Batches, aligner: Broadcast) -> Batches:
    """Pre-aggregate a partition's link counts by ``pair``, flushing if the buffer grows too large."""
    buffer = []
    for _, alignment in _align(batches, aligner):
        pairs, bounds = flatten_lists(alignment.words["pairs"])
        word_counts = np.bincount(alignment.codes, minlength=len(alignment.words))
        weights = np.repeat(word_counts, np.diff(bounds))
        buffer.append(pa.table({"pair": pairs, "n": weights}).filter(weights > 0))
        sums = (
            pa.concat_tables(buffer)
            .group_by("pair", use_threads=False)
            .aggregate([("n", "sum")])
        )
        buffer = [pa.table({"pair": sums["pair"], "n": sums["n_sum"]})]
        if len(sums) > 4 * SHARD_PAIRS:
            yield from buffer.pop().to_batches()
    for remaining in buffer:
        yield from remaining.to_batches()


def _build_hash(pairs: pa.Table) -> pa.Table:
    hash_fields = PerfectHash.build(as_numpy(pairs["pair"]))._asdict()
    hash_columns = {
        name: matrix_to_list_array(values[None]) for name, values in hash_fields.items()
    }
    return pa.table({"shard": pairs["shard"][:1], **hash_columns})


def _build_count_vector(tallies: pa.Table, shard: pa.Table) -> pa.Table:
    pair_hash = _read_hash(shard)
    counts = np.zeros(len(pair_hash.keys), np.int64)
    np.add.at(
        counts, pair_hash.slots(as_numpy(tallies["pair"])), as_numpy(tallies["n"])
    )
    return shard.select(["shard", "lane"]).append_column(
        "counts", matrix_to_list_array(counts[None])
    )


def _sum_count_vectors(vectors: pa.Table) -> pa.Table:
    counts = (
        flatten_lists(vectors["counts"])[0]
        .reshape(len(vectors), -1)
        .sum(0, keepdims=True)
    )
    return vectors.select(["shard", "lane"])[:1].append_column(
        "counts", matrix_to_list_array(counts)
    )


def _pair_shard_id(n_shards: int) -> Column:
    return F.shiftright("pair", ID_BITS) % n_shards


def _salted_cogroup_with_shards(
    df: DataFrame,
    shards: DataFrame,
    n_shards: int,
    n_salts: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Salt rows to spread out hot pairs, and cogroup each salt bucket with a replica of its shard."""
    salt = F.pmod(F.xxhash64(*df.columns), F.lit(n_salts))
    salted_df = df.withColumn("node", salt * n_shards + _pair_shard_id(n_shards))
    replicated_df = shards.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    replicated_df = replicated_df.withColumn(
        "node", F.col("lane").cast("long") * n_shards + F.col("shard")
    )
    return map_cogroups(salted_df, replicated_df, "node", func, schema)


def _look_up_in_task(
    batches: Batches, aligner: Broadcast, shards: Broadcast, n_shards: int
) -> Batches:
    for doc_ids, alignment in _align(batches, aligner):
        pairs, bounds = flatten_lists(alignment.words["pairs"])
        is_used = np.bincount(alignment.codes, minlength=len(alignment.words)) > 0
        shard_ids = np.where(
            np.repeat(is_used, np.diff(bounds)), (pairs >> ID_BITS) % n_shards, -1
        )
        lookup_values = np.zeros((len(_LOOKUP_COLUMNS), len(pairs)), np.int64)
        for shard in range(n_shards):
            if len(pair_indices := np.flatnonzero(shard_ids == shard)):
                lookup_values[:, pair_indices] = shards.value[shard].look_up(
                    pairs[pair_indices]
                )
        sums = [
            alignment.sum_words(arrays.list_sums(row, bounds, np.int64))
            for row in lookup_values
        ]
        yield _build_alignment_batch(
            doc_ids, alignment, **dict(zip(_LOOKUP_COLUMNS, sums))
        )


def _extract_links(batches: Batches, aligner: Broadcast) -> Batches:
    for doc_ids, alignment in _align(batches, aligner):
        pairs, bounds = flatten_lists(alignment.words["pairs"].take(alignment.codes))
        yield _build_alignment_batch(
            doc_ids, alignment, pairs=list_array(pairs, bounds[alignment.bounds])
        )


def _look_up_in_cogroup(links: pa.Table, shard: pa.Table) -> pa.Table:
    lookup_values = _Shard.read(shard).look_up(as_numpy(links["pair"])) * as_numpy(
        links["n"]
    )
    return pa.table({"row": links["row"], **dict(zip(_LOOKUP_COLUMNS, lookup_values))})


@dataclass(frozen=True)
class LinkCounts:
    """Corpus-wide link counts for each token ID pair; see `count_links`.

    Attributes:
        shards: One row per ``shard``, with the fields of its `PerfectHash` and its ``counts``.
    """

    texts: DataFrame
    aligner: Broadcast
    shards: DataFrame
    n_shards: int
    n_pairs: int

    def pairs(self) -> DataFrame:
        """Return the counts as a DataFrame with columns ``a_id``, ``b_id`` and ``n_links``."""
        slots_df = self.shards.select(F.inline(F.arrays_zip("keys", "counts")))
        return slots_df.select(
            (F.col("keys") % (1 << ID_BITS)).alias("a_id"),
            F.shiftright("keys", ID_BITS).alias("b_id"),
            F.col("counts").alias("n_links"),
        )

    def documents(self, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS) -> DataFrame:
        """Realign the corpus and look up the count of every link.

        Produces one output row per input row, even if ``doc_id`` is null or duplicated. A text
        without tokens gets zero counts and ``''`` for its groups.

        Returns:
            ``doc_id``; the token counts ``n_a`` and ``n_b``; ``n_groups`` and ``n_links``; ``groups``
            formatted as ``a1,a2|b1;a3|b2,b3``; ``n_best``, the number of links with the maximum count
            for their B token ID, including ties; and ``count_sum``, the sum of the link counts.
        """
        if self.n_pairs > max_broadcast_pairs:
            return self._look_up_by_shuffle()
        shard_table = self.shards.toArrow()
        shards = {
            shard_id: _Shard.read(shard_table[i : i + 1])
            for i, shard_id in enumerate(shard_table["shard"].to_pylist())
        }
        broadcast_shards = broadcast(self.texts.sparkSession, shards)
        lookup_func = partial(
            _look_up_in_task,
            aligner=self.aligner,
            shards=broadcast_shards,
            n_shards=self.n_shards,
        )
        return map_batches(
            self.texts, lookup_func, f"{_ALIGNMENT_SCHEMA}, n_best long, count_sum long"
        )

    def _look_up_by_shuffle(self) -> DataFrame:
        extract_func = partial(_extract_links, aligner=self.aligner)
        aligned_df = map_batches(
            self.texts, extract_func, f"{_ALIGNMENT_SCHEMA}, pairs array<long>"
        )
        aligned_df = store(
            aligned_df.withColumn("row", F.monotonically_increasing_id())
        )
        links_df = aligned_df.select("row", F.explode("pairs").alias("pair"))
        links_df = store(links_df.groupBy("row", "pair").agg(F.count("*").alias("n")))
        n_salts = math.ceil(links_df.count() / (self.n_shards * 4 * SHARD_PAIRS)) or 1
        schema = "row long, n_best long, count_sum long"
        lookup_df = _salted_cogroup_with_shards(
            links_df, self.shards, self.n_shards, n_salts, _look_up_in_cogroup, schema
        )
        sums_df = store(
            lookup_df.groupBy("row").agg(
                *[F.sum(name).alias(name) for name in _LOOKUP_COLUMNS]
            )
        )
        release(links_df)
        return (
            aligned_df.drop("pairs")
            .join(sums_df, "row", "left")
            .fillna(0, _LOOKUP_COLUMNS)
            .drop("row")
        )


def count_links(
    documents_df: DataFrame,
    aligner: Aligner,
    shard_pairs: int = SHARD_PAIRS,
    fan_in: int = FAN_IN,
) -> LinkCounts:
    """Align each full ``text`` and count links across the corpus by token ID pair.

    A *link* connects an A token and a B token whose byte ranges overlap. A *group* ends at each
    token boundary shared by both tokenizers. A text has no tokens if it is null or empty, or if
    either tokenizer's tokens do not decode to a space followed by the text. Duplicate rows are
    counted separately, other columns are ignored, and empty input produces no pairs. Each task
    buffers 3 MB of text at a time, or one document if that is larger. Text is never shuffled.
    ``shard_pairs`` and ``fan_in`` do not affect the result.
    """
    texts_df = select_id_and_text(documents_df)
    broadcast_aligner = broadcast(documents_df.sparkSession, aligner)
    partial_counts_df = map_batches(
        texts_df,
        partial(_count_partition_links, aligner=broadcast_aligner),
        "pair long, n long",
    )
    partial_counts_df = store(
        partial_counts_df.withColumn("task", F.spark_partition_id())
    )
    distinct_pairs_df = store(partial_counts_df.select("pair").distinct())
    n_pairs = distinct_pairs_df.count()
    n_shards = math.ceil(n_pairs / shard_pairs) or 1
    sharded_df = repartition_evenly(
        distinct_pairs_df.withColumn("shard", _pair_shard_id(n_shards)), "shard"
    )
    hashes_df = store(
        map_groups(sharded_df, "shard", _build_hash, f"shard int, {_HASH_SCHEMA}")
    )

    n_salts = math.ceil(partial_counts_df.count() / (n_shards * shard_pairs)) or 1
    schema = "shard int, lane int, counts array<long>"
    vectors_df = _salted_cogroup_with_shards(
        partial_counts_df, hashes_df, n_shards, n_salts, _build_count_vector, schema
    )
    while n_salts > 1:
        n_salts = math.ceil(n_salts / max(fan_in, 2))
        vectors_df = vectors_df.withColumn("lane", F.col("lane") % n_salts)
        nodes_df = repartition_evenly(
            vectors_df.withColumn("node", F.col("lane") * n_shards + F.col("shard")),
            "node",
        )
        vectors_df = map_groups(nodes_df, "node", _sum_count_vectors, schema)
    shards_df = store(hashes_df.join(vectors_df.drop("lane").hint("merge"), "shard"))
    for df in (partial_counts_df, distinct_pairs_df, hashes_df):
        release(df)
    return LinkCounts(texts_df, broadcast_aligner, shards_df, n_shards, n_pairs)

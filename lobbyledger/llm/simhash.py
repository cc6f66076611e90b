"""Near-duplicate document detection using SimHash fingerprints and a Gray-order index."""

from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbyledger.llm.arrays import (
    as_numpy,
    sizes_to_bounds,
    flatten_bytes,
    rebatch_by_bytes,
    list_sums,
    concat_ranges,
    true_runs,
    rebatch_by_key,
)
from lobbyledger.llm.components import (
    label_components,
    merge_labels,
    assign_component_ids,
)
from lobbyledger.llm.frames import (
    Batches,
    document_key,
    select_id_and_text,
    map_batches,
    store,
    exclude_documents,
)
from lobbyledger.llm.gray_index import GrayIndex
from lobbyledger.operators.joins import skew_join
from lobbyledger.operators.ranking import top_per_key
from lobbyledger.staging import repartition_for_parallelism

BITS = 64
SEED = 42
HASHES_PER_STEP = 1 << 14

_BYTES_PER_STEP = 1 << 20
_SPACE = ord(" ")
# Lowercases A-Z and maps all ASCII whitespace to spaces.
_NORMALIZATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes and their per-text bounds.

    Text is normalized to one space after each word, so every shingle is a contiguous byte range.
    """
    data, bounds = flatten_bytes(texts)
    data = np.frombuffer(
        np.insert(data, bounds[1:], _SPACE).tobytes().translate(_NORMALIZATION_TABLE),
        np.uint8,
    )
    keep_mask = data != _SPACE
    starts, ends = true_runs(keep_mask)
    keep_mask[ends] = True
    normalized = data[keep_mask].tobytes()
    word_offsets = sizes_to_bounds(ends - starts + 1)

    word_bounds = np.searchsorted(starts, bounds + np.arange(len(bounds)))
    n_words = np.diff(word_bounds)
    widths = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - widths + 1, 0)
    first_words = concat_ranges(word_bounds[:-1], n_shingles)
    starts, ends = (
        word_offsets[first_words],
        word_offsets[first_words + np.repeat(widths, n_shingles)] - 1,
    )
    hashes = np.empty(len(first_words), np.uint64)
    for chunk_start in range(0, len(hashes), HASHES_PER_STEP):
        chunk = slice(chunk_start, chunk_start + HASHES_PER_STEP)
        shingles = [
            normalized[start:end]
            for start, end in zip(starts[chunk].tolist(), ends[chunk].tolist())
        ]
        hashes[chunk] = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64
        )
    return hashes, sizes_to_bounds(n_shingles)


def _majority_bits(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each list of hashes, return the bits that are set in more than half of them."""
    bit_counts = np.zeros((len(bounds) - 1, BITS), np.int64)
    for start in range(0, len(hashes), HASHES_PER_STEP):
        chunk = hashes[start : start + HASHES_PER_STEP]
        first, last = (
            np.searchsorted(bounds, [start, start + len(chunk) - 1], "right") - 1
        )
        bits = np.unpackbits(chunk.view(np.uint8)).reshape(-1, BITS)
        chunk_bounds = np.clip(bounds[first : last + 2] - start, 0, len(chunk))
        bit_counts[first : last + 1] += list_sums(bits, chunk_bounds, np.uint16)
    return np.packbits(2 * bit_counts > np.diff(bounds)[:, None]).view(np.int64)


def fingerprint_documents(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the 64-bit SimHash ``fingerprint`` of each row.

    A-Z is lowercased and text is split on ASCII whitespace. Each shingle of ``shingle_words`` words
    is hashed with XXH64 (seed 42); a shorter text forms a single shingle. Text with no words,
    including null, has fingerprint 0. Each task holds one megabyte of text in memory, or one
    document if that is larger.
    """

    def fingerprint_batches(batches: Batches) -> Batches:
        for block in rebatch_by_bytes(batches, _BYTES_PER_STEP):
            fingerprints = pa.array(
                _majority_bits(*_shingle_hashes(block["text"], shingle_words))
            )
            yield block.drop_columns("text").append_column("fingerprint", fingerprints)

    hashed = select_id_and_text(documents).withColumn("text_hash", F.xxhash64("text"))
    return map_batches(
        hashed, fingerprint_batches, "doc_id long, text_hash long, fingerprint long"
    )


def _split_bit_mask(mask: int, n_parts: int) -> list[int]:
    """Distribute the bits of ``mask`` round-robin into disjoint signed 64-bit masks."""
    bits = [1 << position for position in range(BITS) if mask >> position & 1]
    parts = [sum(bits[part::n_parts]) for part in range(n_parts)]
    return np.array(parts, np.uint64).view(np.int64).tolist()


def _bucket_fingerprints(
    nodes: DataFrame, max_distance: int, max_group: int
) -> DataFrame:
    """Replicate fingerprints into buckets of at most ``max_group`` so every close pair shares one.

    Two fingerprints within ``max_distance`` agree on at least one of ``max_distance + 1`` disjoint
    bit masks. Oversized buckets are split again the same way, using the bits that vary within them.
    """
    n_parts = max_distance + 1

    def split_buckets(members: DataFrame) -> DataFrame:
        exploded = members.select("node", "group", F.explode("parts").alias("part"))
        bucket_id = F.xxhash64("group", "part", F.col("node").bitwiseAND(F.col("part")))
        return exploded.select("node", bucket_id.alias("group"))

    members = split_buckets(
        nodes.withColumns(
            {"group": F.lit(0), "parts": F.lit(_split_bit_mask(-1, n_parts))}
        )
    )
    varying_bits = F.bit_or("node").bitwiseXOR(F.bit_and("node"))
    finalized = []
    while True:
        bucket_stats = members.groupBy("group").agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        # With over 2 ** max_distance distinct members, enough bits vary to make every mask nonzero.
        oversized = store(
            bucket_stats.where(F.col("size") > max(max_group, 2**max_distance))
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finalized, members)
        finalized.append(skew_join(members, oversized, "group", "left_anti"))
        split_mask_udf = F.udf(
            lambda mask: _split_bit_mask(mask, n_parts), "array<long>", useArrow=True
        )
        bucket_masks = oversized.select(
            "group", split_mask_udf("varying").alias("parts")
        )
        members = store(split_buckets(skew_join(members, bucket_masks, "group")))


def link_fingerprints(
    nodes: DataFrame, max_distance: int = 4, max_group: int = 4096
) -> DataFrame:
    """Return edges (``left``, ``right``) that connect fingerprints within ``max_distance`` bits.

    ``node`` must hold distinct fingerprints. Each task searches its buckets with a `GrayIndex` and
    emits at most one edge per member, giving the same connected components as all close pairs.
    """
    if not 0 <= max_distance < BITS // 2:
        raise ValueError(f"max_distance must be from 0 to {BITS // 2 - 1}")

    def find_edges(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "group"):
            index = GrayIndex(as_numpy(batch["node"]), as_numpy(batch["group"]))
            labels = np.arange(len(batch))
            for left, right in index.close_pairs(max_distance):
                merge_labels(labels, left, right)
            non_roots = np.flatnonzero(labels != np.arange(len(batch)))
            fingerprints = index.fingerprints.view(np.int64)
            yield pa.record_batch(
                {
                    "left": fingerprints[non_roots],
                    "right": fingerprints[labels[non_roots]],
                }
            )

    bucketed = repartition_for_parallelism(
        _bucket_fingerprints(nodes.select("node"), max_distance, max_group), "group"
    )
    return map_batches(
        bucketed.sortWithinPartitions("group"), find_edges, "left long, right long"
    )


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_group: int = 4096,
) -> DataFrame:
    """Group ``documents`` (``doc_id``, ``text``) by the Hamming distance of their fingerprints.

    The search is exact and processes each distinct fingerprint once, however many rows share it.
    ``max_group`` limits the work per index and does not affect the result.

    Text with no words, including null, has fingerprint 0 and is linked like any other. The output
    has one row per input row, even for duplicate ``doc_id`` values. Null ids are ignored when
    choosing ``component_id``, so it is null only if every id in the group is null. Empty input
    returns no rows.

    Returns:
        ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` (the lowest ``doc_id`` in the
        connected component) and ``root`` (its lowest fingerprint, unique even if ids are not).
    """
    fingerprints = store(fingerprint_documents(documents, shingle_words))
    by_fingerprint = fingerprints.groupBy(F.col("fingerprint").alias("node"))
    nodes = store(by_fingerprint.agg(F.min("doc_id").alias("first_id")))
    edges = link_fingerprints(nodes, max_distance, max_group)
    components = assign_component_ids(label_components(nodes, edges))
    labeled = skew_join(fingerprints, components, F.col("fingerprint") == F.col("node"))
    return labeled.select(*fingerprints.columns, "component_id", "root")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the lowest ``doc_id``.

    All columns are preserved. Null ids sort last, and duplicate rows are reduced to one.
    """
    groups = group_near_duplicates(documents, shingle_words, max_distance)
    key_counts = store(
        groups.groupBy("root", F.struct("doc_id", "text_hash").alias("key")).count()
    )
    first_key = F.min(F.struct(F.col("key.doc_id").isNull(), "key"))["key"]
    with_first_key = skew_join(
        key_counts, key_counts.groupBy("root").agg(first_key.alias("first")), "root"
    )
    is_first = F.col("key") == F.col("first")
    is_duplicate = F.col("count") > 1
    unique_rows = exclude_documents(
        documents, with_first_key.where(~is_first | is_duplicate).select("key.*")
    )
    if key_counts.where(is_duplicate).isEmpty():
        return unique_rows
    # Only rows that share a key need to be shuffled together to select one.
    keyed = documents.select(
        document_key().alias("key"), F.struct("*").alias("document")
    )
    duplicate_rows = skew_join(
        keyed, with_first_key.where(is_first & is_duplicate), "key", "left_semi"
    )
    deduplicated = top_per_key(
        duplicate_rows, ["key"], [F.to_json("document")], 1, "place"
    )
    return unique_rows.union(deduplicated.select("document.*"))

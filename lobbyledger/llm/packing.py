"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006)."""

import math
import os
from collections import defaultdict, deque
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbyledger.llm.arrays import (
    binary_array,
    sizes_to_bounds,
    rebatch_by_bytes,
    owners,
)
from lobbyledger.llm.frames import Batches, select_id_and_text, map_batches
from lobbyledger.llm.tokenizing import TextEncoder

ID_BYTES = 4
TEXT_BYTES_PER_STEP = 4 << 20
PIECE_SCHEMA = (
    "doc_id long, start long, length long, token_ids binary, doc_tokens long,"
    " sequence_id long, offset long"
)


class SumOfSquaresPacker:
    """Online bin packer that keeps partially filled windows evenly spread across fill levels.

    ``levels[h]`` counts the windows that hold ``h`` tokens, for ``0 < h < capacity``. Each piece is
    placed to minimise the sum of squared counts, with ties going to the fullest window. An even
    spread of fill levels leaves a suitable gap for any incoming length.
    """

    def __init__(self, capacity: int, first_window: int = 0):
        self.capacity = capacity
        self.first_window = first_window
        self.levels = np.zeros(capacity + 1, np.int64)
        self.n_windows = 0
        self._windows_at: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a window and return the window id and the piece's offset."""
        level = self._best_level(length) if length < self.capacity else 0
        if level:
            window = self._windows_at[level].pop()
            self.levels[level] -= 1
        else:
            window = self.first_window + self.n_windows
            self.n_windows += 1
        if level + length < self.capacity:
            self._windows_at[level + length].append(window)
            self.levels[level + length] += 1
        return window, level

    def unfinished(self) -> dict[int, int]:
        """Return the fill level of each partially filled window, emptiest first."""
        return {
            window: h
            for h, windows in sorted(self._windows_at.items())
            for window in windows
        }

    def _best_level(self, length: int) -> int:
        feasible = self.levels[: self.capacity - length + 1].nonzero()[0][::-1]
        if not len(feasible):
            return 0
        # Incrementing a count n changes the sum of squares by 2n + 1; decrementing, by 1 - 2n.
        updated = feasible + length
        delta = (
            2 * (self.levels[updated] - self.levels[feasible])
            + 1
            + (updated < self.capacity)
        )
        best_idx = delta.argmin()
        return (
            int(feasible[best_idx])
            if delta[best_idx] <= 2 * self.levels[length] + 1
            else 0
        )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_tokens: np.ndarray, capacity: int
) -> dict[str, pa.Array]:
    """Split each document into pieces of ``capacity`` tokens plus a remainder."""
    piece_bounds = sizes_to_bounds(-(-doc_tokens // capacity))
    doc_idx = owners(piece_bounds)
    start = (np.arange(len(doc_idx)) - piece_bounds[doc_idx]) * capacity
    length = np.minimum(doc_tokens[doc_idx] - start, capacity)
    return {
        "doc_id": doc_ids.take(doc_idx),
        "start": start,
        "length": length,
        "token_ids": binary_array(
            ids.astype("<u4"), ID_BYTES * sizes_to_bounds(length)
        ),
        "doc_tokens": doc_tokens[doc_idx],
    }


def _compact_windows(
    pieces: pa.RecordBatch, packer: SumOfSquaresPacker, max_padding: float
) -> pa.RecordBatch:
    """Reduce excess padding by redistributing the emptiest windows into the largest other gaps."""
    levels = packer.unfinished()
    capacity = packer.capacity
    padding = len(levels) - sum(levels.values()) / capacity
    n_sources = max(
        min(int(padding), math.ceil(padding - max_padding * packer.n_windows)), 0
    )
    source_windows = set(list(levels)[:n_sources])
    target_windows = deque(list(levels)[n_sources:])
    compacted = []
    for piece in pieces.to_pylist():
        if piece["sequence_id"] not in source_windows:
            compacted.append(piece)
            continue
        start, ids = piece["start"], piece["token_ids"]
        while ids:
            window = target_windows[0]
            length = min(len(ids) // ID_BYTES, capacity - levels[window])
            fragment = {
                "start": start,
                "length": length,
                "token_ids": ids[: ID_BYTES * length],
            }
            compacted.append(
                {**piece, **fragment, "sequence_id": window, "offset": levels[window]}
            )
            start = start + length
            ids = ids[ID_BYTES * length :]
            levels[window] += length
            if levels[window] == capacity:
                target_windows.popleft()
    return pa.RecordBatch.from_pylist(compacted, pieces.schema)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 1,
    max_padding: float = 0.005,
) -> DataFrame:
    """Tokenize ``documents`` (``doc_id``, ``text``) and pack them into windows of ``capacity``.

    Each document is encoded as its token ids followed by ``end_id``. Documents longer than a window
    are split into full windows plus a remainder. Each partition is packed as an independent stream,
    so there is no shuffle. Its rows are sorted first to make task retries deterministic.

    Some windows are only partially filled at the end of a partition. If their padding exceeds the
    fraction ``max_padding`` of the partition, the emptiest are split up to fill the others. Set
    ``max_padding`` to 1 to disable this compaction.

    A null or empty text is encoded as the single token ``end_id``. Every row is packed, even if its
    ``doc_id`` is null or duplicated. Empty input gives no pieces.

    Returns:
        One row per piece: ``doc_id``, ``start`` in the document, ``length``, ``token_ids``
        (little-endian uint32), the document's ``doc_tokens``, the piece's ``sequence_id`` and its
        ``offset`` in that sequence. The pieces of a sequence are contiguous from offset 0.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    sc = documents.sparkSession.sparkContext
    tokenizer_config = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def pack(batches: Batches) -> Batches:
        # Each task has one core, but the tokenizer would start a thread per core on the machine.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, packer, pending = None, None, []
        for batch in rebatch_by_bytes(batches, TEXT_BYTES_PER_STEP):
            encoder = encoder or TextEncoder(tokenizer_config.value)
            packer = packer or SumOfSquaresPacker(
                capacity, batch["stream"][0].as_py() << 32
            )
            ids, bounds = encoder.encode(batch["text"])
            ids = np.insert(ids, bounds[1:], end_id)
            doc_tokens = np.diff(bounds) + 1
            cols = _split_into_pieces(batch["doc_id"], ids, doc_tokens, capacity)
            cols["sequence_id"], cols["offset"] = zip(
                *map(packer.place, cols["length"].tolist())
            )
            pieces = pa.concat_batches([*pending, pa.record_batch(cols)])
            is_pending = np.isin(pieces["sequence_id"], list(packer.unfinished()))
            pending = [pieces.filter(is_pending)]
            yield pieces.filter(~is_pending)
        yield from (_compact_windows(pieces, packer, max_padding) for pieces in pending)

    sorted_df = select_id_and_text(documents).sortWithinPartitions("doc_id", "text")
    return map_batches(
        sorted_df.withColumn("stream", F.spark_partition_id()), pack, PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from `pack_documents` into padded training sequences.

    Returns:
        ``sequence_id``, ``n_tokens`` before padding, ``token_ids`` padded to ``capacity``, and the
        ``doc_ids`` and ``offsets`` of the pieces, for masking attention between documents.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    padding = F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.rpad(token_ids, ID_BYTES * capacity, padding).alias("token_ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lobbyledger.llm import queries, tokenizing
from lobbyledger.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
)
from tests.llm.corpora import documents, prose


def vocabulary_file(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


def assert_matches_reference_tokenizer(texts, name=queries.TOKENIZER_FILE):
    tokenizer_json = Path(vocabulary_file(name)).read_text()
    ids, offsets = tokenizing.TextEncoder(tokenizer_json).encode(pa.array(texts))
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    for text, encoding, start, end in zip(texts, expected, offsets, offsets[1:]):
        assert ids[start:end].tolist() == encoding.ids, text


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encodes_whitespace_contractions_and_special_tokens(name):
    rng = random.Random(1)
    parts = [
        *"      aZ1'.\n\té漢\x85\xa0\x1c\0",
        "'ll",
        "<|endoftext|>",
        "\N{EM SPACE}",
        "word",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(1600)]
    assert_matches_reference_tokenizer(
        [*texts, " \xa0" * 50_000 + "x", "ab" * 50_000], name
    )


def test_encodes_unicode_adjacent_to_letters_digits_and_whitespace():
    code_points = [*range(0xD800), *range(0xE000, 0x10200), *range(0x1F200, 0x1FC00)]
    assert_matches_reference_tokenizer(
        [f"a{c}'s 1{c}'d\n\n{c}" for c in map(chr, code_points)]
    )


def test_each_placement_minimises_sum_of_squares():
    capacity = 12
    rng = random.Random(2)
    fill_levels = []

    def sum_of_squares(levels):
        return sum(
            n * n for level, n in Counter(levels).items() if 0 < level < capacity
        )

    packer = SumOfSquaresPacker(capacity)
    for length in rng.choices(range(1, capacity + 1), k=400):
        candidates = [*fill_levels, 0]
        min_cost = min(
            sum_of_squares(
                [*candidates[:index], level + length, *candidates[index + 1 :]]
            )
            for index, level in enumerate(candidates)
            if level + length <= capacity
        )
        bin_index, offset = packer.place(length)
        assert candidates[bin_index] == offset
        fill_levels[bin_index : bin_index + 1] = [offset + length]
        assert sum_of_squares(fill_levels) == min_cost


def test_each_token_is_packed_exactly_once(spark, sample_dir, sample_rows):
    tokenizer = Tokenizer.from_file(vocabulary_file())
    pieces = queries.packed_pieces(spark, sample_dir).coalesce(1).collect()
    assert max(get_sequence_lengths(pieces)) == 2048
    for doc_id, text in sample_rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        start = 0
        while start < len(ids):
            piece = next(
                piece
                for piece in pieces
                if (piece.doc_id, piece.start, piece.doc_tokens)
                == (doc_id, start, len(ids))
                and piece.ids_crc32 == zlib.crc32(ids[start : start + piece.length])
            )
            pieces.remove(piece)
            start += piece.length
        assert start == len(ids)
    assert not pieces


def test_packing_has_low_padding_and_split_rates(spark, data_dir):
    pieces = queries.packed_pieces(spark, data_dir).collect()
    assert np.mean(get_sequence_lengths(pieces)) > 0.99 * 2048
    assert np.mean([piece.start % 2048 > 0 for piece in pieces]) < 0.15


def test_sequences_are_padded_and_decode_to_original_documents(spark):
    texts = {doc_id: prose(doc_id, doc_id % 9) for doc_id in range(40)}
    docs_df = documents(spark, texts.items())
    pieces_df = pack_documents(
        docs_df, vocabulary_file(), 64, end_id=50256, max_padding=1
    )
    tokenizer = Tokenizer.from_file(vocabulary_file())
    decoded = {}
    for row in assemble_sequences(pieces_df, 64, pad_id=70_000).collect():
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert ids[row.n_tokens :] == [70_000] * (64 - row.n_tokens)
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], row.n_tokens]
        ):
            assert ids[end - 1] == 50256
            decoded[doc_id] = tokenizer.decode(ids[start : end - 1])
    assert decoded == texts

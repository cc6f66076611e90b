import hashlib
import random
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lobbyledger.llm import queries
from lobbyledger.llm.aligner import Aligner
from lobbyledger.llm.alignment import count_links
from lobbyledger.llm.perfect_hash import PerfectHash
from tests.llm.corpora import documents, sort_rows, make_edge_case_rows, prose

TOKENIZER_FILES = [queries.TOKENIZER_FILE, queries.PIECE_TOKENIZER_FILE]
PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES}
CHAR_TO_BYTE |= {
    chr(n): byte
    for n, byte in enumerate(sorted({*range(256)} - {*PRINTABLE_BYTES}), 256)
}


@pytest.fixture(scope="module")
def aligner():
    return Aligner(*map(queries.tokenizer_path, TOKENIZER_FILES))


@cache
def libraries():
    a_path, b_path = map(queries.tokenizer_path, TOKENIZER_FILES)
    a_tokenizer = Tokenizer.from_file(a_path)
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(model_file=b_path)


def piece_bytes(piece):
    if re.fullmatch("<0x[0-9A-F]{2}>", piece):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


def align_whole_text(text):
    """Tokenize the unsplit text with both tokenizers and return token counts, groups and links."""
    a_tokenizer, b_tokenizer = libraries()
    padded = " " + (text or "")
    a = a_tokenizer.encode(padded, add_special_tokens=False).ids
    b = b_tokenizer.encode(text or "")
    a_bytes = [bytes(map(CHAR_TO_BYTE.get, a_tokenizer.id_to_token(n))) for n in a]
    b_bytes = [piece_bytes(b_tokenizer.id_to_piece(n)) for n in b]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == padded.encode():
        return 0, 0, [], []
    a_ends, b_ends = (
        list(accumulate(map(len, tokens))) for tokens in (a_bytes, b_bytes)
    )

    def ids_in_span(ids, ends, start, end):
        return ids[bisect_right(ends, start) : bisect_left(ends, end) + 1]

    def format_ids(*args):
        return ",".join(map(str, ids_in_span(*args)))

    bounds = [0, *sorted({*a_ends} & {*b_ends})]
    groups = [
        f"{format_ids(a, a_ends, *s)}|{format_ids(b, b_ends, *s)}"
        for s in zip(bounds, bounds[1:])
    ]
    spans = zip(a, [0, *a_ends], a_ends)
    return (
        len(a),
        len(b),
        groups,
        [(x, y) for x, *s in spans for y in ids_in_span(b, b_ends, *s)],
    )


def align_by_brute_force(rows):
    aligned = [(doc_id, *align_whole_text(text)) for doc_id, text in rows]
    counts = Counter(link for *_, links in aligned for link in links)
    max_counts = Counter()
    for (_, b), count in counts.items():
        max_counts[b] = max(max_counts[b], count)
    doc_stats = [
        (
            *(*prefix, len(groups), len(links), ";".join(groups)),
            sum(counts[link] == max_counts[link[1]] for link in links),
            sum(counts[link] for link in links),
        )
        for *prefix, groups, links in aligned
    ]
    return doc_stats, counts


def test_token_alignments_match_brute_force(spark, sample_rows, sample_dir):
    expected = [
        (
            *prefix,
            n_best,
            count_sum,
            groups and hashlib.sha256(groups.encode()).hexdigest(),
        )
        for *prefix, groups, n_best, count_sum in align_by_brute_force(sample_rows)[0]
    ]
    result_df = queries.token_alignments(spark, sample_dir)
    columns = "doc_id n_a n_b n_groups n_links n_best count_sum".split()
    assert result_df.dtypes == [
        *[(name, "bigint") for name in columns],
        ("groups_sha256", "string"),
    ]
    assert sort_rows(result_df.collect()) == sort_rows(expected)


def test_sharded_counts_match_brute_force_with_and_without_broadcast(
    spark, aligner, spread_out
):
    rng = random.Random(2)
    parts = [*"     \n\r\t\0\x1c\x85\xa0᠎ 　﻿�.;7àé漢\N{GRINNING FACE}"]
    parts += [
        "'s",
        "the",
        "ing",
        "<|endoftext|>",
        "<s>",
        "<unk>",
        "<0x41>",
        "\U00030000",
        " " * 20,
    ]
    rows = [(n, "".join(rng.choices(parts, k=rng.randint(1, 14)))) for n in range(3000)]
    rows += [
        (-1, "only here ▁ once"),
        (-2, "a▁ b"),
        (-3, " "),
        (-4, "a "),
        *make_edge_case_rows(),
    ]
    expected, expected_counts = align_by_brute_force(rows)
    assert (-1, 0, 0, 0, 0, "", 0, 0) in expected

    counts = count_links(
        documents(spark, rows, partitions=8), aligner, shard_pairs=100, fan_in=2
    )
    assert counts.n_shards > 3
    assert {(a, b): n for a, b, n in counts.pairs().collect()} == expected_counts
    for max_broadcast_pairs in (0, counts.n_pairs):
        actual = counts.documents(max_broadcast_pairs).collect()
        assert sort_rows(actual) == sort_rows(expected)


def test_fully_aligns_document_larger_than_block_size(spark, aligner):
    passage, repeats = prose(1, 1000), 600
    rows = [(1, " ".join([passage] * repeats)), (2, passage)]
    long_doc, short_doc = sorted(
        count_links(documents(spark, rows, 1), aligner).documents().collect()
    )
    assert long_doc.groups == ";".join(align_whole_text(passage)[2] * repeats)
    for column in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"):
        assert long_doc[column] == short_doc[column] * repeats


@pytest.mark.parametrize("n_keys", [0, 1, 2, 1000, 200_000])
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(n_keys):
    keys = np.random.default_rng(1).permutation(n_keys).astype(np.int64) << 31
    perfect_hash = PerfectHash.build(keys)
    assert np.array_equal(np.sort(perfect_hash.slots(keys)), np.arange(n_keys))
    assert np.array_equal(PerfectHash.build(keys[::-1]).keys, perfect_hash.keys)
    assert 8 * perfect_hash.bits.nbytes <= 3.5 * n_keys + 640
    for unknown_key in range(1, 20):
        with pytest.raises(KeyError):
            perfect_hash.slots(np.array([unknown_key]))


def test_handles_corpora_without_tokens(spark, aligner, no_rows_dir):
    assert queries.token_alignments(spark, no_rows_dir).collect() == []
    counts = count_links(documents(spark, [(1, None), (1, "")]), aligner)
    assert sort_rows(counts.documents().collect()) == [(1, 0, 0, 0, 0, "", 0, 0)] * 2

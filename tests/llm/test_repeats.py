import hashlib
import random
import re

import pyarrow as pa
import pytest
import xxhash

from lobbyledger.llm import queries
from lobbyledger.llm.arrays import flatten_bytes
from lobbyledger.llm.corpus_order import POSITION_SCHEMA, CorpusOrder
from lobbyledger.llm.prefix_free import WINDOW, parse
from lobbyledger.llm.repeats import remove_repeats
from tests.llm.corpora import documents, sort_rows, prose


def brute_force_remove_repeats(rows, min_length):
    """Return the document ID, byte length, removed spans and remaining bytes for each row."""

    def sort_key(document):
        doc_id, data = document
        signed_hash = int.from_bytes(xxhash.xxh64_digest(data, 42), signed=True)
        return doc_id is not None, doc_id or 0, signed_hash

    encoded = [(i, (text or "").encode()) for i, text in rows]
    seen = set()
    results = {}
    for doc_id, data in sorted(set(encoded), key=sort_key):
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                repeat_mask[start : start + min_length] = b"\1" * min_length
            seen.add(data[start : start + min_length])
        spans = [match.span() for match in re.finditer(b"\1+", repeat_mask)]
        remaining = bytes(
            byte for byte, is_repeat in zip(data, repeat_mask) if not is_repeat
        )
        results[doc_id, data] = doc_id, len(data), spans, remaining
    return [results[document] for document in encoded]


def generate_texts_with_repeats(rng, source, n_texts):
    """Generate texts by concatenating substrings of ``source``, periodic runs and random noise."""

    def random_segment():
        start = rng.randrange(len(source))
        excerpt = source[start : start + rng.randrange(260)]
        return rng.choice(
            [excerpt, excerpt, excerpt[:3] * rng.randrange(60), str(rng.random())]
        )

    return [
        "".join(random_segment() for _ in range(rng.randrange(6)))
        for _ in range(n_texts)
    ]


def make_positioned_texts_df(spark, texts):
    rows = [((n, 0), 0, text) for n, text in enumerate(texts)]
    return spark.createDataFrame(rows, f"{POSITION_SCHEMA}, text binary").coalesce(3)


def test_phrases_cover_text_and_overlap_by_trigger_window():
    text = prose(1, 500).encode()
    phrases = parse(*flatten_bytes(pa.array([text])))
    assert len(phrases.starts) > 100
    assert (phrases.starts[0], phrases.ends[-1]) == (0, len(text))
    assert (phrases.starts[1:] + WINDOW == phrases.ends[:-1]).all()


@pytest.mark.parametrize(
    "alphabet, depth",
    [("ab", 5000), ("\0\1a", 5000), ("abcdefgh é", 5000), ("abc", 30)],
)
def test_suffix_array_is_complete_and_sorted(spark, alphabet, depth):
    rng = random.Random(alphabet)
    texts = [
        text.encode()
        for text in generate_texts_with_repeats(
            rng, "".join(rng.choices(alphabet, k=300)), 60
        )
    ]
    intervals = (
        CorpusOrder(depth, 12, 5000)
        .suffix_array(make_positioned_texts_df(spark, texts))
        .collect()
    )
    positions = [
        (pos.doc.doc_id, pos.offset) for row in intervals for pos in row.places
    ]
    assert sorted(positions) == [
        (n, i) for n, text in enumerate(texts) for i in range(len(text))
    ]
    suffixes = [texts[n][start : start + depth] for n, start in positions]
    assert suffixes == sorted(suffixes)


@pytest.mark.parametrize("spacing", [2, 8, 1000])
def test_finds_first_occurrences_across_chunks(spark, spacing):
    rng = random.Random(spacing)
    shared_text = prose(3, 12)
    texts = generate_texts_with_repeats(rng, prose(4, 60), 30) + [
        f"{n % 7}{shared_text}" for n in range(60)
    ]
    texts = [text.encode() for text in [*texts, "a" * 3000, "ab" * 900]]
    first_positions = {}
    for n, text in enumerate(texts):
        for start in range(len(text) - 39):
            first_positions.setdefault(text[start : start + 40], (n, start))
    runs = (
        CorpusOrder(40, spacing, 4000)
        .first_occurrences(make_positioned_texts_df(spark, texts))
        .collect()
    )
    actual = [
        (doc.doc_id, offset + n) for doc, offset, size in runs for n in range(size)
    ]
    assert sorted(actual) == sorted(first_positions.values())


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")], [(1, prose(5, 200))]])
def test_handles_input_without_repeats(spark, rows):
    actual = remove_repeats(documents(spark, rows)).collect()
    assert sort_rows(actual) == sort_rows(brute_force_remove_repeats(rows, 100))


def test_deduplicates_periodic_document_larger_than_block(spark):
    long_doc_df = spark.sql("SELECT 1L AS doc_id, repeat('abc', 2200000) AS text")
    assert remove_repeats(long_doc_df).first().kept == b"abc"


@pytest.mark.parametrize("size, block_bytes", [(100, 12_000), (16, 6000)])
def test_deduplicates_frequent_passages_across_blocks(spark, size, block_bytes):
    rng = random.Random(size)
    source, shared_text = prose(1, 300), prose(2, 25)
    texts = generate_texts_with_repeats(rng, source, 150) + [
        f"{n * n}{shared_text}{n}" for n in range(120)
    ]
    rows = list(zip(rng.sample(range(-50, 999), len(texts)), texts))
    rows += [
        (None, source[:400]),
        (7, source[300:700]),
        (7, source[500:900]),
        rows[0],
        (8, None),
    ]
    results = remove_repeats(documents(spark, rows), size, block_bytes).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), row.kept)
        for row in results
    ]
    assert sort_rows(actual) == sort_rows(brute_force_remove_repeats(rows, size))


def test_match_requires_min_length_within_one_document(spark):
    digits = "".join(map(str, range(100, 200)))
    rows = [
        (1, digits[:150]),
        (2, digits[150:]),
        (3, digits[51:249]),
        (4, f"<{digits[:100]}>"),
    ]
    actual = dict(
        remove_repeats(documents(spark, rows, 1)).select("doc_id", "kept").collect()
    )
    assert actual == {**{doc_id: text.encode() for doc_id, text in rows}, 4: b"<>"}


def test_repeated_passages_report_matches_brute_force(spark, sample_dir, sample_rows):
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in brute_force_remove_repeats(
            sample_rows, 100
        )
    ]
    actual = queries.repeated_passages(spark, sample_dir).collect()
    assert sort_rows(actual) == sort_rows(expected)

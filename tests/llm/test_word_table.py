import hashlib
import random
import struct
import sys

import pytest
from tokenizers import Tokenizer

from lobbyledger.llm import frames, queries, word_table
from lobbyledger.llm.word_table import (
    WordTokenizer,
    build_word_table,
    decode_documents,
    encode_documents,
)
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    save_tables,
)


@pytest.fixture(scope="module")
def tokenizer():
    return WordTokenizer(queries.tokenizer_path(queries.WORD_TOKENIZER_FILE))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(queries.tokenizer_path(queries.WORD_TOKENIZER_FILE))


def encode_token_ids(reference_tokenizer, text):
    return reference_tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_encodes_like(reference_tokenizer, encoded_df, rows):
    expected = [
        (doc_id, encode_token_ids(reference_tokenizer, text)) for doc_id, text in rows
    ]
    assert sort_rows(encoded_df.select("doc_id", "ids").collect()) == sort_rows(
        expected
    )


def test_digests_match_reference_tokenizer(spark, library, sample_rows, sample_dir):
    expected = []
    for doc_id, text in sample_rows:
        ids = encode_token_ids(library, text)
        decoded = library.decode(ids, skip_special_tokens=False).encode()
        packed = struct.pack(f"<{len(ids)}I", *ids)
        digests = [hashlib.sha256(data).hexdigest() for data in (packed, decoded)]
        expected.append((doc_id, len(ids), *digests))
    actual_df = queries.word_token_digests(spark, sample_dir)
    assert actual_df.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert sort_rows(actual_df.collect()) == sort_rows(expected)


@pytest.mark.parametrize("max_frequent_words", [0, 40, 100_000])
def test_token_ids_are_independent_of_join_strategy(
    spark, tokenizer, library, spread_out, max_frequent_words
):
    rng = random.Random(1)
    parts = [*".,.,'  \n\t\x1c\x85\xa0!<=7aZİΣςß̸́क़가 "]
    parts += [
        "'s",
        "'LL",
        "word",
        "<|endoftext|>",
        "<|STARTOFTEXT|>",
        "\N{GRINNING FACE}",
    ]
    rows = [
        (n, "".join(rng.choices(parts, k=15))) for n in range(1500)
    ] + make_edge_case_rows()
    encoded_df = encode_documents(documents(spark, rows), tokenizer, max_frequent_words)
    assert_encodes_like(library, encoded_df, rows)


def test_characters_adjacent_to_periods_match_reference_tokenizer(
    spark, tokenizer, library
):
    characters = [
        c for c in map(chr, range(sys.maxunicode)) if c.isprintable() or c.isspace()
    ]
    characters = [
        c for c in characters if c < "㐀" or c.lower() != c.upper() or c.islower()
    ]
    rows = [(n, ".".join(characters[n::50]) + ",") for n in range(50)]
    assert_encodes_like(
        library, encode_documents(documents(spark, rows), tokenizer), rows
    )


def test_word_table_has_one_row_per_word(spark, tokenizer, library):
    docs_df = documents(spark, [(1, "go, go. Go"), (2, "go,"), (3, None)])
    rows = build_word_table(docs_df, tokenizer).collect()
    actual = {
        word: (n, [i for (i,) in struct.iter_unpack("<H", ids)])
        for word, n, ids in rows
    }
    counts = {"go": 3, "Go": 1, ",": 2, ".": 1, "": 3}
    assert actual == {
        word: (n, encode_token_ids(library, word)) for word, n in counts.items()
    }


def test_document_larger_than_batch_round_trips(spark, tokenizer):
    rows = [
        (1, "a b"),
        (2, prose(1, 600_000).lower().replace(".", "")),
        (3, "vä c"),
        (4, ""),
    ]
    encoded_df = encode_documents(documents(spark, rows, partitions=1), tokenizer, 500)
    decoded_df = decode_documents(
        encoded_df.drop("token_ids"), tokenizer, readable=True
    )
    assert sort_rows(decoded_df.collect()) == sort_rows(rows)


def test_limits_arrow_batch_size_for_long_documents(spark, tmp_path, monkeypatch):
    def map_batches_with_size_check(df, transform, schema):
        def check_batch_size(batch):
            if batch.nbytes > 100_000:
                raise MemoryError(f"A batch of {batch.nbytes} bytes")
            return batch

        return frames.map_batches(
            df, lambda batches: transform(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(frames, "BLOCK_BYTES", 50_000)
    monkeypatch.setattr(word_table, "map_batches", map_batches_with_size_check)
    docs_df = documents(
        spark, [(n, "one two " * 500) for n in range(200)], partitions=1
    )
    original_limit = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    actual_df = queries.word_token_digests(
        spark, save_tables(tmp_path, documents=docs_df)
    )
    assert [row.n_tokens for row in actual_df.collect()] == [1000] * 200
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == original_limit
    )


def test_decoding_skips_unknown_ids_and_keeps_other_columns(
    spark, tokenizer, library, spread_out
):
    all_ids = list(range(library.get_vocab_size() + 5))
    id_lists = [all_ids, [], None, [None, 5, -1], [5], [5]]
    rows = [(ids, n, {"k": n}, "old", "own") for n, ids in enumerate(id_lists)]
    schema = "ids array<int>, position int, `a.b` map<string, int>, text string, others string"
    decoded_df = decode_documents(spark.createDataFrame(rows, schema), tokenizer)
    texts = [library.decode(all_ids, skip_special_tokens=False), "", "", "&", "&", "&"]
    assert decoded_df.columns == ["position", "a.b", "others", "text"]
    assert sort_rows(decoded_df.collect()) == [
        (n, {"k": n}, "own", t) for n, t in enumerate(texts)
    ]


def test_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        WordTokenizer(queries.tokenizer_path(queries.TOKENIZER_FILE))


def test_empty_corpus_returns_no_rows(spark, no_rows_dir):
    assert queries.word_token_digests(spark, no_rows_dir).collect() == []

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lobbyledger.llm import arrays

fast_settings = settings(max_examples=60, deadline=None, database=None)


def split(values, offsets):
    return [list(values[start:end]) for start, end in zip(offsets, offsets[1:])]


@fast_settings
@given(
    st.lists(st.lists(st.integers(0, 2**63 - 1), max_size=6), max_size=6), st.booleans()
)
def test_packed_lists_round_trip(lists, ascending):
    lists = list(map(sorted, lists)) if ascending else lists
    flat = arrays.flatten_lists(pa.array(lists, pa.list_(pa.int64())))
    packed = arrays.pack_lists(*flat, ascending)
    assert split(*arrays.unpack_lists(packed, ascending)) == lists
    assert split(*arrays.unpack_lists(packed[1:], ascending)) == lists[1:]


@fast_settings
@given(st.lists(st.text("aB É\n\0", max_size=12), max_size=6))
def test_split_words_respects_text_boundaries(texts):
    words = arrays.split_words(pa.array(texts, pa.string()), b" \n")
    actual = split(words.vocabulary.take(words.codes).to_pylist(), words.bounds)
    assert actual == [re.findall(rb"[^ \n]+", text.encode().lower()) for text in texts]


def test_rebatch_by_bytes_preserves_rows_and_limits_batch_size():
    texts = ["x" * size for size in [0, 10, 5000, 3, 3, 900, 0, 0, 200] * 5]
    batches = pa.table({"text": texts}).to_batches(max_chunksize=4)
    rebatched = [
        batch["text"].to_pylist() for batch in arrays.rebatch_by_bytes(batches, 1000)
    ]
    assert sum(rebatched, []) == texts
    assert all(len("".join(batch[:-1])) < 1000 for batch in rebatched)


def test_rebatch_by_key_keeps_each_key_in_one_batch():
    keys = [1, 1, 1, 1, 1, 2, 3, 3, 3, 4]
    batches = pa.table({"key": keys}).to_batches(max_chunksize=2)
    rebatched = [
        batch["key"].to_pylist() for batch in arrays.rebatch_by_key(batches, "key")
    ]
    assert sum(rebatched, []) == keys
    assert sum(len(set(batch)) for batch in rebatched) == 4

"""BPE encoding and decoding using lookup tables of distinct words and vocabulary pieces.

Spark splits the texts into words, tokenizes each distinct word once, and joins the occurrences to
the resulting word table. Frequent words would skew a shuffle join, so a bounded number of them is
broadcast instead. Each document becomes a list of frequent-word indices with placeholders for rare
words. Only the rare words are shuffled, and their token ids replace the placeholders by position.

Both broadcast joins run as hash joins on Arrow columns inside the tasks. Exploding to one Spark row
per word and token, then aggregating back into documents, would dominate the cost.
"""

import json
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lobbyledger.llm import arrays
from lobbyledger.llm.arrays import (
    as_numpy,
    binary_array,
    sizes_to_bounds,
    flatten_bytes,
    list_array,
)
from lobbyledger.llm.frames import (
    Batches,
    broadcast,
    select_id_and_text,
    map_batches,
    limit_arrow_batch_size,
    store,
)
from lobbyledger.llm.tokenizing import token_bytes
from lobbyledger.operators.joins import skew_join
from lobbyledger.staging import release

# Limits on the broadcast words. Together with their token ids they take at most 50 MB.
MAX_FREQUENT_WORDS = 250_000
_MAX_FREQUENT_BYTES = 32

_GAP = 0
_AT_A_TIME = 1 << 18

# The supported pre-tokenizer pattern: contractions, letters, single digits and other symbols.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Spark splits only where the pre-tokenizer does in every Unicode version: at ASCII whitespace, and
# before a period or comma that follows a lowercase or ASCII letter. Each text ends with an empty
# word.
_WORD = r"[^\t-\r ][^\t-\r .,]*+(?:[.,](?<![\p{Ll}A-Z].)[^\t-\r .,]*+)*+|\z"


def _encodes_words_independently(definition: dict) -> bool:
    def get_steps(section: str, steps_key: str) -> list[dict]:
        return (
            definition[section].get(steps_key, [definition[section]])
            if definition[section]
            else []
        )

    split = {
        "type": "Split",
        "pattern": {"Regex": _SPLIT},
        "behavior": "Removed",
        "invert": True,
    }
    added_text = "".join(token["content"] for token in definition["added_tokens"])
    return (
        get_steps("pre_tokenizer", "pretokenizers")[:1] == [split]
        and all(step in _NORMALIZERS for step in get_steps("normalizer", "normalizers"))
        and not any(
            character.isspace() or character in ".," for character in added_text
        )
        and not definition["model"].get("dropout")
        and definition["decoder"] is None
    )


class WordTokenizer:
    """Wrapper for a ``tokenizers`` file that drops whitespace and encodes each word independently.

    Raises:
        ValueError: If the file's tokenizer may merge across words, or has a decoder.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        if not _encodes_words_independently(json.loads(self._definition)):
            raise ValueError(f"{path} does not encode and decode word by word")

    def __getstate__(self) -> dict:
        return {"_definition": self._definition}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def id_type(self) -> np.dtype:
        """The smallest little-endian dtype that can hold every token id."""
        return np.min_scalar_type(
            max(self._tokenizer.get_vocab().values())
        ).newbyteorder("<")

    def encode(self, words: pa.Array) -> pa.BinaryArray:
        """Return the token ids of each word, packed as `id_type`."""
        encode = partial(self._tokenizer.encode, add_special_tokens=False)
        ids = [encode(word).ids for word in words.to_pylist()]
        bounds = sizes_to_bounds(list(map(len, ids))) * self.id_type.itemsize
        return binary_array(np.fromiter(chain.from_iterable(ids), self.id_type), bounds)

    def pieces(self, readable: bool = False) -> pa.RecordBatch:
        """Return a lookup table from each vocabulary ``id`` to its decoded bytes, ``piece``."""
        vocabulary = self._tokenizer.get_vocab()
        word_suffix = self._tokenizer.model.end_of_word_suffix

        def decode_token(token: str) -> bytes:
            stem = token.removesuffix(word_suffix or "")
            return (
                token_bytes(stem) + b" " * (stem != token)
                if readable
                else f"{token} ".encode()
            )

        ids = pa.array(vocabulary.values(), pa.int32())
        return pa.record_batch(
            {"id": ids, "piece": list(map(decode_token, vocabulary))}
        )


def _extract_words() -> Column:
    return F.regexp_extract_all("text", F.lit(_WORD), 0)


def build_word_table(documents: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Return each distinct ``word`` with its occurrence count ``n`` and packed token ``ids``."""
    broadcast_tokenizer = broadcast(documents.sparkSession, tokenizer)

    def encode(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.append_column(
                "ids", broadcast_tokenizer.value.encode(batch["word"])
            )

    words = select_id_and_text(documents).select(
        F.explode(_extract_words()).alias("word")
    )
    counts = words.groupBy("word").agg(F.count("*").alias("n"))
    return store(map_batches(counts, encode, "word string, n long, ids binary"))


def _collect_frequent_words(table: DataFrame, max_words: int) -> pa.Table:
    """Collect up to ``max_words`` of the most frequent short words, by descending frequency."""
    short_words = table.where(F.octet_length("word") <= _MAX_FREQUENT_BYTES)
    freq_bucket = F.floor(F.log2("n") * 16).alias("level")
    min_bucket, remaining = float("inf"), max_words
    for bucket, n_words in sorted(
        short_words.groupBy(freq_bucket).count().collect(), reverse=True
    ):
        if (remaining := remaining - n_words) >= 0:
            min_bucket = bucket
    return (
        short_words.where(freq_bucket >= min_bucket)
        .toArrow()
        .sort_by([("n", "descending")])
    )


def _iter_list_chunks(
    lists: pa.ListArray, size: int
) -> Iterator[tuple[slice, pa.Array, np.ndarray]]:
    """Yield the row slice, flattened elements and list offsets for each chunk of ``lists``."""
    sizes = as_numpy(pc.list_value_length(lists).fill_null(0))
    for rows in arrays.slice_by_size(sizes, size):
        yield rows, lists[rows].flatten(), sizes_to_bounds(sizes[rows])


def _index_frequent_words(batches: Batches, frequent_words: Broadcast) -> Batches:
    for batch in batches:
        for rows, words, bounds in _iter_list_chunks(
            batch["words"], 4 * MAX_FREQUENT_WORDS
        ):
            indices = (
                as_numpy(pc.index_in(words, frequent_words.value).fill_null(-1)) + 1
            )
            is_rare = indices == _GAP
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows],
                    "numbers": arrays.pack_lists(indices, bounds),
                    "rare_words": list_array(
                        words.filter(is_rare), sizes_to_bounds(is_rare)[bounds]
                    ),
                }
            )


def _assemble_token_ids(
    batches: Batches, frequent_ids: Broadcast, id_type: np.dtype
) -> Batches:
    for batch in filter(len, batches):
        sizes = as_numpy(pc.binary_length(batch["numbers"]))
        for chunk in map(batch.__getitem__, arrays.slice_by_size(sizes, _AT_A_TIME)):
            indices, bounds = arrays.unpack_lists(chunk["numbers"])
            word_ids = pa.concat_arrays(
                [frequent_ids.value, chunk["rare_ids"].flatten()]
            )
            indices[indices == _GAP] = (
                np.arange(len(frequent_ids.value), len(word_ids)) + 1
            )
            packed, word_bounds = flatten_bytes(word_ids.take(indices - 1))
            ids = packed.view(id_type).astype("<i4")
            doc_bounds = word_bounds[bounds] // id_type.itemsize
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "ids": list_array(ids, doc_bounds),
                    "token_ids": binary_array(ids, doc_bounds * ids.itemsize),
                }
            )


def encode_documents(
    documents: DataFrame,
    tokenizer: WordTokenizer,
    max_frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Encode each full ``text``, matching ``Tokenizer.encode(text, add_special_tokens=False)``.

    Null or empty texts produce no ids. There is one output row per input row, even if ``doc_id`` is
    null or duplicated, so empty input gives empty output. Other columns are ignored. Each task
    holds about a million words at a time, or one document if that is longer. ``max_frequent_words``
    only controls which words are broadcast rather than shuffled; it never affects the result.

    Returns:
        A DataFrame with ``doc_id``, the array ``ids``, and ``token_ids``, the same ids packed as
        little-endian unsigned 32-bit integers.
    """
    spark = documents.sparkSession
    word_table = build_word_table(documents, tokenizer)
    frequent = _collect_frequent_words(word_table, max_frequent_words)
    frequent_words, frequent_ids = (
        broadcast(spark, frequent[name].combine_chunks()) for name in ("word", "ids")
    )
    indexed_docs = map_batches(
        select_id_and_text(documents).select("doc_id", _extract_words().alias("words")),
        partial(_index_frequent_words, frequent_words=frequent_words),
        "doc_id long, numbers binary, rare_words array<string>",
    )
    with limit_arrow_batch_size(spark):
        indexed_docs = store(
            indexed_docs.withColumn("row", F.monotonically_increasing_id())
        )

    rare_words = indexed_docs.select(
        "row", F.posexplode("rare_words").alias("position", "word")
    )
    # Materialize each step so its shuffle files and input can be freed before the next one runs.
    encoded_words = store(
        skew_join(rare_words, word_table, "word").select("row", "position", "ids")
    )
    release(word_table)
    ordered_ids = F.sort_array(F.collect_list(F.struct("position", "ids")))["ids"]
    # The join spreads a document's rare words across tasks, so map-side aggregation would not help.
    rare_ids = store(
        encoded_words.repartition("row")
        .groupBy("row")
        .agg(ordered_ids.alias("rare_ids"))
    )
    release(encoded_words)
    return map_batches(
        indexed_docs.join(rare_ids, "row", "left").select(
            "doc_id", "numbers", "rare_ids"
        ),
        partial(
            _assemble_token_ids, frequent_ids=frequent_ids, id_type=tokenizer.id_type
        ),
        "doc_id long, ids array<int>, token_ids binary",
    )


def _concat_pieces(batches: Batches, pieces: Broadcast) -> Batches:
    for batch in batches:
        for rows, ids, bounds in _iter_list_chunks(batch["ids"], _AT_A_TIME):
            joined = pieces.value["piece"].take(pc.index_in(ids, pieces.value["id"]))
            data, piece_bounds = flatten_bytes(joined.fill_null(b""))
            texts = binary_array(data, piece_bounds[bounds])
            yield batch[rows].drop_columns("ids").append_column("text", texts)


def decode_documents(
    encoded: DataFrame, tokenizer: WordTokenizer, readable: bool = False
) -> DataFrame:
    """Replace ``ids`` with the decoded ``text``, using a broadcast lookup to avoid a shuffle.

    The text matches ``Tokenizer.decode(ids, skip_special_tokens=False)``: vocabulary tokens
    separated by spaces. With ``readable``, the tokens are merged back into words.

    Null and out-of-vocabulary ids are skipped, and a null or empty array decodes to ``''``. All
    rows and other columns are preserved, but an existing ``text`` column is replaced. Each task
    decodes about 250,000 ids at a time, or one array if that is longer.
    """
    pieces = broadcast(encoded.sparkSession, tokenizer.pieces(readable))
    inputs = encoded.drop("text").withColumn("ids", F.col("ids").cast("array<int>"))
    # Use temporary names because Spark cannot pass a column to Python if its name contains a dot.
    renamed = inputs.toDF(
        *[c if c == "ids" else f"_{n}" for n, c in enumerate(inputs.columns)]
    )
    schema = renamed.drop("ids").schema.add("text", "binary")
    decoded = map_batches(renamed, partial(_concat_pieces, pieces=pieces), schema)
    text = F.rtrim(F.col("text").cast("string"))
    texts = decoded.withColumn("text", F.make_valid_utf8(text) if readable else text)
    return texts.toDF(*inputs.drop("ids").columns, "text")

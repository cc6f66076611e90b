"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

import json
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from lobbyledger.llm.arrays import sizes_to_bounds

# The regex a byte-level tokenizer uses to split text before applying BPE merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Matches characters that the libraries' Unicode versions may classify differently, and very long runs.
_FALLBACK_PATTERN = (
    r"[^\x{0}-\x{FFFF}\x{1F300}-\x{1FAFF}]|[^\pL\pM\pN\pP\pS\pZ\pC]"
    r"|[^ \n]{1000}|[\t-\r\x{85}\pZ]{200}"
)
# Byte-level vocabularies store printable bytes as is and map the rest to code points from 256 up.
_CODE_POINT_TO_BYTE = dict(
    enumerate((b for b in range(256) if b == 0x20 or not chr(b).isprintable()), 256)
)


def token_bytes(token: str) -> bytes:
    """Decode a byte-level vocabulary token to its raw bytes."""
    return token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")


def is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ["dropout", "continuing_subword_prefix", "end_of_word_suffix"]
    unsupported_flags = ["lstrip", "rstrip", "single_word"]
    return (
        config["normalizer"] is None
        and (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, unsupported_options))
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    )


def _by_ranks(config: dict) -> tiktoken.Encoding | None:
    """Build an equivalent ``tiktoken`` encoding for a plain byte-level BPE with ids in merge order.

    Return None for any other tokenizer.
    """
    if not is_plain_byte_level(config):
        return None
    vocabulary = config["model"]["vocab"]
    merges = config["model"]["merges"]
    merged_tokens = ["".join(merge).replace(" ", "") for merge in merges]
    if (np.diff([vocabulary[token] for token in merged_tokens]) <= 0).any():
        return None
    tokens = [token for token in vocabulary if len(token) == 1] + merged_tokens
    return tiktoken.Encoding(
        "ranks",
        pat_str=_PRETOKENIZE_PATTERN,
        mergeable_ranks={token_bytes(token): vocabulary[token] for token in tokens},
        special_tokens={
            token["content"]: token["id"] for token in config["added_tokens"]
        },
    )


class TextEncoder:
    """Encodes text columns to the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    For a plain byte-level vocabulary, ``tiktoken`` is four times as fast. It is used whenever its
    ids are guaranteed to match; other texts fall back to ``tokenizers``.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._by_ranks = _by_ranks(json.loads(tokenizer_json))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _ids(self, text: str, needs_fallback: bool) -> np.ndarray:
        if needs_fallback or self._by_ranks is None:
            (encoding,) = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            return np.array(encoding.ids, np.uint32)
        return self._by_ranks.encode_to_numpy(text, allowed_special="all")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets that delimit each text."""
        needs_fallback = pc.match_substring_regex(texts, _FALLBACK_PATTERN)
        ids = list(map(self._ids, texts.to_pylist(), needs_fallback.to_pylist()))
        return np.concatenate(ids), sizes_to_bounds(list(map(len, ids)))

"""A blocked Bloom filter, built with a Spark aggregation and probed with a column expression.

All bits of a key lie in one 64-bit word (Putze et al., 2007), so a lookup is one array access.
"""

from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 32 MB. The false positive rate is about 0.5% for 16 million keys and 20% for 64 million.
MAX_WORDS = 1 << 22

_KEYS_PER_WORD = 4
_MAX_KEYS_PER_WORD = 16
# The low bits of a key's hash select the word. The six bits at each offset select a bit within it.
_HASH_BIT_OFFSETS = [40, 46, 52, 58]


def _bit_mask(key_hash: Column) -> Column:
    one = F.lit(1).cast("long")
    bits = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in _HASH_BIT_OFFSETS
    )
    masks = (F.call_function("shiftleft", one, bit) for bit in bits)
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of keys that allows false positives but no false negatives."""

    words: DataFrame
    n_words: int

    @classmethod
    def of_hashes(cls, hashes: DataFrame, max_words: int = MAX_WORDS) -> Self | None:
        """Build a filter from distinct ``xxhash64`` values, or return None if they exceed capacity.

        The filter is built at its maximum size, a power of two, then shrunk to fit the key count.
        This avoids a separate count and collects at most ``max_words`` rows to the driver.
        """
        key_hash = F.col(*hashes.columns)
        populated_words = (
            hashes.groupBy(key_hash.bitwiseAND(max_words - 1))
            .agg(F.bit_or(_bit_mask(key_hash)), F.count("*"))
            .toArrow()
        )
        indices, masks, counts = (
            column.to_numpy() for column in populated_words.columns
        )
        if (n_keys := int(counts.sum())) > max_words * _MAX_KEYS_PER_WORD:
            return None
        words = np.zeros(
            min(1 << (n_keys // _KEYS_PER_WORD).bit_length(), max_words), np.int64
        )
        np.bitwise_or.at(words, indices % len(words), masks)
        table = pa.table({"words": pa.ListArray.from_arrays([0, len(words)], words)})
        return cls(hashes.sparkSession.createDataFrame(table), len(words))

    @classmethod
    def of_repeated(
        cls, df: DataFrame, key: str, max_words: int = MAX_WORDS
    ) -> Self | None:
        """Build a filter of duplicate keys, including null. Reads only the ``key`` column."""
        counts = df.groupBy(F.xxhash64(key)).count()
        return cls.of_hashes(counts.where(F.col("count") > 1).drop("count"), max_words)

    def might_hold(self, key: str) -> Column:
        """Test ``key`` for membership. The result may be a false positive, but is never null."""
        key_hash = F.xxhash64(key)
        word = F.get(
            self.words.scalar(), key_hash.bitwiseAND(self.n_words - 1).cast("int")
        )
        return F.bitwise_not(word).bitwiseAND(_bit_mask(key_hash)) == 0


def split_by_bloom_filter(
    df: DataFrame, key: str, bloom: BloomFilter | None
) -> tuple[DataFrame, DataFrame]:
    """Split rows into candidates, whose key is null or may be in the filter, and the rest.

    Without a filter, every row is a candidate.
    """
    is_candidate = (
        F.lit(True) if bloom is None else F.isnull(key) | bloom.might_hold(key)
    )
    return df.where(is_candidate), df.where(~is_candidate)

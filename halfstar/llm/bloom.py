"""A bounded-size Bloom filter over a table of hashes, used to prefilter rows before a shuffle.

All bits for a hash fall in one 64-bit word (Putze et al., 2007), so Spark builds the filter in a
single aggregation and a lookup takes one memory read. A saturated filter has more false positives,
but never false negatives.
"""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or, expr, shiftrightunsigned

HASHES_PER_WORD = 4
# The filter is sent to every task, so cap its size at 32 MB.
MAX_WORDS = 1 << 22
# A hash's top bits select its word. The six bits at each of these offsets select a bit within it.
BIT_OFFSETS = (16, 22, 28, 34)


class BloomFilter(NamedTuple):
    """Bloom filter with a false positive rate of about 0.5% or less until it hits ``MAX_WORDS``."""

    words: np.ndarray

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test unsigned 64-bit hashes for membership. False means definitely absent."""
        mask = reduce(
            np.bitwise_or, (1 << (hashes >> offset & 63) for offset in BIT_OFFSETS)
        )
        return self.words[hashes >> _word_index_shift(len(self.words))] & mask == mask


def build_bloom_filter(
    df: DataFrame, column: str, max_words: int = MAX_WORDS
) -> BloomFilter:
    """Build a filter from uniformly distributed 64-bit hashes. ``max_words`` is a power of two."""
    n_words = min(2 << (df.count() // (2 * HASHES_PER_WORD)).bit_length(), max_words)
    word_idx = (
        shiftrightunsigned(column, _word_index_shift(n_words)).cast("int").alias("word")
    )
    bits = (
        f"shiftleft(1L, int(shiftright(`{column}`, {offset}) & 63))"
        for offset in BIT_OFFSETS
    )
    masks = (
        df.groupBy(word_idx).agg(bit_or(expr(" | ".join(bits))).alias("bits")).toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[masks["word"].to_numpy()] = masks["bits"].to_numpy()
    return BloomFilter(words.view(np.uint64))


def build_bloom_predicate(
    df: DataFrame, column: str, max_words: int = MAX_WORDS
) -> Callable[[Column], Column]:
    """Build and broadcast a Bloom filter, and return a membership UDF for non-null hashes."""
    words = df.sparkSession.sparkContext.broadcast(
        build_bloom_filter(df, column, max_words).words
    )

    @arrow_udf("BOOLEAN")
    def might_contain(hashes: pa.Array) -> pa.Array:
        return pa.array(
            BloomFilter(words.value).may_hold(hashes.to_numpy().view(np.uint64))
        )

    return might_contain


def _word_index_shift(n_words: int) -> int:
    return 65 - n_words.bit_length()

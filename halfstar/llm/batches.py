"""Helpers for processing texts and ragged arrays in bounded-size chunks within a task."""

from collections.abc import Callable, Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from halfstar.functions.columns import ColumnOrName, as_column

CHUNK_BYTES = 1 << 20
# Added to each row's text size so that chunks of empty texts are also bounded.
ROW_OVERHEAD_BYTES = 64
# The odd 64-bit number nearest to 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# The (shift, multiplier) rounds and final shift of the SplitMix64 finalizer.
MIX_ROUNDS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
FINAL_MIX_SHIFT = 31
# Chunk size for hashing, small enough for the intermediate arrays to fit in the CPU cache.
CACHED_BYTES = 1 << 16

TextFunction = Callable[[ColumnOrName], Column]


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(as_column(text).cast("string")), lit(""))


def make_text_udf(
    batch_fn: Callable[[list[str]], Iterable],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> TextFunction:
    """Wrap ``batch_fn``, which returns one value per text in a chunk, as an Arrow UDF."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = (
            batch_fn(as_list(texts[chunk])) for chunk in chunk_texts(texts, chunk_bytes)
        )
        arrays = [pa.array(list(result), arrow_type) for result in results]
        return pa.chunked_array(arrays, arrow_type).combine_chunks()

    return lambda text: apply_in_chunks(sanitize_text(text))


def as_list(values: pa.Array) -> list:
    """Convert an array of non-null scalars to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def steps(weights: np.ndarray, limit: int) -> list[slice]:
    """Split items into slices whose total weight, excluding the last item, is below ``limit``."""
    chunk_ids = (np.cumsum(weights, dtype=np.int64) - weights) // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(weights)])]


def chunk_texts(texts: pa.Array, limit: int = CHUNK_BYTES) -> list[slice]:
    """Group texts into slices of about ``limit`` bytes. Individual texts are never split."""
    return steps(pc.binary_length(texts).to_numpy() + ROW_OVERHEAD_BYTES, limit)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges given by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in flattened lists of the given lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate an array of non-negative integers."""
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def find_hashes(
    hashes: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the ``hashes`` that occur in ``targets`` and return their indices in both arrays.

    A lookup table on the targets' low bits filters out most non-matches before the exact lookup.
    """
    low_bits_mask = (1 << (8 * len(targets)).bit_length()) - 1
    prefilter = np.zeros(low_bits_mask + 1, bool)
    prefilter[targets & low_bits_mask] = True
    candidate_idx = np.flatnonzero(prefilter[hashes & low_bits_mask])
    target_idx = (
        pc.index_in(hashes[candidate_idx], pa.array(targets)).fill_null(-1).to_numpy()
    )
    return candidate_idx[target_idx >= 0], target_idx[target_idx >= 0].astype(np.int64)


def hash_spans(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span between consecutive, increasing ``offsets``.

    Hashes are stable across processes, and no Python object is created per span. Each span is read
    as 8-byte words, which are mixed with their distance from the end of the span and then summed.
    """
    words = np.ndarray(len(data), "<u8", data + bytes(7), strides=1)
    ends, lengths = offsets[1:], np.diff(offsets)
    hashes = np.empty(len(lengths), np.uint64)
    for chunk in steps(lengths, CACHED_BYTES):
        n_words = (lengths[chunk] + 7) >> 3
        span_idx = parent_indices(n_words)
        word_offsets = np.cumsum(n_words) - n_words
        bytes_left = (lengths[chunk] + 8 * word_offsets)[span_idx] - np.arange(
            0, 8 * len(span_idx), 8
        )
        excess_bits = np.maximum(64 - 8 * bytes_left, 0).view(np.uint64)
        mixed = _mix_bits(words[ends[chunk][span_idx] - bytes_left] << excess_bits)
        hashes[chunk] = np.add.reduceat(
            _mix_bits(mixed + bytes_left.view(np.uint64)), word_offsets
        )
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash for each sliding window of ``width`` hashes."""
    combined = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        combined += hashes[offset : offset + len(combined)]
        combined *= HASH_MULTIPLIER
    return combined


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for shift, multiplier in MIX_ROUNDS:
        values = (values ^ values >> shift) * np.uint64(multiplier)
    return values ^ values >> FINAL_MIX_SHIFT

"""For each token run in a shard, count the pages containing it in the host's other shards.

Nearly all runs are unique, and their full hashes would be larger than the text, so duplicates are
detected in two rounds (Sanders, Schlag and Müller, 2013). The first shuffles only hash prefixes,
sorted and Rice-coded, at under two bytes each. Equal runs share a prefix, so there are no false
negatives. The second shuffles full hashes and page counts for colliding runs and sums the counts.

Each shard assigns run ids in hash order, and responses refer to runs by these ids.
"""

import struct
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from halfstar.llm.batches import find_hashes, sorted_distinct
from halfstar.llm.suffix_array import HASH_BITS, TokenStream

SHARD_KEYS = ("host", "shard")
# Size of the hash prefix space per byte of a host's text, giving at least 30 values per run.
SHORT_HASHES_PER_BYTE = 4

RESPONSE_SCHEMA = "host STRING, shard BIGINT, runs BINARY, counts BINARY"
REQUEST_SCHEMA = f"{RESPONSE_SCHEMA}, bucket BIGINT, keys BINARY"
# Header of a Rice-coded payload: value count, remainder width in bits, and base offset.
HEADER_FORMAT = "<IBq"


def count_runs_in_other_shards(
    shards: GroupedData, build_stream: Callable[[pa.Table], TokenStream]
) -> GroupedData:
    """Return responses by shard, which ``decode_responses`` turns into run ids and page counts.

    Rows of a multi-shard host must have ``n_shards`` and ``host_bytes`` set.
    """

    def build_prefix_requests(shard: pa.Table) -> pa.Table:
        if not shard["n_shards"][0].is_valid:
            return pa.table({})
        prefix_bits = (
            shard["host_bytes"][0].as_py() * SHORT_HASHES_PER_BYTE
        ).bit_length()
        keys = sorted_distinct(build_stream(shard).run_hashes()) >> (
            HASH_BITS - prefix_bits
        )
        return _build_requests(
            shard, np.arange(len(keys)), keys, prefix_bits, np.ones_like(keys)
        )

    def build_full_hash_requests(shard: pa.Table, responses: pa.Table) -> pa.Table:
        if not len(responses):
            return pa.table({})
        run_ids = np.sort(decode_responses(responses)[0])
        hashes, n_pages = _get_run_hashes_and_counts(build_stream(shard), run_ids)
        return _build_requests(shard, run_ids, hashes, HASH_BITS, n_pages)

    candidates = _process_requests(
        shards.applyInArrow(build_prefix_requests, REQUEST_SCHEMA)
    )
    return _process_requests(
        shards.cogroup(candidates).applyInArrow(
            build_full_hash_requests, REQUEST_SCHEMA
        )
    )


def decode_responses(responses: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids of a shard's runs that also occur in other shards, and their counts there."""
    run_ids, counts = (_decode_column(responses, name) for name in ("runs", "counts"))
    return np.concatenate([np.empty(0, int), *run_ids]), np.concatenate(
        [np.empty(0, int), *counts]
    )


def rice_encode(values: np.ndarray, rising: bool) -> bytes:
    """Rice-encode non-negative integers. Set ``rising`` to delta-encode ascending values first.

    Each encoded value takes at most three bits more than log2 of their mean.
    """
    base = int(values[0] if rising else values.min())
    values = np.diff(values, prepend=base) if rising else values - base
    width = max(int(values.mean()).bit_length() - 1, 0)
    value_bytes = (
        values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, : width // 8 + 1]
    )
    remainders = np.unpackbits(value_bytes, axis=1, bitorder="little")[:, :width]
    end_offsets = np.cumsum((values >> width) + 1)
    quotients = np.zeros(end_offsets[-1], np.uint8)
    quotients[end_offsets - 1] = 1
    bits = np.concatenate([remainders.ravel(), quotients])
    return (
        struct.pack(HEADER_FORMAT, len(values), width, base)
        + np.packbits(bits).tobytes()
    )


def rice_decode(payload: bytes, rising: bool) -> np.ndarray:
    """Decode the integers encoded by ``rice_encode``."""
    n_values, width, base = struct.unpack_from(HEADER_FORMAT, payload)
    bits = np.unpackbits(
        np.frombuffer(payload, np.uint8, offset=struct.calcsize(HEADER_FORMAT))
    )
    remainders, quotients = np.split(bits, [n_values * width])
    low = np.packbits(remainders.reshape(n_values, width), axis=1, bitorder="little")
    value_bytes = np.zeros((n_values, 8), np.uint8)
    value_bytes[:, : low.shape[1]] = low
    high = np.diff(np.flatnonzero(quotients), prepend=-1) - 1
    values = high << width | value_bytes.view("<i8")[:, 0]
    return base + (np.cumsum(values) if rising else values)


def _get_run_hashes_and_counts(
    stream: TokenStream, run_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the full hash and distinct page count for each of the given runs."""
    all_hashes = stream.run_hashes()
    pages = stream.page[stream.begins_run]
    hashes = sorted_distinct(all_hashes)[run_ids]
    matched, hash_indices = find_hashes(all_hashes, hashes)
    run_page_pairs = sorted_distinct(hash_indices << 32 | pages[matched])
    return hashes, np.bincount(run_page_pairs >> 32)


def _build_requests(
    shard: pa.Table,
    run_ids: np.ndarray,
    keys: np.ndarray,
    key_bits: int,
    counts: np.ndarray,
) -> pa.Table:
    """Range-partition sorted keys into ``n_shards`` buckets so that each fits in one task."""
    buckets = keys // (((1 << key_bits) - 1) // shard["n_shards"][0].as_py() + 1)
    starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    parts = [slice(*bounds) for bounds in pairwise([*starts, len(keys)])]
    if not parts:
        return pa.table({})
    return pa.table(
        {
            **{name: pa.repeat(shard[name][0], len(parts)) for name in SHARD_KEYS},
            "bucket": buckets[starts],
            "runs": [rice_encode(run_ids[part], rising=True) for part in parts],
            "keys": [rice_encode(keys[part], rising=True) for part in parts],
            "counts": [rice_encode(counts[part], rising=False) for part in parts],
        }
    )


def _process_requests(questions: DataFrame) -> GroupedData:
    buckets = questions.groupBy("host", "bucket")
    return buckets.applyInArrow(_process_request_bucket, RESPONSE_SCHEMA).groupBy(
        *SHARD_KEYS
    )


def _process_request_bucket(questions: pa.Table) -> pa.Table:
    run_ids, keys, counts = (
        _decode_column(questions, name) for name in ("runs", "keys", "counts")
    )
    keys = np.concatenate(keys)
    counts = np.concatenate(counts)
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    totals = np.repeat(
        np.add.reduceat(counts[order], starts), np.diff(starts, append=len(keys))
    )
    counts[order] = totals - counts[order]

    other_counts = np.split(counts, np.cumsum(list(map(len, run_ids)))[:-1])
    matched_rows = [
        row for row, row_counts in enumerate(other_counts) if row_counts.any()
    ]
    if not matched_rows:
        return pa.table({})
    return pa.table(
        {
            **{name: questions[name].take(matched_rows) for name in SHARD_KEYS},
            "runs": [
                rice_encode(run_ids[row][other_counts[row] > 0], rising=True)
                for row in matched_rows
            ],
            "counts": [
                rice_encode(other_counts[row][other_counts[row] > 0], rising=False)
                for row in matched_rows
            ],
        }
    )


def _decode_column(messages: pa.Table, name: str) -> list[np.ndarray]:
    return [
        rice_decode(payload, rising=name != "counts")
        for payload in messages[name].to_pylist()
    ]

"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002; Manku et al., 2007).

Fingerprints are deduplicated before the search, so any number of exact duplicates becomes a single
point. The search uses only ids and hashes. When dropping duplicates, a Bloom filter on their keys
selects the few texts that need a shuffle, and all others stay in their input partition.
"""

from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, xxhash64
from xxhash import xxh64_digest

from halfstar.llm.batches import make_text_udf, sanitize_text
from halfstar.llm.bloom import MAX_WORDS, build_bloom_predicate
from halfstar.llm.components import find_connected_components
from halfstar.llm.pigeonhole import BITS, find_hamming_edges
from halfstar.operators.joins import lookup
from halfstar.sources.workspace import Scratch, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Small enough to avoid overflowing the 16-bit counters.
SHINGLES_PER_BATCH = 60_000


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a signed 64-bit fingerprint of the bits set in over half of the shingle hashes.

    The text is split on ASCII whitespace and only A-Z is lowercased. Every shingle, including
    duplicates, is joined with spaces and hashed with XXH64. A text with fewer than
    ``shingle_words`` words forms one shingle, and a text with no words returns zero.
    """
    words = text.encode().lower().split()
    shingles = zip(
        *(islice(words, skip, None) for skip in range(min(shingle_words, len(words))))
    )
    hashes = map(xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while batch := b"".join(islice(hashes, SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles), "big", signed=True)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, the ``fingerprint`` of its ``text`` and its ``component_id``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. A component's
    id is its smallest ``doc_id``, or null if all are null. Null and empty texts have fingerprint
    zero and are matched like any other. Duplicate rows are preserved, other columns are ignored,
    and empty input returns an empty result.
    """
    fingerprints = materialize(_compute_fingerprints(docs, shingle_words))
    assigned = _assign_components(fingerprints, max_distance)
    labelled = lookup(
        assigned.drop("key"),
        _select_representatives(assigned),
        "root",
        salt_by=assigned,
    )
    components = labelled.select("fingerprint", col("key.doc_id").alias("component_id"))
    doc_fingerprints = fingerprints.select("key.doc_id", "fingerprint")
    return lookup(doc_fingerprints, components, "fingerprint", salt_by=doc_fingerprints)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    filter_words: int = MAX_WORDS,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``near_duplicate_groups``.

    The row with the smallest id is kept, with nulls last. Ties between rows with the same id and
    text are broken arbitrarily. ``filter_words`` caps the Bloom filter size: a more saturated
    filter causes more texts to be shuffled but never changes the result.
    """
    with Scratch(docs.sparkSession) as scratch:
        fingerprints = scratch.keep(_compute_fingerprints(docs, shingle_words))
        representatives = _select_representatives(
            _assign_components(fingerprints, max_distance)
        )
        might_contain = build_bloom_predicate(
            scratch.keep(
                _find_key_hashes_with_duplicates(fingerprints, representatives)
            ),
            "key_hash",
            filter_words,
        )
    keyed_docs = docs.select(_row_key(), struct("*").alias("row"))
    is_candidate = might_contain(_key_hash())
    deduplicated = (
        keyed_docs.filter(is_candidate)
        .dropDuplicates(["key"])
        .join(representatives, "key", "left_semi")
    )
    return keyed_docs.filter(~is_candidate).unionByName(deduplicated).select("row.*")


def _find_key_hashes_with_duplicates(
    fingerprints: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Return each ``key_hash`` that has more input rows than representatives."""
    deltas = fingerprints.select(_key_hash(), lit(1)).union(
        representatives.select(_key_hash(), lit(-1))
    )
    net_counts = (
        deltas.toDF("key_hash", "n").groupBy("key_hash").agg(F.sum("n").alias("n"))
    )
    return net_counts.filter(col("n") > 0).select("key_hash")


def _key_hash() -> Column:
    return xxhash64("key").alias("key_hash")


def _row_key() -> Column:
    """Build a sortable composite key that distinguishes rows even with null or duplicate ids."""
    key = struct(isnull("doc_id"), "doc_id", xxhash64(sanitize_text()))
    # Match the stored key's type exactly so that joins avoid a cast and the resulting shuffle.
    return key.cast(
        "STRUCT<is_nameless BOOLEAN, doc_id BIGINT, text_hash BIGINT>"
    ).alias("key")


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    simhash_udf = make_text_udf(
        lambda texts: map(simhash, texts, repeat(shingle_words)), "BIGINT"
    )
    return docs.select(_row_key(), simhash_udf("text").alias("fingerprint"))


def _assign_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its smallest ``key`` and its component ``root``."""
    with Scratch(fingerprints.sparkSession) as scratch:
        vertices = scratch.keep(
            fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key"))
        )
        edges = find_hamming_edges(
            vertices.select("fingerprint"), max_distance, scratch
        )
        roots = find_connected_components(edges, scratch).toDF("fingerprint", "root")
        assigned = lookup(vertices, roots, "fingerprint")
        return materialize(assigned.withColumn("root", coalesce("root", "fingerprint")))


def _select_representatives(assigned: DataFrame) -> DataFrame:
    return assigned.groupBy("root").agg(F.min("key").alias("key"))

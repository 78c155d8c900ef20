"""Detect benchmark items in documents using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is tiny for a short item in a long document even when
the item is fully contained. Items are therefore partitioned by size (Zhu et al., 2016), and for
each partition a document is split into blocks no larger than its items. An item's min-hash shingle
is then also the minimum of its block with probability at least half the containment, wherever the
shingles occur in the document. Enough hash functions make false negatives negligible, and every
candidate is verified exactly against the whole document. Boilerplate common to many items, such as
a prompt, is excluded from their MinHash values as far as that bound allows, so quoting it does not
make a document a candidate for all of them. Items shorter than a shingle get separate partitions,
where the whole item is one shingle.

A small benchmark is indexed in one task, and the index is sent to the tasks that scan documents.
A larger benchmark stays distributed: its postings are joined to the min-hash shingles of the
document blocks, with a Bloom filter so that only likely matches are computed and shuffled.
"""

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import attrgetter, itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    inline,
    monotonically_increasing_id,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)

from halfstar.llm.batches import (
    ROW_OVERHEAD_BYTES,
    parent_indices,
    concat_ranges,
    steps,
    make_text_udf,
    chunk_texts,
    sanitize_text,
)
from halfstar.llm.bloom import build_bloom_filter
from halfstar.llm.shingles import Words
from halfstar.operators.joins import having, lacking, lookup
from halfstar.sources.workspace import materialize

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
MISS_PROBABILITY = 1e-9
MAX_BLOCK_SHINGLES = 256
# Shingles that occur in more items than this are treated as boilerplate.
MAX_RARE_SHINGLE_ITEMS = 8
# Benchmarks up to this size are sent to tasks as an in-memory index. Larger ones use a join.
MAX_INDEX_BYTES = 16 << 20
# Approximate number of shingles a task processes at a time when building postings.
SHINGLES_PER_CHUNK = 1 << 17
# Slots per key in the bitmap that prefilters lookups.
PREFILTER_SLOTS = 256
MAX_PREFILTER_BITS = 24

LEAKS_TYPE = "ARRAY<STRUCT<item_id BIGINT, n_shingles BIGINT, n_shared BIGINT, containment DOUBLE>>"
POSTING_SCHEMA = (
    "item BIGINT, n_words INT, width INT, n_hashes INT, least ARRAY<BIGINT>"
)
DIGEST_COLUMN = "_text_digest"


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for deciding whether a benchmark item has leaked into a document.

    A leak requires at least ``min_containment`` of the item's distinct shingles. A shingle is
    ``shingle_words`` consecutive ``Words``, compared by 64-bit hash. A shorter item is a single
    shingle, so it must appear in the document in full. Increase ``min_words`` to skip very short
    items, such as "yes", that occur in clean documents by chance.
    """

    shingle_words: int = SHINGLE_WORDS
    min_containment: float = MIN_CONTAINMENT
    min_words: int = 1

    def __post_init__(self):
        if (
            min(self.shingle_words, self.min_words) < 1
            or not 0 < self.min_containment <= 1
        ):
            raise ValueError(
                "Shingles need a word, and the containment lies above 0 and up to 1"
            )

    def shingle_items(self, texts: list[str]) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each item's shingle length in words and its distinct shingles."""
        words = Words(texts)
        for count, shingles in zip(
            words.counts.tolist(), words.item_sets(self.shingle_words)
        ):
            has_min_words = count >= self.min_words
            yield min(count, self.shingle_words), (
                shingles if has_min_words else shingles[:0]
            )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return one row per ``doc_id`` and benchmark ``item_id`` found in the document's ``text``.

    ``containment`` is ``n_shared`` divided by the item's ``n_shingles``. Texts that are null or
    have no words match nothing, and text is never truncated. Duplicate documents are each reported,
    while items are deduplicated. Ids may be null, extra columns are ignored, and the result is
    empty if either input is. ``index_bytes`` affects the execution strategy, never the result.
    """
    items = _distinct_items(benchmark)
    if _estimate_size_bytes(items) <= index_bytes:
        leaks = make_text_udf(_build_index(items, config).search, LEAKS_TYPE)("text")
        return materialize(docs.select("doc_id", inline(leaks)))
    keyed = materialize(docs.select("doc_id", _text_digest()))
    leaks = _find_leaks_by_join(docs, items, config)
    return lookup(keyed, leaks, DIGEST_COLUMN, how="inner", salt_by=keyed).drop(
        DIGEST_COLUMN
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return the rows with no ``find_leaks`` match, unchanged. Rows are checked independently."""
    items = _distinct_items(benchmark)
    if _estimate_size_bytes(items) <= index_bytes:
        return docs.filter(
            make_text_udf(_build_index(items, config).are_clean, "BOOLEAN")("text")
        )
    contaminated = materialize(
        _find_leaks_by_join(docs, items, config).select(DIGEST_COLUMN).distinct()
    )
    keyed = docs.select(_text_digest(), struct("*").alias("row"))
    return lacking(keyed, contaminated, DIGEST_COLUMN, salt_by=keyed).select("row.*")


def _distinct_items(benchmark: DataFrame) -> DataFrame:
    return benchmark.select(
        col("item_id").cast("bigint"), sanitize_text().alias("text")
    ).distinct()


def _estimate_size_bytes(items: DataFrame) -> int:
    return items.agg(F.sum(octet_length("text") + ROW_OVERHEAD_BYTES)).first()[0] or 0


def _text_digest() -> Column:
    return sha2(sanitize_text(), 256).alias(DIGEST_COLUMN)


def _build_index(items: DataFrame, config: OverlapConfig) -> "ContainmentIndex":
    """Build the in-memory index for a small benchmark in a single task."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ContainmentIndex(pa.Table.from_batches(batches), config)
        yield pa.record_batch({"index": [index.to_bytes()]})

    serialized = items.coalesce(1).mapInArrow(build, "index BINARY").toArrow()["index"]
    if not len(serialized):
        empty_items = pa.schema(
            {"item_id": pa.int64(), "text": pa.string()}
        ).empty_table()
        return ContainmentIndex(empty_items, config)
    return ContainmentIndex.from_bytes(serialized[0].as_py(), config)


def _find_leaks_by_join(
    docs: DataFrame, items: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Find the leaks in each distinct text, keyed by digest, for a benchmark of any size."""

    def shingle_items(texts: list[str]) -> Iterator[tuple[int, np.ndarray]]:
        return (
            (n_words, hashes.view(np.int64))
            for n_words, hashes in config.shingle_items(texts)
        )

    shingled = make_text_udf(
        shingle_items, "STRUCT<n_words INT, shingles ARRAY<BIGINT>>"
    )("text")
    item_key = monotonically_increasing_id().alias("item")
    item_sets = materialize(
        items.withColumn("set", shingled).select(item_key, "item_id", "set.*")
    )
    postings = materialize(_build_postings(item_sets, config))
    partitions = postings.groupBy("n_words", "width").agg(F.max("n_hashes")).collect()
    shingle_lengths = {n_words for n_words, _, _ in partitions}

    def shingle_docs(texts: list[str]) -> Iterator[np.ndarray]:
        return (
            hashes.view(np.int64)
            for hashes in Words(texts).shingle_sets(shingle_lengths)
        )

    # Hash collisions are harmless: colliding texts share candidates but are verified separately.
    texts = docs.select(sanitize_text().alias("text")).withColumn(
        "key", xxhash64("text")
    )
    item_minima = postings.select("item", explode("least").alias("shingle"))
    doc_minima = materialize(_prefilter_min_shingles(texts, item_minima, partitions))
    hits = lookup(doc_minima, item_minima, "shingle", how="inner", salt_by=doc_minima)
    candidates = materialize(hits.select("key", "item").distinct())

    candidate_docs = having(
        texts, candidates.select("key").distinct(), "key", salt_by=texts
    ).distinct()
    shingles = make_text_udf(shingle_docs, "ARRAY<BIGINT>")("text")
    doc_sets = materialize(
        candidate_docs.select("key", _text_digest(), shingles.alias("own"))
    )
    pairs = lookup(candidates, item_sets, "item", how="inner", salt_by=candidates)
    overlap_counts = lookup(
        pairs, doc_sets, "key", how="inner", salt_by=candidates
    ).select(
        DIGEST_COLUMN,
        "item_id",
        size("shingles").cast("bigint").alias("n_shingles"),
        size(array_intersect("own", "shingles")).cast("bigint").alias("n_shared"),
    )
    scored = overlap_counts.withColumn(
        "containment", try_divide("n_shared", "n_shingles")
    )
    return scored.filter(col("containment") >= config.min_containment)


def _prefilter_min_shingles(
    texts: DataFrame, item_minima: DataFrame, partitions: list[tuple[int, int, int]]
) -> DataFrame:
    """Pair each text ``key`` with every block's min-hash ``shingle`` that passes the Bloom filter.

    Each partition is a tuple of (words per shingle, block width, number of hash functions).
    """
    bloom_filter = build_bloom_filter(item_minima, "shingle")

    def iter_block_minima(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for n_words, group in groupby(sorted(partitions), itemgetter(0)):
            shingles, sizes = words.shingles(n_words)
            text_idx = parent_indices(sizes)
            positions = concat_ranges(np.zeros_like(sizes), sizes)
            passed = np.flatnonzero(may_match := bloom_filter.may_hold(shingles))
            for _, width, n_hashes in group:
                starts = np.unique(passed - positions[passed] % width)
                widths = np.minimum(sizes[text_idx[starts]] - positions[starts], width)
                indices = concat_ranges(starts, widths)
                is_min = _min_shingle_mask(
                    shingles[indices], np.cumsum(widths) - widths, n_hashes
                )
                selected = indices[is_min & may_match[indices]]
                yield shingles[selected], text_idx[selected]

    def get_min_shingles(text_batch: list[str]) -> Iterator[np.ndarray]:
        words = Words(text_batch)
        return (
            hashes.view(np.int64) for hashes in words.sets_of(iter_block_minima(words))
        )

    shingle = explode(make_text_udf(get_min_shingles, "ARRAY<BIGINT>")("text"))
    return texts.select("key", shingle.alias("shingle"))


def _build_postings(item_sets: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return each ``item``, its partition and min-hash shingles (``least``) under ``n_hashes``."""
    exploded = item_sets.select("item", explode("shingles").alias("shingle"))
    counts = exploded.groupBy("shingle").agg(F.count("*").alias("n_items"))
    boilerplate = materialize(counts.filter(col("n_items") > MAX_RARE_SHINGLE_ITEMS))
    rarest_first = sort_array(collect_list(struct("n_items", "shingle")))["shingle"]
    item_boilerplate = (
        lookup(exploded, boilerplate, "shingle", how="inner", salt_by=exploded)
        .groupBy("item")
        .agg(rarest_first.alias("shared"))
    )
    common_shingles = coalesce("shared", array())
    ordered = lookup(
        item_sets.filter(size("shingles") > 0), item_boilerplate, "item"
    ).select(
        "item",
        "n_words",
        concat(array_except("shingles", common_shingles), common_shingles).alias(
            "shingles"
        ),
        (size("shingles") - size(common_shingles)).alias("n_rare"),
    )

    def iter_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in steps(
                batch["shingles"].value_lengths().to_numpy(), SHINGLES_PER_CHUNK
            ):
                yield _build_posting_batch(batch[chunk], config)

    return ordered.mapInArrow(iter_postings, POSTING_SCHEMA)


def _build_posting_batch(
    items: pa.RecordBatch, config: OverlapConfig
) -> pa.RecordBatch:
    """Build postings for a batch of items whose ``shingles`` are ordered rarest first."""
    sizes = items["shingles"].value_lengths().to_numpy().astype(np.int64)
    max_missing = _max_missing_shingles(sizes, config)
    n_selected = np.minimum(
        np.maximum(items["n_rare"].to_numpy(), 2 * max_missing + 1), sizes
    )
    selected = (
        items["shingles"]
        .flatten()
        .to_numpy()[concat_ranges(np.cumsum(sizes) - sizes, n_selected)]
    )
    n_hashes = _n_hashes(np.maximum(1 - max_missing / n_selected, 1 / n_selected).min())
    is_min = _min_shingle_mask(
        selected.view(np.uint64), np.cumsum(n_selected) - n_selected, n_hashes
    )
    offsets = np.append(0, np.cumsum(is_min)[np.cumsum(n_selected) - 1])
    return pa.record_batch(
        {
            "item": items["item"],
            "n_words": items["n_words"],
            "width": _block_widths(n_selected).astype(np.int32),
            "n_hashes": np.full(len(sizes), n_hashes, np.int32),
            "least": pa.ListArray.from_arrays(
                offsets.astype(np.int32), selected[is_min]
            ),
        }
    )


def _min_shingle_mask(
    shingles: np.ndarray, starts: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Flag shingles that are their block's minimum under any of the first ``n_hashes`` functions.

    Using the shingle itself as the join key needs only one row, however many functions select it.
    """
    sizes = np.diff(starts, append=len(shingles))
    is_min = np.zeros(len(shingles), bool)
    for multiplier in np.random.PCG64(0).random_raw(n_hashes) | 1:
        permuted = shingles * multiplier
        is_min |= permuted == np.repeat(np.minimum.reduceat(permuted, starts), sizes)
    return is_min


class ContainmentIndex:
    """In-memory index of item shingles and their MinHash postings, partitioned by item size."""

    def __init__(self, items: pa.Table, config: OverlapConfig):
        self._item_ids = items["item_id"]
        self._overlap = config
        shingled = []
        for chunk in chunk_texts(items["text"]):
            shingled += config.shingle_items(items["text"][chunk].to_pylist())
        lengths = np.array([item[0] for item in shingled])
        item_sets = [item[1] for item in shingled]
        self._sizes = np.fromiter(map(len, item_sets), np.int64)
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._shingles = np.concatenate([np.empty(0, np.uint64), *item_sets])

        max_missing = _max_missing_shingles(self._sizes, config)
        selected, n_selected = _select_rare_shingles(
            self._shingles, self._sizes, 2 * max_missing + 1
        )
        widths = _block_widths(n_selected)
        self._partitions = []
        for n_words, width in sorted(set(zip(lengths[widths > 0], widths[widths > 0]))):
            members = np.flatnonzero(
                is_member := (lengths == n_words) & (widths == width)
            )
            shingles = selected[np.repeat(is_member, n_selected)]
            sizes = n_selected[members]
            share = max(1 - (max_missing[members] / sizes).max(), 1 / sizes.max())
            self._partitions.append(
                _MinHashPartition(members, shingles, sizes, n_words, width, share)
            )

    def to_bytes(self) -> bytes:
        """Serialize only the arrays, because tasks have their own copies of the classes."""
        partitions = list(map(vars, self._partitions))
        return pickle.dumps({**vars(self), "_overlap": None, "_partitions": partitions})

    @classmethod
    def from_bytes(cls, data: bytes, config: OverlapConfig) -> "ContainmentIndex":
        """Deserialize an index written by ``to_bytes``."""

        def restore(target_cls: type, fields: dict):
            instance = object.__new__(target_cls)
            vars(instance).update(fields)
            return instance

        fields = pickle.loads(data)
        partitions = [
            restore(_MinHashPartition, state) for state in fields["_partitions"]
        ]
        return restore(cls, {**fields, "_overlap": config, "_partitions": partitions})

    def search(self, texts: list[str]) -> list[list[tuple]]:
        """Return the leaks found in each text."""
        leaks = [[] for _ in texts]
        for row, items, counts in self._verified(texts):
            ids = self._item_ids.take(items).to_pylist()
            sizes = self._sizes[items]
            leaks[row] += zip(
                ids, sizes.tolist(), counts.tolist(), (counts / sizes).tolist()
            )
        return leaks

    def are_clean(self, texts: list[str]) -> list[bool]:
        """Return whether each text is free of leaks, without building the full list of matches."""
        contaminated_rows = {row for row, _, _ in self._verified(texts)}
        return [row not in contaminated_rows for row in range(len(texts))]

    def _verified(
        self, texts: list[str]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield verified matches per partition as (text index, items, shared shingle counts)."""
        words = Words(texts)
        for n_words, group in groupby(self._partitions, attrgetter("n_words")):
            shingles, n_shingles = words.shingles(n_words)
            ends = np.cumsum(n_shingles)
            candidates = (
                partition.candidates(shingles, n_shingles) for partition in group
            )
            for row, items in chain.from_iterable(candidates):
                doc_shingles = np.sort(
                    shingles[ends[row] - n_shingles[row] : ends[row]]
                )
                sizes = self._sizes[items]
                item_shingles = self._shingles[
                    concat_ranges(self._starts[items], sizes)
                ]
                is_shared = (
                    doc_shingles[np.searchsorted(doc_shingles[:-1], item_shingles)]
                    == item_shingles
                )
                counts = np.bincount(
                    parent_indices(sizes)[is_shared], minlength=len(items)
                )
                has_leaked = counts / sizes >= self._overlap.min_containment
                if has_leaked.any():
                    yield row, items[has_leaked], counts[has_leaked]


class _MinHashPartition:
    """Sorted MinHash postings for items with at least ``width`` shingles of ``n_words`` words.

    Uses enough hash functions that a text containing the fraction ``share`` of an item's indexed
    shingles is missed with probability at most ``MISS_PROBABILITY``.
    """

    def __init__(
        self,
        items: np.ndarray,
        shingles: np.ndarray,
        sizes: np.ndarray,
        n_words: int,
        width: int,
        share: float,
    ):
        self.n_words = n_words
        # One hash function is enough for single-shingle items: that shingle is always the minimum.
        n_hashes = _n_hashes(share) if width > 1 else 1
        random_ints = np.random.default_rng(0).integers(1 << 32, size=n_hashes)
        self._multipliers = (random_ints | 1).astype(np.uint32)
        self._width = width
        starts = np.cumsum(sizes) - sizes
        minima = np.array(
            [np.minimum.reduceat(hashes, starts) for hashes in self._permute(shingles)]
        )
        self._values = np.sort(minima)
        self._items = items.astype(np.int32)[np.argsort(minima)]
        n_bits = min((minima.size * PREFILTER_SLOTS).bit_length(), MAX_PREFILTER_BITS)
        self._screen = np.zeros(1 << n_bits, bool)
        self._screen[minima & len(self._screen) - 1] = True

    def candidates(
        self, shingles: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (text index, items) for each text that shares a MinHash value with any item.

        Postings are read one text at a time, so they never use more memory than the index.
        """
        n_blocks = -(-sizes // self._width)
        ends = np.cumsum(sizes)
        row = parent_indices(n_blocks)
        starts = (ends - sizes)[row] + self._width * concat_ranges(
            np.zeros_like(sizes), n_blocks
        )
        blocks = shingles[
            np.minimum(starts + np.arange(self._width)[:, None], ends[row] - 1)
        ]
        hits = np.concatenate(
            [
                self._look_up(hash_idx, permuted.min(axis=0), row)
                for hash_idx, permuted in enumerate(self._permute(blocks))
            ]
        )
        hits = np.unique(hits, axis=0)
        rows, offsets = np.unique(hits[:, 0], return_index=True)
        for text_idx, text_hits in zip(rows.tolist(), np.split(hits, offsets[1:])):
            yield text_idx, np.unique(
                self._items.take(concat_ranges(text_hits[:, 1], text_hits[:, 2]))
            )

    def _permute(self, shingles: np.ndarray) -> Iterator[np.ndarray]:
        """Apply each hash function to the shingles in turn."""
        high_bits = (shingles >> 32).astype(np.uint32)
        return (high_bits * multiplier for multiplier in self._multipliers)

    def _look_up(
        self, hash_idx: int, values: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Return (row, posting offset, posting count) for each match under one hash function."""
        keys = self._values[hash_idx]
        passed = np.flatnonzero(self._screen.take(values & len(self._screen) - 1))
        start, end = (
            keys.searchsorted(values[passed], side) for side in ("left", "right")
        )
        hits = np.column_stack(
            [rows[passed], hash_idx * len(keys) + start, end - start]
        )
        return hits[end > start]


def _max_missing_shingles(sizes: np.ndarray, config: OverlapConfig) -> np.ndarray:
    return np.floor(sizes * (1 - config.min_containment) + 1e-9).astype(np.int64)


def _block_widths(n_selected: np.ndarray) -> np.ndarray:
    return np.minimum(1 << np.frexp(n_selected)[1] >> 1, MAX_BLOCK_SHINGLES)


def _n_hashes(share: float) -> int:
    return math.ceil(math.log(MISS_PROBABILITY) / math.log(1 - share / 2))


def _select_rare_shingles(
    shingles: np.ndarray, sizes: np.ndarray, min_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's rare shingles (at least its ``min_counts`` rarest) and per-item counts."""
    _, inverse, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    item_idx = parent_indices(sizes)
    n_items = counts[inverse]
    n_rare = np.bincount(
        item_idx[n_items <= MAX_RARE_SHINGLE_ITEMS], minlength=len(sizes)
    )
    n_selected = np.minimum(np.maximum(n_rare, min_counts), sizes)
    rarest_first = shingles[np.lexsort((n_items, item_idx))]
    return rarest_first[concat_ranges(np.cumsum(sizes) - sizes, n_selected)], n_selected

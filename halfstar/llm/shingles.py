"""Tokenize texts into 64-bit word hashes and build shingles from them."""

import sys
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np

from halfstar.llm.batches import (
    HASH_MULTIPLIER,
    parent_indices,
    concat_ranges,
    hash_windows,
)

# The code points of kana and of Chinese characters, which are written without spaces.
CJK_CODE_POINT_RANGES = (
    slice(0x3040, 0x3100),
    slice(0x3400, 0xA000),
    slice(0x20000, 0x40000),
)


class Words:
    """Hashed words for a batch of texts, with per-text word ``counts``.

    A word is an alphanumeric sequence or a single Chinese or Japanese character. Differences in
    whitespace, punctuation, case, ligatures and accent encoding are ignored.
    """

    def __init__(self, texts: list[str]):
        is_alnum = np.strings.isalnum(
            np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
        )
        is_non_cjk_alnum = is_alnum.copy()
        for cjk_range in CJK_CODE_POINT_RANGES:
            is_non_cjk_alnum[cjk_range] = False
        normalized = [unicodedata.normalize("NFKC", text).casefold() for text in texts]
        code_points = np.frombuffer(
            f" {' '.join(normalized)} ".encode("utf-32-le"), np.uint32
        )
        in_word = is_alnum.take(code_points)
        is_joinable = is_non_cjk_alnum.take(code_points)
        is_boundary = ~(is_joinable[:-1] & is_joinable[1:])
        starts, ends = (
            np.flatnonzero(is_boundary & mask) + 1
            for mask in (in_word[1:], in_word[:-1])
        )

        # Polynomial hash per word, xorshift-mixed so that terms cannot cancel in the shingle hash.
        lengths = ends - starts
        powers = np.cumprod(np.full(lengths.max(initial=0), HASH_MULTIPLIER))
        terms = (
            code_points[in_word]
            * powers[concat_ranges(np.zeros_like(lengths), lengths)]
        )
        self._hashes = np.add.reduceat(terms, np.cumsum(lengths) - lengths)
        self._hashes ^= self._hashes >> 29

        word_offsets = starts.searchsorted(
            np.cumsum([0, *(len(text) + 1 for text in normalized)])
        )
        self._firsts = word_offsets[:-1]
        self.counts = np.diff(word_offsets)

    def shingles(self, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all shingles of ``n_words`` in order, and the count per text."""
        counts = np.maximum(self.counts - n_words + 1, 0)
        return (
            hash_windows(self._hashes, n_words)[concat_ranges(self._firsts, counts)],
            counts,
        )

    def shingle_sets(self, lengths: Iterable[int]) -> Iterator[np.ndarray]:
        """Return each text's distinct shingles across all the given lengths."""
        by_length = map(self.shingles, lengths)
        return self.sets_of(
            (shingles, parent_indices(counts)) for shingles, counts in by_length
        )

    def item_sets(self, n_words: int) -> Iterator[np.ndarray]:
        """Return each text's distinct shingles of ``n_words``. A shorter text forms one shingle."""
        lengths = np.minimum(self.counts, n_words)
        parts = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            shingles, counts = self.shingles(length)
            matches_length = np.repeat(lengths == length, counts)
            parts.append(
                (shingles[matches_length], parent_indices(counts)[matches_length])
            )
        return self.sets_of(parts)

    def sets_of(
        self, parts: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> Iterator[np.ndarray]:
        """Group (shingles, text indices) pairs into one sorted, deduplicated array per text."""
        empty_part = np.empty(0, np.uint64), np.empty(0, np.int64)
        shingles, text_ids = map(np.concatenate, zip(empty_part, *parts))
        ends = np.cumsum(np.bincount(text_ids, minlength=len(self.counts)))
        return map(
            np.unique,
            np.split(shingles[np.argsort(text_ids, kind="stable")], ends[:-1]),
        )

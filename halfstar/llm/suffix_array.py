"""Find repeated token sequences with a suffix array over a host's concatenated pages."""

import re

import numpy as np
import pyarrow as pa

from halfstar.llm.batches import (
    find_hashes,
    parent_indices,
    sorted_distinct,
    hash_spans,
    hash_windows,
)
from halfstar.llm.markup import Block

KEY_BITS = HASH_BITS = 63

# Characters that start a word in scripts without spaces: Chinese characters, Chinese and Japanese
# commas and full stops, and Thai and Lao leading vowels.
WORD_START_CHARACTERS = r"\u3400-\u9fff\U00020000-\U0003ffff、，。เ-ไເ-ໄ"
_WORD_START = re.compile(f"[{WORD_START_CHARACTERS}]")
_WORD = re.compile(f"[^ ][^ {WORD_START_CHARACTERS}]* ?")


def split_words(text: str) -> list[str]:
    """Split a block's text into words, keeping each word's trailing space if present."""
    return _WORD.findall(text)


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of non-negative tokens and the rank of the suffix at each position.

    Suffixes are compared on their first ``depth`` tokens. Tied suffixes share a rank and are
    ordered by position. This uses prefix doubling (Manber and Myers, 1993), except that each step
    packs as many ranks as fit in one integer instead of just two. Only suffixes that are still
    tied are re-sorted (Larsson and Sadakane, 2007).
    """
    rank, prefix_len = tokens.astype(np.int64) + 1, 1
    order = np.arange(len(rank))
    is_rank_start = np.zeros(len(rank), bool)
    while True:
        bits = int(rank.max(initial=1)).bit_length()
        next_len = min(depth, prefix_len * (KEY_BITS // bits))
        is_tied = ~(is_rank_start & np.roll(is_rank_start, -1))
        padded = np.pad(rank, (0, next_len))
        starts = np.sort(order[is_tied])
        key = np.zeros_like(starts)
        for offset in [
            *range(0, next_len - prefix_len, prefix_len),
            next_len - prefix_len,
        ]:
            key = key << bits | padded[offset:][starts]
        by_key = np.argsort(key, stable=next_len == depth)
        order[is_tied], is_rank_start[is_tied] = (
            starts[by_key],
            np.diff(key[by_key], prepend=-1) != 0,
        )
        rank[order] = np.cumsum(is_rank_start)
        if (prefix_len := next_len) == depth:
            return order, rank


class TokenStream:
    """Concatenated page tokens: one for each block's markup and one for each word.

    A run is an n-gram of ``run_length`` tokens within one page. ``begins_run`` marks valid starts.
    """

    def __init__(self, pages: list[list[Block]], run_length: int):
        # Every token ends with a space, and only markup tokens start with a newline.
        serialized = (
            f"\n{block.path} {_normalize_whitespace(block.text)} "
            for page in pages
            for block in page
        )
        self._spelled = b"".join(map(str.encode, serialized))
        byte_values = np.frombuffer(self._spelled, np.uint8)
        self._offsets = np.append(0, np.flatnonzero(byte_values == ord(" ")) + 1)
        block_starts = self._offsets.searchsorted(
            np.flatnonzero(byte_values == ord("\n"))
        )
        self.run_length = run_length
        self.block_sizes = np.diff(block_starts, append=len(self._offsets) - 1)
        block_pages = parent_indices(np.fromiter(map(len, pages), int)).astype(np.int32)
        self.page = np.repeat(block_pages, self.block_sizes)
        run_end_pages = np.pad(self.page, (0, run_length - 1), constant_values=-1)[
            run_length - 1 :
        ]
        self.begins_run = self.page == run_end_pages

    def tokens(self) -> np.ndarray:
        """Dictionary-encode the tokens, assigning one small integer id per distinct token."""
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._spelled)]
        token_bytes = pa.Array.from_buffers(pa.large_binary(), len(self.page), buffers)
        return token_bytes.dictionary_encode().indices.to_numpy()

    def run_hashes(self, starts: np.ndarray | None = None) -> np.ndarray:
        """Hash all runs, or only those at ``starts``. Hashes are stable across streams."""
        hashes = hash_windows(hash_spans(self._spelled, self._offsets), self.run_length)
        selection = self.begins_run[: len(hashes)] if starts is None else starts
        return (hashes[selection] >> 64 - HASH_BITS).view(np.int64)


class RunIndex:
    """An index of a stream's distinct runs and the number of pages containing each (``n_pages``).

    Suffixes that start with the same run form one interval of the suffix array. A longer repeated
    sequence is a chain of overlapping runs.
    """

    def __init__(self, stream: TokenStream):
        order, rank = build_suffix_array(stream.tokens(), stream.run_length)
        self._stream = stream
        self._starts = order[stream.begins_run[order]]
        is_new_run = np.diff(rank[self._starts], prepend=-1) != 0
        is_new_page = is_new_run | (np.diff(stream.page[self._starts], prepend=-1) != 0)
        del order, rank
        self._firsts = self._starts[is_new_run]
        self._runs = np.cumsum(is_new_run) - 1
        self.n_pages = np.bincount(self._runs[is_new_page])

    def add_pages(self, run_indices: np.ndarray, n_pages: np.ndarray) -> None:
        """Add page counts from outside the stream. Runs are indexed in ascending hash order."""
        if len(run_indices):
            hashes = self._stream.run_hashes(self._firsts)
            matched, positions = find_hashes(
                hashes, sorted_distinct(hashes)[run_indices]
            )
            self.n_pages[matched] += n_pages[positions]

    def cover(self) -> np.ndarray:
        """Return, for each token, the highest page count of any run covering it (at least 1)."""
        max_counts = np.ones(len(self._stream.page), np.int64)
        repeated = np.flatnonzero((self.n_pages > 1)[self._runs])
        starts = self._starts[repeated]
        page_counts = self.n_pages[self._runs[repeated]]
        for offset in range(self._stream.run_length):
            max_counts[starts + offset] = np.maximum(
                max_counts[starts + offset], page_counts
            )
        return max_counts


def _normalize_whitespace(text: str) -> str:
    """Return a block's text with its words separated by single spaces."""
    if text.isascii() or not _WORD_START.search(text):
        return text
    return " ".join(map(str.rstrip, split_words(text)))

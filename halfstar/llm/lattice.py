"""Subword segmentation lattices, evaluated with the forward-backward algorithm in log space."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd

from halfstar.llm.batches import parent_indices, concat_ranges

# A graph can use 700 bytes of memory per byte of text, so text is processed in windows this size.
WINDOW_BYTES = 1 << 17


class PieceTrie:
    """Byte-level trie over a unigram vocabulary, with normalized ``log_probabilities``.

    Bytes missing from the vocabulary are added with the lowest score, so any text can be segmented.
    """

    def __init__(self, scores: Mapping[bytes, float]):
        min_score = min(scores.values(), default=0.0)
        scores = {bytes([byte]): min_score for byte in range(256)} | dict(scores)
        log_scores = np.array(list(scores.values()))
        self.pieces = list(scores)
        self.longest = max(map(len, scores))
        self.log_probabilities = log_scores - np.logaddexp.reduce(log_scores)

        # Branches are keyed by parent node and byte. Branch i leads to node i + 1.
        branches: dict[int, int] = {}
        terminal_branches = []
        for piece in scores:
            node = 0
            for byte in piece:
                node = branches.setdefault(node * 256 + byte, len(branches)) + 1
            terminal_branches.append(node - 1)
        self.branches = pd.Index(list(branches))
        self.piece_of_branch = np.full(len(branches), -1)
        self.piece_of_branch[terminal_branches] = np.arange(len(scores))


class Lattice:
    """Segmentation lattice for a batch of words of any length.

    Words of up to ``window`` bytes share one graph. Longer words are processed one window at a
    time, carrying over the scores of nodes reached across a window boundary so no path is lost.
    """

    def __init__(
        self, trie: PieceTrie, words: Sequence[bytes], window: int = WINDOW_BYTES
    ):
        self._trie, self._window = trie, window
        self._long = {
            word_idx: word for word_idx, word in enumerate(words) if len(word) > window
        }
        self._short = _Graph(
            trie, [word if len(word) <= window else b"" for word in words], window
        )

    def log_marginals(self, weights: np.ndarray) -> np.ndarray:
        """Return each word's marginal log-probability, given the piece log-probabilities."""
        marginals = self._short.forward(weights, self._short.first)[self._short.last]
        for word_idx, word in self._long.items():
            marginals[word_idx] = self._carried_sums(word, weights)[-1].item()
        return marginals

    def expected_uses(self, weights: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, given the word frequencies in ``counts``."""
        graph = self._short
        alpha = graph.forward(weights, graph.first)
        beta = graph.backward(weights, graph.last)
        piece_counts = graph.uses(weights, alpha, beta, alpha[graph.last], counts)
        for word_idx, word in self._long.items():
            piece_counts = piece_counts + counts[word_idx] * self._uses_in_long_word(
                word, weights
            )
        return piece_counts

    def _window_graph(self, word: bytes, start: int) -> "_Graph":
        end = start + self._window + self._trie.longest
        return _Graph(self._trie, [word[start:end]], self._window)

    def _carried_sums(self, word: bytes, weights: np.ndarray) -> list[np.ndarray]:
        """Return each window's initial forward scores, followed by the word's log marginal."""
        boundary_alphas = [np.zeros(1)]
        for start in range(0, len(word), self._window):
            graph = self._window_graph(word, start)
            alpha = graph.forward(
                weights, slice(len(boundary_alphas[-1])), boundary_alphas[-1]
            )
            boundary_alphas.append(alpha[min(self._window, len(word) - start) :].copy())
        return boundary_alphas

    def _uses_in_long_word(self, word: bytes, weights: np.ndarray) -> np.ndarray:
        *initial_alphas, marginal = self._carried_sums(word, weights)
        piece_counts = np.zeros(len(weights))
        next_beta = np.zeros(1)
        for window_idx, initial_alpha in reversed(list(enumerate(initial_alphas))):
            graph = self._window_graph(word, window_idx * self._window)
            alpha = graph.forward(weights, slice(len(initial_alpha)), initial_alpha)
            beta = graph.backward(weights, slice(-len(next_beta), None), next_beta)
            piece_counts += graph.uses(weights, alpha, beta, marginal, np.ones(1))
            next_beta = beta[: len(initial_alpha)]
        return piece_counts


class _Graph:
    """DAG with a node per byte boundary and an edge per piece that starts within ``window``.

    Edges are grouped by start offset within their word, so each forward or backward step advances
    all words by one byte. ``first`` and ``last`` hold each word's start and end nodes.
    """

    def __init__(self, trie: PieceTrie, words: Sequence[bytes], window: int):
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.last = np.cumsum(sizes + 1) - 1
        self.first = self.last - sizes
        self._word_of_node = parent_indices(sizes + 1)
        text_bytes = np.frombuffer(b" ".join(words) + b" ", np.uint8)
        has_next_byte = np.ones(len(text_bytes), bool)
        has_next_byte[self.last] = False

        edges = [np.empty((3, 0), np.int64)]
        start = end = concat_ranges(self.first, np.minimum(sizes, window))
        node = np.zeros(len(start), np.int64)
        while len(start):
            branch = trie.branches.get_indexer(node * 256 + text_bytes[end])
            active = np.flatnonzero(branch >= 0)
            start = start[active]
            end = end[active] + 1
            branch = branch[active]
            piece = trie.piece_of_branch[branch]
            matched = np.flatnonzero(piece >= 0)
            edges.append((start[matched], end[matched], piece[matched]))
            active = np.flatnonzero(has_next_byte[end])
            start = start[active]
            end = end[active]
            node = branch[active] + 1

        start, end, piece = map(np.concatenate, zip(*edges))
        depth = start - self.first[self._word_of_node[start]]
        order = np.argsort(depth, kind="stable")
        self._start = start[order]
        self._end = end[order]
        self._piece = piece[order]
        self._layer_bounds = np.concatenate([[0], np.cumsum(np.bincount(depth))])

    def forward(
        self,
        weights: np.ndarray,
        origins: np.ndarray | slice,
        initial: np.ndarray | float = 0.0,
    ) -> np.ndarray:
        """Return each node's log-sum over paths from ``origins``, seeded with ``initial``."""
        layers = (slice(low, high) for low, high in pairwise(self._layer_bounds))
        return self._sweep(
            origins, initial, self._start, self._end, weights[self._piece], layers
        )

    def backward(
        self,
        weights: np.ndarray,
        sinks: np.ndarray | slice,
        initial: np.ndarray | float = 0.0,
    ) -> np.ndarray:
        """Return each node's log-sum over paths to ``sinks``, seeded with ``initial``."""
        layers = (slice(low, high) for high, low in pairwise(self._layer_bounds[::-1]))
        return self._sweep(
            sinks, initial, self._end, self._start, weights[self._piece], layers
        )

    def uses(
        self,
        weights: np.ndarray,
        alpha: np.ndarray,
        beta: np.ndarray,
        marginals: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Compute expected piece counts from forward and backward scores and word marginals."""
        word_idx = self._word_of_node[self._start]
        edge_scores = alpha[self._start] + weights[self._piece] + beta[self._end]
        edge_counts = np.exp(edge_scores - marginals[word_idx]) * counts[word_idx]
        return np.bincount(self._piece, edge_counts, len(weights))

    def _sweep(
        self, origins, initial, sources, targets, edge_weights, layers
    ) -> np.ndarray:
        scores = np.full(len(self._word_of_node), -np.inf)
        scores[origins] = initial
        for layer in layers:
            np.logaddexp.at(
                scores, targets[layer], scores[sources[layer]] + edge_weights[layer]
            )
        return scores

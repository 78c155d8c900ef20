import math
import struct
import tracemalloc
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from halfstar.llm.lattice import WINDOW_BYTES, Lattice, PieceTrie
from halfstar.llm.likelihood import PRIOR_PIECES, score_documents
from halfstar.llm.vocabularies import read_piece_scores
from halfstar.session import scoped_settings
from tests.helpers import NO_BROADCAST_SETTINGS, assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_stored_rows,
    with_clashing_columns,
)

PIECES = {
    b" ": -2.5,
    b" ka": -1.0,
    b"ka": -2.0,
    b"a": -3.0,
    b"lo": -2.0,
    b"kalo": -4.0,
    b"z": -9.0,
}
SCORE_COLUMNS = [
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
]


def tokenize(text):
    return [b" " + word for word in (text or "").encode().lower().split()] + [b"\n"]


def enumerate_segmentations(word, pieces):
    if not word:
        yield []
    for size in range(1, len(word) + 1):
        if word[:size] in pieces:
            yield from (
                [word[:size], *rest]
                for rest in enumerate_segmentations(word[size:], pieces)
            )


def path_probabilities(word, piece_probs):
    return [
        (path, math.prod(map(piece_probs.get, path)))
        for path in enumerate_segmentations(word, piece_probs)
    ]


def piece_probabilities(trie):
    return dict(zip(trie.pieces, np.exp(trie.log_probabilities)))


def reference_unigram_scores(rows, is_held_out):
    counts = Counter(
        t for id_, text in rows if not is_held_out(id_) for t in tokenize(text)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for id_, text in rows:
        frequencies = [counts[token] for token in tokenize(text)]
        score = math.fsum(
            math.log10((count + 0.1) / smoothed_total) for count in frequencies
        )
        yield id_, is_held_out(id_), len(frequencies), sum(
            map(bool, frequencies)
        ), counts.total(), score


@pytest.mark.parametrize("window", [1, 2, 3, 7, WINDOW_BYTES])
def test_forward_backward_matches_sum_over_all_segmentations(window):
    trie = PieceTrie(PIECES)
    words = [b" kalokalo", b"\n", " kaé".encode(), b" kakaka", b"z"]
    lattice = Lattice(trie, words, window)
    counts = np.array([3, 1, 2, 0, 5])
    paths = [path_probabilities(word, piece_probabilities(trie)) for word in words]
    marginals = [
        sum(probability for _, probability in word_paths) for word_paths in paths
    ]
    assert lattice.log_marginals(trie.log_probabilities) == pytest.approx(
        np.log(marginals)
    )

    piece_counts = Counter()
    for word_paths, marginal, count in zip(paths, marginals, counts):
        for path, probability in word_paths:
            for piece in path:
                piece_counts[piece] += count * probability / marginal
    expected = [piece_counts[piece] for piece in trie.pieces]
    assert lattice.expected_uses(trie.log_probabilities, counts) == pytest.approx(
        expected
    )


def test_smaller_window_reduces_memory_without_changing_score():
    trie = PieceTrie(PIECES)
    scores = []
    peak_bytes = []
    for window in (WINDOW_BYTES, 500):
        tracemalloc.start()
        scores.append(
            Lattice(trie, [b"kalo" * 5000], window).log_marginals(
                trie.log_probabilities
            )
        )
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert (
        scores[1] == pytest.approx(scores[0], rel=1e-12)
        and peak_bytes[1] < peak_bytes[0] / 10
    )


@pytest.mark.parametrize("max_shipped", [0, 20, 10_000])
def test_scores_match_brute_force_for_any_broadcast_limit(spark, max_shipped):
    rows = [(id_, generate_text(12, seed=id_ % 25).title()) for id_ in range(30)]
    prior = piece_probabilities(PieceTrie(PIECES))
    piece_counts = Counter(
        {piece: PRIOR_PIECES * prior_prob for piece, prior_prob in prior.items()}
    )
    for token in (token for id_, text in rows if id_ >= 5 for token in tokenize(text)):
        paths = path_probabilities(token, prior)
        for path, probability in paths:
            for piece in path:
                piece_counts[piece] += probability / sum(
                    path_prob for _, path_prob in paths
                )
    fitted = {
        piece: count / piece_counts.total() for piece, count in piece_counts.items()
    }

    def log10_probability(text, piece_probs):
        marginals = (
            sum(p for _, p in path_probabilities(token, piece_probs))
            for token in tokenize(text)
        )
        return sum(map(math.log10, marginals))

    expected = [
        (*unigram_row, log10_probability(text, fitted), log10_probability(text, prior))
        for unigram_row, (_, text) in zip(
            reference_unigram_scores(rows, lambda id_: id_ < 5), rows
        )
    ]
    with scoped_settings(spark, NO_BROADCAST_SETTINGS):
        held_out = col("doc_id") < 5
        scored_df = score_documents(
            documents(spark, rows), PIECES, held_out, max_shipped=max_shipped
        )
        assert_same_rows(scored_df, expected)


def test_word_log_marginals_sum_to_document_log_marginal():
    trie = PieceTrie(read_piece_scores())
    text = "the quick brown foxes jumped"
    word_log_marginals = Lattice(trie, tokenize(text)).log_marginals(
        trie.log_probabilities
    )
    piece_probs = piece_probabilities(trie)
    doc_bytes = b"".join(tokenize(text))

    @cache
    def marginal(end):
        return (
            sum(
                marginal(start) * piece_probs.get(doc_bytes[start:end], 0)
                for start in range(end)
            )
            if end
            else 1
        )

    assert word_log_marginals.sum() == pytest.approx(math.log(marginal(len(doc_bytes))))


def test_reads_unigram_model_scores_unchanged(tmp_path):
    def serialize_piece(piece, score, piece_type):
        """Serialize one piece as a protobuf entry of a SentencePiece model."""
        encoded = piece.encode()
        fields = struct.pack(
            f"<BB{len(encoded)}sBfBB",
            0x0A,
            len(encoded),
            encoded,
            0x15,
            score,
            0x18,
            piece_type,
        )
        return bytes([0x0A, len(fields)]) + fields

    normal_type, unknown_type = 1, 2
    pieces = [
        ("<unk>", 0, unknown_type),
        ("▁a", -1.5, normal_type),
        ("b", -0.25, normal_type),
    ]
    (tmp_path / "unigram.model").write_bytes(
        b"".join(serialize_piece(*piece) for piece in pieces)
    )
    assert read_piece_scores(str(tmp_path / "unigram.model")) == {
        b" a": -1.5,
        b"b": -0.25,
    }


def test_handles_edge_cases(spark):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    scored_df = score_documents(docs_df, PIECES, col("doc_id") == 9)
    assert_same_rows(
        scored_df.select(SCORE_COLUMNS),
        reference_unigram_scores(EDGE_CASE_ROWS, lambda id_: id_ == 9),
        1e-5,
    )
    assert all(-math.inf < row["score"] < 0 for row in scored_df.collect())


def test_handles_empty_input_and_empty_training_set(spark):
    assert score_documents(documents(spark, []), PIECES, lit(False)).collect() == []
    (row,) = score_documents(
        documents(spark, [(1, "kalo")]), PIECES, lit(True)
    ).collect()
    assert (row["train_tokens"], row["base_score"]) == (0, 0)
    assert row["score"] == pytest.approx(row["vocabulary_score"])

"""Score documents by their marginal probability under a unigram subword model (Kudo, 2018).

Pieces never span whitespace, so a document's lattice is the concatenation of its word lattices and
its probability is the product of the word probabilities. The forward algorithm therefore runs once
per distinct word in the corpus, and the log-probabilities are summed per document.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from halfstar.llm.batches import as_list, make_text_udf, chunk_texts, sanitize_text
from halfstar.llm.lattice import WINDOW_BYTES, Lattice, PieceTrie
from halfstar.operators.joins import lookup
from halfstar.sources.workspace import Scratch, materialize

# End-of-document token. It is whitespace, so it cannot collide with a word.
END = "\n"
WORD_SMOOTHING = 0.1
# Weight of the vocabulary's original scores as a prior, in pseudo-counts of training pieces.
PRIOR_PIECES = 1000.0
MAX_BROADCAST_TOKENS = 400_000
MAX_BROADCAST_TOKEN_BYTES = 64
COUNTING_CHUNK_BYTES = 8 << 20

SCORE_COLUMNS = ("base_score", "score", "vocabulary_score")
SUM_COLUMNS = ("n_known", *SCORE_COLUMNS)


@dataclass(frozen=True)
class _TokenStats:
    """Total and distinct training token counts, and the minimum frequency to broadcast a token."""

    tokens: int
    distinct: int
    shipped_from: int


def score_documents(
    docs: DataFrame,
    piece_scores: Mapping[bytes, float],
    held_out: Column,
    em_steps: int = 1,
    max_shipped: int = MAX_BROADCAST_TOKENS,
) -> DataFrame:
    """Score the ``text`` of every row, training on the rows that are not ``held_out``.

    Text is split on ASCII whitespace, A-Z is lowercased, and one end token is appended.
    Each output row has ``doc_id``, ``held_out``, three log10 probabilities and three counts:

    - ``vocabulary_score``: the marginal over all segmentations, weighted by ``piece_scores``.
    - ``score``: the same marginal after fitting those weights to the training text with
      ``em_steps`` steps of expectation maximization (EM). The set of pieces stays fixed.
    - ``base_score``: a baseline computed from smoothed training counts of whole tokens.
    - ``n_tokens``, ``n_known`` (tokens seen in training) and the corpus-wide ``train_tokens``.

    Null text is treated as empty and has only the end token. A null ``held_out`` is treated as
    false. Duplicate rows are each counted and scored, ids may be null, other columns are ignored,
    and empty input produces empty output. At most ``max_shipped`` frequent tokens are broadcast to
    every task and the rest are joined; this affects only performance, never the result.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"),
        coalesce(held_out, lit(False)).alias("held_out"),
        sanitize_text().alias("text"),
    )
    trie = PieceTrie(piece_scores)
    with Scratch(docs.sparkSession) as scratch:
        counts = scratch.keep(_count_tokens(texts))
        stats = _compute_token_stats(counts, max_shipped)
        weights = trie.log_probabilities
        for _ in range(em_steps):
            weights = _run_em_step(counts, trie, weights)
        tokens = materialize(_score_tokens(counts, stats, trie, weights))

    is_short = octet_length("token") <= MAX_BROADCAST_TOKEN_BYTES
    is_broadcast = (col("n_all") >= stats.shipped_from) & is_short
    frequent, rare = (
        tokens.filter(cond).drop("n_all") for cond in (is_broadcast, ~is_broadcast)
    )
    return _sum_by_document(texts, frequent.toArrow(), rare).select(
        "doc_id",
        "held_out",
        "n_tokens",
        col("n_known").cast("bigint"),
        lit(stats.tokens).cast("bigint").alias("train_tokens"),
        *SCORE_COLUMNS,
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the tokens of all texts, in no particular order, and each token's row index."""
    pieces = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(pieces.flatten(), "")
    end_tokens = pa.repeat(pa.scalar(END, texts.type), len(texts))
    rows = np.append(
        pc.list_parent_indices(pieces).filter(is_word), np.arange(len(texts))
    )
    return pa.concat_arrays([pieces.flatten().filter(is_word), end_tokens]), rows


def _build_lattice(trie: PieceTrie, tokens: list[str]) -> Lattice:
    return Lattice(
        trie, [(token if token == END else " " + token).encode() for token in tokens]
    )


def _count_tokens(texts: DataFrame) -> DataFrame:
    """Count each distinct ``token`` in the training rows (``n_train``) and overall (``n_all``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["text"], COUNTING_CHUNK_BYTES):
                tokens, rows = _tokenize(batch["text"][chunk])
                encoded = tokens.dictionary_encode()
                codes = encoded.indices.to_numpy()
                is_train = ~batch["held_out"][chunk].to_numpy(zero_copy_only=False)[
                    rows
                ]
                yield pa.record_batch(
                    {
                        "token": encoded.dictionary,
                        "n_train": np.bincount(
                            codes[is_train], minlength=len(encoded.dictionary)
                        ),
                        "n_all": np.bincount(codes),
                    }
                )

    partial = texts.mapInArrow(
        count_partition, "token STRING, n_train BIGINT, n_all BIGINT"
    )
    return partial.groupBy("token").agg(
        *(F.sum(n).alias(n) for n in ("n_train", "n_all"))
    )


def _compute_token_stats(counts: DataFrame, max_shipped: int) -> _TokenStats:
    log2_buckets = (
        counts.groupBy(floor(log2("n_all")).alias("octave"))
        .agg(count("*"), F.sum("n_train"), count_if(col("n_train") > 0))
        .collect()
    )
    n_seen = tokens = distinct = broadcast_threshold = 0
    for bucket, n_types, n_train, n_train_types in sorted(log2_buckets, reverse=True):
        n_seen = n_seen + n_types
        tokens = tokens + n_train
        distinct = distinct + n_train_types
        if n_seen > max_shipped:
            broadcast_threshold = max(broadcast_threshold, 2 ** (bucket + 1))
    return _TokenStats(tokens, distinct, broadcast_threshold)


def _run_em_step(counts: DataFrame, trie: PieceTrie, weights: np.ndarray) -> np.ndarray:
    """Run one EM step over all training tokens and return the updated piece log-probabilities."""

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expected = np.zeros(len(weights))
        for batch in batches:
            for chunk in chunk_texts(batch["token"], WINDOW_BYTES):
                lattice = _build_lattice(trie, as_list(batch["token"][chunk]))
                expected += lattice.expected_uses(
                    weights, batch["n_train"][chunk].to_numpy()
                )
        yield pa.record_batch(
            {"piece": np.flatnonzero(expected), "uses": expected[expected > 0]}
        )

    partial = counts.filter(col("n_train") > 0).mapInArrow(
        run_e_step, "piece BIGINT, uses DOUBLE"
    )
    piece_counts = PRIOR_PIECES * np.exp(trie.log_probabilities)
    for piece, expected_count in partial.groupBy("piece").sum("uses").collect():
        piece_counts[piece] += expected_count
    return np.log(piece_counts / piece_counts.sum())


def _score_tokens(
    counts: DataFrame, stats: _TokenStats, trie: PieceTrie, weights: np.ndarray
) -> DataFrame:
    """Compute the contribution of each ``token`` to a document's ``SUM_COLUMNS``."""

    def compute_marginals(tokens: list[str]) -> Iterator[tuple[float, float]]:
        lattice = _build_lattice(trie, tokens)
        log_marginals = [
            lattice.log_marginals(w) for w in (weights, trie.log_probabilities)
        ]
        return zip(*(np.array(log_marginals) / np.log(10)).tolist())

    scores_type = "STRUCT<score DOUBLE, vocabulary_score DOUBLE>"
    scores = make_text_udf(compute_marginals, scores_type, WINDOW_BYTES)("token")
    smoothed_total = stats.tokens + WORD_SMOOTHING * (stats.distinct + 1)
    return counts.withColumn("both", scores).select(
        "token",
        "n_all",
        (col("n_train") > 0).cast("double").alias("n_known"),
        log10((col("n_train") + WORD_SMOOTHING) / smoothed_total).alias("base_score"),
        "both.*",
    )


def _sum_by_document(
    texts: DataFrame, frequent: pa.Table, rare: DataFrame
) -> DataFrame:
    """Sum token scores per row, with a map-side lookup for frequent tokens and a join for the rest."""

    def sum_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rare tokens map to index -1, so append a zero as their placeholder until the join.
        scores = {name: np.append(frequent[name], 0.0) for name in SUM_COLUMNS}
        for batch in batches:
            for chunk in chunk_texts(batch["text"], COUNTING_CHUNK_BYTES):
                tokens, rows = _tokenize(batch["text"][chunk])
                lookup_idx = (
                    pc.index_in(tokens, frequent["token"]).fill_null(-1).to_numpy()
                )
                rare_idx = np.flatnonzero(lookup_idx < 0)
                rare_idx = rare_idx[np.argsort(rows[rare_idx], kind="stable")]
                offsets = np.searchsorted(
                    rows[rare_idx], np.arange(chunk.stop - chunk.start + 1)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "held_out": batch["held_out"][chunk],
                        "n_tokens": np.bincount(rows),
                        "rare": pa.ListArray.from_arrays(
                            offsets, tokens.take(rare_idx)
                        ),
                        **{
                            name: np.bincount(rows, scores[name][lookup_idx])
                            for name in SUM_COLUMNS
                        },
                    }
                )

    schema = "doc_id BIGINT, held_out BOOLEAN, n_tokens BIGINT, rare ARRAY<STRING>"
    summed = texts.mapInArrow(
        sum_frequent, schema + "".join(f", {n} DOUBLE" for n in SUM_COLUMNS)
    )
    partial_sums = materialize(summed.withColumn("row", monotonically_increasing_id()))
    rare_tokens = partial_sums.select("row", explode("rare").alias("token"))
    rare_scores = lookup(
        rare_tokens, rare, "token", how="inner", salt_by=rare_tokens
    ).drop("token")
    return (
        partial_sums.drop("rare")
        .unionByName(rare_scores, allowMissingColumns=True)
        .groupBy("row")
        .agg(
            *(F.max(name).alias(name) for name in ("doc_id", "held_out", "n_tokens")),
            *(F.sum(name).alias(name) for name in SUM_COLUMNS),
        )
    )

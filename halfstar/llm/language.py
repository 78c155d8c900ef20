"""Language identification with a string kernel (Ionescu, Popescu and Cahill, 2016).

The blended-spectrum presence kernel counts the character n-grams of up to ``MAX_NGRAM_LENGTH``
characters that two texts share, normalized so that self-similarity is 1. The Nyström method
(Williams and Seeger, 2001) represents each text by its kernel values against a few landmark texts.
A one-vs-rest ridge regression is then fitted on these features for each language.

Presence features alone cannot distinguish a book from a page it quotes, and a long text contains
nearly every n-gram. The kernel of a long text is therefore the mean over its distinct passages,
weighted by their n-gram counts.
"""

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, shiftrightunsigned, xxhash64
from xxhash import xxh3_64_intdigest

from halfstar.functions.columns import ColumnOrName
from halfstar.llm.batches import make_text_udf, sanitize_text
from halfstar.operators.joins import lookup
from halfstar.sources.workspace import Scratch

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
# N-grams are hashed to this many bits.
NGRAM_HASH_BITS = 16
# Fibonacci hashing constant: the odd 32-bit integer nearest to 2^32 divided by the golden ratio.
NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B9)

MAX_TRAINING_TEXTS = 6000
N_LANDMARKS = 384
RIDGE = 0.03
# An even mix of two known languages scores above this threshold, but very short texts may not.
MIN_SCORE = 0.4

# At this length, a passage fills at most one eighth of the n-gram hash buckets.
PASSAGE_CHARACTERS = 2048
PASSAGES_PER_PRODUCT = 16


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier: its ``languages`` and a ``weights`` matrix with one row per n-gram hash.

    A batch's scores are ``presence @ landmarks.T @ coefficients``. The product of the last two
    factors is precomputed as ``weights``, so scoring cost is independent of the number of landmarks.
    """

    languages: list[str]
    weights: np.ndarray

    def predict(self, text: ColumnOrName = "text") -> Column:
        """Return a struct of ``lang_pred`` and its regression ``score``, clipped to [0, 1].

        Returns ``und`` with score 0 if the text is null or has no letters, or if the model is
        empty. Ties are broken by language sort order.
        """
        classify = partial(_classify, self.languages, self.weights)
        return make_text_udf(classify, "STRUCT<lang_pred STRING, score DOUBLE>")(text)


def fit_language_model(
    docs: DataFrame,
    max_texts: int = MAX_TRAINING_TEXTS,
    n_landmarks: int = N_LANDMARKS,
    ridge: float = RIDGE,
) -> LanguageModel:
    """Fit a model on the full ``text`` and ``lang`` label of at most ``max_texts`` distinct rows.

    Rows are sampled by hash and roughly balanced across languages, as far as the data allows. Rows
    with a null ``lang`` or no letters are ignored, and duplicates count once. The number of
    languages cannot exceed ``n_landmarks``, which bounds the size of the model sent to each task.
    """
    labelled = docs.filter(isnotnull("lang") & _has_letter())
    texts = labelled.select(col("lang").cast("string"), sanitize_text().alias("text"))
    with Scratch(docs.sparkSession) as scratch:
        sampled_df = _sample_balanced_by_language(texts, max_texts, scratch)
        ngram_bits = make_text_udf(_select_landmark_passages, "BINARY")("text").alias(
            "grams"
        )
        is_landmark = col("turn") <= _rank_cutoff(sampled_df, n_landmarks)
        landmark_rows = sorted(
            sampled_df.filter(is_landmark).select("turn", ngram_bits).collect()
        )
        if not landmark_rows:
            return LanguageModel([], np.zeros((1 << NGRAM_HASH_BITS, 0), np.float32))
        landmarks = _to_bit_matrix([row["grams"] for row in landmark_rows])
        kernel_udf = make_text_udf(
            partial(_landmark_kernels, landmarks), "ARRAY<DOUBLE>"
        )
        sample = sampled_df.select(
            "turn", "lang", kernel_udf("text").alias("kernel")
        ).toArrow()

    sample = sample.sort_by([("turn", "ascending"), ("lang", "ascending")])
    languages, label_indices = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    if len(languages) > n_landmarks:
        raise ValueError(
            f"{len(languages)} languages need more than {n_landmarks} landmarks"
        )
    kernels = np.stack(sample["kernel"].to_numpy())
    targets = np.eye(len(languages))[label_indices]
    coefficients = _fit_nystrom_ridge(
        kernels, kernel(landmarks, landmarks), targets, ridge
    )
    return LanguageModel(
        languages.tolist(), _compute_ngram_weights(landmarks, coefficients)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id`` with the ``lang_pred`` and ``score`` for its full ``text``.

    Rows are scored independently without a shuffle, so duplicate rows and null ids are preserved.
    Other columns are ignored, and empty input returns an empty result.
    """
    return docs.select("doc_id", model.predict().alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return, unchanged, the rows whose ``text`` scores above ``min_score`` for a known language.

    An empty model cannot score anything, so it only drops texts that have no letters.
    """
    return docs.filter(
        model.predict()["score"] > min_score if model.languages else _has_letter()
    )


def iter_passage_features(texts: Sequence[str]) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (text index, hashed n-gram presence vector) for each distinct passage of each text.

    Text is lowercased, and each run of non-letters is collapsed to one space. A text's passages are
    roughly equal in length and together cover all its n-grams. Texts with no letters are skipped.
    """
    is_letter = np.strings.isalpha(
        np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    )
    for text_index, text in enumerate(texts):
        code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
        letter_mask = is_letter.take(code_points)
        if not letter_mask.any():
            continue
        follows_letter = np.append(True, letter_mask[:-1])
        code_points = np.where(letter_mask, code_points, ord(" "))[
            letter_mask | follows_letter
        ]
        length = math.ceil(
            len(code_points) / math.ceil(len(code_points) / PASSAGE_CHARACTERS)
        )
        seen = set()
        for start in range(0, len(code_points), length):
            presence = _ngram_presence(
                code_points[start : start + length + MAX_NGRAM_LENGTH - 1]
            )
            if (digest := xxh3_64_intdigest(np.packbits(presence))) not in seen:
                seen.add(digest)
                yield text_index, presence


def kernel(rows: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Compute the kernel matrix between texts and landmarks, given as rows of packed presence bits."""
    shared_counts = np.array(
        [np.bitwise_count(landmarks & row).sum(axis=1) for row in rows]
    )
    ngram_counts = (
        np.maximum(np.bitwise_count(bits).sum(axis=1), 1) for bits in (rows, landmarks)
    )
    return shared_counts / np.sqrt(np.outer(*ngram_counts))


def _classify(
    languages: list[str], weights: np.ndarray, texts: list[str]
) -> Iterator[tuple[str, float]]:
    def score_passages(presence: np.ndarray, ngram_counts: np.ndarray) -> np.ndarray:
        return presence.astype(np.float32) @ weights / np.sqrt(ngram_counts)

    for scores, total_ngrams in zip(
        *_mean_over_passages(texts, score_passages, len(languages))
    ):
        if total_ngrams and languages:
            yield languages[scores.argmax()], min(max(float(scores.max()), 0.0), 1.0)
        else:
            yield UNDETERMINED, 0.0


def _landmark_kernels(landmarks: np.ndarray, texts: list[str]) -> np.ndarray:
    def compute_kernels(presence: np.ndarray, _: np.ndarray) -> np.ndarray:
        return kernel(np.packbits(presence, axis=1).view(np.uint64), landmarks)

    return _mean_over_passages(texts, compute_kernels, len(landmarks))[0]


def _mean_over_passages(
    texts: list[str],
    score_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    n_outputs: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's weighted mean of ``score_fn`` over its passages, and its total weight."""
    sums = np.zeros((len(texts), n_outputs))
    total_ngrams = np.zeros((len(texts), 1))
    for batch in batched(iter_passage_features(texts), PASSAGES_PER_PRODUCT):
        text_indices, presence = map(np.array, zip(*batch))
        ngram_counts = np.array([[np.count_nonzero(passage)] for passage in presence])
        np.add.at(sums, text_indices, ngram_counts * score_fn(presence, ngram_counts))
        np.add.at(total_ngrams, text_indices, ngram_counts)
    return sums / np.maximum(total_ngrams, 1), total_ngrams.ravel()


def _has_letter() -> Column:
    return sanitize_text().rlike(r"\p{L}")


def _ngram_presence(code_points: np.ndarray) -> np.ndarray:
    presence = np.zeros(1 << NGRAM_HASH_BITS, bool)
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + code_points[offset:]) * NGRAM_HASH_MULTIPLIER
        presence.put(hashes >> 32 - NGRAM_HASH_BITS, True)
    return presence


def _select_landmark_passages(texts: list[str]) -> list[bytes]:
    """Return each text's passage with the most n-grams as packed bits, for use as a landmark."""
    best_passages = [(0, bytes((1 << NGRAM_HASH_BITS) // 8))] * len(texts)
    for i, presence in iter_passage_features(texts):
        best_passages[i] = max(
            best_passages[i], (np.count_nonzero(presence), bytes(np.packbits(presence)))
        )
    return [bits for _, bits in best_passages]


def _to_bit_matrix(packed: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(packed), np.uint64).reshape(len(packed), -1)


def _sample_balanced_by_language(
    texts: DataFrame, sample_size: int, scratch: Scratch
) -> DataFrame:
    """Return the distinct rows with the lowest ``turn``, the expected hash rank within a language."""
    hashed_df = texts.withColumn(
        "draw", shiftrightunsigned(xxhash64("lang", "text"), 11) / 2**53
    )
    distinct_hashes = scratch.keep(hashed_df.select("lang", "draw").distinct())
    lang_counts = scratch.keep(distinct_hashes.groupBy("lang").count())

    def with_rank(df: DataFrame) -> DataFrame:
        return lookup(df, lang_counts, "lang", salt_by=distinct_hashes).withColumn(
            "turn", expr("draw * count")
        )

    sampled_df = with_rank(hashed_df).filter(
        col("turn") <= _rank_cutoff(with_rank(distinct_hashes), sample_size)
    )
    return scratch.keep(sampled_df.select("turn", "lang", "text").distinct())


def _rank_cutoff(df: DataFrame, n_rows: int) -> float:
    lowest_ranks = df.select("turn").orderBy("turn").limit(n_rows).collect()
    return max((row["turn"] for row in lowest_ranks), default=0.0)


def _fit_nystrom_ridge(
    kernels: np.ndarray, landmark_kernel: np.ndarray, targets: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit kernel ridge regression restricted to the landmarks' span and return their coefficients."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel)
    above_tolerance = eigenvalues > eigenvalues[-1] * 1e-10
    whitening = eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    features = kernels @ whitening
    regularized_gram = features.T @ features + ridge * np.eye(features.shape[1])
    return whitening @ np.linalg.solve(regularized_gram, features.T @ targets)


def _compute_ngram_weights(
    landmarks: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    """Compute ``landmarks.T @ coefficients``, quantized so that float32 sums are exact.

    This makes a text's score independent of the batch it is scored in.
    """
    weights = np.zeros((1 << NGRAM_HASH_BITS, coefficients.shape[1]))
    for landmark, landmark_coefficients in zip(landmarks, coefficients):
        ngram_indices = np.flatnonzero(np.unpackbits(landmark.view(np.uint8)))
        weights[ngram_indices] += landmark_coefficients / np.sqrt(
            max(len(ngram_indices), 1)
        )
    quantization_step = float(
        np.spacing(np.float32(2 * np.abs(weights).sum(axis=0).max()))
    )
    return (np.round(weights / quantization_step) * quantization_step).astype(
        np.float32
    )

"""Load public tokenizer files. They are read on the driver and serialized with the job's tasks."""

import base64
import os
import re
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_PAIR_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern used by the 50k BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# SPLIT_PATTERN matches a whitespace run as one piece, minus its last character if text follows. The
# regex engine overflows its stack on a million-character run, so very long runs are split out first.
_WHITESPACE = r"[^\S\x1c-\x1f]"
LONG_WHITESPACE_THRESHOLD = 100_000
_LONG_WHITESPACE_RUN = re.compile(
    rf"(?<!{_WHITESPACE})({_WHITESPACE}{{{LONG_WHITESPACE_THRESHOLD},}})(?={_WHITESPACE}|\Z)"
)
# SentencePiece's marker for the space before a word.
WORD_BOUNDARY_MARKER = "▁"


class BytePairTokenizer:
    """A byte-level BPE tokenizer whose ``end_token`` is the first ID after the highest rank.

    No special tokens are registered, so input text can never encode to the end-of-document token.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.end_token = max(ranks.values()) + 1
        self._of_text = self._encoding(SPLIT_PATTERN)

    def encode(self, text: str) -> list[int]:
        """Return a document's token IDs, followed by the end token."""
        parts = (
            _LONG_WHITESPACE_RUN.split(text)
            if len(text) >= LONG_WHITESPACE_THRESHOLD
            else [text]
        )
        tokens = []
        for segment, *whitespace in batched(parts, 2):
            tokens += self._of_text.encode_ordinary(segment)
            tokens += (
                self._of_blanks.encode_ordinary(*whitespace)
                if whitespace
                else [self.end_token]
            )
        return tokens

    @cached_property
    def _of_blanks(self) -> tiktoken.Encoding:
        return self._encoding(r"\s+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )


def read_byte_pair_tokenizer(path: str | None = None) -> BytePairTokenizer:
    """Read a tiktoken rank file, defaulting to ``BYTE_PAIR_FILE`` in ``$TOKENIZER_DIR``."""
    lines = map(
        bytes.split, _resolve_path(path, BYTE_PAIR_FILE).read_bytes().splitlines()
    )
    return BytePairTokenizer(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


def read_piece_scores(path: str | None = None) -> dict[bytes, float]:
    """Read a SentencePiece model and map each piece to its unigram score (natural log).

    Unigram model scores are used unchanged. BPE models store integer merge ranks instead, which
    track frequency and are converted to scores using Zipf's law. The default file is
    ``SENTENCEPIECE_MODEL_FILE`` in ``$TOKENIZER_DIR``.
    """
    model = sentencepiece.SentencePieceProcessor(
        model_file=str(_resolve_path(path, SENTENCEPIECE_MODEL_FILE))
    )
    special_token_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        id_
        for id_ in range(len(model))
        if not any(check(id_) for check in special_token_checks)
    ]
    scores = np.array(model.get_score(ids))
    if np.array_equal(scores, scores.round()):
        scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
    pieces = (
        piece.replace(WORD_BOUNDARY_MARKER, " ").encode()
        for piece in model.id_to_piece(ids)
    )
    return dict(zip(pieces, scores.tolist()))


def _resolve_path(path: str | None, default_name: str) -> Path:
    if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"Give a tokenizer file, or set {TOKENIZER_DIR_ENV_VAR} to find {default_name}"
        )
    return Path(path) if path else Path(os.environ[TOKENIZER_DIR_ENV_VAR], default_name)

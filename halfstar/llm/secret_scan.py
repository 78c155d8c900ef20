"""Detect credentials in text by matching all rules in a single DFA pass.

A backward scan over the bytes marks every offset where a match of each rule starts. A forward scan
then runs from only those few offsets to find the longest match.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from halfstar.llm.automaton import compile_patterns
from halfstar.llm.batches import make_text_udf
from halfstar.llm.patterns import SEPARATOR

SPANS_TYPE = "ARRAY<STRUCT<kind STRING, start BIGINT, end BIGINT>>"


@dataclass(frozen=True)
class Rule:
    """A detection rule: ``pattern`` must follow ``lead_in`` and match ``min_length`` or more chars.

    Both patterns match UTF-8 bytes. The ``lead_in`` prefix is greedy and is excluded from the span
    unless ``spans_lead_in`` is set; it never counts toward the length. Prefer ``min_length`` to a
    counted quantifier, which multiplies the number of DFA states.
    """

    kind: str
    pattern: str
    min_length: int = 1
    lead_in: str = ""
    spans_lead_in: bool = False


# Generic patterns: an assignment to a sensitive name, a cloud access key id, and a long hex string.
BASE_RULES = (
    Rule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        min_length=6,
        lead_in=r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Documented formats for tokens, keys, and credentials in headers and URLs.
FORMAT_RULES = (
    Rule("github", r"(gh[oprsu]|github_pat)_\w+", min_length=40),
    Rule("gitlab", r"glpat-[\w-]+", min_length=26),
    Rule("google", r"AIza[\w-]+", min_length=39),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", min_length=20),
    Rule("stripe", r"[rs]k_(live|test)_[A-Za-z0-9]+", min_length=24),
    Rule("jwt", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", min_length=30),
    Rule("bearer", r"[\w.~+/-]+=*", min_length=20, lead_in=r"Bearer +"),
    Rule("url_login", r"[\w.%-]+:[^\s/@]+@", lead_in=r"://"),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each row's ``doc_id`` and the ``secrets`` in its ``text`` as (kind, start, end) spans.

    Each rule yields its leftmost-longest, non-overlapping matches, excluding any that are too
    short. Spans use code point offsets, are end-exclusive, and are sorted by start and then by
    rule. Null or empty text has no spans. Rows are scanned independently without a shuffle, so
    duplicate rows and null ids are preserved. Other columns are ignored, and empty input returns
    an empty result.
    """
    scan_udf = make_text_udf(Scanner(rules).scan, SPANS_TYPE)
    return docs.select("doc_id", scan_udf("text").alias("secrets"))


class Scanner:
    """Rules compiled into two DFAs: one to find match starts and one to find match ends."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = tuple(rules)
        full_patterns = [f"(?:{rule.lead_in})(?:{rule.pattern})" for rule in rules]
        self._starts = compile_patterns(full_patterns, anywhere=True, backwards=True)
        if self._starts.accepts[0].any():
            raise ValueError("A rule must not match the empty text")
        forward_dfa = compile_patterns(
            [*full_patterns, *(rule.lead_in for rule in rules)]
        )
        self._transitions = forward_dfa.transitions
        self._is_dead = forward_dfa.dead_ends()
        self._ends_match, self._ends_lead_in = np.hsplit(forward_dfa.accepts, 2)

    def scan(self, texts: list[str]) -> list[list[tuple[str, int, int]]]:
        """Return the (kind, start, end) spans of the secrets in each text."""
        data = SEPARATOR.join(map(str.encode, texts)) + SEPARATOR
        byte_values = np.frombuffer(data, np.uint8)
        states = self._starts.run(byte_values[::-1])[::-1]
        match_starts = np.flatnonzero(self._starts.accepts.any(axis=1)[states])
        matches = sorted(
            (
                start if self._rules[rule_idx].spans_lead_in else secret_start,
                rule_idx,
                secret_start,
                end,
            )
            for rule_idx, is_start in enumerate(
                self._starts.accepts[states[match_starts]].T
            )
            for start, secret_start, end in self._matches(
                data, rule_idx, match_starts[is_start]
            )
        )

        continuation_bytes = np.flatnonzero(byte_values >> 6 == 0b10)
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        spans = [[] for _ in texts]
        for start, rule_idx, secret_start, end in matches:
            byte_offsets = (start, secret_start, end)
            start, secret_start, end = byte_offsets - continuation_bytes.searchsorted(
                byte_offsets
            )
            row = text_starts.searchsorted(start, side="right") - 1
            rule = self._rules[rule_idx]
            if end - secret_start >= rule.min_length:
                spans[row].append(
                    (rule.kind, start - text_starts[row], end - text_starts[row])
                )
        return spans

    def _matches(
        self, data: bytes, rule_idx: int, starts: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Yield the (match start, secret start, end) byte offsets of each match of one rule."""
        end = 0
        while (next_idx := starts.searchsorted(end)) < len(starts):
            match_start = position = lead_in_end = int(starts[next_idx])
            state = 0
            while not self._is_dead[state]:
                if self._ends_match[state, rule_idx]:
                    secret_start, end = lead_in_end, position
                if self._ends_lead_in[state, rule_idx]:
                    lead_in_end = position
                state = self._transitions[state, data[position]]
                position += 1
            yield match_start, secret_start, end

"""Licence notice detection using a positional inverted index and only built-in Spark functions.

Each template is indexed by its words with the highest inverse document frequency (IDF) in the
corpus: two more than a match may omit, plus an anchor, the rarest word of its first key phrase.
Only those words are looked up for each document. Each matching posting votes for a template start
position, and an anchor's position is verified if a second vote is nearby. This filter has no false
negatives, so the frequencies affect only how many candidates are verified, never the result.
"""

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_remove,
    col,
    exists,
    explode,
    flatten,
    forall,
    get,
    lit,
    lower,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from halfstar.llm.batches import sanitize_text
from halfstar.llm.expressions import nested_literal, let
from halfstar.llm.licence_templates import TEMPLATES, Template

# Words are split on non-alphanumeric ASCII characters. These are listed individually because Java
# regex matches listed characters with one table lookup but tests ranges sequentially.
_SEPARATORS = "".join(
    f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
SEPARATOR_PATTERN = f"[{_SEPARATORS}]+"
MIN_SHARE = 0.7
# Maximum number of words by which insertions and deletions may shift the rest of a notice.
MAX_DRIFT = 4
MIN_VOTES = 2

POSTINGS_TYPE = (
    "MAP<STRING, ARRAY<STRUCT<template INT, offset INT, is_anchor BOOLEAN>>>"
)
PARSED_TEMPLATES_TYPE = (
    "ARRAY<STRUCT<label STRING, words ARRAY<STRING>, first_phrase ARRAY<INT>, "
    "later_phrases ARRAY<ARRAY<INT>>, n_needed INT, shifts ARRAY<INT>>>"
)


class _ParsedTemplate(NamedTuple):
    """A tokenized template with its key phrase offsets, required word count and allowed shifts."""

    label: str
    words: list[str]
    first_phrase: list[int]
    later_phrases: list[list[int]]
    n_needed: int
    shifts: list[int]


def find_licences(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_match_ratio: float = MIN_SHARE,
    max_drift: int = MAX_DRIFT,
) -> DataFrame:
    """Find licence notices in each row's ``text``; return ``doc_id``, ``n_words`` and ``notices``.

    A notice is anchored at an exact match of a template's first key phrase. Its other key phrases,
    each contiguous, and at least ``min_match_ratio`` of all its words must occur within
    ``max_drift`` words of their expected offsets. A template without a key phrase allows no drift.

    Each notice has the template's zero-based word position as ``start`` (negative if the text
    begins mid-notice), its index as ``template``, its ``label``, and the match ratio as ``score``.
    Notices are sorted by start and template, and may overlap.

    Null or empty text has no words or notices. Texts are never shuffled, so duplicate rows and
    null ids are preserved. Other columns are ignored, and empty input produces empty output.
    """
    if max_drift < 0:
        raise ValueError("The drift cannot be negative")
    parsed = [
        _parse_template(template, min_match_ratio, max_drift) for template in templates
    ]
    tokenized = docs.select("doc_id", _tokenize(sanitize_text()).alias("words"))
    postings = _index_rare_words(parsed, _document_frequencies(tokenized, parsed))
    candidates = _find_candidate_matches(col("words"), postings, max_drift)
    return tokenized.select(
        "doc_id",
        size("words").cast("bigint").alias("n_words"),
        _verify_candidates(candidates, col("words"), parsed).alias("notices"),
    )


def _tokenize(text: Column) -> Column:
    # Replace the Kelvin sign first: it is the only non-ASCII character that lowercases to ASCII.
    sanitized = replace(text, lit("\N{KELVIN SIGN}"), lit("\N{REPLACEMENT CHARACTER}"))
    return array_remove(split(lower(sanitized), SEPARATOR_PATTERN), "")


def _parse_template(
    template: Template, min_match_ratio: float, max_drift: int
) -> _ParsedTemplate:
    words, phrases = [], []
    for part_idx, part in enumerate(re.split(r"[\[\]]", template.wording.lower())):
        part_words = list(filter(None, re.split(SEPARATOR_PATTERN, part)))
        if part_idx % 2 and part_words:
            phrases.append(list(range(len(words), len(words) + len(part_words))))
        words += part_words
    if len(words) < MIN_VOTES and not phrases:
        raise ValueError(
            f"A template needs a key phrase or more words: {template.wording!r}"
        )
    n_mandatory = max(sum(map(len, phrases)), min(MIN_VOTES, len(words)))
    n_needed = max(n_mandatory, math.ceil(round(min_match_ratio * len(words), 9)))
    first_phrase, *later_phrases = phrases or [[]]
    shifts = list(range(-max_drift, max_drift + 1)) if first_phrase else [0]
    return _ParsedTemplate(
        template.label, words, first_phrase, later_phrases, n_needed, shifts
    )


def _document_frequencies(
    tokenized: DataFrame, templates: Sequence[_ParsedTemplate]
) -> dict[str, int]:
    """Count the documents that contain each template word."""
    vocabulary = sorted({word for template in templates for word in template.words})
    doc_words = explode(
        array_intersect("words", nested_literal(vocabulary, "ARRAY<STRING>"))
    )
    return dict(
        tokenized.select(doc_words.alias("word")).groupBy("word").count().collect()
    )


def _index_rare_words(
    templates: Sequence[_ParsedTemplate], frequencies: Mapping[str, int]
) -> dict[str, list[dict]]:
    postings = defaultdict(list)
    for idx, template in enumerate(templates):
        counts = [frequencies.get(word, 0) for word in template.words]
        by_idf = sorted(range(len(counts)), key=counts.__getitem__)
        rare = by_idf[: len(counts) - template.n_needed + MIN_VOTES]
        anchors = [offset for offset in by_idf if offset in template.first_phrase][
            :1
        ] or rare
        for offset in sorted({*rare, *anchors}):
            posting = {
                "template": idx,
                "offset": offset,
                "is_anchor": offset in anchors,
            }
            postings[template.words[offset]].append(posting)
        if len(template.words) == 1:
            # A single-word template needs an extra posting to supply the second vote.
            postings[template.words[0]].append(
                {"template": idx, "offset": 0, "is_anchor": False}
            )
    return postings


def _find_candidate_matches(
    words: Column, postings: Mapping[str, list[dict]], max_drift: int
) -> Column:
    """Return each ``template`` and ``start`` that has an anchor vote and a second vote nearby."""
    index = nested_literal(postings, POSTINGS_TYPE)

    def get_votes(position: Column) -> Column:
        return transform(
            index[get(words, position)],
            lambda posting: struct(
                posting["template"].alias("template"),
                (position - posting["offset"]).alias("start"),
                posting["is_anchor"].alias("is_anchor"),
            ),
        )

    def votes_agree(vote: Column, other: Column) -> Column:
        is_near = F.abs(vote["start"] - other["start"]) <= max_drift
        return (vote["template"] == other["template"]) & is_near

    def filter_anchors(votes: Column) -> Column:
        return F.filter(
            votes,
            lambda vote, i: vote["is_anchor"]
            & (
                votes_agree(vote, get(votes, i - 1))
                | votes_agree(vote, get(votes, i + 1))
            )
            & ~vote.eqNullSafe(get(votes, i - 1)),
        )

    hits = transform(words, lambda word, position: when(word.isin(*postings), position))
    return let(
        sort_array(flatten(transform(array_compact(hits), get_votes))), filter_anchors
    )


def _verify_candidates(
    candidates: Column, words: Column, templates: Sequence[_ParsedTemplate]
) -> Column:
    template_array = nested_literal(
        [t._asdict() for t in templates], PARSED_TEMPLATES_TYPE
    )

    def verify_candidate(candidate: Column) -> Column:
        template = get(template_array, candidate["template"])

        def matches_at_shift(offsets: Column, shift: Column) -> Column:
            def word_matches(offset: Column) -> Column:
                doc_word = get(words, candidate["start"] + offset + shift)
                return doc_word.eqNullSafe(get(template["words"], offset))

            return forall(offsets, word_matches)

        def matches_within_drift(offsets: Column) -> Column:
            return exists(
                template["shifts"], lambda shift: matches_at_shift(offsets, shift)
            )

        n_words = size(template["words"])
        offsets = sequence(lit(0), n_words - 1)
        n_matched = size(
            F.filter(offsets, lambda offset: matches_within_drift(array(offset)))
        )
        notice = struct(
            candidate["start"].cast("bigint").alias("start"),
            candidate["template"].alias("template"),
            template["label"].alias("label"),
            (n_matched / n_words).alias("score"),
        )
        is_anchored = matches_at_shift(template["first_phrase"], lit(0))
        has_phrases = is_anchored & forall(
            template["later_phrases"], matches_within_drift
        )
        return when(has_phrases & (n_matched >= template["n_needed"]), notice)

    return sort_array(array_compact(transform(candidates, verify_candidate)))

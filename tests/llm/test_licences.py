import random
import re

import pytest
from halfstar.llm.licence_templates import TEMPLATES, Template
from halfstar.llm.licences import MAX_DRIFT, MIN_SHARE, find_licences
from tests.helpers import assert_same_rows, get_executed_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    read_stored_rows,
    with_clashing_columns,
)


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force_notices(text, drift=MAX_DRIFT):
    """Return the word count and licence notices, checking every template at every word position."""
    words, notices = tokenize(text), []

    def occurs_near(phrase, position, tolerance):
        candidates = range(max(position - tolerance, 0), position + tolerance + 1)
        return any(words[i : i + len(phrase)] == phrase for i in candidates)

    for template_index, (label, template_text) in enumerate(TEMPLATES):
        template_words = tokenize(template_text)
        (anchor_offset, anchor_phrase), *other_phrases = (
            (len(tokenize(template_text[: match.start()])), tokenize(match[0]))
            for match in re.finditer(r"\[.*?\]", template_text)
        )
        for start in (
            i - anchor_offset
            for i, word in enumerate(words)
            if word == anchor_phrase[0]
        ):
            has_other_phrases = all(
                occurs_near(phrase, start + offset, drift)
                for offset, phrase in other_phrases
            )
            if has_other_phrases and occurs_near(
                anchor_phrase, start + anchor_offset, 0
            ):
                n_matched = sum(
                    occurs_near([word], i, drift)
                    for i, word in enumerate(template_words, start)
                )
                if n_matched / len(template_words) >= MIN_SHARE:
                    notices.append(
                        (start, template_index, label, n_matched / len(template_words))
                    )
    return len(words), sorted(notices)


@pytest.mark.parametrize("drift", [0, 1, MAX_DRIFT])
def test_indexed_search_matches_brute_force(spark, drift):
    rng, rows = random.Random(0), []
    for id_ in range(300):
        words = " ".join(
            template.wording for template in rng.sample(TEMPLATES, 3)
        ).split()
        noisy_words = [rng.choice([word] * 22 + ["", "x", "x y"]) for word in words]
        rows.append((id_, " ".join(noisy_words)))
    expected = [(id_, *brute_force_notices(text, drift)) for id_, text in rows]
    assert any(notice[3] < 1 for _, _, notices in expected for notice in notices)
    assert_same_rows(find_licences(documents(spark, rows), max_drift=drift), expected)


def test_detects_notice_variants_and_licence_identifiers(spark):
    labels_by_text = {
        "Redistribution and use of this software in source and binary forms, with or without "
        "modification, are permitted provided that the following conditions are met": [
            "bsd"
        ],
        "the GNU General Public License (GPL) as published by the Free Software Foundation; "
        "either version 2 of the License": ["gpl-2.0", "gpl"],
        "the GNU General Public License as published by the Free Software Foundation, "
        "version 3 of the License": ["gpl-3.0", "gpl"],
        "under the MIT licence, GPLv3 or CC0": ["mit", "gpl-3.0", "cc0-1.0"],
        "// SPDX-License-Identifier: GPL-2.0-only": ["gpl-2.0"],
        "Licensed under the Apache License, unlike the old and slow manual of version 2.0": [],
    }
    licences_df = find_licences(documents(spark, enumerate(labels_by_text))).select(
        "doc_id", "notices.label"
    )
    assert_same_rows(licences_df, enumerate(labels_by_text.values()))


def test_key_phrases_are_required_and_other_words_are_optional(spark):
    texts = [
        "Provided under an APACHE\n * License (version 2.0).",
        "Licensed under the Other License, Version 2.0",
        "cc cc-by_cc by all rights reservedé",
    ]
    results = sorted(find_licences(documents(spark, enumerate(texts))).collect())
    assert [
        [(notice.start, notice.label) for notice in row.notices] for row in results
    ] == [
        [(0, "apache-2.0"), (3, "apache-2.0")],
        [],
        [(1, "cc-by"), (3, "cc-by")],
    ]


def test_custom_templates(spark):
    docs_df = documents(spark, [(1, "Keep out"), (2, "Keep out")])
    licences_df = find_licences(docs_df, [Template("private", "[keep out]")]).select(
        "notices.label"
    )
    assert_same_rows(licences_df, [(["private"],), ([],)])
    with pytest.raises(ValueError):
        find_licences(docs_df, [Template("private", "keep")])


def test_template_without_key_phrase_matches_once_per_occurrence(spark):
    docs_df = documents(
        spark, [(1, "for staff use only, for our use only, for use by staff only")]
    )
    licences_df = find_licences(docs_df, [Template("internal", "for staff use only")])
    assert_same_rows(
        licences_df.select("notices.start", "notices.score"), [([0, 4], [1.0, 0.75])]
    )


def test_handles_edge_cases_and_empty_input_without_python_udfs_or_shuffle(spark):
    rows = [*EDGE_CASE_ROWS, (20, "CC BY " * 5000)]
    licences_df = find_licences(with_clashing_columns(documents(spark, rows)))
    assert_same_rows(
        licences_df, [(id_, *brute_force_notices(text)) for id_, text in rows]
    )
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(licences_df))
    assert find_licences(documents(spark, [])).collect() == []

import random
import re
import zlib

import numpy as np
import pytest
from halfstar.llm.language import (
    MAX_NGRAM_LENGTH,
    PASSAGE_CHARACTERS,
    RIDGE,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
    kernel,
    iter_passage_features,
)
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
    read_stored_rows,
    with_clashing_columns,
)

TRAINING_ROWS = [
    (n, generate_text(3 + n, n, lang), lang)
    for n, lang in enumerate(list(SYLLABLES) * 20)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        with_clashing_columns(documents(spark, TRAINING_ROWS + EDGE_CASE_ROWS))
    )


def compute_kernel(texts, other_texts):
    packed = (
        np.packbits([bits for _, bits in iter_passage_features(batch)], 1)
        for batch in (texts, other_texts)
    )
    return kernel(*(bits.view(np.uint64) for bits in packed))


def test_kernel_matches_cosine_similarity_of_ngram_sets():
    def extract_ngrams(text):
        normalized = re.sub(r"[\W\d]+", " ", f" {text.lower()} ")
        return {
            normalized[i : i + n + 1]
            for i in range(len(normalized))
            for n in range(MAX_NGRAM_LENGTH)
        }

    texts = ["Banana bread!", "BANDANA, 2 breads", "été", "a"]
    ngram_sets = [extract_ngrams(text) for text in texts]
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngram_sets] for a in ngram_sets
    ]
    assert compute_kernel(texts, texts) == pytest.approx(np.array(expected))


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(
    spark, model
):
    _, train_texts, labels = zip(*TRAINING_ROWS)
    targets = np.array(labels)[:, None] == model.languages
    dual_coefs = np.linalg.solve(
        compute_kernel(train_texts, train_texts) + RIDGE * np.eye(len(train_texts)),
        targets,
    )
    texts = [generate_text(n, "new", lang) for lang in SYLLABLES for n in (2, 9, 200)]
    expected = [
        (id_, model.languages[scores.argmax()], min(float(scores.max()), 1.0))
        for id_, scores in enumerate(compute_kernel(texts, train_texts) @ dual_coefs)
    ]
    assert_same_rows(
        identify_languages(documents(spark, enumerate(texts)), model), expected, 1e-4
    )


def test_bounded_sample_keeps_rare_language_despite_duplicates(spark):
    rows = [(n, generate_text(20, max(n, 300)), "aa") for n in range(900)]
    docs_df = documents(
        spark, rows + [(n, generate_text(20, n, "cc"), "cc") for n in range(4)]
    )
    models = [
        fit_language_model(docs_df.repartition(n), 20, n_landmarks=10) for n in (1, 5)
    ]
    assert models[0].languages == ["aa", "cc"]
    assert np.array_equal(models[0].weights, models[1].weights)


def test_long_text_is_not_truncated(spark, model):
    docs_df = documents(spark, [(1, "ka " * 500_000 + generate_text(100, 0, "bb"))])
    assert identify_languages(docs_df, model).first()["lang_pred"] == "bb"


def test_predicts_dominant_language_of_long_mixed_text(spark):
    def generate_cjk_text(n, seed):
        return "".join(
            map(chr, random.Random(seed).choices(range(0x4E00, 0x5200), k=n))
        )

    cjk_rows = [(n, generate_cjk_text(50 * n, n), "dd") for n in range(1, 20)]
    model = fit_language_model(documents(spark, TRAINING_ROWS + cjk_rows))
    texts = [
        f"{generate_text(50_000, 1)} {generate_text(1500, 2, 'bb')}",
        f"{generate_cjk_text(4000, 3)} {generate_text(50_000, 4)}",
        f"{generate_text(1500, 5, 'cc')} {generate_cjk_text(300_000, 6)}",
    ]
    docs_df = documents(spark, enumerate(texts))
    predictions_df = identify_languages(docs_df, model).drop("score")
    assert_same_rows(predictions_df, enumerate(["aa", "aa", "dd"]))
    assert filter_by_language_score(docs_df, model).count() == len(texts)


def test_preserves_ngrams_across_passage_boundaries():
    def extract_features(text):
        return np.any([bits for _, bits in iter_passage_features([text])], axis=0)

    half_length = PASSAGE_CHARACTERS - 100
    for shift in range(-6, 6):
        text = "a" * (half_length + shift) + "wxyz" + "a" * (half_length - shift)
        assert np.array_equal(extract_features(text), extract_features("aaaawxyzaaaa"))


def test_handles_edge_cases(spark, model):
    predictions = identify_languages(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS)), model
    ).collect()
    expected = [
        (id_, not any(map(str.isalpha, text or ""))) for id_, text in EDGE_CASE_ROWS
    ]
    assert_same_rows([(id_, lang == "und") for id_, lang, _ in predictions], expected)
    assert all(0 <= score <= (lang != "und") for _, lang, score in predictions)


def test_filter_drops_only_texts_without_a_known_language(spark, model):
    valid_rows = [
        (1, "kalo", "cc"),
        (2, generate_text(30, 1, "bb") + generate_text(30, 1, "cc"), None),
    ]
    unrecognized_rows = [
        (3, None, "aa"),
        (4, "1 + 1", "aa"),
        (5, "это совсем другой язык", "aa"),
    ]
    filtered_df = filter_by_language_score(
        documents(spark, valid_rows + unrecognized_rows), model
    )
    assert_same_rows(filtered_df, documents(spark, valid_rows))


def test_handles_empty_training_set(spark):
    model = fit_language_model(documents(spark, []))
    docs_df = documents(spark, [(1, "kalo"), (2, "12")])
    assert_same_rows(
        identify_languages(docs_df, model), [(1, "und", 0.0), (2, "und", 0.0)]
    )
    assert [
        row["doc_id"] for row in filter_by_language_score(docs_df, model).collect()
    ] == [1]
    assert identify_languages(documents(spark, []), model).collect() == []

import random
import re
import tracemalloc
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
from halfstar.llm.bloom import build_bloom_filter
from halfstar.llm.decontamination import (
    ContainmentIndex,
    OverlapConfig,
    drop_contaminated,
    find_leaks,
)
from halfstar.session import scoped_settings
from halfstar.sources.tables import create_literal_df
from tests.helpers import NO_BROADCAST_SETTINGS, assert_same_rows, get_executed_plan
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_stored_rows,
    with_clashing_columns,
)

BENCHMARK_ITEMS = [
    (n, generate_text(n, f"item{n}", "bb"))
    for n in (5, 6, 8, 11, 12, 19, 20, 35, 60, 140, 700)
]


def benchmark(spark, items):
    return create_literal_df(spark, items, "item_id BIGINT, text STRING")


def shingles(words, length):
    return {tuple(words[i : i + length]) for i in range(len(words) - length + 1)}


def tokenize(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def brute_force_matches(rows, items, threshold=0.8):
    tokenized_items = [
        (item_id, tokenize(text)) for item_id, text in set(items) if tokenize(text)
    ]
    shingled_items = [
        (item_id, shingles(words, min(len(words), 5)))
        for item_id, words in tokenized_items
    ]
    lengths = {min(len(words), 5) for _, words in tokenized_items}
    for id_, text in rows:
        words = tokenize(text)
        doc_set = set().union(*(shingles(words, length) for length in lengths))
        for item_id, item_set in shingled_items:
            if len(item_set & doc_set) / len(item_set) >= threshold:
                yield id_, item_id, len(item_set), len(item_set & doc_set), len(
                    item_set & doc_set
                ) / len(item_set)


def generate_contaminated_rows():
    """Generate documents containing complete, truncated, reformatted and split benchmark items."""
    rng, rows = random.Random(0), []
    for id_ in range(150):
        words = rng.choice(BENCHMARK_ITEMS)[1].split()
        words = words[: round(len(words) * rng.choice([1, 1, 0.9, 0.8, 0.6, 0]))]
        split_index = rng.choice([0, len(words) // 2])
        separator = rng.choice([" ", ",\n", "!! "])
        parts = [
            words[split_index:],
            generate_text(rng.randint(0, 900), id_).split(),
            words[:split_index],
        ]
        rows.append(
            (
                id_,
                generate_text(id_, -id_) + " " + separator.join(sum(parts, [])).upper(),
            )
        )
    return rows


@pytest.mark.parametrize(
    ("threshold", "index_bytes"), [(0.8, 10**6), (0.8, 3000), (0.3, 10**6)]
)
def test_leak_detection_matches_brute_force(spark, threshold, index_bytes):
    rows = generate_contaminated_rows()
    config = OverlapConfig(min_containment=threshold)
    args = (
        documents(spark, rows),
        benchmark(spark, BENCHMARK_ITEMS),
        config,
        index_bytes,
    )
    expected = list(brute_force_matches(rows, BENCHMARK_ITEMS, threshold))
    assert_same_rows(find_leaks(*args), expected)
    clean_ids = {id_ for id_, _ in rows} - {leak[0] for leak in expected}
    assert (
        clean_ids
        and {row["doc_id"] for row in drop_contaminated(*args).collect()} == clean_ids
    )


def build_index(items, threshold=0.8):
    table = pa.table(list(zip(*items)), names=["item_id", "text"])
    return ContainmentIndex(table, OverlapConfig(min_containment=threshold))


@pytest.mark.parametrize(
    ("item", "quoted"),
    [
        ("which field of the first figure flows", "which ﬁeld of the ﬁrst ﬁgure ﬂows"),
        ("wie groß ist die Straße am Fuß", "WIE GROSS IST DIE STRASSE AM FUSS"),
        (
            "où est passé l'été dernier",
            unicodedata.normalize("NFD", "où est passé l'été dernier"),
        ),
        ("what is 12 times 34 minus 5", "what is １２ times ３４ minus ５"),
    ],
)
def test_detects_leaks_across_unicode_variants(item, quoted):
    [[leak]] = build_index([(1, item)]).search(
        [f"{generate_text(50, 1)} {quoted} {generate_text(50, 2)}"]
    )
    assert leak[-1] == 1


def test_detects_leaks_in_cjk_text():
    items = [
        (1, "小明有12个苹果，吃了3个，还剩几个？"),
        (2, "日本で一番高い山はどれですか"),
    ]
    texts = [f"今天的练习是{text}答えは次のページ" for _, text in items] + [
        "小明有一个日本で買った苹果"
    ]
    assert build_index(items).search(texts) == [
        [(1, 11, 11, 1.0)],
        [(2, 10, 10, 1.0)],
        [],
    ]


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1])
def test_search_with_shared_prompt_matches_brute_force(threshold):
    rng = random.Random(0)
    prompt = generate_text(30, "prompt")
    items = [(n, f"{prompt} {generate_text(n % 50, n, 'bb')}") for n in range(100)]
    truncated = [" ".join(text.split()[: rng.randint(20, 80)]) for _, text in items * 3]
    texts = [
        f"{generate_text(n, n, 'cc')} {text} {generate_text(40, -n)}"
        for n, text in enumerate(truncated)
    ]
    leaks_by_doc = build_index(items, threshold).search(texts)
    leaks = [
        (doc_id, *leak)
        for doc_id, doc_leaks in enumerate(leaks_by_doc)
        for leak in doc_leaks
    ]
    assert_same_rows(leaks, brute_force_matches(enumerate(texts), items, threshold))


@pytest.mark.parametrize("own_words", [20, 6])
def test_search_with_shared_prompt_uses_bounded_memory(own_words):
    prompt = generate_text(20, "prompt")
    index = build_index(
        [(n, f"{prompt} {generate_text(own_words, n, 'bb')}") for n in range(1000)]
    )
    texts = [f"{prompt} {generate_text(30, n, 'cc')}" for n in range(500)]
    tracemalloc.start()
    try:
        assert all(index.are_clean(texts))
        assert tracemalloc.get_traced_memory()[1] < 32 << 20
    finally:
        tracemalloc.stop()


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    rows = [*EDGE_CASE_ROWS, (20, f"{LONG_TEXT} {BENCHMARK_ITEMS[0][1]}")]
    items = [
        *BENCHMARK_ITEMS,
        *BENCHMARK_ITEMS,
        (1, None),
        (2, ""),
        (3, "two words"),
        (None, generate_text(40, seed=8)),
    ]
    items += [(4, generate_text(40, seed=9)), (4, generate_text(40, seed=10))]
    docs_df, benchmark_df = map(
        with_clashing_columns, (documents(spark, rows), benchmark(spark, items))
    )
    expected = list(brute_force_matches(rows, items))
    assert len(expected) == 6
    assert_same_rows(find_leaks(docs_df, benchmark_df), expected)

    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes and "Exchange" not in get_executed_plan(
        clean_df
    )
    clean_rows = [row for row in rows if not any(brute_force_matches([row], items))]
    assert_same_rows(clean_df.select("doc_id", "text"), clean_rows)


@pytest.mark.parametrize("index_bytes", [10**6, 3000])
def test_benchmark_texts_are_never_collected(spark, monkeypatch, index_bytes):
    docs_df = documents(spark, BENCHMARK_ITEMS)
    benchmark_df = benchmark(spark, BENCHMARK_ITEMS)
    collected_columns = set()

    def spy_on(action):
        return lambda df: collected_columns.update(df.columns) or action(df)

    for name in ("collect", "toArrow", "toPandas", "toLocalIterator"):
        monkeypatch.setattr(
            type(benchmark_df), name, spy_on(getattr(type(benchmark_df), name))
        )
    assert_same_rows(
        find_leaks(docs_df, benchmark_df, index_bytes=index_bytes),
        brute_force_matches(BENCHMARK_ITEMS, BENCHMARK_ITEMS),
    )
    assert "text" not in collected_columns


def test_join_fallback_handles_shared_prompt_and_edge_cases(spark):
    prompt = generate_text(30, "prompt")
    items = [(n, f"{prompt} {generate_text(n, n, 'bb')}") for n in range(50)]
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + n, " ".join(text.split()[:60])) for n, text in items),
    ]
    items += [
        *items,
        (1, None),
        (3, "two words"),
        (None, generate_text(40, 8)),
        (4, generate_text(40, 9)),
    ]
    docs_df, benchmark_df = map(
        with_clashing_columns, (documents(spark, rows), benchmark(spark, items))
    )
    with scoped_settings(spark, NO_BROADCAST_SETTINGS):
        assert_same_rows(
            find_leaks(docs_df, benchmark_df, index_bytes=3000),
            brute_force_matches(rows, items),
        )
        clean_df = drop_contaminated(docs_df, benchmark_df, index_bytes=3000)
        assert clean_df.dtypes == docs_df.dtypes
        clean_rows = [row for row in rows if not any(brute_force_matches([row], items))]
        assert_same_rows(clean_df.select("doc_id", "text"), clean_rows)


@pytest.mark.parametrize("index_bytes", [10**6, 0])
def test_items_shorter_than_a_shingle_require_full_match(spark, index_bytes):
    items = [
        *BENCHMARK_ITEMS[:3],
        *((n, generate_text(n, f"short{n}", "cc")) for n in (1, 2, 3, 4)),
        (0, "?!"),
    ]
    quotes = [
        variant for _, text in items for variant in (text.upper(), text[1:], f"{text}x")
    ]
    rows = [
        (n, f"{generate_text(n % 4 * 50, n)} {quote}") for n, quote in enumerate(quotes)
    ]
    docs_df = documents(spark, rows)
    benchmark_df = benchmark(spark, items)
    expected = list(brute_force_matches(rows, items))
    assert {item_id for _, item_id, *_ in expected} == {1, 2, 3, 4, 5, 6, 8}
    assert_same_rows(
        find_leaks(docs_df, benchmark_df, index_bytes=index_bytes), expected
    )
    min_three_words_df = find_leaks(
        docs_df, benchmark_df, OverlapConfig(min_words=3), index_bytes
    )
    assert_same_rows(min_three_words_df, [leak for leak in expected if leak[1] >= 3])


@pytest.mark.parametrize(("max_words", "most_passed"), [(1 << 22, 0.01), (2, 1)])
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, max_words, most_passed
):
    shingles_df = spark.range(65_000).selectExpr("xxhash64(id) AS shingle")
    bloom_filter = build_bloom_filter(shingles_df, "shingle", max_words)
    assert bloom_filter.may_hold(
        shingles_df.toArrow()["shingle"].to_numpy().view(np.uint64)
    ).all()
    assert (
        bloom_filter.may_hold(np.random.PCG64(0).random_raw(100_000)).mean()
        <= most_passed
    )


def test_shingles_do_not_cross_document_boundaries(spark):
    docs_df = documents(spark, [(1, "a b c"), (2, "d e f")]).coalesce(1)
    assert find_leaks(docs_df, benchmark(spark, [(1, "a b c d e")])).collect() == []


def test_empty_tables(spark):
    docs_df = documents(spark, BENCHMARK_ITEMS)
    assert (
        find_leaks(documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)).collect()
        == []
    )
    assert_same_rows(drop_contaminated(docs_df, benchmark(spark, [])), docs_df)

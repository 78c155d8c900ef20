import html
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from halfstar.llm.batches import CACHED_BYTES, find_hashes, hash_spans
from halfstar.llm.extraction import extract_main_text
from halfstar.llm.markup import (
    FURNITURE,
    ATTRIBUTE_CACHE_SIZE,
    MAX_CACHED_ATTRIBUTE_LENGTH,
    read_blocks,
)
from halfstar.llm.run_counts import (
    SHARD_KEYS,
    count_runs_in_other_shards,
    rice_encode,
    decode_responses,
    rice_decode,
)
from halfstar.llm.suffix_array import RunIndex, TokenStream, build_suffix_array
from halfstar.session import scoped_settings
from halfstar.sources.tables import create_literal_df
from tests.helpers import NO_BROADCAST_SETTINGS, assert_same_rows
from tests.llm.corpora import (
    LONG_TEXT,
    generate_text,
    read_stored_rows,
    with_clashing_columns,
)

MENU, NOTICE, FOOT = (generate_text(15, seed) for seed in ("menu", "notice", "foot"))

# Synthetic page layouts. {own} is page-specific text that is not part of the article.
LAYOUTS = {
    "semantic": (
        "<head><title>{title}</title><style>p{{}}</style></head><header><h1>Site</h1></header>"
        "<nav>{menu}</nav><main><article><header><h1>{title}</h1></header><p>{first}</p>"
        "<div class='inline-ad'>{own}</div><p>{second}<footer>{own}</footer></article>"
        "<section id=comments><article><p>{own} {own} {own} {own} {own}</article></section></main>"
        "<aside>{own}</aside><form>{own}</form><script>s = '<p>{own}'</script>"
    ),
    "classes": (
        "<body class=sidebar><div class='page sidebar-left'><div id=header>{own}</div>"
        "<div class=post><div class=entry-header><h1>{title}</h1></div><div class=text><p>{first}"
        "<p>{second}</div></div><div class=cookieBanner>{own}</div><p hidden>{own}</p></div>"
    ),
    "opaque": (
        "<div class=a1>{menu}</div><div class=a2><h1>{title}</h1><p>{first}</p>"
        "<div class=a3>{notice}</div><p>{second}</p><p>{foot}</p><ul><li><a href='>'>{own}</a></ul>"
        "</div><div class=a4><div><p>{own}</p></div><div><p>{own}</p></div></div>"
    ),
    "flat": (
        "<div>{menu}</div><div>{title}</div><div>{first}</div><div>{notice}</div>"
        "<div>{second} {foot}</div>"
    ),
    "table": (
        "<table><tr><td>{menu}<td><h1>{title}</h1>{first}<br><br>{second}<tr><td>{foot}</table>"
    ),
    "titled": (
        "<div class=b1><h1>Site</h1>{menu}</div><div class=b2><h2>{title}</h2><ul><li>{first}</ul>"
        "<p><a href=x>{second}</a><p><a href=y>{own}</a> | <a href=z>more</a></div>"
        "<div class=b3><p>{own}</div>"
    ),
    "sections": (
        "<div><section><h1>{title}</h1><p>{first}</section><section><p>{second}</section></div>"
        "<div><p>{own}</div>"
    ),
    "long-thread": (
        "<div class=c1><h1>{title}</h1><p>{first}<p>{second}</div>"
        "<div class=c2><p>{own}<p>{own}<p>{own}<p>{own}<p>{own}</div>"
    ),
    "announced-thread": (
        "<article><h1>{title}</h1><p>{first}</p><div>Advertisement</div><p>{second}</p>"
        "<section><h2>2 Comments</h2><div><p>{own}</div><div><p>{own}</div></section></article>"
    ),
    "nested-thread": (
        "<article><h1>{title}</h1><p>{first}</p><ins class=adsbygoogle>{own}</ins><p>{second}</p>"
        "<div><article><p>{own}</article><article><p>{own}</article></div></article>"
    ),
    "nested-body": "<article><h1>{title}</h1><article><p>{first}<p>{second}</article></article>",
    "teasers": (
        "<div><h1>{title}</h1><p>{first}<p>{second}</div>"
        "<div><article><p>{own}</article><article><p>{own}</article></div>"
    ),
    "post-header": (
        "<body class=single-post><header>{own}</header><div class=post><header><h1>{title}</h1>"
        "</header><p>{first}<p>{second}</div><div><p>{own}</div>"
    ),
    "headline-apart": "<main><h1>{title}</h1><article><p>{first}<p>{second}</article></main>",
}


def page(layout, seed):
    parts = {
        name: generate_text(n, f"{name}{seed}")
        for name, n in [("first", 40), ("second", 25)]
    }
    parts = {"title": generate_text(4, f"title{seed}"), **parts}
    boilerplate = {
        "menu": MENU,
        "notice": NOTICE,
        "foot": FOOT,
        "own": generate_text(20, f"own{seed}"),
    }
    return LAYOUTS[layout].format(**parts, **boilerplate), "\n".join(parts.values())


def make_pages_df(spark, rows):
    return create_literal_df(spark, rows, "page_id BIGINT, url STRING, html STRING")


def extract_page_texts(spark, rows, **options):
    extracted_df = extract_main_text(make_pages_df(spark, rows), **options)
    return [row["text"] for row in sorted(extracted_df.collect())]


@given(st.lists(st.sampled_from([0, 1, 2, 10**6]), max_size=60), st.integers(1, 70))
def test_suffix_array_is_sorted_by_token_prefix(tokens, depth):
    order, rank = build_suffix_array(np.array(tokens, np.int64), depth)
    prefixes = [tuple(tokens[i : i + depth]) for i in range(len(tokens))]
    assert order.tolist() == sorted(range(len(tokens)), key=prefixes.__getitem__)
    assert rank.tolist() == [
        sorted(set(prefixes)).index(prefix) + 1 for prefix in prefixes
    ]


def generate_repetitive_pages(n_pages=60):
    rng = random.Random(0)
    return [" ".join(rng.choices("abc", k=rng.randrange(80))) for _ in range(n_pages)]


def runs_of(text):
    tokens = ["<block>", *text.split()] if text else []
    return [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)], len(tokens)


def brute_force_coverage(texts):
    """Return, for each token in each text, the maximum document frequency of any run covering it."""
    doc_freq = Counter(run for text in texts for run in set(runs_of(text)[0]))
    return [
        [
            max(map(doc_freq.get, runs[max(i - 7, 0) : i + 1]), default=1)
            for i in range(n_tokens)
        ]
        for runs, n_tokens in map(runs_of, texts)
    ]


@given(
    st.lists(st.integers(0, 3) | st.integers(0, 2**63 - 1), min_size=1), st.booleans()
)
def test_rice_encoding_round_trips(numbers, is_sorted):
    values = np.array(sorted(numbers) if is_sorted else numbers)
    assert (
        rice_decode(rice_encode(values, is_sorted), is_sorted).tolist()
        == values.tolist()
    )


def test_rice_encoding_of_sorted_hashes_is_near_entropy_bound():
    keys = np.sort(np.random.default_rng(0).integers(10_000 << 9, size=10_000))
    assert 8 * len(rice_encode(keys, rising=True)) / len(keys) < 9 + 1.6


def test_coverage_matches_brute_force():
    texts = generate_repetitive_pages()
    coverage = RunIndex(TokenStream(list(map(read_blocks, texts)), 8)).cover()
    assert coverage.max() > 2 and coverage.tolist() == sum(
        brute_force_coverage(texts), []
    )


@pytest.mark.parametrize(("n_shards", "host_bytes"), [(2, 10**6), (7, 0), (60, 5000)])
def test_cross_shard_page_counts_are_exact_for_any_hash_width(
    spark, n_shards, host_bytes
):
    def build_token_stream(shard):
        return TokenStream(list(map(read_blocks, shard["html"].to_pylist())), 8)

    def compute_coverage(shard, responses):
        run_index = RunIndex(stream := build_token_stream(shard))
        run_index.add_pages(*decode_responses(responses))
        page_coverage = [run_index.cover()[stream.page == n] for n in range(len(shard))]
        return pa.table({"html": shard["html"], "cover": page_coverage})

    texts = generate_repetitive_pages()
    rows = [
        ("a.example", n % n_shards, n_shards, host_bytes, text)
        for n, text in enumerate(texts)
    ]
    schema = (
        "host STRING, shard BIGINT, n_shards BIGINT, host_bytes BIGINT, html STRING"
    )
    shards = create_literal_df(spark, rows, schema).groupBy(*SHARD_KEYS)
    cogrouped = shards.cogroup(count_runs_in_other_shards(shards, build_token_stream))
    coverage_df = cogrouped.applyInArrow(
        compute_coverage, "html STRING, cover ARRAY<BIGINT>"
    )
    assert_same_rows(coverage_df, zip(texts, brute_force_coverage(texts)))


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a &amp;amp; &#233;&nbsp;\n b</p>", ["a &amp; é b"]),
        ("<P>un<B>broken</B><br>line<p>1 < 2 > 0", ["unbroken line", "1 < 2 > 0"]),
        ("a<!-- <p>b --></i>c<![CDATA[d]]><script>e", ["ac"]),
        ("<ul><li>a<li>b<ul><li>c</ul>d</ul>", ["a", "b", "c", "d"]),
        (
            "<p title='a>b'>c<svg><text>d</text></svg><i style='display: none'>e</i><a",
            ["c"],
        ),
        ("<pre><span class=comment># a</span></pre>", ["# a"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
    ids=range(7),
)
def test_parses_markup_into_text_blocks(markup, blocks):
    assert [block.text for block in read_blocks(markup)] == blocks


def test_extracts_articles_from_all_layouts_with_and_without_sharding(spark):
    seeds = [*range(16), *[0] * 8]
    cases = [(layout, *page(layout, seed)) for layout in LAYOUTS for seed in seeds]
    rows = [
        (id_, f"https://{case[0]}.example/{id_}", case[1])
        for id_, case in enumerate(cases)
    ]
    expected = [text for _, _, text in cases]
    assert extract_page_texts(spark, rows) == expected
    with scoped_settings(spark, NO_BROADCAST_SETTINGS):
        assert extract_page_texts(spark, rows, shard_pages=3) == expected


def test_heading_slug_id_does_not_mark_content_as_boilerplate(spark):
    title, first, second, boilerplate = (generate_text(20, seed) for seed in range(4))
    markup = (
        f"<article><h1>{title}</h1><h2 id=market-share>Market share</h2><p>{first}"
        "<h2><span id=Social_life>Social life</span></h2>"
        f"<section id=celestial-navigation-2><h2>2. Celestial navigation</h2><p>{second}</section>"
        f"<section id=share-tools><h2>Tell a friend</h2><p>{boilerplate}</section>"
        f"<section id=cookie-notice><h2>Cookie notice</h2><p>{boilerplate}</section>"
        f"<section id=user-comments><h2>User comments</h2><p>{boilerplate}</section>"
        "<h2 id=reader-comments>Reader comments</h2></article>"
    )
    blocks = [
        title,
        "Market share",
        first,
        "Social life",
        "2. Celestial navigation",
        second,
    ]
    assert extract_page_texts(spark, [(1, "https://a.example/1", markup)]) == [
        "\n".join(blocks)
    ]


def test_keeps_body_when_summary_follows_headline(spark):
    title, summary, caption, body = (
        generate_text(n_words, n_words) for n_words in (4, 25, 20, 200)
    )
    intros = [[summary], [summary, caption]]
    layout = "<div><div><h1>{}</h1><p>{}</div><div class=d1><p>{}</div></div>"
    rows = [
        (n, f"http://{n}.example", layout.format(title, "<p>".join(intro), body))
        for n, intro in enumerate(intros)
    ]
    assert extract_page_texts(spark, rows) == [
        "\n".join([title, *intro, body]) for intro in intros
    ]


def test_counts_duplicates_across_shards_but_not_across_hosts_or_within_a_page(spark):
    urls = [
        "http://one.example",
        "https://WWW.One.example:8080/a?b",
        "http://other.example",
    ]
    bodies = [generate_text(30, seed) for seed in range(3)]
    rows = [
        (n, url, f"<p>{NOTICE}<p>{bodies[n]}<p>{NOTICE}") for n, url in enumerate(urls)
    ]
    expected = [bodies[0], bodies[1], f"{NOTICE}\n{bodies[2]}\n{NOTICE}"]
    assert (
        extract_page_texts(spark, rows)
        == extract_page_texts(spark, rows, shard_pages=1)
        == expected
    )


@pytest.mark.parametrize("shard_pages", [1000, 16])
def test_removes_section_specific_notices_on_large_host(spark, shard_pages):
    sections = [*range(12)] * 25 + ["tiny"] * 2
    rows, expected = [], []
    for id_, section in enumerate(sections):
        markup, text = page("opaque", id_)
        notice = generate_text(300 if section == 0 else 15, f"notice{section}")
        rows.append(
            (id_, f"https://a.example/{section}/{id_}", markup.replace(NOTICE, notice))
        )
        expected.append(text)
    assert extract_page_texts(spark, rows, shard_pages=shard_pages) == expected


def test_keeps_duplicate_articles_headlines_and_paragraphs_on_large_host(spark):
    pages = [page("opaque", seed) for seed in range(200)]
    markup, text = page("opaque", "copied")
    title, first, second = text.split("\n")
    caption = generate_text(12, "caption")
    for n in range(15):
        duplicate = markup.replace(NOTICE, caption).replace(
            generate_text(20, "owncopied"), generate_text(20, n)
        )
        pages.append((duplicate, "\n".join([title, first, caption, second])))
    for layout in ("classes", "teasers", "long-thread", "headline-apart"):
        for n, (part, n_words) in enumerate([("title", 4), ("first", 40)] * 2):
            original, shared = generate_text(
                n_words, f"{part}{layout}{n}"
            ), generate_text(n_words + 6, part + layout)
            pages.append(
                [
                    content.replace(original, shared)
                    for content in page(layout, f"{layout}{n}")
                ]
            )
    rows = [
        (id_, f"https://a.example/{id_}", markup)
        for id_, (markup, _) in enumerate(pages)
    ]
    assert extract_page_texts(spark, rows, shard_pages=16) == [
        text for _, text in pages
    ]


def extract_single_host_texts(spark, markups, **options):
    rows = [
        (id_, f"https://a.example/{id_}", markup) for id_, markup in enumerate(markups)
    ]
    return extract_page_texts(spark, rows, **options)


def test_keeps_article_content_and_removes_boilerplate(spark):
    # Synthetic layouts. {a}, {b} and {c} are article content; {own} is page-specific boilerplate.
    article_template = "<article><h1>{a}</h1><p>{b}</p>%s</article>"
    layouts = [
        article_template % "<article><p>{c}</article>",
        article_template % "<div class=live><article><p>{c}</article></div>",
        article_template % "<div><article><time></time><p>{c}</article></div>",
        article_template % "<article><h2><a href='#n1'>{c}</a></h2></article>",
        article_template % "<ul><li><a href=/source>{c}</a></ul>",
        article_template % "<table><tr><td><span class=share-price>{c}</span></table>",
        article_template % "<p>{c}</p><ul><li><a href=/>{menu}</a></ul>",
        article_template
        % "<p>{c}<p><a class=share>{own}</a> | <a class=share>more</a>",
        article_template % "<p>{c}</p><a class=related href=/b><div>{own}</div></a>",
        article_template % "<p>{c}</p><article><p>Kim says:<p>{own}</article>",
        article_template
        % "<p>{c}</p><article><p>{own}</p><a href=#form>Reply</a></article>",
        article_template % "<p>{c}</p><article itemprop=comment><p>{own}</article>",
        article_template
        % "<p>{c}</p><article><h3><a href=/b>Next</a></h3><p>{own}</article>",
        "<article><h1>{a}</h1><div><article><p>{b}</article><article><p>{c}</article></div>",
        "<div><p>{a}<ul><li><a href=/source>{b}</a></ul><p>{c}<ul><li><a href=/b>{own}</a></div>",
        "<div>{menu}</div><div class=x><p>{a}<p>{b}</div><div class=y><p>{c}</div>",
        "<div class=x><p>{a}</div><div class=ad>{own}</div><div class=y><p>{b}<p>{c}</div>",
        "<nav>{menu}</nav><h2>{a}</h2><div class=x><p>{b}</div><div class=y><p>{c}</div>",
        "<nav>{menu}</nav><div><div class=x><h2>{a}</h2><p>{b}</div><div class=y><p>{c}</div>",
        "<div class=x><p>{a}<p>{b}<p>{c}</div><div><p>{menu}</div><div class=y><p>{own}</div>",
    ]
    rows, expected = [], []
    for host, layout in enumerate(layouts):
        for n in range(3):
            word_counts = {"a": 6, "b": 90, "c": 30, "own": 20}
            parts = {
                name: generate_text(n_words, f"{name}{n}")
                for name, n_words in word_counts.items()
            }
            rows.append(
                (len(rows), f"http://{host}.example", layout.format(**parts, menu=MENU))
            )
            expected.append("{a}\n{b}\n{c}".format(**parts))
    actual = extract_page_texts(spark, rows)
    assert {
        layouts[n // 3] for n in range(len(rows)) if actual[n] != expected[n]
    } == set()


def test_removes_only_ads_from_inline_content():
    [block] = read_blocks(
        "<p>It closed at <span class=share-price>41 dollars</span>, <span class=inline-ad>Buy now!"
        "</span> as <a class=related-link href=/b><b>we</b> wrote</a>."
    )
    assert block.text == "It closed at 41 dollars, as we wrote."


def test_keeps_quotes_captions_and_cells_shared_by_few_articles(spark):
    embed_templates = [
        "<blockquote class=quote><p>{}</blockquote>",
        "<figure class=wide><figcaption class=small>{}</figcaption></figure>",
        "<table><tr><td>{}</table>",
    ]
    markups, expected = [], []
    for n in range(200):
        title = generate_text(4, f"t{n}")
        first = generate_text(40, f"a{n}")
        second = generate_text(30, f"b{n}")
        shared = (
            [generate_text(20, f"inset{n // 2}")]
            if n < 2 * len(embed_templates)
            else []
        )
        embed = embed_templates[n // 2].format(*shared) if shared else ""
        markups.append(
            f"<article><h1>{title}</h1><p>{first}</p>{embed}<p>{second}</article>"
        )
        expected.append("\n".join([title, first, *shared, second]))
    assert extract_single_host_texts(spark, markups) == expected


def test_keeps_shared_phrase_within_paragraph_on_two_page_host(spark):
    texts = [
        f"{generate_text(30, f'a{n}')} {generate_text(10, 'phrase')} {generate_text(30, f'b{n}')}"
        for n in range(2)
    ]
    assert (
        extract_single_host_texts(spark, [f"<div><p>{text}</div>" for text in texts])
        == texts
    )


@pytest.mark.parametrize("shard_pages", [1000, 7])
def test_removes_notices_and_keeps_shared_phrases_in_cjk_text(spark, shard_pages):
    def generate_cjk_text(n_characters, seed):
        return "".join(
            map(chr, random.Random(seed).choices(range(0x4E00, 0x5A00), k=n_characters))
        )

    notice = generate_cjk_text(150, "notice")
    footer = generate_cjk_text(40, "closing")
    phrase = generate_cjk_text(9, "phrase")
    markups, expected = [], []
    for n in range(50):
        # Delimit shared text with a page-specific character so repeated runs cannot extend past it.
        title = generate_cjk_text(8, f"t{n}")
        delimiter = chr(0x6000 + n)
        first = (
            f"{generate_cjk_text(60, n)}{delimiter}{phrase}{delimiter} A4 {delimiter}"
        )
        second = generate_cjk_text(80, -n - 1) + delimiter
        body = f"<p>{first}</p><div class=x>{notice}</div><p>{second}{footer}"
        markups.append(f"<div><h1>{title}</h1>{body}</div>")
        expected.append("\n".join([title, first, second]))
    assert (
        extract_single_host_texts(spark, markups, shard_pages=shard_pages) == expected
    )


def test_handles_edge_cases_and_empty_input(spark):
    markup, text = page("semantic", seed=1)
    cases = [
        (1, "http://a.example", None, ""),
        (2, None, "", ""),
        (None, None, "plain text", "plain text"),
        (3, "not a url", "<nav>only a menu</nav>", ""),
        (4, "http://b.example", "<div>" * 50_000 + LONG_TEXT, LONG_TEXT),
        *[(5, "http://c.example", markup, text)] * 7,
    ]
    pages_df = with_clashing_columns(make_pages_df(spark, [case[:3] for case in cases]))
    extracted_df = extract_main_text(pages_df).select("page_id", "url", "text")
    assert_same_rows(extracted_df, [(id_, url, text) for id_, url, _, text in cases])
    assert extract_page_texts(spark, []) == []


@given(st.lists(st.text("\0ab", min_size=1, max_size=20).map(str.encode)))
def test_span_hashes_match_iff_spans_are_equal(spans):
    long_span = b"a" * CACHED_BYTES
    halves = (b"a" * 8, b"b" * 8)
    spans = [
        *spans,
        long_span,
        b"".join(halves),
        b"".join(halves[::-1]),
        long_span + b"a",
        *spans,
    ]
    hashes = hash_spans(b"".join(spans), np.cumsum([0, *map(len, spans)])).tolist()
    assert len(set(spans)) == len(set(hashes)) == len(set(zip(spans, hashes)))


@given(st.lists(st.integers(0, 300)), st.lists(st.integers(0, 300), unique=True))
def test_find_hashes_returns_all_matching_positions(hashes, targets):
    matches = find_hashes(np.array(hashes, np.int64), np.array(targets, np.int64))
    expected = [
        (n, targets.index(value)) for n, value in enumerate(hashes) if value in targets
    ]
    assert list(zip(*matches)) == expected


@given(st.text(" \t\n\x1f\x85\xa0\u2003\u200b\u3000a\xe9"))
def test_normalizes_whitespace_within_blocks(text):
    assert "".join(block.text for block in read_blocks(f"<p>{text}")) == " ".join(
        text.split()
    )


def test_parses_attributes_exceeding_cache_limits():
    titles = [*range(ATTRIBUTE_CACHE_SIZE + 10), "x" * MAX_CACHED_ATTRIBUTE_LENGTH, 0]
    markup = "".join(
        f'<div title="{title}" CLASS="ad">Buy</div><p>Text</p>' for title in titles
    )
    is_boilerplate = [block.zone == FURNITURE for block in read_blocks(markup)]
    assert is_boilerplate == [True, False] * len(titles)

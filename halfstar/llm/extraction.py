"""Extract the main text of web pages by removing token runs repeated across a host's pages.

A host's pages are concatenated into one token stream, and a suffix array finds the long runs that
occur on multiple pages. A host too large for one task is split into shards, each with its own
suffix array. Sharding misses no repeats, because ``run_counts`` gives each shard the counts of its
runs in the other shards. All passes over the pages reuse one shuffle of the compressed visible text.
"""

import json
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, compress, islice, pairwise, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    regexp_replace,
    spark_partition_id,
    trim,
    xxhash64,
)

from halfstar.llm.batches import parent_indices, make_text_udf
from halfstar.llm.markup import ARTICLE, FURNITURE, MAIN, Block, read_blocks
from halfstar.llm.run_counts import (
    SHARD_KEYS,
    count_runs_in_other_shards,
    decode_responses,
)
from halfstar.llm.suffix_array import RunIndex, TokenStream, split_words
from halfstar.operators.joins import lookup
from halfstar.session import get_shuffle_partitions
from halfstar.sources.workspace import materialize

# Approximate per-shard limits on page count and bytes of visible text.
SHARD_PAGES = 1 << 14
SHARD_BYTES = 16 << 20
# Shards are hash partitioned. With this many tasks per full shard, few tasks get multiple shards.
TASKS_PER_SHARD = 4
# Skewed hosts, with more pages than an average task, are split further within these limits.
MIN_SHARD_PAGES = 200
MAX_SPREAD = 128
# Accurate enough to estimate a page's visible text size without parsing the HTML.
MARKUP_PATTERN = r"(?is)<(?:(script|style)\b.*?(?:</\1|\z)|[a-z/!][^>]*+>?)"
HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"

# A block still counts as repeated if this fraction of its tokens (e.g. a date) varies.
VARYING_SHARE = 0.2
# An article counts as a duplicate if at most this fraction of its words is unique to it.
EDITED_SHARE = 0.1
# In a duplicated article, text is boilerplate if its page count reaches this multiple of the copies.
COPY_MARGIN = 1.5
# Two or more paragraphs of this many words next to the headline indicate a body, not a summary.
# Their score is boosted by this weight so that a longer comment thread does not outrank them.
PARAGRAPH_WORDS = 15
HEADLINE_WEIGHT = 3
# Runs with fewer characters (e.g. eight Chinese words) are treated as common phrases and kept.
PHRASE_CHARACTERS = 15


@dataclass(frozen=True)
class BoilerplateConfig:
    """Per-host page frequency thresholds for removing runs of at least ``run_length`` tokens.

    Text whose markup differs from the article's paragraphs is removed if it occurs on two pages,
    regardless of host size. Paragraphs, headings, quotations, captions and cells must occur on
    ``paragraph_share`` of the pages. Inside an ``<article>`` element they must also occur on
    ``article_pages`` pages, as must any run that covers only part of its block. Distinct articles
    can share a title, so a title counts as the site name only if it occurs on ``name_share`` of the
    pages.
    """

    run_length: int = 8
    name_share: float = 0.1
    paragraph_share: float = 0.5
    article_pages: int = 5


def extract_main_text(
    pages: DataFrame,
    config: BoilerplateConfig = BoilerplateConfig(),
    shard_pages: int = SHARD_PAGES,
) -> DataFrame:
    """Return each row's ``page_id`` and ``url`` with the article ``text`` extracted from ``html``.

    The article is the part of the page with the most non-repeated text, plus its headline. Repeated
    runs are removed. So are elements marked up as menus, ads, forms, comments and similar, since
    their text may differ on every page. Blocks are joined with newlines. ``n_repeated`` is the
    number of tokens on the page that are covered by repeated runs.

    Null or empty ``html`` produces empty text. Pages whose ``url`` has no host are grouped together.
    An article duplicated across pages or rows is kept in every copy. Null ids are allowed, other
    columns are ignored, and empty input returns an empty result. ``shard_pages`` only affects
    partitioning, never the output.
    """
    shards = _shard_by_host(pages, shard_pages)

    def build_token_stream(shard: pa.Table) -> TokenStream:
        return TokenStream(_unpack_pages(shard), config.run_length)

    def strip_boilerplate(shard: pa.Table, responses: pa.Table) -> pa.Table:
        return _strip_shard_boilerplate(shard, responses, config)

    schema = "page_id BIGINT, url STRING, text STRING, n_repeated BIGINT"
    return shards.cogroup(
        count_runs_in_other_shards(shards, build_token_stream)
    ).applyInArrow(strip_boilerplate, schema)


def _shard_by_host(pages: DataFrame, shard_pages: int) -> GroupedData:
    """Group serialized page ``blocks`` by shard. Rows of multi-shard hosts also carry the host size."""
    pages_with_host = pages.select(
        col("page_id").cast("bigint"), col("url").cast("string"), "html"
    )
    pages_with_host = pages_with_host.withColumn("host", _extract_host())
    visible_bytes = coalesce(
        octet_length(regexp_replace("html", MARKUP_PATTERN, "")), lit(0)
    )
    size_aggs = count("*").alias("host_pages"), F.sum(visible_bytes).alias("host_bytes")
    host_stats = materialize(pages_with_host.groupBy("host").agg(*size_aggs))
    size_in_shards = greatest(
        col("host_pages") / shard_pages, col("host_bytes") / SHARD_BYTES
    )
    full_shards, n_pages = host_stats.agg(
        F.sum(size_in_shards), F.sum("host_pages")
    ).first()
    n_partitions = math.ceil(TASKS_PER_SHARD * (full_shards or 0))
    n_partitions = max(n_partitions, get_shuffle_partitions(pages.sparkSession))
    pages_per_partition = max((n_pages or 0) / n_partitions, MIN_SHARD_PAGES)
    skew_splits = least(col("host_pages") / pages_per_partition, lit(MAX_SPREAD))
    n_shards = ceil(greatest(size_in_shards, skew_splits))
    large_hosts = materialize(
        host_stats.withColumn("n_shards", n_shards).filter("n_shards > 1")
    )

    # Include the input partition id so that even exact duplicate rows can spread across shards.
    row_hash = xxhash64("page_id", "url", "html", spark_partition_id())
    blocks = make_text_udf(lambda texts: map(_pack_page, texts), "BINARY")("html")
    parsed_pages = (
        pages_with_host.withColumn("draw", row_hash)
        .withColumn("blocks", blocks)
        .drop("html")
    )
    return (
        lookup(parsed_pages, large_hosts, "host", salt_by=pages_with_host)
        .withColumn("shard", pmod("draw", coalesce("n_shards", lit(1))))
        .drop("draw")
        .repartition(n_partitions, *SHARD_KEYS)
        .groupBy(*SHARD_KEYS)
    )


def _extract_host() -> Column:
    return coalesce(regexp_extract(lower(trim("url")), HOST_PATTERN, 1), lit(""))


def _pack_page(html: str) -> bytes:
    """Serialize a page as one line of text per block, plus one JSON line for all other fields.

    The payload is zstd-compressed and prefixed with its uncompressed length.
    """
    texts, *fields = list(zip(*read_blocks(html))) or [()]
    payload = "\n".join([*texts, json.dumps(fields, separators=",:")]).encode()
    return len(payload).to_bytes(4) + pa.compress(payload, "zstd", asbytes=True)


def _unpack_pages(shard: pa.Table) -> list[list[Block]]:
    def unpack_blocks(packed: bytes) -> list[Block]:
        payload = pa.decompress(
            packed[4:], int.from_bytes(packed[:4]), "zstd", asbytes=True
        )
        *texts, fields = payload.decode().split("\n")
        return list(map(Block._make, zip(texts, *json.loads(fields))))

    return list(map(unpack_blocks, shard["blocks"].to_pylist()))


def _strip_shard_boilerplate(
    shard: pa.Table, responses: pa.Table, config: BoilerplateConfig
) -> pa.Table:
    pages = _unpack_pages(shard)
    host_pages = shard["host_pages"][0].as_py() or len(shard)
    run_index = RunIndex(stream := TokenStream(pages, config.run_length))
    run_index.add_pages(*decode_responses(responses))

    texts, n_repeated = [], []
    for blocks in _iter_page_coverage(pages, stream.block_sizes, run_index.cover()):
        texts.append("\n".join(_extract_article_texts(blocks, host_pages, config)))
        n_repeated.append(sum(block.n_repeated for block in blocks))
    return pa.table(
        {
            "page_id": shard["page_id"],
            "url": shard["url"],
            "text": pa.array(texts, shard["url"].type),
            "n_repeated": pa.array(n_repeated, pa.int64()),
        }
    )


@dataclass(slots=True)
class _BlockCoverage:
    """A block with the number of pages that share each of its tokens.

    ``n_pages`` is the page count for the block as a whole. ``novelty`` is the sum of 1/n over its
    tokens, where n is the token's page count.
    """

    block: Block
    cover: np.ndarray
    n_pages: int
    n_repeated: int
    novelty: float


def _iter_page_coverage(
    pages: list[list[Block]], block_sizes: np.ndarray, page_counts: np.ndarray
) -> Iterator[list[_BlockCoverage]]:
    block_indices = parent_indices(block_sizes)
    ends = np.cumsum(block_sizes)
    radix = page_counts.max(initial=0) + 1
    sorted_counts = np.sort(block_indices * radix + page_counts) % radix
    coverages = map(
        _BlockCoverage,
        chain.from_iterable(pages),
        (page_counts[start:end] for start, end in pairwise([0, *ends.tolist()])),
        sorted_counts[
            ends - block_sizes + (block_sizes * VARYING_SHARE).astype(int)
        ].tolist(),
        np.bincount(
            block_indices[page_counts > 1], minlength=len(block_sizes)
        ).tolist(),
        np.bincount(block_indices, 1 / page_counts).tolist(),
    )
    return (list(islice(coverages, len(page))) for page in pages)


def _extract_article_texts(
    page: list[_BlockCoverage], host_pages: int, config: BoilerplateConfig
) -> Iterator[str]:
    """Yield the text of each block in a page's article, with boilerplate removed."""
    article, paragraph = _locate_article(page, config.name_share * host_pages)
    if not article:
        return
    same_path = [cov for cov in article if cov.block.path == paragraph.path]
    # Ignore link lists where possible, since they may differ between copies of an article.
    prose = [cov for cov in same_path if not cov.block.is_link] or same_path
    page_counts = np.concatenate([cov.cover for cov in prose])
    n_copies = np.sort(page_counts)[int(len(page_counts) * EDITED_SHARE)]
    non_prose_threshold = COPY_MARGIN * n_copies
    paragraph_threshold = max(
        non_prose_threshold,
        config.paragraph_share * host_pages,
        config.article_pages if paragraph.zone == ARTICLE else 0,
    )
    run_threshold = max(paragraph_threshold, config.article_pages)

    def is_content(cov: _BlockCoverage) -> bool:
        block = cov.block
        is_prose = block.is_inset or (
            block.path == paragraph.path and not block.is_link
        )
        return cov.n_pages < (
            paragraph_threshold if block.heading or is_prose else non_prose_threshold
        )

    content_blocks = list(filter(is_content, article))
    for cov in (
        content_blocks if paragraph.zone == ARTICLE else _drop_menus(content_blocks)
    ):
        if text := _remove_repeated_runs(cov, run_threshold, config.run_length):
            yield text


def _drop_menus(article: list[_BlockCoverage]) -> Iterator[_BlockCoverage]:
    """Drop leading and trailing non-heading links from an article with no ``<article>`` element."""
    prose_indices = [
        i
        for i, cov in enumerate(article)
        if not (cov.block.is_link or cov.block.heading)
    ]
    body = range(prose_indices[0], prose_indices[-1] + 1) if prose_indices else ()
    return (cov for i, cov in enumerate(article) if cov.block.heading or i in body)


def _count_title_pages(blocks: list[_BlockCoverage], site_name_threshold: float) -> int:
    """Return the page count of the rarest h1 or h2 that is not the site name, or 1 if none exists."""
    titles = (cov for cov in blocks if cov.block.heading in (1, 2))
    page_counts = (cov.n_pages for cov in titles if cov.block.zone != FURNITURE)
    return min((n for n in page_counts if n < site_name_threshold), default=1)


def _find_main_paragraph_group(
    page: list[_BlockCoverage], site_name_threshold: float
) -> tuple[int, int, int] | None:
    """Return the (container, path, zone) of the sibling group with the highest novelty score.

    Candidates must be in the highest-ranked zone or next to the page's own headline. Novelty is
    scaled by the title's page count so that text duplicated along with its title is not penalized.
    """
    candidates = [cov for cov in page if cov.block.zone != FURNITURE]
    prose = [
        cov for cov in candidates if not (cov.block.is_link or cov.block.heading)
    ] or candidates
    sibling_groups = defaultdict(list)
    for cov in prose:
        sibling_groups[cov.block.container, cov.block.path, cov.block.zone].append(cov)
    best_zone = max((zone for _, _, zone in sibling_groups), default=FURNITURE)

    headlines = [cov for cov in candidates if cov.block.heading == 1]
    headline_zone = max((cov.block.zone for cov in headlines), default=FURNITURE)
    headline_pages = {
        cov.block.container: max(cov.n_pages, site_name_threshold) for cov in headlines
    }
    title_pages = _count_title_pages(page, site_name_threshold)
    scores = {}
    for (container, path, zone), group in sibling_groups.items():
        novelty = sum(min(title_pages * cov.novelty, len(cov.cover)) for cov in group)
        # A headline has the same page count as its paragraphs, while a site name has a higher one.
        # All counts below the site name threshold are treated as equal here.
        paragraphs = (cov for cov in group if len(cov.cover) > PARAGRAPH_WORDS)
        page_counts = [max(cov.n_pages, site_name_threshold) for cov in paragraphs]
        if (
            zone == headline_zone
            and page_counts.count(headline_pages.get(container)) >= 2
        ):
            scores[container, path, zone] = HEADLINE_WEIGHT * novelty
        elif zone == best_zone:
            scores[container, path, zone] = novelty
    return max(scores, key=scores.get, default=None)


def _locate_article(
    page: list[_BlockCoverage], site_name_threshold: float
) -> tuple[list[_BlockCoverage], Block | None]:
    """Return the blocks of the smallest element enclosing the article, and one of its paragraphs.

    The element contains the main paragraphs and the page's own headline. Without a headline, it
    contains all blocks with the same path and zone, and the body may extend into sibling elements.
    An ``<article>`` without a headline uses the preceding one in ``<main>``.
    """
    if not (main_group := _find_main_paragraph_group(page, site_name_threshold)):
        return [], None
    container, path, zone = main_group
    blocks = [cov.block for cov in page]
    matching_indices = [
        i for i, block in enumerate(blocks) if (block.path, block.zone) == (path, zone)
    ]
    group_indices = [i for i in matching_indices if blocks[i].container == container]
    title_pages = _count_title_pages(page[: group_indices[0]], site_name_threshold)
    site_wide_threshold = COPY_MARGIN * max(
        title_pages, min(page[i].n_pages for i in group_indices)
    )
    headline_by_zone = {
        cov.block.zone: i
        for i, cov in enumerate(page[: group_indices[-1]])
        if cov.block.heading == 1 and cov.n_pages < site_wide_threshold
    }
    if zone in headline_by_zone:
        anchors = [*group_indices, headline_by_zone[zone]]
    else:
        anchors = group_indices if zone == ARTICLE else matching_indices
    first, last = min(anchors), max(anchors)
    depth = min(
        [
            blocks[group_indices[0]].depth,
            *(block.joint for block in blocks[first + 1 : last + 1]),
        ]
    )
    span = _find_enclosing_element(blocks, range(first, last + 1), depth)
    if zone != ARTICLE and zone not in headline_by_zone:
        span = _extend_to_siblings(page, span, depth, site_wide_threshold)
    article = [page[i] for i in span if blocks[i].zone >= zone]
    if zone == ARTICLE and ARTICLE not in headline_by_zone and MAIN in headline_by_zone:
        article.insert(0, page[headline_by_zone[MAIN]])
    return article, blocks[group_indices[0]]


def _find_enclosing_element(blocks: list[Block], span: range, depth: int) -> range:
    """Return the block index range of the element at ``depth`` that contains ``span``."""
    start, stop = span.start, span.stop
    while start > 0 and blocks[start].joint >= depth:
        start -= 1
    while stop < len(blocks) and blocks[stop].joint >= depth:
        stop += 1
    return range(start, stop)


def _extend_to_siblings(
    page: list[_BlockCoverage], span: range, depth: int, site_wide_threshold: float
) -> range:
    """Extend ``span`` over adjacent siblings that also contain non-repeated paragraphs or headings.

    Siblings entirely in the ``FURNITURE`` zone do not stop the extension. A top-level element that
    starts with a heading is considered complete and is not extended.
    """
    blocks = [cov.block for cov in page]
    parent = _find_enclosing_element(blocks, span, depth - 1)
    if blocks[span.start].heading and len(parent) == len(page):
        return span

    def continues_article(sibling: range) -> bool:
        candidates = [page[i] for i in sibling if blocks[i].zone != FURNITURE]
        non_repeated = (
            cov.block for cov in candidates if cov.n_pages < site_wide_threshold
        )
        prose = (block for block in non_repeated if not block.is_link)
        return not candidates or any(
            block.depth == depth - bool(block.heading) for block in prose
        )

    starts = [i for i in parent if i == parent.start or blocks[i].joint < depth]
    siblings = [range(*bounds) for bounds in pairwise([*starts, parent.stop])]
    span_index = siblings.index(span)
    before = reversed(siblings[:span_index])
    after = siblings[span_index + 1 :]
    parts = [
        span,
        *takewhile(continues_article, before),
        *takewhile(continues_article, after),
    ]
    return range(min(part.start for part in parts), max(part.stop for part in parts))


def _remove_repeated_runs(
    cov: _BlockCoverage, min_pages: float, run_length: int
) -> str:
    """Strip runs of at least ``run_length`` words found on ``min_pages`` or more pages from a block."""
    if cov.n_repeated < run_length or cov.cover.max() < min_pages:
        return cov.block.text
    words = split_words(cov.block.text)
    is_repeated = cov.cover[1:] >= min_pages
    keep_mask = np.ones(len(words), bool)
    for start, end in np.flatnonzero(np.diff(is_repeated, prepend=0, append=0)).reshape(
        -1, 2
    ):
        is_phrase = sum(map(len, words[start:end])) < PHRASE_CHARACTERS
        keep_mask[start:end] = is_phrase or end - start < run_length
    return "".join(compress(words, keep_mask)).rstrip()

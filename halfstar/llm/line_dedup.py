"""Remove boilerplate lines shared by many documents, such as footers, menus and disclaimers.

Line hashes are added to a ``LineIndex`` in batches. Lines are dropped based on duplicates across
the whole index, so the result is independent of batch boundaries and order.
To process a growing corpus incrementally, reuse the index and add only the new documents::

    index = LineIndex(spark, folder)
    index.add(hash_lines(new_docs))
    cleaned = remove_common_lines(new_docs, index)
"""

import math
from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    get,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    xxhash64,
)

from halfstar.llm.batches import sanitize_text
from halfstar.llm.sorted_runs import (
    HASH_COLUMNS,
    LOCATION_COLUMNS,
    SORTED_BUCKET_SCAN_CONF,
    LineIndex,
)
from halfstar.operators.joins import lookup
from halfstar.session import scoped_settings, get_shuffle_partitions
from halfstar.sources.workspace import Scratch, materialize

MIN_KEY_LENGTH = 20
MIN_DOCUMENTS = 3
N_BATCHES = 4
BUCKET_LINES = 4_000_000

ROW_KEY = ("doc_id", "text_hash")


def deduplicate_lines(
    docs: DataFrame,
    min_length: int = MIN_KEY_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Drop common lines and return each row's ``doc_id``, ``text``, ``n_lines`` and ``n_dropped``.

    Text is split on line feeds. A line's key is built by trimming ASCII whitespace and lowercasing
    A-Z; keys are compared by 128-bit hash. If a key has at least ``min_length`` code points and
    occurs under at least ``min_documents`` ids, its lines are dropped from all but the largest id.

    Null or empty text counts as one empty line, and long texts are never truncated. Rows that share
    an id count as one document but are each returned; a null id sorts below all others. Other
    columns are ignored, and empty input produces empty output. ``n_batches`` affects only
    performance, never the result.
    """
    spark = docs.sparkSession
    with Scratch(spark) as scratch:
        lines = scratch.keep(hash_lines(docs, min_length))
        n_buckets = max(
            math.ceil(lines.count() / BUCKET_LINES), get_shuffle_partitions(spark)
        )
        index = LineIndex(spark, scratch.new_path(), n_buckets)
        for batch in range(n_batches):
            index.add(lines.filter(pmod(xxhash64(*ROW_KEY), lit(n_batches)) == batch))
        return remove_common_lines(docs, index, min_documents)


def hash_lines(docs: DataFrame, min_length: int = MIN_KEY_LENGTH) -> DataFrame:
    """Return ``LineIndex`` rows (hash and location) for lines whose key meets ``min_length``."""
    lines = _with_row_key(docs).select(
        *ROW_KEY, posexplode(_split_lines()).alias("line_no", "line")
    )
    stripped = btrim("line", lit(whitespace))
    key = translate(stripped, ascii_uppercase, ascii_lowercase)
    keyed = lines.filter(length(stripped) >= min_length).select(
        *LOCATION_COLUMNS, key.alias("key")
    )
    hash_cols = (xxhash64(lit(name), "key").alias(name) for name in HASH_COLUMNS)
    return keyed.select(*hash_cols, *LOCATION_COLUMNS)


def remove_common_lines(
    docs: DataFrame, index: LineIndex, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Deduplicate the lines of ``docs`` against the whole index, as in ``deduplicate_lines``.

    Rows that have not been added to the index keep all their lines.
    """
    with Scratch(docs.sparkSession) as scratch, scoped_settings(
        docs.sparkSession, SORTED_BUCKET_SCAN_CONF
    ):
        duplicates = scratch.keep(index.repeated())
        by_hash = (
            duplicates.select(*HASH_COLUMNS, "doc_id").distinct().groupBy(*HASH_COLUMNS)
        )
        doc_counts = by_hash.agg(
            count("*").alias("n_documents"), F.max("doc_id").alias("keeper")
        )
        common_hashes = scratch.keep(
            doc_counts.filter(col("n_documents") >= min_documents)
        )
        matched = lookup(
            duplicates, common_hashes, *HASH_COLUMNS, how="inner", salt_by=duplicates
        )
        dropped_by_row = matched.filter(
            ~col("doc_id").eqNullSafe(col("keeper"))
        ).groupBy(*ROW_KEY)
        dropped_line_nos = materialize(
            dropped_by_row.agg(collect_set("line_no").alias("lost"))
        )

    keyed_docs = _with_row_key(docs)
    joined = lookup(keyed_docs, dropped_line_nos, *ROW_KEY, salt_by=keyed_docs).select(
        "doc_id", _split_lines().alias("lines"), coalesce("lost", array()).alias("lost")
    )
    kept_line_nos = array_except(sequence(lit(0), size("lines") - 1), "lost")
    return joined.select(
        "doc_id",
        array_join(transform(kept_line_nos, lambda n: get("lines", n)), "\n").alias(
            "text"
        ),
        size("lines").cast("bigint").alias("n_lines"),
        size("lost").cast("bigint").alias("n_dropped"),
    )


def _with_row_key(docs: DataFrame) -> DataFrame:
    """Select id and text, adding ``text_hash`` to distinguish rows with null or duplicate ids."""
    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    return texts.withColumn("text_hash", xxhash64("text"))


def _split_lines() -> Column:
    return split("text", "\n")

"""Small test corpora. All text is synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from halfstar.sources.tables import create_literal_df

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

SYLLABLES = {
    "aa": "ka lo mi tu ra ne sho pa".split(),
    "bb": "brü schw ung keit ä pf er ich".split(),
    "cc": "eau qué oi ment ç lè aux ier".split(),
}

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "_salt _text_digest band bar block blocks bucket cell cluster copy count digest distance "
    "doc_key draw entry fingerprint found held_out high host key kinds lang_pred line lines lost "
    "low n_tokens notices part point position rank rewritten root row rows score secret secrets "
    "shard text_hash token turn words"
).split()


def generate_text(n_words, seed, lang="aa"):
    """Generate text in a synthetic language, deterministically for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


LONG_TEXT = generate_text(150_000, seed="long")

# Nulls, blanks, non-ASCII text, very long texts and words, duplicate rows and duplicate IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "12 + 34 = 46"),
    (5, "ÉTÉ Straße İstanbul Kelvin 日本語 😀\x00 a b"),
    (6, LONG_TEXT),
    (7, "x" * 20_000),
    (8, generate_text(40, seed=8)),
    (8, generate_text(40, seed=8)),
    (9, generate_text(40, seed=9)),
    (9, generate_text(40, seed=99)),
    (None, generate_text(40, seed=10)),
    (None, None),
    (-(2**63), "One"),
    (2**63 - 1, "two WORDS"),
]


def documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)`` rows."""
    padded = [(*row, None, None, None)[:5] for row in rows]
    return create_literal_df(spark, padded, DOCUMENT_SCHEMA)


def make_embeddings_df(spark, rows):
    return create_literal_df(spark, rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")


def with_clashing_columns(table):
    names = (name for name in COLLIDING_COLUMN_NAMES if name not in table.columns)
    return table.withColumns(dict.fromkeys(names, lit("extra")))


def read_stored_rows(data_dir, table_name, *columns):
    """Read the given columns of a Parquet table as tuples without Spark."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))

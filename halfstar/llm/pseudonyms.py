"""Replace PII with keyed, format-preserving pseudonyms using only built-in Spark functions.

A pseudonym depends only on the key and the value. Equal values therefore map consistently across
documents without a lookup table or shuffle, and distinct values stay distinct.

The key is passed to tasks as the data of a scalar subquery. As a literal it would appear in
every query plan and be persisted in the event log.
"""

import uuid
from collections.abc import Callable, Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    explode,
    flatten,
    lit,
    nvl2,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
)

from halfstar.functions.columns import ColumnOrName, as_column
from halfstar.llm.expressions import let
from halfstar.llm.feistel import permute
from halfstar.llm.personal_formats import (
    FORMATS,
    WORD_CHARACTER,
    Format,
    as_match_segment,
    replace_matches,
)

# Prefilter: every format contains one of these characters, so text without them can be skipped.
CANDIDATE_HINT_PATTERN = r"[0-9@]"
# No value starts inside a word. Checking this once avoids trying every format at most positions.
OUTSIDE_WORD_PATTERN = f"(?<!{WORD_CHARACTER})"


def pseudonymize(
    docs: DataFrame,
    key: str,
    formats: Sequence[Format] = FORMATS,
    inverse: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id``, pseudonymized ``text`` and the ``kinds`` replaced, in order.

    Matches that fail validation are left unchanged. Null text stays null and has no kinds, and
    text is never truncated. Duplicate rows and null ids are preserved, other columns are dropped,
    and empty input produces empty output.

    With ``inverse``, the same key restores the original values, with some caveats. Dates get
    standard zero padding, those with slashes or hyphens are parsed month-first where possible,
    "Sept" is restored as "Sep", and "May" before a space is treated as a full month name. A card
    number next to other four-digit groups is restored only if no other four consecutive groups
    pass the Luhn check, before or after pseudonymization.
    """
    keyed_df = docs.select(
        "doc_id", "text", _build_key_digest(docs, key).alias("secret")
    )
    rewritten = _prevent_inlining(
        with_pseudonyms("text", col("secret"), formats, inverse)
    )
    return keyed_df.select("doc_id", rewritten.alias("rewritten")).select(
        "doc_id", "rewritten.*"
    )


def replace_personal_data(
    docs: DataFrame, key: str, formats: Sequence[Format] = FORMATS
) -> DataFrame:
    """Rewrite ``text`` as ``pseudonymize`` does, preserving all rows and other columns."""
    secret_col = f"secret_{uuid.uuid4().hex}"
    text = _prevent_inlining(with_pseudonyms("text", col(secret_col), formats)["text"])
    return (
        docs.withColumn(secret_col, _build_key_digest(docs, key))
        .withColumn("text", text)
        .drop(secret_col)
    )


def with_pseudonyms(
    text: ColumnOrName, secret: Column, formats: Sequence[Format], inverse: bool = False
) -> Column:
    """Build the column expression used by ``pseudonymize``: a struct of ``text`` and ``kinds``."""
    text = as_column(text).cast("string")
    pattern = f"{OUTSIDE_WORD_PATTERN}(?:{'|'.join(fmt.in_text for fmt in formats)})"
    matches = regexp_extract_all(text, lit(pattern), 0)
    candidates = when(text.rlike(CANDIDATE_HINT_PATTERN), matches).otherwise(array())

    def pseudonymize_segment(segment: Column) -> Column:
        return _pseudonymize_value(
            segment["text"], segment["is_value"], secret, formats, inverse
        )

    def pseudonymize_match(match: Column) -> Column:
        segments = coalesce(
            *(fmt.pieces(match) for fmt in formats), array(as_match_segment(match))
        )
        return transform(segments, pseudonymize_segment)

    def build_result(match_segments: Column) -> Column:
        replacements = transform(
            match_segments, lambda segments: array_join(segments["value"], "")
        )
        new_text = when(
            size(match_segments) > 0, replace_matches(text, pattern, replacements)
        ).otherwise(text)
        kinds = array_compact(flatten(match_segments)["kind"])
        return struct(new_text.alias("text"), kinds.alias("kinds"))

    return let(transform(candidates, pseudonymize_match), build_result)


def _build_key_digest(docs: DataFrame, key: str) -> Column:
    """Return the key's SHA-256 digest as a scalar subquery, keeping it out of query plans."""
    if not key:
        raise ValueError("Pseudonyms need a key")
    return docs.sparkSession.sql(
        "VALUES (?)", [sha256(key.encode()).hexdigest()]
    ).scalar()


def _prevent_inlining(value: Column) -> Column:
    """Stop Spark from inlining the value into a downstream Python UDF, where evaluation fails."""
    return explode(array(value))


def _pseudonymize_value(
    value: Column,
    is_candidate: Column,
    secret: Column,
    formats: Sequence[Format],
    inverse: bool,
) -> Column:
    """Return the ``kind`` and pseudonymized ``value``, or null and the original if invalid."""

    def apply_format(format_index: Column) -> Column:
        def dispatch(func: Callable[[Format], Column | str]) -> Column:
            return coalesce(
                *(when(format_index == i, func(fmt)) for i, fmt in enumerate(formats))
            )

        kind = dispatch(lambda fmt: fmt.kind)
        digits = let(
            dispatch(lambda fmt: fmt.encode(value)),
            lambda encoded: permute(
                encoded["digit"], encoded["radix"], secret, kind, inverse
            ),
        )
        pseudonym = let(
            digits, lambda permuted: dispatch(lambda fmt: fmt.decode(value, permuted))
        )
        return struct(
            kind.alias("kind"), nvl2(format_index, pseudonym, value).alias("value")
        )

    matching_indices = (
        when(
            value.rlike(f"^(?:{fmt.pattern})$"), when(fmt.is_valid(value), format_index)
        )
        for format_index, fmt in enumerate(formats)
    )
    return let(when(is_candidate, coalesce(*matching_indices)), apply_format)

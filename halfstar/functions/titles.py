"""Column expressions for parsing movie titles of the form ``Name (1995)``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)

from halfstar.functions.columns import ColumnOrName

# Every code point with the Unicode White_Space property.
WHITE_SPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, WHITE_SPACE_CODE_POINTS))

# A title's year suffix: a space, then parentheses containing only digits, spaces and hyphens.
YEAR_SUFFIX_PATTERN = r" \(([0-9 \-]*)\)\z"
YEAR_DIGITS = 4


def trim_title(title: ColumnOrName = "title") -> Column:
    """Trim leading and trailing whitespace, including tabs and non-breaking spaces."""
    return btrim(title, lit(WHITE_SPACE))


def title_name(title: ColumnOrName = "title") -> Column:
    """Return the title without its year suffix, or null if it has no such suffix."""
    trimmed = trim_title(title)
    name = regexp_replace(trimmed, YEAR_SUFFIX_PATTERN, "")
    return when(trimmed.rlike(YEAR_SUFFIX_PATTERN), name)


def extract_year_token(title: ColumnOrName = "title") -> Column:
    """Extract the text in the year suffix, such as ``2005-2007``, or null if there is no suffix."""
    trimmed = trim_title(title)
    token = regexp_extract(trimmed, YEAR_SUFFIX_PATTERN, 1)
    return when(trimmed.rlike(YEAR_SUFFIX_PATTERN), token)


def is_year_range(token: ColumnOrName) -> Column:
    """Check whether a year token is too long to be a single year."""
    return length(token) > YEAR_DIGITS


def range_start(token: ColumnOrName) -> Column:
    """Return the part of a year token before its first hyphen."""
    return substring_index(token, "-", 1)


def year_text(token: Column) -> Column:
    """Return the release year as a string: the start of a range, otherwise the whole token."""
    return when(is_year_range(token), range_start(token)).otherwise(token)


def release_year(title: ColumnOrName = "title") -> Column:
    """Parse the release year from a title, or return null if it is missing or not an integer."""
    return year_text(extract_year_token(title)).try_cast("int")

"""Column expressions for pipe-delimited genre lists."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    array_size,
    coalesce,
    lit,
    sort_array,
    split,
)

from halfstar.functions.columns import ColumnOrName

GENRE_SEPARATOR_PATTERN = r"\|"


def genre_pieces(genres: ColumnOrName = "genres") -> Column:
    """Split a genre list into its raw entries, including empty strings and duplicates."""
    return split(genres, GENRE_SEPARATOR_PATTERN)


def genre_count(genres: ColumnOrName = "genres") -> Column:
    """Count the genre rows a rating explodes into: one per entry, or one if the list is null."""
    return coalesce(array_size(genre_pieces(genres)), lit(1))


def distinct_genres(genres: ColumnOrName = "genres") -> Column:
    """Return the distinct, non-empty genres in a list, sorted by code point."""
    return sort_array(array_distinct(array_remove(genre_pieces(genres), "")))

"""Raw snapshots: headerless, ``::``-delimited UTF-8 text files with no quoting.

The files are read as lines and split manually, because Spark's CSV reader would interpret quotes
in titles and drop anything after an extra separator.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    get,
    inline,
    lit,
    split,
    split_part,
    struct,
    when,
)

from halfstar.functions.parsing import parse_decimal, parse_integer
from halfstar.functions.ratings import RATING_COLUMNS

FIELD_SEPARATOR = "::"
LINE_SCHEMA = "line STRING"
MOVIE_COLUMNS = ("movie_id", "title", "genres")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or a directory of text files, into a ``line`` column."""
    return spark.read.schema(LINE_SCHEMA).text(path)


def write_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write the ``line`` column verbatim to text files and read them back."""
    lines.select("line").write.text(path)
    return read_lines(lines.sparkSession, path)


def has_rating_fields() -> Column:
    """Check whether ``line`` has exactly the four fields of a rating."""
    return array_size(split("line", FIELD_SEPARATOR)) == len(RATING_COLUMNS)


def has_movie_fields() -> Column:
    """Check whether ``line`` has enough separators for an id, a title and a genre list."""
    return array_size(_movie_fields()) == len(MOVIE_COLUMNS)


def with_rating_fields(lines: DataFrame) -> DataFrame:
    """Add the four typed rating columns, which are null unless the line has exactly four fields."""
    fields = col("fields")
    has_expected_fields = array_size(fields) == len(RATING_COLUMNS)
    parsers = (parse_integer, parse_integer, parse_decimal, parse_integer)
    typed_columns = [
        when(has_expected_fields, parse(get(fields, index))).alias(name)
        for index, (name, parse) in enumerate(zip(RATING_COLUMNS, parsers))
    ]
    # A generator blocks predicate pushdown, so filtering on a field does not parse it again.
    inlined_columns = inline(array(struct(*typed_columns)))
    split_lines = lines.withColumn("fields", split("line", FIELD_SEPARATOR))
    return split_lines.select(*lines.columns, inlined_columns)


def split_movie_lines(lines: DataFrame) -> DataFrame:
    """Add the three movie fields as strings. Missing ones are empty; extras stay in ``genres``."""
    fields = _movie_fields()
    return lines.withColumns(
        {
            name: coalesce(get(fields, index), lit(""))
            for index, name in enumerate(MOVIE_COLUMNS)
        }
    )


def with_movie_fields(lines: DataFrame) -> DataFrame:
    """Add a typed ``movie_id`` and the verbatim ``title`` and ``genres`` to each line."""
    return split_movie_lines(lines).withColumn(
        "movie_id", parse_integer(col("movie_id"))
    )


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse lines with exactly four fields into typed rows. Non-numeric fields become null."""
    return with_rating_fields(lines.filter(has_rating_fields())).select(*RATING_COLUMNS)


def parse_movies(lines: DataFrame) -> DataFrame:
    """Parse every line into a typed row, including blank and duplicate lines."""
    return with_movie_fields(lines).select(*MOVIE_COLUMNS)


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse a ``user_id::movie_id::rating::ts`` file."""
    return parse_ratings(read_lines(spark, path))


def scan_movie_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read a ratings file's movie ids with fast, lenient parsing, for hot key detection."""
    movie_id_field = split_part("line", lit(FIELD_SEPARATOR), lit(2))
    return read_lines(spark, path).select(
        movie_id_field.try_cast("bigint").alias("movie_id")
    )


def read_movies(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse a ``movie_id::title::genres`` file."""
    return parse_movies(read_lines(spark, path))


def _movie_fields() -> Column:
    return split("line", FIELD_SEPARATOR, len(MOVIE_COLUMNS))

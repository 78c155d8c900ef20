"""Jobs that parse raw ``::``-delimited lines into typed tables.

The ``load_`` jobs read text files. The others read raw lines from landing tables.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, replace

from halfstar.operators.cleaning import with_movies
from halfstar.session import run_concurrently
from halfstar.sources import text_files
from halfstar.sources.tables import SiteTables, write_table
from halfstar.sources.workspace import materialize


def load_ratings_file(
    spark: SparkSession, ratings_file: str, out_dir: str
) -> DataFrame:
    """Load a ratings file into a typed table and quarantine lines without exactly four fields."""
    lines = text_files.read_lines(spark, ratings_file)
    malformed_lines = lines.filter(~text_files.has_rating_fields())
    ratings, _ = run_concurrently(
        spark,
        (
            partial(write_table, text_files.parse_ratings(lines), f"{out_dir}/ratings"),
            partial(text_files.write_lines, malformed_lines, f"{out_dir}/quarantine"),
        ),
    )
    return ratings


def load_movies_file(spark: SparkSession, movies_file: str, out_dir: str) -> DataFrame:
    """Load a movies file into a typed table, preserving every line and all title text."""
    return write_table(text_files.read_movies(spark, movies_file), f"{out_dir}/movies")


def load_joined_snapshot(
    spark: SparkSession, ratings_file: str, movies_file: str, out_dir: str
) -> DataFrame:
    """Left join ratings to movie titles and genres and write the result as one table.

    A movie listed twice in the movies file duplicates its ratings. Ratings with no matching movie
    get a null title and null genres.
    """
    ratings = text_files.read_ratings(spark, ratings_file)
    movies = materialize(text_files.read_movies(spark, movies_file))
    joined = with_movies(
        ratings, movies, salt_by=text_files.scan_movie_ids(spark, ratings_file)
    )
    return write_table(joined, f"{out_dir}/snapshot")


def scan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ratings landing table into typed rows without writing them."""
    return text_files.parse_ratings(SiteTables(spark, data_dir).table("rating_lines"))


def scan_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the movies landing table into typed rows without writing them."""
    return text_files.parse_movies(SiteTables(spark, data_dir).table("movie_lines"))


def movie_line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each movie line into three named string fields, without casting."""
    return text_files.split_movie_lines(
        SiteTables(spark, data_dir).table("movie_lines")
    ).drop("line")


def rating_line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating line's typed fields and line number, to trace nulls back to the file."""
    return text_files.with_rating_fields(
        SiteTables(spark, data_dir).table("rating_lines")
    ).drop("line")


def tab_separated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert rating lines to TSV for tools that only support single-character delimiters."""
    tsv_line = replace("line", lit(text_files.FIELD_SEPARATOR), lit("\t"))
    return (
        SiteTables(spark, data_dir).table("rating_lines").withColumn("line", tsv_line)
    )

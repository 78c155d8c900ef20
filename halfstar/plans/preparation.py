"""Jobs that clean the rating log and movie catalog, and expose individual steps for inspection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from halfstar.functions import titles
from halfstar.functions.dates import utc_time
from halfstar.operators import cleaning
from halfstar.operators.summaries import movie_age
from halfstar.sources.tables import SiteTables, write_table
from halfstar.sources.workspace import new_temp_path


def clean_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ratings exploded by genre, with rating year, trimmed title and release year."""
    tables = SiteTables(spark, data_dir)
    out_dir = out_dir or new_temp_path(spark, "clean_ratings")
    return write_table(
        cleaning.clean(tables.log, tables.movies), f"{out_dir}/clean_ratings"
    )


def movie_release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each movie's name and release year from its title."""
    catalog_df = cleaning.clean_catalog(SiteTables(spark, data_dir).movies)
    return catalog_df.select(
        "movie_id", "title", titles.title_name().alias("name"), "release_year"
    )


def cleaned_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog with trimmed titles and parsed release years."""
    return cleaning.clean_catalog(SiteTables(spark, data_dir).movies)


def movie_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movie features, dropping the title after extracting the release year."""
    return cleaned_catalog(spark, data_dir).drop("title")


def joined_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each rating with its movie's title and genre list."""
    tables = SiteTables(spark, data_dir)
    return cleaning.with_movies(tables.log, tables.movies)


def rating_genre_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each rating into one row per genre of its movie."""
    tables = SiteTables(spark, data_dir)
    return cleaning.genre_rows(tables.log, tables.movies)


def rating_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each rating's epoch seconds to a UTC timestamp."""
    ratings_df = SiteTables(spark, data_dir).log
    return ratings_df.select(
        "user_id", "movie_id", "ts", utc_time("ts").alias("rated_at")
    )


def rating_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the UTC year to each rating."""
    return cleaning.with_rating_year(SiteTables(spark, data_dir).log)


def ratings_with_movie_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the movie's age in years at the time of each rating."""
    tables = SiteTables(spark, data_dir)
    ratings_df = cleaning.with_rating_year(tables.log)
    joined_df = cleaning.with_movies(ratings_df, cleaning.clean_catalog(tables.movies))
    return joined_df.select(*tables.log.columns, movie_age().alias("movie_age"))


def trimmed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each title and flag those that had leading or trailing whitespace."""
    trimmed = titles.trim_title()
    return SiteTables(spark, data_dir).movies.select(
        "movie_id",
        trimmed.alias("title"),
        (trimmed != col("title")).alias("was_padded"),
    )


def title_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each title into its name and the year token in its trailing parentheses."""
    return SiteTables(spark, data_dir).movies.select(
        "movie_id",
        "title",
        titles.title_name().alias("name"),
        titles.extract_year_token().alias("token"),
    )


def title_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length of each title and year token to detect overly long values."""
    return title_parts(spark, data_dir).select(
        "movie_id",
        length("title").alias("title_length"),
        length("token").alias("token_length"),
    )


def year_range_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the substring before the first hyphen of each year token."""
    range_start = titles.range_start("token").alias("range_start")
    return title_parts(spark, data_dir).select("movie_id", "token", range_start)


def year_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag year tokens treated as ranges and extract the text to parse as the year."""
    return title_parts(spark, data_dir).select(
        "movie_id",
        titles.is_year_range("token").alias("is_range"),
        titles.year_text(col("token")).alias("year_text"),
    )

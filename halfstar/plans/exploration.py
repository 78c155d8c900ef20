"""Jobs that profile the full log, including invalid rows, counting each rating once per genre."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit

from halfstar.operators import profile, quality
from halfstar.operators.cleaning import clean
from halfstar.operators.joins import bounded_tasks, combine_summaries, union_all
from halfstar.sources.tables import SiteTables, write_table, write_tables
from halfstar.sources.workspace import materialize, new_temp_path


def exploration_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all exploration tables; return counts by rating, rating/release year and genre."""
    tables = SiteTables(spark, data_dir)
    out_dir = out_dir or new_temp_path(spark, "exploration_report")
    with bounded_tasks(tables.log):
        written_tables = write_tables(
            profile.exploration_tables(tables.log, tables.movies), out_dir
        )
    labels = {
        "rating": format_string("%.2f", "rating"),
        "rating_year": col("rating_year").cast("string"),
        "release_year": col("release_year").cast("string"),
        "genre": col("genre"),
    }
    sections = union_all(
        written_tables[f"{name}_frequency"].select(
            lit(name).alias("section"), label.alias("label"), "n"
        )
        for name, label in labels.items()
    )
    # Re-aggregate because distinct off-scale ratings can round to the same two-decimal label.
    return sections.groupBy("section", "label").agg(F.sum("n").alias("n"))


def rating_quality_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count violations of each data quality rule and write the failing rows."""
    tables = SiteTables(spark, data_dir)
    out_dir = out_dir or new_temp_path(spark, "rating_quality_audit")
    violations = write_table(
        quality.find_rule_violations(tables.log, tables.movies), f"{out_dir}/offenders"
    )
    n_rows = lit(tables.log.count()).cast("bigint")
    return quality.failures_per_rule(violations).withColumn("n_rows", n_rows)


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the joined ratings: rows, columns, distinct users and movies, and year ranges."""
    movie_counts = materialize(_load_movie_counts(spark, data_dir, "rating_year"))
    id_counts = profile.distinct_counts(SiteTables(spark, data_dir).log, movie_counts)
    return combine_summaries(
        profile.shape(movie_counts), id_counts, profile.year_ranges(movie_counts)
    )


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, columns and genre-exploded rows of the joined ratings."""
    return profile.shape(_load_movie_counts(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of users and movies in the rating log."""
    rating_log = SiteTables(spark, data_dir).log
    return profile.distinct_counts(rating_log, rating_log)


def year_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum rating year and release year."""
    return profile.year_ranges(_load_movie_counts(spark, data_dir, "rating_year"))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and missing value count of each column in the joined ratings."""
    tables = SiteTables(spark, data_dir)
    return profile.missing_values(tables.log, tables.movies)


def cleaned_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data types and missing value counts after cleaning, exposing unparseable years."""
    tables = SiteTables(spark, data_dir)
    return profile.missing_values(clean(tables.log, tables.movies))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first twelve joined ratings in a deterministic order."""
    tables = SiteTables(spark, data_dir)
    return profile.preview(tables.log, tables.movies)


def top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most rated movies with their titles."""
    return profile.most_active(_load_movie_counts(spark, data_dir), "movie_id", "title")


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most active users."""
    return profile.most_active(ratings_per_user(spark, data_dir), "user_id")


def movie_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of rating counts per movie with 30 logarithmic bins."""
    return profile.log_histogram(_load_movie_counts(spark, data_dir), "movie_id")


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of rating counts per user with 30 logarithmic bins."""
    return profile.log_histogram(ratings_per_user(spark, data_dir), "user_id")


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count genre-exploded rows and ratings per user."""
    tables = SiteTables(spark, data_dir)
    return profile.count_by_user(tables.log, tables.movies)


def ratings_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count genre-exploded rows and ratings per rated movie, and include its title."""
    return _load_movie_counts(spark, data_dir).select(
        "movie_id", "title", "n", "n_ratings"
    )


def movies_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all rated movies by genre-exploded row count, descending."""
    return profile.sort_by_count_desc(_load_movie_counts(spark, data_dir), "movie_id")


def rating_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each rating value."""
    return profile.rating_frequency(_load_movie_counts(spark, data_dir, "rating"))


def ratings_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count genre-exploded rows per rating year, sorted by count descending."""
    return profile.rating_year_frequency(
        _load_movie_counts(spark, data_dir, "rating_year")
    )


def ratings_per_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count genre-exploded rows per release year, sorted by year."""
    return profile.release_year_frequency(_load_movie_counts(spark, data_dir))


def ratings_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per genre, sorted by count descending."""
    return profile.sort_by_count_desc(
        profile.genre_frequency(_load_movie_counts(spark, data_dir)), "genre"
    )


def genre_frequency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings and rated movies per genre, and rank genres by ascending frequency."""
    genre_counts = profile.genre_frequency(_load_movie_counts(spark, data_dir))
    return profile.with_frequency_level(genre_counts, "genre")


def _load_movie_counts(
    spark: SparkSession, data_dir: str, *group_keys: str
) -> DataFrame:
    tables = SiteTables(spark, data_dir)
    return profile.count_by_movie(tables.log, tables.movies, *group_keys)

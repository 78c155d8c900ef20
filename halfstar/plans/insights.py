"""Jobs that aggregate valid ratings by movie, user, year and genre, exactly or with sketches."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import sketches, summaries
from halfstar.operators.cleaning import valid_events
from halfstar.operators.drift import monthly_drift
from halfstar.operators.history import running_means
from halfstar.sources.tables import SiteTables


def movie_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ratings per movie, including unrated movies and those missing from the catalog."""
    tables = SiteTables(spark, data_dir)
    return summaries.summarize_movies(tables.ratings, tables.movies)


def user_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's activity, mean rating and mean absolute deviation from movie means."""
    return summaries.summarize_users(SiteTables(spark, data_dir).ratings)


def yearly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume, users, newly rated movies and rating statistics by year."""
    return summaries.summarize_years(SiteTables(spark, data_dir).ratings)


def genre_trend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's volume, share, rank and mean rating by year."""
    tables = SiteTables(spark, data_dir)
    return summaries.summarize_genre_years(tables.ratings, tables.movies)


def feed_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly feed drift from training in rating, genre and release year distributions."""
    tables = SiteTables(spark, data_dir)
    return monthly_drift(tables.ratings, valid_events(tables.feed), tables.movies)


def rating_by_movie_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ratings by release decade and movie age at rating time."""
    tables = SiteTables(spark, data_dir)
    return summaries.summarize_movie_ages(tables.ratings, tables.movies)


def popularity_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the long tail as the share of ratings in each movie and user activity decile."""
    return summaries.summarize_by_entity(
        SiteTables(spark, data_dir).ratings, summaries.activity_deciles
    )


def genre_pair_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts, lift and mean rating for each genre pair."""
    tables = SiteTables(spark, data_dir)
    return summaries.summarize_genre_pairs(tables.ratings, tables.movies)


def point_in_time_rating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rating, compute the movie and user count and mean over strictly earlier ratings."""
    return running_means(SiteTables(spark, data_dir).ratings)


def approx_distinct_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and movies per genre and year, per genre, per year and overall."""
    tables = SiteTables(spark, data_dir)
    return sketches.estimate_audience(tables.ratings, tables.movies)


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the rating counts per user and per movie."""
    return summaries.summarize_by_entity(
        SiteTables(spark, data_dir).ratings, sketches.estimate_activity
    )


def approx_frequent_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each year's ten most rated movies and their counts."""
    return sketches.estimate_frequent_movies(SiteTables(spark, data_dir).ratings)

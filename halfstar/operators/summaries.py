"""Descriptive summaries of valid ratings by movie, user, year, genre and popularity."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    lit,
    percentile,
    pmod,
    posexplode,
    rank,
    sqrt,
    try_divide,
    try_subtract,
)

from halfstar.functions.dates import utc_date
from halfstar.functions.genres import distinct_genres
from halfstar.functions.ratings import is_whole_star
from halfstar.operators.cleaning import (
    clean_catalog,
    with_movies_unsalted,
    explode_totals_by_genre,
    with_rating_year,
)
from halfstar.operators.joins import repartition_with_salt, lookup, union_all
from halfstar.operators.ranking import with_position
from halfstar.session import run_concurrently
from halfstar.sources.workspace import materialize

ENTITY_KEYS = {"movie": "movie_id", "user": "user_id"}


def rating_totals(ratings: DataFrame, *keys: str) -> DataFrame:
    """Compute the count ``n`` and the sum ``total`` of the ratings per key."""
    return ratings.groupBy(*keys).agg(
        count("*").alias("n"), F.sum("rating").alias("total")
    )


def pooled_mean() -> Column:
    """Return the mean rating over a group of ``rating_totals`` rows."""
    return F.sum("total") / F.sum("n")


def explode_by_entity(ratings: DataFrame, *keep_cols: str) -> DataFrame:
    """Unpivot each row into a movie row and a user row, with ``kind`` and ``entity_id`` columns."""
    df = ratings.select(
        *keep_cols, *(col(key).alias(kind) for kind, key in ENTITY_KEYS.items())
    )
    return df.unpivot(list(keep_cols), list(ENTITY_KEYS), "kind", "entity_id")


def summarize_by_entity(
    ratings: DataFrame, summarize: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """Run ``summarize(ratings, key)`` for movies and users; union the results with a ``kind``."""
    jobs = [partial(summarize, ratings, key) for key in ENTITY_KEYS.values()]
    tables = zip(ENTITY_KEYS, run_concurrently(ratings.sparkSession, jobs))
    return union_all(
        table.select(lit(kind).alias("kind"), "*") for kind, table in tables
    )


def summarize_movies(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute counts, mean, exact median, stddev and time span per catalogued or rated movie.

    The median is computed from counts per rating value, so it needs at most ten rows per movie.
    """
    value_counts = ratings.groupBy("movie_id", "rating").agg(
        count("*").alias("n"),
        F.sum("rating").alias("total"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    sum_sq_deviations = (
        F.sum(col("total") * col("rating")) - F.sum("total") * pooled_mean()
    )
    rating_stats = value_counts.groupBy("movie_id").agg(
        F.sum("n").alias("n"),
        pooled_mean().alias("mean_rating"),
        percentile("rating", 0.5, col("n")).alias("median_rating"),
        sqrt(try_divide(sum_sq_deviations, F.sum("n") - 1)).alias("sd_rating"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    user_counts = ratings.groupBy("movie_id").agg(
        count_distinct("user_id").alias("n_users")
    )
    catalog_movies = catalog.select("movie_id", lit(True).alias("catalogued"), "title")
    return (
        catalog_movies.join(
            rating_stats.join(user_counts, "movie_id"), "movie_id", "full"
        )
        .fillna({"catalogued": False, "n": 0, "n_users": 0})
        .select(
            "movie_id",
            "catalogued",
            "title",
            "n",
            "n_users",
            "mean_rating",
            "median_rating",
            "sd_rating",
            "first_ts",
            "last_ts",
        )
    )


def summarize_users(ratings: DataFrame) -> DataFrame:
    """Compute each user's activity, mean rating and mean absolute deviation from movie means.

    Days and movies are counted separately: two distinct counts in one aggregate triple its rows.
    """
    movie_means = materialize(
        ratings.groupBy("movie_id").agg(avg("rating").alias("movie_mean"))
    )
    joined = lookup(ratings, movie_means, "movie_id", salt_by=ratings).withColumn(
        "distance", F.abs(col("rating") - col("movie_mean"))
    )
    deviations = (
        repartition_with_salt(joined, "user_id", salt_by=ratings)
        .groupBy("user_id")
        .agg(
            count_distinct("movie_id").alias("n_movies"),
            avg("distance").alias("mean_distance"),
        )
    )
    activity = (
        repartition_with_salt(ratings, "user_id", salt_by=ratings)
        .groupBy("user_id")
        .agg(
            count("*").alias("n"),
            count_distinct(utc_date("ts")).alias("active_days"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            avg("rating").alias("mean_rating"),
            avg(is_whole_star().cast("int")).alias("whole_star_share"),
        )
    )
    return lookup(activity, deviations, "user_id", how="inner").select(
        "user_id",
        "n",
        "n_movies",
        "active_days",
        "first_ts",
        "last_ts",
        "mean_rating",
        "whole_star_share",
        "mean_distance",
    )


def summarize_years(ratings: DataFrame) -> DataFrame:
    """Compute volume, active and new users, newly rated movies and rating statistics per year."""
    df = with_rating_year(ratings)
    user_years = df.groupBy("user_id", "rating_year").agg(
        count("*").alias("n"),
        F.sum("rating").alias("total"),
        count_if(is_whole_star()).alias("n_whole"),
    )
    first_year = F.min("rating_year").over(Window.partitionBy("user_id"))
    yearly_stats = (
        user_years.withColumn("first_year", first_year)
        .groupBy("rating_year")
        .agg(
            F.sum("n").alias("n"),
            count("*").alias("n_users"),
            count_if(col("rating_year") == col("first_year")).alias("new_users"),
            pooled_mean().alias("mean_rating"),
            (F.sum("n_whole") / F.sum("n")).alias("whole_star_share"),
        )
    )
    first_rated_years = df.groupBy("movie_id").agg(
        F.min("rating_year").alias("rating_year")
    )
    new_movies = first_rated_years.groupBy("rating_year").agg(
        count("*").alias("new_movies")
    )
    return (
        lookup(yearly_stats, new_movies, "rating_year")
        .fillna({"new_movies": 0})
        .select(
            "rating_year",
            "n",
            F.sum("n").over(Window.orderBy("rating_year")).alias("n_to_date"),
            "n_users",
            "new_users",
            "new_movies",
            "mean_rating",
            "whole_star_share",
        )
    )


def summarize_genre_years(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each genre's volume, mean, share and rank per year, and its prior-year volume."""
    movie_years = rating_totals(with_rating_year(ratings), "movie_id", "rating_year")
    genre_years = (
        explode_totals_by_genre(movie_years, catalog)
        .groupBy("genre", "rating_year")
        .agg(F.sum("n").alias("n"), pooled_mean().alias("mean_rating"))
    )
    year_window = Window.partitionBy("rating_year")
    prior_year_window = (
        Window.partitionBy("genre").orderBy("rating_year").rangeBetween(-1, -1)
    )
    return genre_years.withColumns(
        {
            "share": col("n") / F.sum("n").over(year_window),
            "rank": rank().over(year_window.orderBy(desc("n"))),
            "n_previous": coalesce(F.sum("n").over(prior_year_window), lit(0)),
        }
    )


def movie_age() -> Column:
    """Return the years from a movie's release to its rating; negative if rated before release."""
    return try_subtract("rating_year", "release_year")


def release_decade() -> Column:
    """Return the release year rounded down to a multiple of ten."""
    return col("release_year") - pmod("release_year", lit(10))


def summarize_movie_ages(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute rating count and mean by release decade and by the movie's age when rated."""
    movie_years = rating_totals(with_rating_year(ratings), "movie_id", "rating_year")
    return (
        with_movies_unsalted(movie_years, clean_catalog(catalog))
        .groupBy(
            release_decade().alias("release_decade"), movie_age().alias("movie_age")
        )
        .agg(
            F.sum("n").alias("n"),
            count_distinct("movie_id").alias("n_movies"),
            pooled_mean().alias("mean_rating"),
        )
    )


def activity_deciles(ratings: DataFrame, key: str) -> DataFrame:
    """Compute the share of ratings per activity decile of ids; decile 1 is the most active."""
    ranked = with_position(rating_totals(ratings, key), desc("n"), key)
    decile = expr("10 * (position - 1) DIV n_positions + 1").cast("int")
    deciles = ranked.groupBy(decile.alias("decile")).agg(
        count("*").alias("n_ids"),
        F.sum("n").alias("n"),
        F.min("n").alias("min_n"),
        F.max("n").alias("max_n"),
        pooled_mean().alias("mean_rating"),
    )
    share = (col("n") / F.sum("n").over(Window.partitionBy())).alias("share")
    return deciles.select(
        "decile", "n_ids", "n", "min_n", "max_n", share, "mean_rating"
    )


def summarize_genre_pairs(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the co-occurrence count, lift and mean rating for each pair of genres.

    Pairs are generated once per distinct genre list, not per movie or rating.
    """
    genre_lists = materialize(
        with_movies_unsalted(rating_totals(ratings, "movie_id"), catalog)
        .groupBy(distinct_genres().alias("list"))
        .agg(
            F.sum("n").alias("n"),
            F.sum("total").alias("total"),
            count("*").alias("n_movies"),
        )
    )
    n_ratings = genre_lists.agg(F.sum("n")).first()[0]
    exploded = genre_lists.select("*", posexplode("list").alias("place", "genre_a"))
    marginals = exploded.groupBy("genre_a").agg(F.sum("n").alias("n_a"))
    remaining_genres = F.slice("list", col("place") + 2, array_size("list"))
    pairs = (
        exploded.withColumn("genre_b", explode(remaining_genres))
        .groupBy("genre_a", "genre_b")
        .agg(
            F.sum("n").alias("n"),
            F.sum("n_movies").alias("n_movies"),
            pooled_mean().alias("mean_rating"),
        )
    )
    joined = lookup(
        lookup(pairs, marginals, "genre_a"), marginals.toDF("genre_b", "n_b"), "genre_b"
    )
    lift = col("n") / col("n_a") * n_ratings / col("n_b")
    return joined.select(*pairs.columns, lift.alias("lift"))

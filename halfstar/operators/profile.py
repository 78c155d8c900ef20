"""Exploratory tables: shape, missing values, frequencies, top-k lists and activity histograms.

The analysis counts a rating once per genre of its movie. These operators get the same counts
without exploding rows: they first pre-aggregate the ratings into count tables, in which
``n_ratings`` counts ratings and ``n`` counts genre rows.

Wherever ``catalog`` is optional, omitting it means that the ratings already include ``title``
and ``genres``.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    inline,
    isnan,
    lit,
    log10,
    row_number,
    struct,
    when,
)

from halfstar.functions.genres import genre_count
from halfstar.functions.ratings import nan_to_null
from halfstar.operators.cleaning import (
    clean_catalog,
    with_movies_unsalted,
    explode_genres,
    with_movies,
    with_rating_year,
)
from halfstar.operators.joins import lookup, combine_summaries
from halfstar.operators.ranking import LIST_LENGTH, top_k
from halfstar.session import run_concurrently
from halfstar.sources.tables import create_literal_df
from halfstar.sources.workspace import materialize

JOINED_COLUMNS = ("user_id", "movie_id", "rating", "ts", "title", "genres")
PREVIEW_ROWS = 12
PREVIEW_ORDER = ("user_id", "movie_id", "ts", "rating")

HISTOGRAM_BINS = 30
HISTOGRAM_SCHEMA = "bin INT, lower_edge DOUBLE, upper_edge DOUBLE, n BIGINT"
# Width of the only bin when all counts are equal, in log10 units.
SINGLE_BIN_WIDTH = 0.1
# Keeps a value that lies on an edge in the lower bin despite floating-point error.
EDGE_TOLERANCE = 1e-8


def count_by_movie(
    ratings: DataFrame, catalog: DataFrame | None = None, *keys: str
) -> DataFrame:
    """Count by movie and ``keys`` (``rating``, ``rating_year``), with cleaned movie attributes."""
    df = with_rating_year(ratings).withColumn("rating", nan_to_null("rating"))
    count = F.count("*").alias("n_ratings")
    if catalog is None:
        counts = clean_catalog(
            df.groupBy("movie_id", "title", "genres", *keys).agg(count)
        )
    else:
        counts = with_movies_unsalted(
            df.groupBy("movie_id", *keys).agg(count), clean_catalog(catalog)
        )
    return counts.withColumn("n", col("n_ratings") * genre_count())


def count_by_user(ratings: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Count genre rows and ratings per user."""
    weight = genre_count().alias("weight")
    if catalog is None:
        weighted = ratings.select("user_id", weight)
    else:
        weighted = with_movies(ratings, catalog.select("movie_id", weight)).fillna(
            {"weight": 1}
        )
    return weighted.groupBy("user_id").agg(
        F.sum("weight").alias("n"), F.count("*").alias("n_ratings")
    )


def roll_up_counts(counts: DataFrame, *keys: str) -> DataFrame:
    """Roll up a count table to the coarser grain given by ``keys``."""
    return counts.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.sum("n_ratings").alias("n_ratings")
    )


def sort_by_count_desc(counts: DataFrame, key: str) -> DataFrame:
    """Select ``key`` and its count ``n``, sorted by descending count and then by key."""
    return counts.select(key, "n").orderBy(desc("n"), asc_nulls_last(key))


def rating_frequency(movie_counts: DataFrame) -> DataFrame:
    """Count genre rows per non-null rating value, sorted by rating."""
    rated = movie_counts.filter(col("rating").isNotNull())
    return roll_up_counts(rated, "rating").select("rating", "n").orderBy("rating")


def rating_year_frequency(movie_counts: DataFrame) -> DataFrame:
    """Count genre rows per rating year, sorted by descending count."""
    return sort_by_count_desc(
        roll_up_counts(movie_counts, "rating_year"), "rating_year"
    )


def release_year_frequency(movie_counts: DataFrame) -> DataFrame:
    """Count genre rows per release year, sorted by year."""
    counts = roll_up_counts(movie_counts, "release_year").select("release_year", "n")
    return counts.orderBy(asc_nulls_last("release_year"))


def genre_frequency(movie_counts: DataFrame) -> DataFrame:
    """Count genre rows and rated movies per genre, including the null genre."""
    return (
        explode_genres(movie_counts)
        .groupBy("genre")
        .agg(
            F.sum("n_ratings").alias("n"), count_distinct("movie_id").alias("n_movies")
        )
    )


def with_frequency_level(counts: DataFrame, key: str) -> DataFrame:
    """Rank the non-null values of a low-cardinality column, such as genre, by ascending count."""
    frequency_window = Window.orderBy(col(key).isNull(), "n", key)
    level = when(col(key).isNotNull(), row_number().over(frequency_window))
    return counts.withColumn("level", level)


def most_active(
    counts: DataFrame, key: str, *label_cols: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the top ``k`` ids by genre rows from counts per ``key``; ties go to the lower id."""
    non_null = counts.filter(col(key).isNotNull()).select(
        key, *label_cols, "n", "n_ratings"
    )
    return top_k(non_null, k, desc("n"), key, *label_cols)


def log_histogram(counts: DataFrame, key: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Build a log-scale histogram of ``n`` from counts per ``key``, including empty bins.

    Bins are closed on the right and centred on multiples of their width.
    """
    spark = counts.sparkSession
    magnitude_counts = materialize(
        counts.filter(col(key).isNotNull())
        .groupBy(log10("n").alias("magnitude"))
        .agg(F.count("*").alias("n"))
    )
    log_min, log_max = magnitude_counts.agg(
        F.min("magnitude"), F.max("magnitude")
    ).first()
    if log_min is None:
        return create_literal_df(spark, [], HISTOGRAM_SCHEMA)

    width = (log_max - log_min) / (bins - 1) or SINGLE_BIN_WIDTH

    def to_bin_units(magnitude):
        return magnitude / width - 0.5 - EDGE_TOLERANCE

    first_bin = math.ceil(to_bin_units(log_min))
    last_bin = math.ceil(to_bin_units(log_max))
    binned = magnitude_counts.select(
        ceil(to_bin_units(col("magnitude"))).alias("centre"), "n"
    )
    all_bins = spark.range(first_bin, last_bin + 1, numPartitions=1).select(
        "id", lit(0)
    )
    centre = col("centre")
    return (
        binned.union(all_bins)
        .groupBy(centre)
        .agg(F.sum("n").alias("n"))
        .select(
            (centre - first_bin).cast("int").alias("bin"),
            F.pow(10.0, (centre - 0.5) * width).alias("lower_edge"),
            F.pow(10.0, (centre + 0.5) * width).alias("upper_edge"),
            "n",
        )
    )


def shape(movie_counts: DataFrame) -> DataFrame:
    """Return the row, column and genre row counts of the joined ratings."""
    return movie_counts.agg(
        coalesce(F.sum("n_ratings"), lit(0)).alias("n_rows"),
        lit(len(JOINED_COLUMNS)).alias("n_columns"),
        coalesce(F.sum("n"), lit(0)).alias("n_genre_rows"),
    )


def distinct_counts(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Return exact distinct counts of ``user_id`` and ``movie_id``; null counts as one value."""
    return combine_summaries(
        users.select("user_id").distinct().agg(F.count("*").alias("n_users")),
        movies.select("movie_id").distinct().agg(F.count("*").alias("n_movies")),
    )


def year_ranges(movie_counts: DataFrame) -> DataFrame:
    """Return the minimum and maximum rating year and release year, ignoring nulls."""
    return movie_counts.agg(
        F.min("rating_year").alias("min_rating_year"),
        F.max("rating_year").alias("max_rating_year"),
        F.min("release_year").alias("min_release_year"),
        F.max("release_year").alias("max_release_year"),
    )


def missing_values(ratings: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Return the data type and null or NaN count for each column of the joined ratings."""
    columns = ratings.dtypes
    agg_exprs = [F.count("*").alias("n_rows")]
    agg_exprs += [
        count_if(_is_missing(*column)).alias(f"no_{column[0]}") for column in columns
    ]
    if catalog is None:
        counts = ratings.agg(*agg_exprs)
    else:
        attributes = catalog.drop("movie_id").dtypes
        counts = with_movies_unsalted(
            ratings.groupBy("movie_id").agg(*agg_exprs), catalog
        ).withColumns(
            {
                f"no_{name}": when(_is_missing(name, data_type), col("n_rows"))
                for name, data_type in attributes
            }
        )
        columns += attributes

    def sum_or_zero(name: str) -> Column:
        return coalesce(F.sum(name), lit(0))

    profiles = [
        struct(
            lit(ordinal).alias("ordinal"),
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            sum_or_zero(f"no_{name}").alias("n_missing"),
            sum_or_zero("n_rows").alias("n_rows"),
        )
        for ordinal, (name, data_type) in enumerate(columns, start=1)
    ]
    return counts.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def preview(
    ratings: DataFrame, catalog: DataFrame | None = None, k: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``k`` ratings by user, movie, time and value, regardless of input order."""
    df = ratings.withColumn("rating", nan_to_null("rating"))
    sort_cols = [
        *PREVIEW_ORDER,
        *(name for name in df.columns if name not in PREVIEW_ORDER),
    ]
    first_rows = top_k(df, k, *map(asc_nulls_last, sort_cols), rank="row_no")
    return first_rows if catalog is None else lookup(first_rows, catalog, "movie_id")


def exploration_tables(
    ratings: DataFrame, catalog: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Build the exploratory tables, by name. All but one reuse two materialized count tables."""

    def build_counts_and_histogram(
        counts: DataFrame, key: str
    ) -> tuple[DataFrame, DataFrame]:
        materialized = materialize(counts)
        return materialized, log_histogram(roll_up_counts(materialized, key), key)

    counts_by_key = {
        "movie_id": count_by_movie(ratings, catalog, "rating", "rating_year"),
        "user_id": count_by_user(ratings, catalog),
    }
    jobs = [
        partial(build_counts_and_histogram, df, key)
        for key, df in counts_by_key.items()
    ]
    (movies, movie_hist), (users, user_hist) = run_concurrently(
        ratings.sparkSession, jobs
    )
    return {
        "shape": shape(movies),
        "missing_values": missing_values(ratings, catalog),
        "distinct_counts": distinct_counts(users, movies),
        "year_ranges": year_ranges(movies),
        "top_movies": most_active(
            roll_up_counts(movies, "movie_id", "title"), "movie_id", "title"
        ),
        "top_users": most_active(users, "user_id"),
        "movie_histogram": movie_hist,
        "user_histogram": user_hist,
        "rating_frequency": rating_frequency(movies),
        "rating_year_frequency": rating_year_frequency(movies),
        "release_year_frequency": release_year_frequency(movies),
        "genre_frequency": sort_by_count_desc(genre_frequency(movies), "genre"),
    }


def _is_missing(name: str, data_type: str) -> Column:
    is_null = col(name).isNull()
    return is_null | isnan(name) if data_type in ("float", "double") else is_null

"""Monthly distribution drift between incoming ratings and the training data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import trunc, try_divide

from halfstar.functions.dates import utc_date
from halfstar.operators.cleaning import (
    clean_catalog,
    with_movies_unsalted,
    explode_genres,
)
from halfstar.operators.joins import union_all
from halfstar.sources.workspace import materialize


def monthly_drift(
    training: DataFrame, events: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compare the events in each UTC month of ``received_ts`` with the full training set.

    Both inputs are exploded by genre. The result has one row per month, ``dimension`` (rating,
    genre or release year) and ``label`` found in either input; null counts as a label. ``drift``
    is the total variation distance per month and dimension: 0 for identical distributions, 1 for
    disjoint ones, and null if there are no training rows.
    """
    movies = materialize(
        clean_catalog(catalog).select("movie_id", "genres", "release_year")
    )
    monthly_events = events.withColumn(
        "month_start", trunc(utc_date("received_ts"), "month")
    )
    feed_counts = materialize(
        _label_counts(monthly_events, movies, "n_feed", "month_start")
    )
    keys = ["month_start", "dimension"]
    months = feed_counts.select(keys).distinct()
    train_counts = _label_counts(training, movies, "n_train").join(months, "dimension")

    count_cols = ("n_train", "n_feed")
    counts = (
        union_all([feed_counts, train_counts])
        .fillna(0, count_cols)
        .groupBy(*keys, "label")
    )
    window = Window.partitionBy(keys)
    train_share, feed_share = (
        try_divide(col, F.sum(col).over(window)) for col in count_cols
    )
    return (
        counts.agg(*(F.sum(col).alias(col) for col in count_cols))
        .withColumn("drift", F.abs(feed_share - train_share))
        .withColumn("drift", F.sum("drift").over(window) / 2)
    )


def _label_counts(
    ratings: DataFrame, movies: DataFrame, count_col: str, *keys: str
) -> DataFrame:
    """Count rating-genre rows by dimension and label, pre-aggregating by movie before the join."""
    totals = with_movies_unsalted(
        ratings.groupBy(*keys, "movie_id", "rating").count(), movies
    )
    exploded = explode_genres(totals).select(
        *keys,
        "count",
        F.col("rating").cast("decimal(3, 2)").cast("string"),
        "genre",
        F.col("release_year").cast("string"),
    )
    unpivoted = exploded.unpivot([*keys, "count"], None, "dimension", "label")
    return unpivoted.groupBy(*keys, "dimension", "label").agg(
        F.sum("count").alias(count_col)
    )

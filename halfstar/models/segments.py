"""User segmentation by genre preference."""

import math
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    struct,
    transform,
    zip_with,
)

from halfstar.functions.columns import sql_array, sql_double
from halfstar.functions.genres import distinct_genres
from halfstar.functions.statistics import DEFAULT_REG_PARAM
from halfstar.operators.cleaning import with_movies
from halfstar.operators.joins import bounded_tasks, repartition_with_salt
from halfstar.operators.split import DEFAULT_SEED
from halfstar.operators.summaries import rating_totals
from halfstar.sources.tables import create_literal_df
from halfstar.sources.workspace import materialize

N_SEGMENTS = 8
MAX_GENRES = 10_000
MIN_PARTITIONS = 8
USERS_PER_PARTITION = 200_000


class Segmentation(NamedTuple):
    """Each user's ``segment`` and squared ``distance`` to its centroid, plus centroids by genre."""

    members: DataFrame
    centres: DataFrame


def build_preference_vectors(
    ratings: DataFrame, catalog: DataFrame, reg_param: float = DEFAULT_REG_PARAM
) -> tuple[DataFrame, list[str]]:
    """Return each user's preference vector (``taste``) and the genres that index it.

    Each element is the regularized mean deviation of the user's ratings in that genre from their
    overall mean rating.
    """
    genre_lists = catalog.select("movie_id", distinct_genres().alias("genre_list"))
    by_user = repartition_with_salt(
        with_movies(ratings, genre_lists), "user_id", salt_by=ratings
    )
    exploded = by_user.withColumn("genre", explode("genre_list"))
    totals = materialize(rating_totals(exploded, "user_id", "genre"))
    vocabulary = totals.select("genre").distinct().limit(MAX_GENRES + 1)
    genres = sorted(row["genre"] for row in vocabulary.collect())
    if len(genres) > MAX_GENRES:
        raise ValueError(
            f"A taste has one value per genre, so at most {MAX_GENRES} are supported"
        )

    users = materialize(
        ratings.groupBy("user_id").agg(
            count("*").alias("n"), avg("rating").alias("mean")
        )
    )
    preference = (col("total") - col("n") * col("mean")) / (col("n") + reg_param)
    genre_index = (
        array_position(lit(genres).cast("array<string>"), col("genre")).cast("int") - 1
    )
    preferences = (
        totals.join(users.drop("n"), "user_id")
        .groupBy("user_id")
        .agg(
            map_from_entries(collect_list(struct(genre_index, preference))).alias(
                "likings"
            )
        )
    )
    zeros = array_repeat(lit(0.0), len(genres))
    vector = transform(zeros, lambda zero, index: coalesce(col("likings")[index], zero))
    vectors = users.join(preferences, "user_id", "left").select(
        "user_id", "n", vector.alias("taste")
    )
    return vectors, genres


def segment_users(
    ratings: DataFrame,
    catalog: DataFrame,
    k: int = N_SEGMENTS,
    seed: int = DEFAULT_SEED,
) -> Segmentation:
    """Cluster user preference vectors into ``k`` segments with k-means.

    Fewer segments are returned if there are fewer than ``k`` distinct vectors.
    """
    spark = ratings.sparkSession
    with bounded_tasks(ratings):
        vectors, genres = build_preference_vectors(ratings, catalog)
        vectors = materialize(vectors).withColumn(
            "features", array_to_vector(col("taste"))
        )
    if genres:
        # K-means initialization samples by partition and row position, so fix both to make the
        # result independent of input order.
        n_partitions = max(
            MIN_PARTITIONS, math.ceil(vectors.count() / USERS_PER_PARTITION)
        )
        training = vectors.repartition(n_partitions, "user_id").sortWithinPartitions(
            "user_id"
        )
        model = KMeans(k=k, seed=seed, predictionCol="segment").fit(training)
        assignments = model.transform(vectors)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    else:
        assignments, centroids = vectors.withColumn("segment", lit(0)), [[]]

    assigned_centroid = array(*(sql_array(map(sql_double, c)) for c in centroids))[
        col("segment")
    ]
    squared_diffs = zip_with("taste", assigned_centroid, lambda x, y: (x - y) ** 2)
    squared_distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
    centroid_rows = [
        (segment, genre, value)
        for segment, centroid in enumerate(centroids)
        for genre, value in zip(genres, centroid)
    ]
    return Segmentation(
        assignments.select(
            "user_id", "n", "segment", squared_distance.alias("distance")
        ),
        create_literal_df(
            spark, centroid_rows, "segment INT, genre STRING, centre DOUBLE"
        ),
    )

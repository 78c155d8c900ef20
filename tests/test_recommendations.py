import itertools
import random
import statistics

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, desc
from halfstar.operators.ranking import with_position
from halfstar.operators.recommend import best_unrated_movies
from halfstar.session import scoped_settings
from halfstar.sources.tables import create_literal_df
from tests.helpers import NO_BROADCAST_SETTINGS, assert_same_rows, make_ratings_df


def test_positions_are_consecutive_across_partitions(spark):
    df = spark.range(1000).withColumn("size", col("id") % 3).repartition(7)
    with scoped_settings(spark, NO_BROADCAST_SETTINGS):
        ranked = with_position(df, desc("size"), "id").collect()
    sorted_ids = sorted(range(1000), key=lambda row_id: (-(row_id % 3), row_id))
    assert_same_rows(
        ranked, [(n, n % 3, rank, 1000) for rank, n in enumerate(sorted_ids, start=1)]
    )


@pytest.mark.parametrize("page_size", [3, 4, 7, 1024])
def test_recommendations_exclude_rated_movies_across_pages(spark, page_size):
    rng = random.Random(page_size)
    scores = {movie: float(rng.randrange(12)) for movie in range(30)}
    ranking = sorted(scores, key=lambda movie: (-scores[movie], movie))
    rated_by_user = {user: rng.sample(ranking, user) for user in range(31)}
    rated_by_user |= {
        40: ranking[:25],
        41: ranking[1:28],
        42: [ranking[0]] * 50,
        43: [99],
    }
    ratings = [
        (user, movie, 3.0, 0)
        for user, movies in rated_by_user.items()
        for movie in movies
    ]

    recommendations_df = best_unrated_movies(
        create_literal_df(spark, [(user,) for user in rated_by_user], "user_id BIGINT"),
        make_ratings_df(spark, ratings),
        create_literal_df(spark, scores.items(), "movie_id BIGINT, appeal DOUBLE"),
        k=3,
        page_size=page_size,
    )
    expected = [
        (user, rank, movie, scores[movie])
        for user, movies in rated_by_user.items()
        for rank, movie in enumerate(
            [m for m in ranking if m not in movies][:3], start=1
        )
    ]
    assert_same_rows(recommendations_df, expected)

import numpy as np
import pytest
from halfstar.models.segments import segment_users
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    make_movies_df,
    make_ratings_df,
    read_valid_rows,
)


def read_probe_records(data_dir):
    return brute_force.to_records(read_valid_rows(data_dir, "probe_ratings"))


def user_movie_key(row):
    return row["user_id"], row["movie_id"]


def gain_over_baseline(data_dir, predictions):
    """Return the relative RMSE reduction over the additive baseline on the scored probe rows."""
    prediction_by_key = {user_movie_key(row): row["prediction"] for row in predictions}
    assert len(prediction_by_key) == len(predictions)
    rows = [
        row
        for row in read_probe_records(data_dir)
        if user_movie_key(row) in prediction_by_key
    ]
    rmse = brute_force.rmse(rows, lambda row: prediction_by_key[user_movie_key(row)])
    return 1 - rmse / brute_force.rmse(rows, brute_force.baseline(data_dir))


def expected_lists(model, ratings, candidates, k):
    rated_pairs = {(user, movie) for user, movie, *_ in ratings}
    movies = [
        movie for movie in model.movies.collect() if movie["movie_id"] in candidates
    ]
    rows = []
    for user, user_bias, user_factors in model.users.collect():
        scores = {
            movie: float(
                model.mean
                + user_bias
                + movie_bias
                + np.dot(user_factors, movie_factors)
            )
            for movie, movie_bias, movie_factors in movies
            if (user, movie) not in rated_pairs
        }
        top_k = sorted(scores, key=lambda movie: (-scores[movie], movie))[:k]
        rows += [
            (user, rank, movie, scores[movie])
            for rank, movie in enumerate(top_k, start=1)
        ]
    return rows


@pytest.mark.parametrize("genres", [None, "Farce"])
def test_users_with_identical_genre_preferences_share_a_segment(spark, genres):
    ratings_df = make_ratings_df(spark, [(1, 1, 3.0, 0), (2, 1, 4.0, 0)])
    segmentation = segment_users(ratings_df, make_movies_df(spark, [(1, "A", genres)]))
    assert_same_rows(segmentation.members, [(1, 1, 0, 0.0), (2, 1, 0, 0.0)])

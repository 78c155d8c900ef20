"""Pure-Python reference implementation of the additive model, used to verify the Spark jobs."""

import math
from collections import defaultdict

from tests.helpers import run_sql, read_valid_rows

MODEL_KEYS = ("movie_id", "user_id", "genre")


def to_records(ratings):
    return [dict(zip(("user_id", "movie_id", "rating", "ts"), row)) for row in ratings]


def read_genre_records(data_dir, table_name="ratings"):
    genres_by_movie = dict(run_sql(data_dir, "SELECT movie_id, genres FROM movies")[1])
    return [
        {**row, "genre": genre}
        for row in to_records(read_valid_rows(data_dir, table_name))
        for genre in _split_genres(genres_by_movie.get(row["movie_id"]))
    ]


def fit(rows, reg_param, keys=MODEL_KEYS):
    """Fit the model on dict rows and return a function that predicts a row's rating."""
    mean = math.fsum(row["rating"] for row in rows) / len(rows)
    effects = {}

    def predict(row):
        return mean + sum(table.get(row[key], 0.0) for key, table in effects.items())

    for key in keys:
        residuals = defaultdict(list)
        for row in rows:
            residuals[row[key]].append(row["rating"] - predict(row))
        effects[key] = {
            k: math.fsum(v) / (len(v) + reg_param) for k, v in residuals.items()
        }
    return predict


def baseline(data_dir):
    """Fit the movie and user effects baseline that more complex models must outperform."""
    return fit(to_records(read_valid_rows(data_dir)), 4.5, MODEL_KEYS[:2])


def rmse(rows, predict):
    return math.sqrt(
        math.fsum((row["rating"] - predict(row)) ** 2 for row in rows) / len(rows)
    )


def _split_genres(genres):
    return [None] if genres is None else genres.split("|")

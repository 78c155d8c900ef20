"""DuckDB reference queries for the ``modelling`` jobs."""

from halfstar.plans.common_sql import (
    ALL_TERMS,
    MODELS,
    RMSE,
    TERM_KEYS,
    TRAIN,
    effect_levels_subquery,
    predictions_subquery,
)


def _leaderboard_row_sql(step: int, method: str, source: str) -> str:
    return f"SELECT {step} AS step, '{method}' AS method, count(*) AS n, {RMSE} AS rmse FROM {source}"


def _effects(model: str, term: str) -> str:
    columns = f"{TERM_KEYS[term]}, n, round(effect, 9) + 0 AS effect"
    return f"WITH {MODELS} SELECT {columns} FROM {model}_{term}"


STEPWISE_SCORES = f"""
WITH {MODELS}
{_leaderboard_row_sql(1, "just the avg", predictions_subquery("plain", "probe_rows", ALL_TERMS[:0]))} UNION ALL
{_leaderboard_row_sql(2, "movie_eff", predictions_subquery("plain", "probe_rows", ALL_TERMS[:1]))} UNION ALL
{_leaderboard_row_sql(3, "user_eff", predictions_subquery("plain", "probe_rows", ALL_TERMS[:2]))} UNION ALL
{_leaderboard_row_sql(4, "genre_eff", predictions_subquery("plain", "probe_rows", ALL_TERMS[:3]))} UNION ALL
{_leaderboard_row_sql(5, "timestamp_eff", predictions_subquery("plain", "probe_rows", ALL_TERMS))}"""

MODEL_LEADERBOARD = f"""
{STEPWISE_SCORES} UNION ALL
{_leaderboard_row_sql(6, "regularization", predictions_subquery("shrunk", "probe_rows"))} UNION ALL
{_leaderboard_row_sql(7, "validation", predictions_subquery("shrunk", "final_rows"))}"""

UNREGULARIZED_EFFECTS_MODEL = (
    f"WITH {MODELS} SELECT * FROM {effect_levels_subquery('plain', ALL_TERMS)}"
)

REGULARIZED_EFFECTS_MODEL = (
    f"WITH {MODELS} SELECT * FROM {effect_levels_subquery('shrunk')}"
)

STEPWISE_PREDICTIONS = f"""
WITH {MODELS}, cases AS (SELECT DISTINCT user_id, movie_id, genre, rating_year FROM probe_rows)
SELECT user_id, movie_id, genre, rating_year, mu AS pred_mean,
       pred_mean + coalesce(movie_effect, 0) AS pred_movie,
       pred_movie + coalesce(user_effect, 0) AS pred_user,
       pred_user + coalesce(genre_effect, 0) AS pred_genre,
       pred_genre + coalesce(year_effect, 0) AS pred_year
FROM {predictions_subquery("plain", "cases", ALL_TERMS)}"""

SCORE_WITH_SAVED_MODEL = f"""
WITH {MODELS}, cases AS (SELECT DISTINCT user_id, movie_id, genre FROM final_rows)
SELECT user_id, movie_id, genre, prediction,
       3 - list_count([movie_effect, user_effect, genre_effect]) AS n_unseen
FROM {predictions_subquery("shrunk", "cases")}"""

GLOBAL_MEAN = f"WITH {TRAIN} SELECT avg(rating) AS mean_rating FROM train_rows"

GENRE_MEANS = f"""
WITH {TRAIN} SELECT genre, count(*) AS n, avg(rating) AS mean_rating FROM train_rows GROUP BY ALL"""

REGULARIZED_GENRE_MEANS = f"""
WITH {MODELS}
SELECT genre, count(*) AS n, mu + sum(rating - mu) / (count(*) + 4.5) AS shrunk_mean
FROM {predictions_subquery("shrunk", "train_rows", [])} GROUP BY genre, mu"""

BASELINE_MEAN = f"""
WITH {MODELS} SELECT count(*) AS n, {RMSE} AS rmse FROM {predictions_subquery("plain", "probe_rows", [])}"""

MOVIE_EFFECTS = _effects("plain", "movie")
USER_EFFECTS = _effects("plain", "user")
GENRE_EFFECTS = _effects("plain", "genre")
YEAR_EFFECTS = _effects("plain", "year")
REGULARIZED_MOVIE_EFFECTS = _effects("shrunk", "movie")
REGULARIZED_USER_EFFECTS = _effects("shrunk", "user")
REGULARIZED_GENRE_EFFECTS = _effects("shrunk", "genre")

PROBE_EFFECTS = f"""
WITH {MODELS}
SELECT movie_id, user_id, genre, rating_year, movie_effect, user_effect, genre_effect, year_effect
FROM {predictions_subquery("plain", "probe_rows", ALL_TERMS)}"""

PROBE_PREDICTIONS = f"""
WITH {MODELS}
SELECT user_id, movie_id, genre, rating, prediction FROM {predictions_subquery("shrunk", "probe_rows")}"""

PROBE_RESIDUALS = f"""
SELECT user_id, movie_id, genre, rating - prediction AS residual, residual ^ 2 AS squared_error
FROM ({PROBE_PREDICTIONS})"""

PROBE_SCORE = f"SELECT count(*) AS n, {RMSE} AS rmse FROM ({PROBE_PREDICTIONS})"

FINAL_CONTRIBUTIONS = f"""
WITH {MODELS}
SELECT user_id, movie_id, genre, coalesce(movie_effect, 0) AS movie_effect,
       coalesce(user_effect, 0) AS user_effect, coalesce(genre_effect, 0) AS genre_effect
FROM {predictions_subquery("shrunk", "final_rows")}"""

FINAL_PREDICTIONS = f"""
WITH {MODELS} SELECT user_id, movie_id, genre, prediction FROM {predictions_subquery("shrunk", "final_rows")}"""

VALIDATION_SCORE = f"""
WITH {MODELS} SELECT count(*) AS n, {RMSE} AS rmse FROM {predictions_subquery("shrunk", "final_rows")}"""

"""DuckDB reference queries for the ``diagnostics`` jobs."""

from halfstar.plans.common_sql import MODELS, RMSE, predictions_subquery

_SUPPORT = """
per_movie AS (SELECT movie_id, count(*) AS movie_ratings FROM train GROUP BY ALL),
per_user AS (SELECT user_id, count(*) AS user_ratings FROM train GROUP BY ALL)"""

BEST_AND_WORST_MOVIES = f"""
WITH {MODELS}, {_SUPPORT},
contenders AS (
    SELECT model, unnest(['best', 'worst']) AS side, movie_id, round(effect, 9) + 0 AS effect
    FROM (SELECT 'plain' AS model, * FROM plain_movie
          UNION ALL SELECT 'regularized', * FROM shrunk_movie))
SELECT model, side,
       row_number() OVER (PARTITION BY model, side
                          ORDER BY if(side = 'best', -effect, effect), movie_id) AS rank,
       movie_id, title, movie_ratings AS n_ratings, effect
FROM contenders JOIN per_movie USING (movie_id) LEFT JOIN movies USING (movie_id)
QUALIFY rank <= 10"""

ERROR_BY_MOVIE_SUPPORT = f"""
WITH {MODELS}, {_SUPPORT},
supported AS (
    SELECT p.*, coalesce(CAST(2 ^ floor(log2(movie_ratings)) AS BIGINT), 0) AS support
    FROM probe_rows p LEFT JOIN per_movie USING (movie_id))
SELECT * FROM
    (SELECT support, count(*) AS n, {RMSE} AS rmse_plain
     FROM {predictions_subquery("plain", "supported")} GROUP BY ALL)
JOIN (SELECT support, {RMSE} AS rmse_regularized FROM {predictions_subquery("shrunk", "supported")} GROUP BY ALL)
USING (support)"""

ERROR_BY_SEGMENT = f"""
WITH {MODELS},
labelled AS (
    SELECT unnest(['genre', 'rating_year', 'stars', 'all']) AS dimension,
           unnest([genre, rating_year::VARCHAR, printf('%.0f', ceil(rating)), 'all']) AS label,
           rating - prediction AS miss
    FROM {predictions_subquery("shrunk", "final_rows")})
SELECT dimension, label, count(*) AS n, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
       avg(miss) AS mean_error
FROM labelled GROUP BY ALL"""

PREDICTION_CALIBRATION = f"""
WITH {MODELS}
SELECT CAST(floor(2 * round(prediction, 9)) AS INTEGER) AS band, count(*) AS n,
       avg(prediction) AS mean_prediction, avg(rating) AS mean_rating, {RMSE} AS rmse
FROM {predictions_subquery("shrunk", "probe_rows")} GROUP BY ALL"""

LARGEST_ERRORS = f"""
WITH {MODELS}, {_SUPPORT},
combined AS (
    SELECT user_id, movie_id, rating, avg(prediction) AS prediction
    FROM {predictions_subquery("shrunk", "probe_rows")} GROUP BY ALL)
SELECT row_number() OVER (
           ORDER BY round(abs(rating - prediction), 9) DESC, user_id, movie_id, rating) AS rank,
       combined.*, coalesce(user_ratings, 0) AS user_ratings,
       coalesce(movie_ratings, 0) AS movie_ratings
FROM combined LEFT JOIN per_user USING (user_id) LEFT JOIN per_movie USING (movie_id)
QUALIFY rank <= 100"""

GENRE_WEIGHTING_COMPARISON = f"""
WITH {MODELS},
by_genre AS {predictions_subquery("shrunk", "final_rows")},
by_pair AS (SELECT user_id, movie_id, avg(prediction) AS prediction FROM by_genre GROUP BY ALL),
by_rating AS (SELECT rating, prediction FROM final JOIN by_pair USING (user_id, movie_id)),
clipped AS (SELECT rating, least(greatest(prediction, 0.5), 5) AS prediction FROM by_rating)
SELECT 'genre_rows' AS variant, count(*) AS n, {RMSE} AS rmse FROM by_genre
UNION ALL SELECT 'per_rating', count(*), {RMSE} FROM by_rating
UNION ALL SELECT 'per_rating_clipped', count(*), {RMSE} FROM clipped"""

RMSE_CONFIDENCE_INTERVAL = f"""
WITH {MODELS},
errors AS {predictions_subquery("shrunk", "final_rows")},
overall AS (SELECT count(*) AS n, {RMSE} AS rmse FROM errors),
deviations AS (
    SELECT sum((rating - prediction) ^ 2 - rmse ^ 2) AS deviation
    FROM errors, overall GROUP BY user_id),
estimate AS (
    SELECT *, (SELECT sqrt(sum(deviation ^ 2)) FROM deviations) / (2 * rmse * n) AS std_error
    FROM overall)
SELECT *, rmse - 1.96 * std_error AS ci_low, rmse + 1.96 * std_error AS ci_high FROM estimate"""

USER_GENRE_AFFINITY = f"""
WITH {MODELS}
SELECT user_id, genre, count(*) AS n,
       round(sum(rating - prediction) / (count(*) + 4.5), 9) + 0 AS affinity
FROM {predictions_subquery("shrunk", "train_rows")} GROUP BY ALL"""

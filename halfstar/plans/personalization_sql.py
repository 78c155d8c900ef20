"""DuckDB reference query for the only ``personalization`` job with an exact expected result."""

from halfstar.plans.common_sql import PROBE, TRAIN, model_ctes, predictions_subquery

_TERMS = ("movie", "user")

NEIGHBOUR_PREDICTIONS = f"""
WITH {TRAIN}, {PROBE},
latest AS (
    SELECT user_id, movie_id, rating FROM train
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) = 1),
{model_ctes("base", "latest", 4.5, _TERMS)},
residuals AS (
    SELECT user_id, movie_id, rating - prediction AS r FROM {predictions_subquery("base", "latest", _TERMS)}),
similarities AS (
    SELECT a.movie_id, b.movie_id AS rated_id,
           round(sum(a.r * b.r) / nullif(sqrt(sum(a.r * a.r) * sum(b.r * b.r)), 0)
                 * (count(*) - 1) / (count(*) + 99), 9) AS similarity
    FROM residuals a JOIN residuals b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY ALL HAVING similarity > 0),
pairs AS (SELECT DISTINCT user_id, movie_id FROM probe),
neighbours AS (
    SELECT p.user_id, p.movie_id, similarity, r
    FROM pairs p JOIN residuals own ON own.user_id = p.user_id
    JOIN similarities s ON s.movie_id = p.movie_id AND s.rated_id = own.movie_id
    QUALIFY row_number() OVER (
        PARTITION BY p.user_id, p.movie_id ORDER BY similarity DESC, rated_id) <= 20)
SELECT user_id, movie_id, CAST(count(r) AS INTEGER) AS n_neighbours, b.prediction AS baseline,
       b.prediction + coalesce(sum(similarity * r) / (sum(similarity) + 0.1), 0) AS prediction
FROM {predictions_subquery("base", "pairs", _TERMS)} b LEFT JOIN neighbours USING (user_id, movie_id)
GROUP BY user_id, movie_id, b.prediction"""

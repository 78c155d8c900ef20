"""Brute-force DuckDB reference queries for the ``recommendations`` jobs, for small tables."""

from halfstar.plans.common_sql import (
    DISTINCT_GENRE,
    GENRE,
    MODELS,
    PROBE,
    TRAIN,
    model_ctes,
)

_MOVIE_MODEL_CTES = model_ctes("rated", "train", 4.5, ["movie"])

TOP_MOVIES_PER_GENRE = f"""
WITH {TRAIN}, {_MOVIE_MODEL_CTES},
entries AS (
    SELECT {DISTINCT_GENRE} AS genre, movie_id, title, n,
           (SELECT mu FROM rated_mean) + effect AS score
    FROM rated_movie JOIN movies USING (movie_id))
SELECT genre,
       row_number() OVER (PARTITION BY genre ORDER BY round(score, 9) DESC, movie_id) AS rank,
       movie_id, title, n, score
FROM entries QUALIFY rank <= 10"""

RECOMMEND_UNSEEN_MOVIES = f"""
WITH {MODELS},
appeals AS (
    SELECT movie_id, m.effect + avg(g.effect) AS appeal
    FROM (SELECT movie_id, {GENRE} AS genre FROM movies) c JOIN shrunk_movie m USING (movie_id)
    JOIN shrunk_genre g ON c.genre IS NOT DISTINCT FROM g.genre
    GROUP BY movie_id, m.effect)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(appeal, 9) DESC, movie_id) AS rank,
       movie_id, (SELECT mu FROM shrunk_mean) + effect + appeal AS score
FROM (SELECT * FROM shrunk_user, appeals) ANTI JOIN train USING (user_id, movie_id)
QUALIFY rank <= 10"""

RECOMMENDATION_QUALITY = f"""
WITH {TRAIN}, {PROBE}, {_MOVIE_MODEL_CTES},
rankers AS (SELECT unnest(['popular', 'best_rated']) AS ranker),
liked AS (SELECT user_id, movie_id FROM probe WHERE rating >= 4
          EXCEPT SELECT user_id, movie_id FROM train),
fans AS (SELECT user_id, count(*) AS n_liked FROM liked GROUP BY ALL),
lists AS (
    SELECT ranker, user_id, movie_id, row_number() OVER (
        PARTITION BY ranker, user_id
        ORDER BY if(ranker = 'popular', n, round(effect, 9)) DESC, movie_id) AS place
    FROM (SELECT * FROM rankers, fans, rated_movie) ANTI JOIN train USING (user_id, movie_id)
    QUALIFY place <= 10),
hits AS (SELECT * FROM lists JOIN liked USING (user_id, movie_id)),
users AS (
    SELECT ranker, user_id, n_liked, count(place) AS n_hits,
           coalesce(sum(1 / log2(place + 1)), 0) AS gain
    FROM (SELECT * FROM rankers, fans) LEFT JOIN hits USING (ranker, user_id) GROUP BY ALL)
SELECT ranker, count(user_id) AS n_users, avg(n_hits / 10) AS precision_at_10,
       avg(n_hits / n_liked) AS recall_at_10,
       avg(gain / list_sum([1 / log2(p + 2) FOR p IN range(least(n_liked, 10))])) AS ndcg_at_10
FROM rankers LEFT JOIN users USING (ranker) GROUP BY ALL"""

SIMILAR_MOVIES = f"""
WITH {TRAIN},
latest AS (
    SELECT * FROM train
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) = 1),
pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS n_common,
           round(corr(a.rating, b.rating), 9) AS correlation
    FROM latest a JOIN latest b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL)
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY correlation DESC, similar_id) AS rank,
       similar_id, n_common, correlation
FROM pairs WHERE n_common >= 20 AND isfinite(correlation) AND correlation > 0 QUALIFY rank <= 10"""

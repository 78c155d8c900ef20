"""DuckDB reference queries for the exact (non-sketch) ``insights`` jobs."""

from halfstar.plans.common_sql import CATALOG, DISTINCT_GENRE, FEED, TRAIN, utc_date

_WHOLE_STAR_SHARE = "avg(if(rating = floor(rating), 1, 0)) AS whole_star_share"

MOVIE_RATING_SUMMARY = f"""
WITH {TRAIN}
SELECT coalesce(m.movie_id, t.movie_id) AS movie_id, m.movie_id IS NOT NULL AS catalogued, title,
       count(rating) AS n, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating,
       median(rating) AS median_rating, stddev_samp(rating) AS sd_rating,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM movies m FULL JOIN train t ON m.movie_id = t.movie_id GROUP BY ALL"""

USER_RATING_SUMMARY = f"""
WITH {TRAIN}
SELECT user_id, count(*) AS n, count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT {utc_date("ts")}) AS active_days, min(ts) AS first_ts, max(ts) AS last_ts,
       avg(rating) AS mean_rating, {_WHOLE_STAR_SHARE},
       avg(abs(rating - movie_mean)) AS mean_distance
FROM (SELECT *, avg(rating) OVER (PARTITION BY movie_id) AS movie_mean FROM train) GROUP BY ALL"""

YEARLY_RATING_TREND = f"""
WITH {TRAIN}
SELECT rating_year, count(*) AS n,
       CAST(sum(count(*)) OVER (ORDER BY rating_year) AS BIGINT) AS n_to_date,
       count(DISTINCT user_id) AS n_users,
       count(DISTINCT user_id) FILTER (ts = user_start) AS new_users,
       count(DISTINCT movie_id) FILTER (ts = movie_start) AS new_movies,
       avg(rating) AS mean_rating, {_WHOLE_STAR_SHARE}
FROM (SELECT *, min(ts) OVER (PARTITION BY user_id) AS user_start,
             min(ts) OVER (PARTITION BY movie_id) AS movie_start FROM train)
GROUP BY rating_year"""

GENRE_TREND_BY_YEAR = f"""
WITH {TRAIN},
cells AS (
    SELECT genre, rating_year, count(*) AS n, avg(rating) AS mean_rating
    FROM train_rows GROUP BY ALL)
SELECT c.*, c.n / sum(c.n) OVER (PARTITION BY c.rating_year) AS share,
       rank() OVER (PARTITION BY c.rating_year ORDER BY c.n DESC) AS rank,
       coalesce(p.n, 0) AS n_previous
FROM cells c LEFT JOIN cells p
ON c.genre IS NOT DISTINCT FROM p.genre AND p.rating_year = c.rating_year - 1"""

RATING_BY_MOVIE_AGE = f"""
WITH {TRAIN}, {CATALOG}
SELECT CAST(floor(release_year / 10) * 10 AS INTEGER) AS release_decade,
       rating_year - release_year AS movie_age,
       count(*) AS n, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating
FROM train LEFT JOIN catalog USING (movie_id) GROUP BY ALL"""

POPULARITY_DECILES = f"""
WITH {TRAIN},
ids AS (
    SELECT kind, id, count(*) AS size, sum(rating) AS total
    FROM (SELECT unnest(['movie', 'user']) AS kind, unnest([movie_id, user_id]) AS id, rating
          FROM train)
    GROUP BY ALL),
placed AS (
    SELECT *, 10 * (row_number() OVER (PARTITION BY kind ORDER BY size DESC, id) - 1)
              // count(*) OVER (PARTITION BY kind) + 1 AS decile
    FROM ids)
SELECT kind, decile, count(*) AS n_ids, CAST(sum(size) AS BIGINT) AS n,
       min(size) AS min_n, max(size) AS max_n, sum(size) / (SELECT count(*) FROM train) AS share,
       sum(total) / sum(size) AS mean_rating
FROM placed GROUP BY kind, decile"""

GENRE_PAIR_RATINGS = f"""
WITH {TRAIN},
tags AS (SELECT movie_id, {DISTINCT_GENRE} AS genre FROM movies),
singles AS (SELECT genre, count(*) AS size FROM train JOIN tags USING (movie_id) GROUP BY ALL),
sized AS (SELECT * FROM tags JOIN singles USING (genre))
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS n, count(DISTINCT movie_id) AS n_movies,
       avg(rating) AS mean_rating,
       count(*) * (SELECT count(*) FROM train) / (a.size * b.size) AS lift
FROM train JOIN sized a USING (movie_id) JOIN sized b USING (movie_id)
WHERE a.genre < b.genre GROUP BY a.genre, b.genre, a.size, b.size"""

POINT_IN_TIME_RATING_MEANS = f"""
WITH {TRAIN}
SELECT DISTINCT user_id, movie_id, ts,
       count(*) OVER of_movie AS movie_n, avg(rating) OVER of_movie AS movie_mean,
       count(*) OVER of_user AS user_n, avg(rating) OVER of_user AS user_mean
FROM train WINDOW
of_movie AS (PARTITION BY movie_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
of_user AS (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

FEED_DRIFT_REPORT = f"""
WITH {TRAIN}, {FEED}, {CATALOG},
dated AS (
    SELECT *, CAST(date_trunc('month', {utc_date("received_ts")}) AS DATE) AS month_start
    FROM feed_rows),
sides AS (
    SELECT month_start, movie_id, rating, genre, true AS is_new FROM dated
    UNION ALL
    SELECT month_start, movie_id, rating, genre, false
    FROM train_rows, (SELECT DISTINCT month_start FROM dated)),
labelled AS (
    SELECT month_start, is_new, unnest(['rating', 'genre', 'release_year']) AS dimension,
           unnest([printf('%.2f', rating), genre, CAST(release_year AS VARCHAR)]) AS label
    FROM sides LEFT JOIN catalog USING (movie_id)),
counts AS (
    SELECT month_start, dimension, label, count(*) FILTER (NOT is_new) AS n_train,
           count(*) FILTER (is_new) AS n_feed
    FROM labelled GROUP BY ALL),
gaps AS (
    SELECT *, abs(n_feed / sum(n_feed) OVER w - n_train / nullif(sum(n_train) OVER w, 0)) AS gap
    FROM counts WINDOW w AS (PARTITION BY month_start, dimension))
SELECT * EXCLUDE (gap), sum(gap) OVER (PARTITION BY month_start, dimension) / 2 AS drift
FROM gaps"""

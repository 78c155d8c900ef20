"""DuckDB reference queries for the ``maintenance`` jobs."""

from halfstar.plans.common_sql import (
    FEED,
    REGULARIZED_MODEL,
    TRAIN,
    effect_levels_subquery,
    model_ctes,
    parse_integer,
)
from halfstar.plans.loading_sql import MOVIE_LINE_FIELDS

UPSERT_LATEST_RATINGS = f"""
WITH {TRAIN}, {FEED},
offers AS (
    SELECT user_id, movie_id, rating, ts, true AS is_stored FROM train
    UNION ALL SELECT user_id, movie_id, rating, ts, false FROM feed)
SELECT user_id, movie_id, rating, ts,
       CASE WHEN is_stored THEN 'unchanged'
            WHEN bool_or(is_stored) OVER (PARTITION BY user_id, movie_id) THEN 'updated'
            ELSE 'inserted' END AS status
FROM offers QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC, is_stored DESC) = 1"""

UPSERT_MOVIE_CATALOG = f"""
WITH winners AS (
    SELECT {parse_integer("movie_id")} AS id, title, genres
    FROM ({MOVIE_LINE_FIELDS}) JOIN movie_lines USING (line_no)
    WHERE len(string_split(line, '::')) >= 3 AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1)
SELECT coalesce(id, movie_id) AS movie_id, coalesce(w.title, m.title) AS title,
       coalesce(w.genres, m.genres) AS genres,
       CASE WHEN m.movie_id IS NULL THEN 'inserted'
            WHEN id IS NULL OR (w.title = m.title AND w.genres = m.genres) THEN 'unchanged'
            ELSE 'updated' END AS status
FROM movies m FULL JOIN winners w ON m.movie_id = id"""

APPEND_FEED_BY_YEAR = f"""
WITH {TRAIN}, {FEED}
SELECT rating_year, count(*) FILTER (NOT added) AS n_before, count(*) FILTER (added) AS n_added,
       count(*) AS n_after, avg(rating) AS mean_rating
FROM (SELECT rating_year, rating, false AS added FROM train
      UNION ALL SELECT rating_year, rating, true FROM feed)
GROUP BY ALL"""

REFRESH_MODEL_WITH_FEED = f"""
WITH {TRAIN}, {FEED}, {REGULARIZED_MODEL},
all_rows AS (SELECT * FROM train_rows UNION ALL BY NAME SELECT * FROM feed_rows),
{model_ctes("fresh", "all_rows", 4.5)}
SELECT later.term, later.level, later.n, earlier.effect AS old_effect, later.effect AS new_effect
FROM {effect_levels_subquery("fresh")} later LEFT JOIN {effect_levels_subquery("shrunk")} earlier
ON later.term = earlier.term AND later.level IS NOT DISTINCT FROM earlier.level"""

"""DuckDB reference queries for the ``exploration`` jobs."""

from halfstar.plans.common_sql import CLEANED, ON_SCALE, RATING_YEAR


def _column_profile(table: str, **column_types: str) -> str:
    column_selects = " UNION ALL ".join(
        f"""SELECT {ordinal} AS ordinal, '{name}' AS column_name, '{data_type}' AS data_type,
                   count(*) - count({name}) AS n_missing, count(*) AS n_rows FROM {table}"""
        for ordinal, (name, data_type) in enumerate(column_types.items(), start=1)
    )
    return f"WITH {CLEANED} {column_selects}"


def _histogram(key: str) -> str:
    return f"""
WITH {CLEANED},
sizes AS (SELECT log10(count(*)) AS x FROM cleaned WHERE {key} IS NOT NULL GROUP BY {key}),
widths AS (
    SELECT x, coalesce(nullif(max(x) OVER () - min(x) OVER (), 0) / 29, 0.1) AS w FROM sizes),
placed AS (SELECT w, CAST(ceil(x / w - 0.5 - 1e-8) AS BIGINT) AS k FROM widths),
bins AS (SELECT w, min(k) AS lowest, unnest(range(min(k), max(k) + 1)) AS k FROM placed GROUP BY w)
SELECT k - lowest AS bin, 10 ^ ((k - 0.5) * w) AS lower_edge, 10 ^ ((k + 0.5) * w) AS upper_edge,
       (SELECT count(*) FROM placed WHERE placed.k = bins.k) AS n
FROM bins"""


EXPLORATION_REPORT = f"""
WITH {CLEANED}
SELECT section, label, count(*) AS n FROM (
    SELECT 'rating' AS section, printf('%.2f', rating) AS label FROM cleaned
    WHERE rating IS NOT NULL
    UNION ALL SELECT 'rating_year', CAST(rating_year AS VARCHAR) FROM cleaned
    UNION ALL SELECT 'release_year', CAST(release_year AS VARCHAR) FROM cleaned
    UNION ALL SELECT 'genre', genre FROM cleaned)
GROUP BY ALL"""

RATING_QUALITY_AUDIT = f"""
WITH pairs AS (
    SELECT user_id, movie_id FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)
SELECT *, (SELECT count(*) FROM ratings) AS n_rows FROM (
    SELECT 'missing_field' AS rule, count(*) AS n_failed FROM ratings
    WHERE user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR isnan(rating) OR ts IS NULL
    UNION ALL SELECT 'off_scale', count(*) FROM ratings WHERE NOT isnan(rating) AND NOT {ON_SCALE}
    UNION ALL SELECT 'outside_years', count(*) FROM ratings
    WHERE {RATING_YEAR} NOT BETWEEN 1995 AND 2009
    UNION ALL SELECT 'uncatalogued_movie', count(movie_id)
    FROM ratings ANTI JOIN movies USING (movie_id)
    UNION ALL SELECT 'repeated_row', count(*) - count(DISTINCT (user_id, movie_id, rating, ts))
    FROM ratings
    UNION ALL SELECT 'repeated_pair', count(*) - count(DISTINCT (user_id, movie_id)) FROM pairs)"""

TABLE_SHAPE = f"""
WITH {CLEANED}
SELECT (SELECT count(*) FROM joined) AS n_rows, 6 AS n_columns, count(*) AS n_genre_rows
FROM cleaned"""

DISTINCT_COUNTS = """
SELECT count(DISTINCT [user_id]) AS n_users, count(DISTINCT [movie_id]) AS n_movies FROM ratings"""

YEAR_RANGES = f"""
WITH {CLEANED}
SELECT min(rating_year) AS min_rating_year, max(rating_year) AS max_rating_year,
       min(release_year) AS min_release_year, max(release_year) AS max_release_year
FROM joined"""

TABLE_OVERVIEW = f"""
SELECT * FROM ({TABLE_SHAPE}) POSITIONAL JOIN ({DISTINCT_COUNTS}) POSITIONAL JOIN ({YEAR_RANGES})"""

MISSING_VALUE_PROFILE = _column_profile(
    "joined",
    user_id="bigint",
    movie_id="bigint",
    rating="double",
    ts="bigint",
    title="string",
    genres="string",
)

CLEANED_COLUMN_PROFILE = _column_profile(
    "cleaned",
    user_id="bigint",
    movie_id="bigint",
    rating="double",
    rating_year="int",
    title="string",
    release_year="int",
    genre="string",
)

PREVIEW_ROWS = f"""
WITH {CLEANED}
SELECT row_number() OVER (ORDER BY user_id, movie_id, ts, rating) AS row_no,
       user_id, movie_id, rating, ts, raw_title AS title, genres
FROM joined QUALIFY row_no <= 12"""

RATINGS_PER_USER = f"""
WITH {CLEANED},
by_row AS (SELECT user_id, count(*) AS n FROM cleaned GROUP BY ALL),
by_rating AS (SELECT user_id AS id, count(*) AS n_ratings FROM joined GROUP BY ALL)
SELECT user_id, n, n_ratings FROM by_row JOIN by_rating ON user_id IS NOT DISTINCT FROM id"""

RATINGS_PER_MOVIE = f"""
WITH {CLEANED},
by_row AS (SELECT movie_id, title, count(*) AS n FROM cleaned GROUP BY ALL),
by_rating AS (SELECT movie_id AS id, count(*) AS n_ratings FROM joined GROUP BY ALL)
SELECT movie_id, title, n, n_ratings
FROM by_row JOIN by_rating ON movie_id IS NOT DISTINCT FROM id"""

TOP_MOVIES = f"""
SELECT row_number() OVER (ORDER BY n DESC, movie_id) AS rank, * FROM ({RATINGS_PER_MOVIE})
WHERE movie_id IS NOT NULL QUALIFY rank <= 10"""

TOP_USERS = f"""
SELECT row_number() OVER (ORDER BY n DESC, user_id) AS rank, * FROM ({RATINGS_PER_USER})
WHERE user_id IS NOT NULL QUALIFY rank <= 10"""

MOVIE_ACTIVITY_HISTOGRAM = _histogram("movie_id")

USER_ACTIVITY_HISTOGRAM = _histogram("user_id")

MOVIES_BY_POPULARITY = (
    f"SELECT movie_id, n FROM ({RATINGS_PER_MOVIE}) ORDER BY n DESC, movie_id"
)

RATING_FREQUENCY = f"""
WITH {CLEANED}
SELECT rating, count(*) AS n FROM cleaned WHERE rating IS NOT NULL GROUP BY ALL ORDER BY rating"""

RATINGS_PER_YEAR = f"""
WITH {CLEANED} SELECT rating_year, count(*) AS n FROM cleaned GROUP BY ALL ORDER BY n DESC, 1"""

RATINGS_PER_RELEASE_YEAR = f"""
WITH {CLEANED} SELECT release_year, count(*) AS n FROM cleaned GROUP BY ALL ORDER BY 1"""

RATINGS_PER_GENRE = f"""
WITH {CLEANED} SELECT genre, count(*) AS n FROM cleaned GROUP BY ALL ORDER BY n DESC, 1"""

GENRE_FREQUENCY_RANK = f"""
WITH {CLEANED},
counts AS (
    SELECT genre, count(*) AS n, count(DISTINCT movie_id) AS n_movies FROM cleaned GROUP BY ALL)
SELECT *, row_number() OVER (ORDER BY n, genre) AS level FROM counts WHERE genre IS NOT NULL
UNION ALL SELECT *, NULL FROM counts WHERE genre IS NULL"""

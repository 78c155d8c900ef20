"""DuckDB reference queries for the ``preparation`` jobs."""

from halfstar.plans.common_sql import CATALOG, CLEANED, GENRE, RATING_YEAR

CLEAN_RATINGS = f"WITH {CLEANED} SELECT * FROM cleaned"

MOVIE_RELEASE_YEARS = (
    f"WITH {CATALOG} SELECT movie_id, title, name, release_year FROM catalog"
)

CLEANED_CATALOG = (
    f"WITH {CATALOG} SELECT movie_id, title, genres, release_year FROM catalog"
)

MOVIE_ATTRIBUTES = f"WITH {CATALOG} SELECT movie_id, genres, release_year FROM catalog"

JOINED_RATINGS = (
    "SELECT r.*, title, genres FROM ratings r LEFT JOIN movies USING (movie_id)"
)

RATING_GENRE_ROWS = (
    f"SELECT r.*, {GENRE} AS genre FROM ratings r LEFT JOIN movies USING (movie_id)"
)

RATING_TIMES = "SELECT user_id, movie_id, ts, make_timestamp(ts * 1000000) AS rated_at FROM ratings"

RATING_YEARS = f"SELECT *, {RATING_YEAR} AS rating_year FROM ratings"

RATINGS_WITH_MOVIE_AGE = f"""
WITH {CATALOG}
SELECT r.*, {RATING_YEAR} - release_year AS movie_age
FROM ratings r LEFT JOIN catalog USING (movie_id)"""

TRIMMED_TITLES = f"""
WITH {CATALOG} SELECT movie_id, title, title <> raw_title AS was_padded FROM catalog"""

TITLE_PARTS = (
    f"WITH {CATALOG} SELECT movie_id, raw_title AS title, name, token FROM catalog"
)

TITLE_LENGTHS = f"""
WITH {CATALOG}
SELECT movie_id, length(raw_title) AS title_length, length(token) AS token_length FROM catalog"""

YEAR_RANGE_STARTS = f"""
WITH {CATALOG} SELECT movie_id, token, string_split(token, '-')[1] AS range_start FROM catalog"""

YEAR_TEXTS = f"""
WITH {CATALOG} SELECT movie_id, length(token) > 4 AS is_range, year_text FROM catalog"""

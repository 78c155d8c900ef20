"""Shared DuckDB SQL fragments for the jobs' reference queries.

They implement the definitions directly: genres are fully exploded and each model is fit separately.
This keeps them independent of the optimizations used in the Spark jobs.
"""

from collections.abc import Sequence

ON_SCALE = "rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)"
VALID = (
    f"user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL AND {ON_SCALE}"
)
GENRE = "unnest(coalesce(string_split(genres, '|'), [NULL]))"
DISTINCT_GENRE = (
    "unnest(list_distinct(list_filter(string_split(genres, '|'), lambda g: g <> '')))"
)
LAMBDAS = "SELECT CAST(range AS DOUBLE) / 2 AS reg_param FROM range(2, 17)"
RMSE = "sqrt(avg((rating - prediction) ^ 2))"

TERM_KEYS = {
    "movie": "movie_id",
    "user": "user_id",
    "genre": "genre",
    "year": "rating_year",
}
ALL_TERMS = tuple(TERM_KEYS)
REGULARIZED_TERMS = ALL_TERMS[:3]


def utc_date(epoch_seconds: str) -> str:
    """Return SQL that converts epoch seconds to a UTC date."""
    return f"(DATE '1970-01-01' + CAST(floor({epoch_seconds} / 86400) AS INTEGER))"


def parse_integer(field: str) -> str:
    """Return SQL that parses a plain integer string as a BIGINT, or NULL if invalid."""
    is_integer = f"regexp_full_match({field}, ' *-?[0-9]+ *')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST({field} AS BIGINT) END"


def parse_double(field: str) -> str:
    """Return SQL that parses a plain decimal string as a finite DOUBLE, or NULL if invalid."""
    value = f"TRY_CAST({field} AS DOUBLE)"
    is_decimal = rf"regexp_full_match({field}, ' *-?[0-9]+(\.[0-9]+)? *')"
    return f"CASE WHEN {is_decimal} AND isfinite({value}) THEN {value} END"


RATING_YEAR = f"CAST(year({utc_date('ts')}) AS INTEGER)"

CATALOG = r"""
trimmed AS (
    SELECT movie_id, genres, title AS raw_title,
           regexp_replace(title, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS title
    FROM movies),
tokens AS (
    SELECT *, regexp_extract_all(title, '(?s)^(.*) \([0-9 -]*\)$', 1)[1] AS name,
           regexp_extract_all(title, ' \(([0-9 -]*)\)$', 1)[1] AS token
    FROM trimmed),
catalog AS (
    SELECT *, if(length(token) > 4, split_part(token, '-', 1), token) AS year_text,
           CASE WHEN regexp_full_match(year_text, ' *-?[0-9]+ *')
                THEN TRY_CAST(year_text AS INTEGER) END AS release_year
    FROM tokens)"""

# Unfiltered log joined to movies: ``joined`` (one row per rating), ``cleaned`` (genres exploded).
CLEANED = f"""{CATALOG},
joined AS (
    SELECT user_id, movie_id, if(isnan(rating), NULL, rating) AS rating, ts,
           {RATING_YEAR} AS rating_year, raw_title, title, release_year, genres
    FROM ratings LEFT JOIN catalog USING (movie_id)),
cleaned AS (
    SELECT user_id, movie_id, rating, rating_year, title, release_year, {GENRE} AS genre
    FROM joined)"""


def valid_ratings_ctes(name: str, table: str) -> str:
    """Build the CTEs ``<name>`` (valid ratings) and ``<name>_rows`` (exploded by genre)."""
    return f"""
{name} AS (SELECT *, {RATING_YEAR} AS rating_year FROM {table} WHERE {VALID}),
{name}_rows AS (SELECT v.*, {GENRE} AS genre FROM {name} v LEFT JOIN movies USING (movie_id))"""


TRAIN = valid_ratings_ctes("train", "ratings")
PROBE = valid_ratings_ctes("probe", "probe_ratings")
FINAL = valid_ratings_ctes("final", "final_ratings")
FEED = valid_ratings_ctes("feed", "(SELECT DISTINCT * FROM rating_feed)")


def predictions_subquery(
    model: str, table: str, terms: Sequence[str] = REGULARIZED_TERMS
) -> str:
    """Build a subquery that adds a fitted model's ``mu``, effects and ``prediction`` to a table."""
    join_keys = {term: TERM_KEYS.get(term, term) for term in terms}
    effect_columns = "".join(
        f", {model}_{term}.effect AS {term}_effect" for term in terms
    )
    effect_sum = "".join(f" + coalesce({model}_{term}.effect, 0)" for term in terms)
    joins = "".join(
        f" LEFT JOIN {model}_{term} ON r.{key} IS NOT DISTINCT FROM {model}_{term}.{key}"
        for term, key in join_keys.items()
    )
    with_mean = f"(SELECT *, (SELECT mu FROM {model}_mean) AS mu FROM {table})"
    return f"(SELECT r.*{effect_columns}, mu{effect_sum} AS prediction FROM {with_mean} r{joins})"


def model_ctes(
    model: str, table: str, reg_param: float, terms: Sequence[str] = REGULARIZED_TERMS
) -> str:
    """Build CTEs ``<model>_mean`` and ``<model>_<term>`` to fit an additive model sequentially."""
    ctes = [f"{model}_mean AS (SELECT avg(rating) AS mu, count(*) AS n FROM {table})"]
    for index, term in enumerate(terms):
        ctes.append(f"""
{model}_{term} AS (
    SELECT {TERM_KEYS.get(term, term)}, count(*) AS n,
           sum(rating - prediction) / (count(*) + {reg_param}) AS effect
    FROM {predictions_subquery(model, table, terms[:index])} GROUP BY 1)""")
    return ",".join(ctes)


def effect_levels_subquery(model: str, terms: Sequence[str] = REGULARIZED_TERMS) -> str:
    """Build a subquery listing a fitted model as ``term``, ``level``, ``n`` and ``effect`` rows."""
    level_selects = "".join(
        f" UNION ALL SELECT '{term}', CAST({TERM_KEYS[term]} AS VARCHAR), n, round(effect, 9) + 0"
        f" FROM {model}_{term}"
        for term in terms
    )
    mean_select = f"SELECT 'mean' AS term, 'all' AS level, n, round(mu, 9) AS effect FROM {model}_mean"
    return f"({mean_select}{level_selects})"


UNREGULARIZED_MODEL = model_ctes("plain", "train_rows", 0, ALL_TERMS)
REGULARIZED_MODEL = model_ctes("shrunk", "train_rows", 4.5)

# CTEs for the holdout sets and both standard models. Unreferenced CTEs are not evaluated.
MODELS = f"{TRAIN}, {PROBE}, {FINAL}, {UNREGULARIZED_MODEL}, {REGULARIZED_MODEL}"

"""DuckDB reference queries for the ``selection`` jobs with an exact expected result."""

from halfstar.plans.common_sql import (
    CATALOG,
    FINAL,
    LAMBDAS,
    PROBE,
    RMSE,
    TRAIN,
    model_ctes,
    predictions_subquery,
)


def _scenario_predictions_sql(name: str, source: str) -> str:
    """Build CTE ``name``, scoring each ``scenario`` with a model fit on its ``trains`` rows."""

    def build_effect_sql(key: str, baseline: str) -> str:
        window = f"FILTER (trains) OVER (PARTITION BY scenario, {key})"
        return f"coalesce(sum(rating - {baseline}) {window} / (count(*) {window} + reg_param), 0)"

    return f"""
{name}_0 AS (SELECT *, avg(rating) FILTER (trains) OVER (PARTITION BY scenario) AS mu FROM {source}),
{name}_1 AS (SELECT *, mu + {build_effect_sql("movie_id", "mu")} AS with_movie FROM {name}_0),
{name}_2 AS (SELECT *, with_movie + {build_effect_sql("user_id", "with_movie")} AS with_user FROM {name}_1),
{name} AS (SELECT *, with_user + {build_effect_sql("genre", "with_user")} AS prediction FROM {name}_2)"""


_SWEEP_CTES = f"""{TRAIN}, {PROBE}, {FINAL},
everything AS (
    SELECT 'train' AS source, * FROM train_rows
    UNION ALL SELECT 'probe', * FROM probe_rows UNION ALL SELECT 'final', * FROM final_rows),
trials AS (
    SELECT *, reg_param AS scenario, source = 'train' AS trains FROM everything, ({LAMBDAS})),
{_scenario_predictions_sql("tried", "trials")},
curve AS (SELECT reg_param, {RMSE} AS rmse FROM tried WHERE source = 'probe' GROUP BY ALL),
best AS (SELECT * FROM curve ORDER BY round(rmse, 9), reg_param LIMIT 1)"""

LAMBDA_SWEEP = f"""
WITH {_SWEEP_CTES} SELECT *, reg_param = (SELECT reg_param FROM best) AS is_best FROM curve"""

BEST_LAMBDA = f"WITH {_SWEEP_CTES} SELECT * FROM best"

TUNED_REFIT_VALIDATION = f"""
WITH {_SWEEP_CTES},
together AS (SELECT e.*, reg_param, 1 AS scenario, source <> 'final' AS trains
             FROM everything e, best),
{_scenario_predictions_sql("refitted", "together")}
SELECT reg_param, rmse AS rmse_probe,
       (SELECT {RMSE} FROM tried WHERE source = 'final' AND scenario = best.reg_param)
           AS rmse_final,
       (SELECT {RMSE} FROM refitted WHERE source = 'final') AS rmse_final_refit
FROM best"""

SHRINKAGE_BY_LAMBDA = f"""
WITH {TRAIN},
movie_sums AS (
    SELECT count(*) AS n, sum(rating - (SELECT avg(rating) FROM train_rows)) AS excess
    FROM train_rows GROUP BY movie_id)
SELECT reg_param, avg(n / (n + reg_param)) AS mean_share_kept,
       sqrt(avg((excess / (n + reg_param)) ^ 2)) AS rms_effect
FROM movie_sums, ({LAMBDAS}) GROUP BY ALL"""

SEPARATE_LAMBDA_GRID = f"""
WITH {TRAIN}, {PROBE},
movie_grid AS (SELECT reg_param AS movie_lambda, (SELECT avg(rating) FROM train) AS mu
               FROM ({LAMBDAS})),
user_grid AS (SELECT reg_param AS user_lambda FROM ({LAMBDAS})),
by_movie AS (
    SELECT movie_lambda, movie_id, mu + sum(rating - mu) / (count(*) + movie_lambda) AS with_movie
    FROM train, movie_grid GROUP BY movie_lambda, movie_id, mu),
by_user AS (
    SELECT movie_lambda, user_lambda, user_id,
           sum(rating - with_movie) / (count(*) + user_lambda) AS effect
    FROM train JOIN by_movie USING (movie_id), user_grid GROUP BY 1, 2, 3),
scores AS (
    SELECT movie_lambda, user_lambda,
           sqrt(avg((rating - coalesce(with_movie, mu) - coalesce(effect, 0)) ^ 2)) AS rmse
    FROM (SELECT * FROM probe, movie_grid, user_grid)
    LEFT JOIN by_movie USING (movie_lambda, movie_id)
    LEFT JOIN by_user USING (movie_lambda, user_lambda, user_id)
    GROUP BY ALL)
SELECT *, row_number() OVER (ORDER BY round(rmse, 9), movie_lambda, user_lambda) = 1 AS is_best
FROM scores"""

YEARLY_BACKTEST = f"""
WITH {TRAIN},
years AS (SELECT DISTINCT rating_year AS scenario FROM train),
histories AS (
    SELECT *, rating_year < scenario AS trains, 4.5 AS reg_param
    FROM train_rows JOIN years ON rating_year <= scenario),
{_scenario_predictions_sql("replayed", "histories")}
SELECT scenario AS rating_year,
       count(*) FILTER (trains) AS n_train, count(*) FILTER (NOT trains) AS n_test,
       sqrt(avg((rating - mu) ^ 2) FILTER (NOT trains)) AS rmse_mean,
       sqrt(avg((rating - prediction) ^ 2) FILTER (NOT trains)) AS rmse_model
FROM replayed GROUP BY scenario HAVING n_train > 0"""


def _candidate_score_sql(name: str, *extra_terms: str) -> str:
    terms = ("movie", "user", *extra_terms)
    return f"""(
WITH {model_ctes("trial", "described_train", 4.5, terms)}
SELECT '{name}' AS candidate, {RMSE} AS rmse FROM {predictions_subquery("trial", "described_probe", terms)})"""


EFFECT_SELECTION = f"""
WITH {TRAIN}, {PROBE}, {CATALOG},
described_train AS (
    SELECT *, rating_year - release_year AS age FROM train LEFT JOIN catalog USING (movie_id)),
described_probe AS (
    SELECT *, rating_year - release_year AS age FROM probe LEFT JOIN catalog USING (movie_id))
{_candidate_score_sql("none")} UNION ALL
{_candidate_score_sql("genre_list", "genres")} UNION ALL
{_candidate_score_sql("rating_year", "rating_year")} UNION ALL
{_candidate_score_sql("release_year", "release_year")} UNION ALL
{_candidate_score_sql("movie_age", "age")}"""

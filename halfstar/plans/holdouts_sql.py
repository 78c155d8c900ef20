"""DuckDB reference queries for the ``holdouts`` jobs whose results do not depend on the seed."""

from halfstar.plans.common_sql import FINAL, PROBE, TRAIN

STRATIFIED_SPLIT = f"""
WITH {TRAIN},
quartiles AS (
    SELECT list_sort(list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]))) AS breaks
    FROM train),
cut AS (
    SELECT breaks, len(list_filter(breaks[2:-2], lambda b: b < rating)) AS stratum
    FROM train, quartiles)
SELECT stratum, breaks[stratum + 1] AS lower_break,
       coalesce(breaks[stratum + 2], breaks[1]) AS upper_break,
       count(*) AS n, (count(*) + 9) // 10 AS n_drawn, count(*) - (count(*) + 9) // 10 AS n_kept
FROM cut GROUP BY ALL"""

COLD_START_REPAIR = f"""
WITH {TRAIN}, {PROBE}
SELECT *, if(user_known AND movie_known, 'test', 'train') AS side FROM (
    SELECT user_id, movie_id, rating, ts, user_id IN (SELECT user_id FROM train) AS user_known,
           movie_id IN (SELECT movie_id FROM train) AS movie_known
    FROM probe)"""

WARM_PROBE_RATINGS = f"""
SELECT user_id, movie_id, rating, ts FROM ({COLD_START_REPAIR}) WHERE side = 'test'"""

COLD_PROBE_RATINGS = f"""
SELECT user_id, movie_id, rating, ts FROM ({COLD_START_REPAIR}) WHERE side = 'train'"""

REPAIRED_TRAINING_SET = f"""
(WITH {TRAIN} SELECT user_id, movie_id, rating, ts FROM train) UNION ALL ({COLD_PROBE_RATINGS})"""

HOLDOUT_COVERAGE_AUDIT = f"""
WITH {TRAIN}, {PROBE}, {FINAL},
held AS (SELECT 'probe' AS holdout, * FROM probe UNION ALL SELECT 'final', * FROM final),
classified AS (
    SELECT holdout, rating, CASE
        WHEN [user_id, movie_id] IN (SELECT [user_id, movie_id] FROM train) THEN 'pair_seen'
        WHEN user_id IN (SELECT user_id FROM train)
            THEN if(movie_id IN (SELECT movie_id FROM train), 'both_seen', 'new_movie')
        ELSE if(movie_id IN (SELECT movie_id FROM train), 'new_user', 'both_new') END AS coverage
    FROM held),
classes AS (
    SELECT *, unnest(['pair_seen', 'both_seen', 'new_user', 'new_movie', 'both_new']) AS coverage
    FROM (SELECT unnest(['probe', 'final']) AS holdout))
SELECT holdout, coverage, count(rating) AS n,
       count(rating) / nullif(sum(count(rating)) OVER (PARTITION BY holdout), 0) AS share,
       avg(rating) AS mean_rating
FROM classes LEFT JOIN classified USING (holdout, coverage) GROUP BY holdout, coverage"""

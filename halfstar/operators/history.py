"""Point-in-time features: movie and user statistics as of just before each rating."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, try_divide, when, xxhash64

from halfstar.functions.columns import ColumnOrName
from halfstar.operators.joins import having, lookup
from halfstar.operators.summaries import ENTITY_KEYS, rating_totals
from halfstar.session import run_concurrently
from halfstar.sources.tables import create_literal_df
from halfstar.sources.workspace import materialize

MAX_WINDOW_ROWS = 200_000
EVENT_KEYS = ("user_id", "movie_id", "ts")


def running_means(
    ratings: DataFrame, max_window_rows: int = MAX_WINDOW_ROWS
) -> DataFrame:
    """Return the count and mean of prior user and movie ratings for each user, movie and ``ts``.

    Each key normally uses one window partition. Keys with more than ``max_window_rows`` ratings get
    their running totals from ``_hot_key_totals``, and their rows are salted to avoid window skew.
    """
    jobs = [
        partial(_hot_key_totals, ratings, key, max_window_rows)
        for key in ENTITY_KEYS.values()
    ]
    hot_totals_by_key = run_concurrently(ratings.sparkSession, jobs)

    features = rating_totals(ratings, *EVENT_KEYS)
    for (kind, key), hot_totals in zip(ENTITY_KEYS.items(), hot_totals_by_key):
        partition_by = [key, when(col("n_before").isNotNull(), xxhash64(*EVENT_KEYS))]
        n, total = (
            coalesce(f"{c}_before", _sum_before(c, partition_by, "ts"))
            for c in ("n", "total")
        )
        features = lookup(features, hot_totals, key, "ts", salt_by=ratings).select(
            *features.columns,
            n.alias(f"{kind}_n"),
            try_divide(total, n).alias(f"{kind}_mean"),
        )
    return features.drop("n", "total")


def _hot_key_totals(ratings: DataFrame, key: str, max_window_rows: int) -> DataFrame:
    """Compute ``n_before`` and ``total_before`` for each hot key and rating timestamp.

    Running totals are computed within each period and added to the totals of earlier periods. A
    period spans ``max_window_rows`` seconds, which bounds the window size even during a burst of
    ratings.
    """
    hot_keys = materialize(
        ratings.groupBy(key).count().filter(col("count") > max_window_rows)
    )
    if hot_keys.isEmpty():
        schema = f"{key} BIGINT, ts BIGINT, n_before BIGINT, total_before DOUBLE"
        return create_literal_df(ratings.sparkSession, [], schema)

    period = expr(f"ts DIV {max_window_rows}")
    ts_totals = materialize(
        rating_totals(having(ratings, hot_keys, key, salt_by=ratings), key, "ts")
    )
    ts_totals = ts_totals.withColumn("period", period)
    period_totals = ts_totals.groupBy(key, "period").agg(
        *(F.sum(c).alias(c) for c in ("n", "total"))
    )
    prior_totals = [
        _sum_before(c, [key], "period").alias(f"{c}_carried") for c in ("n", "total")
    ]
    running_totals = [
        (col(f"{c}_carried") + _sum_before(c, [key, "period"], "ts")).alias(
            f"{c}_before"
        )
        for c in ("n", "total")
    ]
    joined = lookup(
        ts_totals, period_totals.select(key, "period", *prior_totals), key, "period"
    )
    return joined.select(key, "ts", *running_totals)


def _sum_before(
    value_col: str, partition_by: Sequence[ColumnOrName], time_col: str
) -> Column:
    """Sum ``value_col`` over rows in the window partition with a strictly earlier ``time_col``."""
    window = Window.partitionBy(*partition_by).orderBy(time_col)
    same_time_window = window.rangeBetween(Window.currentRow, Window.currentRow)
    return F.sum(value_col).over(window) - F.sum(value_col).over(same_time_window)

"""Approximate profiling of very large rating tables using mergeable sketches with error bounds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    count,
    desc,
    expr,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
)

from halfstar.operators.cleaning import genre_rows, with_rating_year
from halfstar.operators.joins import lookup
from halfstar.operators.ranking import LIST_LENGTH, top_k_per_group
from halfstar.session import scoped_settings
from halfstar.sources.workspace import materialize

# 2^13 registers give a distinct count a standard error of about 1.2%.
HLL_REGISTER_BITS = 13
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Tracking this many movies keeps every count's error within 0.035% of its year's ratings.
TRACKED_MOVIES = 10_000
# Per-task sketches are first merged into this many shards, to avoid merging them all in one task.
MERGE_SHARDS = 1024

ACTIVITY_PERCENTILES = (10, 25, 50, 75, 90, 95, 99)
# The grains of a cube over genre and year, in the order of Spark's grouping ids.
GRAINS = ("genre_year", "genre", "year", "all")

# By default a task falls back to sort-based aggregation at 128 groups; genre x year exceeds that.
SKETCH_AGGREGATION_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"
}


def estimate_audience(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate distinct users and movies per genre and year, per genre, per year and overall.

    Sketches are built once, at the finest grain, and merged for the coarser grains.
    """
    exploded = genre_rows(with_rating_year(ratings), catalog)
    sketches = (
        _with_shard(exploded)
        .groupBy("genre", "rating_year", "shard")
        .agg(
            count("*").alias("n"),
            hll_sketch_agg("user_id", HLL_REGISTER_BITS).alias("users"),
            hll_sketch_agg("movie_id", HLL_REGISTER_BITS).alias("movies"),
        )
    )
    with scoped_settings(ratings.sparkSession, SKETCH_AGGREGATION_CONF):
        sketches = materialize(sketches)
    estimates = sketches.cube("genre", "rating_year").agg(
        lit(list(GRAINS))[grouping_id()].alias("grain"),
        F.sum("n").alias("n"),
        hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
        hll_sketch_estimate(hll_union_agg("movies")).alias("approx_movies"),
    )
    return estimates.select(
        "grain", "genre", "rating_year", "n", "approx_users", "approx_movies"
    )


def estimate_activity(
    ratings: DataFrame, key: str, percentiles: Sequence[int] = ACTIVITY_PERCENTILES
) -> DataFrame:
    """Estimate quantiles of the number of ratings per id."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summary = (
        ratings.groupBy(key)
        .count()
        .agg(
            count("*").alias("n_ids"),
            percentile_approx("count", probabilities, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    exploded = summary.select(
        "*", posexplode(lit(list(percentiles))).alias("index", "pct")
    )
    return exploded.select("pct", "n_ids", get("quantiles", "index").alias("n_ratings"))


def estimate_frequent_movies(
    ratings: DataFrame, k: int = LIST_LENGTH, tracked: int = TRACKED_MOVIES
) -> DataFrame:
    """Estimate each year's ``k`` most rated movies using a fixed-size frequent-items sketch.

    The sketch reports only movies whose counts exceed its error bound. Years with fewer than
    ``k`` such movies fall back to exact counts.
    """
    df = with_rating_year(ratings)
    sketches = (
        _with_shard(df)
        .groupBy("rating_year", "shard")
        .agg(
            count("*").alias("n"),
            expr(f"approx_top_k_accumulate(movie_id, {tracked})").alias("sketch"),
        )
    )
    estimate_sql = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {tracked}), {tracked})"
    )
    estimates = materialize(
        sketches.groupBy("rating_year").agg(
            F.sum("n").alias("n_year"), expr(estimate_sql).alias("frequent")
        )
    )
    has_k_items = array_size("frequent") >= k
    counts = estimates.filter(has_k_items).select(
        "rating_year", "n_year", inline("frequent")
    )
    fallback_years = estimates.filter(~has_k_items).drop("frequent")
    if not fallback_years.isEmpty():
        fallback_ratings = lookup(df, fallback_years, "rating_year", how="inner")
        counts = counts.union(
            fallback_ratings.groupBy("rating_year", "n_year", "movie_id").count()
        )
    counts = counts.toDF("rating_year", "n_year", "movie_id", "approx_n")
    ranked = top_k_per_group(counts, k, ["rating_year"], desc("approx_n"), "movie_id")
    return ranked.select("rating_year", "rank", "movie_id", "approx_n", "n_year")


def _with_shard(df: DataFrame) -> DataFrame:
    return df.withColumn("shard", spark_partition_id() % MERGE_SHARDS)

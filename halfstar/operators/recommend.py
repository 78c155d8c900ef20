"""Per-user recommendations from a global movie ranking, and metrics to evaluate them."""

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    least,
    lit,
    log2,
    sequence,
    sort_array,
)

from halfstar.functions.ratings import USER_MOVIE_KEY
from halfstar.functions.statistics import stable
from halfstar.operators.joins import having, lookup, union_all
from halfstar.operators.ranking import LIST_LENGTH, top_k_per_group, with_position
from halfstar.sources.workspace import materialize

POSITIONS_PER_PAGE = 1024
MIN_LIKED_RATING = 4.0


def best_unrated_movies(
    users: DataFrame,
    ratings: DataFrame,
    movie_scores: DataFrame,
    k: int = LIST_LENGTH,
    page_size: int = POSITIONS_PER_PAGE,
) -> DataFrame:
    """Return each user's exact top ``k`` unrated movies by ``appeal``.

    Movies are ranked once, with ties going to the lower id, and the ranking is paginated. A user's
    recommendations are the first positions they have not rated. The first page is searched for
    every user. Later pages are searched only for users who saturate it (fewer than ``k`` unrated
    positions remain), and only those pages that contain their ratings or follow a saturated page.
    """
    if k > page_size:
        raise ValueError(f"A list of {k} does not fit a page of {page_size}")
    ranking = materialize(
        with_position(movie_scores, stable("appeal").desc(), "movie_id")
    )
    ranking = ranking.withColumn("page", expr(f"(position - 1) DIV {page_size}"))

    def get_rated_positions(
        base_pages: DataFrame, rated: DataFrame, movies: DataFrame
    ) -> DataFrame:
        joined = lookup(rated, movies, "movie_id", how="inner", salt_by=ratings)
        combined = union_all([base_pages, joined.select("user_id", "page", "position")])
        return combined.groupBy("user_id", "page").agg(
            collect_set("position").alias("taken")
        )

    first_pages = users.select("user_id", lit(0).alias("page"))
    # The limit drops no rows; it tells the planner that one page is small enough to broadcast.
    candidates = ranking.filter("page = 0").limit(page_size)
    pages = materialize(get_rated_positions(first_pages, ratings, candidates))
    is_saturated = array_size("taken") > page_size - k
    heavy_users = pages.filter(is_saturated)
    if not heavy_users.isEmpty():
        history = having(ratings, heavy_users, "user_id", salt_by=ratings)
        rated_pages = get_rated_positions(first_pages.limit(0), history, ranking)
        next_pages = rated_pages.filter(is_saturated).selectExpr(
            "user_id", "page + 1 AS page"
        )
        pages = pages.union(
            get_rated_positions(next_pages, history, ranking.filter("page > 0"))
        )
        candidates = ranking

    offset = col("page") * page_size
    scan_length = least(array_size("taken") + k, lit(page_size))
    gaps = array_except(sequence(offset + 1, offset + scan_length), "taken")
    unrated = pages.select(
        "user_id", explode(F.slice(sort_array(gaps), 1, k)).alias("position")
    )
    top_positions = top_k_per_group(unrated, k, ["user_id"], "position")
    recommendations = lookup(
        top_positions, candidates, "position", how="inner", salt_by=unrated
    )
    return recommendations.select("user_id", "rank", "movie_id", "appeal")


def liked_movies(holdout: DataFrame, train: DataFrame) -> DataFrame:
    """Return distinct user-movie pairs rated highly in the hold-out and absent from training."""
    liked = (
        holdout.filter(col("rating") >= MIN_LIKED_RATING)
        .select(*USER_MOVIE_KEY)
        .distinct()
    )
    return liked.join(
        train.select(*USER_MOVIE_KEY).distinct(), list(USER_MOVIE_KEY), "left_anti"
    )


def compute_ranking_metrics(
    recs: DataFrame, liked: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Compute mean precision, recall and NDCG at ``k`` over users with at least one liked movie."""
    user_stats = (
        liked.join(recs, list(USER_MOVIE_KEY), "left")
        .groupBy("user_id")
        .agg(
            count("*").alias("liked"),
            count("rank").alias("hits"),
            coalesce(F.sum(1 / log2(col("rank") + 1)), lit(0.0)).alias("gain"),
        )
    )
    ideal_dcgs = list(
        itertools.accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1))
    )
    ideal_dcg = lit(ideal_dcgs)[least("liked", lit(k)) - 1]
    return user_stats.agg(
        count("*").alias("n_users"),
        avg(col("hits") / k).alias(f"precision_at_{k}"),
        avg(col("hits") / col("liked")).alias(f"recall_at_{k}"),
        avg(col("gain") / ideal_dcg).alias(f"ndcg_at_{k}"),
    )

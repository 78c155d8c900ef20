"""Exact per-user top-k recommendations from a factor model, without scoring every user-movie pair.

Movies are ranked by ``appeal``: the movie's offset plus the dot product of the user and movie
factors. By the Cauchy-Schwarz inequality, this is bounded by the product of two norms, the user's
and the movie's (``reach``). Movies are sorted by descending norm and split into blocks. Every user
is scored against the first block to set their top-k threshold (``bar``), and then only against
blocks whose upper bound can still meet it. Regularization keeps the norms of rarely rated movies
small, so most of the long tail is pruned (the length-based pruning of Teflioudi, Gemulla and
Mykytiuk, 2015).
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    expr,
    greatest,
    hypot,
    length,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.functions.kernels import best_unrated
from halfstar.models.factorization import FactorModel
from halfstar.operators.joins import lookup
from halfstar.operators.ranking import LIST_LENGTH, top_k_per_group, with_position
from halfstar.sources.workspace import materialize

MOVIES_PER_BLOCK = 1024
USERS_PER_TILE = 4096
# Each user is shuffled once per span of this many blocks; users per tile scale by the same factor.
BLOCKS_PER_SPAN = 16
# Keeps floating-point error from pruning a movie that ties with the threshold.
TOLERANCE = 1e-9

MATCH_SCHEMA = "user_id BIGINT, movie_id BIGINT, appeal DOUBLE"


def recommend_by_factors(
    model: FactorModel,
    rated: DataFrame,
    candidates: DataFrame,
    k: int = LIST_LENGTH,
    block_size: int = MOVIES_PER_BLOCK,
) -> DataFrame:
    """Return the top ``k`` candidates for each user in the model, excluding pairs in ``rated``."""
    eligible = model.movies.join(candidates, "movie_id", "left_semi")
    # Any positive scale gives a valid bound; the RMS user norm makes it tight for most users.
    scale = model.users.agg(sqrt(avg(_factor_norm() ** 2))).first()[0] or 1.0
    movie_norm = hypot(_factor_norm() * scale, greatest("offset", lit(0.0))).alias(
        "reach"
    )
    movies = with_position(eligible.select("*", movie_norm), desc("reach"), "movie_id")
    movies = materialize(
        movies.withColumn("block", expr(f"(position - 1) DIV {block_size}"))
    )

    def get_rated_positions(first_block: int, depth: int) -> DataFrame:
        positions = movies.where(col("block").between(first_block, depth - 1))
        # Materialize for accurate size statistics, so a small result is broadcast and the ratings
        # are not shuffled.
        positions = materialize(positions.select("movie_id", "position"))
        return lookup(rated, positions, "movie_id", how="inner", salt_by=rated)

    def get_top_k(scores: DataFrame) -> DataFrame:
        return top_k_per_group(scores, k, ["user_id"], desc("appeal"), "movie_id")

    no_threshold = lit(float("-inf"))
    all_users = model.users.withColumns(
        {"bar": no_threshold, "depth": lit(1).cast("bigint")}
    )
    top_k = materialize(
        get_top_k(
            _score_blocks(
                all_users, 0, movies, get_rated_positions(0, 1), k, block_size
            )
        )
    )

    thresholds = top_k.where(col("rank") == k).select(
        "user_id", (col("appeal") - TOLERANCE).alias("bar")
    )
    users = model.users.join(thresholds, "user_id", "left").withColumn(
        "bar", coalesce("bar", no_threshold)
    )
    pending_users = materialize(
        users.withColumn(
            "needed_reach", col("bar") / hypot(_factor_norm() / scale, 1.0)
        )
        .withColumn("depth", _required_block_count(col("needed_reach"), movies))
        .where(col("depth") > 1)
    )
    max_depth = pending_users.agg(F.max("depth")).first()[0]
    if max_depth:
        rated_positions = get_rated_positions(1, max_depth)
        extra_scores = _score_blocks(
            pending_users, 1, movies, rated_positions, k, block_size
        )
        top_k = get_top_k(top_k.drop("rank").unionByName(extra_scores))

    score = (model.mean + col("offset") + col("appeal")).alias("score")
    return top_k.join(model.users, "user_id").select(
        "user_id", "rank", "movie_id", score
    )


def _factor_norm() -> Column:
    """Return the L2 norm of ``factors``."""
    return sqrt(aggregate("factors", lit(0.0), lambda acc, x: acc + x * x))


def _required_block_count(min_norm: Column, movies: DataFrame) -> Column:
    """Return a count of leading blocks that covers every movie with ``reach >= min_norm``.

    Blocks are grouped into buckets that double in size, so at most 64 rows are collected.
    """
    buckets = movies.groupBy(length(F.bin(2 * col("block")))).agg(
        (F.max("block") + 1).alias("end"), F.max("reach").alias("reach")
    )
    depth = lit(0)
    for end, max_norm in sorted(buckets.select("end", "reach").collect()):
        depth = when(min_norm <= max_norm, end).otherwise(depth)
    return depth.cast("bigint")


def _score_blocks(
    users: DataFrame,
    first_block: int,
    movies: DataFrame,
    rated_positions: DataFrame,
    k: int,
    block_size: int,
) -> DataFrame:
    """Score each user against the blocks from ``first_block`` up to their ``depth`` (exclusive).

    Consecutive blocks are batched into *spans*, each identified by its first block. A span is
    replicated to as many tiles as its user count requires. There are at most 64 distinct depths.
    """
    depth_counts = sorted(users.groupBy("depth").count().collect(), reverse=True)
    max_depth = depth_counts[0][0] if depth_counts else first_block + 1
    span_width = min(max_depth - first_block, BLOCKS_PER_SPAN)
    n_tiles = lit(None).cast("bigint")
    cumulative_users = 0
    for depth, n_users in depth_counts:
        cumulative_users += n_users
        required_tiles = math.ceil(cumulative_users / (USERS_PER_TILE * span_width))
        n_tiles = when(col("span") < depth, required_tiles).otherwise(n_tiles)

    index_sql = f"(position - {1 + first_block * block_size})"
    span_columns = {
        "span": expr(
            f"{first_block} + {index_sql} DIV {span_width * block_size} * {span_width}"
        ),
        "slot": expr(f"{index_sql} % {span_width * block_size}"),
    }
    spans = explode(expr(f"sequence({first_block}L, depth - 1, {span_width}L)"))
    rated = rated_positions.withColumns(span_columns).groupBy("user_id", "span")
    rated = rated.agg(collect_set("slot").alias("rated"))
    user_spans = lookup(
        users.withColumn("span", spans), rated, "user_id", "span"
    ).select(
        col("span").alias("visited"),
        pmod(xxhash64("user_id"), n_tiles).alias("tile"),
        ((col("depth") - col("span")) * block_size).alias("n_slots"),
        "user_id",
        "factors",
        "bar",
        "rated",
    )
    candidates = movies.where(col("block").between(first_block, max_depth - 1))
    movie_replicas = candidates.withColumns(span_columns).select(
        "span",
        explode(sequence(lit(0), n_tiles - 1)).alias("tile"),
        "movie_id",
        "slot",
        "offset",
        "factors",
    )
    empty_result = to_arrow_schema(StructType.fromDDL(MATCH_SCHEMA)).empty_table()

    def score_tile(tile_users: pa.Table, tile_movies: pa.Table) -> pa.Table:
        if not (len(tile_users) and len(tile_movies)):
            return empty_result
        return best_unrated(tile_users, tile_movies, k)

    tiles = user_spans.groupBy("visited", "tile").cogroup(
        movie_replicas.groupBy("span", "tile")
    )
    return tiles.applyInArrow(score_tile, MATCH_SCHEMA)

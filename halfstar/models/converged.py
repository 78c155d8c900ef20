"""Fit movie and user effects jointly, so the result does not depend on fitting order.

The effects minimize squared error plus an L2 penalty weighted by ``reg_param``. Given the movie
effects, the optimal user effects have a closed form; substituting it leaves one linear system over
the movies alone. It is solved by preconditioned conjugate gradients, which needs far fewer passes
than alternating least squares, especially when one user-movie pair has many ratings. The pairs are
packed into blocks once and never reshuffled, so each iteration shuffles only per-movie values.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from halfstar.functions.statistics import DEFAULT_REG_PARAM
from halfstar.models.effects import MOVIE, USER, EffectsModel
from halfstar.operators.joins import bounded_tasks
from halfstar.operators.pair_blocks import PairBlocks, pair_blocks
from halfstar.operators.summaries import pooled_mean, rating_totals
from halfstar.sources.workspace import Scratch, materialize

TOLERANCE = 2e-4
MAX_ITERATIONS = 500


def fit_jointly(
    ratings: DataFrame,
    reg_param: float = DEFAULT_REG_PARAM,
    tolerance: float = TOLERANCE,
) -> EffectsModel:
    """Fit on valid ratings until each effect is provably within ``tolerance`` of the exact solution."""
    if reg_param <= 0:
        raise ValueError(
            "The joint fit has a unique solution only for a reg_param above 0"
        )
    n = col("n")
    with Scratch(ratings.sparkSession) as scratch, bounded_tasks(ratings):
        movie_totals = scratch.keep(rating_totals(ratings, "movie_id"))
        n_ratings, n_movies, mean = movie_totals.agg(
            F.sum(n), count("*"), pooled_mean()
        ).first()
        pair_totals = rating_totals(ratings, "user_id", "movie_id")
        with pair_blocks(pair_totals, n_ratings or 0, n_movies, scratch) as pairs:
            system = scratch.keep(
                _build_movie_system(pairs, movie_totals, mean, reg_param)
            )
            movies = materialize(
                _solve_movie_effects(system, pairs, reg_param, tolerance, scratch)
            )
            user_totals = pairs.by_user(
                movies.withColumn("value", lit(mean) + col("effect"))
            )
            effect = (col("total") - col("value")) / (n + reg_param)
            users = materialize(
                user_totals.select("user_id", n, effect.alias("effect"))
            )
    tables = {
        MOVIE: movies.withColumn("n_ratings", n),
        USER: users.withColumn("n_ratings", n),
    }
    return EffectsModel(mean, n_ratings or 0, reg_param, tables)


def _solve_movie_effects(
    system: DataFrame,
    pairs: PairBlocks,
    reg_param: float,
    tolerance: float,
    scratch: Scratch,
) -> DataFrame:
    """Solve by conjugate gradients, writing one state table (one row per movie) per iteration.

    The inverse of the system matrix is non-negative, so each effect's error is bounded by the
    maximum of ``abs(residual) / row_sum`` over all movies.
    """
    state = system.withColumns(
        {"effect": lit(0.0), "direction": expr("residual / diagonal")}
    )
    residual_norm_sq, error_bound = _measure_convergence(state)
    for _ in range(MAX_ITERATIONS):
        if error_bound is None or error_bound <= tolerance:
            return state.select("movie_id", "n", "effect")
        state = scratch.keep(_with_matrix_vector_product(state, pairs, reg_param))
        step_size = (
            residual_norm_sq / state.agg(expr("sum(direction * image)")).first()[0]
        )
        state = state.withColumns(
            {
                "effect": col("effect") + step_size * col("direction"),
                "residual": col("residual") - step_size * col("image"),
            }
        )
        prev_residual_norm_sq = residual_norm_sq
        residual_norm_sq, error_bound = _measure_convergence(state)
        scaled_direction = residual_norm_sq / prev_residual_norm_sq * col("direction")
        state = state.withColumn(
            "direction", expr("residual / diagonal") + scaled_direction
        )
    raise RuntimeError(f"The joint fit did not converge in {MAX_ITERATIONS} iterations")


def _build_movie_system(
    pairs: PairBlocks, movies: DataFrame, mean: float | None, reg_param: float
) -> DataFrame:
    """Compute each movie's right-hand side (the initial ``residual``), diagonal and row sum."""
    mean = lit(mean).cast("double")
    sums = pairs.by_movie(
        movies.withColumn("value", mean),
        n=lambda n, user: n,
        levels=lambda n, user: n
        * (user["total"] - user["value"])
        / (user["n"] + reg_param),
        kept=lambda n, user: n * (1 - n / (user["n"] + reg_param)),
        shares=lambda n, user: n / (user["n"] + reg_param),
    )
    return sums.select(
        "movie_id",
        col("n").cast("bigint"),
        (col("total") - col("n") * mean - col("levels")).alias("residual"),
        (reg_param + col("kept")).alias("diagonal"),
        (reg_param * (1 + col("shares"))).alias("row_sum"),
    )


def _with_matrix_vector_product(
    state: DataFrame, pairs: PairBlocks, reg_param: float
) -> DataFrame:
    """Multiply ``direction`` by the system matrix, aggregating by user and then by movie."""
    user_contributions = pairs.by_movie(
        state.withColumnRenamed("direction", "value"),
        echo=lambda n, user: n * user["value"] / (user["n"] + reg_param),
    )
    product = (col("n") + reg_param) * col("direction") - col("echo")
    # A broadcast join would collect every movie to the driver on each iteration.
    joined = state.join(
        user_contributions.select("movie_id", "echo").hint("shuffle_hash"), "movie_id"
    )
    return joined.withColumn("image", product).drop("echo")


def _measure_convergence(state: DataFrame) -> tuple[float | None, float | None]:
    """Return the preconditioned squared residual norm and an upper bound on any effect's error."""
    metrics = ("sum(residual * residual / diagonal)", "max(abs(residual) / row_sum)")
    return tuple(state.selectExpr(*metrics).first())

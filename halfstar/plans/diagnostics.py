"""Error analysis jobs for the regularized model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, ceil, col, count, inline, lit, struct, when

from halfstar.functions.dates import utc_year
from halfstar.functions.statistics import DEFAULT_REG_PARAM, stable
from halfstar.models import evaluation
from halfstar.models.effects import MOVIE, fit_effects, fit_family, user_genre_residuals
from halfstar.models.evaluation import UNREGULARIZED, REGULARIZED
from halfstar.operators.cleaning import with_movies_unsalted
from halfstar.operators.joins import bounded_tasks
from halfstar.operators.ranking import LIST_LENGTH, top_k_per_group
from halfstar.sources.tables import SiteTables


def best_and_worst_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top and bottom ten movies and their rating counts, with and without shrinkage."""
    tables = SiteTables(spark, data_dir)
    variants = {"plain": UNREGULARIZED, "regularized": REGULARIZED}
    movie_effects = fit_family(
        tables.ratings, tables.movies, list(variants.values()), [MOVIE]
    ).tables[MOVIE]
    effect_structs = [
        struct(
            lit(model).alias("model"),
            lit(side).alias("side"),
            stable(col("effect")[index]).alias("effect"),
        )
        for index, model in enumerate(variants)
        for side in ("best", "worst")
    ]
    candidates = movie_effects.select(
        "movie_id", "n_ratings", inline(array(*effect_structs))
    )
    sort_key = when(col("side") == "best", -col("effect")).otherwise(col("effect"))
    ranked_movies = top_k_per_group(
        candidates, LIST_LENGTH, ["model", "side"], sort_key, "movie_id"
    )
    return with_movies_unsalted(ranked_movies, tables.movies).select(
        "model", "side", "rank", "movie_id", "title", "n_ratings", "effect"
    )


def error_by_movie_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare probe RMSE with and without regularization, bucketed by movie rating count."""
    tables = SiteTables(spark, data_dir)
    rmse_columns = {UNREGULARIZED: "rmse_plain", REGULARIZED: "rmse_regularized"}
    model_family = fit_family(tables.ratings, tables.movies, list(rmse_columns))
    return evaluation.support_errors(
        model_family, tables.probe, tables.movies, rmse_columns
    )


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute final holdout error by genre, rating year and rating rounded up to whole stars."""
    tables = SiteTables(spark, data_dir)
    dimensions = {
        "genre": col("genre"),
        "rating_year": utc_year("ts"),
        "stars": ceil("rating"),
        "all": lit("all"),
    }
    return evaluation.segment_errors(_score(tables, tables.final), dimensions)


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed probe ratings in half-star bins, including off-scale bins."""
    tables = SiteTables(spark, data_dir)
    return evaluation.calibration(_score(tables, tables.probe))


def largest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 100 probe ratings with the largest absolute error, and their training support."""
    tables = SiteTables(spark, data_dir)
    model = fit_effects(tables.ratings, tables.movies)
    predictions = model.transform(tables.probe, tables.movies)
    return evaluation.worst_predictions(predictions, model)


def genre_weighting_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute final holdout RMSE with one prediction per rating, with and without clipping."""
    tables = SiteTables(spark, data_dir)
    distinct_ratings = tables.final.groupBy("user_id", "movie_id", "rating").agg(
        count("*").alias("copies")
    )
    return evaluation.weighting_errors(_score(tables, distinct_ratings))


def rmse_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a confidence interval for the final holdout RMSE, clustering errors by user."""
    tables = SiteTables(spark, data_dir)
    return evaluation.rmse_interval(_score(tables, tables.final))


def user_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's affinity for each genre from the model residuals."""
    tables = SiteTables(spark, data_dir)
    with bounded_tasks(tables.ratings):
        residuals = user_genre_residuals(tables.ratings, tables.movies)
    affinity = stable(col("residual") / (col("n") + DEFAULT_REG_PARAM))
    return residuals.select("user_id", "genre", "n", affinity.alias("affinity"))


def _score(tables: SiteTables, ratings: DataFrame) -> DataFrame:
    """Fit the regularized model and return predictions for ``ratings``, exploded by genre."""
    return fit_effects(tables.ratings, tables.movies).transform(ratings, tables.movies)

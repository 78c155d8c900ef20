"""Jobs that fit the additive models on the rating log and evaluate them on the holdout sets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from halfstar.functions.statistics import DEFAULT_REG_PARAM, stable
from halfstar.models import evaluation
from halfstar.models.effects import (
    ALL_TERMS,
    GENRE,
    MOVIE,
    REGULARIZED_TERMS,
    USER,
    YEAR,
    EffectsModel,
    Term,
    fit_effects,
    fit_family,
)
from halfstar.models.evaluation import UNREGULARIZED, REGULARIZED
from halfstar.operators.cleaning import (
    genre_rows,
    explode_totals_by_genre,
    with_rating_year,
)
from halfstar.operators.joins import bounded_tasks
from halfstar.operators.summaries import pooled_mean, rating_totals
from halfstar.sources.tables import SiteTables, write_table
from halfstar.sources.workspace import new_temp_path


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five stepwise models and the regularized one, then validate it on the final set."""
    tables = SiteTables(spark, data_dir)
    train_df = with_rating_year(tables.ratings)
    family = fit_family(
        train_df, tables.movies, [UNREGULARIZED, REGULARIZED], ALL_TERMS
    )
    return evaluation.ledger(
        family, with_rating_year(tables.probe), tables.final, tables.movies
    )


def stepwise_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute probe set RMSE for the global mean and after adding each unregularized effect."""
    tables = SiteTables(spark, data_dir)
    family = fit_family(
        with_rating_year(tables.ratings), tables.movies, [UNREGULARIZED], ALL_TERMS
    )
    return evaluation.compare_model_rmse(
        family, with_rating_year(tables.probe), tables.movies
    )


def unregularized_effects_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the unregularized model: the mean, then movie, user, genre and rating-year effects."""
    model = _fit_model(SiteTables(spark, data_dir), 0.0, ALL_TERMS)
    return model.effects().withColumn("effect", stable("effect"))


def regularized_effects_model(
    spark: SparkSession, data_dir: str, reg_param: float = DEFAULT_REG_PARAM
) -> DataFrame:
    """Fit movie, user and genre effects that shrink toward zero when few ratings support them."""
    model = _fit_model(SiteTables(spark, data_dir), reg_param)
    return model.effects().withColumn("effect", stable("effect"))


def stepwise_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probe set with the global mean and after adding each unregularized effect."""
    tables = SiteTables(spark, data_dir)
    model = _fit_model(tables, 0.0, ALL_TERMS)
    keys = ("user_id", "movie_id", "genre", "rating_year")
    features_df = (
        genre_rows(with_rating_year(tables.probe), tables.movies)
        .select(*keys)
        .distinct()
    )
    steps = ["mean", *(term.name for term in ALL_TERMS)]
    return model.transform(features_df).select(
        *keys,
        *(
            model.prediction(ALL_TERMS[:i]).alias(f"pred_{step}")
            for i, step in enumerate(steps)
        ),
    )


def score_with_saved_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save the regularized model, then reload it to score the final holdout set."""
    out_dir = out_dir or new_temp_path(spark, "score_with_saved_model")
    _fit_model(SiteTables(spark, data_dir)).save(f"{out_dir}/model")
    return score_final_pairs(spark, data_dir, f"{out_dir}/model", out_dir)


def score_final_pairs(
    spark: SparkSession, data_dir: str, model_dir: str, out_dir: str
) -> DataFrame:
    """Write a saved model's prediction for each distinct (user, movie, genre) in the final set."""
    tables = SiteTables(spark, data_dir)
    model = EffectsModel.load(spark, model_dir)
    keys = ("user_id", "movie_id", "genre")
    features_df = genre_rows(tables.final, tables.movies).select(*keys).distinct()
    n_unseen = sum(isnull(term.effect).cast("int") for term in model.tables)
    scored_df = model.transform(features_df).select(
        *keys, "prediction", n_unseen.alias("n_unseen")
    )
    return write_table(scored_df, f"{out_dir}/predictions")


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean over ratings exploded by genre, which is every model's intercept."""
    return _compute_genre_totals(SiteTables(spark, data_dir)).agg(
        pooled_mean().alias("mean_rating")
    )


def genre_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating of each genre."""
    by_genre = _compute_genre_totals(SiteTables(spark, data_dir)).groupBy("genre")
    return by_genre.agg(F.sum("n").alias("n"), pooled_mean().alias("mean_rating"))


def regularized_genre_means(
    spark: SparkSession, data_dir: str, reg_param: float = DEFAULT_REG_PARAM
) -> DataFrame:
    """Compute each genre's mean rating, shrunk toward the global mean when it has few ratings."""
    prior = reg_param * lit(global_mean(spark, data_dir).first()[0])
    regularized_mean = (F.sum("total") + prior) / (F.sum("n") + reg_param)
    by_genre = _compute_genre_totals(SiteTables(spark, data_dir)).groupBy("genre")
    return by_genre.agg(F.sum("n").alias("n"), regularized_mean.alias("shrunk_mean"))


def baseline_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline RMSE on the probe set by always predicting the training mean."""
    tables = SiteTables(spark, data_dir)
    mean = lit(global_mean(spark, data_dir).first()[0])
    scored_df = genre_rows(tables.probe, tables.movies).withColumn("prediction", mean)
    return evaluation.overall_error(scored_df)


def movie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's average deviation from the global mean rating."""
    return _build_effect_table(SiteTables(spark, data_dir), MOVIE, 0.0)


def user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rating bias after accounting for movie effects."""
    return _build_effect_table(SiteTables(spark, data_dir), USER, 0.0)


def genre_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's effect after accounting for movie and user effects."""
    return _build_effect_table(SiteTables(spark, data_dir), GENRE, 0.0)


def year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating year's effect after accounting for movie, user and genre effects."""
    return _build_effect_table(SiteTables(spark, data_dir), YEAR, 0.0)


def regularized_movie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regularized model's movie effects."""
    return _build_effect_table(SiteTables(spark, data_dir), MOVIE, DEFAULT_REG_PARAM)


def regularized_user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regularized model's user effects."""
    return _build_effect_table(SiteTables(spark, data_dir), USER, DEFAULT_REG_PARAM)


def regularized_genre_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regularized model's genre effects."""
    return _build_effect_table(SiteTables(spark, data_dir), GENRE, DEFAULT_REG_PARAM)


def probe_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the four unregularized effects to each probe genre row, with null for unseen keys."""
    tables = SiteTables(spark, data_dir)
    return (
        _fit_model(tables, 0.0, ALL_TERMS)
        .transform(with_rating_year(tables.probe), tables.movies)
        .select(*(term.key for term in ALL_TERMS), *(term.effect for term in ALL_TERMS))
    )


def probe_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each probe genre row with the regularized model."""
    tables = SiteTables(spark, data_dir)
    scored_df = _fit_model(tables).transform(tables.probe, tables.movies)
    return scored_df.select("user_id", "movie_id", "genre", "rating", "prediction")


def probe_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the regularized model's residual and squared error for each probe genre row."""
    residual = col("rating") - col("prediction")
    error_cols = {"residual": residual, "squared_error": residual**2}
    return (
        probe_predictions(spark, data_dir)
        .withColumns(error_cols)
        .drop("rating", "prediction")
    )


def probe_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the regularized model's RMSE on the probe set."""
    return evaluation.overall_error(probe_predictions(spark, data_dir))


def final_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three effect contributions per final set prediction, with zero for unseen keys."""
    effect_cols = [term.effect for term in REGULARIZED_TERMS]
    scored_df = _predict_final_holdout(SiteTables(spark, data_dir))
    return scored_df.select("user_id", "movie_id", "genre", *effect_cols).fillna(
        0.0, effect_cols
    )


def final_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions for the final holdout set, without the actual ratings."""
    return _predict_final_holdout(SiteTables(spark, data_dir)).select(
        "user_id", "movie_id", "genre", "prediction"
    )


def validation_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the regularized model's RMSE on the final holdout set."""
    return evaluation.overall_error(_predict_final_holdout(SiteTables(spark, data_dir)))


def _fit_model(
    tables: SiteTables,
    reg_param: float = DEFAULT_REG_PARAM,
    terms: Sequence[Term] = REGULARIZED_TERMS,
) -> EffectsModel:
    with bounded_tasks(tables.ratings):
        return fit_effects(
            with_rating_year(tables.ratings), tables.movies, reg_param, terms
        )


def _build_effect_table(tables: SiteTables, term: Term, reg_param: float) -> DataFrame:
    model = _fit_model(tables, reg_param, ALL_TERMS[: ALL_TERMS.index(term) + 1])
    return model.tables[term].select(term.key, "n", stable("effect").alias("effect"))


def _predict_final_holdout(tables: SiteTables) -> DataFrame:
    return _fit_model(tables).transform(tables.final, tables.movies)


def _compute_genre_totals(tables: SiteTables) -> DataFrame:
    return explode_totals_by_genre(
        rating_totals(tables.ratings, "movie_id"), tables.movies
    )

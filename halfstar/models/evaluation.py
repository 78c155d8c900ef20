"""Evaluation metrics and error analysis for additive models.

Functions that take ``predictions`` expect the output of ``EffectsModel.transform``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    floor,
    inline,
    lit,
    sqrt,
    struct,
    when,
)

from halfstar.functions.columns import sql_array
from halfstar.functions.ratings import clip_to_scale
from halfstar.functions.statistics import DEFAULT_REG_PARAM, rmse, stable
from halfstar.models.effects import (
    ALL_TERMS,
    MOVIE,
    REGULARIZED_TERMS,
    USER,
    EffectsModel,
    ModelFamily,
    Variant,
)
from halfstar.operators.joins import lookup
from halfstar.operators.ranking import top_k

# Comparison labels: mean only, each unregularized effect, the regularized model and its validation.
STEPWISE_METHODS = (
    "just the avg",
    "movie_eff",
    "user_eff",
    "genre_eff",
    "timestamp_eff",
)
REGULARIZED_METHOD = "regularization"
VALIDATION_METHOD = "validation"

UNREGULARIZED = Variant(0.0)
REGULARIZED = Variant(DEFAULT_REG_PARAM)

N_LARGEST_ERRORS = 100
# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def compare_model_rmse(
    family: ModelFamily,
    test: DataFrame,
    catalog: DataFrame | None = None,
    regularized: Variant | None = None,
) -> DataFrame:
    """Compute RMSE in one pass for the mean, each added unregularized effect and a regularized model.

    The family must include all four terms, the ``UNREGULARIZED`` variant and, if given,
    ``regularized``.
    """
    steps = [
        (method, UNREGULARIZED, ALL_TERMS[:n_terms])
        for n_terms, method in enumerate(STEPWISE_METHODS)
    ]
    if regularized:
        steps.append((REGULARIZED_METHOD, regularized, REGULARIZED_TERMS))
    entries = sql_array(
        f"struct({step} AS step, '{method}' AS method, count(*) AS n, "
        f"{family.rmse_sql(family.variants.index(variant), terms)} AS rmse)"
        for step, (method, variant, terms) in enumerate(steps, start=1)
    )
    return (
        family.attach(test, catalog)
        .agg(entries.alias("entries"))
        .select(inline("entries"))
    )


def ledger(
    family: ModelFamily,
    test: DataFrame,
    validation: DataFrame,
    catalog: DataFrame | None = None,
    final: Variant = REGULARIZED,
) -> DataFrame:
    """Build a seven-row RMSE table: six models on ``test``, then the final one on ``validation``."""
    model = family.member(family.variants.index(final), REGULARIZED_TERMS)
    validation_metrics = overall_error(model.transform(validation, catalog)).select(
        lit(len(STEPWISE_METHODS) + 2).alias("step"),
        lit(VALIDATION_METHOD).alias("method"),
        "*",
    )
    return compare_model_rmse(family, test, catalog, final).unionByName(
        validation_metrics
    )


def overall_error(predictions: DataFrame) -> DataFrame:
    """Compute the row count and RMSE of the predictions."""
    return predictions.agg(count("*").alias("n"), rmse().alias("rmse"))


def segment_errors(
    predictions: DataFrame, dimensions: Mapping[str, Column]
) -> DataFrame:
    """Compute RMSE, mean absolute error and bias for each label of each named dimension.

    Errors are pre-aggregated once per label combination, then rolled up to each dimension.
    """
    error = _error()
    labels = [label.alias(name) for name, label in dimensions.items()]
    partial_sums = predictions.groupBy(*labels).agg(
        count("*").alias("n"),
        F.sum(error * error).alias("squared"),
        F.sum(F.abs(error)).alias("absolute"),
        F.sum(error).alias("signed"),
    )
    with_string_labels = partial_sums.withColumns(
        {name: col(name).cast("string") for name in dimensions}
    )
    sum_cols = ["n", "squared", "absolute", "signed"]
    n = F.sum("n")
    return (
        with_string_labels.unpivot(sum_cols, list(dimensions), "dimension", "label")
        .groupBy("dimension", "label")
        .agg(
            n.alias("n"),
            sqrt(F.sum("squared") / n).alias("rmse"),
            (F.sum("absolute") / n).alias("mae"),
            (F.sum("signed") / n).alias("mean_error"),
        )
    )


def support_errors(
    family: ModelFamily,
    holdout: DataFrame,
    catalog: DataFrame,
    names: Mapping[Variant, str],
) -> DataFrame:
    """Compute each named variant's RMSE by ``support`` bucket.

    ``support`` is the movie's training rating count, rounded down to a power of two.
    """
    squared_errors = [
        expr(f"sum(pow(rating - ({family.prediction_sql(index)}), 2))").alias(
            names[variant]
        )
        for index, variant in enumerate(family.variants)
    ]
    joined = family.attach(holdout, catalog)
    movies = joined.groupBy("movie_id").agg(count("*").alias("n"), *squared_errors)
    highest_bit = expr("shiftleft(1L, length(bin(movie_ratings)) - 1)")
    support = coalesce(highest_bit, lit(0)).alias("support")
    rmse_cols = [sqrt(F.sum(name) / F.sum("n")).alias(name) for name in names.values()]
    with_support = movies.join(family.member(0).support(MOVIE), "movie_id", "left")
    return with_support.groupBy(support).agg(F.sum("n").alias("n"), *rmse_cols)


def calibration(predictions: DataFrame) -> DataFrame:
    """Compare predicted and observed ratings in half-star bands; band 7 covers [3.5, 4)."""
    band = floor(2 * stable("prediction")).cast("int")
    return predictions.groupBy(band.alias("band")).agg(
        count("*").alias("n"),
        avg("prediction").alias("mean_prediction"),
        avg("rating").alias("mean_rating"),
        rmse().alias("rmse"),
    )


def combine_genre_rows(predictions: DataFrame, *keys: str) -> DataFrame:
    """Aggregate genre rows by ``keys`` into a mean ``prediction``, count and total squared error."""
    return predictions.groupBy(*keys).agg(
        avg("prediction").alias("prediction"),
        count("*").alias("n_genre_rows"),
        F.sum(_error() ** 2).alias("squared_error"),
    )


def worst_predictions(
    predictions: DataFrame, model: EffectsModel, k: int = N_LARGEST_ERRORS
) -> DataFrame:
    """Return the top ``k`` distinct ratings by absolute error, with their training support."""
    keys = ("user_id", "movie_id", "rating")
    ratings = combine_genre_rows(predictions, *keys).select(*keys, "prediction")
    largest_errors = top_k(ratings, k, stable(F.abs(_error())).desc(), *keys)
    for term in (USER, MOVIE):
        largest_errors = lookup(largest_errors, model.support(term), term.key)
    return largest_errors.fillna(0, ["user_ratings", "movie_ratings"])


def weighting_errors(predictions: DataFrame) -> DataFrame:
    """Compute RMSE over genre rows, over ratings, and over ratings with clipped predictions.

    ``predictions`` must come from deduplicated ratings, with occurrence counts in ``copies``.
    """
    ratings = combine_genre_rows(predictions, "user_id", "movie_id", "rating", "copies")
    clipped_error = col("rating") - clip_to_scale("prediction")
    variants = {
        "genre_rows": (col("n_genre_rows"), col("squared_error")),
        "per_rating": (lit(1), _error() ** 2),
        "per_rating_clipped": (lit(1), clipped_error**2),
    }
    copies = col("copies")
    entries = [
        struct(
            lit(name).alias("variant"),
            coalesce(F.sum(copies * n), lit(0)).alias("n"),
            sqrt(F.sum(copies * squared_error) / F.sum(copies * n)).alias("rmse"),
        )
        for name, (n, squared_error) in variants.items()
    ]
    return ratings.agg(array(*entries).alias("entries")).select(inline("entries"))


def rmse_interval(predictions: DataFrame, cluster_col: str = "user_id") -> DataFrame:
    """Compute RMSE with a standard error and 95% confidence interval clustered by ``cluster_col``.

    The delta method approximates a cluster bootstrap in a single pass, without resampling noise.
    """
    cluster_totals = predictions.groupBy(cluster_col).agg(
        F.sum(_error() ** 2).alias("squared"), count("*").cast("double").alias("size")
    )
    sums = cluster_totals.selectExpr(
        "coalesce(CAST(sum(size) AS BIGINT), 0) AS n",
        "sum(squared) / sum(size) AS mse",
        "sum(squared * squared) AS ss",
        "sum(squared * size) AS sn",
        "sum(size * size) AS nn",
    )
    deviation_norm = expr("sqrt(greatest(ss - 2 * mse * sn + mse * mse * nn, 0))")
    rmse_col = sqrt("mse")
    std_error = when(rmse_col == 0, 0.0).otherwise(
        deviation_norm / (2 * rmse_col * col("n"))
    )
    return sums.select(
        "n",
        rmse_col.alias("rmse"),
        std_error.alias("std_error"),
        (rmse_col - Z_95 * std_error).alias("ci_low"),
        (rmse_col + Z_95 * std_error).alias("ci_high"),
    )


def _error() -> Column:
    return col("rating") - col("prediction")

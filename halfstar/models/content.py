"""Content-based cold-start predictions for unrated movies, using catalog attributes.

A prediction is the sum of the global mean, the user effect, a movie effect estimated from genres
and release decade by ridge regression, and the user's affinity for the movie's genres.
"""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, Normalizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    bool_or,
    coalesce,
    col,
    explode,
    lit,
    when,
)

from halfstar.functions.genres import distinct_genres
from halfstar.functions.ratings import clip_to_scale
from halfstar.functions.statistics import DEFAULT_REG_PARAM, shrunk_mean
from halfstar.models.effects import (
    BASELINE_TERMS,
    MOVIE,
    USER,
    EffectsModel,
    fit_effects,
)
from halfstar.operators.cleaning import clean_catalog, with_movies
from halfstar.operators.joins import lookup
from halfstar.operators.summaries import release_decade
from halfstar.sources.workspace import materialize

# Spark's normal equation solver supports up to 4096 coefficients. Genre and decade tokens too rare
# to fit in this vocabulary size get no coefficient, but their movies are still used for training.
MAX_TOKENS = 2000
# Placeholder for a missing genre list or release year, so such movies share a learned coefficient.
UNKNOWN_TOKEN = ""


@dataclass(frozen=True)
class ContentModel:
    """A fitted additive baseline, movie effect regression and per-user genre affinities."""

    baseline: EffectsModel
    regression: PipelineModel
    likings: DataFrame

    def predict(self, pairs: DataFrame, catalog: DataFrame) -> DataFrame:
        """Return ``user_seen`` and a clipped ``prediction`` for each distinct user-movie pair."""
        features = _with_movie_features(
            pairs.select("user_id", "movie_id").distinct(), catalog
        )
        df = self.baseline.transform(self.regression.transform(features))
        df = df.withColumn("genre", explode("genre_list"))
        affinity = coalesce("liking", lit(0.0))
        estimate = self.baseline.prediction([USER]) + col("expected_effect") + affinity
        return (
            lookup(df, self.likings, "user_id", "genre")
            .groupBy("user_id", "movie_id")
            .agg(
                bool_or(col(USER.effect).isNotNull()).alias("user_seen"),
                clip_to_scale(avg(estimate)).alias("prediction"),
            )
        )


def fit_content_model(
    ratings: DataFrame, catalog: DataFrame, reg_param: float = DEFAULT_REG_PARAM
) -> ContentModel:
    """Fit a content-based model on the catalog attributes of rated movies.

    The regression uses one row per movie, weighted by the reliability of its estimated effect
    rather than by popularity, since new movies resemble the long tail more than popular titles.
    """
    baseline = fit_effects(ratings, None, reg_param, BASELINE_TERMS)
    if not baseline.n:
        raise ValueError("There are no ratings to learn from")
    reliability = col("n") / (col("n") + reg_param)
    labels = baseline.tables[MOVIE].select(
        "movie_id",
        (col("effect") / reliability).alias("label"),
        reliability.alias("weight"),
    )
    movies = materialize(_with_movie_features(labels, catalog))
    total_weight = movies.agg(F.sum("weight")).first()[0]
    regression = _build_regression_pipeline(reg_param / total_weight).fit(movies)

    genre_lists = catalog.select("movie_id", distinct_genres().alias("genre_list"))
    residuals = baseline.transform(with_movies(ratings, genre_lists)).select(
        "user_id",
        explode("genre_list").alias("genre"),
        (col("rating") - col("prediction")).alias("residual"),
    )
    affinity = shrunk_mean("residual", reg_param).alias("liking")
    return ContentModel(
        baseline, regression, residuals.groupBy("user_id", "genre").agg(affinity)
    )


def _with_movie_features(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the movie's ``genre_list`` and ``decade`` as non-empty token arrays."""
    genres = when(array_size(distinct_genres()) > 0, distinct_genres())
    return with_movies(df, clean_catalog(catalog)).select(
        *df.columns,
        coalesce(genres, lit([UNKNOWN_TOKEN])).alias("genre_list"),
        array(coalesce(release_decade().cast("string"), lit(UNKNOWN_TOKEN))).alias(
            "decade"
        ),
    )


def _build_regression_pipeline(penalty: float) -> Pipeline:
    return Pipeline(
        stages=[
            CountVectorizer(
                inputCol="genre_list", outputCol="genre_flags", vocabSize=MAX_TOKENS
            ),
            Normalizer(inputCol="genre_flags", outputCol="genre_shares", p=1.0),
            CountVectorizer(
                inputCol="decade", outputCol="decade_flag", vocabSize=MAX_TOKENS
            ),
            VectorAssembler(
                inputCols=["genre_shares", "decade_flag"], outputCol="features"
            ),
            LinearRegression(
                weightCol="weight",
                predictionCol="expected_effect",
                regParam=penalty,
                standardization=False,
                solver="normal",
            ),
        ]
    )

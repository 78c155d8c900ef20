"""Streaming jobs that process all files available in ``inbox`` and return the result.

State and output are stored under ``out_dir``. A later run against the same directory resumes from
the last checkpoint, so a scheduler can simply rerun a job.
"""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.effects import EffectsModel, fit_effects
from halfstar.models.registry import ModelRegistry
from halfstar.sources.tables import SiteTables
from halfstar.streaming.activity import DailyGenreActivity, MovieEffects, TrendingMovies
from halfstar.streaming.feed import read_feed
from halfstar.streaming.ingest import RatingIngest, read_line_stream
from halfstar.streaming.learning import PrequentialLearner
from halfstar.streaming.monitoring import ColdStartArrivals, ErrorMonitor
from halfstar.streaming.sessions import RatingSessions


def stream_ingest_rating_files(
    spark: SparkSession, inbox: str, out_dir: str
) -> DataFrame:
    """Ingest incoming rating files into a validated table and quarantine rejected lines."""
    return RatingIngest(spark, out_dir).catch_up(read_line_stream(spark, inbox))


def stream_movie_effects(
    spark: SparkSession, data_dir: str, inbox: str, out_dir: str
) -> DataFrame:
    """Incrementally update each movie's rating count, mean and regularized effect."""
    job = MovieEffects(spark, out_dir, SiteTables(spark, data_dir).movies)
    return job.catch_up(read_feed(spark, inbox))


def stream_daily_genre_activity(
    spark: SparkSession, data_dir: str, inbox: str, out_dir: str
) -> DataFrame:
    """Maintain daily counts and means per genre, updating earlier days with late-arriving data."""
    job = DailyGenreActivity(spark, out_dir, SiteTables(spark, data_dir).movies)
    return job.catch_up(read_feed(spark, inbox))


def stream_trending_movies(spark: SparkSession, inbox: str, out_dir: str) -> DataFrame:
    """Track the top ten movies by number of raters in each sliding seven-day window."""
    return TrendingMovies(spark, out_dir).catch_up(read_feed(spark, inbox))


def stream_rating_sessions(spark: SparkSession, inbox: str, out_dir: str) -> DataFrame:
    """Sessionize each user's ratings to detect bulk rating activity."""
    return RatingSessions(spark, out_dir).catch_up(read_feed(spark, inbox))


def stream_cold_start_arrivals(
    spark: SparkSession, data_dir: str, inbox: str, out_dir: str
) -> DataFrame:
    """Track users and movies absent from the training data to signal when to retrain."""
    job = ColdStartArrivals(spark, out_dir, SiteTables(spark, data_dir).ratings)
    return job.catch_up(read_feed(spark, inbox))


def stream_error_monitor(
    spark: SparkSession, data_dir: str, inbox: str, out_dir: str
) -> DataFrame:
    """Track the frozen regularized model's daily error and rows with unseen keys."""
    tables = SiteTables(spark, data_dir)
    job = ErrorMonitor(spark, out_dir, _starting_model(tables, out_dir), tables.movies)
    return job.catch_up(read_feed(spark, inbox))


def stream_score_then_learn(
    spark: SparkSession, data_dir: str, inbox: str, out_dir: str
) -> DataFrame:
    """Score each incoming rating with the current model, then use it to update the model."""
    tables = SiteTables(spark, data_dir)
    job = PrequentialLearner(
        spark, out_dir, _starting_model(tables, out_dir), tables.movies
    )
    return job.catch_up(read_feed(spark, inbox))


def _starting_model(tables: SiteTables, out_dir: str) -> EffectsModel:
    """Load the regularized model from the registry, fitting and publishing it on the first run."""
    registry = ModelRegistry(tables.spark, f"{out_dir}/models")
    if not registry.version:
        registry.publish(fit_effects(tables.ratings, tables.movies))
    return registry.load()

"""Incremental maintenance jobs for stored tables and models.

Each job initializes its storage under ``out_dir`` on the first run. Later runs against the same
directory only merge new data, so the jobs are idempotent and safe to schedule.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, count_if, isnull

from halfstar.functions.statistics import stable
from halfstar.models.effects import fit_effects
from halfstar.models.registry import ModelRegistry
from halfstar.operators.joins import lookup
from halfstar.operators.merge import Catalog, CurrentRatings
from halfstar.sources.tables import SiteTables
from halfstar.sources.workspace import new_temp_path
from halfstar.sources.year_log import YearPartitionedLog


def upsert_latest_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into current ratings, handling new, updated, late and duplicate events."""
    tables = SiteTables(spark, data_dir)
    out_dir = out_dir or new_temp_path(spark, "upsert_latest_ratings")
    current_ratings = CurrentRatings(spark, f"{out_dir}/current_ratings")
    if not current_ratings.exists():
        current_ratings.create(tables.ratings)
    current_ratings.merge(tables.feed)
    return current_ratings.read()


def upsert_movie_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert a newer movie file into the catalog and return each movie with its merge status."""
    tables = SiteTables(spark, data_dir)
    out_dir = out_dir or new_temp_path(spark, "upsert_movie_catalog")
    catalog = Catalog(spark, f"{out_dir}/catalog")
    if not catalog.exists():
        catalog.create(tables.movies)
    catalog.merge(tables.table("movie_lines"))
    return catalog.read()


def append_feed_by_year(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the feed to the year-partitioned log exactly once and report growth per year."""
    tables = SiteTables(spark, data_dir)
    out_dir = out_dir or new_temp_path(spark, "append_feed_by_year")
    rating_log = YearPartitionedLog(spark, f"{out_dir}/rating_log")
    if not rating_log.path:
        rating_log.create(tables.ratings)
    rating_log.append(tables.feed)
    return (
        rating_log.read()
        .groupBy("rating_year")
        .agg(
            count_if(isnull("event_id")).alias("n_before"),
            count("event_id").alias("n_added"),
            count("*").alias("n_after"),
            avg("rating").alias("mean_rating"),
        )
    )


def refresh_model_with_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a model version updated with the feed, retain the old one, and compare effects."""
    tables = SiteTables(spark, data_dir)
    out_dir = out_dir or new_temp_path(spark, "refresh_model_with_feed")
    registry = ModelRegistry(spark, f"{out_dir}/models")
    if not registry.version:
        registry.publish(fit_effects(tables.ratings, tables.movies))
    version = registry.refresh(tables.ratings, tables.movies, tables.feed)

    join_keys = ("term", "level")
    previous_df = registry.load(max(version - 1, 1)).effects()
    old_effects_df = previous_df.select(
        *join_keys, stable("effect").alias("old_effect")
    )
    return lookup(registry.load(version).effects(), old_effects_df, *join_keys).select(
        *join_keys, "n", "old_effect", stable("effect").alias("new_effect")
    )

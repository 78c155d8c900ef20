"""Streaming aggregations of rating activity. Late events are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    lit,
)

from halfstar.functions.dates import utc_date
from halfstar.functions.genres import genre_count
from halfstar.functions.ratings import USER_MOVIE_KEY
from halfstar.functions.statistics import DEFAULT_REG_PARAM, stable
from halfstar.operators.cleaning import (
    with_movies_unsalted,
    explode_totals_by_genre,
    valid_events,
)
from halfstar.operators.ranking import LIST_LENGTH, top_k_per_group
from halfstar.operators.summaries import pooled_mean, rating_totals
from halfstar.session import run_concurrently
from halfstar.sources.versions import KeyedTable
from halfstar.sources.workspace import Scratch
from halfstar.streaming.feed import FeedJob, merge_totals

WINDOW_DAYS = 7

VISIT_SCHEMA = "user_id BIGINT, movie_id BIGINT, day DATE"
COUNT_SCHEMA = "window_start DATE, movie_id BIGINT, n_users BIGINT, n BIGINT"
COUNT_KEYS = ("window_start", "movie_id")


class MovieEffects(FeedJob):
    """Rating count, mean and regularized effect per movie, over the stream's genre rows.

    Only counts and totals are stored. Effects are computed on read, so they reflect the current
    global mean even for movies that no recent batch has updated.
    """

    schema = "movie_id BIGINT, n BIGINT, total DOUBLE"
    keys = ("movie_id",)

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        catalog: DataFrame,
        reg_param: float = DEFAULT_REG_PARAM,
    ):
        super().__init__(spark, base_dir)
        self._catalog = catalog
        self._reg_param = reg_param

    def aggregate(self, feed: DataFrame) -> DataFrame:
        return rating_totals(valid_events(feed), "movie_id")

    def store(self, batch: DataFrame, version: int, scratch: Scratch) -> None:
        weighted_columns = [
            (col(name) * genre_count()).alias(name) for name in ("n", "total")
        ]
        totals = with_movies_unsalted(batch, self._catalog).select(
            "movie_id", *weighted_columns
        )
        self.table.change(totals, version=version)

    def read(self) -> DataFrame:
        totals = self.table.read()
        global_mean = totals.agg(pooled_mean()).first()[0]
        n, total = col("n"), col("total")
        effect = stable((total - n * lit(global_mean)) / (n + self._reg_param)).alias(
            "effect"
        )
        return totals.select("movie_id", n, (total / n).alias("mean_rating"), effect)


class DailyGenreActivity(FeedJob):
    """Count, mean and late arrivals per genre and UTC day. Late ratings update their event date."""

    schema = "rating_date DATE, genre STRING, n BIGINT, total DOUBLE, n_late BIGINT"
    keys = ("rating_date", "genre")

    def __init__(self, spark: SparkSession, base_dir: str, catalog: DataFrame):
        super().__init__(spark, base_dir)
        self._catalog = catalog

    def store(self, batch: DataFrame, version: int, scratch: Scratch) -> None:
        daily_totals = batch.groupBy(
            "movie_id", utc_date("ts").alias("rating_date")
        ).agg(
            count("*").alias("n"),
            F.sum("rating").alias("total"),
            count_if(utc_date("received_ts") > utc_date("ts")).alias("n_late"),
        )
        increments = (
            explode_totals_by_genre(daily_totals, self._catalog)
            .groupBy(*self.keys)
            .agg(*(F.sum(name).alias(name) for name in ("n", "total", "n_late")))
        )
        totals = merge_totals(self.table, scratch.keep(increments), version)
        self.table.change(totals, version=version)

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(
            *self.keys, "n", "total / n AS mean_rating", "n_late"
        )


class TrendingMovies(FeedJob):
    """Top-k movies by distinct users in each sliding window of days, aligned to UTC midnight.

    Besides the rankings, the job stores exact counts per window and movie, and the dates on which
    each user rated each movie, to deduplicate users within a window. Counts never decrease, so a
    window's new top k can only come from its previous top k and the movies updated by the batch.
    """

    schema = "window_start DATE, rank INT, movie_id BIGINT, n_users BIGINT, n BIGINT"
    keys = ("window_start", "rank")

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        days: int = WINDOW_DAYS,
        k: int = LIST_LENGTH,
    ):
        super().__init__(spark, base_dir)
        self._days = days
        self._k = k
        self._visits = KeyedTable(
            spark, f"{base_dir}/visits", VISIT_SCHEMA, (*USER_MOVIE_KEY, "day")
        )
        self._counts = KeyedTable(spark, f"{base_dir}/counts", COUNT_SCHEMA, COUNT_KEYS)

    def store(self, batch: DataFrame, version: int, scratch: Scratch) -> None:
        day = utc_date("ts").alias("day")
        visits = scratch.keep(
            batch.groupBy(*USER_MOVIE_KEY, day).agg(count("*").alias("n"))
        )
        increments = scratch.keep(self._additions(visits, version))
        updated_counts = scratch.keep(merge_totals(self._counts, increments, version))
        run_concurrently(
            self.spark,
            (
                lambda: self._visits.change(visits.drop("n"), version=version),
                lambda: self._counts.change(updated_counts, version=version),
                lambda: self.table.change(
                    self._lists(updated_counts, version), version=version
                ),
            ),
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _additions(self, visits: DataFrame, version: int) -> DataFrame:
        """Count the new distinct users and the events that a batch adds per window and movie."""
        prior_visits = self._visits.fetch(
            visits.select(*USER_MOVIE_KEY), before=version
        ).withColumn("n", lit(0))
        window_starts = array(
            *(date_sub("day", offset) for offset in range(self._days))
        )
        return (
            visits.unionByName(prior_visits)
            .repartition(*USER_MOVIE_KEY)
            .withColumn("window_start", explode(window_starts))
            .groupBy("window_start", *USER_MOVIE_KEY)
            .agg(F.sum("n").alias("n"), (F.min("n") > 0).alias("is_new"))
            .filter(col("n") > 0)
            .groupBy(*COUNT_KEYS)
            .agg(count_if("is_new").alias("n_users"), F.sum("n").alias("n"))
        )

    def _lists(self, updated_counts: DataFrame, version: int) -> DataFrame:
        """Recompute the top-k rankings for the windows updated by a batch."""

        def get_top_k(counts: DataFrame) -> DataFrame:
            return top_k_per_group(
                counts, self._k, ["window_start"], desc("n_users"), "movie_id"
            )

        windows = updated_counts.select("window_start").distinct()
        prior_top_k = self.table.fetch(windows, before=version)
        candidates = prior_top_k.unionByName(get_top_k(updated_counts)).groupBy(
            *COUNT_KEYS
        )
        return get_top_k(
            candidates.agg(F.max("n_users").alias("n_users"), F.max("n").alias("n"))
        )

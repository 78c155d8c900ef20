"""Monitoring for a deployed model: prediction error over time and cold-start users and movies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnull

from halfstar.functions.dates import utc_date
from halfstar.models.effects import MOVIE, USER, EffectsModel
from halfstar.operators.cleaning import valid_events, with_rating_year
from halfstar.operators.joins import having, lacking
from halfstar.operators.summaries import explode_by_entity
from halfstar.sources.versions import VersionStore
from halfstar.sources.workspace import Scratch
from halfstar.streaming.feed import FeedJob, merge_totals


class ErrorMonitor(FeedJob):
    """Tracks a frozen model's RMSE and genre rows with an unseen user or movie, by date received."""

    schema = "received_date DATE, n BIGINT, n_unseen BIGINT, squared_error DOUBLE"
    keys = ("received_date",)

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        model: EffectsModel,
        catalog: DataFrame,
    ):
        super().__init__(spark, output_dir)
        self._model = model
        self._catalog = catalog

    def store(self, batch: DataFrame, version: int, scratch: Scratch) -> None:
        events = with_rating_year(scratch.keep(batch))
        scored = self._model.restricted_to(events).transform(events, self._catalog)
        increments = scored.groupBy(utc_date("received_ts").alias("received_date")).agg(
            count("*").alias("n"),
            count_if(isnull(USER.effect) | isnull(MOVIE.effect)).alias("n_unseen"),
            F.sum((col("rating") - col("prediction")) ** 2).alias("squared_error"),
        )
        totals = merge_totals(self.table, scratch.keep(increments), version)
        self.table.change(totals, version=version)

    def read(self) -> DataFrame:
        rmse = "sqrt(squared_error / n) AS rmse"
        return self.table.read().selectExpr("received_date", "n", "n_unseen", rmse)


class ColdStartArrivals(FeedJob):
    """Tracks running event statistics for streamed users and movies missing from ``train``."""

    schema = (
        "kind STRING, entity_id BIGINT, n BIGINT, mean_rating DOUBLE, "
        "first_ts BIGINT, last_ts BIGINT"
    )
    keys = ("kind", "entity_id")

    def __init__(self, spark: SparkSession, output_dir: str, train: DataFrame):
        """Save the known IDs on the first run so batches and restarts never rescan ``train``."""
        super().__init__(spark, output_dir)
        id_store = VersionStore(spark, f"{output_dir}/known")
        if not id_store.published():
            id_store.publish(0, explode_by_entity(train).distinct().write.parquet)
        self._known = spark.read.schema(explode_by_entity(train).schema).parquet(
            id_store.published()[0]
        )

    def aggregate(self, feed: DataFrame) -> DataFrame:
        return (
            explode_by_entity(valid_events(feed), "rating", "ts")
            .groupBy(*self.keys)
            .agg(
                count("*").alias("n"),
                avg("rating").alias("mean_rating"),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
            )
        )

    def store(self, batch: DataFrame, version: int, scratch: Scratch) -> None:
        updates = scratch.keep(batch)
        # Filter the known IDs to this batch's keys first to avoid shuffling the large ID table.
        known_in_batch = having(self._known, updates, *self.keys)
        self.table.change(lacking(updates, known_in_batch, *self.keys), version=version)

    def read(self) -> DataFrame:
        return self.table.read()

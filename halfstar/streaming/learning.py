"""Online learning with prequential (test-then-train) evaluation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, inline, lit

from halfstar.functions.columns import sql_array
from halfstar.models.effects import EffectsModel
from halfstar.models.evaluation import combine_genre_rows
from halfstar.operators.cleaning import explode_genres, with_genres, with_rating_year
from halfstar.operators.joins import union_all
from halfstar.session import run_concurrently
from halfstar.sources.tables import create_literal_df
from halfstar.sources.versions import VersionStore
from halfstar.sources.workspace import Scratch
from halfstar.streaming.feed import FeedJob, sum_by_key

EVENT_COLUMNS = ("event_id", "user_id", "movie_id", "rating")
SCORE_SCHEMA = "event_id BIGINT, user_id BIGINT, movie_id BIGINT, rating DOUBLE, prediction DOUBLE, batch INT"


class PrequentialLearner(FeedJob):
    """Scores each batch with the model trained on previous batches, then updates the model.

    No rating leaks into its own prediction, so the stored predictions give an out-of-sample running
    error. The state table holds each key's count and its sum of residuals after preceding terms.
    The mean and the movie effects always match a full refit. Later terms subtract the preceding
    effects as of the time each rating was scored, so they slowly drift from a refit.
    """

    schema = "term STRING, level STRING, n_ratings BIGINT, n BIGINT, total DOUBLE"
    keys = ("term", "level")

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        start: EffectsModel,
        catalog: DataFrame,
    ):
        """Take the terms, regularization and (on the first run) initial effects from ``start``."""
        super().__init__(spark, output_dir)
        self._start = start
        self._catalog = catalog
        self._scores = VersionStore(spark, f"{output_dir}/scores")
        if self.table.version is None:
            self.table.create(self._starting_totals())

    def store(self, batch: DataFrame, version: int, scratch: Scratch) -> None:
        events = with_genres(with_rating_year(scratch.keep(batch)), self._catalog)
        genre_rows = explode_genres(events, number="piece")
        batch_keys = genre_rows.select(
            self._contributions(with_totals=False)
        ).distinct()
        prior_totals = scratch.keep(
            self.table.fetch(scratch.keep(batch_keys), before=version)
        )

        scored = self._as_model(prior_totals).transform(genre_rows)
        predictions = combine_genre_rows(scored, *EVENT_COLUMNS).select(
            *EVENT_COLUMNS, "prediction", lit(version).alias("batch")
        )
        increments = scored.select(
            self._contributions(with_totals=True),
            expr("if(piece > 0, 0, 1) AS n_ratings"),
            lit(1).alias("n"),
        )
        updated_totals = sum_by_key(prior_totals.unionByName(increments), self.keys)
        run_concurrently(
            self.spark,
            (
                lambda: self._scores.publish(version, predictions.write.parquet),
                lambda: self.table.change(updated_totals, version=version),
            ),
        )

    def read(self) -> DataFrame:
        """Return every event with its prediction and 1-based ``batch`` number."""
        return self._scores.read_all(SCORE_SCHEMA)

    def model(self) -> EffectsModel:
        """Return the model as of the last completed batch."""
        return self._as_model(self.table.read())

    def _contributions(self, with_totals: bool) -> Column:
        """Explode a genre row into its keys, optionally with a scored row's ``total`` increments."""
        entries = [("mean", "'all'", "rating")]
        residual_expr = "rating"
        for term in self._start.tables:
            entries.append((term.name, f"CAST({term.key} AS STRING)", residual_expr))
            residual_expr += f" - coalesce({term.effect}, 0)"
        fields = "'{}' AS term, {} AS level" + (", {} AS total" if with_totals else "")
        return inline(
            sql_array(f"struct({fields.format(*entry)})" for entry in entries)
        )

    def _starting_totals(self) -> DataFrame:
        model, n = self._start, col("n")
        mean = model.mean or 0.0
        global_totals = [("mean", "all", None, model.n, model.n * mean)]
        term_totals = [
            effects.select(
                lit(term.name).alias("term"),
                col(term.key).cast("string").alias("level"),
                "n_ratings",
                n,
                (col("effect") * (n + model.reg_param) + n * mean).alias("total"),
            )
            for term, effects in model.tables.items()
        ]
        return union_all(
            [create_literal_df(self.spark, global_totals, self.schema), *term_totals]
        )

    def _as_model(self, totals: DataFrame) -> EffectsModel:
        n, total = totals.filter("term = 'mean'").select("n", "total").first() or (
            0,
            0.0,
        )
        mean = total / n if n else None
        reg_param = self._start.reg_param
        effect = (col("total") - col("n") * lit(mean)) / (col("n") + reg_param)
        effect_tables = {
            term: totals.filter(col("term") == term.name).select(
                col("level")
                .try_cast(initial_effects.schema[term.key].dataType)
                .alias(term.key),
                "n_ratings",
                "n",
                effect.alias("effect"),
            )
            for term, initial_effects in self._start.tables.items()
        }
        return EffectsModel(mean, n, reg_param, effect_tables)

"""Versioned registry for the regularized model, with retraining from the rating feed."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.ratings import RATING_COLUMNS
from halfstar.models.effects import EffectsModel, fit_effects
from halfstar.operators.cleaning import valid_events, with_rating_year
from halfstar.operators.joins import union_all
from halfstar.sources.tables import FEED_SCHEMA, create_literal_df
from halfstar.sources.versions import VersionStore
from halfstar.sources.workspace import materialize


class ModelRegistry:
    """Stores each version as a full model plus the feed events newly added to its training data."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._versions = VersionStore(spark, path)

    @property
    def version(self) -> int:
        """The latest version number, starting at 1, or 0 if the registry is empty."""
        return max(self._versions.published(), default=0)

    def publish(self, model: EffectsModel, events: DataFrame | None = None) -> int:
        """Atomically publish a model as the next version and return its version number."""
        if events is None:
            events = create_literal_df(self._spark, [], FEED_SCHEMA)

        def write_version(path: str) -> None:
            model.save(f"{path}/model")
            events.write.parquet(f"{path}/events")

        version = self.version + 1
        self._versions.publish(version, write_version)
        return version

    def load(self, version: int | None = None) -> EffectsModel:
        """Load a model version, defaulting to the latest."""
        path = self._versions.published().get(version or self.version)
        if path is None:
            raise LookupError(f"The registry has no model version {version or 1}")
        return EffectsModel.load(self._spark, f"{path}/model")

    def refresh(self, ratings: DataFrame, catalog: DataFrame, feed: DataFrame) -> int:
        """Refit on ``ratings`` and every event received so far, and return the current version.

        A full refit is required because every effect depends on the global mean. Nothing is
        published if the feed has no new events.
        """
        current_model = self.load()
        seen_events = self._versions.read_all(FEED_SCHEMA, "events")
        new_events = materialize(
            valid_events(feed).join(seen_events, "event_id", "left_anti")
        )
        if new_events.isEmpty():
            return self.version
        training = union_all(
            df.select(*RATING_COLUMNS) for df in (ratings, seen_events, new_events)
        )
        terms = list(current_model.tables)
        model = fit_effects(
            with_rating_year(training), catalog, current_model.reg_param, terms
        )
        return self.publish(model, new_events)

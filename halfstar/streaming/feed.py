"""Shared source, checkpointing and exactly-once output for jobs that consume the rating feed."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from halfstar.operators.cleaning import valid_events
from halfstar.session import scoped_settings
from halfstar.sources.tables import FEED_SCHEMA
from halfstar.sources.versions import KeyedTable
from halfstar.sources.workspace import Scratch

# Deduplication state retains every event id indefinitely, so keep it on disk, not on executor heaps.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_feed(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream feed events from Parquet files that arrive in ``input_dir`` or its subdirectories."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


class FeedJob(ABC):
    """Base class for jobs that incrementally update a table from a stream of feed events.

    The checkpoint and the table share ``base_dir``; a job created on the same directory resumes
    from that checkpoint. Batch ``b`` writes table version ``b + 1`` and reads only earlier
    versions, so replaying a batch after a crash is idempotent and never double-counts.

    Joins with static tables belong in ``store``: a stateful stream runs without adaptive query
    execution, so a join inside it would send all events for a hot movie to a single task.
    """

    schema: ClassVar[str]
    keys: ClassVar[Sequence[str]]

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.folder = base_dir
        self.table = KeyedTable(spark, f"{base_dir}/table", self.schema, self.keys)

    def aggregate(self, feed: DataFrame) -> DataFrame:
        """Apply the stateful transformation. By default, return deduplicated valid events."""
        return valid_events(feed)

    @abstractmethod
    def store(self, batch: DataFrame, version: int, scratch: Scratch) -> None:
        """Write one version of the table from the rows that ``aggregate`` added or updated.

        ``batch`` must be evaluated exactly once; materialize any reused results in ``scratch``.
        """

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def start(self, feed: DataFrame, **trigger) -> StreamingQuery:
        """Run in the background, with a Spark trigger such as ``processingTime="1 minute"``."""
        writer = (
            self.aggregate(feed)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._on_batch)
        )
        settings = {
            name: self.spark.conf.get(name, value)
            for name, value in STATE_STORE_DEFAULTS.items()
        }
        with scoped_settings(self.spark, settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, feed: DataFrame) -> DataFrame:
        """Process all available data, stop the query, and return the result."""
        self.start(feed, availableNow=True).awaitTermination()
        return self.read()

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        with Scratch(self.spark) as scratch:
            self.store(batch, batch_id + 1, scratch)


def merge_totals(table: KeyedTable, increments: DataFrame, version: int) -> DataFrame:
    """Return ``increments`` summed with the totals stored for the same keys before ``version``."""
    return sum_by_key(
        table.fetch(increments, before=version).unionByName(increments), table.keys
    )


def sum_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum each of the remaining columns."""
    sums = [F.sum(name).alias(name) for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*sums)

"""A rating log partitioned by rating year, with idempotent appends of feed events."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from halfstar.functions.ratings import RATING_COLUMNS
from halfstar.operators.cleaning import valid_events, with_rating_year
from halfstar.sources.tables import RATING_SCHEMA
from halfstar.sources.versions import VersionStore
from halfstar.sources.workspace import materialize

LOG_SCHEMA = f"event_id BIGINT, {RATING_SCHEMA}, rating_year INT"

# With v2, each task commits its own files. With the default, files staged by a killed job would be
# committed by the next job alongside its own output, duplicating those events.
OUTPUT_COMMITTER_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


class YearPartitionedLog:
    """An append-only log that deduplicates incoming events against its ``event_id`` column."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._starts = VersionStore(spark, base_dir)

    @property
    def path(self) -> str | None:
        """The root directory of the partitions, or ``None`` until the initial load is committed."""
        return self._starts.published().get(0)

    def create(self, ratings: DataFrame) -> None:
        """Write the initial ratings with null event ids. Safe to retry if interrupted."""
        if self.path:
            raise FileExistsError("The log has been started already")
        df = with_rating_year(ratings).withColumn("event_id", lit(None).cast("bigint"))
        self._starts.publish(0, _year_partitioned_writer(df).parquet)

    def append(self, feed: DataFrame) -> None:
        """Append valid feed events that are not yet in the log to their rating year partitions.

        Existing files are never modified, and a retry after a failure adds only the missing events.
        """
        events = materialize(with_rating_year(valid_events(feed)))
        year = col("rating_year")
        partition_filter = (
            year.between(*events.agg(F.min(year), F.max(year)).first()) | year.isNull()
        )
        # A small feed is broadcast here, so the ids in the log are scanned but not shuffled.
        existing_events = (
            self.read().filter(partition_filter).join(events, "event_id", "left_semi")
        )
        new_events = events.join(existing_events, "event_id", "left_anti")
        _year_partitioned_writer(new_events.hint("rebalance", "rating_year")).mode(
            "append"
        ).parquet(self.path)

    def read(self) -> DataFrame:
        """Read the full log."""
        if not self.path:
            raise FileNotFoundError("The log has not been started")
        return self._spark.read.schema(LOG_SCHEMA).parquet(self.path)


def _year_partitioned_writer(df: DataFrame) -> DataFrameWriter:
    writer = df.select("event_id", *RATING_COLUMNS, "rating_year").write
    return writer.options(**OUTPUT_COMMITTER_OPTIONS).partitionBy("rating_year")

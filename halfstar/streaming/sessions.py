"""Sessionization of each user's ratings by inactivity gap."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor

from halfstar.sources.workspace import Scratch
from halfstar.streaming.feed import FeedJob

SESSION_GAP_SECONDS = 1800


class RatingSessions(FeedJob):
    """Maintains per-user sessions. A late rating can extend a session or merge two adjacent ones.

    Spark's session windows must either drop late events or rewrite every session in every batch.
    This job rewrites only the stored sessions near the current batch's events.
    """

    schema = "user_id BIGINT, start_ts BIGINT, end_ts BIGINT, n BIGINT, total DOUBLE"
    keys = ("user_id", "start_ts")

    def __init__(
        self, spark: SparkSession, output_dir: str, max_gap: int = SESSION_GAP_SECONDS
    ):
        super().__init__(spark, output_dir)
        self._max_pause = max_gap

    def store(self, batch: DataFrame, version: int, scratch: Scratch) -> None:
        # A user's events in the same gap-sized time bucket always share a session. Pre-aggregating
        # them bounds the rows per user by the time range, regardless of event volume.
        events = batch.selectExpr(
            "user_id", "ts AS start_ts", "ts AS end_ts", "1 AS n", "rating AS total"
        )
        incoming = scratch.keep(
            _merge_sessions(events, floor(col("start_ts") / self._max_pause))
        )

        time_ranges = incoming.groupBy("user_id").agg(
            F.min("start_ts").alias("first_ts"), F.max("end_ts").alias("last_ts")
        )
        existing = scratch.keep(
            self.table.fetch(time_ranges, before=version)
            .join(time_ranges, "user_id")
            .filter(
                self._follows("first_ts", "end_ts")
                & self._follows("start_ts", "last_ts")
            )
            .select(*incoming.columns)
        )
        self.table.change(
            self._join_up(existing.unionByName(incoming)), existing, version
        )

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(
            *self.keys, "end_ts", "n", "total / n AS mean_rating"
        )

    def _join_up(self, intervals: DataFrame) -> DataFrame:
        """Merge each user's intervals that overlap or are at most the session gap apart."""
        user_window = Window.partitionBy("user_id").orderBy("start_ts")
        preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
        with_prev_end = intervals.withColumn(
            "previous_end", F.max("end_ts").over(preceding_window)
        )
        session_id = count_if(~self._follows("start_ts", "previous_end")).over(
            user_window
        )
        return _merge_sessions(
            with_prev_end.withColumn("sitting", session_id), col("sitting")
        )

    def _follows(self, start_col: str, end_col: str) -> Column:
        """Check whether ``start_col`` is no later than ``end_col`` plus the session gap."""
        return col(start_col).cast("decimal(20)") - col(end_col) <= self._max_pause


def _merge_sessions(intervals: DataFrame, group_key: Column) -> DataFrame:
    merged = intervals.groupBy("user_id", group_key.alias("group")).agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
    )
    return merged.drop("group")

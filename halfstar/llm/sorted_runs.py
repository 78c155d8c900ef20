"""A persistent index of line hashes, stored as an LSM tree of sorted runs (O'Neil et al., 1996).

A run is a Parquet table, bucketed and sorted by hash. Each hash appears in exactly one run, with
the location where it was first seen. A new batch is checked against the runs with sort-merge anti
joins, which neither shuffle nor sort the runs. The unmatched hashes become the batch's run, and
all its other lines are written to a duplicate log.

Once a level accumulates ``fan_in`` runs, they are compacted into one run at the next level. Both
the number of runs to join and the write amplification grow logarithmically with the batch count.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, struct

from halfstar.operators.joins import lacking, union_all
from halfstar.session import scoped_settings, get_shuffle_partitions
from halfstar.sources.tables import create_literal_df
from halfstar.sources.versions import VersionStore
from halfstar.sources.workspace import Scratch

FAN_IN = 3

HASH_COLUMNS = ("high", "low")
LOCATION_COLUMNS = ("doc_id", "text_hash", "line_no")
LINE_SCHEMA = "high BIGINT, low BIGINT, doc_id BIGINT, text_hash BIGINT, line_no INT"

# Force Spark to use bucketed scans and to rely on the sort order within each bucket.
SORTED_BUCKET_SCAN_CONF = {
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}


class LineIndex:
    """An index of all ingested batches of ``LINE_SCHEMA`` rows, in a folder that can be reopened.

    ``n_buckets`` and ``fan_in`` are fixed by the first batch. Choose enough buckets for the index's
    eventual size; the default is the session's number of shuffle partitions. Batches are added
    atomically, and the folder is append-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        n_buckets: int | None = None,
        fan_in: int = FAN_IN,
    ):
        if fan_in < 2:
            raise ValueError("A compaction takes at least two runs")
        self._spark = spark
        self._batches = VersionStore(spark, folder)
        self._n_buckets = n_buckets or get_shuffle_partitions(spark)
        self._fan_in = fan_in
        if first_batch_dir := self._batches.published().get(1):
            self._n_buckets, self._fan_in = spark.read.parquet(
                f"{first_batch_dir}/layout"
            ).first()

    def levels(self) -> list[int]:
        """Return each active run's level, newest first. Level n holds ``fan_in ** n`` batches."""
        return [level for level, _ in self._runs()]

    def unseen(self, hashes: DataFrame) -> DataFrame:
        """Return the rows whose hash is not indexed. Deduplicate skewed input by hash first."""
        for _, path in self._runs():
            hashes = hashes.join(
                self._read_run(path).hint("merge"), list(HASH_COLUMNS), "left_anti"
            )
        return hashes

    def add(self, lines: DataFrame) -> None:
        """Add a batch and compact any levels it fills. The input is read twice."""
        batch_id = len(self._batches.published()) + 1
        runs_to_compact = [
            path for level, path in self._runs() if level < self._level(batch_id)
        ]
        location = F.max(struct(*LOCATION_COLUMNS)).alias("place")
        deduplicated = (
            lines.groupBy(*HASH_COLUMNS).agg(location).select(*HASH_COLUMNS, "place.*")
        )

        def write_batch(folder: str) -> None:
            run_path = scratch.new_path() if runs_to_compact else f"{folder}/run"
            self._write_run(self.unseen(deduplicated), run_path)
            lacking(
                lines, self._read_run(run_path), *LOCATION_COLUMNS, salt_by=lines
            ).write.parquet(f"{folder}/repeats")
            if runs_to_compact:
                self._write_run(
                    union_all(map(self._read_run, [run_path, *runs_to_compact])),
                    f"{folder}/run",
                )
            if batch_id == 1:
                layout = [(self._n_buckets, self._fan_in)], "n_buckets INT, fan_in INT"
                create_literal_df(self._spark, *layout).write.parquet(
                    f"{folder}/layout"
                )

        with Scratch(self._spark) as scratch, scoped_settings(
            self._spark, SORTED_BUCKET_SCAN_CONF
        ):
            self._batches.publish(batch_id, write_batch)

    def repeated(self) -> DataFrame:
        """Return every line whose hash was added more than once, including the first occurrence."""
        duplicates = self._batches.read_all(LINE_SCHEMA, "repeats")
        hashes = duplicates.select(*HASH_COLUMNS).distinct().hint("merge")
        runs = (self._read_run(path) for _, path in self._runs())
        return union_all(
            [
                duplicates,
                *(run.join(hashes, list(HASH_COLUMNS), "left_semi") for run in runs),
            ]
        )

    def _level(self, batch_id: int) -> int:
        """Return the level of a batch's run: how many times ``fan_in`` divides ``batch_id``."""
        return (
            0 if batch_id % self._fan_in else 1 + self._level(batch_id // self._fan_in)
        )

    def _runs(self) -> Iterator[tuple[int, str]]:
        folders = self._batches.published()
        batch_id = len(folders)
        while batch_id:
            yield self._level(batch_id), f"{folders[batch_id]}/run"
            batch_id -= self._fan_in ** self._level(batch_id)

    def _write_run(self, df: DataFrame, path: str) -> None:
        writer = df.repartition(self._n_buckets, *HASH_COLUMNS).write.format("parquet")
        with self._table_name() as name:
            writer.bucketBy(self._n_buckets, *HASH_COLUMNS).sortBy(
                *HASH_COLUMNS
            ).saveAsTable(name, path=path)

    def _read_run(self, path: str) -> DataFrame:
        columns = ", ".join(HASH_COLUMNS)
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as name:
            self._spark.sql(
                f"CREATE TABLE {name} ({LINE_SCHEMA}) USING parquet CLUSTERED BY ({columns}) "
                f"SORTED BY ({columns}) INTO {self._n_buckets} BUCKETS LOCATION '{location}'"
            )
            # This no-op filter is needed because Spark loses bucketing in a union of bare scans.
            return self._spark.table(name).filter(isnotnull(HASH_COLUMNS[0]))

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name, as bucketing needs the catalog. Cleanup keeps the files."""
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")

"""Versioned storage with atomic commits.

Each write attempt uses a new directory, and a commit marker written last makes it visible.
Nothing is renamed, overwritten or deleted, so an interrupted job leaves earlier versions
readable, even on object stores. Assumes a single writer at a time.
"""

import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last, lit

from halfstar.operators.joins import having, lacking, union_all
from halfstar.sources.tables import read_parquet_dirs
from halfstar.sources.workspace import resolve_hadoop_path

COMMIT_MARKER = "_PUBLISHED"
CHANGES_PER_SNAPSHOT = 32


class VersionStore:
    """Manages the numbered versions under a base directory."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._folder = base_dir

    def published(self, before: int | None = None) -> dict[int, str]:
        """Map committed versions to paths, oldest first, optionally only those below ``before``."""
        file_system, pattern = resolve_hadoop_path(
            self._spark, f"{self._folder}/*/{COMMIT_MARKER}"
        )
        markers = file_system.globStatus(pattern) or ()
        dir_names = sorted(marker.getPath().getParent().getName() for marker in markers)
        paths = {
            int(name.split("-")[0]): f"{self._folder}/{name}" for name in dir_names
        }
        return {v: path for v, path in paths.items() if before is None or v < before}

    def publish(self, version: int, write_fn: Callable[[str], object]) -> None:
        """Call ``write_fn`` with a new directory path, then commit it as ``version``."""
        path = f"{self._folder}/{version:012d}-{uuid.uuid4().hex}"
        write_fn(path)
        file_system, marker = resolve_hadoop_path(
            self._spark, f"{path}/{COMMIT_MARKER}"
        )
        file_system.create(marker, False).close()

    def read_all(self, schema: str, table: str = "") -> DataFrame:
        """Read all committed versions as Parquet, from their ``table`` subdirectory if given."""
        paths = [f"{path}/{table}" for path in self.published().values()]
        return read_parquet_dirs(self._spark, paths, schema)


class KeyedTable:
    """A merge-on-read table with one row per key that supports upserts and deletes.

    Each change writes only the affected rows, and reads merge the changes into the latest snapshot.
    A new snapshot is written every ``changes_per_snapshot`` changes to bound the read cost.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        schema: str,
        keys: Sequence[str],
        changes_per_snapshot: int = CHANGES_PER_SNAPSHOT,
    ):
        self.keys = keys
        self._spark = spark
        self._folder = base_dir
        self._schema = schema
        self._changes_per_snapshot = changes_per_snapshot
        self._snapshots = VersionStore(spark, f"{base_dir}/snapshots")

    @property
    def version(self) -> int | None:
        """The latest version, or ``None`` if none is committed. The initial load is version 0."""
        snapshots = self._snapshots.published()
        return max(
            [*snapshots, *self._changes_after(snapshots).published()], default=None
        )

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot. Not required for a table that starts empty."""
        if self.version is not None:
            raise FileExistsError("The table has been started already")
        self._snapshots.publish(0, df.write.parquet)

    def change(
        self,
        upserts: DataFrame,
        deletions: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Apply ``upserts`` and ``deletions`` atomically. A key present in both is upserted."""
        if version is None:
            version = (self.version or 0) + 1
        df = upserts.withColumn("_deleted", lit(False))
        if deletions is not None:
            df = union_all(
                [df, deletions.select(*self.keys, lit(True).alias("_deleted"))]
            )
        df = df.withColumn("_version", lit(version).cast("bigint"))

        snapshots = self._snapshots.published(before=version)
        self._changes_after(snapshots).publish(version, df.write.parquet)
        if version - max(snapshots, default=0) >= self._changes_per_snapshot:
            self._snapshots.publish(version, self.read().write.parquet)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table state, or its state prior to version ``before``."""
        snapshot_paths, change_paths = self._folders(before)
        snapshot = read_parquet_dirs(self._spark, snapshot_paths, self._schema)
        if not change_paths:
            return snapshot
        changes = self._history(change_paths)
        return lacking(snapshot, changes, *self.keys).unionByName(self._newest(changes))

    def fetch(self, lookup: DataFrame, before: int | None = None) -> DataFrame:
        """Like ``read``, but return only rows that match ``lookup`` on the key columns it contains.

        If ``lookup`` is small enough to broadcast, the table is scanned but not shuffled.
        """
        snapshot_paths, change_paths = self._folders(before)
        join_keys = [key for key in self.keys if key in lookup.columns]
        return self._newest(
            having(self._history(snapshot_paths + change_paths), lookup, *join_keys)
        )

    def _changes_after(self, snapshots: Iterable[int]) -> VersionStore:
        return VersionStore(
            self._spark, f"{self._folder}/changes_after_{max(snapshots, default=0)}"
        )

    def _folders(self, before: int | None) -> tuple[list[str], list[str]]:
        """Return the path of the latest snapshot, if any, and the paths of subsequent changes."""
        snapshots = self._snapshots.published(before)
        changes = self._changes_after(snapshots).published(before)
        return list(snapshots.values())[-1:], list(changes.values())

    def _history(self, paths: Sequence[str]) -> DataFrame:
        """Read rows with their ``_version`` and ``_deleted`` columns, both null in snapshots."""
        schema = f"{self._schema}, _deleted BOOLEAN, _version BIGINT"
        return read_parquet_dirs(self._spark, paths, schema)

    def _newest(self, history: DataFrame) -> DataFrame:
        sort_order = (desc_nulls_last("_version"), "_deleted")
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(*sort_order)
        )
        latest = history.withColumn("_age", row_number).filter(
            "_age = 1 AND _deleted IS NOT TRUE"
        )
        return latest.drop("_age", "_deleted", "_version")

"""Temporary tables in the cluster's shared directory.

Jobs truncate their lineage by writing a Parquet table under ``spark.checkpoint.dir``. Such a table
survives executor loss, supports column pruning, and gives the planner accurate size statistics,
so Spark broadcasts it when it is small and shuffles it otherwise.
"""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
DICTIONARY_OPTION = "parquet.enable.dictionary"

_lock = threading.RLock()
_session_scratch: dict[str, "Scratch"] = {}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    with _lock:
        shared_dir = (
            spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
        )
        if shared_dir:
            return shared_dir.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="halfstar-"))
        return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


class Scratch:
    """A new directory for temporary tables. Exiting a ``with`` block deletes only that directory."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_temp_path(spark, "scratch")

    def new_path(self) -> str:
        """Return a unique path in the scratch directory."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back to truncate its lineage."""
        path = self.new_path()
        # Ids, hashes and sums have high cardinality, so dictionary-encode only string columns.
        option_keys = [
            f"{DICTIONARY_OPTION}#{name}"
            for name, dtype in df.dtypes
            if dtype == "string"
        ]
        df.write.options(
            **{DICTIONARY_OPTION: False}, **dict.fromkeys(option_keys, True)
        ).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def close(self) -> None:
        """Delete the directory. DataFrames returned by ``keep`` cannot be read afterwards."""
        file_system, scratch_dir = resolve_hadoop_path(self._spark, self._folder)
        file_system.delete(scratch_dir, True)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self.close()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a temporary table that lasts until ``release_working_tables``."""
    spark = df.sparkSession
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _session_scratch:
            _session_scratch[app_id] = Scratch(spark)
        scratch = _session_scratch[app_id]
    return scratch.keep(df)


def release_working_tables(spark: SparkSession) -> None:
    """Delete the tables written by ``materialize``. Call after all results are saved or read."""
    with _lock:
        scratch = _session_scratch.pop(spark.sparkContext.applicationId, None)
    if scratch:
        scratch.close()

"""Shuffle, disk usage and result size metrics for jobs run under simulated large-scale settings."""

import json
import tempfile
from collections import Counter
from contextlib import contextmanager, suppress
from pathlib import Path
from unittest import mock

import numpy as np

from halfstar.operators import joins
from halfstar.session import scoped_settings
from tests.helpers import write_site

N_RATINGS = 60_000
# Only the genre and year tables are broadcast, and most users in a task appear in it only once.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "12k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
# AQE coalesces shuffle partitions by size, as it would at scale.
TASK_SIZE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "12k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def write_synthetic_site(data_dir):
    """Write unsorted synthetic ratings for 6,000 users and 4,000 movies over 15 years."""
    rng = np.random.default_rng(0)

    def generate_ratings(n):
        ids = (rng.integers(0, cardinality, n) * 7919 for cardinality in (6000, 4000))
        columns = (
            *ids,
            rng.integers(1, 11, n) / 2,
            rng.integers(8 * 10**8, 125 * 10**7, n),
        )
        return list(zip(*(column.tolist() for column in columns)))

    genres = [f"genre {i}" for i in range(8)]
    movies = [
        (n * 7919, f"Movie {n}", "|".join(rng.choice(genres, 3))) for n in range(4000)
    ]
    holdouts = {
        name: generate_ratings(N_RATINGS // 10)
        for name in ("probe_ratings", "final_ratings")
    }
    return write_site(
        data_dir, ratings=generate_ratings(N_RATINGS), movies=movies, **holdouts
    )


@contextmanager
def costs(spark, settings=LARGE_SCALE_SETTINGS, rows_per_task=10_000):
    """Yield a Counter of metrics, populated from the Spark event log when the block exits.

    The metrics are ``shuffled_bytes`` and ``shuffled_rows`` (total shuffle writes),
    ``result_bytes`` (largest task result), ``task_rows`` (most shuffle records read by one task)
    and ``kept_bytes`` (size of new shuffle files still on disk).
    """
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = Counter()
    task_sizes = {"ROWS_PER_TASK": rows_per_task, "BYTES_PER_TASK": 16 * rows_per_task}
    log_conf = sc.getConf().set("spark.eventLog.compress", "false")
    log_conf.set("spark.eventLog.rolling.enabled", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            log_conf,
        )
        old_files = get_shuffle_file_sizes(spark)
        listener.start()
        sc.addSparkListener(listener)
        try:
            with scoped_settings(spark, settings), mock.patch.dict(
                vars(joins), task_sizes
            ):
                yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty(60_000)
            sc.removeSparkListener(listener)
            listener.stop()
        lines = Path(log_dir, "events").read_text().splitlines()
    metrics["kept_bytes"] = sum(
        n for name, n in get_shuffle_file_sizes(spark).items() if name not in old_files
    )
    for line in lines:
        if "SparkListenerTaskEnd" in line and (
            task := json.loads(line).get("Task Metrics")
        ):
            written = task["Shuffle Write Metrics"]
            read = task["Shuffle Read Metrics"]
            metrics["shuffled_bytes"] += written["Shuffle Bytes Written"]
            metrics["shuffled_rows"] += written["Shuffle Records Written"]
            metrics |= Counter(
                task_rows=read["Total Records Read"], result_bytes=task["Result Size"]
            )
    assert metrics["shuffled_rows"]


def get_shuffle_file_sizes(spark):
    """Return the size in bytes of each shuffle file in a local session, keyed by file name."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    sizes = {}
    for local_dir in disk_manager.localDirsString():
        for file in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[file.name] = file.stat().st_size
    return sizes

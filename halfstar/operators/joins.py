"""Joins between a large, skewed table and a lookup table with few rows per key.

Skew is handled at three levels. Spark broadcasts the right side when its measured size allows; no
broadcast is forced. Above that size, keys that are frequent in ``salt_by`` are salted across tasks.
Adaptive query execution (AQE) splits any remaining skewed partitions, but it uses compressed sizes,
so on its own it underestimates hot keys whose rows compress well.

Detecting hot keys requires a scan of the key columns. Results are cached per Spark application, so
a table is scanned once per join key, regardless of how many joins or iterations follow.

The same scan estimates the row count. A large table is repartitioned in proportion to that count
and used as the streamed side of a shuffle hash join, which avoids a sort and bounds task size.

Joins are null-safe, since a null genre or year is a valid key. This also gives each input its own
shuffle, which AQE requires in order to split a partition.
"""

import math
import threading
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from halfstar.session import scoped_settings, get_shuffle_partitions
from halfstar.sources.workspace import materialize

MAX_HOT_KEYS = 1000
# Fraction of rows sampled to detect hot keys. Affects only partitioning, not the join result.
PROBED_SHARE = 0.01
# Maximum size of a hot key's salt bucket, as a fraction of an average shuffle partition.
PIECE_OF_PARTITION = 0.25
REMEMBERED_PROBES = 128
ROWS_PER_TASK = 1_000_000
# Maximum stored size per task of a shuffle hash join's build side.
HASHED_BYTES_PER_TASK = 16 << 20
# Narrow rows of IDs are ten times larger in memory than in a file or a shuffle.
BYTES_PER_TASK = 16 << 20
TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
INITIAL_TASKS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

_lock = threading.Lock()
# LRU cache of sampled key counts, with the least recently used entry first.
_frequent_keys_cache: dict[tuple, dict[int | None, int]] = {}


class _ShuffleLayout(NamedTuple):
    """Estimated row and task counts; with hot keys, also a row's salt and all salts for its key."""

    n_rows: float
    n_tasks: int
    salt: Column | None = None
    salts: Column | None = None


def lookup(
    rows: DataFrame,
    table: DataFrame,
    *keys: str,
    how: str = "left",
    salt_by: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``table`` on ``keys`` with null-safe equality; a left join by default.

    If ``rows`` has not been aggregated, pass ``salt_by`` to detect hot keys: either ``rows`` itself
    or an upstream DataFrame that is cheaper to scan.
    """
    n_tasks, salt_cols = None, []
    if salt_by is not None and not (
        _is_broadcastable(salt_by) or _is_broadcastable(table)
    ):
        layout = _plan_shuffle(rows, keys, salt_by)
        if (
            layout.n_rows > ROWS_PER_TASK
            and _estimate_size_bytes(table) <= layout.n_tasks * HASHED_BYTES_PER_TASK
        ):
            n_tasks = layout.n_tasks
        if layout.salt is not None:
            rows = rows.withColumn("_salt", layout.salt)
            table = table.withColumn("_salt", explode(layout.salts))
            salt_cols = ["_salt"]

    aliases = {key: f"_matched_{key}" for key in (*keys, *salt_cols)}
    table = table.withColumnsRenamed(aliases)
    if n_tasks is None:
        condition = expr(
            " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
        )
    else:
        left_hash, right_hash = (
            _hash_keys(rows, aliases, names) for names in (aliases, aliases.values())
        )
        rows = rows.repartition(n_tasks, left_hash)
        table = table.repartition(n_tasks, right_hash).hint("shuffle_hash")
        # Avoid ``<=>`` here: Spark would treat the columns as join keys and reshuffle both sides.
        condition = left_hash == right_hash
        for key, alias in aliases.items():
            condition &= coalesce(col(key) == col(alias), isnull(key) & isnull(alias))
    return rows.join(table, condition, how).drop(*aliases.values(), *salt_cols)


def lookup_both(
    rows: DataFrame, first: DataFrame, second: DataFrame, key: str
) -> DataFrame:
    """Join two lookup tables on the same key, shuffling ``rows`` at most once."""
    if any(map(_is_broadcastable, (rows, first, second))):
        return lookup(lookup(rows, first, key, salt_by=rows), second, key, salt_by=rows)
    condition = col(key).eqNullSafe(col("_other"))
    combined = first.join(second.withColumnRenamed(key, "_other"), condition, "full")
    combined = combined.withColumn(key, coalesce(key, "_other")).drop("_other")
    return lookup(rows, materialize(combined), key, salt_by=rows)


def repartition_with_salt(rows: DataFrame, *keys: str, salt_by: DataFrame) -> DataFrame:
    """Repartition by ``keys`` into partitions of bounded size, salting hot keys across several.

    Use before an aggregation whose output rows are wider than its input rows. Otherwise each task
    sees most keys only once and shuffles a wide partial aggregate for nearly every row.
    """
    if _is_broadcastable(salt_by):
        return rows
    layout = _plan_shuffle(rows, keys, salt_by)
    return rows.repartition(
        layout.n_tasks, *keys, *([] if layout.salt is None else [layout.salt])
    )


@contextmanager
def bounded_tasks(rows: DataFrame) -> Iterator[None]:
    """Temporarily cap scan and shuffle partition sizes, so larger inputs use more tasks."""
    spark, settings = rows.sparkSession, {}
    if not _is_broadcastable(rows):
        parse_bytes = (
            spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
        )
        for name in TASK_SIZE_SETTINGS:
            settings[name] = str(min(parse_bytes(spark.conf.get(name)), BYTES_PER_TASK))
        min_tasks = int(
            spark.conf.get(INITIAL_TASKS_SETTING, None) or get_shuffle_partitions(spark)
        )
        settings[INITIAL_TASKS_SETTING] = str(
            max(min_tasks, math.ceil(rows.count() / ROWS_PER_TASK))
        )
    with scoped_settings(spark, settings):
        yield


def having(
    rows: DataFrame, table: DataFrame, *keys: str, salt_by: DataFrame | None = None
) -> DataFrame:
    """Left semi join ``rows`` to ``table``. If ``table`` is skewed, deduplicate its keys first."""
    return lookup(rows, table.select(*keys), *keys, how="left_semi", salt_by=salt_by)


def lacking(
    rows: DataFrame, table: DataFrame, *keys: str, salt_by: DataFrame | None = None
) -> DataFrame:
    """Left anti join ``rows`` to ``table``. If ``table`` is skewed, deduplicate its keys first."""
    return lookup(rows, table.select(*keys), *keys, how="left_anti", salt_by=salt_by)


def flag_known_keys(
    rows: DataFrame, reference: DataFrame, **flags: Sequence[str]
) -> DataFrame:
    """Add a boolean column per flag, true where its key columns match a row in ``reference``."""
    flagged = rows
    for flag, keys in flags.items():
        known_keys = reference.select(*keys).distinct().withColumn(flag, lit(True))
        flagged = lookup(flagged, known_keys, *keys, salt_by=rows)
    return flagged.fillna(False, list(flags))


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row."""
    unioned = union_all(summaries)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def _is_broadcastable(table: DataFrame) -> bool:
    """Return whether the planner's size estimate is within the session's broadcast threshold."""
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    return _estimate_size_bytes(table) <= threshold


def _estimate_size_bytes(table: DataFrame) -> int:
    return _optimized_plan(table).stats().sizeInBytes()


def _optimized_plan(table: DataFrame):
    return table._jdf.queryExecution().optimizedPlan()


def _sample_frequent_keys(keys: DataFrame) -> dict[int | None, int]:
    """Return sample counts of the most frequent keys, with the sample size under ``None``.

    Results are cached by optimized plan, from which all other columns have been pruned. The cache
    key includes the size in bytes to detect when a source directory has been overwritten.
    """
    plan = _optimized_plan(keys)
    app_id = keys.sparkSession.sparkContext.applicationId
    cache_key = (app_id, plan.semanticHash(), plan.stats().sizeInBytes())
    counts = _frequent_keys_cache.get(cache_key)
    if counts is None:
        sample_counts = keys.sample(PROBED_SHARE, seed=0).rollup("key").count()
        counts = dict(sample_counts.orderBy(desc("count")).take(MAX_HOT_KEYS + 1))
    with _lock:
        _frequent_keys_cache[cache_key] = _frequent_keys_cache.pop(cache_key, counts)
        if len(_frequent_keys_cache) > REMEMBERED_PROBES:
            del _frequent_keys_cache[next(iter(_frequent_keys_cache))]
    return dict(counts)


def _hash_keys(rows: DataFrame, keys: Iterable[str], names: Iterable[str]) -> Column:
    """Hash the columns in ``names`` after casting them to the types of ``keys`` in ``rows``."""
    dtypes = (rows.schema[key].dataType for key in keys)
    return xxhash64(*(col(name).try_cast(dtype) for name, dtype in zip(names, dtypes)))


def _plan_shuffle(
    rows: DataFrame, keys: Sequence[str], salt_by: DataFrame
) -> _ShuffleLayout:
    """Choose a task count from the estimated row count and build salt expressions for hot keys."""
    spark = rows.sparkSession
    key_hash = _hash_keys(rows, keys, keys)
    counts = _sample_frequent_keys(salt_by.select(key_hash.alias("key")))
    n_sampled = counts.pop(None, 0)
    cores = spark.sparkContext.defaultParallelism
    n_rows = n_sampled / PROBED_SHARE
    n_tasks = cores * max(math.ceil(n_rows / ROWS_PER_TASK / cores), 1)
    bucket_size = (
        n_sampled / max(get_shuffle_partitions(spark), n_tasks) * PIECE_OF_PARTITION
    )
    hot_key_counts = {
        key: count for key, count in counts.items() if count > bucket_size
    }
    if not hot_key_counts:
        return _ShuffleLayout(n_rows, n_tasks)

    is_hot_key = key_hash.isin(*hot_key_counts)
    n_salts = math.ceil(max(hot_key_counts.values()) / bucket_size)
    # IDs and timestamps distinguish rows within an input partition, and the partition ID separates
    # exact duplicates across partitions. Unlike row position or floating-point sums, both are
    # deterministic across task retries.
    int_cols = (
        field.name for field in rows.schema if isinstance(field.dataType, IntegralType)
    )
    row_hash = F.hash(key_hash, *(f"`{name}`" for name in int_cols)).cast("bigint")
    salt = when(
        is_hot_key, pmod(row_hash + spark_partition_id(), n_salts).cast("int")
    ).otherwise(0)
    all_salts = sequence(lit(0), when(is_hot_key, n_salts - 1).otherwise(0))
    return _ShuffleLayout(n_rows, n_tasks, salt, all_salts)

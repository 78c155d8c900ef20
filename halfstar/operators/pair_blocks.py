"""Aggregations over rated user-movie pairs for iterative training, without reshuffling the pairs.

Users are partitioned into blocks and movies into shards. A block's pairs are packed once, at about
five bytes each, and cached on their executor. Each pass then shuffles one value per movie and block
that rated it, from the shards to the blocks and back. A hot movie therefore costs no more than a
commonly rated one, and a hot user adds at most one pair per movie to a single block.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    isnotnull,
    isnull,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from halfstar.functions import packed_pairs
from halfstar.functions.packed_pairs import sum_block_messages, sum_by_movie
from halfstar.sources.workspace import Scratch

PAIRS_PER_COHORT = 1_000_000
# Movie values are replicated per block, so fill blocks to this size before exceeding one per core.
COHORTS_PER_BLOCK = 24
MOVIES_PER_SHARD = 1_000_000
# Groups are hash partitioned by ID, so extra partitions reduce collisions.
TASKS_PER_GROUP = 2


def _binary_schema(*names: str) -> str:
    return ", ".join(f"{name} BINARY" for name in names)


_MOVIES = _binary_schema("movie_ids", "movie_totals")
COHORT_SCHEMA = f"block BIGINT, {_binary_schema(*packed_pairs.COHORT_ARRAYS, *packed_pairs.MOVIE_ARRAYS)}"
BLOCK_SCHEMA = f"block BIGINT, shard BIGINT, {_binary_schema(*packed_pairs.COHORT_ARRAYS)}, {_MOVIES}"
SHARD_SCHEMA = f"shard BIGINT, {_MOVIES}, blocks ARRAY<BIGINT>, places ARRAY<BINARY>"
PARCEL_SCHEMA = "receiver BIGINT, sender BIGINT, parcel BINARY"
USER_SCHEMA = "user_id BIGINT, n BIGINT, total DOUBLE, value DOUBLE"


@dataclass(frozen=True)
class _CachedGroups:
    """Cached groups that are already partitioned and sorted by their ``key``."""

    rows: DataFrame
    key: str
    n_tasks: int

    def meet(self, messages: DataFrame, func: Callable, schema: str) -> DataFrame:
        """Cogroup with ``messages`` on ``receiver`` and apply ``func``, shuffling only messages."""
        by_receiver = messages.repartition(self.n_tasks, "receiver").groupBy("receiver")
        return (
            self.rows.groupBy(self.key).cogroup(by_receiver).applyInArrow(func, schema)
        )


@dataclass(frozen=True)
class PairBlocks:
    """Packed user-movie pairs. Both aggregations need a ``value`` for every rated ``movie_id``."""

    blocks: _CachedGroups
    shards: _CachedGroups
    n_shards: int

    def by_user(self, movie_values: DataFrame) -> DataFrame:
        """Return each user's rating count ``n``, rating ``total`` and summed movie ``value``."""
        return self.blocks.meet(
            self._parcels(movie_values), packed_pairs.sum_by_user, USER_SCHEMA
        )

    def by_movie(self, movie_values: DataFrame, **terms: Callable) -> DataFrame:
        """Return each movie's rating ``total`` and the sum of each term over its pairs.

        A term is an arithmetic function of a pair's rating count and its user's ``by_user`` columns.
        """
        names, term_funcs = zip(*terms.items())
        partial_sums = self.blocks.meet(
            self._parcels(movie_values),
            lambda cohorts, messages: sum_by_movie(cohorts, messages, term_funcs),
            PARCEL_SCHEMA,
        )
        schema = ", ".join(
            ["movie_id BIGINT", *(f"{name} DOUBLE" for name in ("total", *names))]
        )
        return self.shards.meet(
            partial_sums,
            lambda shard, messages: sum_block_messages(shard, messages, names),
            schema,
        )

    def _parcels(self, movie_values: DataFrame) -> DataFrame:
        routed = movie_values.select(
            _shard_id(self.n_shards).alias("receiver"), "movie_id", "value"
        )
        return self.shards.meet(routed, packed_pairs.send_values, PARCEL_SCHEMA)


@contextmanager
def pair_blocks(
    pairs: DataFrame, most_pairs: int, n_movies: int, scratch: Scratch
) -> Iterator[PairBlocks]:
    """Pack and cache distinct pairs with their rating ``n`` and ``total``; unpersist on exit."""
    cores = pairs.sparkSession.sparkContext.defaultParallelism
    n_cohorts = max(math.ceil(most_pairs / PAIRS_PER_COHORT), 1)
    n_blocks = max(min(n_cohorts, cores), math.ceil(n_cohorts / COHORTS_PER_BLOCK))
    n_shards = max(n_blocks, math.ceil(n_movies / MOVIES_PER_SHARD))
    partition_cols = {
        "block": spark_partition_id() % n_blocks,
        "shard": _shard_id(n_shards),
    }
    packed_blocks = scratch.keep(
        pairs.repartition(n_cohorts, xxhash64("user_id"))
        .withColumns(partition_cols)
        .mapInArrow(packed_pairs.pack_cohort, COHORT_SCHEMA)
        .repartition(TASKS_PER_GROUP * n_blocks, "block")
        .groupBy("block")
        .applyInArrow(packed_pairs.link_block, BLOCK_SCHEMA)
    )
    cohorts = packed_blocks.filter(isnull("shard")).select(
        "block", *packed_pairs.COHORT_ARRAYS
    )
    routing_table = scratch.keep(
        packed_blocks.filter(isnotnull("shard"))
        .drop(*packed_pairs.COHORT_ARRAYS)
        .repartition(TASKS_PER_GROUP * n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(packed_pairs.link_shard, SHARD_SCHEMA)
    )
    with (
        _cache_groups(cohorts, "block", n_blocks) as blocks,
        _cache_groups(routing_table, "shard", n_shards) as shards,
    ):
        yield PairBlocks(blocks, shards, n_shards)


@contextmanager
def _cache_groups(rows: DataFrame, key: str, n_groups: int) -> Iterator[_CachedGroups]:
    n_tasks = TASKS_PER_GROUP * n_groups
    cached = (
        rows.repartition(n_tasks, key)
        .sortWithinPartitions(key)
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        # The planner only knows a cached table's partitioning and ordering once it is materialized.
        cached.count()
        yield _CachedGroups(cached, key, n_tasks)
    finally:
        cached.unpersist()


def _shard_id(n_shards: int) -> Column:
    return pmod(xxhash64("movie_id"), lit(n_shards))

"""Approximate nearest neighbour search by inner product, using one vantage-point tree per shard.

Vectors are partitioned by direction and norm into shards of bounded size. Each query first searches
its home shard to establish score thresholds. It is then routed only to the shards that could meet
them, and the results are merged. Each task processes one shard and a bounded block of queries, so
the load on a hot shard is spread across many tasks.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import StructType

from halfstar.llm.vantage_tree import Neighbours, VantageTree
from halfstar.llm.vector_shards import Regions, ShardMap
from halfstar.operators.joins import having, lacking, lookup
from halfstar.operators.ranking import top_k_per_group
from halfstar.session import get_shuffle_partitions
from halfstar.sources.workspace import materialize

RELAXATION = 1.5
# Size limits for a shard or query block: 32 MB of vector components, and a maximum row count.
MAX_COMPONENTS = 1 << 22
SHARD_ROWS = 1 << 16
BLOCK_ROWS = 1 << 14
# Lower bound on shard size when shrinking shards to use all cores.
MIN_SHARD_ROWS = 4096
# One in every CELL_ROWS vectors is sampled as a vantage point for sharding. Every task receives
# all vantage points, so both their count and their total components are capped.
CELL_ROWS = 32
MAX_VANTAGE_POINTS = 4096
MAX_VANTAGE_COMPONENTS = 1 << 20

SHARD_KEY = ("dimensions", "shard")
NEIGHBOURS_TYPE = "ARRAY<STRUCT<vec_id BIGINT, score DOUBLE>>"
ROUTE_TYPE = "ARRAY<STRUCT<first BIGINT, last BIGINT>>"


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    relaxation: float = RELAXATION,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the top ``k`` neighbours found per ``query_id``, with their ``rank`` by inner product.

    Both inputs need ``vec_id`` and ``embedding`` columns. Every vector is indexed, a query never
    matches its own id, and ``score`` is exact in double precision. Ties go to the smaller
    ``vec_id``. A larger ``relaxation`` prunes more shards and branches. This may reduce recall,
    but a query's top ``k / relaxation`` neighbours are always found; 1 gives exact search.

    Rows are dropped if their id is null, or their vector is null, empty, zero or has a null or
    non-finite component. Only vectors of equal dimension are compared. Duplicate rows count once,
    and an id with several vectors is returned once, with its best score. Other columns are ignored,
    and empty input yields an empty result.
    """
    index = VectorIndex(vectors, k, shard_rows, block_rows)
    candidates = index.search_shards(queries, relaxation).select(
        "query_id", inline("found")
    )
    pairs = candidates.repartition("query_id").groupBy("query_id", "vec_id")
    scored = pairs.agg(F.max("score").alias("score"))
    ranked = top_k_per_group(scored, k, ["query_id"], desc("score"), "vec_id")
    return ranked.select("query_id", "rank", "vec_id", "score")


class VectorIndex:
    """A reusable sharded index for ``k``-nearest-neighbour search.

    Shards are derived from a sample of at most ``MAX_VANTAGE_POINTS`` vectors. Only that sample
    and a few statistics per region are collected to the driver.
    """

    def __init__(
        self,
        vectors: DataFrame,
        k: int,
        shard_rows: int = SHARD_ROWS,
        block_rows: int = BLOCK_ROWS,
    ):
        if k < 1:
            raise ValueError("A search asks for at least one neighbour")
        self._k, self._block_rows = k, block_rows
        vectors = _limit_duplicate_vectors(_filter_valid_vectors(vectors), k + 1)
        regions = _sample_regions(vectors)

        def assign_regions(
            batch: pa.RecordBatch, dimensions: int
        ) -> dict[str, np.ndarray]:
            return _get_regions(regions, dimensions).locate(_to_matrix(batch))

        with_regions = _with_computed_columns(
            vectors, assign_regions, "region BIGINT, angle DOUBLE, length DOUBLE"
        )
        with_regions = materialize(with_regions)
        self._maps = shard_maps = _build_shard_maps(with_regions, regions, shard_rows)

        def assign_shards(
            batch: pa.RecordBatch, dimensions: int
        ) -> dict[str, np.ndarray]:
            region_ids = batch["region"].to_numpy()
            row_hashes = batch["draw"].to_numpy()
            return {"shard": shard_maps[dimensions].shards_of(region_ids, row_hashes)}

        sharded = _with_computed_columns(
            with_regions.drop("angle", "length"), assign_shards, "shard BIGINT"
        )
        self._vectors = sharded.select(*SHARD_KEY, "vec_id", "embedding")

    @property
    def n_shards(self) -> int:
        """The total number of shards across all embedding dimensions."""
        return sum(shard_map.n_shards for shard_map in self._maps.values())

    def search_shards(
        self, queries: DataFrame, relaxation: float = RELAXATION
    ) -> DataFrame:
        """Return one row per ``query_id`` and searched ``shard``, with its matches in ``found``."""
        if relaxation < 1:
            raise ValueError("The relaxation must be at least 1")
        k, shard_maps = self._k, self._maps

        def assign_home_shards(
            batch: pa.RecordBatch, dimensions: int
        ) -> dict[str, np.ndarray]:
            return {
                "shard": shard_maps[dimensions].homes_of(
                    _to_matrix(batch), batch["draw"].to_numpy()
                )
            }

        def search_home_shard(shard: pa.Table, block: pa.Table) -> dict[str, pa.Array]:
            neighbours = _search_shard(shard, block, k, relaxation, bars=-np.inf)
            shard_map = shard_maps[block["dimensions"][0].as_py()]
            route = shard_map.routes(_to_matrix(block), neighbours.bars, relaxation)
            return {
                "found": _to_list_array(neighbours),
                "bars": list(neighbours.bars.T),
                "route": route,
            }

        def search_routed_shard(
            shard: pa.Table, block: pa.Table
        ) -> dict[str, pa.Array]:
            thresholds = _to_matrix(block, "bars").T
            return {
                "found": _to_list_array(
                    _search_shard(shard, block, k, relaxation, thresholds)
                )
            }

        queries = (
            _filter_valid_vectors(queries)
            .filter(col("dimensions").isin(list(shard_maps)))
            .distinct()
        )
        home_queries = materialize(
            _with_computed_columns(queries, assign_home_shards, "shard BIGINT")
        )
        extra_schema = (
            f"found {NEIGHBOURS_TYPE}, bars ARRAY<DOUBLE>, route {ROUTE_TYPE}"
        )
        home_results = materialize(
            self._visit(home_queries, search_home_shard, extra_schema)
        )

        query_cols = ("vec_id", "embedding", "dimensions", "draw", "bars")
        shard_ranges = home_results.select(
            *query_cols, col("shard").alias("home"), inline("route")
        )
        query_shards = shard_ranges.withColumn(
            "shard", explode(sequence("first", "last"))
        )
        routed_queries = query_shards.filter("shard != home").select(
            *query_cols, "shard"
        )
        routed_results = self._visit(
            routed_queries, search_routed_shard, f"found {NEIGHBOURS_TYPE}"
        )
        output_cols = (col("vec_id").alias("query_id"), "shard", "found")
        return home_results.select(*output_cols).union(
            routed_results.select(*output_cols)
        )

    def _visit(
        self,
        queries: DataFrame,
        search_fn: Callable[[pa.Table, pa.Table], dict],
        extra_schema: str,
    ) -> DataFrame:
        """Cogroup each query block with its shard and append the columns ``search_fn`` returns."""
        max_block_rows = least(
            lit(self._block_rows), MAX_COMPONENTS / col("dimensions")
        )
        n_blocks = ceil(count("*") / max_block_rows).alias("n_blocks")
        block_counts = materialize(queries.groupBy(*SHARD_KEY).agg(n_blocks))
        total_blocks = block_counts.agg(F.sum("n_blocks")).first()[0] or 0
        n_partitions = max(total_blocks, get_shuffle_partitions(queries.sparkSession))
        all_block_ids = explode(sequence(lit(0), col("n_blocks") - 1))
        hashed_block_id = pmod(xxhash64("draw"), "n_blocks")
        shards, blocks = (
            lookup(df, block_counts, *SHARD_KEY, how="inner")
            .select(*df.columns, block_id.alias("block"))
            .repartition(n_partitions, *SHARD_KEY, "block")
            .groupBy(*SHARD_KEY, "block")
            for df, block_id in (
                (self._vectors, all_block_ids),
                (queries, hashed_block_id),
            )
        )

        def search_block(shard: pa.Table, block: pa.Table) -> pa.Table:
            if not len(block):
                return pa.table({})
            return pa.table(
                _to_column_dict(block.drop_columns("block")) | search_fn(shard, block)
            )

        return shards.cogroup(blocks).applyInArrow(
            search_block, _extend_schema(queries, extra_schema)
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    is_nonzero = exists("embedding", lambda component: component != 0)
    return df.filter(isnotnull("vec_id") & is_finite & is_nonzero).select(
        col("vec_id").cast("bigint").alias("vec_id"),
        col("embedding").alias("embedding"),
        size("embedding").alias("dimensions"),
        xxhash64("vec_id", "embedding").alias("draw"),
    )


def _limit_duplicate_vectors(vectors: DataFrame, max_ids: int) -> DataFrame:
    """Keep the ``max_ids`` smallest ids per vector, since larger ids always lose the tie-break."""
    hashed = vectors.withColumn("hash", xxhash64("embedding"))
    hot_hashes = materialize(
        hashed.groupBy("hash").count().filter(col("count") > max_ids)
    )
    if hot_hashes.isEmpty():
        return vectors
    duplicates = having(hashed, hot_hashes, "hash", salt_by=hashed).distinct()
    capped = top_k_per_group(duplicates, max_ids, ["embedding"], "vec_id").drop("rank")
    within_limit = lacking(hashed, hot_hashes, "hash", salt_by=hashed)
    return within_limit.unionByName(materialize(capped)).drop("hash")


def _sample_regions(vectors: DataFrame) -> dict[int, Regions]:
    """Sample the vectors with the smallest ``draw`` hashes and build regions per dimension."""
    n_vectors, max_dimensions = vectors.agg(count("*"), F.max("dimensions")).first()
    sample_size = min(
        n_vectors // CELL_ROWS,
        MAX_VANTAGE_POINTS,
        MAX_VANTAGE_COMPONENTS // (max_dimensions or 1),
    )
    # Prefilter to about twice the sample size so that each task does not send a full sample.
    is_candidate = pmod("draw", lit(n_vectors + 1)) < 2 * sample_size
    sample = vectors.filter(is_candidate).orderBy("draw").limit(sample_size).toArrow()
    return {
        dimensions: Regions(_to_matrix(group))
        for group, dimensions in _group_by_dimensions(sample)
    }


def _get_regions(regions: dict[int, Regions], dimensions: int) -> Regions:
    """Return a dimension's regions, or a single cell if it was too rare to be sampled."""
    return regions.get(dimensions) or Regions(np.ones((1, dimensions)))


def _build_shard_maps(
    vectors: DataFrame, regions: dict[int, Regions], shard_rows: int
) -> dict[int, ShardMap]:
    region_stats = vectors.groupBy("dimensions", "region").agg(
        count("*").alias("count"),
        F.max("angle").alias("radius"),
        F.min("length").alias("shortest"),
        F.max("length").alias("longest"),
    )
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    shard_maps = {}
    for stats, dimensions in _group_by_dimensions(region_stats.toArrow()):
        rows_per_core = max(
            math.ceil(pc.sum(stats["count"]).as_py() / n_cores), MIN_SHARD_ROWS
        )
        max_rows = min(
            shard_rows, rows_per_core, math.ceil(MAX_COMPONENTS / dimensions)
        )
        shard_maps[dimensions] = ShardMap(
            _get_regions(regions, dimensions), stats, max_rows
        )
    return shard_maps


def _search_shard(
    shard: pa.Table,
    block: pa.Table,
    k: int,
    relaxation: float,
    bars: np.ndarray | float,
) -> Neighbours:
    if not len(shard):
        return Neighbours(len(block), k, k, bars, ids_repeat=False)
    tree = VantageTree(shard["vec_id"].to_numpy(), _to_matrix(shard))
    return tree.search(
        block["vec_id"].to_numpy(), _to_matrix(block), k, relaxation, bars
    )


def _to_list_array(neighbours: Neighbours) -> pa.ListArray:
    is_valid = ~np.isnan(neighbours.scores)
    offsets = np.append(0, np.cumsum(is_valid.sum(axis=1))).astype(np.int32)
    matches = pa.record_batch(
        {"vec_id": neighbours.ids[is_valid], "score": neighbours.scores[is_valid]}
    )
    return pa.ListArray.from_arrays(offsets, matches.to_struct_array())


def _with_computed_columns(
    df: DataFrame, compute_fn: Callable[[pa.RecordBatch, int], dict], extra_schema: str
) -> DataFrame:
    """Append the columns that ``compute_fn`` returns for each batch of equal-dimension vectors."""

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, dimensions in _group_by_dimensions(batch):
                yield pa.record_batch(
                    _to_column_dict(group) | compute_fn(group, dimensions)
                )

    return df.mapInArrow(append_columns, _extend_schema(df, extra_schema))


def _group_by_dimensions[Rows: (pa.Table, pa.RecordBatch)](
    rows: Rows,
) -> Iterator[tuple[Rows, int]]:
    for dimensions in rows["dimensions"].unique():
        yield rows.filter(pc.equal(rows["dimensions"], dimensions)), dimensions.as_py()


def _extend_schema(df: DataFrame, extra_schema: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(extra_schema)])


def _to_column_dict(rows: pa.Table | pa.RecordBatch) -> dict[str, pa.Array]:
    return dict(zip(rows.column_names, rows.columns))


def _to_matrix(
    rows: pa.Table | pa.RecordBatch, column: str = "embedding"
) -> np.ndarray:
    components = pc.list_flatten(rows[column]).to_numpy()
    return components.astype(np.float64).reshape(len(rows), -1)

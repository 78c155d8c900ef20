"""Pack documents into training sequences of several allowed lengths.

Uses best-fit decreasing bin packing with variable bin sizes and costs (Crainic et al., 2011). A
document is split only if it exceeds the maximum sequence length (Ding et al., 2024). Planning uses
only token counts, so text is not shuffled until the sequences are assembled.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    flatten,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from halfstar.llm.batches import make_text_udf, sanitize_text
from halfstar.llm.vocabularies import BytePairTokenizer
from halfstar.operators.joins import lookup
from halfstar.operators.split import number_copies
from halfstar.sources.workspace import materialize

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
PIECES_PER_SHARD = 16_384
SEQUENCES_PER_SHARD_BITS = 32

PLAN_SCHEMA = (
    "sequence_id BIGINT, capacity INT, offset INT, "
    "doc_id BIGINT, doc_key BIGINT, copy BIGINT, token_start BIGINT, n_tokens INT"
)
PIECE_KEY = ("doc_id", "doc_key", "copy", "token_start")


def compute_training_costs(
    lengths: Sequence[int] = SEQUENCE_LENGTHS,
    overhead: float = 128,
    attention_span: float = 32_768,
) -> dict[int, float]:
    """Return the training cost, in tokens, of one sequence of each length.

    The cost is the token count plus a fixed ``overhead`` and a quadratic attention term, which
    doubles the per-token cost at a length of ``attention_span``.
    """
    return {
        length: overhead + length + length**2 / attention_span for length in lengths
    }


def count_tokens(docs: DataFrame, vocabulary: BytePairTokenizer) -> DataFrame:
    """Return ``doc_id``, ``doc_key`` (a hash of the id and text) and ``n_tokens`` for each row.

    The count includes the end token, so null or empty text counts as 1. Other columns are ignored.
    """

    def count_batch(texts: list[str]) -> Iterator[int]:
        return (len(vocabulary.encode(text)) for text in texts)

    n_tokens = make_text_udf(count_batch, "BIGINT")("text").alias("n_tokens")
    return docs.select(col("doc_id").cast("bigint"), _doc_key(), n_tokens)


def plan_sequences(
    token_counts: DataFrame,
    costs: Mapping[int, float],
    shard_size: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Build a packing plan from ``count_tokens`` output; ``costs`` is keyed by allowed length.

    Each output row assigns ``n_tokens`` of a document, starting at ``token_start``, to ``offset``
    in sequence ``sequence_id`` of length ``capacity``. A document over the maximum length is split
    into full-length pieces and a remainder. Duplicate rows are all packed, as ``copy`` 1, 2 and so
    on. Ids may be null, length ties are broken by id, and empty input yields an empty plan.

    Pieces are hash-partitioned into shards of about ``shard_size`` that are packed independently.
    Each shard reflects the corpus's length distribution regardless of sources and duplicates, and
    the plan does not depend on how the input is partitioned.
    """
    if not costs or min(costs) < 1:
        raise ValueError("Sequence lengths must be positive")
    max_length = max(costs)
    token_starts = sequence(lit(0), col("n_tokens") - 1, lit(max_length))
    pieces = (
        number_copies(materialize(token_counts))
        .withColumn("token_start", explode(token_starts))
        .withColumn("n_tokens", least(expr("n_tokens - token_start"), lit(max_length)))
        .withColumn("n_tokens", col("n_tokens").cast("int"))
    )
    n_shards = max(1, math.ceil(pieces.count() / shard_size))

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [("n_tokens", "descending"), *((name, "ascending") for name in PIECE_KEY)]
        )
        bin_ids, offsets, capacities = pack_best_fit(
            shard["n_tokens"].to_pylist(), costs
        )
        return pa.table(
            {
                "sequence_id": (key[0].as_py() << SEQUENCES_PER_SHARD_BITS)
                + np.array(bin_ids),
                "capacity": np.array(capacities, np.int32)[bin_ids],
                "offset": np.array(offsets, np.int32),
                **{name: shard[name] for name in (*PIECE_KEY, "n_tokens")},
            }
        )

    shard_id = pmod(xxhash64(*PIECE_KEY), lit(n_shards))
    return (
        pieces.withColumn("shard", shard_id)
        .groupBy("shard")
        .applyInArrow(pack_shard, PLAN_SCHEMA)
    )


def assemble_sequences(
    docs: DataFrame, plan: DataFrame, vocabulary: BytePairTokenizer
) -> DataFrame:
    """Return one row per planned ``sequence_id``, with its ``capacity`` and unpadded ``tokens``.

    ``doc_ids`` and ``offsets`` mark where each document starts, for building attention masks.
    """

    def encode_batch(texts: list[str]) -> Iterator[list[int]]:
        return map(vocabulary.encode, texts)

    slot = struct(
        "sequence_id", "capacity", "offset", "doc_id", "token_start", "n_tokens"
    )
    slots = plan.groupBy("doc_key", "copy").agg(collect_list(slot).alias("slots"))
    texts = docs.select(_doc_key(), "text").dropDuplicates(["doc_key"])
    tokenized_pieces = (
        lookup(slots, texts, "doc_key", how="inner", salt_by=plan)
        .withColumn("tokens", make_text_udf(encode_batch, "ARRAY<INT>")("text"))
        .select("tokens", inline("slots"))
        .withColumn(
            "tokens",
            F.slice("tokens", (col("token_start") + 1).cast("int"), "n_tokens"),
        )
    )
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "tokens")))
    return tokenized_pieces.groupBy("sequence_id", "capacity").agg(
        flatten(sorted_pieces["tokens"]).alias("tokens"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack items in input order and return each item's bin and offset, and each bin's capacity.

    Each item goes to the open bin, of any capacity, with the tightest fit. If none fits, a new bin
    is opened with the lowest cost per token among the capacities that are large enough. Finally,
    each bin is resized to the cheapest capacity that holds its contents.
    """
    by_unit_cost = sorted(costs, key=lambda length: (costs[length] / length, -length))
    by_cost = sorted(costs, key=lambda length: (costs[length], length))
    open_bins: list[tuple[int, int]] = []
    bin_ids, offsets, loads = [], [], []
    for size in sizes:
        best_fit_index = bisect_left(open_bins, (size,))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            free_space = next(length for length in by_unit_cost if length >= size)
            bin_id = len(loads)
            loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    capacities = [
        next(length for length in by_cost if length >= load) for load in loads
    ]
    return bin_ids, offsets, capacities


def _doc_key() -> Column:
    return xxhash64(col("doc_id").cast("bigint"), sanitize_text()).alias("doc_key")

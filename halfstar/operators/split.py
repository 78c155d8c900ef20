"""Reproducible stratified hold-outs in which every held-out user and movie appears in training.

``randomSplit`` and ``sampleBy`` give approximate sizes that depend on partitioning. Here every row
gets a seeded hash of its key (``_ticket``), and the rows with the lowest hashes are sampled from
each stratum. The cutoff hash is found by counting, so no stratum is ever fully sorted.
"""

import bisect
import itertools
import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    map_from_arrays,
    sequence,
    when,
    xxhash64,
)

from halfstar.functions.columns import sql_array
from halfstar.operators.joins import lookup
from halfstar.session import get_shuffle_partitions
from halfstar.sources.workspace import materialize

DEFAULT_SEED = 1
# The fraction of ratings held out for final evaluation, and the fraction of the rest for tuning.
VALIDATION_FRACTION = 0.1
TEST_FRACTION = 0.25

QUARTILES = (0.0, 0.25, 0.5, 0.75, 1.0)
MAX_RATING_VALUES = 10_000
COPIES_PER_CHUNK = 100_000
# By Hoeffding's inequality, a rank deviates by BAND_MARGIN * sqrt(n) with probability below 1e-13.
BAND_MARGIN = 4


class Stratum(NamedTuple):
    """A stratum of ``n`` rows with ratings in the interval ``(lower_break, upper_break]``.

    The first stratum also includes its lower bound.
    """

    stratum: int
    lower_break: float
    upper_break: float
    n: int


class StratifiedDraw(NamedTuple):
    """The input rows with ``stratum`` and ``drawn`` added, and the non-empty strata."""

    rows: DataFrame
    strata: list[Stratum]


def number_copies(
    df: DataFrame, output_col: str = "copy", chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Number identical rows from 1, giving each row a unique key independent of input order.

    Duplicates are counted before the shuffle and exploded again after it. A row with more than
    ``chunk`` copies is exploded across multiple tasks.
    """
    counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    copies, start = col("_copies"), col("_start")
    chunks = counts.withColumn("_start", explode(sequence(lit(1), copies, lit(chunk))))
    num_partitions = get_shuffle_partitions(df.sparkSession)
    rebalanced = chunks.filter(copies <= chunk).union(
        chunks.filter(copies > chunk).repartition(num_partitions, *df.columns, start)
    )
    copy_numbers = sequence(start, least(start + (chunk - 1), copies))
    return rebalanced.select(*df.columns, explode(copy_numbers).alias(output_col))


def quartile_strata(counts: Mapping[float, int]) -> list[Stratum]:
    """Split a rating frequency table at its distinct, linearly interpolated quartiles."""
    if not counts:
        return []
    values = sorted(counts)
    cumulative_counts = list(itertools.accumulate(counts[value] for value in values))

    def quantile(probability: float) -> float:
        position = probability * (cumulative_counts[-1] - 1)
        lower = values[bisect.bisect_right(cumulative_counts, math.floor(position))]
        upper = values[bisect.bisect_right(cumulative_counts, math.ceil(position))]
        return lower + (position % 1) * (upper - lower)

    breaks = sorted({quantile(probability) for probability in QUARTILES})
    edges = list(itertools.pairwise(breaks)) or [(breaks[0], breaks[0])]
    sizes = [0] * len(edges)
    for value in values:
        sizes[bisect.bisect_left(breaks[1:-1], value)] += counts[value]
    return [Stratum(index, *edges[index], size) for index, size in enumerate(sizes)]


def stratified_draw(
    df: DataFrame,
    fraction: float,
    seed: int = DEFAULT_SEED,
    row_key: Sequence[str] | None = None,
) -> StratifiedDraw:
    """Randomly sample exactly ``ceil(fraction * n)`` of the ``n`` rows in each rating quartile.

    The sample depends only on the rows and the seed. ``row_key`` names columns that form a unique
    key; without it, duplicate rows are numbered to make them unique, which costs a shuffle.
    Sampling again from the remaining rows requires a different seed or key.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be above 0 and at most 1, not {fraction}")
    keyed = df if row_key else number_copies(df, "_copy")
    key_cols = row_key or keyed.columns
    # Hash functions skip nulls, so null flags are needed to distinguish (null, x) from (x, null).
    hash_inputs = [lit(seed), *key_cols, *map(isnull, key_cols)]
    # Hashes are incompressible, so they are recomputed rather than materialized.
    hashed = materialize(keyed).select(
        *df.columns,
        xxhash64(*hash_inputs).alias("_ticket"),
        F.hash(*hash_inputs).alias("_tie"),
    )

    strata = quartile_strata(_rating_counts(hashed))
    above_breaks = [
        (col("rating") > stratum.upper_break).cast("int") for stratum in strata[:-1]
    ]
    hashed = hashed.withColumn("stratum", sum(above_breaks, lit(0)))
    strata = [stratum for stratum in strata if stratum.n]
    is_sampled = _is_sampled(hashed, strata, fraction)
    return StratifiedDraw(
        hashed.select(*df.columns, "stratum", is_sampled.alias("drawn")), strata
    )


def flag_cold_starts(held_out: DataFrame, train: DataFrame) -> DataFrame:
    """Add ``user_known`` and ``movie_known``, flagging whether each id appears in training.

    The unknown ids are found first. They are usually few enough to be broadcast, so that the
    held-out rows, however wide, need no shuffle.
    """
    flagged = held_out
    for flag, key in (("user_known", "user_id"), ("movie_known", "movie_id")):
        ids = held_out.select(key, lit(False).alias(flag)).union(
            train.select(key, lit(True))
        )
        unknown = ids.groupBy(key).agg(F.max(flag).alias(flag)).filter(~col(flag))
        flagged = lookup(flagged, materialize(unknown), key, salt_by=held_out).fillna(
            True, flag
        )
    return flagged


def is_covered() -> Column:
    """Check that both the user and movie of a row from ``flag_cold_starts`` appear in training."""
    return col("user_known") & col("movie_known")


def holdout(
    df: DataFrame,
    fraction: float,
    split_names: tuple[str, str] = ("train", "test"),
    seed: int = DEFAULT_SEED,
    row_key: Sequence[str] | None = None,
) -> DataFrame:
    """Split rows in two by stratified sampling, adding ``stratum``, ``drawn`` and ``side``.

    A sampled row is held out only if its user and movie both appear in the unsampled rows;
    otherwise it is reassigned to training. Reassigned rows do not count towards that check, so the
    hold-out can be smaller than its target size.
    """
    train_name, holdout_name = split_names
    flagged = stratified_draw(df, fraction, seed, row_key).rows
    unsampled = flagged.filter(~col("drawn"))
    split_name = when(is_covered(), holdout_name).otherwise(train_name)
    sampled = flag_cold_starts(flagged.filter("drawn"), unsampled)
    assigned = materialize(sampled.select(*flagged.columns, split_name.alias("side")))
    return unsampled.withColumn("side", lit(train_name)).unionByName(assigned)


def _rating_counts(df: DataFrame) -> dict[float, int]:
    counts = dict(df.groupBy("rating").count().limit(MAX_RATING_VALUES + 1).collect())
    if len(counts) > MAX_RATING_VALUES:
        raise ValueError(
            f"Ratings must come from a scale of at most {MAX_RATING_VALUES} values"
        )
    if any(value is None or math.isnan(value) for value in counts):
        raise ValueError(
            "Rows without a rating belong to no stratum; leave them out first"
        )
    return counts


def _is_sampled(
    hashed: DataFrame, strata: Sequence[Stratum], fraction: float
) -> Column:
    """Build a predicate for whether a row's hash is among the lowest ``fraction`` of its stratum.

    Hashes are uniform, so the cutoff lies in a narrow band around its expected value
    (Meng, 2013). Hashes below the band are only counted, and those above it ignored; of ``n``
    rows, about ``8 * sqrt(n)`` are ranked. One row per stratum is collected to the driver.
    """
    predicate = lit(False)
    if not strata:
        return predicate
    sample_sizes = [
        math.ceil(stratum.n * Fraction(str(fraction))) for stratum in strata
    ]
    bands = [
        _cutoff_hash_bounds(stratum.n, size)
        for stratum, size in zip(strata, sample_sizes)
    ]
    ids = lit([stratum.stratum for stratum in strata])
    sample_size, band_start, band_end = (
        map_from_arrays(ids, sql_array(f"{value}L" for value in values))[col("stratum")]
        for values in (sample_sizes, *zip(*bands))
    )
    row_hash = col("_ticket")
    tiebreaker = col("_tie")
    # Hashes below the band become null, so that they form one group, which sorts first.
    in_band = {
        name: when(row_hash >= band_start, col(name)) for name in ("_ticket", "_tie")
    }
    hash_window = Window.partitionBy("stratum").orderBy(
        row_hash.asc_nulls_first(), tiebreaker
    )
    cutoffs = (
        hashed.filter(row_hash <= band_end)
        .withColumns(in_band)
        .groupBy("stratum", row_hash, tiebreaker)
        .count()
        .withColumn("place", F.sum("count").over(hash_window))
        .filter((col("place") == sample_size) & row_hash.isNotNull())
        .select("stratum", row_hash, tiebreaker)
        .collect()
    )
    if len(cutoffs) != len(strata):
        raise ValueError("A quota cannot be met exactly; the row key must be unique")
    for index, cutoff, tie_cutoff in sorted(cutoffs):
        within_cutoff = (row_hash < cutoff) | (
            (row_hash == cutoff) & (tiebreaker <= tie_cutoff)
        )
        predicate |= (col("stratum") == index) & within_cutoff
    return predicate


def _cutoff_hash_bounds(n: int, sample_size: int) -> tuple[int, int]:
    """Return probabilistic bounds on the ``sample_size``-th lowest of ``n`` uniform 64-bit hashes."""
    margin = math.ceil(BAND_MARGIN * math.sqrt(n)) + 1
    rank_bounds = (max(sample_size - margin, 0), min(sample_size + margin, n))
    return tuple((2**64 - 1) * rank // n - 2**63 for rank in rank_bounds)

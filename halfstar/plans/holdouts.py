"""Jobs that sample, repair and audit holdout sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from halfstar.functions.ratings import RATING_COLUMNS
from halfstar.operators import split
from halfstar.operators.cleaning import explode_genres, with_genres
from halfstar.operators.joins import having, lacking, union_all
from halfstar.operators.quality import holdout_coverage
from halfstar.operators.split import DEFAULT_SEED, TEST_FRACTION, VALIDATION_FRACTION
from halfstar.sources.tables import SiteTables, create_literal_df, write_tables
from halfstar.sources.workspace import materialize, new_temp_path

STRATA_SCHEMA = "stratum INT, lower_break DOUBLE, upper_break DOUBLE, n BIGINT"


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fraction: float = VALIDATION_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample an exact fraction per rating quartile, write both splits and return stratum counts."""
    split_result = split.stratified_draw(
        SiteTables(spark, data_dir).ratings, fraction, seed
    )
    is_sampled = col("drawn")
    written_tables = write_tables(
        {
            "drawn": split_result.rows.filter(is_sampled),
            "kept": split_result.rows.filter(~is_sampled),
        },
        out_dir or new_temp_path(spark, "stratified_split"),
    )
    stratum_counts = (
        union_all(written_tables.values())
        .groupBy("stratum")
        .agg(
            count_if(is_sampled).alias("n_drawn"), count_if(~is_sampled).alias("n_kept")
        )
    )
    return create_literal_df(spark, split_result.strata, STRATA_SCHEMA).join(
        stratum_counts, "stratum"
    )


def stratified_sample(
    spark: SparkSession,
    data_dir: str,
    fraction: float = VALIDATION_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return only the sampled rows of a stratified split, for experimentation."""
    split_result = split.stratified_draw(
        SiteTables(spark, data_dir).ratings, fraction, seed
    )
    return split_result.rows.filter("drawn").drop("drawn")


def holdout_validation(
    spark: SparkSession,
    data_dir: str,
    fraction: float = VALIDATION_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split ratings into ``dev`` and a ``validation`` set with no cold-start users or movies."""
    return split.holdout(
        SiteTables(spark, data_dir).ratings, fraction, ("dev", "validation"), seed
    )


def holdout_test(
    spark: SparkSession,
    data_dir: str,
    fraction: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split genre-exploded rows into ``train`` and ``test``, with no cold-start users or movies.

    Rows from the same rating can end up in both splits, which biases the test error downward.
    ``cross_validated_lambda`` tunes without this data leakage.
    """
    tables = SiteTables(spark, data_dir)
    ratings = split.number_copies(tables.ratings, "copy")
    exploded_ratings = explode_genres(
        with_genres(ratings, tables.movies, salt_by=tables.ratings), number="piece"
    )
    row_key = (*RATING_COLUMNS, "copy", "piece")
    return split.holdout(exploded_ratings, fraction, seed=seed, row_key=row_key).drop(
        "copy", "piece"
    )


def cold_start_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Move probe ratings with an unseen user or movie to the training set and write both splits."""
    tables = SiteTables(spark, data_dir)
    probe = materialize(split.flag_cold_starts(tables.probe, tables.ratings))
    is_covered = split.is_covered()
    splits = {
        "train": tables.ratings.unionByName(
            probe.filter(~is_covered).select(*RATING_COLUMNS)
        ),
        "test": probe.filter(is_covered).select(*RATING_COLUMNS),
    }
    write_tables(splits, out_dir or new_temp_path(spark, "cold_start_repair"))
    return probe.withColumn("side", when(is_covered, "test").otherwise("train"))


def covered_probe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probe ratings whose user and movie each appear in the training set."""
    tables = SiteTables(spark, data_dir)
    covered_ratings = tables.probe
    for join_key in ("movie_id", "user_id"):
        covered_ratings = having(
            covered_ratings,
            tables.ratings.select(join_key).distinct(),
            join_key,
            salt_by=tables.probe,
        )
    return covered_ratings


def cold_probe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probe ratings whose user or movie is missing from the training set."""
    covered_ratings = covered_probe_ratings(spark, data_dir).distinct()
    probe = SiteTables(spark, data_dir).probe
    return lacking(probe, covered_ratings, *RATING_COLUMNS, salt_by=probe)


def repaired_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the training ratings and the cold-start probe ratings."""
    return SiteTables(spark, data_dir).ratings.unionByName(
        cold_probe_ratings(spark, data_dir)
    )


def holdout_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each holdout's cold-start share and its user-movie pair overlap with training."""
    tables = SiteTables(spark, data_dir)
    return holdout_coverage(
        tables.ratings, {"probe": tables.probe, "final": tables.final}
    )

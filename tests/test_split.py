import math
from collections import Counter
from fractions import Fraction
from os.path import getsize
from urllib.parse import urlparse

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from halfstar.functions.ratings import RATING_COLUMNS, RATING_SCALE
from halfstar.operators import split
from halfstar.plans import holdouts
from halfstar.sources.tables import SiteTables
from tests.brute_force import read_genre_records
from tests.helpers import assert_same_rows, make_ratings_df, read_valid_rows, write_site


def assert_is_holdout(rows, fraction, train_label, holdout_label):
    """Assert that collected rows have the expected strata, sample sizes and cold-start handling."""
    edges = np.unique(np.quantile([row["rating"] for row in rows], split.QUARTILES))
    assert all(row["stratum"] == sum(edges[1:-1] < row["rating"]) for row in rows)
    stratum_sizes = Counter(row["stratum"] for row in rows)
    sample_sizes = Counter(row["stratum"] for row in rows if row["drawn"])
    assert sample_sizes == {
        stratum: math.ceil(n * fraction) for stratum, n in stratum_sizes.items()
    }

    train_users = {row["user_id"] for row in rows if not row["drawn"]}
    train_movies = {row["movie_id"] for row in rows if not row["drawn"]}
    for row in rows:
        is_holdout = (
            row["drawn"]
            and row["user_id"] in train_users
            and row["movie_id"] in train_movies
        )
        assert row["side"] == (holdout_label if is_holdout else train_label)


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from(RATING_SCALE), min_size=1, max_size=40))
def test_strata_follow_interpolated_quartiles(values):
    strata = split.quartile_strata(Counter(values))
    edges = np.unique(np.quantile(values, split.QUARTILES))
    assert (
        sorted({edge for stratum in strata for edge in stratum[1:3]}) == edges.tolist()
    )
    stratum_sizes = Counter(int(sum(edges[1:-1] < value)) for value in values)
    assert {
        stratum.stratum: stratum.n for stratum in strata if stratum.n
    } == stratum_sizes


@pytest.mark.parametrize(
    ("values", "strata", "n_drawn"),
    [
        (
            RATING_SCALE,
            [
                (0, 0.5, 1.625, 3),
                (1, 1.625, 2.75, 2),
                (2, 2.75, 3.875, 2),
                (3, 3.875, 5.0, 3),
            ],
            4,
        ),
        ([3.0] * 30, [(0, 3.0, 3.0, 30)], 3),
        ([1.0, 5.0], [(0, 1.0, 2.0, 1), (3, 4.0, 5.0, 1)], 2),
        ([], [], 0),
    ],
    ids=["each_value_once", "equal_rows", "empty_strata", "no_rows"],
)
def test_ten_percent_stratified_sample_of_small_tables(spark, values, strata, n_drawn):
    result = split.stratified_draw(
        make_ratings_df(spark, [(1, 1, value, 0) for value in values]), 0.1
    )
    assert result.strata == strata
    assert result.rows.filter("drawn").count() == n_drawn
    assert result.rows.count() == len(values)


def test_sample_depends_on_seed_but_not_input_order(spark, small_dir):
    ratings_df = SiteTables(spark, small_dir).ratings

    def collect_sample(df, seed):
        return Counter(
            split.stratified_draw(df, 0.1, seed).rows.filter("drawn").collect()
        )

    baseline = collect_sample(ratings_df, 1)
    assert (
        collect_sample(ratings_df.repartition(5).sortWithinPartitions(desc("ts")), 1)
        == baseline
    )
    assert (collect_sample(ratings_df, 2) & baseline).total() < 0.2 * baseline.total()


def test_duplicate_rows_are_sampled_independently(spark):
    rows = [(1, 1, 3.0, 0)] * 4000 + [(user, 2, 3.0, user) for user in range(2, 8002)]
    sample_df = split.stratified_draw(make_ratings_df(spark, rows), 0.25).rows.filter(
        "drawn"
    )
    counts = dict(sample_df.groupBy("movie_id").count().collect())
    assert counts[1] + counts[2] == 3000
    assert counts[1] == pytest.approx(1000, abs=100)


def test_duplicate_numbering_is_distributed_across_tasks(spark):
    hot_row = (1, 1, 3.0, 0)
    unique_row = (None, 2, 4.0, None)
    numbered_df = split.number_copies(
        make_ratings_df(spark, [hot_row] * 205 + [unique_row]), chunk=10
    )
    assert_same_rows(
        numbered_df, [(*hot_row, n) for n in range(1, 206)] + [(*unique_row, 1)]
    )
    partition_sizes_df = numbered_df.groupBy(spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 205


@pytest.mark.parametrize("fraction", [0, -0.1, 1.5])
def test_sampling_rejects_invalid_fractions(spark, fraction):
    with pytest.raises(ValueError, match="fraction"):
        split.stratified_draw(make_ratings_df(spark, [(1, 1, 3.0, 0)]), fraction)


def test_sampling_rejects_null_ratings_and_duplicate_row_keys(spark):
    with pytest.raises(ValueError, match="without a rating"):
        split.stratified_draw(make_ratings_df(spark, [(1, 1, None, 0)]), 0.5)
    with pytest.raises(ValueError, match="unique"):
        split.stratified_draw(
            make_ratings_df(spark, [(1, 1, 3.0, 0)] * 4), 0.5, row_key=["user_id"]
        )


def test_stratified_split_writes_every_rating_exactly_once(spark, odd_dir, tmp_path):
    strata_df = holdouts.stratified_split(
        spark, odd_dir, str(tmp_path), fraction=0.3, seed=7
    )
    holdout_df, train_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("drawn", "kept")
    )
    assert_same_rows(
        holdout_df.union(train_df).select(*RATING_COLUMNS), read_valid_rows(odd_dir)
    )
    assert all(
        row["n_drawn"] == math.ceil(row["n"] * Fraction(3, 10))
        for row in strata_df.collect()
    )
    sample_df = holdouts.stratified_sample(spark, odd_dir, fraction=0.3, seed=7)
    assert_same_rows(sample_df, holdout_df.drop("drawn"))


def test_validation_holdout(spark, medium_dir):
    rows = holdouts.holdout_validation(spark, medium_dir).collect()
    assert_same_rows([row[:4] for row in rows], read_valid_rows(medium_dir))
    assert_is_holdout(rows, Fraction(1, 10), "dev", "validation")
    assert any(row["drawn"] and row["side"] == "dev" for row in rows)


def test_genre_row_holdout(spark, odd_dir):
    rows = holdouts.holdout_test(spark, odd_dir).collect()
    assert_same_rows(
        [row[:5] for row in rows], [row.values() for row in read_genre_records(odd_dir)]
    )
    assert_is_holdout(rows, Fraction(1, 4), "train", "test")


def test_cold_start_check_ignores_rows_reassigned_to_train(spark):
    ratings_df = make_ratings_df(
        spark, [(1, 1, 3.0, 0), (1, 1, 3.0, 1), (1, 1, 3.0, 2)]
    )
    assert {row["side"] for row in split.holdout(ratings_df, 1).collect()} == {"train"}


def test_repair_moves_cold_start_rows_to_train_in_one_pass(spark, tmp_path):
    train = [(1, 10, 3.0, 0), (2, 20, 3.0, 0)]
    warm_start = [(1, 20, 4.0, 1), (2, 10, 4.0, 1), (2, 10, 4.0, 1)]
    cold_start = [(1, 30, 2.0, 1), (3, 10, 2.0, 1), (3, 20, 2.0, 1), (3, 20, 2.0, 1)]
    data_dir = write_site(
        tmp_path / "site", ratings=train, probe_ratings=warm_start + cold_start
    )
    holdouts.cold_start_repair(spark, data_dir, f"{tmp_path}/out")
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out/train"), train + cold_start)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out/test"), warm_start)


def test_sampling_does_not_materialize_random_sort_keys(spark):
    df = spark.range(50_000, numPartitions=1).selectExpr(
        "id", "double(id % 5) AS rating"
    )
    flagged_df = split.stratified_draw(df, 0.1, row_key=["id"]).rows
    assert flagged_df.filter("drawn").count() == 5000
    assert (
        0
        < sum(getsize(urlparse(uri).path) for uri in flagged_df.inputFiles())
        < 8 * 50_000
    )

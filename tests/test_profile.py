import pyarrow.parquet as pq
import pytest

from halfstar.operators import profile
from halfstar.operators.cleaning import with_movies
from halfstar.operators.quality import find_rule_violations
from halfstar.plans import exploration, exploration_sql
from halfstar.sources.tables import SiteTables, create_literal_df
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    make_movies_df,
    make_ratings_df,
    collect_rows,
    run_sql,
)
from tests.odd_site import NAN, YEAR_2000

REPORT_DEFINITIONS = {
    "shape": exploration_sql.TABLE_SHAPE,
    "missing_values": exploration_sql.MISSING_VALUE_PROFILE,
    "distinct_counts": exploration_sql.DISTINCT_COUNTS,
    "year_ranges": exploration_sql.YEAR_RANGES,
    "top_movies": exploration_sql.TOP_MOVIES,
    "top_users": exploration_sql.TOP_USERS,
    "movie_histogram": exploration_sql.MOVIE_ACTIVITY_HISTOGRAM,
    "user_histogram": exploration_sql.USER_ACTIVITY_HISTOGRAM,
    "rating_frequency": exploration_sql.RATING_FREQUENCY,
    "rating_year_frequency": exploration_sql.RATINGS_PER_YEAR,
    "release_year_frequency": exploration_sql.RATINGS_PER_RELEASE_YEAR,
    "genre_frequency": exploration_sql.RATINGS_PER_GENRE,
}


@pytest.mark.parametrize(
    ("counts", "n_bins", "occupied"),
    [
        ([1, 1, 2, 10, 100, 1000], 30, {0: 2, 3: 1, 10: 1, 19: 1, 29: 1}),
        ([1, 10, 100], 30, {0: 1, 14: 1, 29: 1}),
        ([7, 7], 1, {0: 2}),
        ([], 0, {}),
    ],
    ids=["spread", "value_on_an_edge", "all_equal", "empty"],
)
def test_log_histogram(spark, counts, n_bins, occupied):
    counts_df = create_literal_df(spark, enumerate(counts), "id BIGINT, n BIGINT")
    bins = profile.log_histogram(counts_df, "id").collect()
    assert sorted(row["bin"] for row in bins) == list(range(n_bins))
    assert {row["bin"]: row["n"] for row in bins if row["n"]} == occupied


def test_report_writes_every_table(spark, odd_dir, tmp_path):
    exploration.exploration_report(spark, odd_dir, str(tmp_path))
    for name, sql in REPORT_DEFINITIONS.items():
        assert_matches_sql(spark.read.parquet(f"{tmp_path}/{name}"), odd_dir, sql)
    for name in ("rating_year_frequency", "genre_frequency"):
        counts = pq.read_table(tmp_path / name)["n"].to_pylist()
        assert counts == sorted(counts, reverse=True)


def test_exploration_tables_match_sql_for_prejoined_input(spark, odd_dir):
    site = SiteTables(spark, odd_dir)
    for name, df in profile.exploration_tables(
        with_movies(site.log, site.movies)
    ).items():
        assert_matches_sql(df, odd_dir, REPORT_DEFINITIONS[name])


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (exploration.movies_by_popularity, exploration_sql.MOVIES_BY_POPULARITY),
        (exploration.rating_frequency, exploration_sql.RATING_FREQUENCY),
        (exploration.ratings_per_year, exploration_sql.RATINGS_PER_YEAR),
        (
            exploration.ratings_per_release_year,
            exploration_sql.RATINGS_PER_RELEASE_YEAR,
        ),
        (exploration.ratings_per_genre, exploration_sql.RATINGS_PER_GENRE),
    ],
    ids=["movies", "ratings", "years", "release_years", "genres"],
)
def test_sorted_tables_match_sql_row_order(spark, odd_dir, job, sql):
    assert collect_rows(job(spark, odd_dir)) == run_sql(odd_dir, sql)[1]


def test_violations_are_labelled_by_rule_and_exclude_latest_rating(spark):
    earlier = (1, 1, 2.0, YEAR_2000)
    latest = (1, 1, 4.0, YEAR_2000 + 1)
    incomplete = (2, 1, NAN, YEAR_2000)
    invalid = (3, 9, 7.0, 0)
    valid = (4, 1, 3.0, YEAR_2000)
    df = make_ratings_df(
        spark, [earlier, latest, latest, latest, incomplete, invalid, valid]
    )
    expected = [
        (*earlier, "repeated_pair", 1),
        (*latest, "repeated_pair", 2),
        (*latest, "repeated_row", 2),
        (*incomplete, "missing_field", 1),
        (*invalid, "off_scale", 1),
        (*invalid, "outside_years", 1),
        (*invalid, "uncatalogued_movie", 1),
    ]
    assert_same_rows(
        find_rule_violations(df, make_movies_df(spark, [(1, "A", "Farce")])), expected
    )

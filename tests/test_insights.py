from collections import Counter, defaultdict
from datetime import date

import pytest

from halfstar.operators.history import running_means
from halfstar.operators.sketches import estimate_frequent_movies
from halfstar.plans import insights, insights_sql
from halfstar.plans.common_sql import TRAIN
from halfstar.sources.tables import SiteTables
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    make_ratings_df,
    run_sql,
    read_valid_rows,
    write_site,
)
from tests.odd_site import YEAR_2000


@pytest.mark.parametrize("max_window_rows", [1, 50])
def test_running_means_match_sql_for_hot_keys(spark, odd_dir, max_window_rows):
    result_df = running_means(SiteTables(spark, odd_dir).ratings, max_window_rows)
    assert_matches_sql(result_df, odd_dir, insights_sql.POINT_IN_TIME_RATING_MEANS)


def test_running_means_handle_min_and_max_timestamps(spark):
    min_ts, max_ts = -(2**63), 2**63 - 1
    df = make_ratings_df(
        spark, [(1, 1, 2.0, min_ts), (2, 1, 4.0, min_ts), (1, 1, 5.0, max_ts)]
    )
    expected = [
        (1, 1, min_ts, 0, None, 0, None),
        (2, 1, min_ts, 0, None, 0, None),
        (1, 1, max_ts, 2, 3.0, 1, 2.0),
    ]
    assert_same_rows(running_means(df), expected)


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_approx_distinct_audience_is_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"""
        WITH {TRAIN}
        SELECT ['genre_year', 'genre', 'year', 'all'][grouping(genre, rating_year) + 1],
               genre, rating_year, count(*), count(DISTINCT user_id), count(DISTINCT movie_id)
        FROM train_rows GROUP BY CUBE (genre, rating_year)"""
    exact = {row[:3]: row[3:] for row in run_sql(data_dir, sql)[1]}
    rows = insights.approx_distinct_audience(spark, data_dir).collect()
    assert_same_rows(
        [row[:4] for row in rows], [(*key, n) for key, (n, *_) in exact.items()]
    )
    for row in rows:
        assert row[4:] == pytest.approx(exact[row[:3]][1:], rel=0.05, abs=2)


def test_activity_quantiles_are_within_rank_error_bound(spark, medium_dir):
    ratings = read_valid_rows(medium_dir)
    activity = {
        kind: Counter(row[i] for row in ratings)
        for i, kind in enumerate(("user", "movie"))
    }
    rows = insights.approx_activity_quantiles(spark, medium_dir).collect()
    assert len({(row["kind"], row["pct"]) for row in rows}) == len(rows) == 14
    for kind, pct, n_ids, estimate in rows:
        counts = list(activity[kind].values())
        assert n_ids == len(counts) and estimate in counts
        assert sum(n < estimate for n in counts) <= (pct / 100 + 0.001) * n_ids + 1
        assert sum(n <= estimate for n in counts) >= (pct / 100 - 0.001) * n_ids - 1


def test_frequent_movies_are_within_count_error_bound(spark, medium_dir):
    exact = defaultdict(Counter)
    sql = f"WITH {TRAIN} SELECT rating_year, movie_id FROM train"
    for year, movie in run_sql(medium_dir, sql)[1]:
        exact[year][movie] += 1
    rows = insights.approx_frequent_movies(spark, medium_dir).collect()
    for year, counts in exact.items():
        top_k = sorted(row for row in rows if row["rating_year"] == year)
        tolerance = 0.0005 * counts.total()
        assert [row["rank"] for row in top_k] == list(range(1, 11))
        assert top_k == sorted(
            top_k, key=lambda row: (-row["approx_n"], row["movie_id"])
        )
        assert all(row["n_year"] == counts.total() for row in top_k)
        assert all(
            abs(row["approx_n"] - counts[row["movie_id"]]) <= tolerance for row in top_k
        )
        min_top_k_count = min(counts.pop(row["movie_id"]) for row in top_k)
        assert max(counts.values()) <= min_top_k_count + 2 * tolerance


def test_frequent_movies_fall_back_to_exact_counts_without_heavy_hitters(spark):
    ratings_df = make_ratings_df(
        spark, [(1, movie, 3.0, YEAR_2000) for movie in range(2000)]
    )
    top_k_df = estimate_frequent_movies(ratings_df, k=3, tracked=16)
    assert_same_rows(
        top_k_df, [(2000, movie + 1, movie, 1, 2000) for movie in range(3)]
    )


def test_drift_ranges_from_zero_to_one_and_is_null_without_training_data(
    spark, tmp_path
):
    event = (1, 7, 2, 4.0, 0, YEAR_2000 - 1)
    tables = {
        "movies": [(1, "A (1990)", "Farce"), (2, "B", "Farce|")],
        "rating_feed": [event] * 2,
    }
    trained_dir = write_site(
        tmp_path / "trained", ratings=[(7, 1, 4.0, 0)] * 3, **tables
    )
    month = date(1999, 12, 1)
    assert_same_rows(
        insights.feed_drift_report(spark, trained_dir),
        [
            (month, "rating", "4.00", 3, 2, 0.0),
            (month, "genre", "Farce", 3, 1, 0.5),
            (month, "genre", "", 0, 1, 0.5),
            (month, "release_year", "1990", 3, 0, 1.0),
            (month, "release_year", None, 0, 2, 1.0),
        ],
    )
    untrained_df = insights.feed_drift_report(
        spark, write_site(tmp_path / "untrained", **tables)
    )
    assert [row["drift"] for row in untrained_df.collect()] == [None] * 4

import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from halfstar.models.registry import ModelRegistry
from halfstar.plans import maintenance, maintenance_sql, modelling_sql
from halfstar.sources.tables import FEED_SCHEMA, SiteTables, create_literal_df
from halfstar.sources.workspace import materialize
from halfstar.sources.year_log import YearPartitionedLog
from tests import odd_site
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    make_ratings_df,
    run_sql,
    write_site,
)
from tests.odd_site import YEAR_2000


@pytest.fixture
def earlier_dir(tmp_path):
    """Write an earlier ``odd_site`` snapshot with the first third of the feed and movie file."""
    tables = odd_site.tables()
    for name in ("rating_feed", "movie_lines"):
        tables[name] = tables[name][: len(tables[name]) // 3]
    return write_site(tmp_path / "earlier", **tables)


def make_feed_df(spark, *events):
    return create_literal_df(spark, [(*row, 0) for row in events], FEED_SCHEMA)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (maintenance.upsert_latest_ratings, maintenance_sql.UPSERT_LATEST_RATINGS),
        (maintenance.upsert_movie_catalog, maintenance_sql.UPSERT_MOVIE_CATALOG),
        (maintenance.append_feed_by_year, maintenance_sql.APPEND_FEED_BY_YEAR),
    ],
    ids=["ratings", "catalog", "log"],
)
def test_overlapping_incremental_runs_match_single_run(
    spark, earlier_dir, odd_dir, tmp_path, job, sql
):
    for data_dir in (earlier_dir, odd_dir, odd_dir):
        result_df = job(spark, data_dir, f"{tmp_path}/store")
    assert_matches_sql(result_df, odd_dir, sql)


def test_append_writes_only_to_partitions_with_new_events(spark, tmp_path):
    def get_file_mtimes(year):
        return {
            path: path.stat().st_mtime_ns for path in Path(log.path).glob(f"*={year}/*")
        }

    log = YearPartitionedLog(spark, f"{tmp_path}/log")
    log.create(
        make_ratings_df(spark, [(1, 1, 3.0, YEAR_2000 - 1), (1, 1, 3.0, YEAR_2000)])
    )
    mtimes_1999 = get_file_mtimes(1999)
    mtimes_2000 = get_file_mtimes(2000)
    log.append(make_feed_df(spark, (7, 1, 1, 3.0, YEAR_2000)))
    assert mtimes_1999 and get_file_mtimes(1999) == mtimes_1999
    assert get_file_mtimes(2000).items() > mtimes_2000.items()


def test_append_is_idempotent_for_event_with_null_year(spark, tmp_path):
    log = YearPartitionedLog(spark, str(tmp_path))
    log.create(make_ratings_df(spark, [(1, 1, 3.0, YEAR_2000)]))
    nanosecond_feed_df = make_feed_df(spark, (7, 2, 2, 4.0, YEAR_2000 * 10**9))
    log.append(nanosecond_feed_df)
    log.append(nanosecond_feed_df)
    assert_same_rows(
        log.read().select("event_id", "rating_year"), [(None, 2000), (7, None)]
    )


def test_failed_log_creation_can_be_retried(spark, tmp_path):
    ratings_df = materialize(make_ratings_df(spark, [(1, 1, 3.0, YEAR_2000)]))
    log = YearPartitionedLog(spark, str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        log.create(
            ratings_df.withColumn("rating", raise_error("stopped").cast("double"))
        )
    assert log.path is None
    log.create(ratings_df)
    assert log.read().count() == 1


def test_staged_files_from_killed_append_are_not_committed(spark, tmp_path):
    initial_df = make_ratings_df(spark, [(1, 1, 3.0, 0)])
    feed_df = make_feed_df(spark, (7, 2, 2, 4.0, YEAR_2000))
    finished_log, killed_log = (
        YearPartitionedLog(spark, f"{tmp_path}/{name}")
        for name in ("finished", "killed")
    )
    finished_log.create(initial_df)
    finished_log.append(feed_df)
    killed_log.create(initial_df)
    # Simulate the files left by a job killed after task commit but before job commit.
    staging_dir = (
        f"{killed_log.path}/_temporary/0/task_1_0001_m_000000/rating_year=2000"
    )
    shutil.copytree(f"{finished_log.path}/rating_year=2000", staging_dir)

    killed_log.append(feed_df)
    assert_same_rows(killed_log.read(), finished_log.read())


def test_model_refresh_retains_old_versions_and_applies_each_event_once(
    spark, earlier_dir, odd_dir, tmp_path
):
    for data_dir in (earlier_dir, odd_dir, odd_dir):
        effects_df = maintenance.refresh_model_with_feed(
            spark, data_dir, f"{tmp_path}/store"
        )
    expected_sql = f"SELECT * EXCLUDE (old_effect) FROM ({maintenance_sql.REFRESH_MODEL_WITH_FEED})"
    assert_matches_sql(effects_df.drop("old_effect"), odd_dir, expected_sql)

    registry = ModelRegistry(spark, f"{tmp_path}/store/models")
    assert registry.version == 3
    initial_effects = run_sql(odd_dir, modelling_sql.REGULARIZED_EFFECTS_MODEL)[1]
    assert_same_rows(registry.load(1).effects(), initial_effects)


def test_empty_registry_cannot_be_refreshed(spark, odd_dir, tmp_path):
    site = SiteTables(spark, odd_dir)
    with pytest.raises(LookupError):
        ModelRegistry(spark, str(tmp_path)).refresh(
            site.ratings, site.movies, site.feed
        )

"""Each job ingests several micro-batches, restarts after each, and recovers from one mid-batch failure."""

import math
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from halfstar.models.effects import MOVIE, fit_effects
from halfstar.plans import streams
from halfstar.sources.tables import FEED_SCHEMA, SiteTables
from halfstar.streaming.activity import TrendingMovies
from halfstar.streaming.feed import FeedJob, read_feed
from halfstar.streaming.ingest import RatingIngest
from halfstar.streaming.learning import PrequentialLearner
from tests.helpers import assert_same_rows, make_ratings_df, write_parquet, write_site
from tests.odd_site import NAN, RATING_LINES, YEAR_2000

SECONDS_PER_DAY = 86_400
MONDAY = YEAR_2000 + 2 * SECONDS_PER_DAY

MOVIES = [(1, "A (1990)", "Farce|Chase"), (2, "B (1991)", "Farce")]
# The global mean is 3 and every effect is 0, so the initial model always predicts 3.
TRAIN = [(1, 1, 3.0, 0), (2, 1, 3.0, 0)]

FIRST_EVENT = (1, 1, 1, 5.0, MONDAY, MONDAY)
MICRO_BATCHES = [
    [
        FIRST_EVENT,
        FIRST_EVENT,
        (2, 7, 2, 2.0, MONDAY + 5, MONDAY + 5),
        (3, 7, 2, NAN, MONDAY, MONDAY),
    ],
    [
        FIRST_EVENT,
        (4, 7, 9, 1.0, MONDAY + SECONDS_PER_DAY, MONDAY + SECONDS_PER_DAY),
        (5, None, 2, 4.0, MONDAY, MONDAY),
    ],
    [(6, 2, 2, 4.0, MONDAY + 1, MONDAY + 900 * SECONDS_PER_DAY)],
]


@pytest.fixture
def site_dir(tmp_path):
    return write_site(tmp_path / "site", movies=MOVIES, ratings=TRAIN)


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Run a job per micro-batch. The second run fails between write and checkpoint, then is retried."""
    original_on_batch = FeedJob._on_batch

    def fail_after_write(job, batch_df, batch_id):
        original_on_batch(job, batch_df, batch_id)
        raise RuntimeError("stopped for the test")

    def run_job(job, *args, batches=MICRO_BATCHES):
        io_dirs = (f"{tmp_path}/inbox", f"{tmp_path}/out")
        for batch_index, events in enumerate(batches):
            write_parquet(
                f"{tmp_path}/inbox/{batch_index}.parquet", events, FEED_SCHEMA
            )
            if batch_index == 1:
                with monkeypatch.context() as patch:
                    patch.setattr(FeedJob, "_on_batch", fail_after_write)
                    with pytest.raises(
                        StreamingQueryException, match="stopped for the test"
                    ):
                        job(spark, *args, *io_dirs)
            result_df = job(spark, *args, *io_dirs)
        return result_df

    return run_job


def test_movie_effects_use_running_global_mean(deliver, site_dir):
    mean = (5 + 5 + 2 + 4 + 1) / 5
    expected = [
        (1, 2, 5.0, (10 - 2 * mean) / 6.5),
        (2, 2, 3.0, (6 - 2 * mean) / 6.5),
        (9, 1, 1.0, (1 - mean) / 5.5),
    ]
    assert_same_rows(deliver(streams.stream_movie_effects, site_dir), expected)


def test_late_arriving_rating_updates_its_event_date(deliver, site_dir):
    expected = [
        (date(2000, 1, 3), "Farce", 3, 11 / 3, 1),
        (date(2000, 1, 3), "Chase", 1, 5.0, 0),
        (date(2000, 1, 4), None, 1, 1.0, 0),
    ]
    assert_same_rows(deliver(streams.stream_daily_genre_activity, site_dir), expected)


def test_error_monitor_keeps_model_frozen(deliver, site_dir):
    expected = [
        (date(2000, 1, 3), 3, 1, math.sqrt((4 + 4 + 1) / 3)),
        (date(2000, 1, 4), 1, 1, 2.0),
        (date(2002, 6, 21), 1, 1, 1.0),
    ]
    assert_same_rows(deliver(streams.stream_error_monitor, site_dir), expected)


def test_cold_start_status_persists_across_batches(deliver, site_dir):
    expected = [
        ("user", 7, 2, 1.5, MONDAY + 5, MONDAY + SECONDS_PER_DAY),
        ("movie", 2, 2, 3.0, MONDAY + 1, MONDAY + 5),
        ("movie", 9, 1, 1.0, MONDAY + SECONDS_PER_DAY, MONDAY + SECONDS_PER_DAY),
    ]
    assert_same_rows(deliver(streams.stream_cold_start_arrivals, site_dir), expected)


def test_late_ratings_extend_and_merge_sessions(deliver):
    user_ts_batches = [
        [
            (1, 10_000),
            (1, 13_600),
            (1, 15_401),
            (2, 10_000),
            (2, 10_000),
            (3, 0),
            (3, 90_000),
        ],
        [(1, 11_800), (2, 8_200), (4, -(2**63)), (4, 2**63 - 1)],
        [(1, 12_000), (3, -5_000), (3, 95_000)],
    ]
    event_ids = iter(range(100))
    batches = [
        [(next(event_ids), user, 1, 3.0, ts, 0) for user, ts in batch]
        for batch in user_ts_batches
    ]
    batches[2].append(batches[0][0])
    sessions = [(1, 10_000, 13_600, 4), (2, 8_200, 10_000, 3)]
    singletons = [
        (1, 15_401),
        (3, -5_000),
        (3, 0),
        (3, 90_000),
        (3, 95_000),
        *user_ts_batches[1][2:],
    ]
    expected = [(*row, 3.0) for row in sessions] + [
        (user, ts, ts, 1, 3.0) for user, ts in singletons
    ]
    assert_same_rows(deliver(streams.stream_rating_sessions, batches=batches), expected)


def test_trending_counts_distinct_users_and_promotes_unranked_movie(deliver):
    def run_trending_job(spark, input_dir, out_dir):
        return TrendingMovies(spark, out_dir, days=2, k=1).catch_up(
            read_feed(spark, input_dir)
        )

    def make_event(event_id, user, movie, day_offset):
        return (event_id, user, movie, 3.0, MONDAY + day_offset * SECONDS_PER_DAY, 0)

    batches = [
        [make_event(1, 1, 1, 0), make_event(2, 1, 1, 0), make_event(3, 1, 2, 0)],
        [make_event(4, 1, 1, 1), make_event(1, 1, 1, 0)],
        [make_event(5, 2, 2, 1)],
    ]
    expected = [
        (date(2000, 1, 2), 1, 1, 1, 2),
        (date(2000, 1, 3), 1, 2, 2, 2),
        (date(2000, 1, 4), 1, 1, 1, 1),
    ]
    assert_same_rows(deliver(run_trending_job, batches=batches), expected)


def test_trending_is_independent_of_batch_boundaries(spark, tmp_path):
    for batch_index, events in enumerate(MICRO_BATCHES):
        write_parquet(f"{tmp_path}/inbox/{batch_index}.parquet", events, FEED_SCHEMA)
    incremental_job = TrendingMovies(spark, f"{tmp_path}/stepwise")
    incremental_df = incremental_job.catch_up(
        read_feed(spark, f"{tmp_path}/inbox", files_per_batch=1)
    )
    single_batch_df = streams.stream_trending_movies(
        spark, f"{tmp_path}/inbox", f"{tmp_path}/at_once"
    )
    assert incremental_job.table.version == len(MICRO_BATCHES)
    assert incremental_df.count() == 3 * 7
    assert_same_rows(incremental_df, single_batch_df)


def test_ratings_are_scored_before_model_update(spark, deliver, site_dir, tmp_path):
    scores = deliver(streams.stream_score_then_learn, site_dir).collect()
    event_batches = sorted((row["event_id"], row["batch"]) for row in scores)
    assert event_batches == [(1, 1), (2, 1), (4, 2), (6, 3)]
    predictions = {row["event_id"]: row["prediction"] for row in scores}
    assert predictions[1] == predictions[2] == 3.0
    mean = (4 * 3 + 5 + 5 + 2) / 7
    assert predictions[4] == pytest.approx(mean + (2 - mean) / 5.5)

    site = SiteTables(spark, site_dir)
    events_df = make_ratings_df(spark, [(*row[1:4], 0) for row in scores])
    batch_model = fit_effects(site.ratings.union(events_df), site.movies)
    online_model = PrequentialLearner(
        spark, f"{tmp_path}/out", batch_model, site.movies
    ).model()
    assert (online_model.mean, online_model.n) == pytest.approx(
        (batch_model.mean, batch_model.n)
    )
    assert_same_rows(online_model.tables[MOVIE], batch_model.tables[MOVIE])
    assert_same_rows(
        online_model.effects().drop("effect"), batch_model.effects().drop("effect")
    )


def test_ingest_accepts_or_quarantines_each_line_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    out_dir = f"{tmp_path}/out"
    input_dir.mkdir()
    for batch_index in range(3):
        text = "".join(f"{line}\n" for line in RATING_LINES[batch_index::3])
        (input_dir / f"{batch_index}.txt").write_text(text, encoding="utf-8")
        streams.stream_ingest_rating_files(spark, str(input_dir), out_dir)

    accepted = [
        (1, 1, 4.5, YEAR_2000, 2000),
        (1, 1, 4.5, YEAR_2000, 2000),
        (2, 3, 2.0, YEAR_2000 - 1, 1999),
        (-3, 2, 0.5, -1, 1969),
        (4, 2**63 - 1, 5.0, 1_000_000_000, 2001),
    ]
    assert_same_rows(
        streams.stream_ingest_rating_files(spark, str(input_dir), out_dir), accepted
    )
    rejected = [(line,) for line in RATING_LINES[len(accepted) :]]
    assert_same_rows(RatingIngest(spark, out_dir).quarantine(), rejected)

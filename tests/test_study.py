from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from halfstar.models.evaluation import overall_error
from halfstar.plans import study
from halfstar.plans.common_sql import CLEANED, VALID
from halfstar.plans.loading_sql import SCAN_MOVIES, SCAN_RATINGS
from tests.helpers import assert_same_rows, run_sql, write_site
from tests.odd_site import MOVIE_LINES, RATING_LINES

UNREGULARIZED_MODEL_KEYS = ("movie_id", "user_id", "genre", "rating_year")


def write_input_files(base_dir, rating_lines, movie_lines):
    for filename, lines in (("ratings.txt", rating_lines), ("movies.txt", movie_lines)):
        (base_dir / filename).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return f"{base_dir}/ratings.txt", f"{base_dir}/movies.txt"


@pytest.fixture(scope="module")
def lines(small_dir):
    """Return the small snapshot's raw rating and movie lines with edge cases appended."""
    return [
        [line for _, line in run_sql(small_dir, f"FROM {table} ORDER BY line_no")[1]]
        + edge_cases
        for table, edge_cases in (
            ("rating_lines", RATING_LINES),
            ("movie_lines", MOVIE_LINES),
        )
    ]


@pytest.fixture(scope="module")
def prepared(spark, lines, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("prepared")
    return study.prepare_holdout_tables(
        spark, *write_input_files(base_dir, *lines), f"{base_dir}/out"
    )


@pytest.fixture(scope="module")
def report(spark, lines, tmp_path_factory):
    """Return the collected report cells and the study's output directory."""
    base_dir = tmp_path_factory.mktemp("report")
    cells_df = study.report_tables(
        spark, *write_input_files(base_dir, *lines), f"{base_dir}/out"
    )
    return cells_df.collect(), f"{base_dir}/out"


@pytest.fixture(scope="module")
def stored(spark, report):
    return lambda name: spark.read.parquet(f"{report[1]}/{name}")


def test_holdout_split_preserves_genre_rows_and_avoids_cold_start(
    prepared, lines, tmp_path
):
    numbered_lines = [list(enumerate(file_lines)) for file_lines in lines]
    data_dir = write_site(
        tmp_path, rating_lines=numbered_lines[0], movie_lines=numbered_lines[1]
    )
    sql = f"""
        WITH ratings AS (SELECT * FROM ({SCAN_RATINGS}) WHERE {VALID}), movies AS ({SCAN_MOVIES}),
        {CLEANED} SELECT * FROM cleaned"""
    assert_same_rows(prepared.drop("ts", "side"), run_sql(data_dir, sql)[1])

    dev, validation = (
        prepared.filter(f"side = '{s}'").collect() for s in ("dev", "validation")
    )
    assert 0.07 < len(validation) / (len(dev) + len(validation)) < 0.12
    for key in ("user_id", "movie_id"):
        assert {row[key] for row in validation} <= {row[key] for row in dev}


def test_study_splits_match_prepared_tables(prepared, stored):
    train_df = stored("splits/train")
    test_df = stored("splits/test")
    for split, split_df in (
        ("dev", train_df.union(test_df)),
        ("validation", stored("splits/validation")),
    ):
        assert_same_rows(
            split_df, prepared.filter(f"side = '{split}'").drop("side", "title")
        )
    n_dev = train_df.count() + test_df.count()
    assert test_df.count() / n_dev == pytest.approx(0.25, abs=0.005)
    assert stored("profile/shape").first()["n_genre_rows"] == n_dev


def test_study_results_are_independent_of_input_order(spark, lines, stored, tmp_path):
    input_paths = write_input_files(
        tmp_path, *(file_lines[::-1] for file_lines in lines)
    )
    results_df = study.rating_study(spark, *input_paths, f"{tmp_path}/out")
    assert_same_rows(results_df, stored("ledger").drop("n"))


def test_report_contains_all_tables_in_order(report):
    tables = defaultdict(lambda: defaultdict(dict))
    for cell in sorted(report[0], key=lambda cell: (cell["table_no"], cell["row_no"])):
        tables[cell["table_name"]][cell["row_no"]][cell["column_name"]] = cell["value"]

    assert list(tables) == list(study.REPORT_TABLES)
    expected_sizes = {
        "preview": 12,
        "preview_by_genre": 6,
        "top_users": 10,
        "interim_ledgers": 28,
    }
    assert {name: len(tables[name]) for name in expected_sizes} == expected_sizes
    assert [row["method"] for row in tables["ledger"].values()] == [
        "just the avg",
        "movie_eff",
        "user_eff",
        "genre_eff",
        "timestamp_eff",
        "regularization",
        "validation",
    ]
    counts = [int(row["n"]) for row in tables["genre_frequency"].values()]
    assert counts == sorted(counts, reverse=True)


@pytest.mark.parametrize(
    "options",
    [
        {"split_units": ["user"]},
        {"split_units": []},
        {"test_fraction": 1},
        {"reg_param": -1},
    ],
)
def test_invalid_options_are_rejected_before_reading_input(spark, options):
    with pytest.raises(ValueError):
        study.split_leak_study(spark, "no ratings", "no movies", "nowhere", **options)


def read_compression_codecs(base_dir):
    footers = map(pq.read_metadata, Path(base_dir).rglob("*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_splits_use_zstd_compression(report):
    assert read_compression_codecs(f"{report[1]}/splits") == {"ZSTD"}

import gzip

import pytest
from pyspark.errors import AnalysisException

from halfstar.plans import loading, loading_sql
from halfstar.sources.text_files import read_lines, read_ratings
from tests.helpers import assert_matches_sql, assert_same_rows
from tests.odd_site import MOVIE_LINES, RATING_LINES


def write_text_file(path, lines):
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def test_every_rating_line_is_loaded_or_quarantined(spark, odd_dir, tmp_path):
    source_path = write_text_file(tmp_path / "ratings.txt", RATING_LINES)
    loaded_df = loading.load_ratings_file(spark, source_path, f"{tmp_path}/out")

    assert_matches_sql(loaded_df, odd_dir, loading_sql.SCAN_RATINGS)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out/ratings"), loaded_df)
    rejected = [(line,) for line in RATING_LINES if len(line.split("::")) != 4]
    assert_same_rows(read_lines(spark, f"{tmp_path}/out/quarantine"), rejected)
    assert loaded_df.count() + len(rejected) == len(RATING_LINES)


def test_every_movie_line_produces_one_row(spark, odd_dir, tmp_path):
    source_path = write_text_file(tmp_path / "movies.txt", MOVIE_LINES)
    loaded_df = loading.load_movies_file(spark, source_path, f"{tmp_path}/out")

    assert_matches_sql(loaded_df, odd_dir, loading_sql.SCAN_MOVIES)
    edge_cases = {
        (2, "A", "B (2000)::Farce"),
        (3, ":C", ""),
        (51, "Short", ""),
        (None, "", ""),
    }
    assert edge_cases <= {tuple(row) for row in loaded_df.collect()}


def test_snapshot_join_fans_out_on_duplicate_keys_and_never_matches_nulls(
    spark, tmp_path
):
    ratings_path = write_text_file(
        tmp_path / "r.txt", ["1::7::4::10", "2::8::3::11", "3::x::2::12", "4::7"]
    )
    movies_path = write_text_file(
        tmp_path / "m.txt", ["7::A::Farce", "7::B::Chase", "x::C::Farce", "9::D::"]
    )
    expected = [
        (1, 7, 4.0, 10, "A", "Farce"),
        (1, 7, 4.0, 10, "B", "Chase"),
        (2, 8, 3.0, 11, None, None),
        (3, None, 2.0, 12, None, None),
    ]
    snapshot_df = loading.load_joined_snapshot(
        spark, ratings_path, movies_path, f"{tmp_path}/out"
    )
    assert_same_rows(snapshot_df, expected)


def test_reads_gzip_files_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "ratings.txt.gz").write_bytes(
        gzip.compress(b"1::2::3.5::4\r\n5::6::1::8\r\n")
    )
    assert_same_rows(
        read_ratings(spark, str(tmp_path)), [(1, 2, 3.5, 4), (5, 6, 1.0, 8)]
    )


def test_load_does_not_overwrite_existing_table(spark, tmp_path):
    source_path = write_text_file(tmp_path / "movies.txt", ["1::A::Farce"])
    loading.load_movies_file(spark, source_path, f"{tmp_path}/out")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        loading.load_movies_file(spark, source_path, f"{tmp_path}/out")

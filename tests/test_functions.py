import datetime
import math

import pytest
from pyspark.sql.functions import col

from halfstar.functions import dates, genres, parsing, statistics, titles
from halfstar.functions.columns import sql_double
from halfstar.functions.ratings import clip_to_scale, is_valid_rating
from halfstar.sources.tables import create_literal_df
from tests.helpers import make_ratings_df
from tests.odd_site import NAN, NO_BREAK_SPACE, WIDE_SPACE, YEAR_2000


def assert_maps(spark, column_fn, data_type, cases):
    df = create_literal_df(spark, [(value,) for value in cases], f"value {data_type}")
    assert dict(df.select("value", column_fn(col("value"))).collect()) == cases


def test_release_year(spark):
    cases = {
        "Alpha (1995)": 1995,
        "Beta (Le Beta) (1988)": 1988,
        "  Gamma (2001)\t": 2001,
        "Delta (2005-2007)": 2005,
        "Delta (2005 - 2007)": 2005,
        "Eps (2007-)": 2007,
        "Two\nLines (1960)\n": 1960,
        "NoYear": None,
        "Tight(1999)": None,
        "Empty ()": None,
        "Odd (19-9)": None,
        "Open (-2007)": None,
        "Two (1999 2000)": None,
        "Wide (１９７４)": None,
        "Huge (99999999999)": None,
        " (1999)": None,
        None: None,
    }
    assert_maps(spark, titles.release_year, "STRING", cases)


def test_title_name(spark):
    cases = {
        "B (Le B) (1988)": "B (Le B)",
        "G ()": "G",
        "H  (1990)": "H ",
        "F(1999)": None,
    }
    assert_maps(spark, titles.title_name, "STRING", cases)


def test_trim_title_removes_only_unicode_whitespace(spark):
    zero_width_space = chr(0x200B)
    cases = {
        f"{WIDE_SPACE}\t A  B{NO_BREAK_SPACE}\n": "A  B",
        f"{zero_width_space}A": f"{zero_width_space}A",
        titles.WHITE_SPACE: "",
        None: None,
    }
    assert_maps(spark, titles.trim_title, "STRING", cases)


def test_genre_list_parsing(spark):
    cases = {
        "A|B": ["A", "B"],
        "A||A": ["A", "", "A"],
        "A|": ["A", ""],
        "": [""],
        None: None,
    }
    assert_maps(spark, genres.genre_pieces, "STRING", cases)
    assert_maps(
        spark, genres.genre_count, "STRING", {"A|B": 2, "A||A": 3, "": 1, None: 1}
    )
    assert_maps(
        spark, genres.distinct_genres, "STRING", {"b||A|b| A": [" A", "A", "b"], "": []}
    )


def test_date_functions_ignore_session_time_zone(spark):
    years = {
        YEAR_2000 - 1: 1999,
        YEAR_2000: 2000,
        -1: 1969,
        2**63 - 1: None,
        None: None,
    }
    assert_maps(spark, dates.utc_year, "BIGINT", years)
    assert_maps(spark, dates.utc_date, "BIGINT", {-1: datetime.date(1969, 12, 31)})
    times = {
        -1: datetime.datetime(1969, 12, 31, 23, 59, 59),
        10**13: None,
        -(2**63): None,
    }
    assert_maps(spark, dates.utc_time, "BIGINT", times)


def test_numbers_are_parsed_strictly(spark):
    malformed = dict.fromkeys(
        ["", "NA", "+1", "1e3", "\t1", "1\n", "1 2", "３", "3,5", "-", "NaN"]
    )
    integers = {
        " -12 ": -12,
        "007": 7,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "1.0": None,
    }
    assert_maps(spark, parsing.parse_integer, "STRING", integers | malformed)
    decimals = {
        " 3.50 ": 3.5,
        "-1": -1.0,
        ".5": None,
        "4.": None,
        "4d": None,
        "9" * 400: None,
    }
    assert_maps(spark, parsing.parse_decimal, "STRING", decimals | malformed)


def test_is_valid_rating_never_returns_null(spark):
    rows = [
        (1, 1, 0.5, 1),
        (1, 1, 3.7, 1),
        (1, 1, NAN, 1),
        (1, 1, None, 1),
        (None, 1, 3.0, 1),
    ]
    results = make_ratings_df(spark, rows).select(is_valid_rating()).collect()
    assert [row[0] for row in results] == [True, False, False, False, False]


def test_clip_to_scale(spark):
    assert_maps(spark, clip_to_scale, "DOUBLE", {-1.0: 0.5, 3.3: 3.3, 5.2: 5.0})


def test_rmse_is_null_when_a_prediction_is_missing(spark):
    rows = [(1.0, 2.0), (2.0, 2.0), (3.0, 5.0)]
    schema = "rating DOUBLE, prediction DOUBLE"
    rmse_df = create_literal_df(spark, rows, schema).agg(statistics.rmse())
    assert rmse_df.first()[0] == pytest.approx(math.sqrt(5 / 3))
    null_rmse_df = create_literal_df(spark, [*rows, (4.0, None)], schema).agg(
        statistics.rmse()
    )
    assert null_rmse_df.first()[0] is None


def test_sql_double_preserves_full_precision(spark):
    values = (0.1 + 0.2, -1e-300, 1e22, None)
    assert tuple(spark.range(1).selectExpr(*map(sql_double, values)).first()) == values

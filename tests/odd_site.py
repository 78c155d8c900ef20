"""A small movie ratings dataset with data quality issues. All rows and malformed lines are synthetic."""

import random

NAN = float("nan")
NO_BREAK_SPACE = chr(0xA0)
WIDE_SPACE = chr(0x3000)
YEAR_2000 = 946_684_800
SECONDS_PER_YEAR = 365 * 86_400
BIG_ID = 5_000_000_001

MOVIES = [
    (1, "Alpha (1995)", "Farce|Chase"),
    (2, "  Beta (Le Beta) (1988)\t", "Farce"),
    (3, f"{WIDE_SPACE}Gamma (2001){NO_BREAK_SPACE}", "Chase||Chase"),
    (4, "Delta (2005-2007)", "farce| Farce|Farce"),
    (5, "Delta (2005 - 2007)", ""),
    (6, "Eps (2007-)", None),
    (7, None, "Épopée|Voyage"),
    (8, "", "(none given)"),
    (9, "Tight(1999)", "Voyage|"),
    (10, "Empty ()", "Voyage|Farce|Chase|Épopée"),
    (11, "Odd (19-9)", "Farce"),
    (12, "Two (1999 2000)", "Chase"),
    (13, "Wide (１９７４)", "Chase|🎞"),
    (14, "Alpha (1995)", "Farce|Chase"),
    (15, "Two\nLines (1960)", "Voyage|～"),
    (16, "Long" + " " * 3000 + "pause (-199)", "Farce"),
    (17, "Huge (99999999999)", "Chase"),
    (18, "(1999)", "Voyage"),
    (BIG_ID, '"Quoted" Tale ( 1915 )', "Voyage"),
    (40, "Never Rated (1900)", "Silent"),
]

RATING_LINES = [
    "1::1::4.5::946684800",
    "1::1::4.5::946684800",
    " 2 :: 3 :: 2 :: 946684799 ",
    "-3::2::0.50::-1",
    "4::9223372036854775807::5::1000000000",
    "4::9223372036854775808::5::1000000000",
    "5::2::3,5::1000000000",
    "5::2::NA::2004-03-09",
    "5::2::４::1000000000",
    "+5::2::1e0::1000000000.0",
    "5::\t2::.5::1000000000",
    "5::2::4.::1000000000",
    "5::2::" + "9" * 400 + "::1000000000",
    "5::2::-1::1000000000",
    '"6::2::3::1000000000',
    "::::::",
    "7::2:::3::1000000000",
    "7::2::3",
    "7::2::3::1000000000::",
    "7,2,3,1000000000",
    "",
    "user::movie::rating::time",
]

MOVIE_LINES = [
    "1::Alpha (1995)::Farce|Chase",
    "2::A::B (2000)::Farce",
    "3:::C",
    " 4 ::Delta, Revised (2005)::Farce",
    "4::Delta, Revised Again (2005)::Farce",
    "6::Eps (2007-)::",
    "7::::Épopée|Voyage",
    '50::"Quoted Newcomer (2009)::Chase',
    '50::"Quoted Newcomer (2009)::Chase',
    "51::Short",
    "x52::No Id (2001)::Farce",
    "::No Id (2002)::Farce",
    "",
    "movie::title::genres",
]

INVALID_RATINGS = [
    (None, 1, 4.0, YEAR_2000),
    (1, None, 4.0, YEAR_2000),
    (1, 1, None, YEAR_2000),
    (1, 1, 4.0, None),
    (None, None, None, None),
    (None, None, None, None),
    (2, 2, NAN, YEAR_2000),
    (2, 2, NAN, YEAR_2000),
    (2, 3, 0.0, YEAR_2000),
    (2, 3, 3.7, YEAR_2000),
    (2, 3, 3.701, YEAR_2000),
    (2, 3, 99.0, YEAR_2000),
    (3, 3, 2.0, YEAR_2000 - 1),
    (3, 3, 2.0, YEAR_2000 - 1),
    (3, 3, 4.5, YEAR_2000 - 1),
    (3, 4, 1.0, -1),
    (-7, 99, 3.0, 1_300_000_000),
]


def _ratings(seed, n_rows, user_ids, movie_ids):
    rng = random.Random(seed)
    return [
        (
            rng.choice(user_ids),
            1 if rng.random() < 1 / 3 else rng.choice(movie_ids),
            rng.randint(1, 10) / 2,
            YEAR_2000
            + rng.choice((-2, 0, 1, 4)) * SECONDS_PER_YEAR
            + rng.randrange(40) * 900,
        )
        for _ in range(n_rows)
    ]


def tables():
    """Return the rows of all seven tables, keyed by table name."""
    user_ids = [*range(1, 31), BIG_ID]
    movie_ids = [*range(1, 19), BIG_ID, 99]
    later_user_ids = [*user_ids, 70, 71, 72]
    later_movie_ids = [*movie_ids, 40, 98]
    ratings = _ratings(1, 1500, user_ids, movie_ids) + [
        (60, 60, 5.0, YEAR_2000),
        (61, 2, 0.5, YEAR_2000),
    ]
    events = (
        _ratings(4, 120, later_user_ids, later_movie_ids)
        + ratings[:5]
        + INVALID_RATINGS
    )
    feed = [(i, *row, 1_250_000_000 + i * 5000) for i, row in enumerate(events)]
    return {
        "movies": MOVIES,
        "ratings": ratings + INVALID_RATINGS,
        "probe_ratings": _ratings(2, 200, later_user_ids, later_movie_ids)
        + INVALID_RATINGS,
        "final_ratings": _ratings(3, 150, later_user_ids, later_movie_ids)
        + INVALID_RATINGS,
        "rating_feed": feed + feed[::7],
        "rating_lines": [(3 * i, line) for i, line in enumerate(RATING_LINES)],
        "movie_lines": [(3 * i, line) for i, line in enumerate(MOVIE_LINES)],
    }

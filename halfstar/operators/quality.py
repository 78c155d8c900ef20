"""Data quality checks for ratings, and coverage checks of hold-outs against the training set."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from halfstar.functions.dates import utc_year
from halfstar.functions.ratings import (
    USER_MOVIE_KEY,
    RATING_COLUMNS,
    is_on_scale,
    nan_to_null,
)
from halfstar.operators.joins import flag_known_keys, lookup, union_all
from halfstar.operators.split import is_covered
from halfstar.sources.tables import create_literal_df
from halfstar.sources.workspace import materialize

# The first and last year in which the site is expected to have collected ratings.
EXPECTED_YEAR_RANGE = (1995, 2009)

RULES = (
    "missing_field",
    "off_scale",
    "outside_years",
    "uncatalogued_movie",
    "repeated_row",
    "repeated_pair",
)
COVERAGE_CATEGORIES = ("pair_seen", "both_seen", "new_user", "new_movie", "both_new")


def find_rule_violations(
    ratings: DataFrame,
    catalog: DataFrame,
    year_range: tuple[int, int] = EXPECTED_YEAR_RANGE,
) -> DataFrame:
    """Return each distinct row once per violated ``rule``; ``n_failed`` counts its failing copies.

    Among identical rows, all but one count as duplicates. So do all but the latest rating for each
    user-movie pair.
    """
    has_key = col("user_id").isNotNull() & col("movie_id").isNotNull()
    rating_event = struct("ts", "rating")
    duplicate_pairs = materialize(
        ratings.filter(has_key)
        .groupBy(*USER_MOVIE_KEY)
        .agg(count("*").alias("n"), F.max(rating_event).alias("latest"))
        .filter(col("n") > 1)
    )
    df = ratings.groupBy(*RATING_COLUMNS).agg(count("*").alias("copies"))
    df = lookup(df, duplicate_pairs, *USER_MOVIE_KEY, salt_by=ratings)
    catalog_ids = catalog.select("movie_id", lit(True).alias("listed"))
    df = lookup(df, catalog_ids, "movie_id", salt_by=ratings)

    copies = col("copies")
    rating = nan_to_null("rating")
    in_year_range = coalesce(utc_year("ts").between(*year_range), lit(False))
    failure_counts = {
        "missing_field": when(~has_key | rating.isNull() | col("ts").isNull(), copies),
        "off_scale": when(~is_on_scale(rating), copies),
        "outside_years": when(col("ts").isNotNull() & ~in_year_range, copies),
        "uncatalogued_movie": when(isnotnull("movie_id") & isnull("listed"), copies),
        "repeated_row": copies - 1,
        "repeated_pair": copies - (col("latest") == rating_event).cast("int"),
    }
    results = df.select(
        *RATING_COLUMNS, *(failure_counts[rule].alias(rule) for rule in RULES)
    )
    by_rule = results.unpivot(list(RATING_COLUMNS), list(RULES), "rule", "n_failed")
    return by_rule.filter(col("n_failed") > 0)


def failures_per_rule(violations: DataFrame) -> DataFrame:
    """Count failing rows per rule, including rules with no failures."""
    zeros = [(rule, 0) for rule in RULES]
    all_rules = create_literal_df(
        violations.sparkSession, zeros, "rule STRING, n_failed BIGINT"
    )
    failures = violations.select("rule", "n_failed").union(all_rules)
    return failures.groupBy("rule").agg(F.sum("n_failed").alias("n_failed"))


def holdout_coverage(train: DataFrame, holdouts: Mapping[str, DataFrame]) -> DataFrame:
    """Count each hold-out's rows by whether their user, movie and pair appear in training."""
    df = union_all(
        table.withColumn("holdout", lit(name)) for name, table in holdouts.items()
    )
    df = flag_known_keys(
        df,
        train,
        user_known=["user_id"],
        movie_known=["movie_id"],
        pair_known=USER_MOVIE_KEY,
    )
    coverage = (
        when(col("pair_known"), "pair_seen")
        .when(is_covered(), "both_seen")
        .when(col("movie_known"), "new_user")
        .when(col("user_known"), "new_movie")
        .otherwise("both_new")
    )
    groups = [(name, category) for name in holdouts for category in COVERAGE_CATEGORIES]
    all_groups = create_literal_df(
        train.sparkSession, groups, "holdout STRING, coverage STRING"
    )
    totals = (
        union_all(
            [df.select("holdout", coverage.alias("coverage"), "rating"), all_groups]
        )
        .groupBy("holdout", "coverage")
        .agg(count("rating").alias("n"), avg("rating").alias("mean_rating"))
    )
    share = try_divide("n", F.sum("n").over(Window.partitionBy("holdout")))
    return totals.select(
        "holdout", "coverage", "n", share.alias("share"), "mean_rating"
    )

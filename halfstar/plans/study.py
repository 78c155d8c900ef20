"""End-to-end rating study, from the two raw text files to the model evaluation table (``ledger``).

::

    ratings + movies --90/10--+-- validation ----------------------------+
                              +-- dev --+-- exploratory tables           |
                                        +--75/25--+-- train -- models ---+-- ledger
                                                  +-- test --- lambda sweep

The classic study splits train and test after exploding genres, so a rating of a multi-genre movie
can leak into both. The split unit ``rating`` keeps all rows of a rating in the same split.
"""

from collections.abc import Callable, Sequence
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
    row_number,
    sequence,
    when,
    xxhash64,
)

from halfstar.functions.ratings import RATING_COLUMNS, is_valid_rating
from halfstar.functions.statistics import DEFAULT_REG_PARAM, stable
from halfstar.models import evaluation, tuning
from halfstar.models.effects import ALL_TERMS, REGULARIZED_TERMS, Variant
from halfstar.operators import cleaning, profile, split
from halfstar.operators.joins import union_all
from halfstar.operators.split import DEFAULT_SEED, TEST_FRACTION, VALIDATION_FRACTION
from halfstar.session import (
    ZSTD_COMPRESSION_SETTINGS,
    run_concurrently,
    scoped_settings,
)
from halfstar.sources.tables import write_table, write_tables
from halfstar.sources.text_files import read_movies, read_ratings, scan_movie_ids
from halfstar.sources.workspace import materialize

# Unique key of a joined rating: its fields, its duplicate index and the hash of its catalog row.
JOINED_KEY = (*RATING_COLUMNS, "copy", "listing")
PREPARED_COLUMNS = (*RATING_COLUMNS, "rating_year", "title", "release_year", "genre")
# Titles are excluded: no model uses them, and they would dominate the size of the model tables.
MODEL_COLUMNS = (*RATING_COLUMNS, "rating_year", "release_year", "genre")

GENRE_ROW, RATING = SPLIT_UNITS = ("genre_row", "rating")

CLEANED_PREVIEW_ROWS = 6

# Report tables in order of appearance, each mapped to its sort expression.
REPORT_TABLES = {
    "shape": "n_rows",
    "preview": "row_no",
    "missing_values": "ordinal",
    "distinct_counts": "n_users",
    "preview_with_years": "row_no",
    "preview_by_genre": "row_no",
    "movie_histogram": "bin",
    "top_movies": "rank",
    "user_histogram": "bin",
    "top_users": "rank",
    "rating_frequency": "rating",
    "year_ranges": "min_rating_year",
    "rating_year_frequency": "struct(-n, rating_year)",
    "release_year_frequency": "release_year",
    "genre_frequency": "struct(-n, genre)",
    "genre_levels": "level",
    "interim_ledgers": "struct(after_step, step)",
    "lambda_sweep": "reg_param",
    "best_lambda": "reg_param",
    "ledger": "step",
}


def _with_zstd_compression(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Enable zstd Parquet compression for a job that writes several copies of the ratings."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with scoped_settings(spark, ZSTD_COMPRESSION_SETTINGS):
            return job(spark, *args, **kwargs)

    return wrapper


def prepare_holdout_tables(
    spark: SparkSession,
    ratings_file: str,
    movies_file: str,
    out_dir: str,
    seed: int = DEFAULT_SEED,
    validation_fraction: float = VALIDATION_FRACTION,
) -> DataFrame:
    """Write cleaned ``dev`` and ``validation`` tables; dev has every holdout user and movie."""
    splits = _load_and_split_ratings(
        spark, ratings_file, movies_file, seed, validation_fraction
    )
    cleaned = {
        name: _to_genre_rows(df).select(*PREPARED_COLUMNS)
        for name, df in splits.items()
    }
    written = write_tables(cleaned, out_dir)
    return union_all(df.withColumn("side", lit(name)) for name, df in written.items())


@_with_zstd_compression
def rating_study(
    spark: SparkSession,
    ratings_file: str,
    movies_file: str,
    out_dir: str,
    seed: int = DEFAULT_SEED,
    validation_fraction: float = VALIDATION_FRACTION,
    test_fraction: float = TEST_FRACTION,
    split_unit: str = GENRE_ROW,
    reg_param: float = DEFAULT_REG_PARAM,
) -> DataFrame:
    """Run the study, write its splits, profiles, lambda sweep and model, and return RMSE by step.

    The final model uses ``reg_param`` regardless of the sweep results.
    """
    _validate_options([split_unit], reg_param, validation_fraction, test_fraction)
    splits = _load_and_split_ratings(
        spark, ratings_file, movies_file, seed, validation_fraction
    )
    tables = _run_study(splits, out_dir, seed, test_fraction, split_unit, reg_param)
    return tables["ledger"].select("step", "method", "rmse")


@_with_zstd_compression
def split_leak_study(
    spark: SparkSession,
    ratings_file: str,
    movies_file: str,
    out_dir: str,
    seed: int = DEFAULT_SEED,
    validation_fraction: float = VALIDATION_FRACTION,
    test_fraction: float = TEST_FRACTION,
    split_units: Sequence[str] = SPLIT_UNITS,
    reg_param: float | None = None,
) -> DataFrame:
    """Compare RMSE across split units to measure how much data leakage lowers the test error.

    All units share one ``validation`` table, used only in the last step. Each unit's splits, lambda
    sweep and final model go to a separate directory. The final model uses the best lambda from its
    own sweep unless ``reg_param`` is given. Of the ``n`` scored genre rows, ``n_leaked`` belong to
    a rating that also appears in the unit's training set.
    """
    _validate_options(split_units, reg_param, validation_fraction, test_fraction)
    datasets = _load_and_split_ratings(
        spark, ratings_file, movies_file, seed, validation_fraction
    )
    validation = write_table(
        _to_model_rows(datasets["validation"]), f"{out_dir}/validation"
    )

    def evaluate_unit(unit: str) -> DataFrame:
        unit_dir = f"{out_dir}/{unit}"
        splits = write_tables(
            _split_dev(datasets["dev"], seed, test_fraction, unit), unit_dir
        )
        scores = _fit_and_score(unit_dir, reg_param, **splits, validation=validation)
        final_reg = (
            scores["best_lambda"].first()["reg_param"]
            if reg_param is None
            else reg_param
        )
        n_leaked_test, n_leaked_val = _count_leaked_rows(
            **splits, validation=validation
        )
        is_stepwise = col("method").isin(*evaluation.STEPWISE_METHODS)
        is_validation = col("method") == evaluation.VALIDATION_METHOD
        return scores["ledger"].withColumns(
            {
                "split_unit": lit(unit),
                "reg_param": when(
                    is_stepwise, evaluation.UNREGULARIZED.reg_param
                ).otherwise(final_reg),
                "n_leaked": when(is_validation, n_leaked_val)
                .otherwise(n_leaked_test)
                .cast("bigint"),
            }
        )

    metrics = union_all(
        run_concurrently(spark, [partial(evaluate_unit, unit) for unit in split_units])
    )
    columns = ("split_unit", "step", "method", "reg_param", "n", "n_leaked", "rmse")
    sorted_df = (
        metrics.select(*columns).coalesce(1).sortWithinPartitions("split_unit", "step")
    )
    return write_table(sorted_df, f"{out_dir}/ledgers")


@_with_zstd_compression
def report_tables(
    spark: SparkSession,
    ratings_file: str,
    movies_file: str,
    out_dir: str,
    seed: int = DEFAULT_SEED,
    validation_fraction: float = VALIDATION_FRACTION,
    test_fraction: float = TEST_FRACTION,
    split_unit: str = GENRE_ROW,
    reg_param: float = DEFAULT_REG_PARAM,
) -> DataFrame:
    """Run the study, write all report tables and chart series, and return them in long format."""
    _validate_options([split_unit], reg_param, validation_fraction, test_fraction)
    splits = _load_and_split_ratings(
        spark, ratings_file, movies_file, seed, validation_fraction
    )
    tables = _run_study(splits, out_dir, seed, test_fraction, split_unit, reg_param)

    joined = splits["dev"].select(*profile.JOINED_COLUMNS)
    with_years = cleaning.with_rating_year(
        splits["dev"].select(*joined.columns, "release_year")
    )
    last_step = F.max("step").over(Window.partitionBy())
    interim_metrics = (
        tables["ledger"]
        .withColumn("shown_until", last_step)
        .select(
            explode(sequence("step", "shown_until")).alias("after_step"),
            "step",
            "method",
            "rmse",
        )
    )
    extra_tables = {
        "preview": profile.preview(joined),
        "preview_with_years": profile.preview(with_years, k=CLEANED_PREVIEW_ROWS),
        "preview_by_genre": profile.preview(
            cleaning.explode_genres(with_years), k=CLEANED_PREVIEW_ROWS
        ),
        "genre_levels": profile.with_frequency_level(
            tables["genre_frequency"], "genre"
        ),
        "interim_ledgers": interim_metrics,
    }
    tables |= write_tables(extra_tables, f"{out_dir}/report")
    return _unpivot_report_tables(tables)


def _validate_options(
    units: Sequence[str], reg_param: float | None, *fractions: float
) -> None:
    """Fail fast on invalid options, before any long-running work starts."""
    if not units or len(set(units) & set(SPLIT_UNITS)) != len(units):
        raise ValueError(f"Split units are one or both of {SPLIT_UNITS}, not {units}")
    if not all(0 < fraction < 1 for fraction in fractions):
        raise ValueError(f"Fractions lie between 0 and 1, unlike one of {fractions}")
    if reg_param is not None and not reg_param >= 0:
        raise ValueError(f"Lambda is zero or more, not {reg_param}")


def _load_and_split_ratings(
    spark: SparkSession, ratings_file: str, movies_file: str, seed: int, fraction: float
) -> dict[str, DataFrame]:
    """Join valid ratings to cleaned movies and split into dev and validation, genres unexploded."""
    ratings = read_ratings(spark, ratings_file).filter(is_valid_rating())
    # Number duplicates in each input before the join to keep titles out of the large shuffle.
    movies = split.number_copies(read_movies(spark, movies_file), "copy")
    catalog = movies.withColumn("listing", xxhash64(*movies.columns)).drop("copy")
    joined = cleaning.with_movies(
        split.number_copies(ratings, "copy"),
        materialize(cleaning.clean_catalog(catalog)),
        salt_by=scan_movie_ids(spark, ratings_file),
    )
    names = ("dev", "validation")
    return _separate_splits(
        split.holdout(joined, fraction, names, seed, JOINED_KEY), names
    )


def _split_dev(
    dev: DataFrame, seed: int, fraction: float, unit: str
) -> dict[str, DataFrame]:
    """Split dev into ``train`` and ``test`` genre rows, sampling by genre row or by rating."""
    names, df = ("train", "test"), dev.drop("title")
    if unit == RATING:
        # Offset the seed, or each rating would reuse its random value from the validation split.
        assigned = _to_genre_rows(
            split.holdout(df, fraction, names, seed + 1, JOINED_KEY)
        )
    else:
        assigned = split.holdout(
            _to_genre_rows(df), fraction, names, seed, (*JOINED_KEY, "piece")
        )
    return {
        name: subset.select(*MODEL_COLUMNS)
        for name, subset in _separate_splits(assigned, names).items()
    }


def _run_study(
    datasets: dict[str, DataFrame],
    out_dir: str,
    seed: int,
    test_fraction: float,
    split_unit: str,
    reg_param: float,
) -> dict[str, DataFrame]:
    """Profile dev and train models on it concurrently. Return the written result tables by name."""
    dev = datasets["dev"]

    def run_profiling() -> dict[str, DataFrame]:
        tables = profile.exploration_tables(dev.select(*profile.JOINED_COLUMNS))
        return write_tables(tables, f"{out_dir}/profile")

    def run_modeling() -> dict[str, DataFrame]:
        splits = _split_dev(dev, seed, test_fraction, split_unit)
        splits["validation"] = _to_model_rows(datasets["validation"])
        return _fit_and_score(
            out_dir, reg_param, **write_tables(splits, f"{out_dir}/splits")
        )

    profiles, scores = run_concurrently(dev.sparkSession, (run_profiling, run_modeling))
    return profiles | scores


def _fit_and_score(
    out_dir: str,
    reg_param: float | None,
    train: DataFrame,
    test: DataFrame,
    validation: DataFrame,
) -> dict[str, DataFrame]:
    """Fit the unregularized model and the full lambda grid together, then evaluate them.

    If ``reg_param`` is ``None``, the final model uses the best lambda from the sweep.
    """
    reg_params = {
        evaluation.UNREGULARIZED.reg_param,
        reg_param,
        *tuning.LAMBDA_GRID,
    } - {None}
    models = tuning.fit_grid(train, None, sorted(map(float, reg_params)), ALL_TERMS)
    sweep = tuning.sweep(models, test).filter(
        col("reg_param").isin(*tuning.LAMBDA_GRID)
    )

    def tune() -> dict[str, DataFrame]:
        written_sweep = write_table(sweep, f"{out_dir}/lambda_sweep")
        best_lambda = write_table(
            tuning.best_setting(written_sweep), f"{out_dir}/best_lambda"
        )
        return {"lambda_sweep": written_sweep, "best_lambda": best_lambda}

    def score(final_variant: Variant) -> dict[str, DataFrame]:
        models.member(models.variants.index(final_variant), REGULARIZED_TERMS).save(
            f"{out_dir}/model"
        )
        metrics = evaluation.ledger(models, test, validation, final=final_variant)
        return write_tables({"ledger": metrics}, out_dir)

    if reg_param is None:
        tuned = tune()
        return tuned | score(Variant(tuned["best_lambda"].first()["reg_param"]))
    tuned, scored = run_concurrently(
        train.sparkSession, (tune, partial(score, Variant(reg_param)))
    )
    return tuned | scored


def _count_leaked_rows(train: DataFrame, **holdouts: DataFrame) -> list[int]:
    """Count each holdout's rows that match a training row on user, movie, rating and timestamp."""
    tables = {"train": train, **holdouts}
    combined = union_all(
        df.withColumn("side", lit(name)) for name, df in tables.items()
    )
    counts = (count_if(col("side") == name).alias(name) for name in tables)
    seen_in_train = combined.groupBy(*RATING_COLUMNS).agg(*counts).filter("train > 0")
    return [n or 0 for n in seen_in_train.agg(*map(F.sum, holdouts)).first()]


def _separate_splits(
    df: DataFrame, split_names: tuple[str, str]
) -> dict[str, DataFrame]:
    helper_columns = ("stratum", "drawn", "side")
    return {
        name: df.filter(col("side") == name).drop(*helper_columns)
        for name in split_names
    }


def _to_genre_rows(joined: DataFrame) -> DataFrame:
    return cleaning.explode_genres(cleaning.with_rating_year(joined), number="piece")


def _to_model_rows(joined: DataFrame) -> DataFrame:
    return _to_genre_rows(joined).select(*MODEL_COLUMNS)


def _unpivot_report_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Unpivot the small report tables into one renderer-agnostic, long-format DataFrame."""
    table_dfs = []
    for table_no, (name, sort_expr) in enumerate(REPORT_TABLES.items(), start=1):
        table = tables[name]
        string_columns = [
            (stable(column) if data_type == "double" else col(column)).cast("string")
            for column, data_type in table.dtypes
        ]
        table_dfs.append(
            table.select(
                lit(table_no).alias("table_no"),
                lit(name).alias("table_name"),
                row_number().over(Window.orderBy(expr(sort_expr))).alias("row_no"),
                map_from_arrays(lit(table.columns), array(*string_columns)).alias(
                    "cells"
                ),
            )
        )
    cells = explode("cells").alias("column_name", "value")
    return union_all(table_dfs).select("table_no", "table_name", "row_no", cells)

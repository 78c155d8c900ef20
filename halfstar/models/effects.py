"""Additive rating models: a global mean plus one effect per movie, user, genre and year.

Each effect is fitted once, in order, on the residuals of the earlier effects::

    effect(key) = sum(rating - mean - earlier effects) / (rows + reg_param)

with sums and counts over the key's genre rows (one row per rating and genre). ``reg_param = 0``
gives unregularized means; larger values shrink keys with few ratings toward zero. Keys not seen in
training contribute zero to a prediction.

Fitting scans the ratings at most four times, regardless of the number of terms and variants. Genre
rows are never shuffled: each rating is weighted by its movie's genre count, and genres are exploded
only after the last join. Per-variant values are not shuffled with the ratings either. Each rating
holds its movie's count and sum, which determine the movie effect for any ``reg_param``, and user
effects are joined last.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from halfstar.functions.columns import sql_array, sql_double
from halfstar.functions.genres import genre_count
from halfstar.functions.statistics import DEFAULT_REG_PARAM
from halfstar.operators.cleaning import explode_genres
from halfstar.operators.joins import (
    repartition_with_salt,
    having,
    lookup,
    lookup_both,
    union_all,
)
from halfstar.sources.tables import create_literal_df, write_tables
from halfstar.sources.workspace import materialize


class Term(NamedTuple):
    """A model term: the name of an effect and its join key."""

    name: str
    key: str

    @property
    def effect(self) -> str:
        """The name of this effect's column in scored rows. Its value is null for unseen keys."""
        return f"{self.name}_effect"


MOVIE = Term("movie", "movie_id")
USER = Term("user", "user_id")
GENRE = Term("genre", "genre")
YEAR = Term("year", "rating_year")

BASELINE_TERMS = (MOVIE, USER)
REGULARIZED_TERMS = (MOVIE, USER, GENRE)
ALL_TERMS = (MOVIE, USER, GENRE, YEAR)

SUMMARY_SCHEMA = (
    "mean DOUBLE, n BIGINT, reg_param DOUBLE, terms ARRAY<STRING>, keys ARRAY<STRING>"
)
EFFECTS_SCHEMA = "term STRING, level STRING, n BIGINT, effect DOUBLE"

_MOVIE_TOTALS = ("{n} AS movie_{n}", "{stars} AS movie_{stars}")


class Variant(NamedTuple):
    """The regularization strength and SQL training filter for one model in a family."""

    reg_param: float
    trains_on: str = "true"


@dataclass(frozen=True)
class EffectsModel:
    """A fitted model. Each table holds a term's key, ``n_ratings``, ``n`` and ``effect``.

    ``n`` counts genre rows. The mean is ``None`` if the training data was empty.
    """

    mean: float | None
    n: int
    reg_param: float
    tables: Mapping[Term, DataFrame]

    def prediction(self, terms: Sequence[Term] | None = None) -> Column:
        """Return the mean plus the given effects (all by default) for rows from ``transform``."""
        terms = self.tables if terms is None else terms
        effects = (f"coalesce({term.effect}, 0)" for term in terms)
        return expr(" + ".join([sql_double(self.mean), *effects]))

    def transform(self, df: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
        """Add each effect and the unclipped ``prediction``; see ``attach_effects``."""
        joined = attach_effects(df, self.tables, catalog)
        return joined.withColumn("prediction", self.prediction())

    def restricted_to(self, df: DataFrame) -> "EffectsModel":
        """Return a copy of the model filtered to the movies and users in ``df``.

        Scoring a small batch with it scans the large effect tables instead of shuffling them.
        """
        tables = dict(self.tables)
        for term in tables.keys() & BASELINE_TERMS:
            tables[term] = having(
                tables[term], df.select(term.key).distinct(), term.key
            )
        return replace(self, tables=tables)

    def support(self, term: Term) -> DataFrame:
        """Return the training rating count per key, in a column such as ``movie_ratings``."""
        return self.tables[term].select(
            term.key, col("n_ratings").alias(f"{term.name}_ratings")
        )

    def effects(self) -> DataFrame:
        """Return the whole model as one table of ``term``, ``level``, ``n`` and ``effect``."""
        mean_df = create_literal_df(
            self._spark, [("mean", "all", self.n, self.mean)], EFFECTS_SCHEMA
        )
        term_dfs = [
            table.select(
                lit(term.name).alias("term"),
                col(term.key).cast("string").alias("level"),
                "n",
                "effect",
            )
            for term, table in self.tables.items()
        ]
        return union_all([mean_df, *term_dfs])

    def save(self, path: str) -> None:
        """Write a ``summary`` table with the mean and ``reg_param``, plus one table per term."""
        names, keys = map(list, zip(*self.tables))
        summary = [(self.mean, self.n, self.reg_param, names, keys)]
        tables = {f"{term.name}_effects": table for term, table in self.tables.items()}
        tables["summary"] = create_literal_df(self._spark, summary, SUMMARY_SCHEMA)
        write_tables(tables, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "EffectsModel":
        """Load a saved model without collecting its effect tables to the driver."""
        summary = spark.read.schema(SUMMARY_SCHEMA).parquet(f"{path}/summary").first()
        terms = map(Term, summary["terms"], summary["keys"])
        tables = {
            term: spark.read.parquet(f"{path}/{term.name}_effects") for term in terms
        }
        return cls(summary["mean"], summary["n"], summary["reg_param"], tables)

    @property
    def _spark(self) -> SparkSession:
        return self.tables[MOVIE].sparkSession


@dataclass(frozen=True)
class ModelFamily:
    """Models fitted together. Each table's ``effect`` is an array with one value per variant."""

    variants: Sequence[Variant]
    means: Sequence[float | None]
    sizes: Sequence[int]
    tables: Mapping[Term, DataFrame]

    def member(self, index: int, terms: Sequence[Term] | None = None) -> EffectsModel:
        """Return one variant as a standalone model, optionally with only its leading terms."""
        columns = _VariantColumns(self.variants)
        variant_exprs = [
            columns.sql(sql)[index]
            for sql in ("n_ratings", "{n} AS n", "{effect} AS effect")
        ]
        selected_terms = terms or self.tables
        tables = {
            term: self.tables[term].selectExpr(term.key, *variant_exprs)
            for term in selected_terms
        }
        reg_param = float(self.variants[index].reg_param)
        return EffectsModel(self.means[index], self.sizes[index], reg_param, tables)

    def attach(
        self,
        df: DataFrame,
        catalog: DataFrame | None = None,
        terms: Sequence[Term] | None = None,
        variant_index_sql: str | None = None,
    ) -> DataFrame:
        """Join the columns that ``prediction_sql`` needs for ``terms``; see ``attach_effects``.

        ``variant_index_sql`` is a SQL expression for a variant's index. If given, each row can be
        scored only by variants that share that variant's training subset. Without a genre term,
        passing a catalog adds ``genres``.
        """
        terms, columns = terms or list(self.tables), _VariantColumns(self.variants)
        totals = self.tables[MOVIE].select("movie_id", *columns.expand(*_MOVIE_TOTALS))
        joined = _with_movie_columns(df, totals, catalog)
        if variant_index_sql:
            joined = joined.withColumns(
                {
                    "movie_n": expr(
                        _element_at_sql(columns.sql("movie_{n}"), variant_index_sql)
                    ),
                    "movie_stars": expr(
                        _element_at_sql(columns.sql("movie_{stars}"), variant_index_sql)
                    ),
                }
            ).drop(*totals.columns[1:])
        remaining_tables = {term: self.tables[term] for term in terms if term != MOVIE}
        return _with_effects(
            joined, remaining_tables, df, has_lists=catalog is not None
        )

    def user_effect_sums(self) -> list[Column]:
        """Return the aggregates that ``genre_effects`` needs, over genre rows from ``attach``."""
        return _VariantColumns(self.variants).expand(
            "sum(if({trains_on}, -user_{effect}, 0)) AS {total}"
        )

    def genre_effects(self, partial_sums: DataFrame) -> DataFrame:
        """Compute the ``effect`` per ``genre``, given movie and user effects fitted with a catalog.

        ``partial_sums`` holds the ``user_effect_sums`` of all ratings, grouped by genre and any other
        keys. A job that scores its own training table can compute them at the same time, saving a scan.
        """
        columns = _VariantColumns(self.variants, self.means)
        combined = union_all([_genre_totals(self.tables[MOVIE], columns), partial_sums])
        effect = columns.effects("{total}").alias("effect")
        return _sum_by(combined, [GENRE.key], columns).select(GENRE.key, effect)

    def prediction_sql(
        self, index: int | str, terms: Sequence[Term] | None = None
    ) -> str:
        """Build the SQL for one variant's prediction on rows from ``attach``.

        If ``attach`` was called with ``variant_index_sql``, ``index`` is also a SQL expression.
        """
        terms = self.tables if terms is None else terms
        columns = _VariantColumns(self.variants, self.means)
        mean, reg_param = (
            _element_at_sql(columns.sql(name), index)
            for name in ("{mean}", "{reg_param}")
        )
        if isinstance(index, int):
            movie_effect = columns.sql("{movie_effect}")[index]
        else:
            movie_effect = _shrunk_effect_sql("movie_stars", "movie_n", mean, reg_param)
        effects = (
            movie_effect if term == MOVIE else f"{term.effect}[{index}]"
            for term in terms
        )
        return " + ".join([mean, *(f"coalesce({effect}, 0)" for effect in effects)])

    def rmse_sql(self, index: int | str, terms: Sequence[Term] | None = None) -> str:
        """Build the SQL aggregate for one variant's RMSE over rows from ``attach``."""
        error = f"(rating - ({self.prediction_sql(index, terms)}))"
        return f"sqrt(try_divide(sum({error} * {error}), count(*)))"


def attach_effects(
    df: DataFrame, tables: Mapping[Term, DataFrame], catalog: DataFrame | None = None
) -> DataFrame:
    """Join each term's effect to ``df``.

    With a ``catalog`` and a genre term, rows are exploded by genre. This happens after the movie
    and user joins, so those joins shuffle each rating only once.
    """
    remaining_tables, movies = dict(tables), None
    if MOVIE in remaining_tables:
        movies = remaining_tables.pop(MOVIE).select(
            "movie_id", col("effect").alias(MOVIE.effect)
        )
    joined = _with_movie_columns(
        df, movies, catalog if GENRE in remaining_tables else None
    )
    return _with_effects(joined, remaining_tables, df, has_lists=catalog is not None)


def _with_movie_columns(
    df: DataFrame, movies: DataFrame | None, catalog: DataFrame | None
) -> DataFrame:
    """Join the columns of ``movies`` and the catalog's ``genres``, skipping any ``None`` input."""
    genre_lists = None if catalog is None else catalog.select("movie_id", "genres")
    tables = [table for table in (movies, genre_lists) if table is not None]
    if len(tables) == 2:
        return lookup_both(df, *tables, "movie_id")
    return lookup(df, *tables, "movie_id", salt_by=df) if tables else df


def _with_effects(
    joined: DataFrame,
    tables: Mapping[Term, DataFrame],
    source_df: DataFrame,
    has_lists: bool,
) -> DataFrame:
    """Add the remaining effects to ``joined``, which is ``source_df`` with its movie columns."""
    for term, table in tables.items():
        if term == GENRE and has_lists:
            joined = explode_genres(joined)
        effects = table.select(term.key, col("effect").alias(term.effect))
        salt_by = source_df if term.key in source_df.columns else joined
        joined = lookup(joined, effects, term.key, salt_by=salt_by)
    return joined


def fit_effects(
    ratings: DataFrame,
    catalog: DataFrame | None = None,
    reg_param: float = DEFAULT_REG_PARAM,
    terms: Sequence[Term] = REGULARIZED_TERMS,
) -> EffectsModel:
    """Fit one model on valid ratings.

    With a ``catalog``, each rating counts once per genre of its movie. Without one, each row
    counts once, which suits plain ratings as well as rows that already have a ``genre``.
    ``terms`` must start with movie, then user; any ratings column can be an additional term.
    """
    return fit_family(ratings, catalog, [Variant(reg_param)], terms).member(0)


def fit_family(
    ratings: DataFrame,
    catalog: DataFrame | None,
    variants: Sequence[Variant],
    terms: Sequence[Term] = REGULARIZED_TERMS,
) -> ModelFamily:
    """Fit several variants using shared scans; each matches a separate ``fit_effects`` call."""
    if not terms or tuple(terms[:2]) != BASELINE_TERMS[: len(terms)]:
        raise ValueError("The first term must be the movie and the second the user")
    if not variants or any(variant.reg_param < 0 for variant in variants):
        raise ValueError("Give at least one reg_param, and none below 0")

    columns = _VariantColumns(variants)
    movies = materialize(_movie_totals(ratings, catalog, columns))
    sizes, means = movies.agg(
        columns.array("coalesce(sum({n}), 0)"),
        columns.array("try_divide(sum({stars}), sum({n}))"),
    ).first()
    columns = _VariantColumns(variants, means)

    movies = movies.withColumn("effect", columns.effects("{stars}"))
    tables = {MOVIE: movies}

    def build_effect_table(totals: DataFrame, term: Term) -> DataFrame:
        effect = columns.effects("{total}").alias("effect")
        return materialize(totals.select(term.key, *columns.counts, effect))

    if USER in terms:
        tables[USER] = build_effect_table(_user_totals(ratings, movies, columns), USER)

    extra_terms = terms[2:]
    if extra_terms:
        compute_totals = _cell_totals if len(variants) == 1 else _pooled_totals
        partial_sums = compute_totals(
            ratings, movies, tables[USER], extra_terms, columns
        )
        if len(extra_terms) > 1:
            partial_sums = materialize(
                _sum_by(partial_sums, [term.key for term in extra_terms], columns)
            )
        for prev_term, term in zip((None, *extra_terms), extra_terms):
            if prev_term:
                partial_sums = _subtract_effects(
                    partial_sums,
                    tables[prev_term].select(prev_term.key, "effect"),
                    columns,
                )
            tables[term] = build_effect_table(
                _sum_by(partial_sums, [term.key], columns), term
            )
    return ModelFamily(tuple(variants), means, sizes, tables)


def user_genre_residuals(
    ratings: DataFrame, catalog: DataFrame, reg_param: float = DEFAULT_REG_PARAM
) -> DataFrame:
    """Fit movie, user and genre effects, and sum the training residuals by user and genre.

    Each row holds a ``user_id``, a ``genre``, their genre row count ``n`` and total ``residual``.
    User and genre effects are constant within each group and can be derived from the group totals,
    so one movie join and one shuffle of the ratings by user cover both the fit and the residuals.
    """
    model = fit_effects(ratings, catalog, reg_param, [MOVIE])
    with_genres = model.tables[MOVIE].join(
        catalog.select("movie_id", "genres"), "movie_id", "left"
    )
    movies = materialize(with_genres.select("movie_id", "genres", "effect"))
    joined = lookup(ratings, movies, "movie_id", salt_by=ratings)
    totals = explode_genres(
        repartition_with_salt(joined, "user_id", salt_by=ratings)
    ).groupBy("user_id", "genre")
    totals = totals.agg(
        count("*").alias("n"),
        expr(f"sum(rating - {sql_double(model.mean)} - effect) AS residual"),
    )
    n = col("n")
    residual = col("residual")
    user_window = Window.partitionBy("user_id")
    user_effect = F.sum(residual).over(user_window) / (
        F.sum(n).over(user_window) + reg_param
    )
    totals = materialize(totals.withColumn("residual", residual - n * user_effect))
    genres = totals.groupBy("genre").agg(
        (F.sum(residual) / (F.sum(n) + reg_param)).alias("effect")
    )
    totals = lookup(totals, materialize(genres), "genre", salt_by=totals)
    return totals.withColumn("residual", residual - n * col("effect")).drop("effect")


class _VariantColumns:
    """Expands a SQL template into one expression per variant, or per training subset.

    Variants with the same training subset share ``{n}``, the genre row count, and ``{stars}``,
    the rating sum. ``{total}`` is a variant's rating sum after subtracting its earlier effects,
    and ``{effect}`` is its element of a joined effect array. ``{movie_effect}`` is available on
    rows that have the ``_MOVIE_TOTALS`` columns.
    """

    def __init__(self, variants: Sequence[Variant], means: Sequence[float | None] = ()):
        subsets = list(dict.fromkeys(variant.trains_on for variant in variants))
        self._fields = [
            {
                "trains_on": variant.trains_on,
                "n": f"n_{subsets.index(variant.trains_on)}",
                "stars": f"stars_{subsets.index(variant.trains_on)}",
                "total": f"total_{index}",
                "effect": f"effect[{index}]",
                "reg_param": sql_double(variant.reg_param),
                "mean": sql_double(means[index] if means else None),
            }
            for index, variant in enumerate(variants)
        ]
        for fields in self._fields:
            fields["movie_effect"] = _shrunk_effect_sql(
                "movie_{stars}", "movie_{n}"
            ).format(**fields)
        self.n_variants = len(variants)
        self.n_subsets = len(subsets)
        self.counts = ["n_ratings", *dict.fromkeys(self.sql("{n}"))]

    def sql(self, template: str) -> list[str]:
        return [template.format(**fields) for fields in self._fields]

    def expand(self, *templates: str) -> list[Column]:
        distinct_exprs = dict.fromkeys(
            sql for template in templates for sql in self.sql(template)
        )
        return [expr(sql) for sql in distinct_exprs]

    def array(self, template: str) -> Column:
        return sql_array(self.sql(template))

    def effects(self, total: str) -> Column:
        return self.array(_shrunk_effect_sql(total, "{n}"))


def _shrunk_effect_sql(
    total: str, n: str, mean: str = "{mean}", reg_param: str = "{reg_param}"
) -> str:
    return f"if({n} = 0, 0, ({total} - {n} * {mean}) / ({n} + {reg_param}))"


def _element_at_sql(values: Sequence[str], index: int | str) -> str:
    """Return the SQL for ``values[index]``, where ``index`` is an integer or a SQL expression."""
    return (
        values[index]
        if isinstance(index, int)
        else f"array({', '.join(values)})[{index}]"
    )


def _movie_totals(
    ratings: DataFrame, catalog: DataFrame | None, columns: _VariantColumns
) -> DataFrame:
    """Compute each movie's ``weight`` (genre rows per rating) and weighted rating count and sum."""
    if columns.n_subsets > 1:
        ratings = repartition_with_salt(ratings, "movie_id", salt_by=ratings)
    totals = ratings.groupBy("movie_id").agg(
        *columns.expand(
            "count(*) AS n_ratings",
            "sum(if({trains_on}, 1, 0)) AS {n}",
            "sum(if({trains_on}, rating, 0)) AS {stars}",
        )
    )
    if catalog is None:
        return totals.withColumn("weight", lit(1))
    with_genres = totals.join(catalog.select("movie_id", "genres"), "movie_id", "left")
    return with_genres.withColumn("weight", genre_count()).select(
        "movie_id",
        "genres",
        "weight",
        "n_ratings",
        *columns.expand("weight * {n} AS {n}", "weight * {stars} AS {stars}"),
    )


def _user_totals(
    ratings: DataFrame, movies: DataFrame, columns: _VariantColumns
) -> DataFrame:
    """Compute each user's genre row count and rating sum, net of movie effects."""
    totals = movies.select("movie_id", "weight", *columns.expand(*_MOVIE_TOTALS))
    df = lookup(ratings, totals, "movie_id", salt_by=ratings)
    if columns.n_variants > 1:
        for name in ("movie_{n}", "movie_{stars}"):
            # Null out the totals a rating does not need, since nulls add almost no shuffle data.
            masked_totals = map(
                expr, columns.sql("if({trains_on}, " + name + ", NULL)")
            )
            df = df.withColumns(dict(zip(columns.sql(name), masked_totals)))
        df = repartition_with_salt(df, "user_id", salt_by=ratings)
    return df.groupBy("user_id").agg(
        *columns.expand(
            "count(*) AS n_ratings",
            "sum(if({trains_on}, weight, 0)) AS {n}",
            "sum(if({trains_on}, weight * (rating - {movie_effect}), 0)) AS {total}",
        )
    )


def _cell_totals(
    ratings: DataFrame,
    movies: DataFrame,
    users: DataFrame,
    further: Sequence[Term],
    columns: _VariantColumns,
) -> DataFrame:
    """Count and sum genre rows by movie and ``further`` keys, net of movie and user effects."""
    genre_cols = ["genres"] if "genres" in movies.columns else []
    keys = [term.key for term in further if not (genre_cols and term == GENRE)]
    joined = lookup(
        ratings, users.select("user_id", "effect"), "user_id", salt_by=ratings
    )
    totals = joined.groupBy("movie_id", *keys).agg(
        *columns.expand(
            "count(*) AS n_ratings",
            "sum(if({trains_on}, 1, 0)) AS {n}",
            "sum(if({trains_on}, rating - {effect}, 0)) AS {total}",
        )
    )
    totals = _subtract_effects(
        totals, movies.select("movie_id", "effect", *genre_cols), columns
    )
    return explode_genres(totals) if genre_cols else totals


def _pooled_totals(
    ratings: DataFrame,
    movies: DataFrame,
    users: DataFrame,
    further: Sequence[Term],
    columns: _VariantColumns,
) -> DataFrame:
    """Aggregate like ``_cell_totals``, but by the ``further`` keys only, to shuffle fewer wide rows.

    Each group has two rows to be summed: ratings net of movie effects, and negated user effects.
    """
    keys = [term.key for term in further]
    has_lists = "genres" in movies.columns

    def aggregate_by_keys(df: DataFrame, *templates: str) -> DataFrame:
        df = explode_genres(df) if has_lists else df
        return df.groupBy(*keys).agg(*columns.expand(*templates))

    if has_lists and keys == [GENRE.key]:
        residual_totals = _genre_totals(movies, columns)
    else:
        movie_cols = [
            *columns.expand(*_MOVIE_TOTALS),
            *(["genres"] if has_lists else []),
        ]
        residual_totals = aggregate_by_keys(
            lookup(
                ratings,
                movies.select("movie_id", *movie_cols),
                "movie_id",
                salt_by=ratings,
            ),
            "count(*) AS n_ratings",
            "sum(if({trains_on}, 1, 0)) AS {n}",
            "sum(if({trains_on}, rating - {movie_effect}, 0)) AS {total}",
        )
    df = ratings
    if has_lists:
        df = lookup(
            df, movies.select("movie_id", "genres"), "movie_id", salt_by=ratings
        )
    df = lookup(df, users.select("user_id", "effect"), "user_id", salt_by=ratings)
    return union_all(
        [
            residual_totals,
            aggregate_by_keys(df, "sum(if({trains_on}, -{effect}, 0)) AS {total}"),
        ]
    )


def _genre_totals(movies: DataFrame, columns: _VariantColumns) -> DataFrame:
    """Compute each catalog genre's row count and rating sum, net of movie effects."""
    return (
        explode_genres(movies)
        .groupBy(GENRE.key)
        .agg(
            *columns.expand(
                "sum(n_ratings) AS n_ratings",
                "sum({n} DIV weight) AS {n}",
                "sum(({stars} - {n} * {effect}) / weight) AS {total}",
            )
        )
    )


def _sum_by(
    partial_sums: DataFrame, keys: Sequence[str], columns: _VariantColumns
) -> DataFrame:
    templates = (
        "sum(n_ratings) AS n_ratings",
        "sum({n}) AS {n}",
        "sum({total}) AS {total}",
    )
    return partial_sums.groupBy(*keys).agg(*columns.expand(*templates))


def _subtract_effects(
    totals: DataFrame, effects: DataFrame, columns: _VariantColumns
) -> DataFrame:
    """Subtract effects from group totals, using the first column of ``effects`` as the join key."""
    residual_cols = dict(
        zip(columns.sql("{total}"), columns.expand("{total} - {n} * {effect}"))
    )
    return (
        lookup(totals, effects, effects.columns[0])
        .withColumns(residual_cols)
        .drop("effect")
    )

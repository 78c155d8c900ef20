import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql.functions import col, when

from halfstar.models.effects import (
    ALL_TERMS,
    GENRE,
    MOVIE,
    USER,
    EffectsModel,
    Term,
    Variant,
    fit_effects,
    fit_family,
)
from halfstar.models.evaluation import overall_error
from halfstar.operators.cleaning import genre_rows, with_rating_year
from halfstar.plans import modelling
from halfstar.sources.tables import SiteTables, create_literal_df
from tests import brute_force, odd_site
from tests.helpers import assert_same_rows, write_site

SCHEMA = "user_id BIGINT, movie_id BIGINT, genre STRING, rating_year INT, rating DOUBLE"
TRAIN = [
    (1, 10, "A", 2000, 5.0),
    (1, 10, "B", 2000, 5.0),
    (1, 20, "A", 2001, 3.0),
    (2, 10, "A", 2000, 4.0),
    (2, 10, "B", 2000, 4.0),
    (2, 30, "B", 2001, 1.0),
    (3, 20, "A", 2001, 2.5),
    (3, 30, "B", 2000, 3.5),
]
TEST = [
    (1, 30, "B", 2001, 2.0),
    (2, 20, "A", 2000, 3.0),
    (3, 10, "A", 2001, 4.5),
    (3, 10, "B", 2001, 4.5),
]

# Expected values were computed by hand using exact fractions.
UNREGULARIZED_EFFECTS = {
    "all": 3.5,
    "10": 1.0,
    "20": -0.75,
    "30": -1.25,
    "1": 0.416667,
    "2": -0.75,
    "3": 0.5,
    "A": -0.145833,
    "B": 0.145833,
    "2000": 0.254167,
    "2001": -0.423611,
}
REGULARIZED_EFFECTS = {
    "all": 3.5,
    "10": 0.470588,
    "20": -0.230769,
    "30": -0.384615,
    "1": 0.238612,
    "2": -0.274208,
    "3": -0.059172,
    "A": -0.014527,
    "B": -0.035644,
}


@pytest.fixture(scope="module")
def shrunk(spark):
    return fit_effects(create_literal_df(spark, TRAIN, SCHEMA))


def collect_effects(model):
    return dict(model.effects().select("level", "effect").collect())


def test_unregularized_model_matches_hand_computed_values(spark):
    model = fit_effects(
        create_literal_df(spark, TRAIN, SCHEMA), reg_param=0, terms=ALL_TERMS
    )
    assert collect_effects(model) == pytest.approx(UNREGULARIZED_EFFECTS, abs=1e-6)
    metrics = overall_error(
        model.transform(create_literal_df(spark, TEST, SCHEMA))
    ).first()
    assert metrics["rmse"] == pytest.approx(0.500127, abs=1e-6)


def test_regularized_model_matches_hand_computed_values(spark, shrunk):
    assert collect_effects(shrunk) == pytest.approx(REGULARIZED_EFFECTS, abs=1e-6)
    scored_df = shrunk.transform(create_literal_df(spark, TEST, SCHEMA))
    rmse = overall_error(scored_df).first()["rmse"]
    assert rmse == pytest.approx(0.789278, abs=1e-6)
    assert rmse == pytest.approx(
        RegressionEvaluator(labelCol="rating").evaluate(scored_df)
    )


def test_unseen_keys_have_zero_effect(spark, shrunk):
    df = create_literal_df(
        spark, [(9, 10, "Z", 1999, 3.0), (9, 99, None, 1999, 3.0)], SCHEMA
    )
    predictions = dict(shrunk.transform(df).select("movie_id", "prediction").collect())
    assert predictions == pytest.approx({10: 3.970588, 99: 3.5}, abs=1e-6)


def test_model_save_load_round_trip(spark, shrunk, tmp_path):
    shrunk.save(str(tmp_path))
    loaded = EffectsModel.load(spark, str(tmp_path))
    assert (loaded.mean, loaded.n, loaded.reg_param) == (3.5, 8, 4.5)
    assert list(loaded.tables) == [MOVIE, USER, GENRE]
    assert collect_effects(loaded) == collect_effects(shrunk)


def test_weighted_fit_matches_fit_on_exploded_genres(spark, odd_dir):
    site = SiteTables(spark, odd_dir)
    ratings_df = with_rating_year(site.ratings)
    weighted_model = fit_effects(ratings_df, site.movies, 2.0, ALL_TERMS)
    exploded_model = fit_effects(
        genre_rows(ratings_df, site.movies), None, 2.0, ALL_TERMS
    )
    assert_same_rows(weighted_model.effects(), exploded_model.effects())


def test_variants_with_custom_term_match_separate_fits(spark):
    df = create_literal_df(spark, TRAIN + TEST, SCHEMA)
    df = df.withColumn("device", when(col("movie_id") > 10, "phone"))
    terms = (MOVIE, USER, Term("device", "device"), GENRE)
    variants = [
        Variant(0),
        Variant(3),
        Variant(0, "rating_year = 2000"),
        Variant(1, "user_id < 3"),
    ]
    family = fit_family(df, None, variants, terms)
    for index, variant in enumerate(variants):
        train_rows = df.filter(variant.trains_on).collect()
        predict = brute_force.fit(
            train_rows, variant.reg_param, [term.key for term in terms]
        )
        for row in family.member(index).transform(df).collect():
            assert row["prediction"] == pytest.approx(predict(row), abs=1e-12)


@pytest.mark.parametrize(
    "arguments",
    [{"terms": (USER, MOVIE)}, {"terms": (MOVIE, GENRE)}, {"reg_param": -1}],
)
def test_fit_rejects_unsupported_arguments(spark, arguments):
    with pytest.raises(ValueError):
        fit_effects(create_literal_df(spark, TRAIN, SCHEMA), **arguments)


def test_scoring_with_saved_model_does_not_require_training_data(
    spark, odd_dir, tmp_path
):
    expected_df = modelling.score_with_saved_model(spark, odd_dir, f"{tmp_path}/first")
    no_ratings_dir = write_site(
        tmp_path / "site", **(odd_site.tables() | {"ratings": []})
    )
    model_dir = f"{tmp_path}/first/model"
    result_df = modelling.score_final_pairs(
        spark, no_ratings_dir, model_dir, f"{tmp_path}/second"
    )
    assert_same_rows(result_df, expected_df)

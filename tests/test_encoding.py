import pytest

from sparkmon import Feature
from sparkmon.operators.encoding import Scaler, Vocabulary
from sparkmon.operators.grouping import extend
from sparkmon.sources.fitted import load_scaler, load_vocabulary, save_encoder
from tests.made_up import make_df

NUMERIC_FEATURES = [
    Feature(name, "numeric") for name in ("varied", "constant", "absent")
]
CATEGORICAL_FEATURES = [
    Feature(name, "categorical") for name in ("pet", "unanswered", "town")
]


def test_saved_scaler_uses_training_population_statistics(spark, tmp_path):
    schema = "varied double, constant double, absent double"
    train_df = make_df(
        spark, schema, [(0.0, 0.1, None), (2.0, 0.1, None), (None, 0.1, None)]
    )
    save_encoder(Scaler.fit(train_df, NUMERIC_FEATURES), tmp_path, "scaler")
    scaler = load_scaler(spark, f"{tmp_path}/scaler", NUMERIC_FEATURES)
    scaled = extend(
        make_df(spark, schema, [(4.0, 2.1, 7.0)]), **scaler.columns()
    ).first()
    assert scaled[3:] == (3.0, pytest.approx(2.0), None)


def test_saved_one_hot_vocabulary_pools_rare_levels_and_ignores_unseen_levels(
    either, tmp_path
):
    schema = "pet string, unanswered string, town string"
    pets = ["dog"] * 40 + ["", "Cat"] * 3 + [f"rare {i}" for i in range(20)]
    train_df = make_df(either, schema, [(pet, None, "dog") for pet in pets])
    save_encoder(
        Vocabulary.one_hot(train_df, CATEGORICAL_FEATURES, min_rows=3),
        tmp_path,
        "slots",
    )
    vocabulary = load_vocabulary(either, f"{tmp_path}/slots", CATEGORICAL_FEATURES)

    expected = {
        "": [0, 4],
        "Cat": [1, 4],
        "dog": [2, 4],
        "rare 1": [3, 4],
        "rare 7": [3, 4],
        "cat": [4],
        None: [4],
    }
    encoded_df = vocabulary.with_codes(
        make_df(either, schema, [(pet, "new", "dog") for pet in expected])
    )
    assert (
        dict(encoded_df.selectExpr("pet", vocabulary.active_codes()).collect())
        == expected
    )
    assert vocabulary.n_codes() == 5

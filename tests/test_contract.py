import math

import numpy as np
import pytest

from sparkmon import Contract, Feature, Target
from sparkmon.functions.sql import literal
from sparkmon.income import DERIVED_FEATURES, INCOME_CONTRACT
from sparkmon.sources.tables import read_contract
from tests.made_up import make_df

TARGET = Target("y", "no", "yes")


def test_read_contract_orders_features_by_ordinal(spark, odd_dir):
    contract = read_contract(spark, odd_dir)
    assert contract.names == INCOME_CONTRACT.names
    assert contract.select("workclass")[0].levels[-1] == "__missing__"
    assert "__missing__" not in contract.select("sex")[0].levels


def test_contract_json_round_trip(spark, odd_dir):
    contract = read_contract(spark, odd_dir)
    assert Contract.from_json(contract.to_json()) == contract
    assert contract.struct_type()["age"].metadata["maximum"] == 90


def test_derived_features_do_not_collide_with_contract_columns():
    assert not {column.feature.name for column in DERIVED_FEATURES} & set(
        INCOME_CONTRACT.columns
    )


@pytest.mark.parametrize(
    "build",
    [
        lambda: Feature("x", "ordinal"),
        lambda: Feature("x", "numeric", 2, 1),
        lambda: Contract((), TARGET),
        lambda: Contract((Feature("y", "numeric"),), TARGET),
    ],
)
def test_rejects_invalid_contract(build):
    with pytest.raises(ValueError):
        build()


def test_bounds_are_inclusive_and_reject_nan(spark):
    df = make_df(
        spark, "`an x` double", [(x,) for x in (0.9, 1.0, 1e300, math.nan, None)]
    )
    unbounded_above = Feature("an x", "numeric", minimum=1)
    is_valid = [row[0] for row in df.selectExpr(unbounded_above.obeyed()).collect()]
    assert is_valid == [False, True, True, False, False]


@pytest.mark.parametrize(
    "value",
    [
        "it's",
        "a\\b",
        "${spark.app.name}",
        "two\nlines",
        "\U0001f30d",
        np.float64(-1e-7),
        [np.int64(1), -2],
    ],
)
def test_literals_round_trip_through_spark_sql(spark, value):
    assert spark.sql(f"SELECT {literal(value)}").first()[0] == value

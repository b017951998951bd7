"""Feature engineering jobs: labels, derived features and encoders fitted on development data only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmon.functions.sql import alias_expressions
from sparkmon.income import (
    DERIVED_FEATURES,
    DEVELOPMENT_FILTER,
    INCOME,
    INCOME_CONTRACT,
)
from sparkmon.operators import encoding
from sparkmon.operators.encoding import MIN_LEVEL_ROWS, Scaler, Vocabulary
from sparkmon.session import resolve_output_folder
from sparkmon.sources.fitted import save_encoder
from sparkmon.sources.tables import read_table

__all__ = [
    "encode_labels",
    "derived_features",
    "ordinal_encoding",
    "standard_scaling",
    "one_hot_encoding",
]


def encode_labels(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Encode income as 0 or 1 and flag invalid values. In strict mode, raise an error listing them."""
    encoded = encoding.encode_labels(
        read_table(spark, data_dir, "respondents"), INCOME, strict
    )
    return encoded.select("record_id", INCOME.name, "label", "problem")


def derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four derived features shared by training and serving."""
    return read_table(spark, data_dir, "respondents").selectExpr(
        "record_id", *(feature.column() for feature in DERIVED_FEATURES)
    )


def ordinal_encoding(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode categories as integers for tree models, with -1 for null and unseen levels.

    Writes the fitted ``vocabulary``.
    """
    respondents = read_table(spark, data_dir, "respondents")
    fitted = Vocabulary.ordinal(
        respondents.filter(DEVELOPMENT_FILTER), INCOME_CONTRACT.categorical
    )
    vocabulary = save_encoder(
        fitted, resolve_output_folder(spark, out_dir), "vocabulary"
    )
    code_exprs = {
        f"{f.name}_code": f"coalesce({f.name}_code, -1)" for f in vocabulary.features
    }
    return vocabulary.with_codes(respondents).selectExpr(
        "record_id", *alias_expressions(code_exprs)
    )


def standard_scaling(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardise the numeric features for the linear model.

    Writes the fitted means and standard deviations to ``scaler``.
    """
    respondents = read_table(spark, data_dir, "respondents")
    fitted = Scaler.fit(respondents.filter(DEVELOPMENT_FILTER), INCOME_CONTRACT.numeric)
    scaler = save_encoder(fitted, resolve_output_folder(spark, out_dir), "scaler")
    return respondents.selectExpr("record_id", *alias_expressions(scaler.columns()))


def one_hot_encoding(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_level_rows: int = MIN_LEVEL_ROWS,
) -> DataFrame:
    """One-hot encode categories for the linear model, grouping rare levels and ignoring unseen ones.

    Writes the fitted vocabulary to ``slots``.
    """
    respondents = read_table(spark, data_dir, "respondents")
    fitted = Vocabulary.one_hot(
        respondents.filter(DEVELOPMENT_FILTER),
        INCOME_CONTRACT.categorical,
        min_level_rows,
    )
    vocabulary = save_encoder(fitted, resolve_output_folder(spark, out_dir), "slots")
    return vocabulary.with_codes(respondents).selectExpr(
        "record_id",
        f"{vocabulary.n_codes()} AS n_slots",
        f"{vocabulary.active_codes()} AS active_slots",
    )

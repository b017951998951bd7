"""Data contract validation for training extracts and serving traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmon.contract import Contract
from sparkmon.functions.clock import utc_date
from sparkmon.functions.sql import literal
from sparkmon.income import INCOME, INCOME_CONTRACT
from sparkmon.operators import validation
from sparkmon.operators.grouping import extend
from sparkmon.operators.validation import ValidationLimits, ValidationReport, Validator
from sparkmon.session import resolve_output_folder
from sparkmon.sources.sinks import write_json
from sparkmon.sources.tables import read_with_inferred_schema, read_contract, read_table

__all__ = [
    "validate_extracts",
    "validation_verdicts",
    "validate_serving_days",
    "contract_breaking_rows",
    "unknown_levels",
    "duplicate_rates",
    "leakage_auc",
    "level_positive_rates",
]

_EXTRACT_KEY = ["extract_id"]


def _run_validation(
    spark: SparkSession,
    data_dir: str,
    contract: Contract | None,
    limits: ValidationLimits,
) -> ValidationReport:
    extracts_df = read_with_inferred_schema(spark, data_dir, "respondents").drop(
        "record_id", "role"
    )
    return Validator(contract or read_contract(spark, data_dir), limits).validate(
        extracts_df, _EXTRACT_KEY
    )


def validate_extracts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    contract: Contract | None = None,
    limits: ValidationLimits = ValidationLimits(),
    strict: bool = False,
) -> DataFrame:
    """List all data contract violations in each training extract.

    Writes findings and statistics as ``validation_report``. In strict mode, any error then raises an
    exception containing the report.
    """
    report = _run_validation(spark, data_dir, contract, limits)
    write_json(report.table, resolve_output_folder(spark, out_dir), "validation_report")
    if strict:
        report.raise_on_errors()
    return report.findings().drop("message")


def validation_verdicts(
    spark: SparkSession,
    data_dir: str,
    *,
    contract: Contract | None = None,
    limits: ValidationLimits = ValidationLimits(),
) -> DataFrame:
    """Report whether each extract is valid for training and which checks it failed."""
    return _run_validation(spark, data_dir, contract, limits).verdicts()


def validate_serving_days(
    spark: SparkSession, data_dir: str, *, contract: Contract | None = None
) -> DataFrame:
    """Profile each day of logged features against the contract; no label is needed."""
    contract = contract or read_contract(spark, data_dir)
    predictions_df = extend(
        read_table(spark, data_dir, "predictions"), day=utc_date("ts")
    )
    return validation.profile(predictions_df, contract.features, ["day"])


def contract_breaking_rows(
    spark: SparkSession, data_dir: str, *, contract: Contract | None = None
) -> DataFrame:
    """List rows that are invalid for scoring, with the features that violate the contract and need fixing."""
    contract = contract or read_contract(spark, data_dir)
    invalid_df = validation.find_invalid_rows(
        read_table(spark, data_dir, "respondents"), contract
    )
    return invalid_df.select("record_id", "extract_id", "broken_features")


def unknown_levels(
    spark: SparkSession, data_dir: str, *, contract: Contract | None = None
) -> DataFrame:
    """List the categorical levels in each extract that the contract does not allow."""
    contract = contract or read_contract(spark, data_dir)
    return validation.unknown_levels(
        read_table(spark, data_dir, "respondents"), contract.features, _EXTRACT_KEY
    )


def duplicate_rates(
    spark: SparkSession, data_dir: str, *, limits: ValidationLimits = ValidationLimits()
) -> DataFrame:
    """Compute the rate of exact duplicates per extract to detect data that was appended twice."""
    rates_df = validation.duplicates(
        read_table(spark, data_dir, "respondents"),
        INCOME_CONTRACT.columns,
        _EXTRACT_KEY,
    )
    return extend(
        rates_df, warn=f"duplicate_rate > {literal(limits.max_duplicate_rate)}"
    )


def leakage_auc(
    spark: SparkSession, data_dir: str, *, limits: ValidationLimits = ValidationLimits()
) -> DataFrame:
    """Detect target leakage in each extract by flagging features with a near-perfect univariate AUC."""
    return validation.leakage(
        read_table(spark, data_dir, "respondents"),
        INCOME_CONTRACT,
        _EXTRACT_KEY,
        limits,
    )


def level_positive_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each categorical level's positive rate per extract to help explain leakage findings."""
    counts_df = validation.count_labels_by_value(
        read_table(spark, data_dir, "respondents"),
        INCOME_CONTRACT.categorical,
        INCOME,
        _EXTRACT_KEY,
    )
    return counts_df.filter("level IS NOT NULL").selectExpr(
        "extract_id",
        "feature",
        "level",
        "n AS n_rows",
        "n_positive",
        "n_positive / n AS positive_rate",
    )

import pytest

from sparkmon import Contract, Feature, Target
from sparkmon.operators import drift
from sparkmon.operators.grouping import extend
from sparkmon.operators.validation import DataValidationError, Validator, unknown_levels
from sparkmon.plans.features import encode_labels
from sparkmon.plans.validation import validate_extracts
from tests.made_up import make_df, write

CONTRACT = Contract(
    (
        Feature("size", "numeric", 0, 100),
        Feature("colour", "categorical", allowed=("red", "blue")),
    ),
    Target("sold", "no", "yes"),
)


@pytest.fixture
def clean(spark):
    rows = [(i, ("red", "blue")[i % 2], "no" if i % 3 else "yes") for i in range(60)]
    return make_df(spark, "size bigint, colour string, sold string", rows)


def _count_violations(df, **validator_options):
    findings = (
        Validator(CONTRACT, **validator_options).validate(df).findings().collect()
    )
    return {(row.check_name, row.column_name): row.n_found for row in findings}


def test_valid_data_passes_custom_contract(clean):
    report = Validator(CONTRACT).validate(clean)
    report.raise_on_errors()
    assert tuple(report.verdicts().first()) == (
        60,
        pytest.approx(1 / 3),
        True,
        0,
        0,
        [],
    )


@pytest.mark.parametrize("feature", CONTRACT.features, ids=CONTRACT.names)
def test_supports_numeric_only_and_categorical_only_contracts(clean, feature):
    df = clean.select(feature.name, "sold")
    findings_df = (
        Validator(Contract([feature], CONTRACT.target)).validate(df).findings()
    )
    expected = [] if feature.is_numeric else [("duplicates.rate", 56)]
    assert findings_df.select("check_name", "n_found").collect() == expected
    assert unknown_levels(df, [feature]).isEmpty()
    assert drift.feature_report(drift.compare(df, df, [feature])).select(
        "psi", "p_value"
    ).collect() == [(0, 1)]


def test_empty_dataframe_produces_single_finding(clean):
    assert _count_violations(clean.drop("size").filter("FALSE")) == {
        ("data.empty", "*"): None
    }


def test_missing_columns_skip_remaining_checks(clean):
    invalid_df = extend(clean, size="-1").withColumnRenamed("colour", "Colour")
    assert _count_violations(invalid_df).keys() == {
        ("schema.missing_columns", "colour"),
        ("schema.unexpected_columns", "Colour"),
    }


def test_type_mismatches_and_extra_columns_do_not_skip_remaining_checks(clean):
    violations = _count_violations(
        extend(
            clean, size="IF(size < 7, 'tiny', string(size))", colour="TRUE", note="1"
        )
    )
    assert violations == {
        ("schema.unexpected_columns", "note"): None,
        ("types.numeric", "size"): 7,
        ("missing.nulls", "size"): 7,
        ("types.categorical", "colour"): None,
        ("categories.unknown_level", "colour"): 1,
    }


def test_serving_mode_allows_missing_target_and_treats_nan_as_null(clean):
    serving_df = extend(clean.drop("sold"), size="IF(size < 2, double('NaN'), size)")
    assert _count_violations(serving_df, require_target=False) == {
        ("missing.nulls", "size"): 2
    }


def test_detects_inverted_target_leakage_unless_disabled(clean):
    leaky_df = extend(clean, size="size / 10 + IF(sold = 'yes', 0, 50)")
    assert _count_violations(leaky_df) == {("leakage.univariate_auc", "size"): 1}
    assert _count_violations(leaky_df, check_leakage=False) == {}


def test_strict_mode_writes_report_and_attaches_it_to_exception(
    spark, odd_dir, tmp_path
):
    with pytest.raises(DataValidationError, match="range.above_maximum") as exc_info:
        validate_extracts(spark, odd_dir, tmp_path, strict=True)
    report_df = spark.read.json(f"{tmp_path}/validation_report")
    assert (
        report_df.selectExpr("sum(size(findings))").first()[0]
        == exc_info.value.report.findings().count()
    )
    assert report_df.filter("extract_id = 2").first().duplicate_rate == 0.5


def test_validate_extracts_reports_error_for_empty_input(spark, tmp_path):
    (finding,) = validate_extracts(
        spark, write(tmp_path, respondents=[]), contract=CONTRACT
    ).collect()
    assert (finding.extract_id, finding.check_name, finding.severity) == (
        None,
        "data.empty",
        "error",
    )


def test_strict_label_encoding_lists_invalid_labels(spark, odd_dir):
    with pytest.raises(ValueError, match=r"4 values .* \[None, '', '>50K\.', '\?'\]"):
        encode_labels(spark, odd_dir, strict=True)

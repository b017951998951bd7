"""Validate a DataFrame against a data contract, either as a whole or per group."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, NumericType

from sparkmon.contract import Contract, Feature, Target
from sparkmon.functions.sql import (
    array,
    quote_identifier,
    quote_identifiers,
    literal,
    is_in,
    present,
    struct,
)
from sparkmon.operators.cells import IS_NULL, cells, per_feature_expr, value_counts
from sparkmon.operators.evaluation import metrics_from_counts
from sparkmon.operators.grouping import (
    extend,
    full_outer_join,
    union_by_name,
    summarize,
)
from sparkmon.session import run_concurrently, materialize, materialize_with_count

ERROR = "error"
WARNING = "warning"
MAX_REPORTED_LEVELS = 20

_FINDINGS_TYPE = """array<struct<check_name: string, column_name: string, severity: string,
    n_found: bigint, observed: double, message: string>>"""
_COLUMN_STATISTICS = (
    "feature",
    "n_null",
    "observed_min",
    "observed_max",
    "n_unknown_levels",
    "auc",
)


@dataclass(frozen=True)
class ValidationLimits:
    """Thresholds for the target leakage, duplicate rate and class prevalence checks."""

    leakage_auc: float = 0.99
    max_duplicate_rate: float = 0.25
    min_prevalence: float = 0.05
    max_prevalence: float = 0.60


@dataclass(frozen=True)
class ValidationReport:
    """Validation results. ``table`` has one row per group, with its statistics and ``findings`` array."""

    table: DataFrame
    by: tuple[str, ...] = ()

    def findings(self) -> DataFrame:
        """Return one row per finding."""
        return self.table.selectExpr(*quote_identifiers(self.by), "inline(findings)")

    def errors(self) -> DataFrame:
        return self.findings().filter(f"severity = '{ERROR}'")

    def verdicts(self) -> DataFrame:
        """Return the ``ok`` status and failed checks for each group. Warnings do not fail a group."""
        errors = f"filter(findings, found -> found.severity = '{ERROR}')"
        return self.table.selectExpr(
            *quote_identifiers(self.by),
            "n_rows",
            "positive_rate",
            f"size({errors}) = 0 AS ok",
            f"bigint(size({errors})) AS n_errors",
            f"bigint(size(findings) - size({errors})) AS n_warnings",
            f"sort_array(array_distinct({errors}.check_name)) AS failed_checks",
        )

    def raise_on_errors(self) -> None:
        """Raise :class:`DataValidationError` if any group has an error."""
        error_rows = self.errors().take(MAX_REPORTED_LEVELS)
        if error_rows:
            lines = [
                " ".join(
                    [*(f"{k}={row[k]}" for k in self.by), row.check_name, row.message]
                )
                for row in error_rows
            ]
            raise DataValidationError(
                "the data breaks its contract:\n" + "\n".join(lines), self
            )


class DataValidationError(ValueError):
    """Raised when data violates its contract. ``report`` holds all findings."""

    def __init__(self, message: str, report: ValidationReport):
        super().__init__(message)
        self.report = report


def _is_unknown_level(features: Sequence[Feature]) -> str:
    categorical = [feature for feature in features if not feature.is_numeric]
    return f"(level IS NOT NULL AND NOT {per_feature_expr(categorical, lambda f: f.admits('level'), 'TRUE')})"


def _profile_values(
    weighted_df: DataFrame,
    features: Sequence[Feature],
    by: Sequence[str],
    **sum_exprs: str,
) -> DataFrame:
    """Profile long-format rows weighted by their count ``n``, also summing each of ``sum_exprs``."""
    numeric = [feature for feature in features if feature.is_numeric]
    sum_exprs = {
        "n_rows": "n",
        "n_null": f"IF({IS_NULL}, n, 0)",
        "n_below": f"IF({per_feature_expr(numeric, lambda f: f.below('value'), 'FALSE')}, n, 0)",
        "n_above": f"IF({per_feature_expr(numeric, lambda f: f.above('value'), 'FALSE')}, n, 0)",
    } | sum_exprs
    level_stats = summarize(
        weighted_df,
        [*by, "feature", "level"],
        **{name: f"sum({expr})" for name, expr in sum_exprs.items()},
        observed_min="min(value)",
        observed_max="max(value)",
    )
    return summarize(
        level_stats,
        [*by, "feature"],
        **{name: f"sum({name})" for name in sum_exprs},
        n_unknown_levels=f"count_if({_is_unknown_level(features)})",
        observed_min="min(observed_min)",
        observed_max="max(observed_max)",
    )


def profile(
    df: DataFrame, features: Sequence[Feature], by: Sequence[str] = ()
) -> DataFrame:
    """Compute min, max and null, out-of-range and unknown-level counts per group and feature in one scan."""
    profile_df = _profile_values(extend(cells(df, features, by), n="1"), features, by)
    return extend(profile_df, ok="n_null + n_below + n_above + n_unknown_levels = 0")


def unknown_levels(
    df: DataFrame, features: Sequence[Feature], by: Sequence[str] = ()
) -> DataFrame:
    """Count unknown levels per group and categorical feature, and list the first ``MAX_REPORTED_LEVELS``."""
    categorical = [feature for feature in features if not feature.is_numeric]
    keys = [*by, "feature"]
    invalid_df = df.filter(
        " OR ".join(f"NOT {f.obeyed()}" for f in categorical) or "FALSE"
    )
    unknown_df = cells(invalid_df, categorical or features, by).filter(
        _is_unknown_level(categorical)
    )
    counts = materialize(summarize(unknown_df, [*keys, "level"], n="count(1)"))
    rank = f"row_number() OVER (PARTITION BY {', '.join(quote_identifiers(keys))} ORDER BY level)"
    reported_levels = extend(counts, rank=rank).filter(f"rank <= {MAX_REPORTED_LEVELS}")
    return full_outer_join(
        keys,
        summarize(counts, keys, n_unknown="count(1)", n_rows="sum(n)"),
        summarize(
            reported_levels, keys, first_levels="sort_array(collect_list(level))"
        ),
    )


def find_invalid_rows(df: DataFrame, contract: Contract) -> DataFrame:
    """Return rows that are invalid for scoring, listing the failing features in ``broken_features``."""
    invalid_names = array(
        f"IF({feature.obeyed()}, '', {literal(feature.name)})"
        for feature in contract.features
    )
    return extend(
        df.filter(f"NOT {contract.admits_features()}"),
        broken_features=f"array_remove({invalid_names}, '')",
    )


def duplicates(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count duplicates on ``columns`` per group, excluding first occurrences. Nulls compare as equal."""
    counts = summarize(df, [*by, *columns], _copies="count(1)")
    return summarize(
        counts,
        by,
        n_rows="sum(_copies)",
        duplicate_rows="sum(_copies - 1)",
        duplicate_rate="sum(_copies - 1) / sum(_copies)",
    )


def count_labels_by_value(
    df: DataFrame, features: Sequence[Feature], target: Target, by: Sequence[str] = ()
) -> DataFrame:
    """Return value counts with ``n_positive``. Any label other than the positive class counts as negative."""
    return value_counts(
        df, features, by, n_positive=("sum", f"int({target.is_positive()})")
    )


def _compute_univariate_auc(
    counts: DataFrame, n_rows: int, by: Sequence[str], limits: ValidationLimits
) -> DataFrame:
    keys = [*by, "feature"]
    scored_df = extend(counts, score="IF(level IS NULL, value, n_positive / n)")
    score_counts = summarize(
        scored_df,
        [*keys, "score"],
        positives="sum(n_positive)",
        negatives="sum(n - n_positive)",
    )
    metrics_df = metrics_from_counts(
        score_counts, keys, n_rows, rankable="count(score) = count(1) AND count(1) > 1"
    )
    auc = "greatest(roc_auc, 1 - roc_auc)"
    return metrics_df.filter("rankable AND roc_auc IS NOT NULL").selectExpr(
        *quote_identifiers(keys),
        f"{auc} AS auc",
        f"round({auc}, 6) >= {literal(limits.leakage_auc)} AS leaks",
    )


def leakage(
    df: DataFrame,
    contract: Contract,
    by: Sequence[str] = (),
    limits: ValidationLimits = ValidationLimits(),
) -> DataFrame:
    """Detect target leakage from each feature's univariate ROC AUC, taken as ``max(auc, 1 - auc)``.

    Categorical levels are scored by their positive rate. Features with nulls or only one distinct score
    are skipped, as are single-class groups.
    """
    counts, n_rows = materialize_with_count(
        count_labels_by_value(df, contract.features, contract.target, by)
    )
    return _compute_univariate_auc(counts, n_rows, by, limits)


def _finding_expr(
    check_name: str,
    column: str,
    message: str,
    condition: str = "TRUE",
    n_found: str = "NULL",
    observed: str = "NULL",
    severity: str = ERROR,
) -> str:
    """Build a SQL expression that returns a finding struct if ``condition`` is true, otherwise null.

    ``message`` can reference ``column``, ``n_found`` and ``observed`` as %1$s, %2$s and %3$s.
    """
    n_found = f"bigint({n_found})"
    observed = f"double({observed})"
    fields = {
        "check_name": literal(check_name),
        "column_name": column,
        "severity": literal(severity),
        "n_found": n_found,
        "observed": observed,
        "message": f"format_string({literal(message)}, {column}, {n_found}, {observed})",
    }
    return f"IF({condition}, {struct(fields)}, NULL)"


def _column_findings_expr(target: Target, limits: ValidationLimits) -> str:
    """Build a SQL expression for the findings array of a profiled column."""
    is_target = f"feature = {literal(target.name)}"
    prevalence_in_range = f"positive_rate BETWEEN {literal(limits.min_prevalence)} AND {literal(limits.max_prevalence)}"

    def check_count(
        check_name: str,
        count_column: str,
        message: str,
        condition: str = "TRUE",
        observed: str = "NULL",
    ) -> str:
        return _finding_expr(
            check_name,
            "feature",
            message,
            f"{condition} AND {count_column} > 0",
            count_column,
            observed,
        )

    return present(
        [
            check_count(
                "missing.nulls", "n_null", "%s is null in %s rows", f"NOT {is_target}"
            ),
            check_count(
                "range.below_minimum",
                "n_below",
                "%s is too low in %s rows, down to %s",
                observed="observed_min",
            ),
            check_count(
                "range.above_maximum",
                "n_above",
                "%s is too high in %s rows, up to %s",
                observed="observed_max",
            ),
            check_count(
                "categories.unknown_level",
                "n_unknown_levels",
                "%s has %s unknown levels",
                f"NOT {is_target}",
            ),
            check_count("target.nulls", "n_null", "%s is null in %s rows", is_target),
            check_count(
                "target.unknown_class",
                "n_unknown_levels",
                "%s has %s values that are no class",
                is_target,
            ),
            _finding_expr(
                "target.single_class",
                "feature",
                "%s has %s of 2 classes",
                f"{is_target} AND n_classes < 2",
                "n_classes",
            ),
            _finding_expr(
                "target.prevalence",
                "feature",
                "%s is positive in %s rows, an unusual share of %s",
                f"NOT {prevalence_in_range}",
                "n_positive",
                "positive_rate",
                WARNING,
            ),
            _finding_expr(
                "duplicates.rate",
                "feature",
                "%2$s rows repeat an earlier one, a share of %3$s",
                f"duplicate_rate > {literal(limits.max_duplicate_rate)}",
                "duplicate_rows",
                "duplicate_rate",
                WARNING,
            ),
        ]
    )


@dataclass(frozen=True)
class Validator:
    """Runs all contract checks: schema, types, nulls, ranges, levels, target and leakage.

    In serving mode (``require_target=False``) the target is neither required nor checked. Leakage is
    reported only for groups without other errors, where the AUC is reliable.
    """

    contract: Contract
    limits: ValidationLimits = ValidationLimits()
    require_target: bool = True
    check_leakage: bool = True

    def validate(self, df: DataFrame, by: Sequence[str] = ()) -> ValidationReport:
        """Validate each group defined by ``by``. All other columns must be declared in the contract."""
        required = self.contract.columns if self.require_target else self.contract.names
        actual = [name for name in df.columns if name not in by]
        missing = [name for name in required if name not in actual]
        unexpected = [name for name in actual if name not in self.contract.columns]
        schema_findings = [
            *(
                _finding_expr(
                    "schema.missing_columns", literal(name), "column %s is missing"
                )
                for name in missing
            ),
            *(
                _finding_expr(
                    "schema.unexpected_columns",
                    literal(name),
                    "column %s is unexpected",
                )
                for name in unexpected
            ),
        ]
        if df.isEmpty():
            empty_summary = summarize(
                df,
                [],
                **{key: f"max({quote_identifier(key)})" for key in by},
                n_rows="count(1)",
            )
            report_df = self._stopped(
                empty_summary, [_finding_expr("data.empty", "'*'", "there are no rows")]
            )
        elif missing:
            report_df = self._stopped(
                summarize(df, by, n_rows="count(1)"), schema_findings
            )
        else:
            report_df = self._checked(df, by, schema_findings)
        return ValidationReport(materialize(report_df), tuple(by))

    @staticmethod
    def _stopped(group_counts: DataFrame, findings: list[str]) -> DataFrame:
        return extend(
            group_counts, positive_rate="double(NULL)", findings=present(findings)
        )

    def _type_findings(self, df: DataFrame, by: Sequence[str]) -> list[DataFrame]:
        """Return type mismatch findings per group. Data is scanned only if the schema has a mismatch."""
        findings = []
        for feature in self.contract.features:
            data_type = df.schema[feature.name].dataType
            name = literal(feature.name)
            if feature.is_numeric and not isinstance(data_type, NumericType):
                failed_casts = f"count_if({quote_identifier(feature.name)} IS NOT NULL AND {feature.value()} IS NULL)"
                message = "%s is not numeric, and %s of its values are no numbers"
                findings.append(
                    _finding_expr("types.numeric", name, message, n_found=failed_casts)
                )
            elif not feature.is_numeric and isinstance(
                data_type, (NumericType, BooleanType)
            ):
                findings.append(
                    _finding_expr("types.categorical", name, "%s is not text")
                )
        return [summarize(df, by, findings=present(findings))] if findings else []

    def _column_statistics(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Compute statistics per group and column, with duplicate-row statistics under the name '*'."""
        target = self.contract.target
        features = [
            *self.contract.features,
            *([target.as_feature()] if self.require_target else []),
        ]
        positive_expr = f"int({target.is_positive()})" if self.require_target else "0"
        (counts, n_counts), duplicate_stats = run_concurrently(
            df.sparkSession,
            lambda: materialize_with_count(
                value_counts(df, features, by, n_positive=("sum", positive_expr))
            ),
            lambda: materialize(
                duplicates(
                    df, [c for c in self.contract.columns if c in df.columns], by
                )
            ),
        )
        is_target = f"feature = {literal(target.name)}"
        negative_expr = f"IF({is_in('level', [target.negative])}, n, 0)"
        profile_df = extend(
            _profile_values(
                counts, features, by, n_positive="n_positive", n_negative=negative_expr
            ),
            n_classes="int(n_positive > 0) + int(n_negative > 0)",
            positive_rate=f"IF({is_target} AND n_positive > 0 AND n_negative > 0, n_positive / n_rows, NULL)",
        )
        feature_counts = counts.filter(
            f"NOT {is_target} AND {literal(self.require_target and self.check_leakage)}"
        )
        auc_df = _compute_univariate_auc(feature_counts, n_counts, by, self.limits)
        return full_outer_join(
            [*by, "feature"], profile_df, extend(duplicate_stats, feature="'*'"), auc_df
        )

    def _checked(
        self, df: DataFrame, by: Sequence[str], schema_findings: list[str]
    ) -> DataFrame:
        column_stats = self._column_statistics(df, by)
        column_stats = extend(
            column_stats,
            findings=_column_findings_expr(self.contract.target, self.limits),
        )
        leakage_finding = _finding_expr(
            "leakage.univariate_auc",
            "feature",
            "%1$s alone reaches an AUC of %3$s",
            "leaks",
            "1",
            "auc",
        )
        group_stats = summarize(
            union_by_name(column_stats, *self._type_findings(df, by)),
            by,
            **{
                name: f"max({name})"
                for name in (
                    "n_rows",
                    "positive_rate",
                    "duplicate_rows",
                    "duplicate_rate",
                )
            },
            columns=f"sort_array(collect_list(struct({', '.join(_COLUMN_STATISTICS)})) FILTER (WHERE feature != '*'))",
            findings=f"concat(CAST({present(schema_findings)} AS {_FINDINGS_TYPE}), flatten(collect_list(findings)))",
            leaks=f"collect_list({leakage_finding})",
        )
        has_error = f"exists(findings, found -> found.severity = '{ERROR}')"
        return extend(
            group_stats,
            findings=f"sort_array(IF({has_error}, findings, concat(findings, leaks)))",
        ).drop("leaks")

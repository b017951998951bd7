"""Validation and scoring of JSON requests of the form ``{"records": [{feature: value, ...}, ...]}``.

Each call is processed as a single row, so request bodies are parsed in their input partition without
a shuffle. All validation rules come from the contract.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from sparkmon.contract import Contract, Feature
from sparkmon.functions import documents, text
from sparkmon.functions.sql import (
    array,
    quote_identifier,
    quote_identifiers,
    let,
    literal,
    present,
    struct,
)
from sparkmon.operators.estimators import FittedModel
from sparkmon.operators.grouping import extend, union_by_name, summarize
from sparkmon.operators.scoring import (
    VERSION_KEY,
    ModelCatalog,
    is_version,
    add_predictions,
)
from sparkmon.session import materialize

MAX_BATCH_SIZE = 512
MAX_REPORTED_VIOLATIONS = 20

# HTTP status code for each call outcome.
STATUS_CODES = {
    "accepted": 200,
    "payload_too_large": 413,
    "validation_error": 422,
    "model_not_loaded": 503,
}

_CALL_COLUMNS = ["call_id", "request_id", "received_at", *VERSION_KEY]


def _add_column_with_pushdown_barrier(
    df: DataFrame, name: str, expression: str
) -> DataFrame:
    """Add an expensive column through a generator so predicate pushdown cannot duplicate its evaluation."""
    return df.selectExpr("*", f"explode(array({expression})) AS {name}")


def _build_fast_path_regex(contract: Contract) -> str:
    """Build a regex for strict JSON whose records contain only features, as integers and unescaped strings."""
    ws = r"[ \t\r\n]*+"
    value_patterns = (
        (contract.numeric, "(?:0|-?[1-9][0-9]{0,14}+)"),
        (contract.categorical, r'"[^"\\\x00-\x1f]*+"'),
    )
    member_patterns = [
        f"(?:{'|'.join(re.escape(json.dumps(f.name)) for f in features)}){ws}:{ws}{value_pattern}"
        for features, value_pattern in value_patterns
        if features
    ]
    member = f"{ws}(?:{'|'.join(member_patterns)}){ws}"
    record = rf"{ws}\{{{member}(?:,{member}){{{len(contract.features) - 1}}}+\}}{ws}"
    return rf'{ws}\{{{ws}"records"{ws}:{ws}\[{record}(?:,{record})*+\]{ws}\}}{ws}'


def _parse_request_bodies(calls: DataFrame, contract: Contract) -> DataFrame:
    """Parse each request body, using the fast path where possible.

    Most bodies take the fast path and are parsed directly into typed records in ``plain``. The rest fall
    back to much slower parsing that preserves JSON types: it populates ``members``, and ``elements`` with
    each record as a map, or null if the record is not an object.
    """
    schema = f"records array<{_feature_struct_type(contract)}>"
    typed_records = f"IF({text.matches('body', _build_fast_path_regex(contract))}, from_json(body, {literal(schema)}).records, NULL)"
    has_all_features = " AND ".join(
        f"record.{name} IS NOT NULL" for name in quote_identifiers(contract.names)
    )
    fast_path_expr = let(
        "typed",
        typed_records,
        f"IF(forall(typed, record -> {has_all_features}), typed, NULL)",
    )
    parsed_df = _add_column_with_pushdown_barrier(calls, "plain", fast_path_expr)
    parsed_df = documents.with_json_object(
        parsed_df, "IF(plain IS NULL, body, NULL)", "members"
    )
    return _add_column_with_pushdown_barrier(
        parsed_df,
        "elements",
        "try_cast(members['records'] AS array<map<string, variant>>)",
    )


def _feature_struct_type(contract: Contract) -> str:
    return f"struct<{', '.join(f'{quote_identifier(f.name)}: {f.sql_type}' for f in contract.features)}>"


def _field_expr(feature: Feature) -> str:
    return f"element[{literal(feature.name)}]"


def _typed_value_expr(feature: Feature, numeric_pattern: str) -> str:
    """Return SQL for a feature's value, or null if mistyped. Strings matching the pattern count as numbers."""
    value = _field_expr(feature)
    if not feature.is_numeric:
        return documents.as_string(value)
    is_castable = f"{documents.is_number(value)} OR {text.matches(documents.as_string(value), numeric_pattern)}"
    return f"IF({is_castable}, try_cast({value} AS double), NULL)"


def _violation_type_expr(feature: Feature, value: str) -> str:
    """Return SQL for a typed value's violation type, which is null if the value is valid."""
    if not feature.is_numeric:
        return f"IF({feature.admits(value)}, NULL, 'unknown_level')"
    return f"""CASE
        WHEN {value} IS NULL OR {value} != rint({value}) THEN 'not_integer'
        WHEN {feature.below(value)} THEN 'below_minimum'
        WHEN {feature.above(value)} THEN 'above_maximum'
        WHEN abs({value}) = double('inf') THEN 'not_integer' END"""


def _violation_struct(index: str, field: str, violation: str) -> str:
    return struct(
        {
            "record_index": f"int({index})",
            "field": f"string({field})",
            "violation": violation,
        }
    )


def _checked(calls: DataFrame, contract: Contract) -> DataFrame:
    """Add typed ``records`` and their ``violations``, ordered by record, then feature, then extra key."""
    values = struct(
        {f.name: _typed_value_expr(f, text.DIGITS) for f in contract.features}
    )
    violation_types = {
        f.name: _violation_type_expr(f, f"record.{quote_identifier(f.name)}")
        for f in contract.features
    }
    feature_violations = array(
        _violation_struct(
            "i",
            literal(name),
            f"IF(array_contains(keys, {literal(name)}), {violation_type}, 'missing')",
        )
        for name, violation_type in violation_types.items()
    )
    extra_keys = f"sort_array(array_except(keys, {literal(contract.names)}))"
    violations_expr = f"""IF(keys IS NULL,
        array({_violation_struct('i', 'NULL', literal('not_object'))}),
        concat(
            filter({feature_violations}, found -> found.violation IS NOT NULL),
            transform({extra_keys}, key -> {_violation_struct('i', 'key', literal('extra_field'))})))"""
    record_violations = let(
        "keys",
        f"IF(plain IS NULL, map_keys(elements[i]), {literal(contract.names)})",
        violations_expr,
    )
    is_valid = " AND ".join(
        f.admits(f"record.{quote_identifier(f.name)}") for f in contract.features
    )
    call_violations = f"""CASE
        WHEN forall(plain, record -> {is_valid}) THEN array()
        WHEN plain IS NOT NULL OR (size(members) = 1 AND size(elements) > 0)
            THEN flatten(transform(records, (record, i) -> {record_violations}))
        ELSE array({_violation_struct('NULL', 'NULL', literal('bad_body'))}) END"""
    records_expr = f"coalesce(plain, transform(elements, element -> {values}))"
    typed_df = _add_column_with_pushdown_barrier(
        _parse_request_bodies(calls, contract), "records", records_expr
    )
    return _add_column_with_pushdown_barrier(typed_df, "violations", call_violations)


def violations(calls: DataFrame, contract: Contract) -> DataFrame:
    """Return one row for each of a call's first 20 violations, with the call's total violation count."""
    exploded_df = _checked(calls, contract).selectExpr(
        "call_id",
        "bigint(size(violations)) AS n_violations",
        f"posexplode(slice(violations, 1, {MAX_REPORTED_VIOLATIONS})) AS (place, found)",
    )
    return exploded_df.selectExpr(
        "call_id", "place + 1 AS violation_no", "found.*", "n_violations"
    ).distinct()


def records(calls: DataFrame, contract: Contract) -> DataFrame:
    """Flatten every JSON object record, valid or not, into the contract's columns. Mistyped values become null."""
    values = struct(
        {f.name: _typed_value_expr(f, text.PLAIN_DECIMAL) for f in contract.features}
    )
    records_expr = f"coalesce(plain, transform(elements, element -> IF(element IS NULL, NULL, {values})))"
    records_df = _parse_request_bodies(calls, contract).selectExpr(
        "call_id", f"posexplode({records_expr}) AS (record_index, record)"
    )
    return (
        records_df.filter("record IS NOT NULL")
        .select("call_id", "record_index", "record.*")
        .distinct()
    )


def validate_batch_schema(calls: DataFrame, contract: Contract) -> DataFrame:
    """Validate each batch as a table, reporting empty batches, missing or extra columns, and type mismatches."""

    def finding_struct(check: str, column: str, n_uncoercible: str = "NULL") -> str:
        count = f"bigint({n_uncoercible})"
        return struct(
            {
                "check_name": literal(check),
                "column_name": column,
                "n_uncoercible": count,
            }
        )

    def type_mismatch_expr(feature: Feature) -> str:
        value = _field_expr(feature)
        name = literal(feature.name)
        is_not_null = f"{value} IS NOT NULL AND NOT is_variant_null({value})"

        def any_value_matches(condition: str) -> str:
            return f"exists(elements, element -> {is_not_null} AND {condition})"

        is_not_number = f"NOT {documents.is_number(value)}"
        if feature.is_numeric:
            is_not_decimal = (
                f"{text.matches(documents.as_string(value), text.DECIMAL)} IS NOT TRUE"
            )
            n_uncoercible = f"size(filter(elements, element -> {is_not_null} AND {is_not_number} AND {is_not_decimal}))"
            return f"IF({any_value_matches(is_not_number)}, {finding_struct('types.numeric', name, n_uncoercible)}, NULL)"
        is_categorical = f"{any_value_matches(is_not_number)} AND {any_value_matches(f'NOT {documents.is_boolean(value)}')}"
        return f"IF({any_value_matches('TRUE')} AND NOT ({is_categorical}), {finding_struct('types.categorical', name)}, NULL)"

    batches_df = _parse_request_bodies(calls, contract).filter(
        "forall(elements, element -> element IS NOT NULL)"
    )
    batches_df = extend(
        batches_df,
        keys="array_distinct(flatten(transform(elements, element -> map_keys(element))))",
    )
    missing_cols = f"array_except({literal(contract.names)}, keys)"
    extra_cols = f"array_except(keys, {literal(contract.columns)})"
    findings = f"""IF(size(elements) = 0, array({finding_struct('data.empty', literal('*'))}), concat(
        transform({missing_cols}, key -> {finding_struct('schema.missing_columns', 'key')}),
        transform({extra_cols}, key -> {finding_struct('schema.unexpected_columns', 'key')}),
        IF(size({missing_cols}) = 0, {present(type_mismatch_expr(f) for f in contract.features)}, array())))"""
    return batches_df.selectExpr("call_id", f"inline({findings})").distinct()


@dataclass(frozen=True)
class ModelAssignment:
    """Calls tagged with their assigned model version, the available ``models``, and the ``fitted`` subset."""

    calls: DataFrame
    models: ModelCatalog
    fitted: Mapping[tuple[str, str], FittedModel]


def _add_fitted_model_scores(
    handled_df: DataFrame, fitted: Mapping[tuple[str, str], FittedModel]
) -> DataFrame:
    """Fill in probabilities for calls assigned to fitted models, which require one row per record."""
    handled_df = materialize(handled_df)
    records_df = handled_df.selectExpr(
        "call_id", *VERSION_KEY, "posexplode(scored) AS (record_index, record)"
    )
    records_df = records_df.select(
        "call_id", *VERSION_KEY, "record_index", "record.values.*"
    )
    scored_df = union_by_name(
        *(
            model.score(records_df.filter(is_version(*version)))
            for version, model in fitted.items()
        )
    )
    call_scores_df = summarize(
        scored_df,
        ["call_id"],
        scores="sort_array(collect_list(struct(record_index, probability)))",
    )
    merged_scores = "zip_with(scored, scores, (record, score) -> struct(record.values, score.probability))"
    return extend(
        handled_df.join(call_scores_df, "call_id", "left"),
        scored=f"coalesce({merged_scores}, scored)",
    ).drop("scores")


@dataclass(frozen=True)
class RequestHandler:
    """Determines each call's outcome and scores accepted calls, in both batch and streaming jobs.

    ``line_up`` resolves the models for a batch of calls. Linear models score a call without exploding its records.
    """

    contract: Contract
    line_up: Callable[[DataFrame], ModelAssignment]
    max_batch_size: int = MAX_BATCH_SIZE

    def schema(self) -> str:
        """Return the output schema of :meth:`handle` as a DDL string."""
        return f"""call_id bigint, request_id string, received_at timestamp, model_name string,
            model_version string, status_code int, outcome string, n_records int,
            scored array<struct<values: {_feature_struct_type(self.contract)}, probability: double>>,
            failed_version string, body string, n_violations bigint,
            violations array<struct<record_index: int, field: string, violation: string>>"""

    def handle(self, calls: DataFrame) -> DataFrame:
        """Return each call's ``outcome``, deduplicated by ``call_id``. Any invalid record rejects the whole call.

        Accepted calls include their ``scored`` records; rejected calls include their body and violations.
        """
        assignment = self.line_up(extend(calls, failed_version="string(NULL)"))
        outcomes_df = extend(
            assignment.models.with_model(_checked(assignment.calls, self.contract)),
            outcome=f"""CASE
                WHEN size(violations) > 0 THEN 'validation_error'
                WHEN size(records) > {self.max_batch_size} THEN 'payload_too_large'
                WHEN model IS NULL THEN 'model_not_loaded'
                ELSE 'accepted' END""",
        )
        status_cases = " ".join(
            f"WHEN '{outcome}' THEN {code}" for outcome, code in STATUS_CODES.items()
        )
        probability = assignment.models.probability(
            lambda feature: f"record.{quote_identifier(feature.name)}"
        )
        scored_expr = f"transform(records, record -> {struct({'values': 'record', 'probability': probability})})"
        handled_df = outcomes_df.selectExpr(
            *_CALL_COLUMNS,
            f"CASE outcome {status_cases} END AS status_code",
            "outcome",
            "IF(outcome = 'validation_error', NULL, size(records)) AS n_records",
            f"IF(outcome = 'accepted', {scored_expr}, NULL) AS scored",
            "failed_version",
            "IF(outcome = 'accepted', NULL, body) AS body",
            "bigint(size(violations)) AS n_violations",
            f"slice(violations, 1, {MAX_REPORTED_VIOLATIONS}) AS violations",
        )
        delivery_number = (
            "row_number() OVER (PARTITION BY call_id ORDER BY received_at)"
        )
        handled_df = (
            extend(handled_df, delivery=delivery_number)
            .filter("delivery = 1")
            .drop("delivery")
        )
        return (
            _add_fitted_model_scores(handled_df, assignment.fitted)
            if assignment.fitted
            else handled_df
        )

    def predictions(self, handled_df: DataFrame) -> DataFrame:
        """Return one prediction per accepted record, with its features, timestamp and model version."""
        records_df = handled_df.selectExpr(
            *_CALL_COLUMNS, "n_records", "posexplode(scored) AS (record_index, record)"
        )
        records_df = records_df.selectExpr(
            *(
                "call_id",
                "record_index",
                "request_id",
                "received_at AS ts",
                *VERSION_KEY,
            ),
            *("n_records AS batch_size", "record.probability", "record.values.*"),
        )
        return add_predictions(records_df, self.contract)

    @staticmethod
    def accepted(handled_df: DataFrame) -> DataFrame:
        return handled_df.filter("outcome = 'accepted'").drop(
            "body", "n_violations", "violations"
        )

    @staticmethod
    def rejected(handled_df: DataFrame) -> DataFrame:
        return handled_df.filter("outcome != 'accepted'").drop("scored")

    def events(self, handled_df: DataFrame) -> DataFrame:
        """Return one service event per rejected call and one per model version whose reload failed."""
        detail = f"""CASE outcome
            WHEN 'validation_error'
                THEN format_string('%d violations, the first: %s', n_violations, to_json(get(violations, 0)))
            WHEN 'payload_too_large' THEN format_string('%d records, at most {self.max_batch_size} allowed', n_records)
            ELSE format_string('version %s is not registered or cannot be loaded', model_version) END"""
        rejections_df = self.rejected(handled_df).selectExpr(
            *quote_identifiers(["call_id", "request_id", "model_name", "status_code"]),
            "received_at AS ts",
            "outcome AS kind",
            f"{detail} AS detail",
        )
        failed_reloads_df = summarize(
            handled_df.filter("failed_version IS NOT NULL"),
            ["model_name", "failed_version"],
            ts="min(received_at)",
            kind="'model_reload_failed'",
            detail="format_string('version %s cannot be loaded', failed_version)",
        )
        return union_by_name(rejections_df, failed_reloads_df.drop("failed_version"))

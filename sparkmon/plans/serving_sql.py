"""DuckDB SQL equivalents of the serving jobs."""

from sparkmon.income import INCOME_CONTRACT
from sparkmon.plans.common_sql import (
    ALLOWED,
    DECIMAL,
    NUMERIC,
    VALID_FEATURE_RECORD_IDS,
    PLAIN_DECIMAL,
    scores,
)

_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"
_PREDICTION_COLUMNS = "(probability >= 0.5)::INT AS prediction, ['<=50K', '>50K'][prediction + 1] AS label"


def _typed_value_expr(name: str) -> str:
    type_expr = f"json_type(record, '$.{name}')"
    text_expr = f"(record ->> '$.{name}')"
    if name not in NUMERIC:
        return f"IF({type_expr} = 'VARCHAR', {text_expr}, NULL) AS {name}"
    is_numeric = (
        f"{type_expr} IN {_NUMBER_TYPES} OR {text_expr} SIMILAR TO '{PLAIN_DECIMAL}'"
    )
    return f"IF({is_numeric}, try_cast({text_expr} AS DOUBLE), NULL) AS {name}"


REQUESTS = f"""
calls AS (
    SELECT *, IF(json_type(doc, '$.records') = 'ARRAY', json_extract(doc, '$.records[*]'), NULL) AS records,
        coalesce(len(json_keys(doc)) = 1 AND len(records) > 0, false) AS well_formed
    FROM (SELECT DISTINCT *, IF(json_valid(body), body, NULL) AS doc FROM predict_calls)),
elements AS (
    SELECT call_id, well_formed, (generate_subscripts(records, 1) - 1)::INT AS record_index, unnest(records) AS record
    FROM calls),
objects AS (SELECT * FROM elements WHERE json_type(record) = 'OBJECT'),
typed AS (SELECT call_id, record_index, {', '.join(map(_typed_value_expr, INCOME_CONTRACT.names))} FROM objects),
record_keys AS (SELECT call_id, well_formed, record_index, unnest(json_keys(record)) AS name FROM objects),
fields AS (
    SELECT * EXCLUDE (record), json_type(record, '$.' || feature) AS json_kind, record ->> ('$.' || feature) AS level,
        IF(json_kind IN {_NUMBER_TYPES} OR level SIMILAR TO '[0-9]+', try_cast(level AS DOUBLE), NULL) AS number
    FROM (SELECT *, unnest({INCOME_CONTRACT.names}) AS feature FROM objects) JOIN feature_specs USING (feature)),
faults(call_id, record_index, place, field, violation) AS (
    SELECT call_id, NULL::INT, 0, NULL::TEXT, 'bad_body' FROM calls WHERE NOT well_formed
    UNION SELECT call_id, record_index, 0, NULL, 'not_object'
        FROM elements WHERE well_formed AND json_type(record) IS DISTINCT FROM 'OBJECT'
    UNION SELECT call_id, record_index, 13, name, 'extra_field'
        FROM record_keys WHERE well_formed AND name NOT IN (SELECT feature FROM feature_specs)
    UNION SELECT call_id, record_index, ordinal, feature, CASE
            WHEN json_kind IS NULL THEN 'missing'
            WHEN kind = 'categorical' THEN IF(json_kind = 'VARCHAR' AND {ALLOWED}, NULL, 'unknown_level')
            WHEN number IS NULL OR number <> floor(number) THEN 'not_integer'
            WHEN number < minimum THEN 'below_minimum'
            WHEN number > maximum THEN 'above_maximum' END AS violation
        FROM fields WHERE well_formed AND violation IS NOT NULL),
statuses AS (
    SELECT calls.*, len(records)::INT AS n_records, CASE
        WHEN call_id IN (SELECT call_id FROM faults) THEN 422
        WHEN len(records) > 512 THEN 413 WHEN intercept IS NULL THEN 503 ELSE 200 END AS status_code
    FROM calls LEFT JOIN model_versions USING (model_name, model_version)),
accepted AS (SELECT * EXCLUDE (body, doc, records) FROM statuses JOIN typed USING (call_id) WHERE status_code = 200),
logged AS (SELECT *, {_PREDICTION_COLUMNS} FROM accepted NATURAL JOIN {scores('accepted', 'call_id, record_index')})"""

SCORE_REQUESTS = f"""
WITH {REQUESTS}
SELECT call_id, record_index, request_id, model_name, model_version,
    n_records AS batch_size, probability, prediction, label
FROM logged"""

REQUEST_VIOLATIONS = f"""
WITH {REQUESTS}
SELECT call_id, (row_number() OVER (PARTITION BY call_id ORDER BY record_index, place, field))::INT AS violation_no,
    record_index, field, violation, count(*) OVER (PARTITION BY call_id) AS n_violations
FROM faults QUALIFY violation_no <= 20"""

REQUEST_RECORDS = f"WITH {REQUESTS} SELECT * FROM typed"

BATCH_STRUCTURE_FINDINGS = f"""
WITH {REQUESTS},
columns AS (
    SELECT call_id, feature, kind, count(json_kind) > 0 AS present, count(*) FILTER (json_kind <> 'NULL') AS n,
        count(*) FILTER (json_kind IN {_NUMBER_TYPES}) AS numbers, count(*) FILTER (json_kind = 'BOOLEAN') AS booleans,
        count(*) FILTER (json_kind = 'VARCHAR' AND level SIMILAR TO '{DECIMAL}') AS decimals
    FROM fields GROUP BY ALL),
complete AS (SELECT * FROM columns QUALIFY bool_and(present) OVER (PARTITION BY call_id)),
findings(call_id, check_name, column_name, n_uncoercible) AS (
    SELECT call_id, 'data.empty', '*', NULL::BIGINT FROM calls WHERE len(records) = 0
    UNION SELECT call_id, 'schema.missing_columns', feature, NULL FROM columns WHERE NOT present
    UNION SELECT call_id, 'schema.unexpected_columns', name, NULL FROM record_keys
        WHERE name NOT IN {tuple(INCOME_CONTRACT.columns)}
    UNION SELECT call_id, 'types.numeric', feature, n - numbers - decimals
        FROM complete WHERE kind = 'numeric' AND n > numbers
    UNION SELECT call_id, 'types.categorical', feature, NULL
        FROM complete WHERE kind = 'categorical' AND n > 0 AND n IN (numbers, booleans))
SELECT * FROM findings
WHERE call_id NOT IN (SELECT call_id FROM elements WHERE json_type(record) IS DISTINCT FROM 'OBJECT')"""

BATCH_SCORE = f"""
WITH offered AS (
    SELECT *, 'income-core' AS model_name, '3' AS model_version, record_id IN {VALID_FEATURE_RECORD_IDS} AS accepted FROM respondents)
SELECT record_id, model_name, model_version, accepted, probability, {_PREDICTION_COLUMNS}
FROM offered NATURAL LEFT JOIN {scores('offered WHERE accepted', 'record_id')}"""

"""DuckDB SQL equivalents of the ingestion jobs."""

from sparkmon.plans.common_sql import ASCII_SPACE

VERIFY_RAW_FILES = """
SELECT file_name,
    CASE WHEN content IS NULL THEN 'missing' WHEN sha256(content) = pinned_sha256 THEN 'ok'
        ELSE 'mismatch' END AS status,
    sha256(content) AS observed_sha256, strlen(content) AS n_bytes
FROM census_files"""

_DATA_LINES = f"""(
    SELECT *, [trim(cell, {ASCII_SPACE}) FOR cell IN string_split(line, ',')] AS f
    FROM (
        SELECT file_name, role, intact, unnest(lines[IF(role = 'test', 2, 1):]) AS line
        FROM (SELECT *, sha256(content) = pinned_sha256 AS intact,
            string_split(content, chr(10)) AS lines FROM census_files))
    WHERE trim(split_part(line, ',', 1), {ASCII_SPACE}) <> '')"""


def _integer_field_expr(field_index: int) -> str:
    return f"try_cast(regexp_extract(f[{field_index}], '^[+-]?[0-9]+$') AS BIGINT)"


def _optional_field_expr(field_index: int) -> str:
    return f"coalesce(nullif(f[{field_index}], '?'), '__missing__')"


INGEST_CENSUS_FILES = f"""
SELECT file_name, role, {_integer_field_expr(1)} AS age, {_optional_field_expr(2)} AS workclass, {_integer_field_expr(5)} AS education_num,
    f[6] AS marital_status, {_optional_field_expr(7)} AS occupation, f[8] AS relationship, f[9] AS race, f[10] AS sex,
    {_integer_field_expr(11)} AS capital_gain, {_integer_field_expr(12)} AS capital_loss, {_integer_field_expr(13)} AS hours_per_week,
    {_optional_field_expr(14)} AS native_country, rtrim(f[15], '.') AS income
FROM {_DATA_LINES} WHERE intact AND len(f) = 15"""

DATASET_VERSION = f"""
SELECT 'ingest-2-' || left(sha256(concat(
        '{{"dropped": ["fnlwgt", "education"], "files": {{',
        string_agg(to_json(file_name) || ': "' || sha256(content) || '"', ', ' ORDER BY file_name),
        '}}, "logic": "ingest-2", "missing_category": "__missing__"}}')), 12) AS dataset_id,
    count(*) AS n_files,
    (SELECT count(*) FROM {_DATA_LINES} WHERE role = 'development') AS n_development,
    (SELECT count(*) FROM {_DATA_LINES} WHERE role = 'test') AS n_test
FROM census_files WHERE content IS NOT NULL"""

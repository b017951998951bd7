"""DuckDB reference queries for the dataset jobs that do not use random sampling or hashing."""

from sparkmon.plans.common_sql import DEVELOPMENT, FEATURES

HOLDOUT_OVERLAP = f"""
WITH development AS (SELECT json_array({FEATURES})::TEXT AS vector, income FROM {DEVELOPMENT}),
test AS (SELECT json_array({FEATURES})::TEXT AS vector, income FROM respondents WHERE role = 'test')
SELECT * EXCLUDE (seen_rows), shared_vectors / greatest(test_rows, 1) AS shared_vector_rate,
    seen_rows / greatest(test_rows, 1) AS seen_row_rate
FROM (SELECT
    (SELECT count(*) FROM development) AS development_rows,
    (SELECT count(*) FROM test) AS test_rows,
    (SELECT count(*) FROM (SELECT vector FROM development INTERSECT SELECT vector FROM test)) AS shared_vectors,
    (SELECT count(*) FROM (FROM development INTERSECT FROM test)) AS shared_full_rows,
    (SELECT count(*) FROM test WHERE vector IN (SELECT vector FROM development)) AS seen_rows)"""

"""Schemas and batch and streaming readers for the service's tables."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmon.contract import Contract
from sparkmon.income import INCOME, INCOME_CONTRACT


def feature_columns(numeric_type: str) -> str:
    return ", ".join(
        f"{f.name} {numeric_type if f.is_numeric else 'string'}"
        for f in INCOME_CONTRACT.features
    )


SCHEMAS = {
    "feature_specs": """feature string, ordinal int, kind string, minimum double, maximum double,
        allowed array<string>, allows_missing boolean, bucket_edges array<double>""",
    "model_versions": """model_name string, model_version string, created_at timestamp, intercept double,
        terms array<struct<feature: string, level: string, weight: double>>,
        tags array<struct<key: string, value: string>>""",
    "registry_actions": """action_id bigint, model_name string, action string, target_version string,
        started_at timestamp, ended_at timestamp""",
    "census_files": "file_name string, role string, pinned_sha256 string, content string",
    "respondents": f"record_id bigint, extract_id bigint, role string, {feature_columns('bigint')}, income string",
    "predict_calls": """call_id bigint, request_id string, received_at timestamp, model_name string,
        model_version string, body string""",
    "predictions": f"""id bigint, request_id string, ts timestamp, model_name string, model_version string,
        probability double, prediction int, latency_ms double, batch_size int, {feature_columns('double')}""",
    "outcomes": "outcome_id bigint, prediction_id bigint, income string, observed_at timestamp",
    "request_log": """log_id bigint, request_id string, model_name string, endpoint string, method string,
        status_code int, error_type string, started_at timestamp, ended_at timestamp, batch_size int,
        model_version string, load_run bigint, load_scenario string, warmup boolean""",
    "service_events": """id bigint, ts timestamp, model_name string, request_id string, kind string,
        status_code int, detail string""",
    "training_runs": """run_id string, experiment string, run_name string, estimator string, status string,
        start_time timestamp, random_state int, dataset_version string, params string, train_rows bigint,
        validation_roc_auc double,
        evidence struct<n_drifted: int, n_schema_failures: int, forced: boolean, fit_error: string,
            validation_errors: int, candidate_auc: double, incumbent_auc: double, candidate_p50_ms: double,
            incumbent_p50_ms: double, candidate_p95_ms: double, incumbent_p95_ms: double>""",
    "result_files": "path string, study string, kind string, content string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with the schema inferred from its files, for checks that must detect schema mismatches."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream of its existing and newly arriving Parquet files."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a path to a single file, but accepts a glob pattern that matches it.
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(data_dir))
    return reader.parquet(f"{escaped_dir}/{name}[.]parquet")


def read_contract(spark: SparkSession, data_dir: str) -> Contract:
    """Build the income contract from the bounds and categorical levels in the feature_specs table."""
    return Contract.from_table(read_table(spark, data_dir, "feature_specs"), INCOME)


def list_input_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``uri`` of every input file of a scan, including zero-byte files, which produce no rows."""
    spark = scan_df.sparkSession
    uris = Column(
        spark._jvm.org.apache.spark.sql.functions.lit(scan_df._jdf.inputFiles())
    )
    return spark.range(1).select(F.explode(uris).alias("uri"))


def uri_segment(uri: str, index: int | str = -1) -> str:
    """Return a SQL expression for the decoded URI segment at ``index``. Negative indices count from the end."""
    return f"url_decode(replace(element_at(split({uri}, '/'), {index}), '+', '%2B'))"


def repartition_small_scan(scan_df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores to parallelize expensive row parsing.

    A scan larger than 64 MB, or with more partitions than cores, is returned without a shuffle.
    """
    n_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        int(str(scan_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= 64 << 20
    )
    return (
        scan_df.repartition(n_cores)
        if is_small and scan_df.rdd.getNumPartitions() <= n_cores
        else scan_df
    )

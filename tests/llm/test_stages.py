from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from sparkmon.llm.stages import run_stages
from sparkmon.session import materialize
from tests.llm.made_up import bag


def make_filter_stage(name: str, condition: str, calls: list[str]):
    def stage(spark, docs, data_dir):
        calls.append(name)
        return docs.filter(condition)

    return name, stage


def test_rerun_resumes_from_failed_stage(spark, tmp_path):
    calls = []
    even_stage = make_filter_stage("even", "id % 2 = 0", calls)
    small_stage = make_filter_stage("small", "id < 5", calls)
    with pytest.raises(PySparkException):
        run_stages(
            [
                even_stage,
                make_filter_stage("small", "assert_true(id < 5) IS NULL", calls),
            ],
            spark.range(10),
            "in",
            tmp_path,
        )
    output_paths = run_stages(
        [even_stage, small_stage], spark.range(10), "in", tmp_path
    )
    assert bag(spark.read.parquet(output_paths["small"])) == bag(spark.range(0, 5, 2))
    assert (
        run_stages([even_stage, small_stage], spark.range(10), "in", tmp_path)
        == output_paths
    )
    assert calls == ["even", "small", "small"]


def test_stage_output_is_not_reused_when_input_changes(spark, tmp_path):
    calls = []
    even_stage = make_filter_stage("even", "id % 2 = 0", calls)
    small_stage = make_filter_stage("small", "id < 5", calls)
    run_stages([even_stage, small_stage], spark.range(10), "in", tmp_path)
    assert (
        spark.read.parquet(
            run_stages([small_stage], spark.range(10), "in", tmp_path)["small"]
        ).count()
        == 5
    )
    assert (
        spark.read.parquet(
            run_stages([even_stage, small_stage], spark.range(0), "other", tmp_path)[
                "small"
            ]
        ).count()
        == 0
    )


def test_intermediate_tables_are_deleted_before_next_stage(spark):
    files = []

    def materialize_stage(spark, docs, data_dir):
        assert not any(file.exists() for file in files)
        materialized_df = materialize(docs)
        files.extend(Path(urlparse(uri).path) for uri in materialized_df.inputFiles())
        return materialized_df

    output_paths = run_stages(
        [("one", materialize_stage), ("two", materialize_stage)], spark.range(10), "in"
    )
    assert files and spark.read.parquet(output_paths["two"]).count() == 10

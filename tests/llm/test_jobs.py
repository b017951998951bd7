from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from sparkmon.llm import jobs, jobs_sql
from sparkmon.session import materialize
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    bag,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.llm.test_line_dedup import make_corpus
from tests.oracle import assert_same_rows

REPORT_SCHEMAS = {
    jobs.embedding_duplicates: "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    jobs.toxicity_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    jobs.shard_assignment: (
        "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int"
    ),
    jobs.repeated_lines: "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string",
    jobs.repeated_passages: "doc_id bigint, n_repeated_words bigint, n_removed_words bigint",
    jobs.simhash_duplicates: "doc_id bigint, fingerprint string, component_id bigint",
    jobs.packed_pieces: (
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    ),
    jobs.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
}


@pytest.mark.parametrize("job", REPORT_SCHEMAS, ids=lambda job: job.__name__)
def test_report_has_expected_schema_and_covers_all_input_ids(spark, small_dir, job):
    report = job(spark, small_dir)
    assert ", ".join(map(" ".join, report.dtypes)).startswith(REPORT_SCHEMAS[job])
    input_df = spark.read.parquet(
        f"{small_dir}/{'embeddings' if 'vec_id' in report.columns else 'documents'}.parquet"
    )
    assert {row[0] for row in report.collect()} == {
        row[0] for row in input_df.select(report.columns[0]).collect()
    }


def test_repeated_lines_match_reference_sql(spark, medium_dir, tmp_path):
    documents(spark, make_corpus()).write.parquet(str(tmp_path / "documents.parquet"))
    for folder, file_pattern in (
        (medium_dir, "documents.parquet"),
        (tmp_path, "documents.parquet/*.parquet"),
    ):
        with duckdb.connect() as connection:
            connection.read_parquet(f"{folder}/{file_pattern}").create_view("documents")
            expected = connection.sql(jobs_sql.REPEATED_LINES_SQL).to_arrow_table()
        assert_same_rows(jobs.repeated_lines(spark, str(folder)).toArrow(), expected)


def test_predicts_holdout_labels_without_leakage(spark, medium_dir, tmp_path):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    scores = materialize(jobs.toxicity_scores(spark, medium_dir))
    confusion = bag(
        scores.filter("held_out").join(labels, "doc_id"), "toxic", "predicted"
    )
    assert (
        confusion[1, 1] > 2 * confusion[1, 0] and confusion[0, 0] > 30 * confusion[0, 1]
    )

    jobs.read_documents(spark, medium_dir).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped_labels = labels.selectExpr(
        "doc_id", f"IF({jobs.HOLDOUT_FILTER}, 1 - toxic, toxic) AS toxic"
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert_same_rows(
        jobs.toxicity_scores(spark, str(tmp_path)).toArrow(), scores.toArrow()
    )


def test_each_stage_transforms_input_and_pipeline_matches_chained_stages(
    spark, medium_dir
):
    stage_dfs = [jobs.read_documents(spark, medium_dir)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], medium_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, non_toxic, trimmed, deduplicated, mixed, packed = map(bag, stage_dfs)
    assert (
        non_toxic < raw
        and deduplicated < trimmed
        and set(mixed) <= set(deduplicated)
        and max(mixed.values()) == 2
    )
    assert {row[0] for row in trimmed} == {
        row[0] for row in non_toxic
    } and trimmed != non_toxic
    assert all(n_chars == len(text) for _, text, _, _, n_chars in trimmed)
    assert bag(stage_dfs[-1].filter("piece = 0"), "doc_id") == bag(
        stage_dfs[-2], "doc_id"
    )
    assert bag(corpus_pipeline.run(spark, medium_dir)) == packed


def test_cli_reports_each_stage_and_rerun_is_idempotent(
    spark, small_dir, tmp_path, capsys
):
    reports = []
    for _ in range(2):
        corpus_pipeline.main([small_dir, "--out-dir", str(tmp_path)], spark)
        reports.append(
            [line.split("\t") for line in capsys.readouterr().out.splitlines()]
        )
    assert reports[0] == reports[1]
    assert [name for name, _, _ in reports[0]] == list(dict(corpus_pipeline.STAGES))
    assert (
        int(reports[0][-1][1])
        == corpus_pipeline.run(spark, small_dir, str(tmp_path)).count()
        > 0
    )


@pytest.mark.parametrize(
    "name, n_rows", list(zip(dict(corpus_pipeline.STAGES), (11, 11, 8, None, 11)))
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, small_dir, name, n_rows):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (8, generate_text(0, 60_000)),
        (9, generate_text(1, 30)),
        (9, generate_text(1, 30)),
        (None, generate_text(2, 30)),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows, lambda doc_id: "web" if doc_id else None)
    )
    result = stage(spark, docs, small_dir)
    if stage is jobs.pack_documents:
        result = result.filter("piece = 0")
    else:
        assert result.dtypes == docs.dtypes
        assert bag(result, "doc_id", "text") <= Counter(rows * 2)
    assert n_rows in (None, result.count())
    assert stage(spark, documents(spark, []), small_dir).collect() == []

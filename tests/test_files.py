"""Jobs that read real files from a folder or leave reports in one, run through the command line."""

import hashlib
import inspect
import json
from functools import wraps

import pytest

from sparkmon import cli
from sparkmon.cli import main
from sparkmon.plans import ingest, studies, traffic
from sparkmon.plans.evaluation import evaluate_stored_model
from sparkmon.plans.serving import ModelChoice
from sparkmon.sources import census
from tests.made_up import TABLES, collect_sorted_rows, write
from tests.oracle import JOBS, assert_same_rows


@pytest.fixture
def raw_dir(tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    for file in TABLES["census_files"]:
        if file["content"] is not None:
            (folder / file["file_name"]).write_bytes(file["content"].encode())
    return str(folder)


def _read_csv(spark, path, like):
    return spark.read.csv(
        str(path), like.schema, header=True, escape='"', enforceSchema=False
    )


@pytest.mark.parametrize(
    "job", [ingest.verify_raw_files, ingest.ingest_census_files, ingest.dataset_version]
)
def test_a_folder_of_raw_files_reads_like_the_table(spark, odd_dir, raw_dir, job):
    assert_same_rows(
        job(spark, odd_dir, raw_dir=raw_dir).toArrow(), job(spark, odd_dir).toArrow()
    )


def test_bytes_that_are_no_text_are_hashed_as_they_are(spark, tmp_path):
    content = b"\xff\xfe made-up bytes"
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "a+b%20.data").write_bytes(content)
    pin = {
        "file_name": "a+b%20.data",
        "role": "test",
        "pinned_sha256": hashlib.sha256(content).hexdigest(),
    }
    data_dir = write(tmp_path, census_files=[pin])
    assert (
        main(
            ["verify_raw_files", data_dir, "--raw-dir", f"{tmp_path}/raw", "--strict"],
            spark,
        )
        == 0
    )


def test_strict_verification_names_the_bad_files(spark, odd_dir, raw_dir, capsys):
    assert (
        main(["verify_raw_files", odd_dir, "--raw-dir", raw_dir, "--strict"], spark)
        == 1
    )
    assert "altered.data (mismatch), gone.data (missing)" in capsys.readouterr().err


def test_a_second_ingest_replaces_the_first(spark, odd_dir, tmp_path):
    assert [
        ingest.ingest_census_files(spark, odd_dir, tmp_path).count() for _ in range(2)
    ] == [469, 469]
    sizes = {
        name: spark.read.parquet(f"{tmp_path}/census/destination={name}").count()
        for name in census.COLUMNS
    }
    assert sizes == {"development": 406, "test": 63, "malformed_lines": 6, "files": 5}
    refused = spark.read.json(f"{tmp_path}/refused_files").collect()
    assert {row.file_name for row in refused} == {"altered.data", "gone.data"}
    assert (
        spark.read.json(f"{tmp_path}/dataset_version").first().logic_version
        == "ingest-2"
    )


def test_a_folder_of_result_files_is_summarised(spark, odd_dir, tmp_path):
    suffixes = {
        "load_test": "csv",
        "drift_trials": "csv",
        "drift_latency": "csv",
        "notes": "md",
    }
    for file in TABLES["result_files"]:
        path = (
            tmp_path
            / "results"
            / f"{file['path']}.{suffixes.get(file['kind'], 'json')}"
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(file["content"] or "")
    options = [
        "--results-dir",
        f"{tmp_path}/results",
        "--out-dir",
        str(tmp_path),
        "--result",
        f"{tmp_path}/result",
    ]
    assert main(["collect_results_summary", odd_dir, *options], spark) == 0
    from_table = studies.collect_results_summary(spark, odd_dir)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/result").toArrow(), from_table.toArrow()
    )
    written = [
        json.loads(line)
        for part in (tmp_path / "study_summaries").glob("part-*")
        for line in part.open()
    ]
    assert {row["study"]: row["best_rps"] for row in written} == {
        "one": 9.5,
        "two": None,
        "three": None,
    }


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (traffic.load_test_report, "load_test_report"),
        (studies.collect_evaluation_results, "evaluation_results"),
        (studies.retraining_outcome_rows, "retraining_outcomes"),
        (studies.serving_benchmarks, "serving_benchmarks"),
        (studies.trial_summary, "trial_summary"),
    ],
)
def test_csv_reports_read_back_as_they_were_returned(
    spark, odd_dir, tmp_path, job, name
):
    report = job(spark, odd_dir, tmp_path)
    assert_same_rows(
        _read_csv(spark, tmp_path / name, report).fillna("").toArrow(),
        report.fillna("").toArrow(),
    )


def test_unreadable_summaries_are_listed(spark, odd_dir, tmp_path):
    studies.collect_evaluation_results(spark, odd_dir, tmp_path)
    assert [
        row.study
        for row in spark.read.csv(f"{tmp_path}/unreadable_files", header=True).collect()
    ] == ["two"]


def test_switch_reports_include_overall_traffic(spark, odd_dir, tmp_path):
    report = traffic.switch_continuity_report(spark, odd_dir, tmp_path)
    assert spark.read.json(f"{tmp_path}/switch_traffic").count() == report.count()
    scoring = {
        row["log_id"] for row in TABLES["request_log"] if row["endpoint"] == "/predict"
    }
    assert sum(
        row["requests"]
        for row in collect_sorted_rows(spark.read.json(f"{tmp_path}/overall_traffic"))
    ) == len(scoring)


def test_the_evaluation_report_names_its_version_and_threshold(
    spark, odd_dir, tmp_path
):
    evaluate_stored_model(
        spark, odd_dir, tmp_path, model=ModelChoice(version="10"), threshold=0.0
    )
    for row in spark.read.json(f"{tmp_path}/evaluation_report").collect():
        assert (row.model_version, row.threshold, row.recall, row.tn) == ("10", 0, 1, 0)


def test_groups_of_settings_are_given_as_json(spark, odd_dir, tmp_path):
    options = [
        "--as-of",
        "2025-03-10T00:00:00+00:00",
        "--periods",
        '{"since": 0}',
        "--result",
        f"{tmp_path}/result",
    ]
    assert main(["monitoring_summary", odd_dir, *options], spark) == 0
    assert {
        row.period for row in spark.read.parquet(f"{tmp_path}/result").collect()
    } == {"since"}
    assert main(["numeric_psi", odd_dir, "--thresholds", '{"n_bins": 1}'], spark) == 1


def test_the_dataset_id_does_not_depend_on_its_chunks(either, odd_dir):
    inspected = census.inspect(ingest.read_raw_files(either, odd_dir))
    present = [file for file in TABLES["census_files"] if file["content"] is not None]
    digests = {
        file["file_name"]: hashlib.sha256(file["content"].encode()).hexdigest()
        for file in present
    }
    rules = {
        "dropped": ["fnlwgt", "education"],
        "logic": "ingest-2",
        "missing_category": "__missing__",
    }
    listing = json.dumps(rules | {"files": digests}, sort_keys=True, ensure_ascii=False)
    expected = f"ingest-2-{hashlib.sha256(listing.encode()).hexdigest()[:12]}"
    assert [census.dataset_id(inspected, size) for size in (1, 3)] == [expected] * 2


def test_an_empty_result_file_is_listed_and_keeps_its_study(spark, odd_dir, tmp_path):
    for study, content in (("blank one", ""), ("good", '{"selected_run": "a"}')):
        (tmp_path / "results" / study).mkdir(parents=True)
        (tmp_path / "results" / study / "training_summary.json").write_text(content)
    studies.collect_evaluation_results(
        spark, odd_dir, tmp_path, results_dir=f"{tmp_path}/results"
    )
    assert [
        row.study
        for row in spark.read.csv(f"{tmp_path}/unreadable_files", header=True).collect()
    ] == ["blank one"]
    summaries = studies.collect_results_summary(
        spark, odd_dir, results_dir=f"{tmp_path}/results"
    )
    assert dict(summaries.select("study", "selected_run").collect()) == {
        "blank one": None,
        "good": "a",
    }


def test_every_job_starts_from_the_command_line(spark, monkeypatch):
    started, nothing = [], spark.range(0)

    def stand_in(job):
        @wraps(job)
        def record(*arguments, **options):
            inspect.signature(job).bind(*arguments, **options)
            started.append(job.__name__)
            return nothing

        return record

    for name, job in JOBS.items():
        monkeypatch.setattr(cli, "jobs", {name: stand_in(job)}.copy)
        writes = "out_dir" in inspect.signature(job).parameters
        assert main([name, "data", *["--out-dir", "out"] * writes], spark) == 0
    assert started == list(JOBS)


def test_a_job_that_writes_must_be_told_where(spark, odd_dir, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["score_requests", odd_dir], spark)
    assert "--out-dir" in capsys.readouterr().err
    assert main(["score_requests", odd_dir, "--out-dir", str(tmp_path)], spark) == 0
    assert spark.read.parquet(f"{tmp_path}/predictions").count() == 516

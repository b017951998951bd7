"""Check that streaming jobs match the batch SQL regardless of micro-batch boundaries, restarts or failures."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from sparkmon.streaming.job import TriggerConfig
from sparkmon.streaming.summaries import stream_event_counts
from tests.made_up import TABLES, write
from tests.oracle import JOBS, REFERENCE_QUERIES, assert_same_rows, run_sql

STREAMED_TABLES = (
    "predict_calls",
    "predictions",
    "outcomes",
    "request_log",
    "service_events",
)
STREAMING_JOBS = [name for name in REFERENCE_QUERIES if name.startswith("stream_")]

# For jobs with multiple output tables, the table that is committed last.
LAST_TABLE_BY_JOB = {
    "stream_request_quarantine": "quarantine",
    "stream_score_and_log": "predictions",
    "stream_score_by_alias": "predictions",
    "stream_score_shift_alerts": "score_shift_alerts",
    "stream_error_rate": "error_rates",
    "stream_drift_watch": "window_drift",
    "stream_label_confusion": "confusion",
}


def _forget_newest(commits_dir: Path) -> None:
    latest_commit = max(
        path for path in commits_dir.iterdir() if not path.name.startswith(".")
    )
    latest_commit.unlink()
    latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)


def _run_with_mid_batch_failure(spark, name: str, folder: Path):
    """Run the job on two batches, the second with late data, then simulate a failure during that batch and restart."""
    data_dir = write(
        folder / "data",
        **{
            table: rows
            for table, rows in TABLES.items()
            if table not in STREAMED_TABLES
        },
    )
    batch_slices = (
        [slice(1, None, 2), slice(0, None, 2)]
        if name != "stream_late_rows"
        else [slice(450), slice(450, None)]
    )
    for batch_slice in batch_slices:
        write(
            data_dir, **{table: TABLES[table][batch_slice] for table in STREAMED_TABLES}
        )
        JOBS[name](spark, data_dir, folder / "out")
    (checkpoint,) = (folder / "out" / "_checkpoints").iterdir()
    _forget_newest(checkpoint / "commits")
    if name in LAST_TABLE_BY_JOB:
        _forget_newest(folder / "out" / LAST_TABLE_BY_JOB[name] / "_commits")
    return JOBS[name](spark, data_dir, folder / "out").toArrow()


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(
                _run_with_mid_batch_failure, spark, name, tmp_path_factory.mktemp(name)
            )
            for name in STREAMING_JOBS
        }


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_matches_batch_after_late_data_restarts_and_failure(
    results, odd_dir, name
):
    assert_same_rows(results[name].result(), run_sql(odd_dir, REFERENCE_QUERIES[name]))


def test_stream_supports_one_file_per_micro_batch(spark, odd_dir, tmp_path):
    for start in range(3):
        write(tmp_path, service_events=TABLES["service_events"][start::3])
    counts_df = stream_event_counts(
        spark, tmp_path, tmp_path, pace=TriggerConfig(files_per_batch=1)
    )
    assert_same_rows(
        counts_df.toArrow(), run_sql(odd_dir, REFERENCE_QUERIES["stream_event_counts"])
    )
    assert len(list((tmp_path / "event_counts").glob("increment=*"))) == 3

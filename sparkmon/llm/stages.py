"""Resumable execution of pipeline stages.

Each stage attempt writes to its own directory, ``<stage>/<attempt>``. On success, a completion marker next
to it records the attempt ID and the input ID. Output is never overwritten, and a result is reused only
for the exact input that produced it.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from sparkmon.session import Folder, resolve_output_folder, scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    stages: Sequence[tuple[str, Stage]],
    docs: DataFrame,
    data_dir: str,
    out_dir: str | None = None,
) -> dict[str, str]:
    """Run the stages in order on the documents of ``data_dir`` and return their Parquet paths by stage name.

    Stages already completed in ``out_dir`` are skipped, so ``out_dir`` is tied to one version of ``data_dir``
    and supports one writer at a time. A stage's intermediate tables are removed as soon as its output is written.
    """
    spark = docs.sparkSession
    root = resolve_output_folder(spark, out_dir)
    folder = Folder(spark, root)
    input_id = hashlib.sha256(str(data_dir).encode()).hexdigest()
    output_paths = {}
    for name, stage in stages:
        if markers := folder.names(name, f"_complete-{input_id}-*"):
            attempt_id = min(markers).rpartition("-")[2]
        else:
            attempt_id = uuid.uuid4().hex
            with scratch_scope(spark):
                stage(spark, docs, data_dir).write.parquet(
                    f"{root}/{name}/{attempt_id}"
                )
            folder.touch(f"{name}/_complete-{input_id}-{attempt_id}")
        input_id, output_paths[name] = attempt_id, f"{root}/{name}/{attempt_id}"
        docs = spark.read.parquet(output_paths[name])
    return output_paths

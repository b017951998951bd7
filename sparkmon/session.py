"""SparkSession setup and shared storage for intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Allow small partitions: these tables compress so well that a few megabytes can keep several cores busy.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scratch_tables: ContextVar[list[str] | None] = ContextVar(
    "scratch_tables", default=None
)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works in any other session."""
    builder = SparkSession.builder.appName("sparkmon").config(
        map=_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="sparkmon-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise a unique path under the shared directory."""
    if out_dir:
        return str(out_dir).rstrip("/")
    return f"{get_shared_folder(spark)}/sparkmon-output-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back to avoid recomputing it on reuse.

    The Parquet copy survives executor loss, enables column pruning downstream and gives the
    optimizer accurate size statistics.
    """
    spark = frame.sparkSession
    path = f"{get_shared_folder(spark)}/sparkmon-scratch-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    if (scratch_paths := _scratch_tables.get()) is not None:
        scratch_paths.append(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_with_metrics(
    frame: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return SQL aggregates observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        frame.observe(
            observation, *(F.expr(sql).alias(name) for name, sql in aggregates.items())
        )
    )
    return materialized_df, observation.get


def materialize_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    materialized_df, metrics = materialize_with_metrics(frame, n_rows="count(*)")
    return materialized_df, metrics["n_rows"]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that :func:`materialize` wrote in this scope. Consume them before exiting."""
    scratch_paths: list[str] = []
    token = _scratch_tables.set(scratch_paths)
    try:
        yield
    finally:
        _scratch_tables.reset(token)
        for path in scratch_paths:
            file_system, hadoop_path = resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path on any storage that Spark supports."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


class Folder:
    """Marker file and listing operations for a directory on any storage that Spark supports."""

    def __init__(self, spark: SparkSession, path: str):
        self._file_system, root = resolve_hadoop_path(spark, path)
        self._below = partial(spark._jvm.org.apache.hadoop.fs.Path, root)
        self._matching = spark._jvm.org.apache.hadoop.fs.GlobFilter

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._below(name))

    def touch(self, name: str) -> None:
        if not self.has(name):
            self._file_system.create(self._below(name), False).close()

    def names(self, subdir: str, pattern: str) -> list[str]:
        """List the names in ``subdir`` that match a glob pattern, or return an empty list if it does not exist."""
        entries = (
            self._file_system.listStatus(self._below(subdir), self._matching(pattern))
            if self.has(subdir)
            else []
        )
        return [entry.getPath().getName() for entry in entries]

    def remove(self, name: str) -> None:
        """Recursively delete a file or directory. Only use this on entries the caller created."""
        self._file_system.delete(self._below(name), True)


@contextmanager
def checkpointed(frame: DataFrame) -> Iterator[DataFrame]:
    """Yield a reliable checkpoint and delete it on exit. Unlike a materialized table, it preserves partitioning."""
    get_shared_folder(frame.sparkSession)
    checkpointed_df = frame.checkpoint()
    try:
        yield checkpointed_df
    finally:
        checkpoint_dir = (
            checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
        file_system, path = resolve_hadoop_path(frame.sparkSession, checkpoint_dir)
        file_system.delete(path, True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]

"""Shared streaming utilities for running checkpointed queries that write to persisted tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sparkmon.session import scratch_scope
from sparkmon.sources.increments import KeyedTable, get_schema_ddl, week_partition
from sparkmon.sources.tables import read_stream

WINDOW_PARTITION = week_partition("window_start")


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a streaming job.

    By default the job processes all available files and then stops, which suits scheduled runs. With
    ``every_seconds`` it keeps running at that interval. In both modes a restart resumes from the checkpoint.
    """

    every_seconds: float | None = None
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, data_dir: str, table: str) -> DataFrame:
        return read_stream(spark, data_dir, table, self.files_per_batch)

    def run(
        self,
        stream: DataFrame,
        folder: str,
        name: str,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Call ``process_batch`` with each micro-batch and its id. A batch may be replayed after a restart."""

        def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(batch_df.sparkSession):
                process_batch(batch_df, batch_id)

        writer = stream.writeStream.foreachBatch(process_in_scratch_scope).outputMode(
            mode
        )
        if self.every_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.every_seconds} seconds")
        query = writer.option(
            "checkpointLocation", f"{folder}/_checkpoints/{name}"
        ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def keep_current(
        self,
        aggregates: DataFrame,
        folder: str,
        name: str,
        keys: Sequence[str],
        then: Callable[[KeyedTable, int], None] | None = None,
    ) -> DataFrame:
        """Upsert the updated rows of a streaming aggregation into the table ``name`` and return its contents.

        There is no watermark, so late rows are never dropped. The state is one small row per group, so it
        grows with the time range rather than the traffic volume. The ``then`` callback runs after each upsert.
        """
        partition_expr = WINDOW_PARTITION if "window_start" in keys else "0"
        table = KeyedTable(
            aggregates.sparkSession,
            f"{folder}/{name}",
            get_schema_ddl(aggregates),
            keys,
            partition_expr,
        )

        def upsert_batch(updates: DataFrame, batch_id: int) -> None:
            if batch_id < table.next_number():
                # This replayed batch is already written, but Spark commits its state only if the rows are consumed.
                updates.write.format("noop").mode("append").save()
            else:
                table.upsert(updates, batch_id)
            if then:
                then(table, batch_id)

        self.run(aggregates, folder, name, upsert_batch, mode="update")
        return table.read()

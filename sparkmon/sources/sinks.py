"""Writers for a job's output datasets. Each is written under its name in the job's output folder."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sparkmon.functions.sql import literal

_ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_table(
    frame: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet dataset and return a DataFrame that reads it back."""
    path = f"{folder}/{name}"
    writer = frame.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(path)
        .select(*frame.columns)
    )


def write_csv(frame: DataFrame, folder: str, name: str) -> None:
    """Write CSV files with headers, preserving quotes and whitespace in string values."""
    frame.write.csv(
        f"{folder}/{name}",
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampFormat=_ISO_MICROS,
    )


def write_json(frame: DataFrame, folder: str, name: str) -> None:
    """Write JSON Lines files, including null fields."""
    frame.write.json(
        f"{folder}/{name}",
        mode="overwrite",
        ignoreNullFields=False,
        timestampFormat=_ISO_MICROS,
    )


def records(spark: SparkSession, rows: Sequence[dict], schema: str) -> DataFrame:
    """Create a single-partition DataFrame from a few records, such as settings or a run summary."""
    json_literal = literal(json.dumps({"rows": list(rows)}))
    return spark.sql(
        f"SELECT inline(from_json({json_literal}, {literal(f'rows array<struct<{schema}>>')}).rows)"
    )

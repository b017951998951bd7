"""Jobs that ingest raw census files into verified, versioned, typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmon.operators.grouping import extend
from sparkmon.session import run_concurrently, materialize, resolve_output_folder
from sparkmon.sources import census
from sparkmon.sources.sinks import write_json, write_table
from sparkmon.sources.tables import read_table, repartition_small_scan

__all__ = ["verify_raw_files", "ingest_census_files", "dataset_version"]


def read_raw_files(
    spark: SparkSession, data_dir: str, raw_dir: str | None = None
) -> DataFrame:
    """Read ``census_files``. If ``raw_dir`` is set, load file contents from it and keep the table's checksums."""
    table = read_table(spark, data_dir, "census_files")
    return (
        census.read_folder(spark, raw_dir, table.drop("content")) if raw_dir else table
    )


def _record_version(file_report: DataFrame, folder: str) -> DataFrame:
    version_record = census.build_version_record(file_report)
    run_concurrently(
        file_report.sparkSession,
        lambda: write_json(version_record, folder, "dataset_version"),
        lambda: write_json(
            file_report.filter("status != 'ok'"), folder, "refused_files"
        ),
    )
    return version_record


def ingest(
    files: DataFrame, folder: str, **extra_columns: str
) -> tuple[DataFrame, DataFrame]:
    """Write cleaned rows, quarantined lines and the dataset version; return the rows and version record.

    ``extra_columns`` maps column names to SQL expressions computed once and stored with the cleaned rows.
    """
    parsed = write_table(
        extend(census.parse(repartition_small_scan(files)), **extra_columns),
        folder,
        "census",
        partition_by=["destination"],
    )
    tables = {name: parsed.filter(f"destination = '{name}'") for name in census.COLUMNS}
    development, test = (
        tables[role].select(*census.COLUMNS[role], *extra_columns)
        for role in ("development", "test")
    )
    return development.unionByName(test), _record_version(
        tables["files"].select(*census.COLUMNS["files"]), folder
    )


def verify_raw_files(
    spark: SparkSession,
    data_dir: str,
    *,
    raw_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Verify each raw file against its pinned SHA-256 checksum before downstream processing.

    Returns every file with its observed checksum. In strict mode, a missing or modified file raises
    an error that includes the file name.
    """
    report = census.inspect(read_raw_files(spark, data_dir, raw_dir))
    report = report.select("file_name", "status", "observed_sha256", "n_bytes")
    if strict:
        report = materialize(report)
        census.verify_integrity(report)
    return report


def ingest_census_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    raw_dir: str | None = None,
) -> DataFrame:
    """Parse raw files that match their pinned checksums into typed development and test tables.

    Each file is read once. Writes the ``census/destination=...`` partitions ``development``, ``test``,
    ``malformed_lines`` and ``files`` (all file checksums), then ``refused_files`` and the dataset version.
    """
    rows, _ = ingest(
        read_raw_files(spark, data_dir, raw_dir), resolve_output_folder(spark, out_dir)
    )
    return rows.drop("line_no")


def dataset_version(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    raw_dir: str | None = None,
) -> DataFrame:
    """Compute a dataset ID that changes whenever the raw file contents or parsing rules change.

    Writes the version record to ``dataset_version`` and each file's checksum to ``dataset_files``.
    """
    folder = resolve_output_folder(spark, out_dir)
    file_report = write_table(
        census.inspect(read_raw_files(spark, data_dir, raw_dir)),
        folder,
        "dataset_files",
    )
    return _record_version(file_report, folder).drop("logic_version")

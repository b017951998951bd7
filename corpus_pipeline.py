"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. Results are
checkpointed as Parquet on shared storage, so executor loss never recomputes an earlier stage.
Every stage except the last preserves its input columns.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sparkmon.llm import jobs
from sparkmon.llm.stages import run_stages
from sparkmon.session import build_session

STAGES = [
    ("toxicity", jobs.drop_toxic_documents),
    ("line_dedup", jobs.drop_repeated_lines),
    ("simhash_near_dedup", jobs.drop_simhash_duplicates),
    ("source_mixing", jobs.mix_sources),
    ("best_fit_packing", jobs.pack_documents),
]


def run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packing assignment of each chunk.

    Rerunning with the same ``out_dir`` resumes after the last completed stage.
    """
    *_, packed_path = run_stages(
        STAGES, jobs.read_documents(spark, data_dir), data_dir, out_dir
    ).values()
    return spark.read.parquet(packed_path)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run or resume the pipeline, and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "--out-dir", required=True, help="a folder that all executors share"
    )
    options = parser.parse_args(argv)
    spark = spark or build_session()
    docs = jobs.read_documents(spark, options.data_dir)
    for name, path in run_stages(
        STAGES, docs, options.data_dir, options.out_dir
    ).items():
        print(name, spark.read.parquet(path).count(), path, sep="\t")


if __name__ == "__main__":
    main()

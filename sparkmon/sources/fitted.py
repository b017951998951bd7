"""Save and load fitted encoders and baselines for scoring and drift detection."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from sparkmon.contract import Feature
from sparkmon.operators.baseline import Baseline
from sparkmon.operators.encoding import Scaler, Vocabulary
from sparkmon.operators.grouping import summarize
from sparkmon.session import run_concurrently, resolve_hadoop_path
from sparkmon.sources.sinks import write_table


def save_encoder[Encoder: (Scaler, Vocabulary)](
    encoder: Encoder, folder: str, name: str
) -> Encoder:
    """Write an encoder's table and return a copy of the encoder backed by the saved table."""
    return replace(encoder, table=write_table(encoder.table, folder, name))


def load_scaler(spark: SparkSession, path: str, features: Sequence[Feature]) -> Scaler:
    return Scaler(tuple(features), spark.read.parquet(path))


def load_vocabulary(
    spark: SparkSession, path: str, features: Sequence[Feature]
) -> Vocabulary:
    vocabulary_df = spark.read.parquet(path)
    return Vocabulary(tuple(features), vocabulary_df, vocabulary_df.count())


def save_baseline(baseline: Baseline, folder: str) -> None:
    run_concurrently(
        baseline.counts.sparkSession,
        lambda: write_table(baseline.counts, folder, "counts"),
        lambda: write_table(baseline.profile, folder, "profile"),
    )


def load_baseline(
    spark: SparkSession, folder: str, features: Sequence[Feature]
) -> Baseline:
    """Load a saved baseline for all or a subset of the features it was fitted on."""
    counts_df = spark.read.parquet(f"{folder}/counts")
    group_cols = counts_df.columns[: counts_df.columns.index("feature")]
    sizes = summarize(counts_df, [], **Baseline.sizes(features)).first()
    return Baseline(
        tuple(features),
        tuple(group_cols),
        counts_df,
        *sizes,
        spark.read.parquet(f"{folder}/profile"),
    )


def load_or_fit_baseline(
    spark: SparkSession,
    folder: str,
    features: Sequence[Feature],
    fit: Callable[[], Baseline],
) -> Baseline:
    """Load the baseline from ``folder``, or fit and save it if no completion marker exists."""
    file_system, marker = resolve_hadoop_path(spark, f"{folder}/_complete")
    if file_system.exists(marker):
        return load_baseline(spark, folder, features)
    baseline = fit()
    save_baseline(baseline, folder)
    file_system.create(marker, False).close()
    return baseline

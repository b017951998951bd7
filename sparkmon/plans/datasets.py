"""Jobs that split, sample and fingerprint the labelled data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmon.contract import Contract
from sparkmon.functions.draws import RandomStream
from sparkmon.functions.sql import literal
from sparkmon.income import (
    DEVELOPMENT_FILTER,
    HOLDOUT_FILTER,
    INCOME_CONTRACT,
    REFERENCE_SAMPLE_ROWS,
    SEED,
)
from sparkmon.operators import splitting
from sparkmon.operators.grouping import extend, full_outer_join, summarize
from sparkmon.operators.sampling import flag_bernoulli_sample, flag_exact_sample
from sparkmon.operators.splitting import TEST, TRAIN, VALIDATION, VALIDATION_FRACTION
from sparkmon.session import materialize, resolve_output_folder
from sparkmon.sources.sinks import write_json, write_table
from sparkmon.sources.tables import read_contract, read_table

__all__ = [
    "split_and_save",
    "split_overlap",
    "holdout_overlap",
    "extract_digests",
    "reference_sample",
    "sample_logged_features",
]

RECORD_KEY = ["record_id"]


def read_valid_respondents(
    spark: SparkSession, data_dir: str, contract: Contract
) -> DataFrame:
    """Read respondents whose features satisfy the contract and whose label is one of the two classes."""
    return read_table(spark, data_dir, "respondents").filter(contract.admits_row())


def split_respondents(
    spark: SparkSession,
    data_dir: str,
    contract: Contract,
    seed: int,
    fraction: float = VALIDATION_FRACTION,
) -> DataFrame:
    """Assign each valid respondent to a ``split``."""
    valid_df = read_valid_respondents(spark, data_dir, contract)
    return splitting.assign_splits(
        valid_df,
        RECORD_KEY,
        HOLDOUT_FILTER,
        seed,
        fraction,
        stratify=[contract.target.name],
    )


def split_and_save(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    seed: int = SEED,
    validation_fraction: float = VALIDATION_FRACTION,
) -> DataFrame:
    """Split development data into train and validation sets stratified by class, holding out the test data.

    Writes ``splits/split=...`` and a ``split_manifest`` with row counts, positive rates, a content-based
    ID, and the overlap between train and the other two splits.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    contract = read_contract(spark, data_dir)
    assigned_df = split_respondents(
        spark, data_dir, contract, seed, validation_fraction
    )
    splits = write_table(assigned_df, output_folder, "splits", partition_by=["split"])
    overlap_df = splitting.overlap(splits, contract, "split", TRAIN, [VALIDATION, TEST])
    manifest = full_outer_join(
        [],
        extend(
            splitting.manifest(splits, contract),
            seed=literal(seed),
            fraction=literal(validation_fraction),
        ),
        splitting.record_overlap(splits, RECORD_KEY),
        summarize(overlap_df, [], shared_with_train="collect_list(struct(*))"),
    )
    write_json(manifest, output_folder, "split_manifest")
    return splits.select("record_id", contract.target.name, "split")


def split_overlap(spark: SparkSession, data_dir: str, *, seed: int = SEED) -> DataFrame:
    """Measure how much the validation and test splits each overlap with the training split."""
    contract = read_contract(spark, data_dir)
    splits = split_respondents(spark, data_dir, contract, seed)
    overlap_df = splitting.overlap(splits, contract, "split", TRAIN, [VALIDATION, TEST])
    return overlap_df.withColumnsRenamed(
        {"other": "split", "base_rows": "train_rows", "other_rows": "split_rows"}
    )


def holdout_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap of test and development data, which bounds the optimistic bias of test metrics."""
    overlap_df = splitting.overlap(
        read_table(spark, data_dir, "respondents"),
        INCOME_CONTRACT,
        "role",
        "development",
        ["test"],
    )
    return overlap_df.drop("other").withColumnsRenamed(
        {"base_rows": "development_rows", "other_rows": "test_rows"}
    )


def extract_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a content digest for each extract to detect silent changes and duplicate deliveries."""
    respondents = read_table(spark, data_dir, "respondents")
    digests = materialize(
        summarize(
            respondents,
            ["extract_id"],
            n_rows="count(1)",
            content=splitting.content_digest(INCOME_CONTRACT.columns),
        )
    )
    first_extracts = summarize(
        digests, ["content"], first_equal_extract="min(extract_id)"
    )
    return digests.join(first_extracts, "content").selectExpr(
        "extract_id", "n_rows", "left(content, 16) AS digest", "first_equal_extract"
    )


def reference_sample(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    n_rows: int = REFERENCE_SAMPLE_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """Sample a fixed number of development rows to use as a drift baseline of bounded size.

    Writes the features of the sampled rows to the ``reference`` table.
    """
    development_df = read_table(spark, data_dir, "respondents").filter(
        DEVELOPMENT_FILTER
    )
    flagged_df = flag_exact_sample(
        development_df,
        "chosen",
        literal(n_rows),
        RandomStream("record_id", seed, "reference"),
    )
    write_table(
        flagged_df.filter("chosen").select(*INCOME_CONTRACT.names),
        resolve_output_folder(spark, out_dir),
        "reference",
    )
    return flagged_df.select("record_id", "extract_id", "chosen")


def flag_monitoring_sample(
    predictions: DataFrame, rate: float, seed: int = SEED
) -> DataFrame:
    """Add a ``kept`` flag marking the predictions sampled for feature monitoring at the given ``rate``."""
    return flag_bernoulli_sample(
        predictions, "kept", rate, RandomStream("id", seed, "logged")
    )


def sample_logged_features(
    spark: SparkSession, data_dir: str, *, rate: float = 0.5, seed: int = SEED
) -> DataFrame:
    """Flag a deterministic sample of predictions at the given ``rate`` to limit the cost of feature monitoring."""
    return flag_monitoring_sample(
        read_table(spark, data_dir, "predictions"), rate, seed
    ).select("id", "model_name", "kept")

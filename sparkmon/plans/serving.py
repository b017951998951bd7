"""Jobs for request scoring, batch scoring and request validation."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sparkmon.functions.sql import literal
from sparkmon.income import INCOME_CONTRACT, MODEL_NAME, MODEL_VERSION
from sparkmon.operators import requests
from sparkmon.operators.estimators import FittedModel
from sparkmon.operators.evaluation import DECISION_THRESHOLD
from sparkmon.operators.grouping import extend, union_by_name
from sparkmon.operators.requests import MAX_BATCH_SIZE, ModelAssignment, RequestHandler
from sparkmon.operators.scoring import (
    VERSION_KEY,
    LinearModel,
    ModelCatalog,
    add_predictions,
)
from sparkmon.operators.validation import find_invalid_rows
from sparkmon.session import run_concurrently, resolve_output_folder
from sparkmon.sources.registry import ALIASES, ModelRegistry
from sparkmon.sources.served import ServedVersionResolver
from sparkmon.sources.sinks import write_table
from sparkmon.sources.stores import ServingLog
from sparkmon.sources.tables import read_contract, read_table, repartition_small_scan

__all__ = [
    "score_requests",
    "request_violations",
    "request_records",
    "batch_structure_findings",
    "batch_score",
]


def _read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "predict_calls"))


@dataclass(frozen=True)
class ModelChoice:
    """Reference to the model version used for scoring.

    The model is loaded from the model_versions table by default. If ``registry_dir`` is set, it is loaded from
    the registry written there by the training jobs, and ``version`` may also be an alias, such as 'production'.
    """

    name: str = MODEL_NAME
    version: str = MODEL_VERSION
    registry_dir: str | None = None

    def load(
        self, spark: SparkSession, data_dir: str
    ) -> tuple[LinearModel | FittedModel, dict[str, str]]:
        """Return the model and SQL literals for its ``model_name`` and ``model_version`` columns."""
        version = self.version
        if self.registry_dir:
            registry = ModelRegistry(spark, self.registry_dir)
            version = (
                version in ALIASES and registry.resolve(self.name, version)
            ) or version
            model = registry.load(self.name, version, INCOME_CONTRACT.features)
        else:
            model = LinearModel.load(
                read_table(spark, data_dir, "model_versions"),
                self.name,
                version,
                INCOME_CONTRACT.features,
            )
        return model, {
            "model_name": literal(self.name),
            "model_version": literal(version),
        }


def build_request_handler(
    spark: SparkSession,
    data_dir: str,
    registry_dir: str | None = None,
    max_batch_size: int = MAX_BATCH_SIZE,
) -> RequestHandler:
    """Build a request handler for all versions in model_versions, or in the registry if ``registry_dir`` is set."""
    contract = read_contract(spark, data_dir)
    if registry_dir:
        resolver = ServedVersionResolver(
            ModelRegistry(spark, registry_dir), contract.features
        )
        return RequestHandler(contract, resolver.as_named, max_batch_size)
    catalog = ModelCatalog(
        read_table(spark, data_dir, "model_versions"), contract.features
    )
    return RequestHandler(
        contract, partial(ModelAssignment, models=catalog, fitted={}), max_batch_size
    )


def score_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    registry_dir: str | None = None,
    max_batch_size: int = MAX_BATCH_SIZE,
) -> DataFrame:
    """Validate a backlog of scoring calls, then score and log the accepted ones.

    Appends accepted calls to ``predictions`` and rejected calls to ``quarantine`` and ``events``. Calls
    processed by an earlier run are skipped. Returns the prediction log.
    """
    handler = build_request_handler(spark, data_dir, registry_dir, max_batch_size)
    serving_log = ServingLog(
        spark,
        resolve_output_folder(spark, out_dir),
        handler,
        ["predictions", "quarantine", "events"],
    )
    serving_log.log(_read_calls(spark, data_dir))
    id_columns = ["call_id", "record_index", "request_id", *VERSION_KEY]
    return (
        serving_log.tables["predictions"]
        .read()
        .select(*id_columns, "batch_size", "probability", "prediction", "label")
    )


def request_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return field-level contract violations, limited to 20 per call."""
    return requests.violations(
        _read_calls(spark, data_dir), read_contract(spark, data_dir)
    )


def request_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project raw request records onto the contract's columns, so rejected traffic can also be analyzed."""
    return requests.records(_read_calls(spark, data_dir), INCOME_CONTRACT)


def batch_structure_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check incoming batches for empty input, missing or extra columns, and type mismatches."""
    return requests.validate_batch_schema(_read_calls(spark, data_dir), INCOME_CONTRACT)


def batch_score(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: ModelChoice = ModelChoice(),
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Score a table with a registered model version, rejecting rows that violate the contract.

    Writes valid rows to ``scored`` and invalid rows, with their ``broken_features``, to ``refused``. An unknown
    version raises an error before anything is written.
    """
    folder = resolve_output_folder(spark, out_dir)
    contract = read_contract(spark, data_dir)
    scorer, model_columns = model.load(spark, data_dir)
    input_df = extend(read_table(spark, data_dir, "respondents"), **model_columns)
    valid_df = input_df.filter(contract.admits_features())
    predictions_df = add_predictions(
        scorer.score(
            repartition_small_scan(valid_df)
            if isinstance(scorer, FittedModel)
            else valid_df
        ),
        contract,
        threshold,
    )
    scored_df, rejected_df = run_concurrently(
        spark,
        lambda: write_table(predictions_df, folder, "scored"),
        lambda: write_table(find_invalid_rows(input_df, contract), folder, "refused"),
    )
    combined_df = union_by_name(
        extend(scored_df, accepted="TRUE"), extend(rejected_df, accepted="FALSE")
    )
    return combined_df.select(
        "record_id", *VERSION_KEY, "accepted", "probability", "prediction", "label"
    )

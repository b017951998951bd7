import json
from concurrent.futures import ThreadPoolExecutor, wait
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from sparkmon import Contract, Feature, Target
from sparkmon.income import DERIVED_FEATURES, INCOME_CONTRACT
from sparkmon.operators.estimators import BoostedTrees, LogisticBaseline, fit
from sparkmon.operators.evaluation import evaluate
from sparkmon.operators.gate import AcceptanceCriteria
from sparkmon.operators.validation import DataValidationError
from sparkmon.plans import lifecycle, training
from sparkmon.plans.datasets import read_valid_respondents
from sparkmon.plans.evaluation import score_extracts
from sparkmon.plans.registry import best_run, production_provenance, run_listing
from sparkmon.plans.retraining import retrain_on_drift
from sparkmon.plans.serving import ModelChoice, batch_score, score_requests
from sparkmon.session import get_shared_folder
from sparkmon.sources.registry import ModelRegistry, load_bundle
from sparkmon.sources.tables import read_contract
from tests.made_up import (
    CORE_MODEL_NAME,
    VALID_FEATURES,
    TABLES,
    body,
    make_predict_call,
    make_df,
    collect_sorted_rows,
    write,
)

# Each tree costs several Spark jobs, so all but one test use a small ensemble.
SMALL_GBT = BoostedTrees(max_iter=3, max_depth=3)
LENIENT_CRITERIA = AcceptanceCriteria(min_training_rows=100, min_candidate_roc_auc=0.7)


@pytest.fixture(scope="module")
def runs(spark, small_dir, medium_dir, odd_dir, tmp_path_factory):
    """Run scenarios concurrently, since fitting mostly waits on Spark.

    Runs within a scenario are sequential and share an output directory.
    """
    no_drift_dir = write(
        tmp_path_factory.mktemp("calm"),
        **TABLES | {"predictions": TABLES["predictions"][:300]},
    )
    small_gbt = {"trees": SMALL_GBT}
    invalid_gbt = {"trees": BoostedTrees(max_bins=2)}
    cases = {
        "boosted": (training.fit_boosted_trees, medium_dir, [{}]),
        "linear": (training.fit_logistic_baseline, small_dir, [{}]),
        "repeated": (training.training_reproducibility, odd_dir, [small_gbt]),
        "registered": (
            training.train_and_register,
            odd_dir,
            [small_gbt, small_gbt | {"baseline": False, "seed": 1}],
        ),
        "drifted": (
            retrain_on_drift,
            odd_dir,
            [small_gbt | {"criteria": LENIENT_CRITERIA}] * 2,
        ),
        "served": (lifecycle.train_and_serve, odd_dir, [small_gbt]),
        "reported": (
            lifecycle.train_and_report,
            odd_dir,
            [small_gbt, {"train": False, "metric": "test_log_loss"}],
        ),
        "dry": (
            retrain_on_drift,
            odd_dir,
            [small_gbt | {"criteria": LENIENT_CRITERIA, "register": False}],
        ),
        "calm": (retrain_on_drift, no_drift_dir, [{}, invalid_gbt | {"force": True}]),
    }

    def run_scenario(output_dir, job, data_dir, run_options):
        return output_dir, *(
            job(spark, data_dir, output_dir, **options) for options in run_options
        )

    with ThreadPoolExecutor(len(cases)) as pool:
        yield {
            name: pool.submit(run_scenario, tmp_path_factory.mktemp(name), *case)
            for name, case in cases.items()
        }


def test_boosted_trees_generalize_and_resolve_features_by_name(spark, medium_dir, runs):
    output_dir, scored_df = runs["boosted"].result()
    metrics = evaluate(scored_df).first()
    assert metrics.roc_auc > 0.85 and metrics.accuracy > 0.80

    (bundle,) = (output_dir / "bundles").iterdir()
    test_df = read_valid_respondents(
        spark, medium_dir, read_contract(spark, medium_dir)
    ).where("role = 'test'")
    model = load_bundle(str(bundle), INCOME_CONTRACT.features)
    dev_df = read_valid_respondents(
        spark, medium_dir, read_contract(spark, medium_dir)
    ).where("role = 'development'")
    assert model.pipeline.stages[-1].getNumTrees == 200
    assert (
        evaluate(model.score(dev_df), label=INCOME_CONTRACT.target.label())
        .first()
        .roc_auc
        < metrics.roc_auc + 0.10
    )
    reordered_df = test_df.select("record_id", *reversed(INCOME_CONTRACT.names))
    rescored_df = model.score(reordered_df).select("record_id", "probability")
    assert sorted(rescored_df.collect()) == sorted(scored_df.drop("label").collect())
    assert (
        0
        < model.score(reordered_df.replace("Male", "unseen"))
        .where("sex = 'unseen'")
        .first()
        .probability
        < 1
    )


@pytest.mark.parametrize(
    ("estimator", "kinds"),
    [
        (SMALL_GBT, {"size": "numeric"}),
        (LogisticBaseline(), {"size": "numeric"}),
        (LogisticBaseline(), {"shade": "categorical", "shop": "categorical"}),
    ],
)
def test_fit_supports_custom_contracts(spark, estimator, kinds):
    contract = Contract(
        [Feature(*spec) for spec in kinds.items()], Target("sold", "false", "true")
    )
    columns = [
        "id AS size",
        "IF(id < 50, 'dark', 'light') AS shade",
        "'only' AS shop",
        "string(id < 50) AS sold",
    ]
    df = spark.range(100).selectExpr("id", *columns)
    scored_df = fit(estimator, df, contract, ["id"]).score(df)
    assert evaluate(scored_df, label=contract.target.label()).first().accuracy == 1


def _solve_reference_logistic(train: pd.DataFrame, test: pd.DataFrame) -> np.ndarray:
    """Fit L2-regularised logistic regression with Newton's method and return test set probabilities."""
    encoders = [lambda pdf: np.ones(len(pdf))]
    for feature in [
        *INCOME_CONTRACT.features,
        *(derived.feature for derived in DERIVED_FEATURES),
    ]:
        x = train[feature.name]
        if feature.is_numeric:
            encoders.append(
                lambda pdf, x=x: (pdf[x.name] - x.mean()) / (x.std(ddof=0) or 1)
            )
        else:
            counts = x.value_counts()
            for levels in [
                *([level] for level in counts.index[counts >= 10]),
                counts.index[counts < 10],
            ]:
                encoders.append(
                    lambda pdf, x=x, levels=levels: pdf[x.name].isin(levels)
                )
    x_train, x_test = (
        np.column_stack([encode(pdf) for encode in encoders]).astype(float)
        for pdf in (train, test)
    )
    penalty = np.diag([0.0] + [1.0] * (len(encoders) - 1))
    weights = np.zeros(len(encoders))
    for _ in range(30):
        p = 1 / (1 + np.exp(-x_train @ weights))
        gradient = x_train.T @ (p - (train.income == ">50K")) + penalty @ weights
        weights -= np.linalg.solve(
            x_train.T * (p * (1 - p)) @ x_train + penalty, gradient
        )
    return 1 / (1 + np.exp(-x_test @ weights))


def test_logistic_baseline_matches_reference_solver(spark, small_dir, runs):
    _, scored_df = runs["linear"].result()
    valid_df = read_valid_respondents(spark, small_dir, read_contract(spark, small_dir))
    pdf = pd.DataFrame(
        collect_sorted_rows(
            valid_df.selectExpr(
                "*", *(derived.column() for derived in DERIVED_FEATURES)
            ),
            "record_id",
        )
    )
    expected = _solve_reference_logistic(
        pdf[pdf.role == "development"], pdf[pdf.role == "test"]
    )
    actual = [row["probability"] for row in collect_sorted_rows(scored_df, "record_id")]
    assert np.abs(actual - expected).mean() < 0.001


def test_training_is_reproducible(spark, runs):
    output_dir, report_df = runs["repeated"].result()
    variants = collect_sorted_rows(report_df)
    matches = {row["variant"]: row["matches_first"] for row in variants}
    assert matches == {
        "first": True,
        "repeat": True,
        "reloaded": True,
        "other_settings": False,
    }
    runs_df = ModelRegistry(spark, f"{output_dir}/registry").runs.read()
    assert {row.fingerprint for row in runs_df.collect()} == {
        row["fingerprint"] for row in variants
    }


def test_training_registers_best_model_and_promotes_only_first_version(spark, runs):
    output_dir, first_run_df, no_baseline_df = runs["registered"].result()
    report = collect_sorted_rows(first_run_df)
    validation_rows = [row for row in report if row["split"] == "validation"]
    assert (
        len(report) == 6
        and max(validation_rows, key=lambda row: row["roc_auc"])["selected"]
    )
    assert {row["n_rows"] for row in report if row["split"] == "test"} == {61}
    assert spark.read.parquet(f"{output_dir}/invalid_rows").count() == 6
    summary = spark.read.json(f"{output_dir}/training_summary").first()
    (run_file,) = Path(summary.bundle, "run").glob("part-*")
    assert json.loads(run_file.read_text())["run_name"] == summary.selected_run

    assert no_baseline_df.count() == 3
    registry = ModelRegistry(spark, f"{output_dir}/registry")
    versions = collect_sorted_rows(registry.versions.read(), "model_version")
    assert [row["model_version"] for row in versions] == [
        "1",
        "2",
    ] and registry.resolve(CORE_MODEL_NAME) == "1"
    assert {"key": "dataset_version", "value": summary.dataset_version} in versions[0][
        "tags"
    ]
    assert (
        registry.runs.read()
        .where("fingerprint IS NOT NULL AND start_time IS NOT NULL")
        .count()
        == 3
    )


def test_training_raises_on_validation_failure(spark, tmp_path):
    data_dir = write(
        tmp_path,
        feature_specs=TABLES["feature_specs"],
        census_files=TABLES["census_files"][1:],
    )
    with pytest.raises(DataValidationError, match="data.empty"):
        training.train_and_register(spark, data_dir, tmp_path, trees=SMALL_GBT)
    assert not (tmp_path / "bundles").exists()


def test_retraining_promotes_better_candidate_and_rejects_tie(spark, runs):
    output_dir, *cycle_dfs = runs["drifted"].result()
    first, second = (cycle_df.first() for cycle_df in cycle_dfs)
    assert (first.triggered, first.decision, first.production_version) == (
        True,
        "promote",
        "11",
    )
    assert (
        second.incumbent_auc
        == second.candidate_auc
        == first.candidate_auc
        > first.incumbent_auc
    )
    assert (second.failed_criteria, second.production_version) == (
        ["min_absolute_improvement"],
        "11",
    )

    registry = ModelRegistry(spark, f"{output_dir}/registry")
    assert (
        registry.resolve(CORE_MODEL_NAME),
        registry.resolve(CORE_MODEL_NAME, "previous"),
    ) == ("11", "1")
    assert ("decision", "reject") in registry.versions.read().where(
        "model_version = '12'"
    ).first().tags
    outcome = spark.read.json(f"{output_dir}/retraining_outcome").first()
    assert outcome.reasons and json.loads(outcome.drift_report)["schema_failures"]


def test_jobs_can_score_with_promoted_model(spark, odd_dir, runs):
    output_dir, cycle_df, _ = runs["drifted"].result()
    production = ModelChoice(
        version="production", registry_dir=f"{output_dir}/registry"
    )
    holdout_df = read_valid_respondents(
        spark, odd_dir, read_contract(spark, odd_dir)
    ).where("role = 'test'")
    scored_df = batch_score(spark, odd_dir, model=production).join(
        holdout_df, "record_id"
    )
    (metrics,) = evaluate(
        scored_df, ["model_version"], label=INCOME_CONTRACT.target.label()
    ).collect()
    assert (metrics.model_version, metrics.roc_auc) == (
        "11",
        cycle_df.first().candidate_auc,
    )
    unscorable_df = score_extracts(spark, odd_dir, model=production).where(
        "NOT scorable"
    )
    assert {row.extract_id for row in unscorable_df.collect()} == {1, 7}


def test_score_requests_supports_fitted_and_linear_versions(spark, runs, tmp_path):
    registry_dir = f"{runs['drifted'].result()[0]}/registry"
    calls = [
        make_predict_call(i, body(VALID_FEATURES), version)
        for i, version in enumerate(["11", "3", "99"])
    ]
    data_dir = write(
        tmp_path, feature_specs=TABLES["feature_specs"], predict_calls=calls
    )
    served_df = score_requests(spark, data_dir, registry_dir=registry_dir).select(
        "model_version", "probability"
    )
    registry = ModelRegistry(spark, registry_dir)
    record_df = make_df(spark, "respondents", [VALID_FEATURES])
    expected = {
        v: registry.load(CORE_MODEL_NAME, v, INCOME_CONTRACT.features)
        .score(record_df)
        .first()
        .probability
        for v in ("11", "3")
    }
    assert dict(served_df.collect()) == expected


def test_retraining_dry_run_reports_without_registering(spark, runs):
    output_dir, cycle_df = runs["dry"].result()
    assert cycle_df.select("decision", "production_version").first() == ("promote", "1")
    assert (
        ModelRegistry(spark, f"{output_dir}/registry").resolve(CORE_MODEL_NAME) is None
    )
    assert not (output_dir / "bundles").exists()


def test_retraining_is_skipped_without_drift_and_rejects_failed_fit(runs):
    output_dir, no_drift_df, forced_df = runs["calm"].result()
    assert no_drift_df.first()[1:] == (0, 0, False, *[None] * 8)
    assert forced_df.first()[-3:] == ("reject", ["retraining_failed"], "1")
    assert not (output_dir / "bundles").exists()


def test_model_without_traffic_is_not_retrained(spark, odd_dir):
    assert retrain_on_drift(spark, odd_dir, model_name="idle").first()[1:5] == (
        0,
        0,
        False,
        None,
    )


def test_retrained_production_model_records_provenance(spark, odd_dir, runs):
    output_dir, cycle_df, _ = runs["drifted"].result()
    (model,) = production_provenance(
        spark, odd_dir, registry_dir=f"{output_dir}/registry"
    ).collect()
    assert (model.model_version, model.previous_version, model.features) == (
        "11",
        "1",
        INCOME_CONTRACT.names,
    )
    assert (
        model.dataset_version.startswith("respondents-")
        and len(model.training_fingerprint) == 64
    )
    assert (
        model.in_production_since
        and dict(model.metrics)["test_roc_auc"] == cycle_df.first().candidate_auc
    )


def test_served_predictions_match_offline_predictions(spark, odd_dir, runs):
    output_dir, served_df = runs["served"].result()
    rows = collect_sorted_rows(served_df)
    assert {row["call_id"] for row in rows} == {1, 2, 3, 4, 5, 6}
    assert all(row["model_version"] == "1" and row["estimator"] for row in rows)
    assert [row["probability"] for row in rows] == [
        row["offline_probability"] for row in rows
    ]
    assert lifecycle.train_and_serve(
        spark, odd_dir, output_dir, registry_dir=f"{output_dir}/registry"
    ).count() == len(rows)


def test_requests_are_quarantined_when_registry_is_empty(spark, odd_dir, tmp_path):
    assert lifecycle.train_and_serve(
        spark, odd_dir, tmp_path, registry_dir=f"{tmp_path}/empty"
    ).isEmpty()
    assert (
        spark.read.parquet(f"{tmp_path}/quarantine").where("status_code = 503").count()
        == 6
    )


def test_reports_read_persisted_training_runs(spark, odd_dir, runs):
    output_dir, report_df, rerun_df = runs["reported"].result()
    worse, better = collect_sorted_rows(report_df, "validation_roc_auc")
    assert [
        (row["best"], row["selected"], row["in_production"]) for row in (worse, better)
    ] == [(0, 0, 0), (1, 1, 1)]
    assert (
        worse["split_id"] == better["split_id"]
        and worse["fingerprint"] != better["fingerprint"]
    )
    assert (
        better["seed"],
        better["test_rows"],
        better["shared_records"],
        better["n_evaluations"],
    ) == (42, 61, 0, 3)
    assert better["input_columns"] == INCOME_CONTRACT.names and better[
        "model_features"
    ][5::10] == ["net_capital", "hours_band"]
    assert better["missing_sources"] == ["drift", "rollback", "smoke", "retraining"]
    assert rerun_df.count() == 2

    registry_dir = f"{output_dir}/registry"
    stored_runs = ModelRegistry(spark, registry_dir).runs.read().collect()
    assert all(
        json.loads(run.validation_statistics)["n_rows"]
        == run.overlap["test"]["base_rows"]
        for run in stored_runs
    )
    min_brier = min(run.evaluations["test"]["brier"] for run in stored_runs)
    assert (
        best_run(spark, odd_dir, metric="test_brier", registry_dir=registry_dir)
        .first()
        .test_brier
        == min_brier
    )
    assert (
        run_listing(spark, odd_dir, registry_dir=registry_dir)
        .where("param = 'model.max_iter'")
        .count()
        == 2
    )


def test_high_cardinality_feature_fits_logistic_but_raises_for_gbt(spark):
    contract = Contract(
        [Feature("shop", "categorical")], Target("sold", "false", "true")
    )
    shop_expr = "IF(id < 100010, string(id % 10001), concat('rare', id)) AS shop"
    df = spark.range(100_100).selectExpr(
        "id", shop_expr, "string(id >= 100010 OR id % 10001 % 2 = 0) AS sold"
    )
    model = fit(LogisticBaseline(), df, contract, ["id"])
    assert (
        evaluate(model.score(df), label=contract.target.label()).first().accuracy == 1
    )
    assert model.score(
        spark.sql("SELECT 'unseen' AS shop")
    ).first().probability == pytest.approx(0.5, abs=0.01)
    with pytest.raises(ValueError, match="shop has 10091 levels"):
        fit(SMALL_GBT, df, contract, ["id"])


def test_fit_is_independent_of_parallelism_and_cleans_up_checkpoints(
    spark, runs, monkeypatch
):
    wait(runs.values())
    contract = Contract([Feature("size", "numeric")], Target("sold", "false", "true"))
    fingerprints = set()
    columns = "id", "double(hash(id)) AS size", "string(hash(id) > hash(id, 1)) AS sold"
    for cores in (2, 7):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        df = spark.range(0, 80_000, 1, cores).selectExpr(*columns)
        fingerprints.add(fit(SMALL_GBT, df, contract, ["id"]).fingerprint(df, ["id"]))
    assert len(fingerprints) == 1
    assert not list(
        Path(get_shared_folder(spark).removeprefix("file:")).glob("**/rdd-*")
    )


def test_rows_are_validated_once_at_ingestion(spark, small_dir, tmp_path, monkeypatch):
    contract = read_contract(spark, small_dir)
    split_key_plans = []
    assign_splits = training.splitting.assign_splits

    def assign_splits_spy(valid_df, key, *args, **kwargs):
        split_key_plans.append(
            valid_df.select(*key)._jdf.queryExecution().executedPlan().toString()
        )
        return assign_splits(valid_df, key, *args, **kwargs)

    monkeypatch.setattr(training.splitting, "assign_splits", assign_splits_spy)
    data = training._prepare_census_training_data(
        training.read_raw_files(spark, small_dir), contract, str(tmp_path), 42
    )
    assert ["workclass" in plan for plan in split_key_plans] == [False]

    cleaned_df = spark.read.parquet(f"{tmp_path}/census").where("destination = role")
    invalid_df = spark.read.parquet(f"{tmp_path}/invalid_rows")
    assert (
        invalid_df.columns
        == data.splits.columns[:-1]
        == ["file_name", "role", "line_no", *INCOME_CONTRACT.columns]
    )
    for df, predicate in (
        (data.splits, contract.admits_row()),
        (invalid_df, f"NOT {contract.admits_row()}"),
    ):
        assert (
            sorted(df.select(data.key).collect())
            == sorted(cleaned_df.where(predicate).select(data.key).collect())
            != []
        )

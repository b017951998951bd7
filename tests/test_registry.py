import pytest

from sparkmon.operators import gate
from sparkmon.operators.gate import AcceptanceCriteria
from sparkmon.plans import registry_sql
from sparkmon.plans.registry import promote_and_roll_back
from sparkmon.sources.registry import ModelRegistry, RegistryError
from sparkmon.sources.tables import read_table
from tests.made_up import CORE_MODEL_NAME, TABLES, make_df, write
from tests.oracle import assert_same_rows, run_sql

PASSING_EVIDENCE = {
    "n_drifted": 1,
    "train_rows": 9_000,
    "candidate_auc": 0.94,
    "incumbent_auc": 0.92,
}


@pytest.fixture
def registry(spark, odd_dir, tmp_path):
    registry = ModelRegistry(spark, f"{tmp_path}/registry")
    registry.adopt(read_table(spark, odd_dir, "model_versions"))
    return registry


def test_batched_actions_produce_same_journal_and_are_idempotent(
    spark, registry, odd_dir, tmp_path
):
    registry.apply(read_table(spark, odd_dir, "registry_actions"), actions_per_pass=12)
    assert registry.journal.next_number() > 1
    journal_df = promote_and_roll_back(spark, odd_dir, tmp_path)
    assert_same_rows(
        journal_df.toArrow(), run_sql(odd_dir, registry_sql.PROMOTE_AND_ROLL_BACK)
    )
    assert (
        registry.journal.read()
        .filter("(outcome = 'refused') = (reason IS NULL)")
        .isEmpty()
    )


def test_long_history_is_replayed_in_order(spark, tmp_path):
    history = [
        action | {"action_id": i}
        for i, action in enumerate(TABLES["registry_actions"] * 8)
    ]
    data_dir = write(
        tmp_path, registry_actions=history, model_versions=TABLES["model_versions"]
    )
    journal_df = promote_and_roll_back(spark, data_dir)
    assert_same_rows(
        journal_df.toArrow(), run_sql(data_dir, registry_sql.PROMOTE_AND_ROLL_BACK)
    )


def test_rollback_is_reversible(registry):
    with pytest.raises(RegistryError, match="nothing is in production"):
        registry.roll_back(CORE_MODEL_NAME)
    registry.promote(CORE_MODEL_NAME, "1")
    registry.promote(CORE_MODEL_NAME, "10")
    assert [
        registry.roll_back(CORE_MODEL_NAME),
        registry.roll_back(CORE_MODEL_NAME),
    ] == ["1", "10"]
    assert (
        registry.resolve(CORE_MODEL_NAME),
        registry.resolve(CORE_MODEL_NAME, "previous"),
        registry.resolve("side"),
    ) == ("10", "1", None)


def test_register_increments_highest_version(registry):
    assert [
        registry.register(name, "somewhere", {}) for name in (CORE_MODEL_NAME, "fresh")
    ] == ["11", "1"]


def test_rejection_lists_reason_for_each_failed_criterion(spark):
    failing_evidence = PASSING_EVIDENCE | {
        "validation_errors": 5,
        "train_rows": 1,
        "candidate_auc": 0.1,
        "candidate_p95_ms": 9_999.0,
    }
    assert gate.apply_acceptance_criteria(
        make_df(spark, gate.EVIDENCE_SCHEMA, [failing_evidence])
    ).first().reasons == [
        "validation found 5 errors",
        "1 training rows, 5000 are needed",
        "ROC-AUC is 0.100000, 0.85 is needed",
        "p95 latency is 9999.000 ms, 50.0 is allowed",
        "ROC-AUC falls by 0.820000, 0.0 is allowed",
    ]


def test_acceptance_criteria_are_configurable(spark):
    evidence_df = make_df(
        spark,
        gate.EVIDENCE_SCHEMA,
        [PASSING_EVIDENCE | {"validation_errors": 1, "candidate_auc": 0.915}],
    )
    lenient_criteria = AcceptanceCriteria(
        require_clean_validation=False,
        max_allowed_degradation=0.01,
        min_absolute_improvement=-0.01,
    )
    assert gate.apply_acceptance_criteria(evidence_df).first().decision == "reject"
    assert (
        gate.apply_acceptance_criteria(evidence_df, lenient_criteria).first().decision
        == "promote"
    )

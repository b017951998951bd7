"""A table-backed model registry: runs, versions, tags, saved models, aliases and a journal of alias changes."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sparkmon.contract import Feature
from sparkmon.functions.sql import literal
from sparkmon.operators.aliases import replay_actions
from sparkmon.operators.estimators import FittedModel
from sparkmon.operators.grouping import extend, union_by_name, summarize
from sparkmon.operators.ordered import add_row_index
from sparkmon.operators.scoring import VERSION_KEY, LinearModel, get_version_row
from sparkmon.session import materialize, materialize_with_count
from sparkmon.sources.increments import AppendTable, KeyedTable
from sparkmon.sources.sinks import records
from sparkmon.sources.tables import SCHEMAS

ALIASES = ("production", "previous", "candidate")
ACTIONS_PER_PASS = 5_000

# An entry with a null action_id only sets or clears the candidate alias.
_JOURNAL_SCHEMA = """action_id bigint, model_name string, started_at timestamp, ended_at timestamp, outcome string,
    reason string, production_version string, previous_version string, is_last boolean, candidate_version string"""

RUN_RECORD_SCHEMA = """run_id string, experiment string, run_name string, estimator string, status string,
    start_time timestamp, random_state int, params string, dataset_version string, split_id string,
    train_rows bigint, validation_rows bigint, test_rows bigint, train_partitions int, training_seconds double,
    input_columns array<string>, model_features array<string>, validation_statistics string,
    shared_records bigint, overlap map<string, map<string, double>>, validation_roc_auc double,
    evaluations map<string, map<string, double>>, fingerprint string"""


class RegistryError(RuntimeError):
    """Raised when a promotion or rollback is refused."""


def save_bundle(spark: SparkSession, folder: str, model: FittedModel, run: dict) -> str:
    """Save a model, its preprocessing and its run record under the run id, and return the bundle path."""
    bundle = f"{folder}/bundles/{run['run_id']}"
    model.save(f"{bundle}/model")
    spark.sql(f"SELECT {literal(json.dumps(run))}").write.text(f"{bundle}/run")
    return bundle


def load_bundle(bundle: str, features: Sequence[Feature]) -> FittedModel:
    return FittedModel.load(f"{bundle}/model", features)


class ModelRegistry:
    """A registry of append-only model versions. Aliases identify the production, previous and candidate versions."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.runs = AppendTable(spark, f"{folder}/runs", RUN_RECORD_SCHEMA)
        self.versions = AppendTable(
            spark, f"{folder}/versions", f"{SCHEMAS['model_versions']}, bundle string"
        )
        self.journal = AppendTable(spark, f"{folder}/journal", _JOURNAL_SCHEMA)
        self.aliases = KeyedTable(
            spark,
            f"{folder}/aliases",
            "model_name string, alias string, model_version string",
            ["model_name", "alias"],
            present="model_version IS NOT NULL",
        )
        tag_schema = "model_name string, model_version string, key string, value string"
        self._later_tags = KeyedTable(
            spark, f"{folder}/tags", tag_schema, [*VERSION_KEY, "key"]
        )

    def record_runs(self, runs: Sequence[dict]) -> None:
        self.runs.append(records(self.spark, runs, RUN_RECORD_SCHEMA))

    def adopt(self, versions_df: DataFrame) -> None:
        """Import externally registered linear model versions, skipping those that already exist."""
        new_df = extend(versions_df, bundle="NULL").join(
            self.versions.read(), VERSION_KEY, "left_anti"
        )
        if self.versions.next_number() == 0 or not new_df.isEmpty():
            self.versions.append(new_df)

    def register(self, model_name: str, bundle: str, tags: dict[str, object]) -> str:
        """Register a saved bundle as the model's next version, and return that version."""
        existing_df = self.versions.read().filter(f"model_name = {literal(model_name)}")
        (version,) = existing_df.selectExpr(
            "string(coalesce(max(try_cast(model_version AS bigint)), 0) + 1)"
        ).first()
        tag_entries = [
            {"key": key, "value": None if value is None else str(value)}
            for key, value in tags.items()
        ]
        row = {
            "model_name": model_name,
            "model_version": version,
            "tags": tag_entries,
            "bundle": bundle,
        }
        self.versions.append(
            extend(
                records(self.spark, [row], self.versions.schema),
                created_at="current_timestamp()",
            )
        )
        return version

    def load(
        self, model_name: str, version: str, features: Sequence[Feature]
    ) -> FittedModel | LinearModel:
        """Load the given version as a model that can ``score`` a DataFrame."""
        versions_df = self.versions.read()
        bundle = get_version_row(versions_df, model_name, version).bundle
        return (
            load_bundle(bundle, features)
            if bundle
            else LinearModel.load(versions_df, model_name, version, features)
        )

    def set_tags(self, tags_df: DataFrame) -> None:
        """Upsert ``key``/``value`` tags on model versions without modifying the models."""
        self._later_tags.upsert(tags_df)

    def tagged_versions(self) -> DataFrame:
        """Return all versions, each with its current tags sorted by key."""
        tag_updates_df = summarize(
            self._later_tags.read(),
            VERSION_KEY,
            later="collect_list(struct(key, value))",
        )
        versions_df = self.versions.read().join(tag_updates_df, VERSION_KEY, "left")
        versions_df = extend(
            versions_df,
            tags="coalesce(tags, array())",
            later="coalesce(later, array())",
        )
        unchanged_tags_expr = (
            "filter(tags, tag -> array_contains(later.key, tag.key) IS NOT TRUE)"
        )
        return extend(
            versions_df, tags=f"sort_array(concat({unchanged_tags_expr}, later))"
        ).drop("later")

    def resolve(self, model_name: str, alias: str = "production") -> str | None:
        """Return the version that an alias points to, or None if it is unset."""
        self._update_aliases()
        row = (
            self.aliases.read()
            .filter(f"model_name = {literal(model_name)} AND alias = {literal(alias)}")
            .first()
        )
        return row.model_version if row else None

    def aliases_by_model(self) -> DataFrame:
        """Pivot the aliases to one row per aliased model, with an ``<alias>_version`` column for each alias."""
        self._update_aliases()
        pivot_exprs = {
            f"{alias}_version": f"max(IF(alias = '{alias}', model_version, NULL))"
            for alias in ALIASES
        }
        return summarize(self.aliases.read(), ["model_name"], **pivot_exprs)

    def stage(self, candidates_df: DataFrame) -> None:
        """Set each model's 'candidate' alias to its ``model_version``, if registered. Production is unchanged."""
        registered_df = candidates_df.join(
            self.versions.read(), VERSION_KEY, "left_semi"
        )
        self._enter(
            registered_df.selectExpr(
                "model_name",
                "'staged' AS outcome",
                "model_version AS candidate_version",
            )
        )

    def conclude(self, reviews_df: DataFrame) -> None:
        """Clear each reviewed model's 'candidate' alias, if set, and promote its ``model_version`` if ``passed``.

        Both changes are committed atomically.
        """
        promotions_df = self._now(
            extend(
                reviews_df.filter("passed"),
                action="'promote'",
                target_version="model_version",
            )
        )
        transitions_df = replay_actions(
            promotions_df, self.versions.read(), self.aliases_by_model()
        )
        self._enter(
            union_by_name(
                transitions_df,
                reviews_df.selectExpr("model_name", "'unstaged' AS outcome"),
            )
        )

    def promote(self, model_name: str, version: str) -> str:
        """Promote a version to production, and point 'previous' to the version it replaces."""
        return self._act(model_name, "promote", version)

    def roll_back(self, model_name: str, version: str | None = None) -> str:
        """Roll back to a version, by default the previous one. A rollback can itself be rolled back."""
        return self._act(model_name, "rollback", version)

    @staticmethod
    def _now(actions_df: DataFrame) -> DataFrame:
        """Add timestamps and an id to one action per model. Ids are negative to avoid colliding with logged actions."""
        id_expr = f"-1 - pmod(xxhash64('{uuid.uuid4()}', model_name), {2**62})"
        return extend(
            actions_df,
            action_id=id_expr,
            started_at="current_timestamp()",
            ended_at="current_timestamp()",
        )

    def _act(self, model_name: str, action: str, version: str | None) -> str:
        row = {"model_name": model_name, "action": action, "target_version": version}
        actions_df = self._now(records(self.spark, [row], SCHEMAS["registry_actions"]))
        self._enter(
            replay_actions(actions_df, self.versions.read(), self.aliases_by_model())
        )
        entry = self.journal.increment(self.journal.next_number() - 1).first()
        if entry.outcome == "refused":
            raise RegistryError(f"cannot {action} {model_name!r}: {entry.reason}")
        return entry.production_version

    def apply(
        self, actions_df: DataFrame, actions_per_pass: int = ACTIONS_PER_PASS
    ) -> None:
        """Apply, in order, the actions that are not yet in the journal.

        Each pass processes at most ``actions_per_pass`` actions per model and commits one journal increment.
        """
        pending_df, n_pending = materialize_with_count(
            actions_df.join(self.journal.read(), "action_id", "left_anti")
        )
        batches = [pending_df] if n_pending else []
        if n_pending > actions_per_pass:
            indexed_df = materialize(
                add_row_index(
                    pending_df,
                    ["model_name"],
                    "started_at",
                    "action_id",
                    n_rows=n_pending,
                )
            )
            (last_batch_index,) = indexed_df.selectExpr(
                f"max(place) DIV {actions_per_pass}"
            ).first()
            batches = [
                indexed_df.filter(f"place DIV {actions_per_pass} = {i}")
                for i in range(last_batch_index + 1)
            ]
        self._update_aliases()
        for batch_df in batches:
            self._enter(
                replay_actions(batch_df, self.versions.read(), self.aliases_by_model())
            )

    def _enter(self, entries_df: DataFrame) -> None:
        self.journal.append(union_by_name(self.journal.read(before=0), entries_df))
        self._update_aliases()

    def _update_aliases(self) -> None:
        """Sync the alias table with the journal. All aliases of a model are updated in one commit."""
        for increment_id in range(
            self.aliases.next_number(), self.journal.next_number()
        ):
            entries_df = self.journal.increment(increment_id)
            unpivot_expr = "stack(2, 'production', production_version, 'previous', previous_version) AS (alias, model_version)"
            candidate_exprs = (
                "'candidate' AS alias",
                "candidate_version AS model_version",
            )
            transitions_df = entries_df.filter("is_last").selectExpr(
                "model_name", unpivot_expr
            )
            staged_df = entries_df.filter("action_id IS NULL").selectExpr(
                "model_name", *candidate_exprs
            )
            self.aliases.upsert(transitions_df.unionByName(staged_df), increment_id)

"""Replay promotions and rollbacks to update a model's ``production`` and ``previous`` aliases."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparkmon.operators.grouping import extend, summarize

_REPLAY_CHUNK_SIZE = 64

_TARGET_VERSION = "coalesce(step.target_version, IF(step.action = 'rollback', state.previous_version, NULL))"

_REJECTION_REASON = f"""CASE
    WHEN step.action NOT IN ('promote', 'rollback') THEN 'the action is neither promote nor rollback'
    WHEN step.action = 'rollback' AND state.production_version IS NULL THEN 'nothing is in production'
    WHEN {_TARGET_VERSION} IS NULL THEN 'there is no version to go to'
    WHEN step.unregistered THEN 'the version is not registered'
    WHEN step.action = 'rollback' AND {_TARGET_VERSION} = state.production_version THEN 'the version is in production'
    END"""

_CHANGES_PRODUCTION = f"({_REJECTION_REASON} IS NULL AND {_TARGET_VERSION} IS DISTINCT FROM state.production_version)"

# State transition: the outcome of one action and the resulting aliases, given the previous state.
_NEXT_STATE = f"""named_struct(
    'action_id', step.action_id,
    'started_at', step.started_at,
    'ended_at', step.ended_at,
    'outcome', CASE WHEN {_CHANGES_PRODUCTION} THEN 'applied' WHEN {_REJECTION_REASON} IS NULL THEN 'unchanged' ELSE 'refused' END,
    'reason', {_REJECTION_REASON},
    'production_version', IF({_CHANGES_PRODUCTION}, {_TARGET_VERSION}, state.production_version),
    'previous_version', IF({_CHANGES_PRODUCTION}, state.production_version, state.previous_version))"""

_INITIAL_STATE = """named_struct('action_id', bigint(NULL), 'started_at', timestamp(NULL), 'ended_at', timestamp(NULL),
    'outcome', string(NULL), 'reason', string(NULL),
    'production_version', production_version, 'previous_version', previous_version)"""


def replay_actions(
    actions_df: DataFrame, versions_df: DataFrame, aliases_df: DataFrame
) -> DataFrame:
    """Apply each model's actions in order, starting from its row in ``aliases_df``, if any.

    Returns one row per action with its ``outcome``, the ``reason`` if it was refused, both resulting aliases,
    and an ``is_last`` flag for the model's final action. Each action depends on all earlier ones, so a model's
    actions are collected into one row and folded; :class:`~sparkmon.sources.registry.ModelRegistry` passes
    them in bounded batches.
    """
    registered_df = versions_df.selectExpr(
        "model_name", "model_version AS target_version", "TRUE AS registered"
    ).distinct()
    flagged_df = extend(
        actions_df.join(registered_df, ["model_name", "target_version"], "left"),
        unregistered="target_version IS NOT NULL AND registered IS NULL",
    )
    steps_expr = "sort_array(collect_list(struct(started_at, action_id, ended_at, action, target_version, unregistered)))"
    models_df = summarize(flagged_df, ["model_name"], steps=steps_expr).join(
        aliases_df, "model_name", "left"
    )
    next_entry_expr = f"transform(slice(journal, -1, 1), state -> {_NEXT_STATE})"
    # Spark copies an array on every append, so build the journal in chunks rather than one entry at a time.
    chunk_expr = f"""aggregate(
        slice(steps, start, {_REPLAY_CHUNK_SIZE}), slice(done, -1, 1), (journal, step) -> concat(journal, {next_entry_expr}))"""
    journal_expr = f"""aggregate(
        sequence(1, size(steps), {_REPLAY_CHUNK_SIZE}), array({_INITIAL_STATE}),
        (done, start) -> concat(done, slice({chunk_expr}, 2, {_REPLAY_CHUNK_SIZE})))"""
    entries_df = models_df.selectExpr(
        "model_name",
        "size(steps) AS n_steps",
        f"posexplode({journal_expr}) AS (place, entry)",
    )
    return entries_df.filter("place > 0").selectExpr(
        "model_name", "entry.*", "place = n_steps AS is_last"
    )

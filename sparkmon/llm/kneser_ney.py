"""Interpolated Kneser-Ney bigram models for two classes, with backoff to their pooled counts.

For class c, a token w following u, and discount D::

    P_c(w | u) = max(n_c(u, w) - D, 0) / n_c(u) + rest_c(u) * P_c(w)
    P_c(w)     = max(k_c(w) - D, 0) / sum(k_c)  + rest_c * P(w)
    P(w)       = (k(w) + 1) / sum(k + 1)

The continuation count k_c(w) is the number of distinct tokens preceding w in class c, and k(w) is the
same over both classes. Each rest is a backoff weight: the probability mass left by the discounted terms.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmon.functions.sql import literal
from sparkmon.llm.rows import skew_aware_lookup
from sparkmon.operators.grouping import extend, summarize
from sparkmon.session import materialize_with_count, materialize_with_metrics

CLASSES = ("ordinary", "toxic")
START_TOKEN = 0


@dataclass(frozen=True)
class KneserNey:
    """In-memory models for both classes over tokens 0 to n - 1. All arrays except ``bigrams`` have one row per class."""

    bigrams: np.ndarray
    discounted: np.ndarray
    rest: np.ndarray
    continuation: np.ndarray

    def probabilities(self, previous: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the per-class probability of each token given the previous token."""
        bigram_keys = previous * self.rest.shape[1] + tokens
        indices = np.searchsorted(self.bigrams, bigram_keys)
        discounted_probs = self.discounted[:, indices] * (
            self.bigrams[indices] == bigram_keys
        )
        return discounted_probs + self.rest[:, previous] * self.continuation[:, tokens]

    def mean_log_likelihoods(self, tokens: np.ndarray) -> np.ndarray:
        """Return the mean log-likelihood per token for each class, or 0 if there are no tokens."""
        previous = np.append(START_TOKEN, tokens)[:-1]
        return np.log(self.probabilities(previous, tokens)).sum(axis=1) / max(
            len(tokens), 1
        )


@dataclass(frozen=True)
class KneserNeyTables:
    """Distributed models for both classes: materialized tables with their join keys and row counts, and SQL formulas."""

    tables: tuple[tuple[DataFrame, list[str], int], ...]
    formulas: dict[str, str]

    def probabilities(self, bigrams: DataFrame) -> DataFrame:
        """Add one column per class with the probability of ``token`` given ``previous``."""
        joined = bigrams
        for table, join_keys, n_rows in self.tables:
            joined = skew_aware_lookup(joined, table, join_keys, "demand", n_rows).drop(
                "demand"
            )
        return extend(joined, **self.formulas).select(*bigrams.columns, *CLASSES)


def _validate_discount(discount: float) -> None:
    if not 0 < discount < 1:
        raise ValueError("discount must lie between 0 and 1")


def _aggregate_per_token(
    counts: DataFrame, token_column: str, n_tokens: int, **aggregates: str
) -> np.ndarray:
    table = summarize(counts, [token_column], **aggregates).toArrow()
    dense = np.zeros((len(aggregates), n_tokens))
    dense[:, table[token_column].to_numpy()] = [
        table[name].to_numpy() for name in aggregates
    ]
    return dense


def estimate(
    counts: DataFrame, n_tokens: int, discount: float, max_bigrams: int
) -> KneserNey:
    """Estimate the models from a materialized table of ``previous``, ``token`` and one count per class.

    Totals and continuation counts cover all bigrams. The model is pruned to the ``max_bigrams`` most
    frequent bigrams, and the pruned mass goes to the backoff weight so probabilities still sum to 1.
    """
    _validate_discount(discount)
    totals = _aggregate_per_token(
        counts, "previous", n_tokens, **{name: f"sum({name})" for name in CLASSES}
    )
    context_aggs = {name: f"count_if({name} > 0)" for name in CLASSES}
    contexts = _aggregate_per_token(
        counts, "token", n_tokens, **context_aggs, shared="count(*)"
    )
    per_class = contexts[:-1]
    pooled = contexts[-1] + 1
    continuation = np.maximum(per_class - discount, 0) / np.maximum(
        per_class.sum(axis=1, keepdims=True), 1
    )
    continuation += (
        (1 - continuation.sum(axis=1, keepdims=True)) * pooled / pooled.sum()
    )

    top_bigrams = counts.orderBy(
        F.expr(" + ".join(CLASSES)).desc(), "previous", "token"
    ).limit(max_bigrams)
    bigram_table = top_bigrams.toArrow().sort_by(
        [("previous", "ascending"), ("token", "ascending")]
    )
    previous = bigram_table["previous"].to_numpy()
    bigram_counts = np.stack([bigram_table[name].to_numpy() for name in CLASSES])
    discounted = np.maximum(bigram_counts - discount, 0) / np.maximum(
        totals[:, previous], 1
    )
    backoff_weights = 1 - np.stack(
        [np.bincount(previous, probs, n_tokens) for probs in discounted]
    )
    # Append a sentinel larger than every real bigram key so searchsorted always returns a valid index.
    bigrams = np.append(
        previous * n_tokens + bigram_table["token"].to_numpy(), n_tokens**2
    )
    return KneserNey(
        bigrams, np.pad(discounted, ((0, 0), (0, 1))), backoff_weights, continuation
    )


def estimate_tables(
    counts: DataFrame, n_tokens: int, discount: float
) -> KneserNeyTables:
    """Estimate the models like :func:`estimate`, but without pruning. Only totals are collected to the driver."""
    _validate_discount(discount)

    def discounted_count_expr(count: str) -> str:
        return f"greatest({count} - {literal(discount)}, 0D)"

    frequency_expr = f"sum({' + '.join(CLASSES)})"
    history_aggs = {f"{name}_total": f"sum({name})" for name in CLASSES}
    history_aggs |= {f"{name}_followers": f"count_if({name} > 0)" for name in CLASSES}
    histories, n_histories = materialize_with_count(
        summarize(counts, ["previous"], **history_aggs, demand=frequency_expr)
    )
    context_aggs = {f"{name}_contexts": f"count_if({name} > 0)" for name in CLASSES} | {
        "contexts": "count(*)"
    }
    contexts, totals = materialize_with_metrics(
        summarize(counts, ["token"], **context_aggs, demand=frequency_expr),
        **{name: f"coalesce(sum({name}), 0)" for name in context_aggs},
        **{f"{name}_tokens": f"count_if({name}_contexts > 0)" for name in CLASSES},
        tokens="count(*)",
    )

    def probability_expr(name: str) -> str:
        n_bigrams = totals[f"{name}_contexts"]
        pooled_weight = (
            discount * totals[f"{name}_tokens"] / n_bigrams if n_bigrams else 1.0
        )
        pooled_prob = f"(coalesce(contexts, 0) + 1) / {totals['contexts'] + n_tokens}"
        continuation = f"{discounted_count_expr(f'{name}_contexts')} / {max(n_bigrams, 1)} + {literal(pooled_weight)} * {pooled_prob}"
        backoff_weight = f"coalesce(try_divide({literal(discount)} * {name}_followers, {name}_total), 1)"
        return f"{discounted_count_expr(name)} / greatest({name}_total, 1) + {backoff_weight} * ({continuation})"

    tables = (
        (
            extend(counts, demand=" + ".join(CLASSES)),
            ["previous", "token"],
            totals["contexts"],
        ),
        (histories, ["previous"], n_histories),
        (contexts, ["token"], totals["tokens"]),
    )
    return KneserNeyTables(tables, {name: probability_expr(name) for name in CLASSES})

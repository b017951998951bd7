"""Vectorized scoring of fitted models using lookup tables.

Spark ML traverses every tree for every row, which takes tens of microseconds. This module encodes each tree's
leaves, from left to right, as a bitmask. Each feature value masks out unreachable leaves in all trees at once,
and the first remaining leaf gives the prediction. Categorical levels are also indexed per batch, and linear
models sum their weights without building one-hot vectors. Scores match Spark ML up to rounding error.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.ml.classification import GBTClassificationModel, LogisticRegressionModel
from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkmon.functions.sql import quote_identifier

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The leaves of a deeper tree may not fit in a 64-bit mask.
MAX_DEPTH = 6
# Levels are rehashed for every batch, which only pays off with fewer levels than rows per batch.
MAX_WEIGHTS = 10_000

# Number of (row, tree) pairs per chunk, sized to fit in the CPU cache.
_PAIRS_AT_ONCE = 50_000
_NODE = re.compile(r"If \(feature (\d+) (?:<= (\S+)|in \{(.*)\})\)|Predict: (\S+)")

# (tree index, leaf mask of the left subtree, threshold or levels that select the left branch)
type Split = tuple[int, int, float | list[float]]


@dataclass(frozen=True)
class ModelInput:
    """A numeric column, or a categorical column encoded by index in ``levels``. Unseen values get ``len(levels)``."""

    column: str
    levels: Sequence[str] | None = None


def _apply_batch_udf(
    batch_fn: Callable[[list[np.ndarray]], np.ndarray], inputs: Sequence[ModelInput]
) -> Column:
    """Apply ``batch_fn`` to the numerically encoded inputs in an Arrow UDF."""
    known_levels = [
        None if feature.levels is None else pa.array(feature.levels, pa.string())
        for feature in inputs
    ]

    def margin(*columns: pa.Array) -> pa.Array:
        encoded_columns = (
            (
                column
                if levels is None
                else pc.index_in(column, levels).fill_null(len(levels))
            )
            for column, levels in zip(columns, known_levels, strict=True)
        )
        return pa.array(
            batch_fn(
                [encoded.to_numpy(zero_copy_only=False) for encoded in encoded_columns]
            )
        )

    input_columns = (
        F.col(quote_identifier(feature.column)).cast(
            "double" if feature.levels is None else "string"
        )
        for feature in inputs
    )
    return F.arrow_udf(margin, "double")(*input_columns)


def _parse_trees(
    model: GBTClassificationModel,
) -> tuple[dict[int, list[Split]], np.ndarray]:
    """Return the splits for each feature and the weighted leaf values, indexed by tree and leaf.

    ``toDebugString`` lists all nodes in preorder at full precision, so parsing it avoids a JVM call per node.
    """
    nodes = _NODE.finditer(model.toDebugString)
    splits = {}
    leaf_values = np.zeros((model.getNumTrees, 2 ** model.getMaxDepth()))

    def parse_subtree(tree: int, first_leaf: int) -> int:
        feature, threshold, levels, prediction = next(nodes).groups()
        if prediction:
            leaf_values[tree, first_leaf] = float(prediction)
            return first_leaf + 1
        first_right_leaf = parse_subtree(tree, first_leaf)
        condition = float(threshold) if threshold else json.loads(f"[{levels}]")
        splits.setdefault(int(feature), []).append(
            (tree, 2**first_right_leaf - 2**first_leaf, condition)
        )
        return parse_subtree(tree, first_right_leaf)

    for tree in range(len(leaf_values)):
        parse_subtree(tree, 0)
    return splits, leaf_values * np.array(model.treeWeights)[:, None]


def _build_reachable_leaf_masks(
    splits: Sequence[Split], full_masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature's upper bin edges and the bitmask of reachable leaves for each bin and tree."""
    conditions = [condition for _, _, condition in splits]
    is_categorical = any(isinstance(condition, list) for condition in conditions)
    edges = (
        np.arange(np.concatenate(conditions).max() + 1)
        if is_categorical
        else np.unique(conditions)
    )
    bin_values = np.append(edges, np.nan)
    leaf_masks = np.tile(full_masks, (len(bin_values), 1))
    for tree, left_mask, condition in splits:
        goes_left = (
            np.isin(bin_values, condition)
            if is_categorical
            else bin_values <= condition
        )
        leaf_masks[~goes_left, tree] &= ~leaf_masks.dtype.type(left_mask)
    return edges, leaf_masks


def tree_probability(
    model: GBTClassificationModel, inputs: Sequence[ModelInput]
) -> Column:
    """Compute a GBT model's positive-class probability from its inputs. Depth must not exceed :data:`MAX_DEPTH`."""
    splits, leaf_values = _parse_trees(model)
    n_trees, n_leaves = leaf_values.shape
    full_masks = np.full(n_trees, 2**n_leaves - 1, np.min_scalar_type(2**n_leaves - 1))
    edges, mask_tables = zip(
        *(
            _build_reachable_leaf_masks(splits.get(i, []), full_masks)
            for i in range(len(inputs))
        ),
        strict=True,
    )
    tree_offsets = np.arange(n_trees) * n_leaves - 1
    chunk_size = max(1, _PAIRS_AT_ONCE // n_trees)

    def compute_margins(features: list[np.ndarray]) -> np.ndarray:
        bins = list(map(np.searchsorted, edges, features))
        margins = np.empty(len(features[0]))
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(margins), chunk_size)
        ):
            leaf_masks = mask_tables[0].take(bins[0][chunk], axis=0)
            for mask_table, feature_bins in zip(mask_tables[1:], bins[1:], strict=True):
                leaf_masks &= mask_table.take(feature_bins[chunk], axis=0)
            margins[chunk] = leaf_values.take(
                tree_offsets + _lowest_set_bit_positions(leaf_masks)
            ).sum(axis=1)
        return margins

    return 1 / (1 + F.exp(-2 * _apply_batch_udf(compute_margins, inputs)))


def linear_probability(
    model: LogisticRegressionModel,
    inputs: Sequence[ModelInput],
    feature_sizes: Sequence[int],
) -> Column:
    """Compute a logistic regression's positive-class probability, given ``feature_sizes`` weights per input.

    Levels beyond an input's size share its last weight. Unseen levels contribute 0.
    """
    weights = np.split(model.coefficients.toArray(), np.cumsum(feature_sizes)[:-1])
    intercept = model.intercept
    weight_tables = [
        (
            None
            if feature.levels is None
            else np.append(
                feature_weights.take(range(len(feature.levels)), mode="clip"), 0
            )
        )
        for feature, feature_weights in zip(inputs, weights, strict=True)
    ]

    def compute_margins(features: list[np.ndarray]) -> np.ndarray:
        terms = zip(features, weights, weight_tables, strict=True)
        return (
            sum(
                values * weight if table is None else table.take(values)
                for values, weight, table in terms
            )
            + intercept
        )

    return 1 - 1 / (1 + F.exp(_apply_batch_udf(compute_margins, inputs)))


def _lowest_set_bit_positions(masks: np.ndarray) -> np.ndarray:
    """Return the 1-based position of the lowest set bit in each mask."""
    return np.bitwise_count(masks ^ (masks - 1))

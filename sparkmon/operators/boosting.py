"""Histogram-based gradient boosting for large tables, using one Spark aggregation per tree level.

``GBTClassifier`` keeps several objects per row and scans all rows at every level, which takes microseconds per
row and tree. Here the executors cache blocks of binned rows, about one byte per feature, and compute histograms
only for the smaller child of each split. The driver receives only these histograms. Loss, binning and splits
follow the classifier's rules, and the result is a ``GBTClassificationModel``.

Residuals are summed as integers, so the trees do not depend on the order or partitioning of the rows.
"""

from __future__ import annotations

import gc
import json
import math
import operator
import sys
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, Row, SparkSession

from sparkmon.operators.binning import (
    CODES,
    BinnedFeature,
    bin_inputs,
    pack_binned_chunks,
)
from sparkmon.session import (
    Folder,
    checkpointed,
    resolve_hadoop_path,
    get_shared_folder,
)

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Node IDs fit in one byte: the root is 1, and the children of n are 2n and 2n + 1.
_ROOT = 1
_MAX_DEPTH = 7
# These limits on chunks and fractional bits keep a block's residual sums exact in double precision.
_CHUNKS_PER_BLOCK = 6
_RESIDUAL_PRECISION_BITS = 34
_TREES_PER_CHECKPOINT = 20
_HISTOGRAMS_PER_SUM = 64
_NODES_PER_LOOKUP = 64
# A column is sparse in a block if less than this fraction of the rows differ from its most frequent code.
_SPARSE_FRACTION = 0.25

_SAVED_NODE_SCHEMA = """treeID int, nodeData struct<id: int, prediction: double, impurity: double,
    impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""

# (packed bin columns, bit-packed labels, margins of the current ensemble). A column may be truncated,
# in which case its last code applies to all remaining rows.
type Block = tuple[list[bytes], np.ndarray, np.ndarray]
# Split rule: (node ID, split column, per-code offset from the node ID to the child ID).
type Turn = tuple[int, int, bytes]
# Node lookup: for each column and code, a bitmask of the target nodes that a row with that code can reach.
type Sieve = dict[int, np.ndarray]


@dataclass(frozen=True)
class _Node:
    n_rows: int
    value: float
    gain: float = -1.0
    feature: int = -1
    left_bins: Sequence[int] = ()


def supports_params(max_bins: int, max_depth: int) -> bool:
    """Return whether bin indices and node IDs fit in one byte, as :func:`fit_gbt` requires."""
    return max_bins <= CODES and max_depth <= _MAX_DEPTH


def _build_block(columns: np.ndarray, labels: np.ndarray) -> Block:
    """Build a block, sorting rows with a rare code in a sparse column first so those columns can be truncated.

    At least one column always keeps its full length.
    """
    is_rare = np.stack([codes != np.bincount(codes).argmax() for codes in columns])
    rare_fractions = is_rare.mean(axis=1)
    is_sparse = rare_fractions < min(_SPARSE_FRACTION, rare_fractions.max())
    order = np.argsort(~is_rare[is_sparse].any(axis=0), kind="stable")
    packed_columns = [codes[order].tobytes() for codes in columns]
    for index in np.flatnonzero(is_sparse):
        last_code = packed_columns[index][-1:]
        packed_columns[index] = packed_columns[index].rstrip(last_code) + last_code
    return packed_columns, np.packbits(labels[order]), np.zeros(len(labels))


def _iter_blocks(pieces: Iterable[Row]) -> Iterator[Block]:
    for chunks in batched(pieces, _CHUNKS_PER_BLOCK):
        matrix = np.hstack(
            [
                np.frombuffer(chunk.codes, np.uint8).reshape(-1, chunk.n)
                for chunk in chunks
            ]
        )
        yield _build_block(matrix[:-1], matrix[-1])


def _build_node_lookup(split_rules: Sequence[Turn], node_ids: Sequence[int]) -> Sieve:
    """Merge the splits on the paths to the given nodes into one lookup table per column.

    No node in ``node_ids`` may be a descendant of another.
    """
    rules_by_node = {
        node_id: (column, np.frombuffer(offsets, np.uint8))
        for node_id, column, offsets in split_rules
    }
    all_nodes_mask = np.full(
        CODES, 2 ** len(node_ids) - 1, np.min_scalar_type(2 ** len(node_ids) - 1)
    )
    lookup = {}
    for bit, node_id in enumerate(node_ids):
        while node_id != _ROOT:
            column, offsets = rules_by_node[node_id // 2]
            lookup.setdefault(column, all_nodes_mask.copy())[
                offsets != node_id - node_id // 2
            ] &= ~all_nodes_mask.dtype.type(2**bit)
            node_id //= 2
    return lookup


def _route_rows(columns: Sequence[bytes], lookup: Sieve) -> np.ndarray:
    """Return a bitmask per row identifying the target node it reaches, or 0 if it reaches none."""
    dtype = np.result_type(np.uint8, *lookup.values())
    node_masks = np.full(
        max(map(len, columns)), np.iinfo(dtype).max if lookup else 1, dtype
    )
    for column, masks_by_code in lookup.items():
        if dtype == np.uint8:
            column_masks = np.frombuffer(
                columns[column].translate(masks_by_code.tobytes()), dtype
            )
        else:
            column_masks = masks_by_code.take(np.frombuffer(columns[column], np.uint8))
        node_masks[: len(column_masks)] &= column_masks
        node_masks[len(column_masks) :] &= column_masks[-1]
    return node_masks


def _leaf_values(
    tree: dict[int, _Node], split_rules: Sequence[Turn], weight: float
) -> list[tuple[Sieve, np.ndarray]]:
    """Return a node lookup and the weighted leaf values, indexed by bit position, for each group of leaves.

    The values are zero-padded so that rows whose leaf is in another group get 0.
    """
    leaf_groups = batched(
        (node_id for node_id, node in tree.items() if not node.left_bins),
        _NODES_PER_LOOKUP,
    )
    return [
        (
            _build_node_lookup(split_rules, leaves),
            np.pad(
                [weight * tree[leaf].value for leaf in leaves], (0, _NODES_PER_LOOKUP)
            ),
        )
        for leaves in leaf_groups
    ]


def _update_margins(leaves: Sequence[tuple[Sieve, np.ndarray]], block: Block) -> Block:
    columns, labels, margins = block
    for lookup, values in leaves:
        margins = margins + values.take(
            np.bitwise_count(_route_rows(columns, lookup) - 1)
        )
    return columns, labels, margins


def _count(lookup: Sieve, n_nodes: int, scale: float, block: Block) -> np.ndarray:
    """Compute one block's partial result for :func:`_compute_histograms`, indexed by column, node and code."""
    columns, labels, margins = block
    signs = 2 * np.unpackbits(labels, count=len(margins)).view(np.int8) - 1
    codes = [np.frombuffer(column, np.uint8) for column in columns]
    if lookup:
        node_masks = _route_rows(columns, lookup)
        row_indices = np.flatnonzero(node_masks != 0)
        node_offsets = (
            np.bitwise_count(node_masks.take(row_indices) - 1).astype(np.uint16) * CODES
        )
        signs = signs.take(row_indices)
        margins = margins.take(row_indices)
        ends = row_indices.searchsorted([len(column_codes) for column_codes in codes])
        codes = [
            node_offsets[:end] + column_codes.take(row_indices[:end])
            for column_codes, end in zip(codes, ends, strict=True)
        ]
    # Pack each row's count (real) and residual (imaginary) into a complex number to sum both in a single pass.
    float_signs = signs.astype(float)
    row_stats = np.ones(len(signs), complex)
    np.rint(
        4 * scale * float_signs / (1 + np.exp(2 * float_signs * margins)),
        out=row_stats.imag,
    )
    sums = np.zeros((len(columns), n_nodes, CODES), complex)
    for column_sums, column_codes in zip(sums, codes, strict=True):
        np.add.at(
            column_sums.reshape(-1),
            column_codes.astype(np.intp),
            row_stats[: len(column_codes)],
        )
    totals = sums.sum(axis=2)
    full_column = np.argmax([len(column) for column in columns])
    sums[np.arange(len(columns)), :, [column[-1] for column in columns]] += (
        totals[full_column] - totals
    )
    return sums.view(float).astype(np.int64).reshape(*sums.shape, 2)


def _compute_histograms(
    blocks: RDD, split_rules: Sequence[Turn], node_ids: Sequence[int], scale: float
) -> np.ndarray:
    """Compute row counts and residual sums (multiplied by ``scale``), indexed by node, column and code."""
    lookup = _build_node_lookup(split_rules, node_ids)

    def compute_block_histograms(partition: Iterable[Block]) -> Iterator[np.ndarray]:
        # Workers run GC after every task. Freeze once per worker so that it skips the objects of loaded modules.
        if gc.get_freeze_count() < len(gc.get_objects()):
            gc.freeze()
        return (_count(lookup, len(node_ids), scale, block) for block in partition)

    depth = math.ceil(math.log(blocks.getNumPartitions() + 1, _HISTOGRAMS_PER_SUM))
    return (
        blocks.mapPartitions(compute_block_histograms)
        .treeReduce(operator.add, depth)
        .swapaxes(0, 1)
    )


def _make_leaf(totals: np.ndarray, residual_unit: float) -> _Node:
    return _Node(int(totals[0]), float(totals[1] / totals[0] * residual_unit))


def _find_best_split(
    histogram: np.ndarray,
    features: Sequence[BinnedFeature],
    min_rows: int,
    residual_unit: float,
) -> tuple[_Node, _Node, _Node] | None:
    """Return the node and its two leaves for the split with the largest variance reduction, or None if none reduces it."""
    totals = histogram[0].sum(axis=0)
    best_split = None
    best_gain = 0.0
    parent = _make_leaf(totals, residual_unit)
    for feature_index, feature in enumerate(features):
        sums = np.zeros((feature.n_bins, 2), np.int64)
        np.add.at(sums, feature.bins_of_codes(), histogram[feature.column])
        order = np.flatnonzero(sums[:, 0])
        if feature.edges is None:
            order = order[np.argsort(sums[order, 1] / sums[order, 0], kind="stable")]
        if len(order) < 2:
            continue
        left = sums[order[:-1]].cumsum(axis=0)
        right = totals - left
        mean_diff = (
            left[:, 1] / left[:, 0] - right[:, 1] / right[:, 0]
        ) * residual_unit
        gains = mean_diff**2 * (
            left[:, 0].astype(float) * right[:, 0] / parent.n_rows**2
        )
        gains[np.minimum(left[:, 0], right[:, 0]) < min_rows] = 0
        cut = gains.argmax()
        if gains[cut] > best_gain:
            best_gain = float(gains[cut])
            node = _Node(
                parent.n_rows,
                parent.value,
                best_gain,
                feature_index,
                order[: cut + 1].tolist(),
            )
            best_split = (
                node,
                _make_leaf(left[cut], residual_unit),
                _make_leaf(right[cut], residual_unit),
            )
    return best_split


def _grow_tree(
    blocks: RDD,
    features: Sequence[BinnedFeature],
    classifier: GBTClassifier,
    scale: float,
    residual_unit: float,
) -> tuple[dict[int, _Node], list[Turn]]:
    """Fit one regression tree to the residuals.

    Uses histogram subtraction: the larger child's histogram is its parent's minus its sibling's.
    """
    (root_histogram,) = _compute_histograms(blocks, [], [_ROOT], scale)
    tree, split_rules, level_histograms = (
        {_ROOT: _make_leaf(root_histogram[0].sum(axis=0), residual_unit)},
        [],
        {_ROOT: root_histogram},
    )
    for depth in range(1, classifier.getMaxDepth() + 1):
        smaller_children = []
        for node_id, histogram in level_histograms.items():
            if split := _find_best_split(
                histogram, features, classifier.getMinInstancesPerNode(), residual_unit
            ):
                tree[node_id], tree[2 * node_id], tree[2 * node_id + 1] = split
                feature = features[tree[node_id].feature]
                goes_right = ~np.isin(feature.bins_of_codes(), tree[node_id].left_bins)
                split_rules.append(
                    (
                        node_id,
                        feature.column,
                        (node_id + goes_right).astype(np.uint8).tobytes(),
                    )
                )
                smaller_children.append(
                    min(
                        2 * node_id,
                        2 * node_id + 1,
                        key=lambda child_id: tree[child_id].n_rows,
                    )
                )
        if not smaller_children or depth == classifier.getMaxDepth():
            break
        child_histograms = dict(
            zip(
                smaller_children,
                _compute_histograms(blocks, split_rules, smaller_children, scale),
                strict=True,
            )
        )
        level_histograms = child_histograms | {
            node_id ^ 1: level_histograms[node_id // 2] - histogram
            for node_id, histogram in child_histograms.items()
        }
    return tree, split_rules


def _remove_checkpoint(spark: SparkSession, blocks: RDD) -> None:
    if checkpoint_dir := blocks.getCheckpointFile():
        file_system, path = resolve_hadoop_path(spark, checkpoint_dir)
        file_system.delete(path, True)


def _serialize_tree(
    tree: dict[int, _Node], features: Sequence[BinnedFeature]
) -> Iterator[tuple]:
    """Yield a tree's nodes in Spark ML's storage format.

    Impurities are NaN because training never needs the squared residuals.
    """
    saved_ids = {node_id: index for index, node_id in enumerate(sorted(tree))}
    for node_id, node in tree.items():
        if not node.left_bins:
            split = [], -1
        elif (edges := features[node.feature].edges) is not None:
            split = [edges[node.left_bins[-1]]], -1
        else:
            split = sorted(map(float, node.left_bins)), features[node.feature].n_bins
        impurity_stats = [float(node.n_rows), node.n_rows * node.value, math.nan]
        children = saved_ids.get(2 * node_id, -1), saved_ids.get(2 * node_id + 1, -1)
        yield saved_ids[
            node_id
        ], node.value, math.nan, impurity_stats, node.n_rows, node.gain, *children, (
            node.feature,
            *split,
        )


def _to_spark_model(
    spark: SparkSession,
    classifier: GBTClassifier,
    features: Sequence[BinnedFeature],
    trees: Sequence[tuple[dict, float]],
) -> GBTClassificationModel:
    """Convert the weighted trees to a Spark ML model by writing them in its storage format and loading the result."""

    def build_metadata(class_name: str, params: dict, **extra_fields: int) -> str:
        base_metadata = {
            "class": f"org.apache.spark.ml.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            base_metadata
            | {"uid": classifier.uid, "paramMap": params, "defaultParamMap": {}}
            | extra_fields
        )

    params = {
        param.name: value for param, value in classifier.extractParamMap().items()
    }
    model_metadata = build_metadata(
        "classification.GBTClassificationModel",
        params,
        numFeatures=len(features),
        numTrees=len(trees),
    )
    tree_metadata = build_metadata("regression.DecisionTreeRegressionModel", {})
    tree_rows = [
        (tree_id, tree_metadata, weight) for tree_id, (_, weight) in enumerate(trees)
    ]
    node_rows = [
        (tree_id, node)
        for tree_id, (tree, _) in enumerate(trees)
        for node in _serialize_tree(tree, features)
    ]
    shared_folder = get_shared_folder(spark)
    scratch_name = f"sparkmon-scratch-{uuid.uuid4().hex}"
    path = f"{shared_folder}/{scratch_name}"
    try:
        spark.createDataFrame([(model_metadata,)], "value string").coalesce(
            1
        ).write.text(f"{path}/metadata")
        spark.createDataFrame(tree_rows, "_1 int, _2 string, _3 double").write.parquet(
            f"{path}/treesMetadata"
        )
        spark.createDataFrame(node_rows, _SAVED_NODE_SCHEMA).write.parquet(
            f"{path}/data"
        )
        return GBTClassificationModel.load(path)
    finally:
        Folder(spark, shared_folder).remove(scratch_name)


def _fit_weighted_trees(
    spark: SparkSession,
    blocks: RDD,
    features: Sequence[BinnedFeature],
    classifier: GBTClassifier,
    n_rows: int,
) -> list[tuple[dict[int, _Node], float]]:
    # A residual is at most 4, so the sum over all rows stays within 64 bits.
    scale = 2.0 ** min(_RESIDUAL_PRECISION_BITS, 60 - n_rows.bit_length())
    trees, cached_rdds, checkpointed_rdds = [], [], []
    try:
        for iteration in range(classifier.getMaxIter()):
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
            if iteration % _TREES_PER_CHECKPOINT == 0:
                blocks.checkpoint()
                checkpointed_rdds.append(blocks)
            # The first tree has weight 1 and fits the labels directly, which equal half the residuals at margin 0.
            residual_unit, weight = (
                (1 / scale, classifier.getStepSize())
                if iteration
                else (0.5 / scale, 1.0)
            )
            tree, split_rules = _grow_tree(
                blocks, features, classifier, scale, residual_unit
            )
            trees.append((tree, weight))
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            if len(checkpointed_rdds) > 1:
                _remove_checkpoint(spark, checkpointed_rdds.pop(0))
            blocks = blocks.map(
                partial(_update_margins, _leaf_values(tree, split_rules, weight))
            )
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
        for rdd in checkpointed_rdds:
            _remove_checkpoint(spark, rdd)
    return trees


def fit_gbt(
    classifier: GBTClassifier,
    df: DataFrame,
    feature_cols: Sequence[str],
    n_rows: int,
    n_partitions: int,
) -> GBTClassificationModel:
    """Fit the classifier's trees to all rows. The input ``columns`` are finite numbers or indexed levels."""
    spark = df.sparkSession
    features = bin_inputs(df, feature_cols, classifier.getMaxBins())
    # A retried task might chunk its rows differently, so checkpoint the chunks before repartitioning.
    with checkpointed(
        pack_binned_chunks(df, features, classifier.getLabelCol())
    ) as chunks_df:
        blocks = chunks_df.repartition(n_partitions).rdd.mapPartitions(_iter_blocks)
        trees = _fit_weighted_trees(spark, blocks, features, classifier, n_rows)
    return _to_spark_model(spark, classifier, features, trees)

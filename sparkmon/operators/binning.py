"""Bin the input features of tree models and pack them into a few bytes per row."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row

from sparkmon.contract import NUMERIC, Feature
from sparkmon.functions.sql import quote_identifiers
from sparkmon.operators.cells import value_counts
from sparkmon.operators.grouping import extend, summarize
from sparkmon.operators.ordered import Ordering, sum_before
from sparkmon.operators.quantiles import add_cumulative_counts
from sparkmon.session import materialize, materialize_with_count, scratch_scope

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CODES = 256

_CHUNK_ROWS = 10_000


@dataclass(frozen=True)
class BinnedFeature:
    """The bins of one feature. Numeric features are split at ``edges``; categorical ones have a bin per level and no edges.

    Features with few bins share a byte ``column``, whose code is the sum of each bin index times its ``stride``.
    """

    name: str
    edges: Sequence[float] | None
    n_bins: int
    column: int
    stride: int

    def bins_of_codes(self) -> np.ndarray:
        return np.arange(CODES) // self.stride % self.n_bins


def _find_cut_indices(buckets: Sequence[Row], max_bins: int) -> list[int]:
    """Return the indices of the sorted distinct values that start a new bin.

    Each value gets its own bin if ``max_bins`` allows; otherwise bins start at the first value after each quantile.
    """
    last_index = max(row.last for row in buckets)
    cuts = [0]
    for bucket in range(1, max_bins):
        target_index = (
            min(
                (row.first for row in buckets if row.share >= bucket),
                default=last_index + 1,
            )
            if last_index >= max_bins
            else 0
        )
        cuts.append(max(target_index, cuts[-1] + 1))
    return [cut for cut in cuts[1:] if cut <= last_index]


def _compute_bin_edges(
    df: DataFrame, feature_cols: Sequence[str], max_bins: int
) -> dict[str, list[float]]:
    """Compute roughly equal-frequency bin edges for each numeric feature, as midpoints between adjacent values."""
    with scratch_scope(df.sparkSession):
        counts_df, n_values = materialize_with_count(
            value_counts(df, [Feature(name, NUMERIC) for name in feature_cols])
        )
        ordering = Ordering.of(counts_df, ["feature"], "value", n_rows=n_values)
        ranked_df = materialize(
            add_cumulative_counts(
                counts_df, ["feature"], ordering, place=sum_before("1")
            )
        )
        bucketed_df = extend(
            ranked_df, share=f"((2 * below + n) * {max_bins} - 1) DIV (2 * total)"
        )
        buckets = summarize(
            bucketed_df, ["feature", "share"], first="min(place)", last="max(place)"
        ).collect()
        cuts_by_feature = {
            name: _find_cut_indices(
                [row for row in buckets if row.feature == name], max_bins
            )
            for name in feature_cols
        }
        boundary_indices = {
            0,
            *(
                index
                for cuts in cuts_by_feature.values()
                for cut in cuts
                for index in (cut - 1, cut)
            ),
        }
        boundary_df = ranked_df.filter(
            f"place IN ({', '.join(map(str, boundary_indices))})"
        ).select("feature", "place", "value")
        values = {(name, index): value for name, index, value in boundary_df.collect()}
    if invalid_cols := sorted(
        name for (name, _), value in values.items() if value is None
    ):
        raise ValueError(
            f"inputs must be finite numbers, but there are rows without {', '.join(invalid_cols)}"
        )
    return {
        name: [(values[name, cut - 1] + values[name, cut]) / 2 for cut in cuts]
        for name, cuts in cuts_by_feature.items()
    }


def bin_inputs(
    df: DataFrame, feature_cols: Sequence[str], max_bins: int
) -> list[BinnedFeature]:
    """Compute the bins of each feature column. ``StringIndexer`` outputs are categorical; all others are numeric."""
    levels = {
        name: df.schema[name].metadata.get("ml_attr", {}).get("vals")
        for name in feature_cols
    }
    numeric_cols = [name for name in feature_cols if levels[name] is None]
    edges = _compute_bin_edges(df, numeric_cols, max_bins) if numeric_cols else {}
    n_bins = {
        name: len(edges[name]) + 1 if name in edges else len(levels[name])
        for name in feature_cols
    }
    codes_used, features = [1] * len(feature_cols), {}
    for name in sorted(feature_cols, key=n_bins.get, reverse=True):
        column = next(
            index
            for index, used in enumerate(codes_used)
            if used * n_bins[name] <= CODES
        )
        features[name] = BinnedFeature(
            name, edges.get(name), n_bins[name], column, codes_used[column]
        )
        codes_used[column] *= n_bins[name]
    return [features[name] for name in feature_cols]


def pack_binned_chunks(
    df: DataFrame, features: Sequence[BinnedFeature], label_col: str
) -> DataFrame:
    """Bin and pack the data into chunks of ``n`` rows, without a shuffle.

    Each chunk's ``codes`` holds the packed feature columns followed by the labels.
    """
    n_columns = 1 + max(feature.column for feature in features)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(offset, _CHUNK_ROWS)
            for batch in batches
            for offset in range(0, len(batch), _CHUNK_ROWS)
        ):
            *feature_values, labels = matrix = np.stack(
                [column.to_numpy(zero_copy_only=False) for column in chunk.columns]
            )
            if not np.isfinite(matrix).all():
                raise ValueError("inputs and labels must be finite numbers")
            codes = np.zeros((n_columns + 1, len(chunk)), np.uint8)
            for feature, values in zip(features, feature_values, strict=True):
                bins = (
                    values
                    if feature.edges is None
                    else np.searchsorted(feature.edges, values)
                )
                codes[feature.column] += (bins * feature.stride).astype(np.uint8)
            codes[-1] = labels
            yield pa.record_batch({"n": [len(chunk)], "codes": [codes.tobytes()]})

    quoted_cols = quote_identifiers(
        [*(feature.name for feature in features), label_col]
    )
    doubles_df = df.selectExpr(
        *(f"double({name}) AS _{index}" for index, name in enumerate(quoted_cols))
    )
    return doubles_df.mapInArrow(pack_batches, "n long, codes binary")

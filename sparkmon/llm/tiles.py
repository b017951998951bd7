"""Pairwise comparison within a bucket using bounded-size tiles, without emitting candidate pairs as rows.

Each bucket is split into parts. A tile compares either two parts or one part with itself.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from sparkmon.operators.grouping import extend


def replicate_to_tiles(df: DataFrame, part: str, n_other_parts: str) -> DataFrame:
    """Replicate each row to every ``tile`` that pairs its ``part`` with an ``other`` part below ``n_other_parts``."""
    replicated_df = extend(
        df.filter(f"{n_other_parts} > 0"),
        part=part,
        other=f"explode(sequence(0L, {n_other_parts} - 1))",
    )
    return extend(
        replicated_df, tile="shiftleft(least(part, other), 32) + greatest(part, other)"
    )


def find_similar_pairs(
    part: np.ndarray,
    other_part: np.ndarray,
    compare: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return the similar row pairs in a tile as an array of shape (2, n), with the lower row index first.

    ``compare`` takes two arrays of row indexes and returns a boolean matrix marking the similar pairs.
    """
    left = np.flatnonzero(part <= other_part)
    right = np.flatnonzero(part >= other_part)
    is_similar = compare(left, right)
    a, b = np.nonzero(
        np.triu(is_similar, 1) if part[0] == other_part[0] else is_similar
    )
    return np.sort([left[a], right[b]], axis=0)

"""Near-duplicate embedding detection using E8 lattice LSH, verified by cosine similarity.

Exact duplicates are merged first. The distinct vectors are bucketed by cell key alone, and vector data
is shuffled only to cells shared with other vectors. Large cells are split into bounded-size tiles, each
computed as one matrix product. A tile emits a count and one edge per vector instead of all pairs. To
avoid double counting, each pair is counted only in the first cell where it collides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmon.llm.components import find_local_roots, with_component_ids
from sparkmon.llm.lattice import LatticeHash, Projection
from sparkmon.llm.rows import column, digest, skew_aware_lookup
from sparkmon.llm.tasks import map_groups
from sparkmon.llm.tiles import find_similar_pairs, replicate_to_tiles
from sparkmon.operators.grouping import broadcast_if_small, summarize
from sparkmon.session import materialize, materialize_with_count

_HASH_BATCH_SIZE = 128
_VALID_VECTOR_FILTER = """label IS NOT NULL AND exists(vector, x -> x != 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"""


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _lsh_cell_keys(hashing: LatticeHash, threshold: float) -> Column:
    """Return the LSH cell keys of ``vector``, ordered by table. Keys are offset by ``space`` to keep spaces disjoint."""
    distance = max(math.sqrt(2 - 2 * threshold), 1e-6)

    @F.arrow_udf("array<long>")
    def hash_vectors(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        get_projection = lru_cache(maxsize=8)(
            lambda dimension: Projection(hashing, dimension, distance)
        )
        for vectors, spaces in batches:
            cells = np.empty(
                (len(vectors), hashing.tables * (1 + hashing.probes)), np.int64
            )
            dimensions = vectors.value_lengths().to_numpy()
            for dimension in np.unique(dimensions).tolist():
                indices = np.flatnonzero(dimensions == dimension)
                for rows in np.array_split(
                    indices, math.ceil(len(indices) / _HASH_BATCH_SIZE)
                ):
                    cells[rows] = (
                        get_projection(dimension)
                        .cells(_normalize_vectors(vectors.take(rows)))
                        .reshape(len(rows), -1)
                    )
            yield pa.array(
                list(cells + spaces.to_numpy()[:, None]), pa.list_(pa.int64())
            )

    return hash_vectors("vector", "space")


def _assign_tiles(nodes: DataFrame, hashing: LatticeHash, tile_rows: int) -> DataFrame:
    """Replicate each vector to the cells it shares with others. A split cell has one tile per pair of parts."""
    node_cells = nodes.select("node", F.posexplode("cells").alias("visit", "cell"))
    cell_stats = summarize(
        node_cells,
        ["cell"],
        crowd="count(*)",
        is_home=f"bool_or(visit % {1 + hashing.probes} = 0)",
    )
    joined = skew_aware_lookup(
        node_cells.drop("visit"),
        cell_stats.filter("is_home AND crowd > 1").drop("is_home"),
        ["cell"],
        "crowd",
    )
    cell_struct = f"struct(cell, ceil(crowd / {tile_rows}) AS n_parts)"
    shared_cells = summarize(
        joined.filter("crowd IS NOT NULL"),
        ["node"],
        meetings=f"collect_list({cell_struct})",
    )
    candidates = nodes.join(
        broadcast_if_small(*materialize_with_count(shared_cells)), "node"
    )
    candidates = candidates.select(
        "node", "copies", "space", "vector", "cells", F.inline("meetings")
    )
    return replicate_to_tiles(
        candidates, "pmod(xxhash64(node), n_parts)", "n_parts"
    ).drop("n_parts")


def _meets_cosine_threshold(
    units: np.ndarray, threshold: float, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    return units[left] @ units[right].T >= threshold


def _filter_first_collisions(
    cell: int, pairs: np.ndarray, cells: np.ndarray
) -> np.ndarray:
    """Return the pairs that first collide in ``cell``. Vectors collide where one probes the other's home cell."""
    first_collisions = []
    for table in range(cells.shape[1]):
        for home_side, probe_side in ((0, 1), (1, 0)):
            home_cells = cells[pairs[home_side], table, 0]
            collides = (cells[pairs[probe_side], table] == home_cells[:, None]).any(
                axis=1
            )
            first_collisions.append(pairs[:, collides & (home_cells == cell)])
            pairs = pairs[:, ~collides]
        if not pairs.size:
            break
    return np.hstack(first_collisions)


def _link_tiles(
    rows: pa.RecordBatch, tiles: list[slice], tables: int, threshold: float
) -> pa.RecordBatch:
    """Return the link count and smallest reachable node for every linked vector in each tile."""
    node, copies, cell, part, other = (
        rows[name].to_numpy() for name in ("node", "copies", "cell", "part", "other")
    )
    cells = rows["cells"].flatten().to_numpy().reshape(len(rows), tables, -1)
    results = [np.empty((3, 0), np.int64)]
    for tile in tiles:
        similar_pairs = find_similar_pairs(
            part[tile],
            other[tile],
            partial(
                _meets_cosine_threshold,
                _normalize_vectors(rows["vector"][tile]),
                threshold,
            ),
        )
        pairs = _filter_first_collisions(cell[tile.start], similar_pairs, cells[tile])
        if pairs.size:
            linked, roots = find_local_roots(pairs)
            counts = np.bincount(
                pairs.ravel(), copies[tile][pairs[::-1].ravel()]
            ).astype(np.int64)
            results.append(
                np.stack([node[tile][linked], node[tile][roots], counts[linked]])
            )
    return pa.record_batch(list(np.hstack(results)), names=["node", "root", "n_links"])


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    *,
    id_column: str = "vec_id",
    vector: str = "embedding",
    label: str | None = None,
    hashing: LatticeHash = LatticeHash(),
    tile_rows: int = 1024,
) -> DataFrame:
    """Find near-duplicate vectors and return each input row's id, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold`` and their
    ``label``, if specified, matches. ``component_id`` is the smallest id in the connected component, and
    rows with that id are marked ``kept``. Exact link counts require work quadratic in the size of a
    cluster of distinct near-duplicates, but that work is distributed across tiles.

    A row has no links if its label is null, or its vector is null, empty, zero, or contains a null or
    non-finite element. Vectors of different lengths are never linked. A duplicate row counts as another
    copy of its vector. A null id is used as ``component_id`` only if the component has no other id. Other
    columns are ignored, and empty input returns an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    rows = vectors.select(
        column(id_column), column(vector), column(label or F.lit(0))
    ).toDF("id", "vector", "label")
    rows = rows.withColumn("space", F.xxhash64("label", F.size("vector")))
    rows = rows.withColumn(
        "digest",
        F.when(F.expr(_VALID_VECTOR_FILTER), digest(F.col("space"), F.col("vector"))),
    )
    aggregates = {
        "first_id": "min(id)",
        "copies": "count(*)",
        "vector": "any_value(vector)",
    }
    distinct = summarize(
        rows.filter(_VALID_VECTOR_FILTER), ["digest", "space"], **aggregates
    )
    hashed = distinct.withColumn("cells", _lsh_cell_keys(hashing, threshold))
    nodes = materialize(hashed.withColumn("node", F.monotonically_increasing_id()))

    tiles = _assign_tiles(nodes, hashing, tile_rows)
    link_fn = partial(_link_tiles, tables=hashing.tables, threshold=threshold)
    schema = "node long, root long, n_links long"
    links = materialize(
        map_groups(tiles, ["cell", "tile", "space"], link_fn, schema, order=["node"])
    )

    link_counts = summarize(links, ["node"], n_links="sum(n_links)")
    node_stats = nodes.select("node", "digest", "first_id", "copies").join(
        link_counts, "node", "left"
    )
    components = with_component_ids(
        node_stats, links.selectExpr("node AS a", "root AS b")
    ).drop("node")
    joined = skew_aware_lookup(
        rows.select("id", "digest"), components, ["digest"], "copies"
    )
    return joined.select(
        F.col("id").alias(id_column),
        F.expr("coalesce(n_links, 0) + coalesce(copies - 1, 0)").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.expr("id <=> coalesce(component_id, id)").alias("kept"),
    )

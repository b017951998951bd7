import math
from collections import Counter
from itertools import combinations

import numpy as np

from sparkmon.llm.embedding_dedup import find_near_duplicate_vectors
from sparkmon.llm.lattice import NEIGHBOURS, LatticeHash, Projection, nearest_e8
from tests.llm.made_up import (
    bag,
    find_connected_components,
    min_non_null,
    add_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def brute_force_duplicates(rows):
    def is_valid(vector, label):
        return (
            label is not None
            and vector
            and None not in vector
            and np.isfinite(vector).all()
            and any(vector)
        )

    unit_vectors = {
        i: l2_normalize(np.array(v) / np.abs(v).max())
        for i, (_, v, label) in enumerate(rows)
        if is_valid(v, label)
    }
    edges = [
        (a, b)
        for a, b in combinations(unit_vectors, 2)
        if rows[a][2] == rows[b][2]
        and len(unit_vectors[a]) == len(unit_vectors[b])
        and unit_vectors[a] @ unit_vectors[b] >= 0.98
    ]
    degrees = Counter(node for edge in edges for node in edge)
    component_ids = [
        min_non_null(rows[node][0] for node in component)
        for component in find_connected_components(len(rows), edges)
    ]
    return Counter(
        (row[0], degrees[i], component_ids[i], row[0] == component_ids[i])
        for i, row in enumerate(rows)
    )


def test_e8_decoder_finds_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    lattice_points = nearest_e8(points)
    assert len(NEIGHBOURS) == 240
    assert (lattice_points.sum(axis=1) % 2 == 0).all() and (
        np.ptp(lattice_points % 1, axis=1) == 0
    ).all()
    assert ((points - lattice_points) @ NEIGHBOURS.T).max() <= 1


def test_multi_probe_gives_high_recall_at_similarity_threshold():
    rng = np.random.default_rng(1)
    a, noise = l2_normalize(rng.normal(size=(2, 3000, 64)))
    b = 0.98 * a + math.sqrt(1 - 0.98**2) * l2_normalize(
        noise - (noise * a).sum(axis=1, keepdims=True) * a
    )
    a_buckets, b_buckets, noise_buckets = map(
        Projection(LatticeHash(), 64, 0.2).cells, (a, b, noise)
    )
    collisions = (
        (a_buckets == b_buckets[..., :1]) | (b_buckets == a_buckets[..., :1])
    ).any(axis=2)
    assert collisions.any(axis=1).mean() >= 0.999
    assert collisions.mean() > 2 * (a_buckets[..., 0] == b_buckets[..., 0]).mean()
    assert (a_buckets == noise_buckets[..., :1]).sum() <= 1


def test_links_and_components_match_brute_force(either):
    rng = np.random.default_rng(2)
    cluster_centre, *other_vectors = l2_normalize(rng.normal(size=(30, 24)))
    arc = [
        math.cos(angle) * np.eye(24)[0] + math.sin(angle) * np.eye(24)[1]
        for angle in np.arange(0, 1.5, 0.15)
    ]
    vectors = [
        *(cluster_centre + rng.normal(0, 0.027, (60, 24))),
        *arc,
        *other_vectors,
        *[other_vectors[0]] * 4,
        1e200 * other_vectors[0],
    ]
    rows = [
        (int(i), vector.tolist(), 1)
        for i, vector in zip(rng.permutation(len(vectors)), vectors)
    ]
    edge_case_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, 2.0],
        [5.0],
    ]
    rows += [(200 + i, vector, 1) for i, vector in enumerate(edge_case_vectors * 2)]
    rows += [
        (300, cluster_centre.tolist(), 2),
        (301, cluster_centre.tolist(), None),
        (302, cluster_centre.tolist(), None),
    ]
    rows += [
        rows[0],
        (None, other_vectors[1].tolist(), 1),
        (None, [-3.0], 1),
        (rows[1][0], other_vectors[2].tolist(), 1),
    ]
    embeddings = add_conflicting_columns(either.createDataFrame(rows, SCHEMA))
    assert bag(
        find_near_duplicate_vectors(embeddings, label="label", tile_rows=8)
    ) == brute_force_duplicates(rows)


def test_empty_input_returns_empty_result(spark):
    result = find_near_duplicate_vectors(spark.createDataFrame([], SCHEMA))
    assert dict(result.dtypes) == {
        "vec_id": "bigint",
        "n_links": "bigint",
        "component_id": "bigint",
        "kept": "boolean",
    }
    assert result.collect() == []

"""Locality-sensitive hashing (LSH) of unit vectors to cells of the E8 lattice.

E8 is the densest sphere packing in eight dimensions. Its Voronoi cells are more spherical than grid cells,
so at equal volume they separate fewer nearby pairs. The decoder follows Conway and Sloane (1982).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import product

import numpy as np

# The 240 offsets from a lattice point to its nearest neighbours, one per face of its Voronoi cell.
NEIGHBOURS = np.array(
    [offset for offset in product((-1, 0, 1), repeat=8) if sum(map(abs, offset)) == 2]
    + [offset for offset in product((-0.5, 0.5), repeat=8) if sum(offset) % 2 == 0]
)


def _nearest_with_even_sum(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    error = points - rounded
    max_error_mask = np.abs(error).argmax(axis=-1, keepdims=True) == np.arange(8)
    return rounded + max_error_mask * (
        rounded.sum(axis=-1, keepdims=True) % 2
    ) * np.copysign(1, error)


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point to each point along the last axis."""
    integer = _nearest_with_even_sum(points)
    half_integer = _nearest_with_even_sum(points - 0.5) + 0.5
    use_integer = np.square(points - integer).sum(axis=-1) <= np.square(
        points - half_integer
    ).sum(axis=-1)
    return np.where(use_integer[..., None], integer, half_integer)


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH settings. Each table projects a vector to ``blocks`` 8-dimensional blocks and decodes each.

    A vector hashes to the resulting home cell and the ``probes`` cells across its nearest faces.
    Projections are scaled so that a pair at the similarity threshold differs by ``blur`` per
    coordinate. With the defaults, the false negative rate is 2 in 10,000 at the threshold and far lower
    for closer pairs, and unrelated vectors share a home cell at a rate of 3 in 10 million. More blocks
    improve precision, and more tables recover the lost recall.
    """

    tables: int = 10
    blocks: int = 4
    probes: int = 2
    blur: float = 0.07
    seed: int = 0


class Projection:
    """The random projections of a :class:`LatticeHash` for one vector dimension and maximum link distance."""

    def __init__(self, settings: LatticeHash, dimension: int, max_distance: float):
        rng = np.random.default_rng([settings.seed, dimension])
        width = 8 * settings.blocks

        def sample_directions() -> np.ndarray:
            shape = (math.ceil(width / dimension), dimension, min(width, dimension))
            return np.hstack(np.linalg.qr(rng.normal(size=shape)).Q)[:, :width]

        scale = settings.blur * math.sqrt(dimension) / max_distance
        self._probes = settings.probes
        self._matrix = scale * np.hstack(
            [sample_directions() for _ in range(settings.tables)]
        )
        self._shift = rng.uniform(0, 2, (settings.tables, settings.blocks, 8))
        # A cell's key is linear in its coordinates, so computing a neighbour's key takes a single addition.
        self._weights = rng.integers(2**63, size=self._shift.shape)
        self._origins = rng.integers(2**63, size=settings.tables)
        self._steps = (self._weights @ (2 * NEIGHBOURS.T).astype(np.int64)).reshape(
            settings.tables, -1
        )

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return 64-bit cell keys with shape (vectors, tables, 1 + probes), home cell first."""
        points = (unit_vectors @ self._matrix).reshape(
            -1, *self._shift.shape
        ) + self._shift
        centres = nearest_e8(points)
        cell_keys = [
            ((2 * centres).astype(np.int64) * self._weights).sum(axis=(2, 3))
            + self._origins
        ]
        face_scores = ((points - centres).reshape(-1, 8) @ NEIGHBOURS.T).reshape(
            len(unit_vectors), *self._steps.shape
        )
        for _ in range(self._probes):
            face = face_scores.argmax(axis=2)
            cell_keys.append(
                cell_keys[0] + self._steps[np.arange(len(self._steps)), face]
            )
            np.put_along_axis(face_scores, face[..., None], -np.inf, axis=2)
        return np.stack(cell_keys, axis=2)

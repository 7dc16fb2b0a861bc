"""Locality-sensitive hashing with the E8 lattice.

Each vector is randomly projected onto blocks of eight coordinates, and each block is quantized to its
nearest lattice point. E8 Voronoi cells are more spherical than cubes, so similar vectors collide more
often at the same false positive rate (Jégou, Amsaleg, Schmid and Gros, "Query-Adaptive Locality
Sensitive Hashing", 2008).
"""

from dataclasses import dataclass, replace
from itertools import product
from math import ceil, log, sqrt

import numpy as np

# The 240 shortest lattice vectors: the offsets from a cell to the neighbours that share a face with it.
E8_ROOTS = np.array(
    [point for point in product((-1, 0, 1), repeat=8) if np.count_nonzero(point) == 2]
    + [point for point in product((-0.5, 0.5), repeat=8) if sum(point) % 2 == 0],
    np.float32,
)

# Standard deviation, in lattice units, of the per-coordinate difference between vectors at the threshold.
_SPREAD = 0.15
_TRIALS = 4096


def find_nearest_points(blocks: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each block: the closer of the integer and half-integer candidates."""
    integer = _round_to_even_sum(blocks)
    half_integer = _round_to_even_sum(blocks - 0.5) + 0.5
    integer_error, half_error = (
        np.square(blocks - point).sum(axis=-1, keepdims=True)
        for point in (integer, half_integer)
    )
    return np.where(integer_error <= half_error, integer, half_integer)


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH with ``tables`` independent tables, ``blocks`` lattice points per key and ``probes`` extra cells."""

    scale: float
    blocks: int
    tables: int
    probes: int = 3
    seed: int = 0

    @classmethod
    def tuned(cls, threshold: float, recall: float, n_vectors: int) -> "LatticeHash":
        """Return a hash tuned so that pairs at cosine similarity ``threshold`` collide with probability ``recall``.

        More similar pairs collide more often. The key length grows until a vector collides with about
        one unrelated vector out of ``n_vectors``. Collision rates are estimated from simulated
        differences, so they are independent of the data and its dimensionality.
        """
        scale = _SPREAD / sqrt(max(2 - 2 * threshold, 1e-4))
        false_positive_rate = min(1 / (2 * np.pi * (2 * scale**2 + 0.15)) ** 4, 0.5)
        rng = np.random.default_rng(0)
        lsh = cls(scale, blocks=1, tables=1)
        while True:
            points = rng.uniform(0, 2, (_TRIALS, lsh.blocks, 8))
            keys = lsh._cells(points)
            perturbed_keys = lsh._cells(points + rng.normal(0, _SPREAD, points.shape))
            collision_rate = (
                ((keys[:, :1] == perturbed_keys) | (keys == perturbed_keys[:, :1]))
                .any(axis=1)
                .mean()
            )
            n_tables = ceil(log(1 - recall) / log(1 - collision_rate))
            if (
                n_vectors
                * n_tables
                * (2 * lsh.probes + 1)
                * false_positive_rate**lsh.blocks
                <= 1
            ):
                return replace(lsh, tables=n_tables)
            lsh = replace(lsh, blocks=lsh.blocks + 1)

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return bucket keys per vector and table: the vector's own cell, then the nearest neighbouring cells."""
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
        n_coords = self.tables * self.blocks * 8
        points = unit_vectors @ rng.normal(
            0, self.scale, (unit_vectors.shape[1], n_coords)
        ) + rng.uniform(0, 2, n_coords)
        keys = self._cells(points.reshape(-1, self.blocks, 8)).reshape(
            len(unit_vectors), self.tables, -1
        )
        return keys + rng.integers(1 << 63, size=(self.tables, 1))

    def _cells(self, points: np.ndarray) -> np.ndarray:
        # Keys are linear in the lattice point, so a neighbour's key is the cell's key plus the root vector's key.
        coefficients = np.random.default_rng(self.seed).integers(
            1 << 63, size=(self.blocks, 8)
        )
        root_keys = (coefficients @ (2 * E8_ROOTS.T).astype(np.int64)).ravel()
        nearest = find_nearest_points(points)
        keys = [
            (2 * nearest).astype(np.int64).reshape(len(points), -1)
            @ coefficients.ravel()
        ]
        probe_scores = (
            (points - nearest).astype(np.float32).reshape(-1, 8) @ E8_ROOTS.T
        ).reshape(len(points), -1)
        for _ in range(self.probes):
            best_probe = probe_scores.argmax(axis=1)
            keys.append(keys[0] + root_keys[best_probe])
            probe_scores[np.arange(len(points)), best_probe] = -np.inf
        return np.column_stack(keys)


def _round_to_even_sum(blocks: np.ndarray) -> np.ndarray:
    """Round each coordinate and, if the sum is odd, round the one with the largest error the other way."""
    rounded = np.rint(blocks)
    errors = blocks - rounded
    is_max_error = np.arange(8) == np.abs(errors).argmax(axis=-1, keepdims=True)
    return rounded + np.copysign(
        is_max_error & (rounded.sum(axis=-1, keepdims=True) % 2 != 0), errors
    )

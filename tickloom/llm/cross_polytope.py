"""Multiprobe cross-polytope LSH (Andoni et al., Practical and Optimal LSH for Angular Distance)."""

from dataclasses import dataclass
from itertools import product
from math import prod

import numpy as np

# Number of rotated coordinates used per hash. A fixed value makes recall independent of the input dimension.
_AXES = 64
_ROTATION_ROUNDS = 3


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the unnormalized fast Walsh-Hadamard transform to each column. Column length must be a power of two."""
    source = columns.copy()
    target = np.empty(columns.shape, columns.dtype)
    for level in range(len(columns).bit_length() - 1):
        halves = source.reshape(2**level, 2, -1)
        results = target.reshape(2**level, 2, -1)
        np.add(halves[:, 0], halves[:, 1], out=results[:, 0])
        np.subtract(halves[:, 0], halves[:, 1], out=results[:, 1])
        source, target = target, source
    return source


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Cross-polytope LSH with `tables` hash tables, each keyed by `hashes` concatenated hash values.

    Each hash rotates the vector using random sign flips and Hadamard transforms, then selects the nearest signed
    axis. A vector probes `probes` buckets per table: its own and the next closest ones. Each additional hash makes
    buckets 128 times smaller and requires more tables for the same recall.
    """

    tables: int = 8
    hashes: int = 3
    probes: int = 4
    seed: int = 0

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the `tables * probes` bucket ids to probe for each vector."""
        rotated = self._rotated(vectors)
        nearest_axes = np.argsort(-np.abs(rotated), axis=-1)[..., : self.probes]
        coordinates = np.take_along_axis(rotated, nearest_axes, axis=-1)
        vertices = 2 * nearest_axes + (coordinates < 0)
        probe_costs = np.square(np.abs(coordinates[..., :1]) - np.abs(coordinates))

        # Prune rank combinations that can never be probed: each is dominated by all that are elementwise no higher.
        rank_combos = product(range(self.probes), repeat=self.hashes)
        ranks = np.array(
            [
                combo
                for combo in rank_combos
                if prod(rank + 1 for rank in combo) <= self.probes
            ]
        )
        hash_indices = np.arange(self.hashes)
        hash_codes = vertices[..., hash_indices, ranks] @ (2 * _AXES) ** hash_indices
        best_probes = np.argsort(
            probe_costs[..., hash_indices, ranks].sum(axis=-1), axis=-1
        )[..., : self.probes]
        bucket_ids = (
            np.take_along_axis(hash_codes, best_probes, axis=-1) * self.tables
            + np.arange(self.tables)[:, None]
        )
        return bucket_ids.reshape(len(vectors), -1)

    def _rotated(self, vectors: np.ndarray) -> np.ndarray:
        """Return the first `_AXES` coordinates of each rotation, indexed by vector, table and hash."""
        num_vectors, dim = vectors.shape
        padded_dim = max(_AXES, 2 ** (dim - 1).bit_length())
        num_rotations = self.tables * self.hashes
        signs = np.random.default_rng(self.seed).choice(
            np.float32([-1, 1]), (_ROTATION_ROUNDS, padded_dim, num_rotations, 1)
        )
        rotated = np.zeros((padded_dim, 1, num_vectors), np.float32)
        rotated[:dim, 0] = vectors.T
        for sign_flips in signs:
            rotated = hadamard(rotated * sign_flips)
        return rotated[:_AXES].T.reshape(num_vectors, self.tables, self.hashes, _AXES)

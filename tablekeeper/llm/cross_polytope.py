"""Cross-polytope LSH for angular distance (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

A unit vector is randomly rotated and hashed to its nearest signed axis. The rotation is approximated by three rounds
of random sign flips and a fast Hadamard transform. A bucket id combines one signed axis per rotation in the table.
"""

from __future__ import annotations

import math

import numpy as np

_ROUNDS = 3
_MAX_BATCH_ELEMENTS = 2**21


def hadamard_transform(rows: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each row. The row length must be a power of two."""
    num_rows, width = rows.shape
    # Transpose so that each butterfly step operates on contiguous memory.
    components = np.array(rows.T, np.float64, order="C")
    scratch = np.empty((width, num_rows))
    for _ in range(width.bit_length() - 1):
        np.add(components[0::2], components[1::2], out=scratch[: width // 2])
        np.subtract(components[0::2], components[1::2], out=scratch[width // 2 :])
        components, scratch = scratch, components
    return components.T / math.sqrt(width)


class HashTable:
    """A hash function for vectors of up to ``width`` dimensions, with at least ``min_buckets`` buckets.

    The first rotation uses all its axes. More rotations are added as needed, and the last uses only as many axes as it
    takes to reach ``min_buckets``.
    """

    def __init__(self, width: int, min_buckets: int, seed: int):
        self.width = width
        self._padded = 1 << (width - 1).bit_length()
        self._axes, self.buckets = [self._padded], 2 * self._padded
        while self.buckets < min_buckets:
            self._axes.append(
                min(self._padded, math.ceil(min_buckets / self.buckets / 2))
            )
            self.buckets *= 2 * self._axes[-1]
        self._signs = np.random.default_rng(seed).choice(
            [-1.0, 1.0], (len(self._axes), _ROUNDS, self._padded)
        )

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket id of each vector. All vectors must be nonzero."""
        buckets = np.zeros(len(vectors), np.int64)
        for cosines in self._nearness(vectors):
            buckets = buckets * cosines.shape[1] + cosines.argmax(axis=1)
        return buckets

    def probes(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return each vector's top ``num_probes`` buckets by summed cosine similarity, starting with its own."""
        batch_size = max(_MAX_BATCH_ELEMENTS // (num_probes * 2 * self._padded), 1)
        return np.vstack(
            [
                self._probes(vectors[start : start + batch_size], num_probes)
                for start in range(0, len(vectors), batch_size)
            ]
        )

    def _probes(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        buckets = np.zeros((len(vectors), 1), np.int64)
        scores = np.zeros((len(vectors), 1))
        for cosines in self._nearness(vectors):
            num_vertices = cosines.shape[1]
            candidate_scores = (scores[:, :, None] + cosines[:, None, :]).reshape(
                len(vectors), -1
            )
            best = np.argsort(-candidate_scores, axis=1, kind="stable")[:, :num_probes]
            buckets = (
                np.take_along_axis(buckets, best // num_vertices, axis=1) * num_vertices
                + best % num_vertices
            )
            scores = np.take_along_axis(candidate_scores, best, axis=1)
        return buckets

    def _nearness(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return the cosine similarity of each vector to each signed axis, as one array per rotation."""
        unit_vectors = np.zeros((len(vectors), self._padded))
        # Scale by the largest component first so that computing the norm does not overflow or underflow.
        unit_vectors[:, : vectors.shape[1]] = vectors / np.abs(vectors).max(
            axis=1, keepdims=True
        )
        unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
        cosines = []
        for num_axes, signs_by_round in zip(self._axes, self._signs):
            rotated = unit_vectors
            for signs in signs_by_round:
                rotated = hadamard_transform(rotated * signs)
            cosines.append(np.hstack([rotated[:, :num_axes], -rotated[:, :num_axes]]))
        return cosines

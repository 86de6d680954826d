"""Upper bounds on dot products from vector components parallel and orthogonal to an axis.

A dot product is at most ``parallel_a * parallel_b + orthogonal_a * orthogonal_b``, which never
exceeds the product of the norms. The bound is much tighter for a model without bias terms, whose
vectors all align with the direction that encodes the mean score. It holds for any axis; a poorly
chosen axis only loosens it.
"""

from dataclasses import dataclass

import numpy as np

from shelfrank.functions.arrays import unit_rows

# Angles to the axis at which an item's reach (its score upper bound for a unit query) is evaluated.
ANGLES = np.linspace(0, np.pi, 65)


@dataclass(frozen=True)
class Axis:
    """A reference axis with a unit ``direction`` and a range of typical query angles, ``most``."""

    direction: np.ndarray
    most: tuple[float, float] = (0.0, np.pi)

    @classmethod
    def fit(cls, queries: np.ndarray, items: np.ndarray) -> "Axis":
        """Fit the axis to the principal direction of the normalized queries and items."""
        gram = sum(
            matrix.T @ matrix / len(matrix)
            for matrix in map(unit_rows, (queries, items))
        )
        direction = np.linalg.eigh(np.nan_to_num(gram)).eigenvectors[:, -1]
        _, angles = cls(direction).polar(queries)
        return cls(direction, tuple(np.quantile(np.nan_to_num(angles), [0.1, 0.9])))

    def polar(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's norm and its angle to the axis."""
        parallel = vectors @ self.direction
        orthogonal = np.linalg.norm(
            vectors - parallel[:, None] * self.direction, axis=1
        )
        return np.hypot(parallel, orthogonal), np.arctan2(orthogonal, parallel)

    def promise(self, items: np.ndarray) -> np.ndarray:
        """Return each item's maximum score for a unit query within the typical angle range."""
        norms, angles = self.polar(items)
        return norms * np.cos(angles - angles.clip(*self.most))

    def reach(self, items: np.ndarray) -> np.ndarray:
        """Return score upper bounds, with a row per item and a column per angle in ``ANGLES``."""
        norms, angles = self.polar(items)
        components = np.column_stack([norms * np.cos(angles), norms * np.sin(angles)])
        return components @ np.array([np.cos(ANGLES), np.sin(ANGLES)])

    def blends(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's interpolation weights over the two adjacent ``ANGLES``.

        The dot product of these weights with an item's ``reach`` is an upper bound on the score.
        """
        norms, angles = self.polar(queries)
        step, rows = ANGLES[1], np.arange(len(queries))
        lower_idx = np.searchsorted(ANGLES[1:-1], angles)
        weights = np.zeros((len(queries), len(ANGLES)))
        weights[rows, lower_idx] = (
            norms * np.sin(ANGLES[lower_idx + 1] - angles) / np.sin(step)
        )
        weights[rows, lower_idx + 1] = (
            norms * np.sin(angles - ANGLES[lower_idx]) / np.sin(step)
        )
        return weights

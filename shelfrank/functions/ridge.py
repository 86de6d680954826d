"""Batched solver for small ridge regressions in executor-side code."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class RidgeSolver:
    """Finds the ``v`` that minimises ``|targets - design v|^2 + regularisation * n * |v|^2``.

    Arguments are batched along the first axis, and ``counts`` holds each problem's ``n``.
    Both methods return the solution vectors and how much of ``|targets|^2`` each one explains.
    ``shared_gram`` is the Gram matrix of additional zero-target rows common to all problems.
    """

    regularisation: float
    shared_gram: np.ndarray | None = None

    def fit(
        self, design: np.ndarray, targets: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        _, num_rows, rank = design.shape
        if num_rows >= rank or self.shared_gram is not None:
            return self.solve(design.mT @ design, design.mT @ targets, counts)
        # Most problems have fewer rows than the rank, which makes the dual system smaller.
        penalties = self.regularisation * counts[:, None, None]
        duals = np.linalg.solve(
            design @ design.mT + penalties * np.eye(num_rows), targets
        )
        explained = (targets**2 - (penalties * duals) ** 2).sum(axis=(1, 2))
        return (duals.mT @ design)[:, 0], explained

    def solve(
        self, gram: np.ndarray, moments: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like ``fit``, but solve the normal equations, which can be summed over row subsets."""
        penalties = self.regularisation * counts[:, None, None]
        if self.shared_gram is not None:
            gram = gram + self.shared_gram
        vectors = np.linalg.solve(gram + penalties * np.eye(gram.shape[1]), moments)
        return vectors[..., 0], (vectors * (moments + penalties * vectors)).sum(
            axis=(1, 2)
        )

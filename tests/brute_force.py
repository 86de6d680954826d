"""Brute-force reference implementations for logic that cannot be expressed in SQL."""

import math
from collections import defaultdict
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame

Vectors = dict[int, np.ndarray]
Triple = tuple[int, int, float]


def to_rating_triples(ratings_df: DataFrame) -> list[Triple]:
    """Collect (user, product, score) tuples for rows with non-null IDs and a finite score."""
    rows = ratings_df.select("user_id", "product_id", "score").collect()
    return [
        tuple(row)
        for row in rows
        if None not in tuple(row) and math.isfinite(row.score)
    ]


def swap_user_and_product(ratings: Iterable[Triple]) -> list[Triple]:
    return [(product, user, score) for user, product, score in ratings]


def collect_vectors(df: DataFrame, key_col: str = "id") -> Vectors:
    return {row[key_col]: np.array(row.features, dtype=float) for row in df.collect()}


def filter_valid_vectors(vectors: Vectors) -> Vectors:
    return {
        key: vec
        for key, vec in vectors.items()
        if len(vec) == 50 and np.isfinite(vec).all()
    }


def refit(
    ratings: Iterable[Triple], fixed_vectors: Vectors, regularisation: float = 0.01
) -> Vectors:
    """Solve a ridge regression per first ID, using ratings whose second ID has a fixed vector."""
    examples = defaultdict(list)
    for key, other_id, score in ratings:
        if other_id in fixed_vectors:
            examples[key].append((fixed_vectors[other_id], score))
    fitted_vectors = {}
    for key, pairs in examples.items():
        design, scores = map(np.array, zip(*pairs, strict=True))
        penalty = regularisation * len(pairs) * np.eye(design.shape[1])
        fitted_vectors[key] = np.linalg.solve(
            design.T @ design + penalty, design.T @ scores
        )
    return fitted_vectors


def fit_biases(
    ratings: list[Triple],
) -> tuple[float, dict[int, float], dict[int, float]]:
    """Return the global mean score, user biases and product biases after ten iterations."""
    global_mean = sum(score for _, _, score in ratings) / len(ratings)

    def solve_biases(
        triples: list[Triple], fixed_biases: dict[int, float]
    ) -> dict[int, float]:
        residuals = defaultdict(list)
        for key, other_id, score in triples:
            residuals[key].append(score - global_mean - fixed_biases.get(other_id, 0.0))
        return {
            key: sum(values) / (len(values) + 10) for key, values in residuals.items()
        }

    user_biases = {}
    for _ in range(10):
        product_biases = solve_biases(swap_user_and_product(ratings), user_biases)
        user_biases = solve_biases(ratings, product_biases)
    return global_mean, user_biases, product_biases


def rmse(
    ratings: Iterable[Triple], user_vectors: Vectors, product_vectors: Vectors
) -> float:
    errors = [
        score - user_vectors[user] @ product_vectors[product]
        for user, product, score in ratings
    ]
    return math.sqrt(np.mean(np.square(errors)))


def cosine(left: np.ndarray, right: np.ndarray) -> float:
    return float(left @ right / (np.linalg.norm(left) * np.linalg.norm(right)))


def assert_same_vectors(
    actual: Vectors, expected: Vectors, tolerance: float = 1e-7
) -> None:
    assert actual.keys() == expected.keys()
    for key, vector in expected.items():
        np.testing.assert_allclose(actual[key], vector, rtol=tolerance, atol=tolerance)

"""Conversions between Arrow columns and numpy arrays for executor-side code."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


@dataclass(frozen=True)
class VectorFormat:
    """Vector encoding: arrays of ``element`` type ('float' or 'double'), or binary if ``packed``.

    Spark shuffles binary values many times faster, but cannot access their elements.
    """

    element: str = "double"
    packed: bool = False

    @property
    def ddl(self) -> str:
        return "binary" if self.packed else f"array<{self.element}>"

    def encode(self, matrix: np.ndarray) -> pa.Array:
        matrix = matrix.astype(self._dtype)
        return (
            pa.array(map(bytes, matrix), pa.binary())
            if self.packed
            else to_list_array(matrix)
        )

    def decode(self, column: ArrowColumn) -> np.ndarray:
        """Decode a non-empty list or binary column into a matrix with one row per vector."""
        if pa.types.is_list(column.type):
            return to_matrix(column)
        return np.frombuffer(b"".join(to_values(column)), self._dtype).reshape(
            len(column), -1
        )

    @property
    def _dtype(self) -> type:
        return np.float32 if self.element == "float" else np.float64


def to_values(column: ArrowColumn) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def flatten_list_values(column: ArrowColumn) -> np.ndarray:
    """Flatten a list column into a single numpy array."""
    return to_values(pc.list_flatten(column))


def get_list_spans(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and length of each list in ``flatten_list_values(column)``."""
    lengths = to_values(pc.list_value_length(column)).astype(np.int64)
    return np.cumsum(lengths) - lengths, lengths


def to_matrix(column: ArrowColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return flatten_list_values(column).reshape(len(column), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision. Zero rows remain zero."""
    matrix = matrix.astype(np.float64)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def find_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal keys."""
    is_run_start = np.ones(len(keys), dtype=bool)
    is_run_start[1:] = keys[1:] != keys[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(keys))


def positions_in_runs(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each key within its run of equal keys."""
    starts, lengths = find_runs(keys)
    return np.arange(len(keys)) - np.repeat(starts, lengths)


def group_indices_by_key(keys: np.ndarray) -> list[np.ndarray]:
    """Return the indices at which each distinct key occurs, in ascending key order."""
    order = np.argsort(keys, kind="stable")
    return np.split(order, find_runs(keys[order])[0])[1:]

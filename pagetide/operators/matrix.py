"""Tall-and-skinny matrices: rows are distributed across Spark, and a single row fits in memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of vectors the eigensolver multiplies per iteration, and number of leading Ritz vectors it keeps on restart.
BLOCK_SIZE = 32
RESTART_VECTORS = 3 * BLOCK_SIZE

# Matrix-free product of a symmetric matrix with a vector, or with each row of a 2-D array.
MatrixProduct = Callable[[np.ndarray], np.ndarray]


class SparseEntries(NamedTuple):
    """A batch of sparse rows in coordinate (COO) format: parallel arrays with one element per cell."""

    row: np.ndarray
    position: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, cells: pa.Array | pa.ChunkedArray) -> SparseEntries:
        """Flatten a batch of ``cells`` into sparse entries."""
        flat_cells = pc.list_flatten(cells)
        row_indices = np.repeat(
            np.arange(len(cells)), pc.list_value_length(cells).to_numpy()
        )
        return cls(
            row_indices,
            *(
                pc.struct_field(flat_cells, name).to_numpy()
                for name in ("position", "value")
            ),
        )

    def row_sums(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Return, for each entry, the sum of ``weights`` in its row, or the row's entry count if omitted."""
        return np.bincount(self.row, weights)[self.row]


def to_sparse_rows(
    entries: DataFrame, key: str, position: Column, value: Column
) -> DataFrame:
    """Group entries into one row per key, with a ``cells`` array of column ``position`` and ``value`` structs."""
    cell = F.struct(position.alias("position"), value.cast("double").alias("value"))
    return (
        entries.repartition(key).groupBy(key).agg(F.collect_list(cell).alias("cells"))
    )


def to_dense(
    cells: pa.Array | pa.ChunkedArray, width: int, fill_value: float = 0.0
) -> np.ndarray:
    """Convert a batch of ``cells`` to a dense matrix."""
    entries = SparseEntries.of(cells)
    matrix = np.full((len(cells), width), fill_value)
    matrix[entries.row, entries.position] = entries.value
    return matrix


def is_non_constant(cells: Column, width: int) -> Column:
    """Return whether a sparse row of non-zero values is non-constant, treating missing cells as 0."""
    return (F.size(cells) < width) | (
        F.array_min(cells["value"]) < F.array_max(cells["value"])
    )


def standardize_rows(matrix: np.ndarray) -> np.ndarray:
    """Centre and L2-normalize non-constant rows, so that their dot products are Pearson correlations."""
    centred = matrix - matrix.mean(axis=1, keepdims=True)
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)


def column_sums(
    rows: DataFrame,
    shape: tuple[int, int],
    weights_fn: Callable[[SparseEntries], Iterable[np.ndarray]],
) -> np.ndarray:
    """Sum several per-entry weights by column in one pass, pre-aggregating in each partition before the shuffle.

    The result has the given ``shape``: one row per array from ``weights_fn`` and one column per matrix column.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for entries in (SparseEntries.of(batch["cells"]) for batch in batches):
            for total, weights in zip(totals, weights_fn(entries), strict=True):
                total += np.bincount(entries.position, weights, shape[1])
        nonzero = np.flatnonzero(totals)
        yield pa.record_batch({"cell": nonzero, "value": totals.ravel()[nonzero]})

    partial_sums = rows.select("cells").mapInArrow(
        sum_partition, "cell bigint, value double"
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    result = np.zeros(shape)
    result.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return result


def conjugate_gradients(
    matvec: MatrixProduct, rhs: np.ndarray, scale: np.ndarray, tolerance: float = 1e-12
) -> np.ndarray:
    """Solve a positive semi-definite system, iterating until no residual exceeds ``tolerance`` times its ``scale``.

    ``scale`` is also the preconditioner. If there are several solutions, returns the one of minimum scale-weighted norm.
    """
    solution, residual = np.zeros(len(rhs)), rhs
    direction, rho = np.zeros(len(rhs)), 1.0
    while np.abs(residual / scale).max() > tolerance:
        rho, rho_prev = residual @ (residual / scale), rho
        direction = residual / scale + rho / rho_prev * direction
        product = matvec(direction)
        step = rho / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
    return solution


def leading_eigenvectors(
    matvec: MatrixProduct, width: int, k: int, tolerance: float = 1e-7
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest eigenvalues of a positive semi-definite matrix, and their eigenvectors as rows.

    Each iteration expands the subspace with the residuals of its leading Ritz vectors, until the residual norms
    of the top ``k`` are at most ``tolerance`` times the largest eigenvalue.
    """
    block_size = max(BLOCK_SIZE, k)
    restart_size = max(RESTART_VECTORS, k)
    basis = products = np.zeros((0, width))
    residuals = np.random.default_rng(0).normal(size=(block_size, width))
    while True:
        new_vectors = np.linalg.qr(np.vstack([basis, residuals]).T)[0].T[len(basis) :]
        basis = np.vstack([basis, new_vectors])
        products = np.vstack([products, matvec(new_vectors)])
        spans_full_space = len(basis) == width
        eigenvalues, coefficients = np.linalg.eigh(basis @ products.T)
        eigenvalues = eigenvalues[::-1][:restart_size]
        coefficients = coefficients.T[::-1][:restart_size]
        basis = coefficients @ basis
        products = coefficients @ products
        residuals = (products - eigenvalues[:, None] * basis)[:block_size]
        if (
            spans_full_space
            or np.linalg.norm(residuals[:k], axis=1).max() <= tolerance * eigenvalues[0]
        ):
            return eigenvalues[:k], basis[:k]

"""Conversions between Arrow batches and NumPy arrays on executors."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so executors don't need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_module_by_value(__name__)


def dense_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix. Nulls become NaN."""
    return (
        batch.column(0)
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(batch.num_rows, -1)
    )


def cell_matrix(batch: pa.RecordBatch, field: str, width: int) -> np.ndarray:
    """Pivot a field of the cell structs to one matrix column per series. Missing cells are NaN."""
    cells = batch.column(0)
    flat_cells = cells.flatten()
    row_indices = np.repeat(np.arange(batch.num_rows), cells.value_lengths().to_numpy())
    matrix = np.full((batch.num_rows, width), np.nan, order="F")
    matrix[row_indices, flat_cells.field("series").to_numpy()] = flat_cells.field(
        field
    ).to_numpy()
    return matrix


def pack_matrix(
    matrix: np.ndarray, block_starts: np.ndarray, dtype: type = float
) -> pa.Array:
    """Serialize each block of consecutive rows as one binary value to reduce shuffle cost."""
    matrix = np.ascontiguousarray(matrix, dtype=dtype)
    offsets = np.append(block_starts, len(matrix)).astype(np.int32) * (
        matrix.shape[1] * matrix.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix)]
    return pa.Array.from_buffers(pa.binary(), len(block_starts), buffers)


def unpack_matrix(
    blocks: pa.Array | pa.ChunkedArray, width: int, dtype: type = float
) -> np.ndarray:
    """Deserialize binary row blocks into a single matrix."""
    return np.frombuffer(b"".join(blocks.to_pylist()), dtype).reshape(-1, width)

"""Run NumPy on Arrow batches for computations that have no built-in Spark expression."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Rows per NumPy call: large enough to amortize Python overhead, small enough to fit in CPU cache.
CHUNK_ROWS = 2048


def to_matrix(columns: Iterable[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Convert Arrow columns to a float64 matrix with one row per record."""
    vectors = [column.to_numpy(zero_copy_only=False) for column in columns]
    return np.array(vectors, dtype=np.float64).T


def batch_by_size(
    items: Iterable, max_size: int, size_fn: Callable[[Any], int] = len
) -> Iterator[list]:
    """Yield batches of consecutive items totaling at most ``max_size``. An oversized item gets its own batch."""
    batch, batch_size = [], 0
    for item in items:
        item_size = size_fn(item)
        if batch and batch_size + item_size > max_size:
            yield batch
            batch, batch_size = [], 0
        batch.append(item)
        batch_size += item_size
    if batch:
        yield batch


def apply_in_chunks(
    kernel: Callable[[np.ndarray], np.ndarray],
    matrix: np.ndarray,
    chunk_rows: int = CHUNK_ROWS,
) -> np.ndarray:
    return np.concatenate(
        [
            kernel(matrix[start : start + chunk_rows])
            for start in range(0, max(len(matrix), 1), chunk_rows)
        ]
    )


def apply_rows(
    kernel: Callable[[np.ndarray], np.ndarray],
    columns: Iterable[Column],
    return_type: str = "double",
) -> Column:
    """Apply ``kernel`` as an Arrow UDF. It must map a matrix to one number or one ``array<double>`` per row."""

    @arrow_udf(return_type)
    def numpy_kernel(*batch: pa.Array) -> pa.Array:
        result = apply_in_chunks(kernel, to_matrix(batch))
        if result.ndim == 1:
            return pa.array(result)
        offsets = np.arange(len(result) + 1, dtype=np.int32) * result.shape[1]
        return pa.ListArray.from_arrays(offsets, result.ravel())

    return numpy_kernel(*columns)

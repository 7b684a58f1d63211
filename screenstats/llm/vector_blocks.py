"""Integer vectors packed into blocks, so that one row carries a whole matrix."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Vectors per block.
BLOCK = 2048

#: Columns of a block's matrix.
MATRIX = "rows long, width long, kind string, cells binary"


def whole_cells(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component as longs; null where a vector or component is missing or not finite."""
    numbers = vector.cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(numbers, lambda x: F.floor(scale * x)))


def matrix_of(vectors: pa.ListArray, width: int = 0) -> np.ndarray:
    """Vectors as the rows of a matrix, filled up with zeros to ``width`` or the longest of them."""
    sizes = np.asarray(vectors.value_lengths())
    width = max(width, int(sizes.max(initial=0)))
    cells = np.zeros((len(vectors), width), dtype=np.int64)
    cells[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return cells


def packed(cells: np.ndarray) -> dict:
    """A matrix in the smallest integer type that holds it, as values of the columns MATRIX."""
    low, high = cells.min(initial=0), cells.max(initial=0)
    kind = next(k for k in ("<i2", "<i4", "<i8") if np.iinfo(k).min <= low and high <= np.iinfo(k).max)
    return {"rows": cells.shape[0], "width": cells.shape[1], "kind": kind, "cells": cells.astype(kind).tobytes()}


def unpacked(block: dict) -> np.ndarray:
    """The matrix of a block that ``packed`` made."""
    return np.frombuffer(block["cells"], dtype=block["kind"]).reshape(block["rows"], block["width"]).astype(np.int64)


def slices(batches: Iterator[pa.RecordBatch], size: int = BLOCK) -> Iterator[pa.RecordBatch]:
    """The batches' rows in parts of at most ``size``."""
    for batch in batches:
        for at in range(0, len(batch), size):
            yield batch.slice(at, size)


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact integer inner products of all rows; in floating point where that is exact, as it is faster."""
    width = min(left.shape[1], right.shape[1])  # what one side lacks counts as zeros
    left, right = left[:, :width], right[:, :width]
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * width
    if largest < 2**24:
        return (left.astype(np.float32) @ right.astype(np.float32).T).astype(np.int64)
    if largest < 2**53:
        return (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
    return left @ right.T

"""Whitening of embeddings: principal components scaled to unit variance.

The covariance matrix is never built.  Its products with a few vectors are sums
over blocks of centred embeddings, one Spark job each, and Jacobi-Davidson finds
the leading components from them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenstats.llm.batches import bound_batches
from screenstats.llm.jacobi_davidson import leading_eigenpairs
from screenstats.llm.vector_blocks import MATRIX, matrix_of, packed, slices, unpacked
from screenstats.session import IterationStore

#: Smallest variance of a component, as a share of the largest one; below, it is rounding.
FLAT = 1e-10


@dataclass
class Whitening:
    """What a set of distinct vectors says about its leading components."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray
    identity_error: float

    def project(self, cells: np.ndarray) -> np.ndarray:
        return (cells - self.sums / self.n) @ self.vectors / np.sqrt(self.values)


def _matrices(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_pylist([packed(matrix_of(part.column(0), width))])

    return run


def _total(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``part(matrix)`` over all blocks; each task adds up its own before they meet."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [part(unpacked(row)) for batch in batches for row in batch.to_pylist()]
        if found:
            total = sum(found[1:], found[0]).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "value"])

    sums = blocks.mapInArrow(run, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([row.value for row in sorted(sums.collect())])


def fit_whitening(blocks: DataFrame, width: int, count: int) -> Whitening:
    """The ``count`` leading components of the vectors in ``blocks``, each of which counts once."""
    size = _total(blocks, lambda x: np.concatenate([[len(x)], x.sum(axis=0), (x * x).sum(axis=0)]), "long")
    n, sums = int(size[0]), size[1 : width + 1]
    # whole numbers, so nothing cancels
    trace = (n * sum(map(int, size[width + 1 :])) - sum(int(s) ** 2 for s in sums)) / n**2
    mean = sums / n

    def covariance(columns: np.ndarray) -> np.ndarray:
        return _total(blocks, lambda x: (x - mean).T @ ((x - mean) @ columns)).reshape(columns.shape) / n

    values, vectors = leading_eigenpairs(covariance, width, count)
    wide = values > FLAT * trace
    found = Whitening(n, sums, values[wide], vectors[:, wide], values[wide] / trace if trace else values[wide], 0.0)
    if wide.any():
        spread = _total(blocks, lambda x: found.project(x).T @ found.project(x)) / n
        found.identity_error = float(np.abs(spread - np.eye(wide.sum()).ravel()).max())
    return found


def _projected(model: Whitening):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            cells = matrix_of(part.column("cells"), len(model.sums))
            whitened = model.project(cells)
            lists = pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * whitened.shape[1], whitened.ravel())
            values = [part.column("vec_id"), pa.array((cells * cells).sum(axis=1)), pa.array(cells @ model.sums), lists]
            yield pa.RecordBatch.from_arrays(values, ["vec_id", "squares", "cross", "whitened"])

    return run


def whiten(vectors: DataFrame, count: int = 4) -> DataFrame:
    """Every vector's coordinates on the ``count`` leading components, scaled to unit variance.

    ``vectors`` has ``vec_id`` and ``cells``, an array of integers; other
    columns are ignored.  The components are those of the distinct vectors, so
    copies do not pull them.  Returns one row per vector and component:
    ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (distinct
    vectors), ``deviation`` (sum of ``(n * x - sum of x) ** 2`` over the
    dimensions, exact), ``whitened``, ``explained`` (the component's share of
    the total variance) and ``identity_error`` (largest entry by which the
    covariance of the whitened distinct vectors differs from the identity).

    Null cells, or cells with a null, take no part.  Shorter vectors count as
    filled up with zeros.  Rows that repeat a vec_id, or have none, are
    projected like any other.  Components without variance are left out, so
    vectors that are all equal give no rows.  Components of equal variance are
    any orthogonal ones in their span.
    """
    spark = vectors.sparkSession
    store = IterationStore(spark, "whitening")
    bound_batches(spark)
    usable = F.col("cells").isNotNull() & ~F.exists("cells", lambda x: x.isNull())
    cells = F.col("cells").cast("array<long>").alias("cells")
    rows = store.save(vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), cells), "rows")
    shortest, width = rows.agg(F.min(F.size("cells")), F.max(F.size("cells"))).first()
    schema = "vec_id long, squares long, cross long, whitened array<double>"
    if width:
        distinct = rows.select("cells")
        if shortest < width:
            zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("cells"))
            distinct = distinct.select(F.concat("cells", zeros).alias("cells"))
        blocks = store.save(distinct.distinct().mapInArrow(_matrices(width), MATRIX), "blocks")
        # every product reads them; lost blocks are read again from the table
        blocks.persist(StorageLevel.MEMORY_AND_DISK)
        model = fit_whitening(blocks, width, count)
        blocks.unpersist()
        found = rows.mapInArrow(_projected(model), schema)
    else:
        model = Whitening(0, np.zeros(0, int), np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
        found = spark.createDataFrame([], schema)

    def whole(number: int):
        return F.lit(str(number)).cast("decimal(38,0)")

    squares, cross = F.col("squares").cast("decimal(19,0)"), F.col("cross").cast("decimal(19,0)")
    n = F.lit(str(model.n)).cast("decimal(18,0)")
    deviation = n * (n * squares - 2 * cross) + whole(sum(int(s) ** 2 for s in model.sums))
    explained = F.array(*(F.lit(float(x)) for x in model.explained)).cast("array<double>")
    return found.select(
        "vec_id", deviation.cast("decimal(38,0)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")
    ).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )

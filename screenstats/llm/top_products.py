"""Exact top-k search by inner product, in three phases with a uniform threshold.

A vector's score is the sum of its scores over slices of the dimensions.
Vectors and queries lie in blocks, the longest vectors first, and every query
block meets every vector block.

1. Each block scores its longest vectors only, as they can score highest.  A
   task merges its lists to the k best of each query.  The k-th best of all
   lists is a safe cutoff: k vectors reach it.
2. The cutoffs go back to the query blocks.  A score can only reach the cutoff
   if some slice reaches its equal share.  Each block leaves out the vectors
   that are too short for that, and collects the entries of the others for
   which a slice does.
3. Slices that were left out are resolved exactly for the collected entries,
   and what reaches the cutoff is ranked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenstats.llm.batches import bound_batches
from screenstats.llm.vector_blocks import BLOCK, MATRIX, matrix_of, packed, products, slices, unpacked
from screenstats.session import IterationStore

#: Slices of the dimensions.
SLICES = 2
#: The first phase scores one of so many vectors.
LEADING = 8
#: Query blocks whose lists a task merges at a time.
HELD = 64

_NONE = np.iinfo(np.int64).min
_COLUMNS = ("ids", *(c.split()[0] for c in MATRIX.split(", ")))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack vectors into blocks, the longest first."""
    for part in slices(batches):
        cells = matrix_of(part.column(1))
        order = np.argsort(-_lengths(cells), kind="stable")
        ids = part.column(0).to_numpy()[order].tolist()
        yield pa.RecordBatch.from_pylist([{"ids": ids, **packed(cells[order])}])


def _lengths(cells: np.ndarray) -> np.ndarray:
    return np.linalg.norm(cells.astype(np.float64), axis=1)


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Every pair of blocks: its row, then ids and matrix of the queries and of the vectors."""
    for batch in batches:
        for at in range(len(batch)):
            row = batch.slice(at, 1).to_pylist()[0]
            sides = ({c: row[f"{side}_{c}"] for c in _COLUMNS} for side in "qv")
            yield row, *(x for side in sides for x in (np.array(side["ids"], dtype=np.int64), unpacked(side)))


def _leaders(k: int):
    """The ``k`` best scores of each query among the longest vectors of a task's blocks."""

    def listed(ids: np.ndarray, best: np.ndarray) -> pa.RecordBatch:
        at, place = np.nonzero(best != _NONE)
        return pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.array(best[at, place])], ["query_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for row, query_ids, queries, vector_ids, vectors in _pairs(batches):
            few = max(k + 1, len(vectors) // LEADING)
            scores = products(queries, vectors[:few])
            scores[query_ids[:, None] == vector_ids[:few]] = _NONE  # a query is no candidate of its own
            if row["q_block"] in held:
                scores = np.concatenate([held.pop(row["q_block"])[1], scores], axis=1)
            if scores.shape[1] > k:
                scores = np.partition(scores, -k, axis=1)[:, -k:]
            held[row["q_block"]] = query_ids, scores
            if len(held) > HELD:
                yield listed(*held.pop(next(iter(held))))
        for lists in held.values():
            yield listed(*lists)

    return run


def _able(queries: np.ndarray, vectors: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Which vectors are long enough to reach some query's ``least`` score."""
    with np.errstate(divide="ignore", invalid="ignore"):
        needed = np.where(least > 0, least / _lengths(queries), 0)
    return _lengths(vectors) * (1 + 1e-9) >= needed.min(initial=np.inf)


def reaching(queries: np.ndarray, vectors: np.ndarray, cutoffs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, vector and exact score of every pair that reaches its query's cutoff."""
    width = min(queries.shape[1], vectors.shape[1])
    kept = np.nonzero(_able(queries, vectors, cutoffs))[0]
    queries, vectors = queries[:, :width], vectors[kept, :width]
    share = -(-cutoffs // SLICES)
    edges = np.linspace(0, width, SLICES + 1).astype(int)
    parts = [(queries[:, a:b], vectors[:, a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    able = [_able(*part, share) for part in parts]
    scores = [np.zeros((len(queries), len(vectors)), dtype=np.int64) for _ in parts]
    collected = np.zeros((len(queries), len(vectors)), dtype=bool)
    for (left, right), long, score in zip(parts, able, scores, strict=True):
        score[:, long] = products(left, right[long])
        collected |= long & (score >= share[:, None])
    wanted = collected.any(axis=0)
    for (left, right), long, score in zip(parts, able, scores, strict=True):
        score[:, wanted & ~long] = products(left, right[wanted & ~long])
    at, found = np.nonzero(collected)
    total = sum(score[at, found] for score in scores)
    enough = total >= cutoffs[at]
    return at[enough], kept[found[enough]], total[enough]


def _sufficient(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, query_ids, queries, vector_ids, vectors in _pairs(batches):
        at, found, scores = reaching(queries, vectors, np.array(row["q_cutoffs"], dtype=np.int64))
        other = query_ids[at] != vector_ids[found]
        columns = query_ids[at][other], vector_ids[found][other], scores[other]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["query_id", "vec_id", "score"])


def _named(blocks: DataFrame, letter: str) -> DataFrame:
    return blocks.select(*(F.col(c).alias(f"{letter}_{c}") for c in blocks.columns))


def top_products(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    ``vectors`` has ``vec_id`` and ``cells``, an array of integers; ``is_query``
    marks the queries among them.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; ties go to the smaller vec_id, and a query with
    fewer candidates gets all.  Scores must fit a 64-bit integer.

    Rows with a null vec_id, null cells or a null among them take no part.
    Shorter vectors count as filled up with zeros.  Rows that repeat a vec_id
    are candidates of their own, but never of a query with the same id; of
    queries that repeat an id, the one with the smallest cells asks.
    """
    store = IterationStore(vectors.sparkSession, "top-products")
    bound_batches(vectors.sparkSession)
    usable = F.col("vec_id").isNotNull() & F.col("cells").isNotNull() & ~F.exists("cells", lambda x: x.isNull())
    rows = vectors.where(usable).select(F.col("vec_id").cast("long"), F.col("cells").cast("array<long>"), is_query.alias("asks"))
    rows = store.save(rows, "rows")
    form = f"ids array<long>, {MATRIX}"
    vectors = _named(store.save(rows.select("vec_id", "cells").mapInArrow(_blocks, form), "vectors"), "v")
    asking = rows.where("asks").groupBy("vec_id").agg(F.min("cells").alias("cells"))
    asking = asking.repartition(-(-asking.count() // BLOCK) or 1)
    queries = store.save(asking.mapInArrow(_blocks, form).withColumn("block", F.monotonically_increasing_id()), "queries")

    leaders = _named(queries, "q").crossJoin(vectors).mapInArrow(_leaders(k), "query_id long, score long")
    highest = Window.partitionBy("query_id").orderBy(F.desc("score"))
    leaders = leaders.withColumn("rank", F.row_number().over(highest)).where(F.col("rank") <= k)
    # with fewer than k leaders, every score is sufficient
    cutoffs = leaders.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("cutoff")).where(F.col("n") == k)

    places = queries.select("block", F.posexplode("ids").alias("at", "query_id")).join(cutoffs, "query_id", "left")
    place = F.struct("at", F.coalesce("cutoff", F.lit(-(1 << 60))).alias("cutoff"))
    lists = places.groupBy("block").agg(F.sort_array(F.collect_list(place)).alias("places"))  # one per query of a block
    queries = store.save(queries.join(lists.select("block", F.col("places.cutoff").alias("cutoffs")), "block"), "asked")

    found = _named(queries, "q").crossJoin(vectors).mapInArrow(_sufficient, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

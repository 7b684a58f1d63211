"""Hard negatives: rows of other labels that score almost as high as an anchor's positives.

Every vector stores its angles to a few reference directions.  By the triangle
inequality they enclose the angle between an anchor and a candidate, so cosine
and norms bound their score.  Only candidates whose bounds overlap a wanted
window of scores are scored, as integers.

Positives and negatives are the same search: the first rows of an anchor's own
label in a window without limits, then the first rows of other labels in one
window for each positive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenstats.llm.batches import bound_batches
from screenstats.llm.vector_blocks import BLOCK, MATRIX, matrix_of, packed, slices, unpacked
from screenstats.session import IterationStore

#: Reference directions.
REFERENCES = 8
#: Anchors per block.
ANCHORS = 256
#: Blocks of vectors that one task compares with a block of anchors.
SHARE = 16

#: Radians by which stored angles may be off; an arc cosine loses half of the digits.
SLACK = 1e-7
#: Bounds of the window that every score lies in.
EVERY = (-(2**62), 2**62)

_BLOCK = f"ids array<long>, labels array<long>, scores array<array<long>>, angles binary, norms binary, {MATRIX}"
_SCHEMA = pa.schema(
    [("ids", pa.list_(pa.int64())), ("labels", pa.list_(pa.int64())), ("scores", pa.list_(pa.list_(pa.int64())))]
    + [("angles", pa.binary()), ("norms", pa.binary())]
    + [("rows", pa.int64()), ("width", pa.int64()), ("kind", pa.string()), ("cells", pa.binary())]
)


def angles_to(directions: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's angles to the unit ``directions``, and its norm."""
    cells = cells.astype(np.float64)
    norms = np.linalg.norm(cells, axis=1)
    cosines = cells @ directions.T / np.maximum(norms, 1e-300)[:, None]
    return np.arccos(np.clip(cosines, -1, 1)), norms


def score_bounds(
    angles: np.ndarray, norms: np.ndarray, other_angles: np.ndarray, other_norms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Numbers that the inner product of each row with each other row cannot fall below or exceed."""
    least = np.zeros((len(norms), len(other_norms)))
    most = np.full_like(least, np.pi)
    for mine, theirs in zip(angles.T[:, :, None], other_angles.T[:, None, :], strict=True):
        np.maximum(least, np.abs(mine - theirs), out=least)
        total = mine + theirs
        np.minimum(most, np.minimum(total, 2 * np.pi - total), out=most)
    size = norms[:, None] * other_norms
    room = 1e-9 * size + 1e-6
    low = size * np.cos(np.minimum(most + 2 * SLACK, np.pi)) - room
    return low, size * np.cos(np.maximum(least - 2 * SLACK, 0)) + room


class AnchorBlock:
    """A block of anchors with the best rows found so far for each anchor and window."""

    def __init__(self, row: dict, count: int, share: tuple[int, int] | None):
        self.ids, self.labels, self.cells, self.angles, self.norms = _opened(row, "a_")
        self.count, self.own_label = count, share is None
        if share is None:
            self.low, self.high = (np.full((len(self.ids), 1), bound) for bound in EVERY)
        else:
            scores = row["a_scores"]  # a negative score, or a filled up one, has an empty window
            positive = np.full((len(scores), max(map(len, scores), default=0)), -1)
            for at, some in enumerate(scores):
                positive[at, : len(some)] = some
            self.low, self.high = -(-share[0] * positive // 100), share[1] * positive // 100
        self.floor = self.low.copy()  # what a row must score to enter a list
        none = np.zeros(0, dtype=np.int64)
        self.found = [[(none, none)] * self.low.shape[1] for _ in self.ids]
        self.scored = 0

    def meet(self, row: dict) -> None:
        """Add the rows of a block of vectors that belong in the lists."""
        labels = np.array(row["v_labels"], dtype=np.int64)
        if self.own_label and not np.isin(labels, self.labels).any():
            return
        ids, _, cells, angles, norms = _opened(row, "v_")
        wanted = ((self.labels[:, None] == labels) == self.own_label) & (self.ids[:, None] != ids)
        least, most = score_bounds(self.angles, self.norms, angles, norms)
        overlap = np.zeros_like(wanted)
        for floor, high in zip(self.floor.T[:, :, None], self.high.T[:, :, None], strict=True):
            overlap |= (most >= floor) & (least <= high)
        wanted &= overlap
        width = min(cells.shape[1], self.cells.shape[1])
        # no partial sum exceeds the product of the norms
        largest = self.norms.max(initial=0) * norms.max(initial=0)
        kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
        cells, anchors = cells[:, :width].astype(kind), self.cells[:, :width].astype(kind)
        for at in np.flatnonzero(wanted.any(axis=1)):
            near = np.flatnonzero(wanted[at])
            self.scored += len(near)
            self._enter(at, ids[near], (cells[near] @ anchors[at]).astype(np.int64))

    def _enter(self, at: int, ids: np.ndarray, scores: np.ndarray) -> None:
        for window in range(self.low.shape[1]):
            inside = (scores >= self.floor[at, window]) & (scores <= self.high[at, window])
            if inside.any():
                old_scores, old_ids = self.found[at][window]
                all_scores = np.concatenate([old_scores, scores[inside]])
                all_ids = np.concatenate([old_ids, ids[inside]])
                first = np.lexsort((all_ids, -all_scores))[: self.count]
                self.found[at][window] = all_scores[first], all_ids[first]
                if len(first) == self.count:
                    self.floor[at, window] = all_scores[first[-1]]

    def lists(self) -> pa.RecordBatch:
        rows = [
            (anchor, window, other, score)
            for anchor, windows in zip(self.ids.tolist(), self.found, strict=True)
            for window, (scores, ids) in enumerate(windows)
            for score, other in zip(scores.tolist(), ids.tolist(), strict=True)
        ]
        columns = zip(*rows, strict=True) if rows else [()] * 4
        kinds = {"anchor_id": pa.int64(), "window": pa.int32(), "vec_id": pa.int64(), "score": pa.int64()}
        return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds.values(), strict=True)], list(kinds))


def _opened(row: dict, prefix: str) -> tuple[np.ndarray, ...]:
    own = {name.removeprefix(prefix): value for name, value in row.items() if name.startswith(prefix)}
    ids, labels = (np.array(own[x], dtype=np.int64) for x in ("ids", "labels"))
    norms = np.frombuffer(own["norms"])
    return ids, labels, unpacked(own), np.frombuffer(own["angles"]).reshape(len(ids), -1), norms


def _blocks(directions: np.ndarray, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, size):
            cells = matrix_of(part.column("cells"), directions.shape[1])
            angles, norms = angles_to(directions, cells)
            ids, labels, scores = (part.column(x).to_pylist() for x in ("vec_id", "label", "scores"))
            block = {"ids": ids, "labels": labels, "scores": scores, "angles": angles.tobytes(), "norms": norms.tobytes()}
            yield pa.RecordBatch.from_pylist([block | packed(cells)], schema=_SCHEMA)

    return run


def _search(count: int, share: tuple[int, int] | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, name = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if anchors is None or row["a_block"] != name:  # a block of anchors meets its vectors in a row
                    if anchors:
                        yield anchors.lists()
                    anchors, name = AnchorBlock(row, count, share), row["a_block"]
                anchors.meet(row)
        if anchors:
            yield anchors.lists()

    return run


def _first(anchors: DataFrame, vectors: DataFrame, count: int, share: tuple[int, int] | None) -> DataFrame:
    """The first ``count`` rows of each anchor in each window.

    Without a ``share``, these are rows of the anchor's label; with one, rows of
    other labels in the windows below the anchor's ``scores``.
    """
    pairs = anchors.select(*(F.col(c).alias(f"a_{c}") for c in anchors.columns)).hint("shuffle_replicate_nl")
    pairs = pairs.crossJoin(vectors.select(*(F.col(c).alias(f"v_{c}") for c in vectors.columns)))
    found = pairs.mapInArrow(_search(count, share), "anchor_id long, window int, vec_id long, score long")
    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100
) -> DataFrame:
    """For each anchor and positive, the ``negatives`` best rows of other labels that score a little less.

    ``vectors`` has ``vec_id``, ``label`` (an integer) and ``cells``, an array
    of integers; ``is_anchor`` marks the anchors among them.  A row's score is
    its inner product with the anchor; higher ones come first, ties by smaller
    vec_id.  Positives are the anchor's first ``positives`` other rows of its
    label.  A negative scores from ``least`` to ``most`` percent of the
    positive's score.  Returns ``anchor_id``, ``positive_id``, ``rank`` (from
    1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null vec_id, label or cells, or a null among them, take no part.
    Shorter vectors count as filled up with zeros.  Anchors that repeat a vec_id
    count once, with the smallest label and cells; other rows that repeat one
    are candidates of their own, but never of an anchor with the same id.
    """
    spark = vectors.sparkSession
    store = IterationStore(spark, "hard-negatives")
    bound_batches(spark)
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & ~F.exists("cells", lambda x: x.isNull())
    columns = [F.col(x).cast("long").alias(x) for x in ("vec_id", "label")]
    rows = vectors.where(usable).select(*columns, F.col("cells").cast("array<long>").alias("cells"), is_anchor.alias("asks"))
    rows = store.save(rows, "rows")
    count, width = rows.agg(F.count("*"), F.max(F.size("cells"))).first()
    chosen = [row.cells for row in rows.select("cells").orderBy(F.xxhash64("cells")).limit(REFERENCES).collect()]
    directions = np.zeros((len(chosen), width or 0))
    for direction, cells in zip(directions, chosen, strict=True):
        direction[: len(cells)] = cells
    directions = directions[directions.any(axis=1)]
    directions = directions / np.linalg.norm(directions, axis=1)[:, None]

    def in_blocks(some: DataFrame, size: int) -> DataFrame:
        # neighbours share few labels, so most blocks hold no positives of an anchor
        some = some.repartitionByRange("label", "vec_id").sortWithinPartitions("label", "vec_id")
        return some.select("vec_id", "label", "cells", "scores").mapInArrow(_blocks(directions, size), _BLOCK)

    unscored = F.lit(None).cast("array<long>").alias("scores")
    blocks = store.save(in_blocks(rows.select("*", unscored), BLOCK), "blocks")
    blocks = blocks.drop("scores").repartition(-(-count // (BLOCK * SHARE)) or 1)

    def search(anchors: DataFrame, name: str, *how) -> DataFrame:
        anchors = in_blocks(anchors, ANCHORS).withColumn("block", F.monotonically_increasing_id())
        return _first(store.save(anchors, name), blocks, *how)

    asking = rows.where("asks").groupBy("vec_id").agg(F.min(F.struct("label", "cells")).alias("row")).select("vec_id", "row.*")
    near = search(asking.select("*", unscored), "anchors", positives, None)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("near"))
    near = store.save(near, "positives")
    asking = asking.join(near.select("vec_id", F.col("near.score").alias("scores")), "vec_id")
    found = search(asking, "scored anchors", negatives, (least, most))
    positive = F.get("near", F.col("window"))
    return found.join(near.withColumnRenamed("vec_id", "anchor_id"), "anchor_id").select(
        "anchor_id",
        positive["vec_id"].alias("positive_id"),
        "rank",
        F.col("vec_id").alias("negative_id"),
        positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )

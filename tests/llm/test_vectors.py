"""Whitening and hard negatives of small made-up vectors against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from screenstats.llm import hard_negatives as mining
from screenstats.llm.hard_negatives import AnchorBlock, angles_to, hard_negatives, score_bounds
from screenstats.llm.jacobi_davidson import leading_eigenpairs, minres
from screenstats.llm.queries import hard_negative_embeddings, whitened_embeddings
from screenstats.llm.vector_blocks import packed, unpacked, whole_cells
from screenstats.llm.whitening import whiten

VECTORS = "vec_id long, cells array<long>"


def finite(vector) -> bool:
    return vector is not None and bool(np.isfinite(np.array(vector, dtype=float)).all())


def expected_whitening(cells: np.ndarray, count: int):
    """Whitened rows (up to the sign), shares of variance and exact deviations by the full covariance matrix."""
    distinct = np.unique(cells, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors, total = values[::-1][:count], vectors[:, ::-1][:, :count], values.sum()
    deviation = ((n * cells - sums) ** 2).sum(axis=1)
    return (cells - sums / n) @ vectors / np.sqrt(values), values / total, deviation


def whitened(rows, ids, count):
    found = {(r.vec_id, r.component): r for r in rows}
    assert len(found) == len(rows) == len(ids) * count
    return [[found[i, c] for c in range(1, count + 1)] for i in ids]


def test_whitening_equals_the_full_covariance(spark):
    chance = np.random.default_rng(1)
    cells = chance.integers(-40, 40, (150, 12)) * np.arange(12, 0, -1)
    cells[50:100] = cells[0]  # copies count once
    odd = [(900, None), (901, [1, None])]
    table = spark.createDataFrame([*enumerate(cells.tolist()), *odd], VECTORS).withColumn("n", F.lit("x"))
    found = whitened(whiten(table, 3).collect(), range(150), 3)
    values, explained, deviation = expected_whitening(cells, 3)
    assert np.allclose(np.abs([[r.whitened for r in row] for row in found]), np.abs(values), atol=1e-10)
    assert np.allclose([r.explained for r in found[0]], explained, rtol=1e-12)
    assert [int(row[0].deviation) for row in found] == deviation.tolist()
    assert {r.n for row in found for r in row} == {100}
    assert found[0][0].identity_error < 1e-12


def test_whitening_of_few_or_flat_vectors(spark):
    def found(rows):
        return whiten(spark.createDataFrame(rows, VECTORS)).collect()

    assert found([]) == found([(1, None)]) == found([(1, [])]) == []
    assert found([(1, [3, 4]), (2, [3, 4])]) == []  # no variance
    line = found([(1, [0]), (1, [0, 0]), (None, [2, 2])])  # two distinct vectors have one component
    assert [(abs(r.whitened), r.component, r.explained) for r in line] == [(pytest.approx(1), 1, pytest.approx(1))] * 3


def test_whitened_embeddings_of_a_folder(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/odd/embeddings.parquet").toPandas()
    table = table[[finite(v) for v in table.embedding]]
    values, _, deviation = expected_whitening(np.floor(256 * np.array(table.embedding.tolist(), dtype=float)).astype(int), 4)
    found = whitened(whitened_embeddings(spark, f"{data_dir}/odd").collect(), table.vec_id.tolist(), 4)
    assert np.allclose(np.abs([[r.whitened for r in row] for row in found]), np.abs(values), atol=1e-9)
    assert [row[0].deviation for row in found] == deviation.tolist()


def test_eigenpairs_of_close_and_equal_values():
    chance = np.random.default_rng(2)
    turn = np.linalg.qr(chance.standard_normal((120, 120)))[0]
    values = np.r_[9, 9, 8.99, 8.98, np.linspace(8.9, 0, 116)]
    matrix = turn * values @ turn.T
    found, vectors = leading_eigenpairs(lambda x: matrix @ x, 120, 4)
    assert np.allclose(found, values[:4], rtol=1e-13)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12
    assert np.allclose(vectors.T @ vectors, np.eye(4), atol=1e-13)
    right = chance.standard_normal((120, 2))
    shifted = matrix - 4.003 * np.eye(120)
    assert np.allclose(shifted @ minres(lambda x: shifted @ x, right, 400), right, atol=1e-6)


def test_cells_are_whole_and_finite(spark):
    rows = [(1, [0.5, -0.5, 0.0]), (2, [float("nan")]), (3, [float("inf")]), (4, [None]), (5, None), (6, [])]
    found = spark.createDataFrame(rows, "id int, x array<double>").select("id", whole_cells(F.col("x"), 3).alias("cells"))
    assert {r.id: r.cells for r in found.collect()} == {1: [1, -2, 0], 2: None, 3: None, 4: None, 5: None, 6: []}
    for cells in ([[1, -2]], [[40_000, 0]], [[2**40, 1]], np.zeros((3, 0), dtype=int)):
        assert np.array_equal(unpacked(packed(np.array(cells))), cells)


def brute_force(rows, anchors, positives=5, negatives=5):
    found = set()
    for anchor, label, cells in rows:
        if anchor in anchors:
            scored = sorted((-int(np.dot(cells, c)), i, other) for i, other, c in rows if i != anchor)
            for positive, i, _ in [s for s in scored if s[2] == label][:positives]:
                close = [s for s in scored if s[2] != label and 80 * -positive <= 100 * -s[0] <= 100 * -positive]
                found |= {(anchor, i, r, j, -positive, -s) for r, (s, j, _) in enumerate(close[:negatives], 1)}
    return found


@pytest.mark.parametrize("largest", [2, 10**3, 10**8])
def test_hard_negatives_with_ties(spark, monkeypatch, largest):
    for size in ("BLOCK", "ANCHORS", "SHARE"):
        monkeypatch.setattr(mining, size, 8)
    chance = random.Random(largest)
    rows = [(i, chance.choice([0, 0, 1, 2]), [chance.randint(-largest, largest) for _ in range(5)]) for i in range(120)]
    rows += [(200, 3, [1] * 5), (210, 1, [0] * 5)]  # an anchor without positives, and one that scores nothing
    odd = [(None, 1, [1] * 5), (300, None, [1] * 5), (310, 1, None), (320, 1, [1, None, 1, 1, 1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, cells array<long>").withColumn("rank", F.lit("x"))
    found = hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in found} == brute_force(rows, range(0, 400, 10))
    assert hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_hard_negatives_of_odd_tables(spark):
    rows = [(0, 1, [2, 1]), (0, 1, [2, 1]), (1, 1, [3]), (2, 2, [2, 1]), (2, 2, [2, 1]), (3, 2, [])]
    table = spark.createDataFrame(rows, "vec_id long, label int, cells array<long>")
    found = [tuple(r) for r in hard_negatives(table, F.col("vec_id") == 0).orderBy("rank").collect()]
    assert found == [(0, 1, 1, 2, 6, 5), (0, 1, 2, 2, 6, 5)]


def test_hard_negatives_of_a_folder(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/odd/embeddings.parquet").toPandas()
    rows = []
    for i, vector, label in zip(table.vec_id.tolist(), table.embedding, table.label, strict=True):
        if finite(vector) and label == label:
            cells = np.floor(256 * np.array(vector, dtype=float)).astype(int)
            rows.append((i, int(label + 1) % 10 if i % 7 == 0 else int(label), cells))
    found = hard_negative_embeddings(spark, f"{data_dir}/odd").collect()
    assert {tuple(r) for r in found} == brute_force(rows, range(0, 10**6, 100))


def test_angles_spare_most_scores():
    """Vectors around few directions: the bounds hold, and most candidates are never scored."""
    chance = np.random.default_rng(4)
    centres = 1000 * np.linalg.qr(chance.standard_normal((32, 8)))[0].T
    near = np.repeat(np.arange(8), 50)
    cells = np.round(centres[near] + 15 * chance.standard_normal((400, 32))).astype(np.int64)
    directions = centres / np.linalg.norm(centres, axis=1)[:, None]
    angles, norms = angles_to(directions, cells)
    low, high = score_bounds(angles[:40], norms[:40], angles, norms)
    scores = cells[:40] @ cells.T
    assert (low <= scores).all() and (scores <= high).all()

    def block(prefix, part, labels, **more):
        values = {"ids": list(part), "labels": labels, "angles": angles[part].tobytes(), "norms": norms[part].tobytes()}
        return {prefix + k: v for k, v in (values | packed(cells[part]) | more).items()}

    # candidates score about a million with anchors of their own direction, and nearly nothing with others
    anchors = AnchorBlock(block("a_", range(40), [0] * 40, scores=[[1_000_000]] * 40), 5, (80, 100))
    anchors.meet(block("v_", range(40, 400), [1] * 360))
    assert 0 < anchors.scored <= 40 * 10
    for at in range(40):
        fits = sorted((-s, i) for i, s in enumerate(scores[at].tolist()) if i >= 40 and 800_000 <= s <= 1_000_000)
        assert [(-s, i) for s, i in zip(*anchors.found[at][0], strict=True)] == fits[:5]

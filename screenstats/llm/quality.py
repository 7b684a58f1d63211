"""Text quality by ordinal regression on graded ratings.

A cumulative-link model: one weight per hashed feature of a text gives a
single score, and ordered thresholds on it give the chance of each grade.  So
all grades share their weights, and a text has an expected grade and, for
selection, a chance of reaching any grade.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenstats.llm import hashing
from screenstats.llm.batches import whole_texts

#: Features are hashed to this many weights.
FEATURES = 1 << 18
#: Rated texts that a model is fitted on at most, chosen by a hash of their ids.
SAMPLE = 20_000

#: A feature of fewer sampled texts teaches nothing.
LEAST_TEXTS = 20

_EPOCHS, _BATCH, _RATE, _DECAY = 20, 128, 0.1, 1e-3


def _letters_and_signs() -> tuple[np.ndarray, np.ndarray]:
    codes = np.arange(256)
    letters = (codes >= 0x80) | np.isin(codes, [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)])
    space = np.isin(codes, hashing.WHITE_SPACE)
    return letters, ~letters & ~space


def features(texts: pa.Array) -> list[np.ndarray]:
    """Each text's distinct hashed features: words, runs of signs, and how it is written.

    The last kind are shares in tenths: upper-case letters among its bytes,
    signs among them, and distinct words among its words.
    """
    letters, signs = _letters_and_signs()
    words, word_ends = hashing.word_hashes(texts, lower=True, inside=letters)
    marks, mark_ends = hashing.word_hashes(texts, lower=False, inside=signs)
    data, offsets = hashing.text_bytes(texts)
    kinds = np.stack(((data >= 0x41) & (data <= 0x5A), signs[data]))
    sums = np.concatenate((np.zeros((2, 1), int), np.cumsum(kinds, axis=1)), axis=1)
    shares = (sums[:, offsets[1:]] - sums[:, offsets[:-1]]) / np.maximum(np.diff(offsets), 1)
    out = []
    for i in range(len(texts)):
        own = np.unique(words[word_ends[i] : word_ends[i + 1]])
        repeated = len(own) / max(word_ends[i + 1] - word_ends[i], 1)
        style = np.ceil(np.array([*shares[:, i], repeated]) * 10).astype(np.uint64) + np.array([0, 20, 40], np.uint64)
        found = np.concatenate((own, marks[mark_ends[i] : mark_ends[i + 1]], hashing.mix(style + np.uint64(1))))
        out.append(np.unique(found % np.uint64(FEATURES)).astype(np.int64))
    return out


@dataclass
class GradeModel:
    """Weights shared by all grades and the thresholds between them."""

    weights: np.ndarray
    thresholds: np.ndarray

    def reaching(self, rows: list[np.ndarray]) -> np.ndarray:
        """The chance that each text reaches grade 1, 2, ..."""
        scores = np.array([self.weights[row].sum() for row in rows])
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50)))


def fit_grades(rows: list[np.ndarray], grades: np.ndarray, n_grades: int) -> GradeModel:
    """Maximise the likelihood of the grades with adaptive gradient steps over small batches."""
    random = np.random.Generator(np.random.PCG64(8))
    common = np.bincount(np.concatenate(rows), minlength=FEATURES) >= LEAST_TEXTS
    rows = [row[common[row]] for row in rows]
    weights, seen = np.zeros(FEATURES), np.full(FEATURES, 1e-6)
    # start at the grades' own frequencies
    tail = np.array([(grades >= g).mean() for g in range(1, n_grades)]).clip(1e-3, 1 - 1e-3)
    model = GradeModel(weights, np.maximum.accumulate(np.log(1 / tail - 1)))
    seen_thresholds = np.full(n_grades - 1, 1e-6)
    for _ in range(_EPOCHS):
        order = random.permutation(len(rows))
        for at in range(0, len(rows), _BATCH):
            picked = order[at : at + _BATCH]
            batch, grade = [rows[i] for i in picked], grades[picked]
            reach = model.reaching(batch)
            # chance of the grade itself: the difference of two neighbouring tails
            tails = np.concatenate((np.ones((len(batch), 1)), reach, np.zeros((len(batch), 1))), axis=1)
            slopes = tails * (1 - tails)
            row = np.arange(len(batch))
            chance = np.maximum(tails[row, grade] - tails[row, grade + 1], 1e-9)
            upward = np.zeros_like(tails)
            upward[row, grade] = slopes[row, grade] / chance
            upward[row, grade + 1] = -slopes[row, grade + 1] / chance
            touched = np.concatenate(batch)
            step = np.bincount(touched, np.repeat(upward.sum(axis=1), [len(b) for b in batch]), FEATURES) / len(batch)
            used = np.flatnonzero(step)
            step = step[used] - _DECAY * weights[used]
            seen[used] += step**2
            weights[used] += _RATE * step / np.sqrt(seen[used])
            step = -upward[:, 1:-1].mean(axis=0)
            seen_thresholds += step**2
            model.thresholds = np.maximum.accumulate(model.thresholds + _RATE * step / np.sqrt(seen_thresholds))
    return model


def train_grades(docs: DataFrame, ratings: DataFrame, sample: int = SAMPLE) -> GradeModel:
    """Fit a model to texts rated with grades 0, 1, 2, ...

    ``docs`` has ``doc_id`` and ``text``, ``ratings`` has ``doc_id`` and
    ``grade``.  At most ``sample`` ratings are used, those whose ids have the
    smallest hashes; a rating without a grade, an id or a text teaches nothing.
    Without any, every text gets grade 0.
    """
    rated = ratings.select(F.col("doc_id").cast("long"), F.col("grade").cast("int")).dropna()
    chosen = rated.orderBy(F.xxhash64("doc_id"), "grade").limit(sample)
    texts = whole_texts(docs).dropna()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, stop in hashing.text_slices(batch.column(0)):
                rows = pa.array([r.tolist() for r in features(batch.column(0)[at:stop])], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([rows, batch.column(1)[at:stop]], ["features", "grade"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, grades = [], []
        for batch in batches:
            rows += [r.values.to_numpy() for r in batch.column(0)]
            grades += batch.column(1).to_pylist()
        if rows:
            order = sorted(range(len(rows)), key=lambda i: (grades[i], rows[i].tobytes()))
            ordered = np.array([grades[i] for i in order])
            model = fit_grades([rows[i] for i in order], ordered, max(int(ordered.max()) + 1, 2))
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps((model.weights, model.thresholds))])], ["model"])

    sampled = texts.join(F.broadcast(chosen), "doc_id").select("text", "grade")  # bounded by the sample
    fitted = sampled.mapInArrow(extract, "features array<long>, grade int").repartition(1).mapInArrow(fit, "model binary")
    found = fitted.collect()
    return GradeModel(*pickle.loads(found[0][0])) if found else GradeModel(np.zeros(FEATURES), np.array([50.0]))


def grade_texts(docs: DataFrame, model: GradeModel, least: int, chance: float = 0.5) -> DataFrame:
    """Expected grade of every text, and whether it likely reaches grade ``least``.

    ``docs`` needs ``doc_id`` (an integer) and ``text``; other columns are
    ignored.  Returns one row per input row: ``doc_id``, ``expected_grade``,
    ``reaches`` (the chance of grade ``least`` or better) and ``kept`` (whether
    that is ``chance`` or more).  A null text counts as empty.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, stop in hashing.text_slices(batch.column(1)):
                reach = sent.value.reaching(features(batch.column(1)[at:stop]))
                enough = reach[:, least - 1] if least <= reach.shape[1] else np.zeros(len(reach))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[at:stop], *map(pa.array, (reach.sum(axis=1), enough, enough >= chance))],
                    ["doc_id", "expected_grade", "reaches", "kept"],
                )

    return whole_texts(docs).mapInArrow(run, "doc_id long, expected_grade double, reaches double, kept boolean")

"""Kneser-Ney models against a plain version in Python, over small made-up texts."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from screenstats.llm import language_id
from screenstats.llm.language_id import SYMBOLS, identify_languages, letter_runs, train_language_models
from tests.llm.rows import documents, words

TEXTS = [
    *(("aa", " ".join(words(i, 40))) for i in range(6)),
    *(("bb", " ".join(w[::-1] + "x" for w in words(i, 40))) for i in range(6)),
    ("zh", "他们在北京的大学学习中文 因为他们喜欢中国的历史 和文化"),
    ("zh", "我们在上海学习历史 他们喜欢大学的文化 𠀀𠀁𠀂 🎉"),
    ("ja", "わたしは東京の大学で日本語を勉強しています 歴史が好きです"),
]


def units(text: str) -> list[list[int]]:
    """The letters of each stretch of letters as UTF-16 units, with a word end after them."""
    kept = "".join(c if c.isalpha() else " " for c in text.lower())
    return [[*np.frombuffer(w.encode("utf-16-le"), np.uint16).tolist(), 0] for w in kept.split()]


class PlainModel:
    """Interpolated Kneser-Ney by its definition: counts of runs, then of the letters seen before them."""

    def __init__(self, texts):
        self.tables, counts = [], Counter()
        for text in texts:
            for word in units(text):
                for at in range(len(word)):
                    run = word[max(0, at - 3) : at + 1]
                    counts[(0,) * (4 - len(run)) + tuple(run)] += 1
        for _ in range(4):
            once, twice = (sum(n == times for n in counts.values()) for times in (1, 2))
            less = once / (once + 2 * twice) if once else 0.5 if not once + 2 * twice else 0.0
            contexts = defaultdict(list)
            for run, n in counts.items():
                contexts[run[:-1]].append(n)
            self.tables.insert(0, (counts, contexts, less))
            counts = Counter(run[1:] for run in counts)

    def chance(self, run) -> float:
        p = 1 / SYMBOLS
        for order, (counts, contexts, less) in enumerate(self.tables, 1):
            short = run[4 - order :]
            if seen := contexts.get(short[:-1]):
                p = max(counts[short] - less, 0) / sum(seen) + p * less * len(seen) / sum(seen)
        return p


@pytest.fixture(scope="module")
def models(spark):
    return train_language_models(spark.createDataFrame([*TEXTS, ("aa", None), (None, "x")], "lang string, text string"))


def test_probabilities_equal_the_plain_model(models):
    text = " ".join(t for _, t in TEXTS) + " qqzz 新しい 語 𠀀x"
    runs, _ = letter_runs(text.split())
    letters = [tuple(int(r) >> (16 * back) & 0xFFFF for back in (3, 2, 1, 0)) for r in runs]
    assert models.languages == ["aa", "bb", "ja", "zh"]
    bits = models.bits(runs)
    for column, language in enumerate(models.languages):
        plain = PlainModel(t for name, t in TEXTS if name == language)
        assert bits[:, column] == pytest.approx([-math.log2(plain.chance(run)) for run in letters])


def test_every_text_gets_its_language(spark, models):
    rows = [(i, t) for i, (_, t) in enumerate(TEXTS)] + [(100, "学习历史"), (101, "勉強が好き"), (7, TEXTS[0][1])]
    found = sorted((r.doc_id, r.lang_pred) for r in identify_languages(documents(spark, rows), models).collect())
    assert found == sorted([*((i, name) for i, (name, _) in enumerate(TEXTS)), (100, "zh"), (101, "ja"), (7, "aa")])
    assert identify_languages(documents(spark, []), models).count() == 0


@pytest.fixture(scope="module")
def small(spark):
    """The same texts, with arrays that hold few of the runs."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(language_id, "ENTRIES", 150)
        return train_language_models(spark.createDataFrame(TEXTS, "lang string, text string"))


def test_rare_runs_leave_their_share_to_shorter_ones(spark, small):
    assert all(len(table.keys) <= 150 for table in small.runs + small.contexts)
    # after any letters, the chances of all letters still add up to one
    before = (0, ord("a"), ord("a") << 16 | ord("b"), ord("学"))
    runs = spark.range(SYMBOLS).selectExpr(f"explode(array{before}) before", "id").selectExpr("before", "cast(before as long) * 65536 + id run")
    bits = small.joined_bits(runs.crossJoin(spark.createDataFrame([(x,) for x in small.languages], "lang string")))
    sums = bits.groupBy("before", "lang").agg(F.sum(F.pow(F.lit(2.0), -F.col("bits")))).collect()
    assert len(sums) == 16 and [r[2] for r in sums] == pytest.approx([1] * 16)


def test_runs_beyond_the_arrays_count_in_full(spark, models, small):
    assert models.whole and not small.whole
    assert small.expected == pytest.approx(models.expected) and small.text_spread == pytest.approx(models.text_spread)
    texts = [t for _, t in TEXTS] + ["学习历史", "勉強", "qqzz 新しい x", "12", None, TEXTS[0][1]]
    docs = documents(spark, [*enumerate(texts), (3, "习历")])  # ids may repeat
    found, exact = (sorted(map(tuple, identify_languages(docs, m).collect())) for m in (small, models))
    assert [(r[:2], r[3]) for r in found] == [(r[:2], r[3]) for r in exact]
    assert [r[2] for r in found] == pytest.approx([r[2] for r in exact])


def test_remembered_words_are_bounded(models, monkeypatch):
    monkeypatch.setattr(language_id, "REMEMBERED", 10_000)
    scores = language_id._WordScores(models)
    for i in range(50):
        scores.score([["学" * 3000], words(i, 50)])
        assert sum(map(len, scores)) < 20_000

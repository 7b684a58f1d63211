"""Language identification with character language models.

One interpolated Kneser-Ney model per language gives the probability of each
letter after the letters before it in its word.  A text gets the language
whose model has the lowest cross-entropy per letter, and is rejected if even
that is far above what the language's own texts have.  These differ by subject
however long they are, so the margin has a part that does not shrink with length.

Letters are UTF-16 units, so a run of ``ORDER`` of them is one integer; ends of
words are letters too (number 0).  Counts come from all training texts.  The
finished model keeps probabilities in arrays sorted by run.  If there are more
than ``ENTRIES`` runs of a length, workers hold the most frequent ones, and the
few letters of a text that need others get their probability by a join with the
tables of all runs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenstats.llm.batches import bound_batches, whole_texts
from screenstats.session import IterationStore

#: Letters in the longest runs.
ORDER = 4
_BITS = 16
SYMBOLS = 1 << _BITS
#: Runs of one length that a worker holds at most, over all languages.
ENTRIES = 1_000_000
#: Standard errors by which a text's cross-entropy may exceed its language's for its few letters.
TOLERANCE = 12.0
#: Standard deviations between whole texts by which it may exceed it besides.
TEXT_TOLERANCE = 6.0
#: Letters beyond which more text makes no prediction surer.
_EVIDENCE = 50
#: Letters of the words whose scores a worker remembers; each word counts for WORD letters more.
REMEMBERED = 8 << 20
WORD = 20
#: Characters of text that are counted together.
_SLICE = 1 << 19

UNKNOWN = "und"


#: Characters of two UTF-16 units.
_PAIRS = re.compile("[\U00010000-\U0010ffff]")


@lru_cache(maxsize=1)
def _letter_numbers() -> np.ndarray:
    """The number of every UTF-16 unit: 0 unless it is a letter, or half of one."""
    letters = np.fromiter((chr(c).isalpha() or 0xD800 <= c < 0xE000 for c in range(SYMBOLS)), dtype=bool, count=SYMBOLS)
    return np.where(letters, np.arange(SYMBOLS), 0)


def letter_runs(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each letter and word end with the letters before it, as one integer, and each word's offsets."""
    text = _PAIRS.sub(lambda pair: pair[0] if pair[0].isalpha() else " ", "\n".join([*words, ""]).lower())
    codes = np.frombuffer(text.encode("utf-16-le", "replace"), dtype=np.uint16)
    symbols = _letter_numbers()[codes]
    stops = np.where(symbols == 0, np.arange(len(symbols)), -1)
    since = np.arange(len(symbols)) - np.concatenate(([-1], np.maximum.accumulate(stops)[:-1])) - 1
    runs = symbols.copy()
    for back in range(1, ORDER):
        before = np.concatenate((np.zeros(back, dtype=symbols.dtype), symbols[:-back]))[: len(symbols)]
        runs |= np.where(since >= back, before, 0) << (_BITS * back)
    events = (symbols > 0) | (since > 0)
    seen = np.concatenate(([0], np.cumsum(events)))
    return runs[events], seen[np.concatenate(([0], np.flatnonzero(codes == 10) + 1))]


def _shortened(runs: np.ndarray, letters: int) -> np.ndarray:
    """The last ``letters`` letters of each run; the longest runs fill the integer, sign included."""
    return runs & ((1 << (_BITS * letters)) - 1) if letters < ORDER else runs


@dataclass
class SparseTable:
    """Values by run and language, sorted by run; each run has those of all its languages."""

    keys: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    #: Whether no run is missing.
    whole: bool = True

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Whether all is known about each key."""
        return self.whole | (np.searchsorted(self.keys, keys, "left") < np.searchsorted(self.keys, keys, "right"))

    def find(self, keys: np.ndarray, missing: float, width: int) -> np.ndarray:
        """A row of ``width`` languages for each key."""
        first, last = (np.searchsorted(self.keys, keys, side) for side in ("left", "right"))
        found = last - first
        rows = np.repeat(np.arange(len(keys)), found)
        at = np.arange(len(rows)) + np.repeat(first - np.cumsum(found) + found, found)
        out = np.full((len(keys), width), missing)
        out[rows, self.columns[at]] = self.values[at]
        return out


@dataclass
class LanguageModels:
    """Probabilities of letter runs in every language, and what to expect of its own texts."""

    languages: list[str]
    #: For each length, the runs' probabilities and what their contexts leave to shorter runs.
    runs: list[SparseTable] = field(default_factory=list)
    contexts: list[SparseTable] = field(default_factory=list)
    expected: np.ndarray | None = None
    spread: np.ndarray | None = None
    text_spread: np.ndarray | None = None
    #: The same runs and contexts as tables that lack none: ``lang``, ``key`` and ``value``.
    tables: list[tuple[DataFrame, DataFrame]] = field(default_factory=list)

    @property
    def whole(self) -> bool:
        """Whether the arrays hold all runs."""
        return all(table.whole for table in self.runs + self.contexts)

    def settled(self, runs: np.ndarray) -> np.ndarray:
        """Whether the arrays hold all that the probability of each run's last letter needs."""
        known = np.ones(len(runs), dtype=bool)
        for order in range(1, ORDER + 1):
            known &= self.contexts[order - 1].holds(_shortened(runs >> _BITS, order - 1))
            known &= self.runs[order - 1].holds(_shortened(runs, order))
        return known

    def joined_bits(self, rows: DataFrame) -> DataFrame:
        """``rows`` (``lang``, ``run``) with ``bits``, as :meth:`bits` has them, from the tables of all runs."""

        def value(rows: DataFrame, table: DataFrame, key: Column) -> DataFrame:
            return rows.withColumn("key", key).join(table.select("lang", "key", "value"), ["lang", "key"], "left").drop("key")

        rows = rows.withColumn("bits", F.lit(1 / SYMBOLS))
        for order, (runs, contexts) in enumerate(self.tables, 1):
            before = F.shiftrightunsigned("run", _BITS).bitwiseAND((1 << (_BITS * (order - 1))) - 1)
            rows = value(rows, contexts, before).withColumn("bits", F.col("bits") * F.coalesce("value", F.lit(1.0))).drop("value")
            last = F.col("run").bitwiseAND((1 << (_BITS * order)) - 1) if order < ORDER else F.col("run")
            rows = value(rows, runs, last).withColumn("bits", F.col("bits") + F.coalesce("value", F.lit(0.0))).drop("value")
        return rows.withColumn("bits", -F.log2("bits"))

    def bits(self, runs: np.ndarray) -> np.ndarray:
        """Negative log2 probability of each run's last letter, one column per language."""
        distinct, places = np.unique(runs, return_inverse=True)
        chance = np.full((len(distinct), len(self.languages)), 1 / SYMBOLS)
        for order in range(1, ORDER + 1):
            chance *= self.contexts[order - 1].find(_shortened(distinct >> _BITS, order - 1), 1.0, len(self.languages))
            chance += self.runs[order - 1].find(_shortened(distinct, order), 0.0, len(self.languages))
        return -np.log2(chance)[places]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Letter runs of each language's texts with their counts, summed over some text at a time."""
    waiting: dict[str, Counter] = {}
    size = 0

    def flush() -> pa.RecordBatch:
        languages, runs, counts = [], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for language, words in waiting.items():
            found, offsets = letter_runs(list(words))
            times = np.repeat(np.fromiter(words.values(), np.int64, len(words)), np.diff(offsets))
            distinct, places = np.unique(found, return_inverse=True)
            runs.append(distinct)
            counts.append(np.bincount(places, weights=times, minlength=len(distinct)).astype(np.int64))
            languages += [language] * len(distinct)
        waiting.clear()
        columns = [pa.array(languages, pa.string()), pa.array(np.concatenate(runs)), pa.array(np.concatenate(counts))]
        return pa.RecordBatch.from_arrays(columns, ["lang", "run", "n"])

    for batch in batches:
        for text, language in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            text = text.as_py()
            waiting.setdefault(language, Counter()).update(text.split())
            size += len(text)
            if size > _SLICE:
                yield flush()
                size = 0
    yield flush()


def train_language_models(texts: DataFrame) -> LanguageModels:
    """Learn one model per value of ``lang`` from all rows of ``texts`` (``text``, ``lang``).

    Rows with a null in either column teach nothing; repeated rows count each time.
    """
    spark = texts.sparkSession
    store = IterationStore(spark, "language-models")
    bound_batches(spark)
    texts = texts.select(F.col("text").cast("string"), F.col("lang").cast("string")).dropna()
    counts = texts.mapInArrow(_count, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))
    longest = counts = store.save(counts, "counts")
    languages = sorted(r[0] for r in counts.select("lang").distinct().collect())
    models = LanguageModels(languages)

    def table(rows: DataFrame) -> SparseTable:
        """The values by key and language, or those of the most frequent keys if there are more than ENTRIES."""
        whole = rows.count() <= ENTRIES
        if not whole:
            digits = F.length(F.bin("often"))
            keys = rows.groupBy("key").agg(F.sum("n").alias("often"), F.count("*").alias("entries"))
            sizes = dict(keys.groupBy(digits).agg(F.sum("entries")).collect())
            least = next(d for d in range(1, 66) if sum(size for at, size in sizes.items() if at >= d) <= ENTRIES)
            rows = rows.join(keys.where(digits >= least), "key", "left_semi")
        rows = rows.select("lang", "key", "value").toArrow().sort_by("key")
        names = rows["lang"].combine_chunks().dictionary_encode()
        columns = np.searchsorted(languages, names.dictionary.to_pylist())[names.indices.to_numpy()] if len(rows) else []
        return SparseTable(rows["key"].to_numpy(), np.array(columns, dtype=np.int32), rows["value"].to_numpy(), whole)

    for order in range(ORDER, 0, -1):
        # Kneser-Ney discount from the runs seen once and twice
        once, twice = (F.sum((F.col("n") == times).cast("double")) for times in (1, 2))
        discount = counts.groupBy("lang").agg(F.coalesce(F.try_divide(once, once + 2 * twice), F.lit(0.5)).alias("less"))
        context = F.shiftrightunsigned("run", _BITS)
        rows = counts.join(F.broadcast(discount), "lang")  # one row per language
        rows = rows.withColumn("total", F.sum("n").over(Window.partitionBy("lang", context)))
        rows = store.save(rows.select("lang", F.col("run").alias("key"), "n", ((F.col("n") - F.col("less")) / F.col("total")).alias("value")), f"order-{order}")
        left = rows.groupBy("lang", F.shiftrightunsigned("key", _BITS).alias("key"))
        left = store.save(left.agg(F.sum("n").alias("n"), (1 - F.sum("value")).alias("value")), f"contexts-{order}")
        models.tables.insert(0, (rows, left))
        models.runs.insert(0, table(rows))
        models.contexts.insert(0, table(left))
        # a shorter run counts once for every letter seen before it
        shorter = F.col("run").bitwiseAND((1 << (_BITS * (order - 1))) - 1)
        counts = store.save(counts.groupBy("lang", shorter.alias("run")).agg(F.count("*").alias("n")), "counts-below")

    sent = spark.sparkContext.broadcast(replace(models, tables=[]))

    def own_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = np.searchsorted(languages, batch.column(0).to_pylist())
            bits = sent.value.bits(batch.column(1).to_numpy())[np.arange(len(batch)), column] if len(batch) else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(bits, pa.float64())], ["lang", "run", "n", "bits"])

    n, b = F.col("n"), F.col("bits")
    schema = "lang string, run long, n long, bits double"
    bits = longest.mapInArrow(own_bits, schema) if models.whole else models.joined_bits(longest)
    moments = bits.groupBy("lang").agg(F.sum(n * b) / F.sum(n), F.sum(n * b * b) / F.sum(n)).toArrow().sort_by("lang")
    models.expected = moments.column(1).to_numpy()
    models.spread = np.sqrt(np.maximum(moments.column(2).to_numpy() - models.expected**2, 0))

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = _matrix(batch.column(1))
            column = np.searchsorted(languages, batch.column(0).to_pylist())
            columns = [batch.column(0), pa.array(scores[:, -1]), pa.array(scores[np.arange(len(batch)), column])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "n", "bits"])

    # texts count by their letters, so that chance in short ones does not widen the spread
    whole = _scored(texts.select("lang", "text"), models, own, "lang string, n double, bits double").where("n > 0").groupBy("lang")
    squares = whole.agg(F.sum(b * b / n) / F.sum(n)).toArrow().sort_by("lang").column(1).to_numpy()
    models.text_spread = np.sqrt(np.maximum(squares - models.expected**2, 0))
    return models


class _WordScores(dict):
    """Scores of whole words; the dict maps a word to its row."""

    def __init__(self, models: LanguageModels):
        super().__init__()
        self.models = models
        self.unsettled: dict[str, list[int]] = {}
        self.rows = np.zeros((0, len(models.languages) + 1))
        self.size = 0

    def score(self, texts: list[list[str]]) -> np.ndarray:
        """For each text its bits under every language, and its number of letters and word ends.

        Runs that the models' arrays do not settle add no bits; ``unsettled`` has them by word."""
        if self.size > REMEMBERED:
            self.clear()
            self.unsettled.clear()
            self.rows, self.size = self.rows[:0], 0
        new = list({word for words in texts for word in words if word not in self})
        if new:
            runs, offsets = letter_runs(new)
            sums = np.zeros((len(runs) + 1, self.rows.shape[1]))
            bits = self.models.bits(runs)
            if not self.models.whole:
                open_runs = ~self.models.settled(runs)
                bits[open_runs] = 0
                for at in np.unique(np.searchsorted(offsets, np.flatnonzero(open_runs), "right") - 1).tolist():
                    part = slice(offsets[at], offsets[at + 1])
                    self.unsettled[new[at]] = runs[part][open_runs[part]].tolist()
            np.cumsum(bits, axis=0, out=sums[1:, :-1])
            sums[:, -1] = np.arange(len(sums))
            self.update(zip(new, range(len(self), len(self) + len(new)), strict=True))
            self.size += sum(map(len, new)) + WORD * len(new)
            self.rows = np.concatenate((self.rows, sums[offsets[1:]] - sums[offsets[:-1]]))
        out = np.zeros((len(texts), self.rows.shape[1]))
        for i, words in enumerate(texts):
            out[i] = self.rows[np.fromiter(map(self.__getitem__, words), np.int64, len(words))].sum(axis=0)
        return out


def _matrix(scores: pa.Array) -> np.ndarray:
    """Lists of equal length as rows."""
    return scores.flatten().to_numpy(zero_copy_only=False).reshape(len(scores), -1)


def _scored(
    texts: DataFrame, models: LanguageModels, finish: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], columns: str
) -> DataFrame:
    """What ``finish`` makes of each text's first column and scores; the second column is the text.

    The scores are its bits under every language, then its letters."""
    sent = texts.sparkSession.sparkContext.broadcast(replace(models, tables=[]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models, words = sent.value, _WordScores(sent.value)
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, len(batch), 100):
                part = batch.slice(at, 100)
                split = [(text or "").split() for text in part.column(1).to_pylist()]
                scores = words.score(split) if models.languages else np.zeros((len(part), 2))
                arrays = [part.column(0), pa.array(list(scores), pa.list_(pa.float64()))]
                if not models.whole:
                    rest = [[run for word in text for run in words.unsettled.get(word, ())] for text in split]
                    arrays += [pa.array(range(number, number + len(part)), pa.int64()), pa.array(rest, pa.list_(pa.int64()))]
                    number += len(part)
                yield pa.RecordBatch.from_arrays(arrays, ["given", "scores", "row", "rest"][: len(arrays)])

    if models.whole:
        return texts.mapInArrow(lambda batches: finish(score(batches)), columns)

    store = IterationStore(texts.sparkSession, "language-scores")
    given = texts.schema[0].dataType.simpleString()
    parts = store.save(texts.mapInArrow(score, f"given {given}, scores array<double>, row long, rest array<long>"), "texts")
    rest = parts.select("row", F.explode("rest").alias("run")).groupBy("row", "run").agg(F.count("*").alias("times"))
    rest = store.save(rest, "rest")
    languages = F.explode(F.array(*map(F.lit, models.languages)))
    bits = models.joined_bits(rest.select("run").distinct().select("run", languages.alias("lang")))
    added = rest.join(bits, "run").groupBy("row", "lang").agg(F.sum(F.col("times") * F.col("bits")).alias("bits"))
    added = added.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("lang", "bits")))["bits"].alias("added"))
    total = F.zip_with("scores", "added", lambda score, more: score + F.coalesce(more, F.lit(0.0)))
    scores = parts.join(added, "row", "left").select("given", F.coalesce(total, "scores").alias("scores"))
    return scores.mapInArrow(finish, columns)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """The most likely language of every text.

    ``docs`` needs ``doc_id`` (an integer) and ``text``; other columns are
    ignored.  Returns one row per input row: ``doc_id``, ``lang_pred``,
    ``score`` (the language's share of the likelihood, 0 to 1) and ``rejected``
    (whether the text fits no language).  Null texts and texts without letters
    are ``und`` with score 0 and rejected; so is every text if nothing was
    learned.
    """
    names = np.array([*models.languages, UNKNOWN], dtype=object)
    learned = bool(models.languages)
    expected, spread, text_spread = models.expected, models.spread, models.text_spread

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            scores = _matrix(batch.column(1))
            letters = scores[:, -1]
            entropy = scores[:, :-1] / np.maximum(letters, 1)[:, None]
            best = entropy.argmin(axis=1)
            lowest = entropy.min(axis=1)
            share = 1 / np.exp2((lowest[:, None] - entropy) * np.minimum(letters, _EVIDENCE)[:, None]).sum(axis=1)
            rejected = letters == 0
            if learned:
                error = spread[best] / np.sqrt(np.maximum(letters, 1))
                margin = TOLERANCE * error + TEXT_TOLERANCE * text_spread[best]
                rejected = rejected | (lowest > expected[best] + margin)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(names[np.where(letters > 0, best, len(names) - 1)], pa.string()),
                    pa.array(np.where(letters > 0, share, 0.0)),
                    pa.array(rejected),
                ],
                ["doc_id", "lang_pred", "score", "rejected"],
            )

    return _scored(whole_texts(docs), models, decide, "doc_id long, lang_pred string, score double, rejected boolean")

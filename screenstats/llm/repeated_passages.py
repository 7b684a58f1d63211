"""Passages that already stand in an earlier document, found by rolling hashes.

Every run of ``window`` words has a Rabin-Karp hash.  Spark counts in which
documents each hash starts, and runs that also start in an earlier document
merge into maximal intervals to remove.

Most runs occur once, so two exact filters come before the count.  A document
whose word sequence equals an earlier one's goes as a whole.  And each run has
an anchor, the smallest hash of the short runs inside it: equal runs have equal
anchors, so only runs whose anchor occurs in two documents are counted.
Anchors are some twenty times fewer than runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenstats.llm import hashing
from screenstats.llm.batches import whole_texts
from screenstats.session import IterationStore

#: Words in an anchor.
ANCHOR = 8


def _anchors(words: np.ndarray, offsets: np.ndarray, window: int) -> np.ndarray:
    """The anchor of every run of ``window`` words inside one text."""
    width = window - min(ANCHOR, window) + 1
    smallest, runs = hashing.window_hashes(words, offsets, window - width + 1)
    if len(smallest) < width:  # no text is as long as a window
        return smallest[:0]
    reach = 1
    while reach * 2 <= width:
        smallest = np.minimum(smallest[: len(smallest) - reach], smallest[reach:])
        reach *= 2
    if reach < width:
        smallest = np.minimum(smallest[: len(smallest) - (width - reach)], smallest[width - reach :])
    counts = np.maximum(np.diff(offsets) - window + 1, 0)
    ends = np.cumsum(counts)
    starts = np.arange(ends[-1] if len(ends) else 0) + np.repeat(runs[:-1] - ends + counts, counts)
    return smallest[starts]


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int64), *(v.view(np.int64) for v in values)]))


def _parts(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    return [values[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]


def _runs(offsets: np.ndarray, window: int) -> np.ndarray:
    """Offsets of each text's runs."""
    return np.concatenate(([0], np.cumsum(np.maximum(np.diff(offsets) - window + 1, 0))))


def _outline(window: int):
    """Of every text: an identity of its word sequence and its distinct anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, stop in hashing.text_slices(batch.column(1)):
                words, offsets = hashing.word_hashes(batch.column(1)[at:stop], lower=False)
                whole = [hashing.run_hashes(x, offsets[:-1], offsets[1:], b) for x, b in ((words, 5), (hashing.mix(words), 13))]
                anchors = _parts(_anchors(words, offsets, window), _runs(offsets, window))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[at:stop],
                        pa.array(np.diff(offsets), pa.int64()),
                        pa.array(whole[0].view(np.int64)),
                        pa.array(whole[1].view(np.int64)),
                        _lists([np.unique(x) for x in anchors]),
                    ],
                    ["doc_id", "n_words", "whole_a", "whole_b", "anchors"],
                )

    return run


def _suspect_runs(window: int):
    """The distinct runs of each text that have one of the given anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, stop in hashing.text_slices(batch.column(1)):
                words, offsets = hashing.word_hashes(batch.column(1)[at:stop], lower=False)
                hashes, runs = hashing.window_hashes(words, offsets, window)
                anchors = batch.column(2)[at:stop].flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                suspect = np.isin(_anchors(words, offsets, window), anchors)
                found = [np.unique(h[s]) for h, s in zip(_parts(hashes, runs), _parts(suspect, runs), strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[at:stop], _lists(found)], ["doc_id", "runs"])

    return run


def _intervals(hashes: np.ndarray, repeated: np.ndarray, window: int) -> np.ndarray:
    """Maximal word intervals covered by runs whose hash is in ``repeated``, as rows of start and end."""
    starts = np.flatnonzero(np.isin(hashes, repeated))
    if not len(starts):  # another row of the document has them
        return np.zeros((0, 2), dtype=np.int64)
    apart = np.flatnonzero(np.diff(starts) > window)
    return np.stack((starts[np.concatenate(([0], apart + 1))], starts[np.concatenate((apart, [len(starts) - 1]))] + window), 1)


def _cut(window: int):
    """Cut the repeated runs out of the texts."""
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, stop in hashing.text_slices(batch.column(1)):
                texts = batch.column(1)[at:stop]
                lists = batch.column(3)[at:stop]
                data, places = hashing.text_bytes(texts)
                begins, _, offsets = hashing.word_spans(data, places)
                counts = np.diff(offsets)
                copied = [c and n >= window for c, n in zip(batch.column(2)[at:stop].to_pylist(), counts, strict=True)]
                removed, kept = [None] * len(texts), texts.to_pylist()
                touched = [i for i, r in enumerate(lists) if copied[i] or r.is_valid]
                if touched:
                    words = hashing.word_hashes(texts, lower=False)[0]
                    hashes = _parts(*hashing.window_hashes(words, offsets, window))
                for i in touched:
                    if copied[i]:
                        cuts = np.array([[0, counts[i]]])
                    else:
                        cuts = _intervals(hashes[i], lists[i].values.to_numpy().view(np.uint64), window)
                    # a cut reaches from its first word to the next word that stays
                    edges = np.append(begins[offsets[i] : offsets[i + 1]], places[i + 1])[cuts]
                    pieces = np.concatenate(([places[i]], edges.ravel(), [places[i + 1]])).reshape(-1, 2).tolist()
                    kept[i] = b"".join(data[a:b].tobytes() for a, b in pieces).decode()
                    removed[i] = [{"start": a, "end": b} for a, b in cuts.tolist()]
                lengths = [sum(x["end"] - x["start"] for x in r or ()) for r in removed]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[at:stop],
                        pa.array(counts, pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array([r or [] for r in removed], spans),
                        pa.array(kept, pa.string()),
                        batch.column(4)[at:stop],
                    ],
                    ["doc_id", "n_words", "n_removed", "removed", "text", "carried"],
                )

    return run


def cut_repeated_passages(docs: DataFrame, window: int = 50, carry: Column | None = None) -> DataFrame:
    """Cut every passage of ``window`` words or more that an earlier document also holds.

    ``docs`` needs ``doc_id`` (an integer) and ``text``; other columns are
    ignored.  Words are separated by ASCII white space and compared unchanged.
    A word goes if it lies in a run of ``window`` words that also starts in a
    document with a smaller doc_id; runs are judged on the input, so the first
    document with a passage keeps it.  Returns one row per input row:
    ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (maximal word intervals,
    end exclusive), ``text`` (what is left, with its own white space) and
    ``carried`` (the row's value of ``carry``, so that callers need no join).

    Null texts stay null and have no words; texts shorter than a window lose
    nothing.  Rows that repeat a doc_id are one document and never remove each
    other's passages.  Rows without a doc_id lose nothing.  Runs are compared
    as 64-bit hashes.
    """
    store = IterationStore(docs.sparkSession, "repeated-passages")
    texts = whole_texts(docs)
    carrying = whole_texts(docs, (F.lit(None).cast("string") if carry is None else carry).alias("carried"))
    outline = store.save(
        texts.mapInArrow(
            _outline(window), "doc_id long, n_words long, whole_a long, whole_b long, anchors array<long>"
        ),
        "outline",
    ).where(F.col("doc_id").isNotNull() & (F.col("n_words") >= window))
    whole = ["whole_a", "whole_b", "n_words"]
    first = outline.groupBy(*whole).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    first = store.save(first.where("first < last").drop("last"), "first")
    # a document of several rows is only copied whole if each of them is
    copied = F.every(F.coalesce(F.col("first") < F.col("doc_id"), F.lit(False))).alias("copied")
    copies = outline.join(first, whole, "left").groupBy("doc_id").agg(copied).where("copied")
    copies = store.save(copies, "copies")

    anchors = outline.join(copies, "doc_id", "left_anti").select("doc_id", F.explode("anchors").alias("anchor"))
    anchors = store.save(anchors, "anchors")
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    shared = store.save(shared.where("first < last").select("anchor"), "shared")
    suspects = anchors.join(shared, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))

    runs = texts.join(suspects, "doc_id").mapInArrow(_suspect_runs(window), "doc_id long, runs array<long>")
    runs = store.save(runs.select("doc_id", F.explode("runs").alias("run")), "runs")
    earliest = runs.groupBy("run").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    earliest = store.save(earliest.where("first < last").select("run", "first"), "earliest")
    repeated = runs.join(earliest, "run").where("first < doc_id").groupBy("doc_id")
    repeated = repeated.agg(F.collect_set("run").alias("runs"))

    removals = store.save(copies.join(repeated, "doc_id", "full"), "removals")
    store.keep("removals")
    kind = carrying.schema["carried"].dataType.simpleString()
    return (
        carrying.join(removals, "doc_id", "left")
        .select("doc_id", "text", "copied", "runs", "carried")
        .mapInArrow(
            _cut(window),
            "doc_id long, n_words long, n_removed long, removed array<struct<start:long,end:long>>, text string, "
            f"carried {kind}",
        )
    )

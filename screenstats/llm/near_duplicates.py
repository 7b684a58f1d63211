"""Near-duplicate documents: circulant MinHash, banding, exact Jaccard check.

1. Every text becomes its set of word shingles and a circulant MinHash
   signature, cut into bands.  Documents with equal sets go on as one.
2. Documents that share a band's key are candidates.  Each shared key is
   represented by its smallest document, the pivot; a document joins each of
   its pivots once, however many keys they share.
3. The members of a pivot are compared on their full sets inside one task,
   which returns only links that join two groups, never all pairs.  A pivot
   with more members than a block holds is dealt out as pairs of blocks.
4. Connected components of the links give the groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenstats.llm import hashing, minhash
from screenstats.llm.batches import whole_texts
from screenstats.operators.components import connected_components
from screenstats.session import IterationStore

#: Coordinates per band.
BAND_ROWS = 4
#: Chance that banding misses a pair exactly at the threshold.
MISS_RATE = 1e-6
#: Documents of one pivot in a block, and their shingles; a task compares two blocks at most.
BLOCK = 2000
BLOCK_SHINGLES = 400_000


def band_count(similarity: float) -> int:
    """Bands needed to miss a pair at this similarity no more often than MISS_RATE."""
    return math.ceil(math.log(MISS_RATE) / math.log1p(-(similarity**BAND_ROWS)))


def _features(shingle: int, bands: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, stop in hashing.text_slices(batch.column(1)):
                sets, offsets = hashing.shingle_sets(batch.column(1)[at:stop], shingle)
                sizes = np.diff(offsets)
                filled = np.flatnonzero(sizes)
                signatures = np.empty((len(filled), bands * BAND_ROWS), dtype=np.int32)
                for i, doc in enumerate(filled.tolist()):
                    signatures[i] = minhash.signature(sets[offsets[doc] : offsets[doc + 1]], bands * BAND_ROWS)
                keys = minhash.band_keys(signatures, BAND_ROWS)
                # a set's identity: two independent sums over its elements
                sums = [np.concatenate(([0], np.cumsum(x, dtype=np.uint64))) for x in (hashing.mix(sets), hashing.mix(~sets))]
                ids = [(x[offsets[1:]] - x[offsets[:-1]]).view(np.int64) for x in sums]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[at:stop],
                        pa.array(sizes, pa.int64()),
                        pa.array(ids[0]),
                        pa.array(ids[1]),
                        pa.ListArray.from_arrays(
                            np.concatenate(([0], np.cumsum(sizes > 0) * bands)).astype(np.int32), keys.ravel()
                        ),
                    ],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
                )

    return run


def linked_pairs(sets: np.ndarray, offsets: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of sets with 100 * intersection >= percent * union that join two groups.

    An index from each element to the sets holding it gives a set's overlap
    with all earlier ones at once; enough pairs are returned to connect every
    group, no more.
    """
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, element = np.unique(sets, return_inverse=True)
    order = np.argsort(element, kind="stable")
    holders, place = owner[order], np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    first = np.searchsorted(element[order], np.arange(len(element) and element.max() + 1))
    group = list(range(len(sizes)))

    def root(x: int) -> int:
        while group[x] != x:
            group[x] = group[group[x]]
            x = group[x]
        return x

    for doc in range(1, len(sizes)):
        own = slice(offsets[doc], offsets[doc + 1])
        begin = first[element[own]]
        counts = place[own] - begin  # earlier sets that hold each element
        ends = np.cumsum(counts)
        if not len(ends) or not ends[-1]:
            continue
        hits = np.arange(ends[-1]) + np.repeat(begin - ends + counts, counts)
        shared = np.bincount(holders[hits], minlength=doc)
        for other in np.flatnonzero(shared * (100 + percent) >= percent * (sizes[:doc] + sizes[doc])).tolist():
            a, b = root(other), root(doc)
            if a != b:
                group[b] = a
                yield other, doc


def _links(shingle: int, percent: int):
    def compare(ids: list[int], texts: list[str]) -> Iterator[tuple[int, int]]:
        if len(ids) > 1:
            sets, offsets = [], [0]
            column = pa.array(texts, pa.large_string())
            for at, stop in hashing.text_slices(column):
                part, ends = hashing.shingle_sets(column[at:stop], shingle)
                sets.append(part)
                offsets += (ends[1:] + offsets[-1]).tolist()
            for a, b in linked_pairs(np.concatenate(sets), np.array(offsets), percent):
                yield ids[a], ids[b]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, texts = None, [], []
        for batch in batches:
            found = []
            for *unit, doc, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if unit != key:
                    found += compare(ids, texts)
                    key, ids, texts = unit, [], []
                ids.append(doc)
                texts.append(text)
            yield _pairs(found)
        yield _pairs(list(compare(ids, texts)))

    return run


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [{"a": a, "b": b} for a, b in found], pa.schema([("a", pa.int64()), ("b", pa.int64())])
    )


def _units(members: DataFrame) -> DataFrame:
    """Deal each pivot's members to units of work: one, or all pairs of its blocks."""
    full = F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)
    sizes = members.groupBy("pivot").agg(F.least(F.ceil(full), F.count("*")).alias("blocks")).where("blocks > 1")
    blocks = F.coalesce("blocks", F.lit(1))
    return (
        members.join(sizes, "pivot", "left")
        .select("doc_id", "pivot", blocks.alias("blocks"), F.pmod(F.xxhash64("doc_id"), blocks).alias("own"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("doc_id", "pivot", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))
    )


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word shingles overlap by ``percent`` of a hundred or more.

    ``docs`` needs ``doc_id`` (an integer) and ``text``; other columns are
    ignored.  Words are separated by ASCII white space, with A-Z lower-cased.
    Returns one row per input row: ``doc_id``, ``n_shingles`` (distinct
    shingles), ``component_id`` (the smallest document reachable over links)
    and ``kept`` (whether that is the document itself).

    A text of fewer words than a shingle has its whole word sequence as its one
    shingle.  Null and wordless texts have none and are linked with nothing.
    Rows that repeat a doc_id are versions of one document: a link of any joins
    them all.  A row without a doc_id is linked with nothing and kept.  Shingles
    are compared as 64-bit hashes.
    """
    spark = docs.sparkSession
    store = IterationStore(spark, "near-duplicates")
    texts = whole_texts(docs)
    features = store.save(
        texts.mapInArrow(
            _features(shingle, band_count(percent / 100)),
            "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>",
        ),
        "features",
    )
    same = ["set_a", "set_b", "n_shingles"]
    distinct = store.save(
        features.where("doc_id is not null and n_shingles > 0")
        .groupBy(*same)
        .agg(F.min(F.struct("doc_id", "bands")).alias("first"), F.max("doc_id").alias("last"))
        .select(*same, "first.doc_id", "first.bands", (F.col("first.doc_id") != F.col("last")).alias("copied")),
        "distinct",
    )
    keys = store.save(distinct.select("doc_id", "n_shingles", F.explode("bands").alias("key")), "keys")
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last"))
    shared = store.save(shared.where("pivot < last").select("key", "pivot"), "shared")
    members = store.save(keys.join(shared, "key").select("doc_id", "n_shingles", "pivot").distinct(), "members")
    unit = ["pivot", "one", "two"]
    links = (
        texts.join(_units(members).hint("merge"), "doc_id")  # grows like the members, so never broadcast
        .select(*unit, "doc_id", "text")
        .repartition(*unit)
        .sortWithinPartitions(*unit)
        .mapInArrow(_links(shingle, percent), "a long, b long")
    )
    components = connected_components(links, store)
    groups = distinct.join(components, distinct.doc_id == components.node, "left").where("copied or node is not null")
    groups = store.save(groups.select(*same, F.coalesce("component", "doc_id").alias("component_id")), "groups")
    store.keep("features", "groups")
    component = F.coalesce("component_id", "doc_id")
    return features.join(groups, same, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )

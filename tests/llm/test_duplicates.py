"""Copies, near copies and repeated passages against brute force over small made-up texts."""

import hashlib
import re
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from screenstats.llm import near_duplicates as near
from screenstats.llm.exact_duplicates import BLOCK_BYTES, exact_duplicates
from screenstats.llm.hashing import word_hashes
from screenstats.llm.near_duplicates import near_duplicates
from screenstats.llm.repeated_passages import _anchors, cut_repeated_passages
from screenstats.session import shared_dir
from tests.llm.rows import corpus, documents, words

SPACE = r"[\x20\x09-\x0D]"


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def expected_groups(rows, size, percent):
    sets = {}
    for i, text in rows:
        own = split("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets[i] = {tuple(own[j : j + size]) for j in range(max(len(own) - size + 1, 1))} if own else set()
    group = {i: i for i in sets}
    for _ in sets:  # spread the smallest id until nothing changes
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    return {(i, len(sets[i]), group[i], group[i] == i) for i in sets}


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_match_brute_force(spark, size, percent):
    rows = corpus()
    found = near_duplicates(documents(spark, rows), size, percent).collect()
    assert {tuple(r) for r in found} == expected_groups(rows, size, percent)


def test_large_groups_are_dealt_out_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK", 3)
    rows = corpus(2)
    found = near_duplicates(documents(spark, rows), 3, 85).collect()
    assert {tuple(r) for r in found} == expected_groups(rows, 3, 85)


def test_linked_pairs_join_every_group_once():
    sets = [[1, 2, 3], [1, 2, 3, 4], [9], [1, 2, 3, 4, 5], [9]]
    offsets = np.cumsum([0, *map(len, sets)])
    pairs = list(near.linked_pairs(np.concatenate(sets).astype(np.uint64), offsets, 75))
    assert sorted(pairs) == [(0, 1), (1, 3), (2, 4)]


def test_exact_duplicates_match_brute_force(spark):
    long = "abc " * BLOCK_BYTES
    rows = [*corpus(), (1000, long), (1001, long.replace(" ", "\n ")), (1002, long + "x"), (1003, "x" + long), (1004, "on e ")]
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(SPACE, "", text or "")].append((-len(text or ""), i))
    expected = {
        (i, min(group)[1], len(group), min(group)[1] == i, hashlib.sha256(body.encode()).hexdigest())
        for body, group in groups.items()
        for _, i in group
    }
    assert {tuple(r) for r in exact_duplicates(documents(spark, rows)).collect()} == expected


def test_one_of_repeated_rows_stays(spark):
    found = exact_duplicates(documents(spark, [(1, "a"), (1, "a"), (None, "a"), (None, "b")])).collect()
    assert sorted((r.keep_id, r.group_size, r.kept) for r in found if r.keep_id) == [(1, 3, False), (1, 3, False), (1, 3, True)]
    assert [(r.doc_id, r.kept) for r in found if r.keep_id is None] == [(None, True)]


def test_repeated_passages_match_brute_force(spark):
    rows, window = corpus(), 50
    first = {}
    for i, text in sorted(rows):
        own = split(text)
        for at in range(len(own) - window + 1):
            first.setdefault(tuple(own[at : at + window]), i)
    expected = {}
    for i, text in rows:
        own = split(text)
        gone = {
            word
            for at in range(len(own) - window + 1)
            if first[tuple(own[at : at + window])] < i
            for word in range(at, at + window)
        }
        expected[i] = (len(own), len(gone), [w for at, w in enumerate(own) if at not in gone])
    found = cut_repeated_passages(documents(spark, rows), window, carry=F.struct("kept")).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, split(r.text)) for r in found} == expected
    assert sum(r.n_removed for r in found) > 0
    for row in found:
        assert sum(r.end - r.start for r in row.removed) == row.n_removed
        assert all(a.end < b.start for a, b in zip(row.removed, row.removed[1:], strict=False))
        assert row.carried.kept == "x"
        if not row.n_removed:
            assert row.text == dict(rows)[row.doc_id]


def test_rows_of_one_document_lose_only_their_own_copies(spark):
    one, two = (" ".join(words(i, 100)) for i in (1, 2))
    rows = [(1, one), (5, one), (5, two), (5, "a short row"), (7, one), (7, "another short row")]
    found = cut_repeated_passages(documents(spark, rows)).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed) for r in found) == [
        (1, 100, 0), (5, 3, 0), (5, 100, 0), (5, 100, 100), (7, 3, 0), (7, 100, 100),
    ]


@pytest.mark.parametrize("operator", [near_duplicates, exact_duplicates, cut_repeated_passages])
def test_empty_tables_and_missing_ids(spark, operator):
    assert operator(documents(spark, [])).count() == 0
    text = " ".join(map(str, range(80)))
    assert operator(documents(spark, [(None, text), (None, None), (3, text), (3, text)])).count() == 4


def test_short_texts_that_travel_alone_lose_nothing(spark):
    rows = [(n, " ".join(f"{n}-{i}" for i in range(n))) for n in range(1, 61)]
    alone = documents(spark, rows).repartitionByRange(len(rows), "doc_id")
    found = cut_repeated_passages(alone).collect()
    assert {(r.doc_id, r.n_words, r.n_removed) for r in found} == {(n, n, 0) for n, _ in rows}


def test_anchors_of_every_length():
    for n in range(120):
        texts = pa.array([" ".join(f"w{i}" for i in range(n))])
        assert len(_anchors(*word_hashes(texts, lower=False), 50)) == max(n - 49, 0)


@pytest.mark.parametrize(
    ("operator", "label", "needed"),
    [
        (exact_duplicates, "exact-duplicates", {"identity", "groups"}),
        (near_duplicates, "near-duplicates", {"features", "groups"}),
        (cut_repeated_passages, "repeated-passages", {"removals"}),
    ],
)
def test_only_tables_that_the_result_reads_stay_on_disk(spark, operator, label, needed):
    before = set(Path(shared_dir(spark).removeprefix("file:")).glob(f"{label}-*"))
    result = operator(documents(spark, corpus()))
    (folder,) = set(Path(shared_dir(spark).removeprefix("file:")).glob(f"{label}-*")) - before
    assert {table.name.rsplit("-", 1)[0] for table in folder.iterdir()} == needed
    assert result.count() == len(corpus())
